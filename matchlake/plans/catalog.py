"""Catalog of a lake's tables and live views."""

from __future__ import annotations

from matchlake.bronze.tables import BRONZE_TABLES
from matchlake.gold.tables import GOLD_TABLES
from matchlake.silver.catalog import SILVER_TABLES
from matchlake.silver.current_ladder import CURRENT_LADDER
from matchlake.sources.lake import Lake
from matchlake.sources.table import Table
from matchlake.streaming.matches import MATCHUP_TOTALS, READINESS
from matchlake.streaming.monitors import INCIDENT_WINDOWS, RATE_WINDOWS

LIVE_VIEWS = (CURRENT_LADDER, MATCHUP_TOTALS, READINESS, RATE_WINDOWS, INCIDENT_WINDOWS)


def list_stored_tables(lake: Lake) -> dict[str, Table]:
    """Return the existing bronze, silver and gold tables, keyed by name."""
    layers = [
        (lake.bronze, BRONZE_TABLES),
        (lake.silver, SILVER_TABLES),
        (lake.gold, GOLD_TABLES),
    ]
    return {
        t.name: layer.table(t)
        for layer, tables in layers
        for t in tables
        if layer.has(t)
    }


def register_views(lake: Lake) -> None:
    """Register the current snapshot of each stored table and live view as a temporary view."""
    for name, table in list_stored_tables(lake).items():
        table.read().createOrReplaceTempView(name)
    for view in LIVE_VIEWS:
        if view.changes(lake).exists():
            view.read(lake).createOrReplaceTempView(view.name)
