"""Export the gold tables as CSV for bulk loading, and validate exports against gold."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.errors import MissingInput
from matchlake.gold.tables import DETAIL, GOLD_TABLES, INTERVALS, GoldTable
from matchlake.operators.compare import find_unmatched_rows
from matchlake.operators.schemas import union_all
from matchlake.plans.gold_build import scratch_gold
from matchlake.session import run_concurrently
from matchlake.sources.copy_csv import read_csv, read_records, write_csv
from matchlake.sources.lake import Layer
from matchlake.sources.location import Location

_PREFIX = "export="
_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class Export:
    """A CSV export with one folder per table under `location`.

    `tables` maps each table name to its row count (`rows`) and column names (`columns`).
    """

    location: Location
    tables: dict[str, dict]


def export_csv(gold: Layer, target: Location) -> Export:
    """Export all three gold tables, writing nothing if any is missing.

    Each export goes to a new folder, `<target>/export=<n>`. The manifest is written last and acts
    as the commit marker, superseding the previous export for all three tables at once.
    """
    gold.require(GOLD_TABLES)
    folder = target.next_numbered(_PREFIX)

    def write_table(table: GoldTable) -> int:
        return write_csv(
            gold.read(table).selectExpr(*table.columns), folder / table.name
        )

    row_counts = run_concurrently(
        gold.spark, {table.name: partial(write_table, table) for table in GOLD_TABLES}
    )
    manifest = {
        t.name: {"rows": row_counts[t.name], "columns": t.columns} for t in GOLD_TABLES
    }
    (folder / _MANIFEST).write_text(json.dumps(manifest, indent=2))
    return Export(folder, manifest)


def get_latest_export(target: Location) -> Export:
    """Return the latest completed export."""
    for folder in reversed(target.numbered(_PREFIX)):
        if (folder / _MANIFEST).exists():
            return Export(folder, json.loads((folder / _MANIFEST).read_text()))
    raise MissingInput(f"no export at {target}")


def compare_export(gold: Layer, export: Export) -> DataFrame:
    """Count gold rows, rows and columns read back, and unmatched gold rows for each table."""

    def compute_metrics(table: GoldTable) -> DataFrame:
        source_df = gold.read(table)
        exported_df = read_csv(export.location / table.name, table.schema)
        counts = [
            source_df.selectExpr("count(*) AS source_rows"),
            exported_df.selectExpr(
                "count(*) AS read_rows", f"{len(exported_df.columns)}L AS column_count"
            ),
            find_unmatched_rows(source_df, exported_df).selectExpr(
                "count(*) AS changed_rows"
            ),
        ]
        return union_all(counts).withColumn("table_name", F.lit(table.name))

    metric_columns = ("source_rows", "read_rows", "column_count", "changed_rows")
    metrics_df = union_all(map(compute_metrics, GOLD_TABLES))
    return metrics_df.groupBy("table_name").agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )


def gold_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Build and export gold, then return the CSV records of the detail and interval tables."""
    lake, _ = scratch_gold(spark, folder)
    export = export_csv(lake.gold, lake.root / "csv")
    return union_all(
        read_records(export.location / name).selectExpr(
            f"'{name}' AS table_name", "line"
        )
        for name in (DETAIL.name, INTERVALS.name)
    )


def gold_export_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold and check its CSV round trip. Only rows with empty strings should differ."""
    lake, _ = scratch_gold(spark, folder)
    return compare_export(lake.gold, export_csv(lake.gold, lake.root / "csv"))
