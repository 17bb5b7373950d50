"""Backfill new fields into an existing silver table from bronze history, without refetching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators.flatten import Field
from matchlake.plans.silver_load import load_silver
from matchlake.silver.fields import long_field
from matchlake.silver.matches import TEAM, TEAMS
from matchlake.silver.table import SilverTable
from matchlake.sources.lake import Lake

TEAM_FEATS = tuple(
    long_field(f"{TEAM}.feats.{feat}.featState", f"feat_{feat.lower()}")
    for feat in ("EPIC_MONSTER_KILL", "FIRST_BLOOD", "FIRST_TURRET")
)


def backfill_fields(lake: Lake, table: SilverTable, fields: Sequence[Field]) -> int:
    """Overwrite `table` with `fields` added from the deduplicated bronze documents.

    The backfill is idempotent, adds or drops no rows, and leaves other columns unchanged.
    """
    lake.bronze.require([table.source])
    lake.silver.require([table])
    target = lake.silver.table(table)
    replayed_df = table.only(*fields).from_bronze(lake.bronze.read(table.source))
    new_columns = [field.name for field in fields]
    existing_df = target.read().drop(*new_columns)
    backfilled_df = existing_df.join(replayed_df, list(table.keys), "left").select(
        existing_df["*"], *new_columns
    )
    return target.replace(backfilled_df)


def replay_team_feats(spark: SparkSession, folder: str) -> DataFrame:
    """Load the teams table, then backfill the three feat columns that the standard load omits."""
    lake = Lake.scratch(spark, folder)
    load_silver(lake, [TEAMS])
    backfill_fields(lake, TEAMS, TEAM_FEATS)
    return lake.silver.read(TEAMS)
