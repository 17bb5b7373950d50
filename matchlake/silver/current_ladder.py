"""The latest ladder entry per player. Unlike the silver tables, this table is updated by upsert."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from matchlake.bronze.tables import LEAGUE_ENTRIES_RAW
from matchlake.operators.schemas import struct_of
from matchlake.silver.players import LEAGUE_ENTRIES
from matchlake.sources.change_log import ChangeLog
from matchlake.sources.lake import Lake

_VALUE_COLUMNS = ("queue_type", "tier", "rank", "league_points", "wins", "losses")


def parse_ladder_observations(raw_df: DataFrame) -> DataFrame:
    """Parse raw ladder rows into the current ladder schema, dropping rows without a `puuid`.

    `raw_json` is retained as a tiebreaker for observations with the same timestamp.
    """
    parsed_df = LEAGUE_ENTRIES.only(*_VALUE_COLUMNS).row_by_row(
        raw_df, ["region", "raw_json", "ingested_at"]
    )
    timestamp_columns = dict.fromkeys(["first_seen", "last_seen"], F.col("ingested_at"))
    return (
        parsed_df.dropna(subset="puuid")
        .withColumns(timestamp_columns)
        .drop("ingested_at")
    )


def newest_per_player(rows: DataFrame) -> DataFrame:
    """Merge observations and previous results into the latest record for each player.

    The merge is commutative, associative and idempotent.
    """
    sort_key = F.struct(-F.unix_micros("last_seen"), "raw_json", "region")
    return (
        rows.groupBy("puuid")
        .agg(
            F.min_by(F.struct("region", *_VALUE_COLUMNS, "raw_json"), sort_key).alias(
                "newest"
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select("puuid", "newest.*", "first_seen", "last_seen")
    )


CURRENT_LADDER = ChangeLog(
    "current_ladder",
    struct_of(
        puuid=StringType(),
        region=StringType(),
        **{name: LEAGUE_ENTRIES.schema[name].dataType for name in _VALUE_COLUMNS},
        raw_json=StringType(),
        first_seen=TimestampType(),
        last_seen=TimestampType(),
    ),
    fold=newest_per_player,
    present=lambda players: players.drop("raw_json"),
)


def upsert_ladder(lake: Lake, raw_df: DataFrame) -> int:
    """Atomically upsert a batch of raw ladder rows and return the number of players in it."""
    return CURRENT_LADDER.changes(lake).append(
        newest_per_player(parse_ladder_observations(raw_df))
    )


def league_entries_upsert(
    spark: SparkSession,
    folder: str,
    split_at: datetime = datetime(2025, 3, 15, tzinfo=UTC),
) -> DataFrame:
    """Upsert two batches, with the older arriving late, and return each player's latest record."""
    lake = Lake.scratch(spark, folder)
    raw_df = lake.bronze.read(LEAGUE_ENTRIES_RAW)
    is_recent = F.col("ingested_at") >= split_at
    upsert_ladder(lake, raw_df.filter(is_recent))
    upsert_ladder(lake, raw_df.filter(~is_recent))
    return CURRENT_LADDER.read(lake)
