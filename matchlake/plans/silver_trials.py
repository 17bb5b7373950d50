"""Dry runs that load silver from a folder of bronze tables into a scratch lake.

They preview a load's output and show that it is idempotent, resumable and incremental, without
modifying a real lake.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.bronze.tables import (
    LEAGUE_ENTRIES_RAW,
    MATCH_TIMELINES_RAW,
    SUMMONERS_RAW,
)
from matchlake.errors import Stopped
from matchlake.operators.schemas import union_all
from matchlake.plans.control import StopSignal
from matchlake.plans.silver_load import load_silver
from matchlake.silver.catalog import MATCH_TABLES, PLAYER_TABLES, TIMELINE_TABLES
from matchlake.silver.matches import BANS, MATCHES, OBJECTIVES, TEAMS
from matchlake.silver.participants import PARTICIPANTS
from matchlake.silver.players import ACCOUNTS, LEAGUE_ENTRIES, SUMMONERS
from matchlake.silver.table import SilverTable
from matchlake.silver.timelines import EVENTS, FRAMES, PARTICIPANT_FRAMES
from matchlake.sources.lake import Lake


def silver_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed header row per match."""
    return _load_and_read(spark, folder, MATCHES)


def silver_match_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per match and player: 143 stats, a column per challenge and three JSON columns."""
    return _load_and_read(spark, folder, PARTICIPANTS)


def silver_match_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per match and team, with the outcome."""
    return _load_and_read(spark, folder, TEAMS)


def silver_match_teams_bans(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per match, team and pick turn, with the banned champion (-1 for none)."""
    return _load_and_read(spark, folder, BANS)


def silver_match_teams_objectives(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per match, team and objective, for all objectives present in the patch."""
    return _load_and_read(spark, folder, OBJECTIVES)


def silver_timeline_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per match and frame, with its game time."""
    return _load_and_read(spark, folder, FRAMES)


def silver_timeline_participant_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's state in each frame (50 columns)."""
    return _load_and_read(spark, folder, PARTICIPANT_FRAMES)


def silver_timeline_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per event, with its position, common fields and full JSON payload."""
    return _load_and_read(spark, folder, EVENTS)


def silver_league_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's earliest ladder entry: tier, rank, points and flags."""
    return _load_and_read(spark, folder, LEAGUE_ENTRIES)


def silver_summoners(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's earliest summoner profile."""
    return _load_and_read(spark, folder, SUMMONERS)


def silver_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's earliest game name and tag."""
    return _load_and_read(spark, folder, ACCOUNTS)


def materialize_silver_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five match tables twice and report their sizes and the rows added by the rerun."""
    lake = Lake.scratch(spark, folder)
    load_silver(lake, MATCH_TABLES)
    rerun = load_silver(lake, MATCH_TABLES)
    return union_all(
        _compute_table_metrics(
            lake,
            table,
            [_match_count(), _count_literal(rerun[table.name].rows, "rerun_added")],
        )
        for table in MATCH_TABLES
    )


def materialize_silver_timelines(
    spark: SparkSession, folder: str, chunks: int = 3
) -> DataFrame:
    """Load the three timeline tables in chunks, stopping mid-chunk and then resuming."""
    lake = Lake.scratch(spark, folder)
    chunk_rows = max(lake.bronze.read(MATCH_TIMELINES_RAW).count() / chunks, 1)
    load = partial(
        load_silver, lake, TIMELINE_TABLES, chunk_rows=chunk_rows, min_chunks=chunks
    )
    stop_in_second_chunk = StopSignal(max_steps=len(TIMELINE_TABLES) + 1)
    with suppress(Stopped):
        load(stop=stop_in_second_chunk)
    load()
    metrics = [_match_count(), F.max("frame_index").alias("max_frame_index")]
    return union_all(
        _compute_table_metrics(lake, table, metrics) for table in TIMELINE_TABLES
    )


def materialize_silver_league(spark: SparkSession, folder: str) -> DataFrame:
    """Load the player tables before the summoner profiles have arrived, and again after."""
    lake = Lake.scratch(spark, folder)
    first_run = load_silver(
        replace(lake, bronze=lake.bronze.without(SUMMONERS_RAW)), PLAYER_TABLES
    )
    load_silver(lake, PLAYER_TABLES)

    def get_first_run_metrics(table: SilverTable) -> list[Column]:
        result = first_run[table.name]
        skipped = F.lit(result.skipped).alias("first_run_skipped")
        return [skipped, _count_literal(result.rows, "first_run_rows")]

    report = union_all(
        _compute_table_metrics(lake, table, get_first_run_metrics(table))
        for table in PLAYER_TABLES
    )
    return report.select(
        "table_name", "first_run_skipped", "first_run_rows", "row_count"
    )


def merge_insert_only(
    spark: SparkSession,
    folder: str,
    split_at: datetime = datetime(2025, 3, 15, tzinfo=UTC),
) -> DataFrame:
    """Run an insert-only merge of ladder rows ingested before `split_at`, then of all ladder rows.

    Unlike a silver load, this keeps duplicates within a batch and always inserts rows with a null
    key. `load_no` identifies the load that inserted each row.
    """
    lake = Lake.scratch(spark, folder)
    raw = lake.bronze.read(LEAGUE_ENTRIES_RAW)
    entries = LEAGUE_ENTRIES.only("tier", "league_points", "wins")
    target = lake.silver.table(entries)
    for load_no, batch in enumerate(
        [raw.filter(F.col("ingested_at") < split_at), raw], 1
    ):
        df = entries.row_by_row(
            batch.withColumn("delivery", F.hash(*raw.columns)), ["delivery"]
        )
        target.insert_absent(
            df.withColumn("load_no", F.lit(load_no)), entries.keys, "delivery"
        )
    return target.read()


def _load_and_read(spark: SparkSession, folder: str, table: SilverTable) -> DataFrame:
    lake = Lake.scratch(spark, folder)
    load_silver(lake, [table])
    return lake.silver.read(table)


def _compute_table_metrics(
    lake: Lake, table: SilverTable, metrics: Sequence[Column]
) -> DataFrame:
    table_name = F.lit(table.name).alias("table_name")
    row_count = F.count("*").alias("row_count")
    return lake.silver.read(table).agg(table_name, row_count, *metrics)


def _match_count() -> Column:
    return F.count_distinct("match_id").alias("match_count")


def _count_literal(value: int, name: str) -> Column:
    return F.lit(value).cast("bigint").alias(name)
