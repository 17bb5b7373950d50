"""Ingest pending API responses into all six bronze tables."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.bronze.backlog import all_key_states, union_bronze_tables
from matchlake.bronze.landing import (
    first_answers,
    ladder_entries,
    land_ladder,
    land_missing_keys,
    filter_ladder_responses,
)
from matchlake.bronze.tables import BRONZE_TABLES, LEAGUE_ENTRIES_RAW, MATCH_IDS_RAW
from matchlake.errors import Stopped
from matchlake.operators.schemas import dataframe_from_literals, union_all
from matchlake.plans.control import StopSignal, CallbackRunLog
from matchlake.sources.feeds import API_RESPONSES
from matchlake.sources.lake import Lake, Layer
from matchlake.sources.run_log import RunLog

SOLO_QUEUE = "RANKED_SOLO_5x5"
TOP_TIERS = ("CHALLENGER", "GRANDMASTER", "MASTER")


@dataclass(frozen=True)
class Landing:
    """Ladder page filters (None: no filter) and maximum rows per batch (None: one batch per stage)."""

    queue: str | None = None
    tiers: Sequence[str] | None = None
    batch_size: int | None = 200


UNBATCHED_LANDING = Landing(batch_size=None)


def run_extraction(
    lake: Lake,
    responses: DataFrame,
    config: Landing = Landing(),
    stop: StopSignal | None = None,
    log: RunLog | None = None,
) -> dict[str, int]:
    """Ingest the ladder, then its players' documents, then the matches they reference.

    Each stage reads the output of earlier stages and skips existing keys, so a run stopped between
    stages or batches can be resumed by rerunning it. Returns the appended row count per table.
    """
    stop = stop or StopSignal()
    log = log or lake.new_run()
    row_counts = {}
    for table in BRONZE_TABLES:
        stop.before_step(table.name)
        if table is LEAGUE_ENTRIES_RAW:
            pages = filter_ladder_responses(responses, config.queue, config.tiers)
            row_counts[table.name] = land_ladder(
                lake.bronze, pages, log, config.batch_size, stop
            )
        else:
            row_counts |= land_missing_keys(
                lake.bronze, responses, [table], log, config.batch_size, stop
            )
    return row_counts


def summarize_key_progress(before: Layer, after: Layer) -> DataFrame:
    """Count each bronze table's distinct keys before and after a run, and those still missing."""
    key_states = all_key_states(after)
    key_flag_dfs = [
        union_bronze_tables(before, BRONZE_TABLES).withColumn(
            "was_stored", F.lit(True)
        ),
        union_bronze_tables(after, [LEAGUE_ENTRIES_RAW]).withColumn(
            "is_stored", F.lit(True)
        ),
        key_states.withColumn("is_missing", F.col("is_wanted") & ~F.col("is_stored")),
        dataframe_from_literals(
            after.spark, [{"table_name": table.name} for table in BRONZE_TABLES]
        ),
    ]
    flag_to_metric = {
        "was_stored": "keys_before",
        "is_stored": "keys_after",
        "is_missing": "keys_missing",
    }
    return (
        union_all(key_flag_dfs)
        .groupBy("table_name", "record_key")
        .agg(*(F.bool_or(flag).alias(flag) for flag in flag_to_metric))
        .groupBy("table_name")
        .agg(*(F.count_if(flag).alias(name) for flag, name in flag_to_metric.items()))
    )


def bronze_extraction_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all pending responses into a scratch lake, stopping and resuming once."""
    lake = Lake.scratch(spark, folder)
    responses = lake.bronze.read(API_RESPONSES)
    with suppress(Stopped):
        run_extraction(lake, responses, UNBATCHED_LANDING, StopSignal(max_steps=1))
    run_extraction(lake, responses, UNBATCHED_LANDING)
    return summarize_key_progress(Layer.open(spark, folder), lake.bronze)


def bronze_configured_run(
    spark: SparkSession,
    folder: str,
    queue: str = SOLO_QUEUE,
    tiers: Sequence[str] = TOP_TIERS,
) -> DataFrame:
    """Ingest selected tiers of one ladder in batches, stopping and resuming in the match list stage.

    The batch size is two thirds of the new match lists. Reports, per table, the rows appended at
    the stop and in total, the largest batch, and the required keys that no response supplied.
    """
    lake = Lake.scratch(spark, folder)
    responses = lake.bronze.read(API_RESPONSES)
    new_players = ladder_entries(filter_ladder_responses(responses, queue, tiers))
    players = new_players.select("puuid").union(
        lake.bronze.read(LEAGUE_ENTRIES_RAW).select("puuid")
    )
    fetched_players = players.intersect(
        first_answers(responses, MATCH_IDS_RAW).select("puuid")
    )
    new_list_count = fetched_players.subtract(
        lake.bronze.read(MATCH_IDS_RAW).select("puuid")
    ).count()
    config = Landing(queue, tiers, 2 * new_list_count // 3 or Landing().batch_size)

    stop = StopSignal()
    stop_events = [
        (MATCH_IDS_RAW.name, event) for event in ("batch_written", "stage_complete")
    ]
    with suppress(Stopped):
        run_extraction(
            lake,
            responses,
            config,
            stop,
            CallbackRunLog(lake.logs, stop_events, stop.request),
        )
    counts_at_stop = _snapshot_appended_batches(lake).selectExpr(
        "table_name", "rows_added AS rows_at_stop"
    )
    run_extraction(lake, responses, config)
    metric_columns = ["rows_at_stop", "rows_added", "largest_batch", "keys_missing"]
    return (
        summarize_key_progress(Layer.open(spark, folder), lake.bronze)
        .join(counts_at_stop, "table_name", "left")
        .join(_snapshot_appended_batches(lake), "table_name", "left")
        .selectExpr(
            "table_name", f"{config.batch_size}L AS batch_size", *metric_columns
        )
        .fillna(0)
    )


def _snapshot_appended_batches(lake: Lake) -> DataFrame:
    """Summarize appends to a scratch lake so far; later appends do not change the result."""
    appended_df = union_bronze_tables(lake.bronze.changes(), BRONZE_TABLES)
    return (
        appended_df.groupBy("table_name", "ingested_at")
        .count()
        .groupBy("table_name")
        .agg(F.sum("count").alias("rows_added"), F.max("count").alias("largest_batch"))
    )
