"""Streaming jobs over raw matches: silver tables, running totals and readiness."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, TimestampType

from matchlake.bronze.tables import MATCH_DETAILS_RAW, PER_MATCH_TABLES
from matchlake.functions.text import extract_patch
from matchlake.gold.matchups import lane_pairs, lane_players
from matchlake.operators.merge import anti_join, first_per_key, prune_to_batch_keys
from matchlake.operators.schemas import struct_of, union_all
from matchlake.plans.silver_load import logged_stages, merge_batch
from matchlake.session import persisted
from matchlake.silver.catalog import MATCH_TABLES
from matchlake.silver.fields import text
from matchlake.silver.participants import PARTICIPANTS
from matchlake.silver.table import parse_documents
from matchlake.sources.change_log import ChangeLog
from matchlake.sources.lake import Lake, Layer
from matchlake.streaming.inbox import (
    Inbox,
    run_available_now,
    for_each_batch,
    assign_deliveries_unordered,
    assign_deliveries_by_ingestion_time,
)
from matchlake.streaming.state import LiveView

_MATCHUP_KEY_TYPES = {
    "champion_a_id": LongType(),
    "champion_b_id": LongType(),
    "lane": StringType(),
    "patch": StringType(),
}
_COUNT_EXPRS = {
    "games": "1L",
    "decided": "bigint(win_a IS NOT NULL)",
    "wins_a": "bigint(win_a IS TRUE)",
}
_PLAYERS = lane_players("champion_id", "win", text("info.gameVersion"))

# Each change record either increments a matchup's counts or marks a match as processed.
MATCHUP_TOTALS = ChangeLog(
    "matchup_totals",
    struct_of(
        **_MATCHUP_KEY_TYPES,
        **dict.fromkeys(_COUNT_EXPRS, LongType()),
        document_key=StringType(),
    ),
    fold=lambda changes: _sum_matchup_counts(changes, "document_key"),
    present=lambda totals: totals.filter("document_key IS NULL").drop("document_key"),
)
READINESS = LiveView(
    name="match_readiness",
    keys=("match_id",),
    schema=struct_of(
        match_id=StringType(),
        detail_at=TimestampType(),
        timeline_at=TimestampType(),
        ready_at=TimestampType(),
        status=StringType(),
    ),
)


def silver_writer(details: DataFrame, lake: Lake) -> DataStreamWriter:
    """Merge raw details, arriving in ingestion order, into the five silver match tables.

    The merge only inserts new keys, so neither a crash nor a full replay creates duplicates.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_log = lake.new_run()
        with logged_stages(run_log, MATCH_TABLES) as inserted_counts:
            inserted_counts.update(
                merge_batch(batch_df, MATCH_TABLES, lake.silver, run_log)
            )

    return for_each_batch(details, process_batch, lake.streams / "silver")


def totals_writer(details: DataFrame, lake: Lake) -> DataStreamWriter:
    """Update the running `MATCHUP_TOTALS` using only the first valid document for each match.

    A batch's counts and match keys are committed atomically, so each match is counted exactly
    once, even if a batch is replayed after a crash or the checkpoint is lost.
    """
    changes_table = MATCHUP_TOTALS.changes(lake)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        documents = parse_documents(batch_df, [_PLAYERS]).dropna(subset="document_key")
        deduped_df = first_per_key(
            documents, ["document_key"], ["ingested_at", "tie_breaker"]
        )
        with persisted(deduped_df):
            processed_df = prune_to_batch_keys(
                changes_table.read(),
                deduped_df.select("document_key"),
                deduped_df.count(),
            )
            new_df = anti_join(deduped_df, processed_df, ["document_key"])
            changes_table.append(
                union_all(
                    [
                        _sum_matchup_counts(_extract_matchup_games(new_df)),
                        new_df.select("document_key"),
                    ]
                )
            )

    return for_each_batch(details, process_batch, lake.streams / MATCHUP_TOTALS.name)


def readiness_writer(
    details: DataFrame, timelines: DataFrame, lake: Lake
) -> DataStreamWriter:
    """Track in `READINESS` when each match's first valid detail and timeline were ingested.

    Both streams feed one aggregation with two timestamps per match. A stream-stream join would
    keep every duplicate in state, and without a watermark could not emit a match missing one side.
    """
    streams = {"detail_at": details, "timeline_at": timelines}
    arrivals = union_all(
        table.with_stated_key(raw_df, "stated_id")
        .filter("stated_id = match_id")
        .selectExpr("match_id", f"ingested_at AS {name}")
        for table, (name, raw_df) in zip(PER_MATCH_TABLES, streams.items())
    )
    readiness_df = (
        arrivals.groupBy("match_id")
        .agg(*(F.min(name).alias(name) for name in streams))
        .selectExpr(
            "*",
            """CASE WHEN detail_at >= timeline_at THEN detail_at
                WHEN detail_at < timeline_at THEN timeline_at END AS ready_at""",
            """CASE WHEN timeline_at IS NULL THEN 'waiting_for_timeline'
                WHEN detail_at IS NULL THEN 'waiting_for_detail' ELSE 'ready' END AS status""",
        )
    )
    return READINESS.writer(readiness_df, lake)


def stream_silver_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all raw details into the five match tables and return the stored participants."""
    lake = _replay_details(spark, folder, silver_writer)
    output_columns = "team_id puuid riot_id_game_name champion_id team_position win kills deaths assists"
    return lake.silver.read(PARTICIPANTS).selectExpr(
        *PARTICIPANTS.keys, *output_columns.split()
    )


def stream_matchup_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all raw details into running game and win counts per matchup and patch."""
    return MATCHUP_TOTALS.read(_replay_details(spark, folder, totals_writer))


def stream_match_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Stream details and timelines out of order and return the time each match became ready."""
    lake = Lake.scratch(spark)
    bronze = Layer.open(spark, folder)
    inboxes = [Inbox.scratch(spark, table) for table in PER_MATCH_TABLES]
    delivery_expr = assign_deliveries_unordered("match_id", "ingested_at")
    for _ in zip(
        *(
            inbox.deliveries(bronze.read(inbox.declared), delivery_expr)
            for inbox in inboxes
        )
    ):
        run_available_now(
            readiness_writer(*(inbox.stream() for inbox in inboxes), lake)
        )
    return READINESS.read(lake)


def _extract_matchup_games(documents: DataFrame) -> DataFrame:
    return (
        lane_pairs(_PLAYERS.from_documents(documents).dropna(subset="champion_id"))
        .withColumn("patch", extract_patch(F.col("game_version_a")))
        .selectExpr(
            *_MATCHUP_KEY_TYPES,
            *(f"{expr} AS {name}" for name, expr in _COUNT_EXPRS.items()),
        )
    )


def _sum_matchup_counts(counts: DataFrame, *extra_keys: str) -> DataFrame:
    return counts.groupBy(*_MATCHUP_KEY_TYPES, *extra_keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_EXPRS)
    )


def _replay_details(
    spark: SparkSession,
    folder: str,
    build_writer: Callable[[DataFrame, Lake], DataStreamWriter],
) -> Lake:
    """Replay the raw details in ingestion order, restarting the stream after each delivery."""
    lake = Lake.scratch(spark)
    inbox = Inbox.scratch(spark, MATCH_DETAILS_RAW)
    raw_df = Layer.open(spark, folder).read(MATCH_DETAILS_RAW)
    for _ in inbox.deliveries(
        raw_df, assign_deliveries_by_ingestion_time(raw_df, MATCH_DETAILS_RAW.key)
    ):
        run_available_now(build_writer(inbox.stream(), lake))
    return lake
