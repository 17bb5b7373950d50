"""Streaming ingestion of API responses into the bronze layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from matchlake.bronze.backlog import union_bronze_tables
from matchlake.bronze.landing import first_answers
from matchlake.bronze.tables import PER_MATCH_TABLES, PER_PLAYER_TABLES, BronzeTable
from matchlake.session import run_concurrently
from matchlake.sources.feeds import API_RESPONSES
from matchlake.sources.lake import Lake, Layer
from matchlake.streaming.inbox import (
    Inbox,
    run_available_now,
    for_each_batch,
    assign_deliveries_unordered,
)

LANDED_TABLES = (*PER_PLAYER_TABLES, *PER_MATCH_TABLES)


def landing_writer(responses: DataFrame, lake: Lake) -> DataStreamWriter:
    """Store the first accepted response for each player and match key.

    Responses are deduplicated against the target tables, so the stream is stateless and
    duplicates are detected however late they arrive.
    """

    def ingest_table(batch_df: DataFrame, table: BronzeTable) -> int:
        records = table.envelope(first_answers(batch_df, table))
        return lake.bronze.table(table).insert_absent(records, [table.key])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            {t.name: partial(ingest_table, batch_df, t) for t in LANDED_TABLES},
        )

    return for_each_batch(responses, process_batch, lake.streams / "landing")


def stream_bronze_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all responses into empty bronze tables, restarting after each delivery.

    Returns every stored key with its row count, which is always 1.
    """
    lake = Lake.scratch(spark)
    inbox = Inbox.scratch(spark, API_RESPONSES)
    responses = Layer.open(spark, folder).read(API_RESPONSES)
    for _ in inbox.deliveries(responses, assign_deliveries_unordered("response_id")):
        run_available_now(landing_writer(inbox.stream(), lake))
    return (
        union_bronze_tables(lake.bronze, LANDED_TABLES)
        .groupBy("table_name", "record_key")
        .agg(F.count("*").alias("copies"), F.min("status_code").alias("status_code"))
    )
