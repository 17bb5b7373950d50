"""Append records to a bronze table in batches of bounded size."""

from __future__ import annotations

import time
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.bronze.tables import BronzeTable
from matchlake.operators.ranking import add_row_numbers
from matchlake.plans.control import StopSignal
from matchlake.sources.lake import Layer
from matchlake.sources.run_log import RunLog


def append_batches(
    bronze: Layer,
    table: BronzeTable,
    records: DataFrame,
    log: RunLog,
    batch_size: int | None = None,
    stop: StopSignal | None = None,
) -> int:
    """Append and log batches sequentially, returning the number of rows written.

    If `batch_size` is None, all records are written as a single batch. Each batch gets its own
    ingestion timestamp, later than any already stored. `stop` is checked between batches unless
    a key spans the boundary, because a restart would skip that key's remaining records.
    """
    target, rows_written = bronze.table(table), 0
    latest_micros = target.read().selectExpr("unix_micros(max(ingested_at))").scalar()
    start_micros = F.greatest(F.lit(time.time_ns() // 1000), latest_micros + 1)
    if batch_size is None:
        rows_written = target.append(
            table.envelope(records, F.timestamp_micros(start_micros))
        )
        log.info(
            table.name, "batch_written", endpoint=table.endpoint, batch=rows_written
        )
        return rows_written
    if batch_size < 1:
        raise ValueError("batch_size must be positive")

    batched = add_row_numbers(records, [table.key]).withColumn(
        "batch", F.expr(f"row_no DIV {batch_size}")
    )
    key_col = F.col(table.key)
    batch_stats = batched.groupBy("batch").agg(
        F.count("*"), F.min(key_col), F.max(key_col)
    )
    batch_stats = {batch_id: stats for batch_id, *stats in batch_stats.collect()}
    bronze_df = table.envelope(
        batched, F.timestamp_micros(start_micros + F.col("batch")), "batch"
    )
    with closing(target.append_in_parts(bronze_df, "batch")) as written_batches:
        for batch_id in written_batches:
            row_count, _, last_key = batch_stats[batch_id]
            rows_written += row_count
            log.info(
                table.name, "batch_written", endpoint=table.endpoint, batch=row_count
            )
            if (
                stop
                and batch_id + 1 in batch_stats
                and batch_stats[batch_id + 1][1] != last_key
            ):
                stop.before_step(f"batch {batch_id + 2} of {table.name}")
    return rows_written
