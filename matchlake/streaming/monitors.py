"""Streaming monitors for the collector's request log and run logs.

By default there is no watermark, so late rows are never dropped and state is kept for every window.
Long-running streams should pass `max_delay`, such as '7 days', after which a window is finalized
and its state is evicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType

from matchlake.functions.http import TOO_MANY_REQUESTS
from matchlake.monitoring.rate_limits import DEFAULT_LIMITS, is_near_limit
from matchlake.monitoring.run_logs import filter_incidents
from matchlake.operators.schemas import struct_of
from matchlake.sources.feeds import API_CALLS, RUN_LOG_LINES
from matchlake.sources.lake import Lake, Layer
from matchlake.streaming.inbox import (
    Inbox,
    run_available_now,
    assign_deliveries_unordered,
)
from matchlake.streaming.state import LiveView

MONITOR_WINDOW_SECONDS = 120
ERROR_ALERT_THRESHOLD = 1
WARNING_ALERT_THRESHOLD = 5

RATE_WINDOWS = LiveView(
    name="rate_windows",
    keys=("run_id", "route", "window_start"),
    schema=struct_of(
        run_id=StringType(),
        route=StringType(),
        window_start=TimestampType(),
        calls=LongType(),
        rejected=LongType(),
        near_limit=BooleanType(),
    ),
)
INCIDENT_WINDOWS = LiveView(
    name="incident_windows",
    keys=("run_id", "window_start"),
    schema=struct_of(
        run_id=StringType(),
        window_start=TimestampType(),
        errors=LongType(),
        warnings=LongType(),
        first_ts=TimestampType(),
    ),
)


def rate_writer(
    calls: DataFrame, lake: Lake, max_delay: str | None = None
) -> DataStreamWriter:
    """Count calls per run and route in two-minute `RATE_WINDOWS` that slide every minute."""
    if max_delay is not None:
        calls = calls.withWatermark("requested_at", max_delay)
    window = F.window("requested_at", f"{MONITOR_WINDOW_SECONDS} seconds", "1 minute")
    windowed_counts = (
        calls.dropDuplicates(["call_id", "requested_at"])
        .groupBy("run_id", "route", window)
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.col("status_code") == TOO_MANY_REQUESTS).alias("rejected"),
        )
        .selectExpr(
            "run_id", "route", "window.start AS window_start", "calls", "rejected"
        )
        .withColumn(
            "near_limit",
            is_near_limit(F.col("calls"), DEFAULT_LIMITS[MONITOR_WINDOW_SECONDS]),
        )
    )
    return RATE_WINDOWS.writer(windowed_counts, lake)


def incident_writer(
    lines: DataFrame, lake: Lake, max_delay: str | None = None
) -> DataStreamWriter:
    """Count errors and warnings per run in five-minute tumbling `INCIDENT_WINDOWS`.

    Malformed lines are skipped.
    """
    incidents = filter_incidents(lines).dropna(subset=["run_id", "ts"])
    if max_delay is not None:
        incidents = incidents.withWatermark("ts", max_delay)
    windowed_counts = (
        incidents.groupBy("run_id", F.window("ts", "5 minutes"))
        .agg(
            F.count_if(F.col("severity") == "ERROR").alias("errors"),
            F.count_if(F.col("severity") == "WARNING").alias("warnings"),
            F.min("ts").alias("first_ts"),
        )
        .selectExpr(
            "run_id", "window.start AS window_start", "errors", "warnings", "first_ts"
        )
    )
    return INCIDENT_WINDOWS.writer(windowed_counts, lake)


def filter_alert_windows(incident_windows: DataFrame) -> DataFrame:
    return incident_windows.filter(
        (F.col("errors") >= ERROR_ALERT_THRESHOLD)
        | (F.col("warnings") >= WARNING_ALERT_THRESHOLD)
    )


def stream_rate_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the request log out of order and return every window with its `near_limit` flag."""
    lake = Lake.scratch(spark)
    inbox = Inbox.scratch(spark, API_CALLS)
    calls = Layer.open(spark, folder).read(API_CALLS)
    for _ in inbox.deliveries(calls, assign_deliveries_unordered("call_id")):
        run_available_now(rate_writer(inbox.stream(), lake))
    return RATE_WINDOWS.read(lake)


def stream_log_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the run logs out of order and return windows that reach the error or warning threshold."""
    lake = Lake.scratch(spark)
    inbox = Inbox.scratch(spark, RUN_LOG_LINES)
    lines = Layer.open(spark, folder).read(RUN_LOG_LINES)
    for _ in inbox.deliveries(lines, assign_deliveries_unordered("line_id")):
        run_available_now(incident_writer(inbox.stream(), lake))
    return filter_alert_windows(INCIDENT_WINDOWS.read(lake))
