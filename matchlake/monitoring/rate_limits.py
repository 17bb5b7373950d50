"""Measure API rate-limit usage from the collector's request log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.http import parse_rate_limits, method_key, parse_usage_counts
from matchlake.functions.numbers import MICROS_PER_SECOND, round_down
from matchlake.operators.merge import first_per_key
from matchlake.operators.running import running_total, trailing_counts
from matchlake.sources.feeds import API_CALLS
from matchlake.sources.lake import Layer

# Rate limits for a development key, as {window seconds: max calls}. They apply per run and
# route, and the collector throttles once usage reaches THROTTLE_THRESHOLD of any limit.
DEFAULT_LIMITS = {1: 20, 120: 100}
THROTTLE_THRESHOLD = 0.8

_TIME_BUCKET_MICROS = 300 * MICROS_PER_SECOND

# Longer than the span between any two dates, but does not overflow in microseconds.
_ALL_TIME_SECONDS = 10**12


def read_calls(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read `call_id` and `columns` for each API call, deduplicating redelivered records."""
    return (
        Layer.open(spark, folder).read(API_CALLS).select("call_id", *columns).distinct()
    )


def is_near_limit(used: Column, max_calls: Column | int) -> Column:
    return used / max_calls >= THROTTLE_THRESHOLD


def parse_header_usage(calls: DataFrame) -> DataFrame:
    """Parse server-reported usage from rate-limit headers, one row per call, scope and window.

    Limits and counts are paired by position after malformed entries are skipped.
    """
    unpivot_sql = (
        "stack(2, 'app', app_limit, app_count, 'method', method_limit, method_count)"
    )
    keys = ["call_id", "scope", "method_key"]
    return (
        calls.withColumn("method_key", method_key("path"))
        .selectExpr(
            "call_id", "method_key", f"{unpivot_sql} AS (scope, limits, counts)"
        )
        .withColumn("counts", parse_usage_counts("counts"))
        .select(
            *keys,
            "counts",
            F.posexplode(parse_rate_limits("limits")).alias("index", "window"),
        )
        .selectExpr(
            "call_id",
            "scope",
            "index + 1 AS window_no",
            "method_key",
            "window.*",
            "zeroifnull(get(counts, index)) AS used",
            "used / window.max_calls AS usage",
        )
        .withColumn("near_limit", is_near_limit(F.col("used"), F.col("max_calls")))
    )


def compute_throttle_waits(usage: DataFrame) -> DataFrame:
    """Return the wait required after each call: the length of its longest near-limit window.

    `usage` is the output of `parse_header_usage`. Headers do not report when a window started,
    so the wait must cover the full window.
    """
    order_by = ["-window_seconds", "scope", "window_no"]
    columns = ["call_id", "method_key", "window_seconds", "scope", "max_calls", "used"]
    longest_windows = first_per_key(
        usage.filter("near_limit"), ["call_id"], order_by, columns
    )
    return longest_windows.withColumnRenamed("window_seconds", "wait_seconds")


def app_sliding_usage(
    calls: DataFrame, limits: Mapping[int, int] = DEFAULT_LIMITS
) -> DataFrame:
    """Count calls per run and route in the sliding windows ending at each call."""
    count_columns = {seconds: f"calls_{seconds}s" for seconds in limits}
    window_micros = {
        name: seconds * MICROS_PER_SECOND for seconds, name in count_columns.items()
    }
    near_limit_flags = F.array(
        *(
            is_near_limit(F.col(count_columns[seconds]), limits[seconds])
            for seconds in limits
        )
    )
    with_counts = trailing_counts(
        calls, ["run_id", "route"], F.unix_micros("requested_at"), window_micros
    )
    return with_counts.select(
        *calls.columns,
        *window_micros,
        F.array_max(near_limit_flags).alias("near_limit"),
    )


def method_sliding_usage(calls: DataFrame) -> DataFrame:
    """Compute peak load and near-limit calls per run, route, endpoint class and reported limit.

    Windows can be arbitrarily long, so load is derived from a single running total: the
    cumulative call count at the window's end minus the count at its start.
    """
    keys = ["run_id", "route", "method_key"]
    limit_columns = ["max_calls", "window_seconds"]
    calls_per_timestamp = (
        calls.withColumns(
            {"method_key": method_key("path"), "at": F.unix_micros("requested_at")}
        )
        .groupBy(*keys, "at", "method_limit")
        .agg(F.count("*").alias("calls"))
    )
    windows = calls_per_timestamp.select(
        "*",
        F.posexplode_outer(F.array_distinct(parse_rate_limits("method_limit"))).alias(
            "index", "w"
        ),
    )
    window_start = (
        f"at - least(w.window_seconds, {_ALL_TIME_SECONDS}) * {MICROS_PER_SECOND}"
    )
    boundaries = windows.selectExpr(
        *keys,
        "at",
        "calls",
        "w.*",
        f"""stack(2, at, 1, IF(index > 0, 0, calls), {window_start}, -1, 0L)
            AS (edge, direction, arrivals)""",
    ).filter("direction = 1 OR max_calls IS NOT NULL")
    time_bucket = round_down(F.col("edge"), _TIME_BUCKET_MICROS)
    totals = running_total(boundaries, keys, "edge", "arrivals", time_bucket)
    loads = (
        totals.dropna(subset=limit_columns)
        .groupBy(*keys, *limit_columns, "at")
        .agg(
            F.expr("sum(IF(direction = 1, calls, 0)) AS calls"),
            F.expr("max(total) - min(total) AS load"),
        )
    )
    near_limit_calls = F.when(
        is_near_limit(F.col("load"), F.col("max_calls")), F.col("calls")
    ).otherwise(0)
    return loads.groupBy(*keys, *limit_columns).agg(
        F.sum("calls").alias("calls"),
        F.max("load").alias("peak_load"),
        F.sum(near_limit_calls).alias("near_limit_calls"),
    )


def rate_header_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report usage for each window in every call's rate-limit headers."""
    headers = ("app_limit", "app_count", "method_limit", "method_count")
    return parse_header_usage(read_calls(spark, folder, "path", *headers))


def rate_throttle_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Report the calls that trigger throttling, with the wait time and the limit responsible."""
    return compute_throttle_waits(rate_header_usage(spark, folder))


def rate_app_sliding_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report sliding-window usage per call, flagging 80% or more of any default limit."""
    return app_sliding_usage(
        read_calls(spark, folder, "run_id", "route", "requested_at")
    )


def rate_method_sliding_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each endpoint class's sliding-window usage against the limits in its headers."""
    columns = ("run_id", "route", "requested_at", "path", "method_limit")
    return method_sliding_usage(read_calls(spark, folder, *columns))
