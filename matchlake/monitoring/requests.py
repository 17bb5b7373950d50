"""Reports on request retry outcomes and API call latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.http import (
    AUTH_FAILURES,
    FIRST_SERVER_ERROR,
    TOO_MANY_REQUESTS,
    is_retryable,
    method_key,
)
from matchlake.functions.numbers import quantile_sketch, utc_date
from matchlake.monitoring.rate_limits import read_calls

# The collector's retry policy.
MAX_ATTEMPTS = 5
MAX_BACKOFF_SECONDS = 60.0
DEFAULT_RETRY_AFTER = 1.0

_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)\s*\z"


def summarize_retries(calls: DataFrame) -> DataFrame:
    """Return each request's attempt count, final outcome and total backoff implied by failures."""
    status = F.col("status_code")
    attempt = F.col("attempt")
    retry_after = F.col("retry_after")
    retryable = is_retryable(status, F.col("content_type"))
    retry_delay = F.when(
        retry_after.rlike(_DECIMAL_PATTERN), retry_after.try_cast("double")
    )
    backoff = (
        F.when(
            status == TOO_MANY_REQUESTS,
            F.coalesce(retry_delay, F.lit(DEFAULT_RETRY_AFTER)),
        )
        .when(retryable, F.least(F.pow(2, attempt - 1.0), F.lit(MAX_BACKOFF_SECONDS)))
        .otherwise(0.0)
    )
    outcome = (
        F.when(status.isNull(), "no_response")
        .when(status.isin(*AUTH_FAILURES), "auth_failure")
        .when(retryable & (attempt >= MAX_ATTEMPTS), "exhausted")
        .when(retryable, "abandoned")
        .otherwise("returned")
    )
    attempt_result = F.struct(status.alias("last_status"), outcome.alias("outcome"))
    return (
        calls.groupBy("request_id")
        .agg(
            F.count("*").alias("attempts"),
            F.max_by(attempt_result, F.struct("attempt", "call_id")).alias("ending"),
            F.sum(backoff).alias("backoff_seconds"),
        )
        .select("request_id", "attempts", "ending.*", "backoff_seconds")
    )


def summarize_endpoint_latency(calls: DataFrame) -> DataFrame:
    """Compute exact counts and approximate p50 and p95 latency per UTC day and endpoint class."""
    status = F.col("status_code")
    call_date = utc_date(F.col("requested_at"))
    endpoint = method_key("path")
    return (
        calls.groupBy(call_date.alias("call_date"), endpoint.alias("method_key"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(status == TOO_MANY_REQUESTS).alias("rejected"),
            F.count_if(status >= FIRST_SERVER_ERROR).alias("server_errors"),
            quantile_sketch("latency_ms", [0.5, 0.95]).alias("latency"),
        )
        .selectExpr(
            "* EXCEPT (latency)", "latency[0] AS p50_ms", "latency[1] AS p95_ms"
        )
    )


def request_retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the final outcome of each request under the retry policy."""
    columns = ("request_id", "attempt", "status_code", "content_type", "retry_after")
    return summarize_retries(read_calls(spark, folder, *columns))


def approx_endpoint_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily call counts, failures and latency quantiles per endpoint class."""
    columns = ("requested_at", "path", "status_code", "latency_ms")
    return summarize_endpoint_latency(read_calls(spark, folder, *columns))
