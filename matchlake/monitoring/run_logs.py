"""Queries over JSON Lines run logs written by the collector and by this library."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from matchlake.functions.json import parse_document
from matchlake.operators.schemas import dataframe_from_literals, struct_of
from matchlake.sources.feeds import RUN_LOG_LINES
from matchlake.sources.lake import Layer
from matchlake.sources.run_log import REQUIRED_FIELDS

INCIDENT_SEVERITIES = ("WARNING", "ERROR")
LOG_SCHEMA = struct_of(**dict.fromkeys(REQUIRED_FIELDS, StringType()))

_METRICS_SCHEMA = struct_of(
    batch=LongType(), chunk_rows=LongType(), wait_seconds=DoubleType()
)
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `run_log_lines` table in `folder`, falling back to all `.jsonl` files under it.

    Line IDs generated when reading files are unique only within a single query.
    """
    layer = Layer.open(spark, folder)
    if layer.has(RUN_LOG_LINES):
        return layer.read(RUN_LOG_LINES)
    raw_df = spark.read.text(folder, recursiveFileLookup=True, pathGlobFilter="*.jsonl")
    return raw_df.selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_path",
        "value AS line",
    )


def parse_lines(lines: DataFrame, schema: StructType = LOG_SCHEMA) -> DataFrame:
    """Parse log lines with `schema`, cast `ts` to a timestamp and add an `is_readable` flag."""
    ts = F.col("ts")
    return (
        lines.withColumn("entry", F.explode_outer(parse_document("line", schema)))
        .selectExpr(
            "line_id", "file_path", "entry IS NOT NULL AS is_readable", "entry.*"
        )
        .withColumn(
            "ts", F.when(ts.rlike(_ISO_TIMESTAMP_PATTERN), ts.try_cast("timestamp"))
        )
    )


def filter_incidents(
    lines: DataFrame,
    severities: Sequence[str] = INCIDENT_SEVERITIES,
    endpoint: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Filter log lines by severity and, optionally, by endpoint and time range [since, until)."""
    incidents_df = parse_lines(lines).filter(F.col("severity").isin(*severities))
    if endpoint is not None:
        incidents_df = incidents_df.filter(F.col("endpoint") == endpoint)
    if since is not None:
        incidents_df = incidents_df.filter(F.col("ts") >= since)
    if until is not None:
        incidents_df = incidents_df.filter(F.col("ts") < until)
    return incidents_df.select("line_id", *REQUIRED_FIELDS)


def summarize_log_files(lines: DataFrame) -> DataFrame:
    """Aggregate lines, incidents, rows written, throttle time and unfinished stages per file."""
    metrics = {
        "lines": "count(*)",
        "unreadable_lines": "count_if(NOT is_readable)",
        "warnings": "count_if(severity = 'WARNING')",
        "errors": "count_if(severity = 'ERROR')",
        "rows_written": """zeroifnull(sum(CASE event_type
            WHEN 'batch_written' THEN batch WHEN 'silver_chunk_written' THEN chunk_rows END))""",
        "throttle_seconds": """zeroifnull(
            sum(wait_seconds) FILTER (WHERE event_type = 'rate_limit.throttle'))""",
        "unfinished_stages": """greatest(
            count_if(event_type = 'stage_start') - count_if(event_type = 'stage_complete'), 0)""",
        "first_ts": "min(ts)",
        "last_ts": "max(ts)",
    }
    entries_df = parse_lines(lines, StructType([*LOG_SCHEMA, *_METRICS_SCHEMA]))
    agg_exprs = (F.expr(sql).alias(name) for name, sql in metrics.items())
    return entries_df.groupBy("file_path").agg(*agg_exprs)


def reconstruct_run_status(
    spark: SparkSession, run_folder: str, table_names: Sequence[str]
) -> DataFrame:
    """Derive each table's `status` and, if complete, its rows written from one run's logs."""
    schema = StructType([*LOG_SCHEMA, *struct_of(rows=LongType())])
    stages_df = (
        parse_lines(read_log_lines(spark, run_folder), schema)
        .groupBy(F.col("asset_name").alias("table_name"))
        .agg(
            F.expr("any(event_type = 'stage_start') AS has_started"),
            F.expr("any(event_type = 'stage_complete') AS has_ended"),
            F.expr(
                "sum(rows) FILTER (WHERE event_type = 'stage_complete') AS rows_written"
            ),
        )
    )
    status_expr = """CASE WHEN has_started AND has_ended THEN 'complete'
        WHEN has_started THEN 'unfinished' ELSE 'not_started' END AS status"""
    expected_df = dataframe_from_literals(
        spark, [{"table_name": name} for name in table_names]
    )
    return expected_df.join(stages_df, "table_name", "left").selectExpr(
        "table_name", status_expr, "rows_written"
    )


def run_log_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Return all warnings and errors in the run logs for post-mortem analysis."""
    return filter_incidents(read_log_lines(spark, folder))


def run_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row per run and asset."""
    return summarize_log_files(read_log_lines(spark, folder))
