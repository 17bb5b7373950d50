"""Schemas of the collector's feeds: API responses, the request log and run logs."""

from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from matchlake.operators.schemas import struct_of
from matchlake.sources.lake import PlainTable

# One row per delivery of a response; rows with the same response_id are duplicates.
API_RESPONSES = PlainTable(
    "api_responses",
    struct_of(
        response_id=LongType(),
        received_at=TimestampType(),
        region=StringType(),
        path=StringType(),
        status_code=IntegerType(),
        content_type=StringType(),
        body=StringType(),
    ),
)

# One row per delivery of an HTTP attempt record; rows with the same call_id are duplicates.
API_CALLS = PlainTable(
    "api_calls",
    struct_of(
        call_id=LongType(),
        request_id=LongType(),
        run_id=StringType(),
        route=StringType(),
        requested_at=TimestampType(),
        path=StringType(),
        attempt=IntegerType(),
        status_code=IntegerType(),
        content_type=StringType(),
        latency_ms=IntegerType(),
        app_limit=StringType(),
        app_count=StringType(),
        method_limit=StringType(),
        method_count=StringType(),
        retry_after=StringType(),
    ),
)

# One row per unparsed line of a run's log files.
RUN_LOG_LINES = PlainTable(
    "run_log_lines",
    struct_of(line_id=LongType(), file_path=StringType(), line=StringType()),
)
