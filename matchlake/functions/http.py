"""The collector's rules for HTTP responses, paths and rate-limit headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = 200
AUTH_FAILURES = (401, 403)
TOO_MANY_REQUESTS = 429
FIRST_SERVER_ERROR = 500


def is_retryable(status: Column, content_type: Column) -> Column:
    """Return true for throttling, a server error or a non-JSON 200; null if `status` is null."""
    is_json = F.coalesce(content_type.contains("application/json"), F.lit(False))
    return (
        (status == TOO_MANY_REQUESTS)
        | (status >= FIRST_SERVER_ERROR)
        | ((status == OK) & ~is_json)
    )


def is_final_response(status: Column, content_type: Column) -> Column:
    """Return true if the response is neither an auth failure nor retryable.

    A 404 counts as final so that an unknown key is not requested again.
    """
    return ~status.isin(*AUTH_FAILURES) & ~is_retryable(status, content_type)


def method_key(path: str) -> Column:
    """The endpoint class that limits apply to: '/lol/match/v5/matches/x' gives 'lol.match.v5'."""
    segments = F.slice(F.array_remove(F.split(path, "/"), ""), 1, 3)
    return F.coalesce(
        F.nullif(F.array_join(segments, "."), F.lit("")), F.lit("unknown")
    )


def parse_rate_limits(header: str) -> Column:
    """The (max_calls, window_seconds) entries of a header such as '20:1,100:120'.

    Entries that are malformed or not positive are skipped.
    """
    windows = F.transform(
        _parse_header_entries(header),
        lambda pair: F.struct(
            pair[0].alias("max_calls"), pair[1].alias("window_seconds")
        ),
    )
    return F.filter(windows, lambda w: (w["max_calls"] > 0) & (w["window_seconds"] > 0))


def parse_usage_counts(header: str) -> Column:
    """Extract the call counts from a header such as '5:1,50:120', skipping malformed entries."""
    return F.array_compact(
        F.transform(_parse_header_entries(header), lambda pair: pair[0])
    )


def _parse_header_entries(header: str) -> Column:
    """Parse each entry with exactly one colon into a pair; non-integer values become null."""
    entries = F.transform(F.split(header, ","), lambda entry: F.split(entry, ":"))
    return F.filter(entries, lambda parts: F.size(parts) == 2).try_cast(
        "array<array<bigint>>"
    )
