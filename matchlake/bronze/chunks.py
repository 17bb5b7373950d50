"""Split a bronze table into consecutive chunks in ingestion order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.numbers import MICROS_PER_SECOND, round_down
from matchlake.operators.running import running_total

Position = tuple[int, int]

_HASH_BUCKETS_PER_BATCH = 1024
_MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


@dataclass(frozen=True, order=True)
class Chunk:
    """A range of rows from position `first` to `last`, inclusive.

    A position is the ingestion timestamp in microseconds and the key's hash bucket, which allows
    a very large batch to be split across chunks. Bronze is append-only, so a chunk is unchanged
    as long as the row count within its bounds still equals `rows`.
    """

    first: Position
    last: Position
    rows: int

    @property
    def cuts(self) -> list[Position]:
        """The inclusive start and exclusive end positions."""
        return [self.first, (self.last[0], self.last[1] + 1)]

    def covers(self, other: Chunk) -> bool:
        return self.first <= other.first and other.last <= self.last

    def condition(self, key: str) -> Column:
        """Return a filter for the rows in this chunk.

        The redundant time range predicate lets the scan skip files and row groups.
        """
        return F.expr(
            f"ingested_at >= timestamp_micros({self.first[0]}L)"
            f" AND ingested_at <= timestamp_micros({self.last[0]}L)"
            f" AND {_row_position_sql(key)} BETWEEN {_position_sql(*self.first)} AND {_position_sql(*self.last)}"
        )


def split_at_boundaries(
    raw_df: DataFrame, key: str, boundaries: Iterable[Position]
) -> list[Chunk]:
    """Split rows into chunks at `boundaries`, oldest first, without reading the JSON payloads."""
    return _collect_chunks(
        _position_counts(raw_df, key),
        F.expr(_binary_search_sql(sorted(set(boundaries)))),
    )


def plan_chunks(
    raw_df: DataFrame, key: str, chunk_rows: float, at_least: int = 1
) -> list[Chunk]:
    """Split all rows into chunks of about `chunk_rows` rows, oldest first.

    Regardless of skew, `at_least` is the minimum chunk count, given enough distinct positions.
    """
    if chunk_rows <= 0:
        raise ValueError("chunk_rows must be positive")
    counts = (
        _position_counts(raw_df, key)
        .groupBy("position")
        .agg(F.sum("rows").alias("rows"))
    )
    totals = running_total(
        counts,
        [],
        "position",
        "rows",
        round_down(F.col("position.micros"), _MICROS_PER_HOUR),
    )
    chunks = _collect_chunks(
        totals, F.floor((F.col("total") - F.col("rows")) / chunk_rows)
    )
    while len(chunks) < at_least and (
        splittable := [c for c in chunks if c.first != c.last]
    ):
        largest = max(splittable, key=lambda chunk: chunk.rows)
        chunks = split_at_boundaries(
            raw_df, key, [largest.last, *(chunk.first for chunk in chunks)]
        )
    return chunks


def find_unchanged_chunks(
    loaded: Sequence[Chunk], segments: Sequence[Chunk], chunk_rows: float
) -> list[Chunk]:
    """Return the `loaded` chunks that have received no new rows.

    `segments` is the current table, split at those chunks' bounds by `split_at_boundaries`.
    Adjacent chunks are merged up to `chunk_rows` to keep the list short after many small loads.
    """
    unchanged = [
        c for c in loaded if sum(s.rows for s in segments if c.covers(s)) == c.rows
    ]
    merged, prev_is_loaded = [], False
    for segment in segments:
        is_loaded = any(chunk.covers(segment) for chunk in unchanged)
        if (
            is_loaded
            and prev_is_loaded
            and merged[-1].rows + segment.rows <= chunk_rows
        ):
            merged[-1] = Chunk(
                merged[-1].first, segment.last, merged[-1].rows + segment.rows
            )
        elif is_loaded:
            merged.append(segment)
        prev_is_loaded = is_loaded
    return merged


def _position_counts(raw_df: DataFrame, key: str) -> DataFrame:
    return raw_df.selectExpr(f"{_row_position_sql(key)} AS position", "1L AS rows")


def _collect_chunks(counts: DataFrame, chunk_id: Column) -> list[Chunk]:
    groups = counts.groupBy(chunk_id.alias("number"))
    bounds = groups.agg(F.min("position"), F.max("position"), F.sum("rows")).collect()
    return sorted(
        Chunk(tuple(first), tuple(last), row_count)
        for _, first, last, row_count in bounds
    )


def _binary_search_sql(boundaries: Sequence[Position], offset: int = 0) -> str:
    """Build SQL that counts the sorted `boundaries` at or before `position` by binary search."""
    if not boundaries:
        return f"{offset}L"
    middle = len(boundaries) // 2
    left_sql = _binary_search_sql(boundaries[:middle], offset)
    right_sql = _binary_search_sql(boundaries[middle + 1 :], offset + middle + 1)
    return (
        f"IF(position < {_position_sql(*boundaries[middle])}, {left_sql}, {right_sql})"
    )


def _row_position_sql(key: str) -> str:
    return _position_sql(
        "unix_micros(ingested_at)", f"pmod(hash({key}), {_HASH_BUCKETS_PER_BATCH})"
    )


def _position_sql(micros: int | str, bucket: int | str) -> str:
    return f"struct(bigint({micros}) AS micros, {bucket} AS share)"
