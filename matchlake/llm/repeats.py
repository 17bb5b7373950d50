"""Distributed search for duplicate windows, shared by byte-level and word-level deduplication.

A matcher assigns each window a content-defined anchor, so equal windows hash to the same bucket.
Adjacent windows usually share an anchor and are shuffled together as one text segment, called the
context. Anchors are counted first, and text is shuffled only for those that occur more than once.

Buckets too large for one task are salted into partitions. Each partition resolves its local
duplicates and forwards one copy of each context to the next round, split into narrower segments
whose bucket keys hash more of the text. Splitting ends at single windows, so the result is exact
regardless of skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm import arrays
from matchlake.llm.steps import (
    Batches,
    Columns,
    map_batches,
    split_by_bloom_filter,
    checkpoint_and_count,
    with_group_aggregates,
)

BUCKET_ROWS = 4096
SPANS_TYPE = "array<struct<start: long, end: long>>"

# A row covers `length` units at each offset in `starts`. Rows with a context are unresolved
# segments, kept only for comparison if `starts` is empty. Rows without one are spans to remove.
_COLUMN_TYPES = {
    "doc_id": "long",
    "starts": "array<long>",
    "length": "long",
    "bucket": "long",
    "size": "long",
    "lead": "long",
    "context": "binary",
}
_ROW_SCHEMA = ", ".join(map(" ".join, _COLUMN_TYPES.items()))
_NARROWING = 6


class Units(NamedTuple):
    """Texts as sequences of units (bytes or words): unit i is `data[edges[i]:edges[i + 1]]`."""

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    def between(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return arrays.byte_ranges(self.data, self.edges[starts], self.edges[ends])


class AnchorSegments(NamedTuple):
    """Ranges of units whose windows all have the same anchor."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    bucket: np.ndarray

    def take(self, indexer: np.ndarray) -> AnchorSegments:
        return AnchorSegments(*(column[indexer] for column in self))


class Matcher(Protocol):
    """Strategy for bucketing and matching equal windows of `window` units."""

    window: int

    def units(self, texts: pa.Array) -> Units: ...

    def pieces(self, units: Units) -> AnchorSegments: ...

    def window_classes(
        self, contexts: Units, anchor_offsets: np.ndarray, bucket_bounds: np.ndarray
    ) -> np.ndarray:
        """Return a small equivalence class id per context window, shared only by equal windows.

        `anchor_offsets` counts the units before each anchor; `bucket_bounds` delimits the buckets.
        """


def window_starts(bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start position of every window."""
    counts = np.maximum(np.diff(bounds) - window + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), arrays.concat_ranges(
        bounds[:-1], counts
    )


def anchor_runs(
    anchors: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return (text index, start, end) for each run of windows that share a text and an anchor."""
    limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    splits, _ = arrays.distinct_counts(
        np.concatenate([arrays.run_bounds(anchors), bounds, limits])
    )
    text_index = np.searchsorted(bounds, splits[:-1], "right") - 1
    in_bounds = splits[:-1] < limits[text_index]
    return (
        text_index[in_bounds],
        splits[:-1][in_bounds],
        splits[1:][in_bounds] + window - 1,
    )


def merge_spans(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Merge a document's overlapping or adjacent spans and return them sorted by start."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def split_around_spans(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return [text[start:end] for start, end in zip(edges[::2], edges[1::2])]


@dataclass(frozen=True)
class RepeatSearch:
    """Find duplicate windows or, with `keep_first`, only those that also occur in a lower doc_id.

    `bucket_rows` controls task size and does not affect the result.
    """

    matcher: Matcher
    keep_first: bool
    bucket_rows: int = BUCKET_ROWS

    def __post_init__(self) -> None:
        if self.matcher.window < 1 or self.bucket_rows < 2:
            raise ValueError("a window needs one unit and a bucket two rows at least")

    def with_spans(self, texts: DataFrame) -> DataFrame:
        """Add the unmerged `spans` of duplicate windows to (doc_id, text); null if there are none."""
        segments = map_batches(
            self._with_shared_anchors(texts), self._cut_pieces, _ROW_SCHEMA
        )
        spans_by_round, width = [], self.matcher.window
        while True:
            width = -(-width // _NARROWING)
            result, _ = checkpoint_and_count(
                map_batches(
                    self._dealt(segments), self._judge, _ROW_SCHEMA, width=width
                )
            )
            spans_by_round.append(result.filter("context IS NULL"))
            unresolved = result.filter("context IS NOT NULL").drop("size")
            if unresolved.isEmpty():
                break
            segments = with_group_aggregates(
                unresolved, ["bucket"], "doc_id", "count(*) AS size", having="size > 1"
            )
        span_rows = reduce(DataFrame.union, spans_by_round)
        span_expr = "struct(starts[0] AS start, starts[0] + length AS end)"
        spans = span_rows.groupBy("doc_id").agg(
            F.expr(f"collect_list({span_expr}) AS spans")
        )
        candidates, unaffected = split_by_bloom_filter(texts, span_rows)
        return candidates.join(spans, "doc_id", "left").unionByName(
            unaffected, allowMissingColumns=True
        )

    def _with_shared_anchors(self, texts: DataFrame) -> DataFrame:
        """Return the texts that contain a repeated anchor, with those anchors' bucket sizes."""
        schema = "doc_id long, bucket long, uses long"
        anchors, _ = checkpoint_and_count(
            map_batches(texts, self._count_anchors, schema)
        )
        anchors_with_size = with_group_aggregates(
            anchors, ["bucket"], "doc_id", "sum(uses) AS size", having="size > 1"
        )
        shared_anchors, _ = checkpoint_and_count(anchors_with_size.drop("uses"))
        anchors_by_doc = shared_anchors.groupBy("doc_id").agg(
            F.expr("collect_list(struct(bucket, size)) AS shared")
        )
        candidates, _ = split_by_bloom_filter(texts, shared_anchors)
        return candidates.join(anchors_by_doc, "doc_id")

    def _dealt(self, segments: DataFrame) -> DataFrame:
        salt = F.expr(f"pmod(xxhash64(doc_id), ceil(size / {self.bucket_rows}))")
        salted = segments.withColumn("part", salt).repartition("bucket", "part")
        return salted.sortWithinPartitions("bucket", "part")

    def _count_anchors(self, batches: Batches) -> Columns:
        for batch in arrays.rebatch_by_text_size(batches):
            segments = self.matcher.pieces(self.matcher.units(batch["text"]))
            runs = arrays.run_bounds(segments.text, segments.bucket)
            first = segments.take(runs[:-1])
            yield batch["doc_id"].take(first.text), first.bucket, np.diff(runs)

    def _cut_pieces(self, batches: Batches) -> Columns:
        """Extract the contexts of shared anchors, deduplicating each batch before the shuffle."""
        for batch in arrays.rebatch_by_text_size(batches):
            units = self.matcher.units(batch["text"])
            segments = self.matcher.pieces(units)
            buckets, sizes = batch["shared"].flatten().flatten()
            sizes = (
                sizes.take(pc.index_in(segments.bucket, buckets))
                .fill_null(0)
                .to_numpy()
            )
            segments = segments.take(sizes > 0)
            sizes = sizes[sizes > 0]
            columns = [
                batch["doc_id"].take(segments.text),
                _singleton_lists(segments.start - units.bounds[segments.text]),
                segments.end - segments.start,
                segments.bucket,
                sizes,
                segments.anchor - segments.start,
                units.between(segments.start, segments.end),
            ]
            duplicate_spans, distinct = self._settle_copies(
                pa.record_batch(columns, list(_COLUMN_TYPES))
            )
            yield from (duplicate_spans, distinct.columns)

    def _judge(self, batches: Batches, width: int) -> Columns:
        for batch in arrays.rebatch_by_group(
            batches, ["bucket", "part"], self.bucket_rows
        ):
            batch = batch.select(list(_COLUMN_TYPES))
            yield batch.filter(batch["context"].is_null()).columns
            duplicate_spans, batch = self._settle_copies(
                batch.filter(batch["context"].is_valid())
            )
            yield duplicate_spans
            sizes = np.diff(arrays.run_bounds(arrays.column_to_numpy(batch, "bucket")))
            if candidates := batch.filter(np.repeat(sizes > 1, sizes)):
                yield self._repeated_windows(candidates)
            if skewed_rows := batch.filter(
                arrays.column_to_numpy(batch, "size") > self.bucket_rows
            ):
                yield self._narrowed(skewed_rows, width)

    def _is_repeat(self, classes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        if not self.keep_first:
            return np.bincount(classes)[classes] > 1
        min_doc_ids = np.full(len(classes), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, classes, doc_ids)
        return doc_ids > min_doc_ids[classes]

    def _settle_copies(self, batch: pa.RecordBatch) -> tuple[list, pa.RecordBatch]:
        """Return the spans of exact duplicate contexts, and one row per distinct context.

        The retained row has the lowest doc_id and collects all of the context's unresolved starts.
        """
        doc_ids = arrays.column_to_numpy(batch, "doc_id")
        classes = batch["context"].dictionary_encode().indices.to_numpy()
        is_duplicate = self._is_repeat(classes, doc_ids)
        duplicates = np.flatnonzero(is_duplicate)
        duplicate_spans = _build_span_rows(
            batch, duplicates, 0, arrays.column_to_numpy(batch, "length")[duplicates]
        )

        order = np.lexsort((doc_ids, classes))
        representatives = order[arrays.run_bounds(classes[order])[:-1]]
        unresolved = order[~is_duplicate[order]]
        starts = batch["starts"].take(unresolved)
        class_bounds = np.searchsorted(
            classes[unresolved], np.arange(len(representatives) + 1)
        )
        merged_starts = pa.ListArray.from_arrays(
            starts.offsets.take(class_bounds), starts.values
        )
        distinct = batch.take(representatives).set_column(1, "starts", merged_starts)
        return duplicate_spans, distinct

    def _repeated_windows(self, batch: pa.RecordBatch) -> list:
        contexts = self.matcher.units(batch["context"])
        bucket_bounds = arrays.run_bounds(arrays.column_to_numpy(batch, "bucket"))
        classes = self.matcher.window_classes(
            contexts, arrays.column_to_numpy(batch, "lead"), bucket_bounds
        )
        row, position = window_starts(contexts.bounds, self.matcher.window)
        is_duplicate = self._is_repeat(
            classes, arrays.column_to_numpy(batch, "doc_id")[row]
        )
        row = row[is_duplicate]
        position = position[is_duplicate]
        runs = arrays.run_bounds(row, position - np.arange(len(position)))
        row = row[runs[:-1]]
        position = position[runs[:-1]]
        length = np.diff(runs) + self.matcher.window - 1
        return _build_span_rows(batch, row, position - contexts.bounds[row], length)

    def _narrowed(self, batch: pa.RecordBatch, width: int) -> list:
        """Split contexts into bands of `width` windows, counted back from the anchor, and rebucket.

        Equal windows get the same band and the same overlap (the text common to a band's windows).
        """
        window = self.matcher.window
        contexts = self.matcher.units(batch["context"])
        anchors = contexts.bounds[:-1] + arrays.column_to_numpy(batch, "lead")
        row, position = window_starts(contexts.bounds, window)
        band = (anchors[row] - position) // width
        runs = arrays.run_bounds(row, band)
        row = row[runs[:-1]]
        position = position[runs[:-1]]
        band = band[runs[:-1]]
        length = np.diff(runs) + window - 1
        overlap_start = anchors[row] - band * width
        overlap_range = (
            contexts.edges[overlap_start],
            contexts.edges[overlap_start + window - width + 1],
        )
        bucket = arrays.hash_combine(
            arrays.range_hashes(contexts.data, *overlap_range), band
        )
        return [
            batch["doc_id"].take(row),
            _shifted_starts(batch, row, position - contexts.bounds[row]),
            length,
            bucket.view(np.int64),
            pa.nulls(len(row)),
            anchors[row] - position,
            contexts.between(position, position + length),
        ]


def _singleton_lists(starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(starts) + 1), starts)


def _shifted_starts(
    batch: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray | int
) -> pa.ListArray:
    starts = batch["starts"].take(rows)
    shifts = np.repeat(np.broadcast_to(offsets, len(rows)), starts.value_lengths())
    return pa.ListArray.from_arrays(starts.offsets, starts.values.to_numpy() + shifts)


def _build_span_rows(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    offsets: np.ndarray | int,
    lengths: np.ndarray,
) -> list:
    """Build span rows for ranges within contexts, merging spans that extend the previous one."""
    start_lists = _shifted_starts(batch, rows, offsets)
    parent_indices = start_lists.value_parent_indices().to_numpy()
    doc_ids = arrays.column_to_numpy(batch, "doc_id")[rows[parent_indices]]
    starts = start_lists.values.to_numpy()
    order = np.lexsort((starts, doc_ids))
    doc_ids, starts, ends = (
        doc_ids[order],
        starts[order],
        (starts + lengths[parent_indices])[order],
    )
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (ends[1:] < ends[:-1])
    runs = arrays.run_bounds(doc_ids, np.cumsum(is_new_span))
    doc_ids = doc_ids[runs[:-1]]
    starts = starts[runs[:-1]]
    ends = ends[runs[1:] - 1]
    nulls = pa.nulls(len(starts))
    return [
        doc_ids,
        _singleton_lists(starts),
        ends - starts,
        doc_ids,
        np.ones_like(starts),
        nulls,
        nulls,
    ]
