"""Exact substring deduplication using a sparse, distributed suffix array.

Only suffixes that start at minimisers are sorted, so every copy of a long duplicate contains one at
the same offset. Spark buckets the suffixes by prefix. Within a bucket they are sorted forwards and
backwards from the anchor; two windows are equal if and only if they fall in the same longest common
prefix (LCP) interval in both orders.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matchlake.llm import arrays, repeats
from matchlake.llm.repeats import AnchorSegments, RepeatSearch, Units
from matchlake.llm.steps import Batches, Columns, map_batches
from matchlake.llm.suffix_sort import SuffixArray, sort_suffixes
from matchlake.llm.tables import select_document_texts, read_table

_POSITION_MASK = np.uint64(2**32 - 1)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = False,
    bucket_rows: int = repeats.BUCKET_ROWS,
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that also occurs at another position.

    Returns one row per document: doc_id, n_bytes, spans (maximal removed runs, end exclusive), kept
    (the remaining bytes) and text (the same, minus any character split by a span). Matches never
    cross document boundaries, may overlap, and are found in the original input. All occurrences are
    removed, even within a single document; with `keep_first`, those in the document with the lowest
    id are kept. Null text is treated as empty, long texts are never truncated, and an empty input
    produces an empty result.
    """
    search = RepeatSearch(SuffixMatcher(min_bytes), keep_first, bucket_rows)
    schema = f"doc_id long, n_bytes long, spans {repeats.SPANS_TYPE}, kept binary, mended string"
    return map_batches(
        search.with_spans(select_document_texts(docs)), _remove_byte_spans, schema
    ).selectExpr(
        "doc_id", "n_bytes", "spans", "kept", "coalesce(mended, string(kept)) AS text"
    )


def repeated_byte_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report counts and a checksum per document after removing all repeated 200-byte substrings."""
    return remove_repeated_bytes(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


@dataclass(frozen=True)
class SuffixMatcher:
    """Matches byte windows, anchoring each on its minimiser.

    The minimiser is the n-gram with the lowest hash (leftmost on ties), where n is a third of the window.
    """

    window: int

    def units(self, texts: pa.Array) -> Units:
        data, bounds = arrays.text_bytes(texts)
        return Units(data, np.arange(len(data) + 1, dtype=np.uint32), bounds)

    def pieces(self, units: Units) -> AnchorSegments:
        ngram_size = -(-self.window // 3)
        hashes = arrays.rolling_hashes(units.data, ngram_size)
        ranks = hashes & ~_POSITION_MASK | units.edges[: len(hashes)]
        min_ranks = arrays.sliding_minimum(ranks, self.window - ngram_size + 1)
        text_index, start, end = repeats.anchor_runs(
            min_ranks, units.bounds, self.window
        )
        anchor = (min_ranks[start] & _POSITION_MASK).view(np.int64)
        return AnchorSegments(
            text_index, start, end, anchor, hashes[anchor].view(np.int64)
        )

    def window_classes(
        self, contexts: Units, anchor_offsets: np.ndarray, bucket_bounds: np.ndarray
    ) -> np.ndarray:
        data = contexts.data
        starts = contexts.bounds[:-1]
        ends = contexts.bounds[1:]
        anchors = starts + anchor_offsets
        forward_suffixes = sort_suffixes(data, anchors, ends, bucket_bounds)
        backward_suffixes = sort_suffixes(
            data[::-1], len(data) - anchors, len(data) - starts, bucket_bounds
        )
        row, window_start = repeats.window_starts(contexts.bounds, self.window)
        left_length = anchors[row] - window_start
        left_ids = _lcp_interval_ids(backward_suffixes, row, left_length)
        right_ids = _lcp_interval_ids(forward_suffixes, row, self.window - left_length)
        window_keys = np.ravel_multi_index(
            (left_length, left_ids, right_ids),
            (self.window, len(anchor_offsets), len(anchor_offsets)),
        )
        return pa.array(window_keys).dictionary_encode().indices.to_numpy()


def _lcp_interval_ids(
    suffixes: SuffixArray, row: np.ndarray, depth: np.ndarray
) -> np.ndarray:
    """Return the LCP interval id of each suffix in `row`, grouping by the first `depth` bytes."""
    is_interval_start = suffixes.common[:, None] < np.arange(depth.max() + 1)
    return (
        np.cumsum(is_interval_start, axis=0, dtype=np.int32)[
            np.argsort(suffixes.order)[row], depth
        ]
        - 1
    )


def _remove_byte_spans(batches: Batches) -> Columns:
    def remove_spans(text: bytes, raw_spans: list[dict] | None) -> tuple:
        spans = repeats.merge_spans(raw_spans)
        parts = repeats.split_around_spans(text, spans)
        decoded_text = (
            "".join(part.decode(errors="ignore") for part in parts) if spans else None
        )
        return len(text), spans, b"".join(parts), decoded_text

    for batch in arrays.rebatch_by_text_size(batches):
        rows = map(remove_spans, batch["text"].to_pylist(), batch["spans"].to_pylist())
        yield batch["doc_id"], *zip(*rows)
