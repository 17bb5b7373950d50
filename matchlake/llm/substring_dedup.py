"""Cross-document passage deduplication using recompression.

Each window of words is anchored on one high-level symbol determined only by the words it contains.
Identical windows have the same anchor, so Spark only has to count symbols to find candidate
duplicates. The windows around each shared symbol are then verified word for word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import arrays, repeats
from matchlake.llm.recompression import Symbols, recompress
from matchlake.llm.repeats import AnchorSegments, RepeatSearch, Units
from matchlake.llm.steps import Batches, Columns, map_batches
from matchlake.llm.tables import select_document_texts, read_table

# Candidate anchors are ranked by shortfall from the target length in words, then hash, then creation order.
_SHORTFALL_SHIFT = 58
_NAME_SHIFT = 32
_LONGEST_WANTED = 63
_INDEX_MASK = np.uint64(2**_NAME_SHIFT - 1)

# Each round merges a quarter of the adjacent pairs, so the mean symbol length grows by this factor.
_GROWTH = 4 / 3


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, bucket_rows: int = repeats.BUCKET_ROWS
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a lower id.

    Returns one row per document: doc_id, n_words, n_removed, spans (maximal runs of removed words,
    end exclusive) and text (the remaining words with their original spacing). Words are split on
    ASCII whitespace and windows are matched against the original input. Duplicates within a single
    document are kept. Null text is treated as empty, long texts are never truncated, and an empty
    input produces an empty result.
    """
    search = RepeatSearch(
        SymbolMatcher(window), keep_first=True, bucket_rows=bucket_rows
    )
    schema = f"doc_id long, n_words long, n_removed long, spans {repeats.SPANS_TYPE}, text binary"
    deduplicated = map_batches(
        search.with_spans(select_document_texts(docs)), _remove_word_spans, schema
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report word counts and a checksum per document after deduplicating 50-word passages."""
    normalised_text = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


@dataclass(frozen=True)
class SymbolMatcher:
    """Matches word windows, anchoring each on a symbol that depends only on words inside the window.

    Symbols spanning at least a sixth of the window are preferred because they are rare. A window
    with no long symbol, such as one inside a run of repeats, falls back to one of its words.
    """

    window: int

    def units(self, texts: pa.Array) -> Units:
        """Split texts into words, each followed by a single space."""
        data, bounds = arrays.text_bytes(texts)
        data = np.insert(data, bounds[1:], ord(" "))
        bounds = bounds + np.arange(len(bounds))
        keep_mask = arrays.is_non_whitespace(data)
        words = arrays.find_words(keep_mask, bounds)
        data[words.ends], keep_mask[words.ends] = ord(" "), True
        return Units(
            data[keep_mask],
            arrays.bounds_of(words.ends - words.starts + 1),
            words.bounds,
        )

    def pieces(self, units: Units) -> AnchorSegments:
        word_hashes = arrays.range_hashes(units.data, units.edges[:-1], units.edges[1:])
        if len(word_hashes) < self.window:
            return AnchorSegments(*np.empty((len(AnchorSegments._fields), 0), np.int64))
        target_length = min(max(self.window // 6, 2), _LONGEST_WANTED)
        symbols = self._long_symbols(word_hashes, target_length)
        hashes = np.concatenate([word_hashes, symbols.name])
        starts = np.concatenate([np.arange(len(word_hashes)), symbols.start])
        shortfall = np.full(len(hashes), target_length, np.uint64)
        shortfall[len(word_hashes) :] = np.maximum(
            target_length - (symbols.end - symbols.start), 0
        )
        ranks = (
            shortfall << _SHORTFALL_SHIFT
            | hashes >> (64 - _SHORTFALL_SHIFT) & ~_INDEX_MASK
        )
        ranks |= np.arange(len(hashes), dtype=np.uint64)

        min_ranks = arrays.sliding_minimum(ranks[: len(word_hashes)], self.window)
        first = np.maximum(symbols.reach_end - self.window, 0)
        last = np.minimum(symbols.reach_start, len(min_ranks) - 1)
        min_ranks = np.minimum(
            min_ranks,
            _min_covering_rank(ranks[len(word_hashes) :], first, last, len(min_ranks)),
        )
        text_index, start, end = repeats.anchor_runs(
            min_ranks, units.bounds, self.window
        )
        anchor_index = min_ranks[start] & _INDEX_MASK
        return AnchorSegments(
            text_index,
            start,
            end,
            starts[anchor_index],
            hashes[anchor_index].view(np.int64),
        )

    def window_classes(
        self, contexts: Units, anchor_offsets: np.ndarray, bucket_bounds: np.ndarray
    ) -> np.ndarray:
        _, starts = repeats.window_starts(contexts.bounds, self.window)
        return (
            contexts.between(starts, starts + self.window)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def _long_symbols(self, word_hashes: np.ndarray, target_length: int) -> Symbols:
        symbols_by_round = [
            symbols.take(
                np.flatnonzero(2 * (symbols.end - symbols.start) >= target_length)
            )
            for symbols in recompress(
                word_hashes, rounds=math.ceil(math.log(target_length, _GROWTH))
            )
        ]
        return Symbols(*map(np.concatenate, zip(*symbols_by_round)))


def _min_covering_rank(
    ranks: np.ndarray, first: np.ndarray, last: np.ndarray, size: int
) -> np.ndarray:
    """For each of `size` positions, return the minimum rank whose range [first, last] covers it.

    Works like a sparse table in reverse: each range is covered by two power-of-two blocks, and
    each block's minimum is pushed down to its two halves.
    """
    min_ranks = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    lengths = last - first + 1
    for level in reversed(range(int(lengths.max(initial=0)).bit_length())):
        block_size = 1 << level
        min_ranks[block_size:] = np.minimum(
            min_ranks[block_size:], min_ranks[:-block_size]
        )
        level_ranges = np.flatnonzero(lengths >> level == 1)
        np.minimum.at(min_ranks, first[level_ranges], ranks[level_ranges])
        np.minimum.at(
            min_ranks, last[level_ranges] - block_size + 1, ranks[level_ranges]
        )
    return min_ranks


def _remove_word_spans(batches: Batches) -> Columns:
    for batch in arrays.rebatch_by_text_size(batches):
        data, bounds = arrays.text_bytes(batch["text"])
        words = arrays.find_words(arrays.is_non_whitespace(data), bounds)
        spans = [
            repeats.merge_spans(raw_spans) for raw_spans in batch["spans"].to_pylist()
        ]
        texts = batch["text"].to_pylist()
        for row, word_spans in enumerate(spans):
            if word_spans:
                starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
                byte_offsets = np.append(starts, bounds[row + 1]) - bounds[row]
                byte_spans = [
                    (byte_offsets[start], byte_offsets[end])
                    for start, end in word_spans
                ]
                texts[row] = b"".join(
                    repeats.split_around_spans(texts[row], byte_spans)
                )
        n_removed = [
            sum(end - start for start, end in word_spans) for word_spans in spans
        ]
        yield batch["doc_id"], np.diff(words.bounds), n_removed, spans, texts
