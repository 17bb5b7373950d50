"""Vectorised NumPy helpers for processing batches of texts.

Texts are concatenated into one array; `bounds` holds each start offset and the final end offset.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per byte of text; at this size they fit in the CPU cache.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15


class WordSpans(NamedTuple):
    """Byte ranges of words, with `bounds` giving each text's offsets into the word arrays."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def column_to_numpy(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].to_numpy(zero_copy_only=False)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about `size` bytes of `text` per batch, without splitting a text."""
    for batch in batches:
        batch_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // size
        for start, end in pairwise(run_bounds(batch_ids)):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows presorted by `keys` to about `size` rows per batch, keeping groups intact."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = run_bounds(*(column_to_numpy(batch, key) for key in keys))[:-1]
        split_points = group_starts[run_bounds(group_starts // size)[:-1]]
        for start, end in pairwise(split_points):
            yield batch.slice(start, end - start)
        remainder = batch.slice(split_points[-1]) if len(split_points) else None
    if remainder is not None:
        yield remainder


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def bounds_of(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    bounds = bounds_of(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def distinct_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    bounds = run_bounds(sorted_values)
    return sorted_values[bounds[:-1]], np.diff(bounds)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of `texts` and their bounds. Expects no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and bounds; the inverse of `text_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def byte_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy possibly overlapping byte ranges into an Arrow binary array."""
    content = data.tobytes()
    slices = [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return pa.array(slices, pa.large_binary())


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def is_uppercase(data: np.ndarray) -> np.ndarray:
    return (data >= ord("A")) & (data <= ord("Z"))


def is_digit(data: np.ndarray) -> np.ndarray:
    return (data >= ord("0")) & (data <= ord("9"))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all bytes of non-ASCII characters."""
    return is_uppercase(data & 0xDF) | is_digit(data) | (data >= 0x80)


def find_words(word_mask: np.ndarray, bounds: np.ndarray) -> WordSpans:
    """Find the maximal runs of True in `word_mask`, without crossing text boundaries."""
    is_continuation = np.zeros(len(word_mask) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[bounds] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
    return WordSpans(starts, ends, np.searchsorted(starts, bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 with full avalanche."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of elements from `first` and `second`."""
    return mix64(first * _BASE + second.astype(np.uint64))


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a position-independent uint64 hash of each range of unsigned `values`."""
    prefix_sums, inverse_powers = _weighted_sums(values)
    return hash_combine(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts],
        ends - starts,
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values. Only the high bits are well mixed."""
    prefix_sums, inverse_powers = _weighted_sums(values)
    hashes = prefix_sums[width:] - prefix_sums[:-width]
    hashes *= inverse_powers[: len(hashes)]
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values, using window doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _weighted_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    powers, inverse_powers = _powers(
        max(2, len(values) // SLICE_BYTES + 1) * SLICE_BYTES
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers[: len(values)], out=prefix_sums[1:])
    return np.cumsum(prefix_sums, out=prefix_sums), inverse_powers


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return base ** (i + 2) and base ** -(i + 1), modulo 2 ** 64, for i in range(size)."""
    powers = np.cumprod(np.full(size, _BASE, np.uint64)) * _BASE
    return powers, np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64))
