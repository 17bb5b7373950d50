"""Suffix sorting using mergesort with O(log n) comparisons.

Polynomial prefix hashes test two ranges for equality in constant time. A binary search over that
test finds the longest common prefix (LCP) of two suffixes, and the next byte determines their
order. The result is verified against the raw bytes, and the sort is retried with a different base
if a hash collision corrupted it.
"""

from __future__ import annotations

import random
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from matchlake.llm import arrays

PRIME = 2**31 - 1


class SuffixArray(NamedTuple):
    """Sorted suffix indices (`order`) and each suffix's LCP length with its predecessor (`common`)."""

    order: np.ndarray
    common: np.ndarray


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    bucket_bounds: np.ndarray,
    prime: int = PRIME,
) -> SuffixArray:
    """Sort the suffixes `data[start:end]` within each bucket delimited by `bucket_bounds`.

    The sort is stable. `common` is -1 for the first suffix of a bucket.
    """
    non_first = np.setdiff1d(np.arange(len(starts)), bucket_bounds, assume_unique=True)
    rng = random.Random(0)
    while True:
        suffixes = _HashedSuffixes(
            data, starts, ends - starts, rng.randrange(2, prime), prime
        )
        order = _mergesort(suffixes, bucket_bounds)
        adjacent_pairs = order[non_first - 1], order[non_first]
        lcp = np.full(len(order), -1)
        lcp[non_first] = suffixes.common_extension(*adjacent_pairs)
        if suffixes.confirms(*adjacent_pairs, lcp[non_first]):
            return SuffixArray(order, lcp)


class _HashedSuffixes:
    """Vectorised, hash-based comparison of suffix pairs identified by index."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int,
        prime: int,
    ) -> None:
        self.data = data
        self.starts = starts
        self.lengths = lengths
        self.prime = prime
        self.powers = _powers(base, prime, max(21, len(data).bit_length()))
        self.prefixes = arrays.bounds_of(data * self.powers[: len(data)] % prime)

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_lcp = np.minimum(self.lengths[left], self.lengths[right])
        start_a = self.starts[left]
        start_b = self.starts[right]
        prefix_a = self.prefixes[start_a]
        prefix_b = self.prefixes[start_b]
        power_a = self.powers[start_a]
        power_b = self.powers[start_b]
        lcp = np.zeros_like(max_lcp)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), max_lcp)
            hash_a = (self.prefixes[start_a + candidate_lcp] - prefix_a) % self.prime
            hash_b = (self.prefixes[start_b + candidate_lcp] - prefix_b) % self.prime
            lcp = np.where(
                (hash_a * power_b - hash_b * power_a) % self.prime, lcp, candidate_lcp
            )
        return lcp

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self.common_extension(left, right)
        a = self._byte_at(left, lcp)
        b = self._byte_at(right, lcp)
        return (a < b) | ((a == b) & (left < right))

    def confirms(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair is ordered and shares exactly `lcp` leading bytes."""
        a = self._byte_at(left, lcp)
        b = self._byte_at(right, lcp)
        prefix_bytes = (
            self.data[arrays.concat_ranges(self.starts[side], lcp)]
            for side in (left, right)
        )
        return bool(np.all((a < b) | (a == -1))) and np.array_equal(*prefix_bytes)

    def _byte_at(self, suffixes: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return the byte at `offset` in each suffix, or -1 if it is past the end."""
        values = np.full(len(suffixes), -1)
        in_bounds = offset < self.lengths[suffixes]
        values[in_bounds] = self.data[(self.starts[suffixes] + offset)[in_bounds]]
        return values


def _mergesort(suffixes: _HashedSuffixes, bucket_bounds: np.ndarray) -> np.ndarray:
    """Mergesort all buckets at once, bottom-up, ranking each suffix in its sibling run by binary search."""
    sizes = np.diff(bucket_bounds)
    bucket_start = np.repeat(bucket_bounds[:-1], sizes)
    bucket_end = np.repeat(bucket_bounds[1:], sizes)
    order = position = np.arange(bucket_bounds[-1])
    width = 1
    while width < sizes.max(initial=0):
        run, run_offset = np.divmod(position - bucket_start, width)
        sibling_start = np.minimum(bucket_start + (run ^ 1) * width, bucket_end)
        low = sibling_start.copy()
        high = np.minimum(sibling_start + width, bucket_end)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_before = suffixes.precedes(order[middle], order[active])
            low[active[is_before]] = middle[is_before] + 1
            high[active[~is_before]] = middle[~is_before]
        merged_position = (
            bucket_start + (run & ~1) * width + run_offset + low - sibling_start
        )
        # A hash collision can give two suffixes the same position; argsort ensures neither is dropped.
        order = order[np.argsort(merged_position, kind="stable")]
        width *= 2
    return order


@lru_cache(maxsize=2)
def _powers(base: int, prime: int, doublings: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    for _ in range(doublings):
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return powers
