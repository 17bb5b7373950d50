"""Recompression (Jez, 2015): each round replaces runs, then pairs, of symbols with new symbols.

A symbol's name is a hash of the content it replaces, and that hash determines whether it can be
the left or right half of a pair. Names are therefore consistent across tasks without a shared
dictionary, and equal substrings compress to the same symbols except near their boundaries.

These boundary effects are tracked exactly. A symbol's dependency range (its "reach") is the range
of tokens that determined it: any text containing those tokens produces the same symbol.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from matchlake.llm import arrays


class Symbols(NamedTuple):
    """Symbols that each cover tokens [start, end) and depend on tokens [reach_start, reach_end)."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    reach_start: np.ndarray
    reach_end: np.ndarray

    def take(self, indexer: np.ndarray) -> Symbols:
        return Symbols(*(column[indexer] for column in self))


def recompress(tokens: np.ndarray, rounds: int) -> Iterator[Symbols]:
    """Yield each step's new symbols, in order. `tokens` must be a non-empty uint64 array."""
    position = np.arange(len(tokens), dtype=np.int32)
    symbols = Symbols(tokens, position, position + 1, position, position + 1)
    for round_index in range(rounds):
        symbols, new_indices = _compress_runs(symbols, tokens)
        yield symbols.take(new_indices)
        symbols, new_indices = _compress_pairs(symbols, round_index)
        yield symbols.take(new_indices)


def _compress_runs(symbols: Symbols, tokens: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Compress runs. A run depends on each neighbour unless the adjacent token rules out a match."""
    runs = arrays.run_bounds(symbols.name)
    first, last = runs[:-1], runs[1:] - 1
    start = symbols.start[first]
    end = symbols.end[last]
    new_indices = np.flatnonzero(last > first)
    name = symbols.name[first]
    name[new_indices] = arrays.hash_combine(
        name[new_indices], last[new_indices] - first[new_indices]
    )
    depends_on_left = tokens[start - 1] == tokens[end - 1]
    depends_on_right = tokens.take(end, mode="clip") == tokens[start]
    dep_start, dep_end = _dependency_range(
        symbols, first - depends_on_left, last + depends_on_right
    )
    dep_range = np.minimum(dep_start, start - 1), np.maximum(dep_end, end + 1)
    return Symbols(name, start, end, *dep_range), new_indices


def _compress_pairs(symbols: Symbols, round_index: int) -> tuple[Symbols, np.ndarray]:
    """Compress pairs. An unpaired symbol depends on the neighbour it could have paired with."""
    is_left = (symbols.name & np.uint64(1 << round_index % 64)) != 0
    is_boundary = np.ones(len(is_left) + 1, bool)
    is_boundary[1:-1] = ~is_left[:-1] | is_left[1:]
    bounds = np.flatnonzero(is_boundary)
    first, last = bounds[:-1], bounds[1:] - 1
    new_indices = np.flatnonzero(last > first)
    name = symbols.name[first]
    name[new_indices] = arrays.hash_combine(
        name[new_indices], symbols.name[last[new_indices]]
    )
    dep_range = _dependency_range(
        symbols, first - ~is_left[first], last + is_left[last]
    )
    return (
        Symbols(name, symbols.start[first], symbols.end[last], *dep_range),
        new_indices,
    )


def _dependency_range(
    symbols: Symbols, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dependency range of symbols `first` to `last`, out of bounds where they are.

    Range starts and ends are both monotonic, so only the two outer symbols are needed.
    """
    starts = np.append(symbols.reach_start, np.int32(-1))
    ends = np.append(symbols.reach_end, symbols.end[-1] + 1)
    return starts[first], ends[last]
