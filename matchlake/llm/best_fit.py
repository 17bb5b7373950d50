"""Bulk-synchronous best-fit bin packing of items into fixed-capacity sequences.

A gap is a sequence's remaining capacity. Every item longer than half the capacity starts its own
sequence. Each iteration then:
1. sorts unassigned items and gaps together by descending size, in ranges of equal size;
2. computes a prefix sum (+1 per gap, -1 per item). As in parenthesis matching, the smallest free
   gap that fits an item is the nearest preceding gap at the same level. When items compete for a
   gap, the first by rank is assigned to it and the next is assigned to the next larger gap;
3. subtracts the assigned items from their gaps.
New sequences are opened only when the longest unassigned items are guaranteed to need them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchlake.llm.steps import checkpoint_and_count
from matchlake.operators.joins import broadcast_if_small

RANGE_ROWS = 500_000

# Every row has a size. Items have a key, plus a sequence_id once assigned; gaps have a
# sequence_id but no key.
_IS_GAP = "key IS NULL"
_IS_UNASSIGNED = "sequence_id IS NULL"
_RANGE_KEYS = ["size", "step", "part"]


def pack_best_fit(
    items: DataFrame, keys: Sequence[str], capacity: int, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """Pack items with unique `keys` and a `length`, returning the keys, sequence_id and offset.

    Items in a sequence are contiguous from offset 0. Ties in length are broken by key. Sizes with
    more than `range_rows` rows are split across tasks.
    """
    spark = items.sparkSession
    state, _ = checkpoint_and_count(_initial_state(items, keys, capacity))
    states, n_opened = [state], 0
    while (histogram := _SizeHistogram.of(state, capacity)).waiting.any():
        n_needed = histogram.sequences_needed()
        new_sequences = spark.range(
            n_opened, n_opened + n_needed, numPartitions=n_needed // range_rows + 1
        )
        new_sequences = new_sequences.selectExpr(
            f"{capacity}L AS size", "2 * id + 1 AS sequence_id"
        )
        histogram.gaps[capacity] += n_needed
        n_opened += n_needed
        items_and_gaps = state.unionByName(new_sequences, allowMissingColumns=True)
        state, _ = checkpoint_and_count(
            _update_gaps(
                _match_items_to_gaps(items_and_gaps, histogram, range_rows), capacity
            )
        )
        states.append(state)
    assigned_items = reduce(DataFrame.unionByName, states).filter(
        f"NOT ({_IS_GAP} OR {_IS_UNASSIGNED})"
    )
    return assigned_items.select("key.*", "sequence_id", "offset")


@dataclass(frozen=True)
class _SizeHistogram:
    """Counts of unassigned items and open gaps, indexed by size."""

    waiting: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, state: DataFrame, capacity: int) -> _SizeHistogram:
        counts = np.zeros((2, capacity + 1), np.int64)
        groups = (
            state.filter(f"{_IS_GAP} OR {_IS_UNASSIGNED}")
            .groupBy(F.expr(_IS_GAP), "size")
            .count()
        )
        for is_gap, size, count in groups.collect():
            counts[int(is_gap), size] = count
        return cls(*counts)

    @property
    def sizes(self) -> np.ndarray:
        return np.arange(len(self.gaps))

    @property
    def lengths(self) -> np.ndarray:
        return np.flatnonzero(self.waiting)

    def sequences_needed(self) -> int:
        """Return a lower bound on the new sequences needed, by total length and by item count.

        Only unassigned items at least half as long as the longest are considered.
        """
        capacity = self.sizes[-1]
        lengths = self.lengths[2 * self.lengths >= self.lengths[-1]]
        excess_length = np.cumsum(((self.waiting - self.gaps) * self.sizes)[::-1])[
            ::-1
        ][lengths]
        free_slots = [self.gaps @ (self.sizes // length) for length in lengths]
        excess_items = np.cumsum(self.waiting[::-1])[::-1][lengths] - free_slots
        return int(
            max(
                0,
                *-(-excess_length // capacity),
                *-(-excess_items // (capacity // lengths)),
            )
        )

    def offers_per_gap(self) -> int:
        """Return the slot limit per gap: as many as fit, capped at enough for all items."""
        max_slots = self.sizes // self.lengths[-1]
        n_unassigned = self.waiting.sum()
        return bisect_left(
            range(max_slots[-1]),
            n_unassigned,
            key=lambda n: self.gaps @ np.minimum(max_slots, n),
        )

    def parts(self, range_rows: int) -> dict[int, int]:
        """Return the partition count for each size with more than `range_rows` rows."""
        row_counts = self.waiting.copy()
        max_length = self.lengths[-1]
        slot_limit = self.offers_per_gap()
        for gap in np.flatnonzero(self.gaps):
            row_counts[gap::-max_length][
                : np.clip(gap // max_length, 1, slot_limit)
            ] += self.gaps[gap]
        skewed_sizes = np.flatnonzero(row_counts > range_rows)
        return {
            int(size): int(-(-row_counts[size] // range_rows)) for size in skewed_sizes
        }


def _initial_state(items: DataFrame, keys: Sequence[str], capacity: int) -> DataFrame:
    length_error_sql = f"raise_error('lengths must be between 1 and {capacity}')"
    validated_items = items.select(
        F.struct(*keys).alias("key"),
        F.expr(
            f"if(length BETWEEN 1 AND {capacity}, bigint(length), {length_error_sql}) AS size"
        ),
        (2 * F.monotonically_increasing_id()).alias("own_id"),
    )
    return (
        validated_items.selectExpr(
            "*",
            f"if(2 * size > {capacity}, own_id, NULL) AS sequence_id",
            "explode(array(false, true)) AS is_gap",
        )
        .filter(f"NOT (is_gap AND {_IS_UNASSIGNED})")
        .selectExpr(
            "if(is_gap, NULL, key) AS key",
            f"if(is_gap, {capacity} - size, size) AS size",
            "sequence_id",
            "0L AS offset",
        )
    )


def _match_items_to_gaps(
    items_and_gaps: DataFrame, histogram: _SizeHistogram, range_rows: int
) -> DataFrame:
    """Return the open gaps and unassigned items, each with its matched sequence_id and `gap`.

    A gap that fits the longest item several times is exploded into several slots (`offer`), each
    smaller than the last by that length, so all items assigned to the gap fit together.
    """
    min_length, max_length = histogram.lengths[[0, -1]]
    partition_counts = histogram.parts(range_rows)
    slot_count_sql = f"if({_IS_GAP}, least(greatest(size DIV {max_length}, 1), {histogram.offers_per_gap()}), 1)"
    events = (
        items_and_gaps.filter(
            f"{_IS_UNASSIGNED} OR ({_IS_GAP} AND size >= {min_length})"
        )
        .selectExpr(
            "key",
            "sequence_id",
            "size AS gap",
            f"explode(sequence(1, {slot_count_sql})) AS offer",
        )
        .selectExpr(
            "*",
            f"gap - (offer - 1) * {max_length} AS size",
            f"if({_IS_GAP}, 1, -1) AS step",
        )
        .withColumn("part", _hash_partition(partition_counts))
    )
    largest_first = [F.desc("size"), F.desc("step")]
    range_offsets = (
        events.groupBy(*_RANGE_KEYS)
        .agg(F.sum("step").alias("rise"))
        .withColumn(
            "carry",
            _exclusive_prefix_sum("rise", Window.orderBy(*largest_first, "part")),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(*_RANGE_KEYS).orderBy("key", "sequence_id")
    )
    level_window = Window.partitionBy("level").orderBy(*largest_first)
    return (
        events.join(
            broadcast_if_small(
                range_offsets,
                2 * (len(histogram.gaps) + sum(partition_counts.values())),
            ),
            _RANGE_KEYS,
        )
        .withColumn(
            "level", F.col("carry") + F.col("step") * rank + F.expr("int(step < 0)")
        )
        .withColumns(
            {
                name: F.when(F.expr(_IS_GAP), F.col(name)).otherwise(
                    F.lag(name).over(level_window)
                )
                for name in ("sequence_id", "gap")
            }
        )
        .filter("offer = 1")
    )


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    sequence_window = Window.partitionBy(
        "sequence_id", F.expr(f"if({_IS_UNASSIGNED}, key, NULL)")
    )
    used_capacity = _exclusive_prefix_sum(
        "size", sequence_window.orderBy(F.expr(_IS_GAP), F.desc("size"), "key")
    )
    return matched.withColumn("left_over", F.col("gap") - used_capacity).selectExpr(
        "key",
        f"if({_IS_GAP}, left_over, size) AS size",
        "sequence_id",
        f"{capacity} - left_over AS offset",
    )


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _hash_partition(partition_counts: dict[int, int]) -> Column:
    entries_sql = ", ".join(
        f"{size}L, {count}" for size, count in {0: 1, **partition_counts}.items()
    )
    return F.expr(
        f"pmod(hash(key, sequence_id), coalesce(try_element_at(map({entries_sql}), size), 1))"
    )
