"""Running totals and sliding-window counts that avoid sorting all of a key's rows in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.numbers import round_down


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    bucket_expr: Column,
) -> DataFrame:
    """Add `total`, the inclusive cumulative sum of `value_col` per key, ordered by `order_col`.

    `bucket_expr` must be non-decreasing in `order_col`. It splits each key's rows into buckets
    that are summed independently, so only one subtotal per bucket is accumulated across the key.
    Keys must not be null.
    """
    bucketed_df = df.withColumn("_slice", bucket_expr)
    bucket_keys = [*keys, "_slice"]
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(F.sum(value_col).alias("_subtotal"))
        .select(
            *bucket_keys,
            F.zeroifnull(F.sum("_subtotal").over(preceding_buckets)).alias("_carry"),
        )
    )
    bucket_running_sum = F.sum(value_col).over(
        Window.partitionBy(*bucket_keys).orderBy(order_col)
    )
    return (
        bucketed_df.join(offsets_df, bucket_keys)
        .withColumn("total", F.col("_carry") + bucket_running_sum)
        .drop("_slice", "_carry")
    )


def trailing_counts(
    df: DataFrame, keys: Sequence[str], time: Column, durations: Mapping[str, int]
) -> DataFrame:
    """Add a column per entry in `durations`, counting the key's rows in (time - duration, time].

    Time is split into buckets as wide as the longest duration, and each is counted independently.
    A row contributes +1 on arrival and -1 on expiry, and is carried over to the next bucket if it
    expires there. This takes one shuffle, and the cost is independent of the rows per window.
    """
    bucket_width = max(durations.values())
    bucket_start = round_down(time, bucket_width)
    next_bucket_start = bucket_start + bucket_width

    def build_event(
        event_time: Column, deltas: Mapping[str, Column], is_row: bool = False
    ) -> Column:
        delta_cols = [deltas.get(name, F.lit(0)).alias(name) for name in durations]
        row_struct = F.when(
            F.lit(is_row), F.struct(*(c for c in df.columns if c not in keys))
        )
        return F.struct(event_time.alias("_at"), row_struct.alias("_row"), *delta_cols)

    carryover = {
        name: (time + duration >= next_bucket_start).cast("int")
        for name, duration in durations.items()
    }
    events = F.array(
        build_event(time, dict.fromkeys(durations, F.lit(1)), is_row=True),
        build_event(next_bucket_start, carryover),
        *(
            build_event(time + duration, {name: F.lit(-1)})
            for name, duration in durations.items()
        ),
    )
    running_window = Window.partitionBy(*keys, "_slice").orderBy("_at")
    return (
        df.select(*keys, F.inline(events))
        .withColumn("_slice", round_down(F.col("_at"), bucket_width))
        .withColumns({name: F.sum(name).over(running_window) for name in durations})
        .filter(F.col("_row").isNotNull())
        .select(*keys, "_row.*", *durations)
    )
