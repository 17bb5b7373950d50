"""Join patterns with no built-in Spark operator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.schemas import union_all

SALT_BUCKETS = 8

# Keys are under 100 bytes each, so this threshold caps a broadcast at about 25 MB.
BROADCAST_KEYS = 250_000


def broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to `keys` if `row_count` is within the broadcast threshold."""
    return F.broadcast(keys) if row_count <= BROADCAST_KEYS else keys


def pair_sides(
    df: DataFrame, group_col: str, join_key: str, is_a: Column, is_b: Column
) -> DataFrame:
    """Join side A rows to side B rows on `join_key` within each group.

    The other columns are suffixed with _a and _b. Intended for groups of bounded size, such as
    the players in a match. Unlike a self-join, this scans `df` once and leaves the result
    partitioned by `group_col` for downstream joins.
    """
    value_cols = [name for name in df.columns if name not in (group_col, join_key)]
    row_struct = F.expr(f"struct({', '.join([join_key, *value_cols])})")
    suffixed_exprs = (
        f"{side}.{name} AS {name}_{side}" for name in value_cols for side in "ab"
    )
    return (
        df.groupBy(group_col)
        .agg(
            F.collect_list(F.when(is_a, row_struct)).alias("side_a"),
            F.collect_list(F.when(is_b, row_struct)).alias("side_b"),
        )
        .selectExpr(group_col, "side_b", "explode(side_a) AS a")
        .selectExpr(
            group_col,
            "a",
            f"explode(filter(side_b, other -> other.{join_key} = a.{join_key})) AS b",
        )
        .selectExpr(group_col, f"a.{join_key}", *suffixed_exprs)
    )


def salted_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    salt_buckets: int = SALT_BUCKETS,
    is_hot: Column | None = None,
) -> DataFrame:
    """Join `facts_df` to a lookup table with unique keys, using salting to handle key skew.

    Each key's facts are distributed over `salt_buckets` partitions by a hash of `spread_by`,
    which is deterministic across task retries. Because both sides are shuffled only for this
    join, adaptive query execution can split those partitions further or broadcast a small lookup.
    If the hot keys are known, pass `is_hot` to replicate only their rows in `lookup_df`.
    """
    bucket_count = (
        F.lit(salt_buckets)
        if is_hot is None
        else F.when(is_hot, salt_buckets).otherwise(1)
    )
    salted_df = facts_df.withColumn("_salt", F.pmod(F.hash(spread_by), bucket_count))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), bucket_count - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def nearest_to_targets(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    targets: Sequence[int],
    tolerance: int,
    index: str,
) -> DataFrame:
    """Return the nearest row for each key and target time, within `tolerance` in either direction.

    Adds `target` and `distance`; targets with no row within tolerance are omitted. Ties are broken
    by the earlier time, then by the lower `index`, a zero-based row number within each key.
    This ordering is packed into one integer so that Spark can hash-aggregate instead of sorting.
    """
    if not 0 <= tolerance < 2**31:
        raise ValueError("tolerance must fit in 31 bits")
    rank_expr = f"shiftleft(2 * distance + int({time} > target), 31) + {index}"
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.selectExpr(
            "*", f"explode(array({', '.join(f'{t}L' for t in targets)})) AS target"
        )
        .filter(f"{time} BETWEEN target - {tolerance} AND target + {tolerance}")
        .selectExpr("*", f"abs({time} - target) AS distance", f"{rank_expr} AS _rank")
        .groupBy(*keys, "target")
        .agg(
            *(
                F.expr(f"min_by({name}, _rank) AS {name}")
                for name in [*value_cols, "distance"]
            )
        )
    )


def as_of_join(
    left_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Sequence[str],
    tie_breaker: str,
) -> DataFrame:
    """Join each left row to the `values` of its key's latest history row at or before its `time`.

    Ties on time are broken by the highest `tie_breaker`. All left rows are kept, with null values
    where there is no match. Both sides are unioned and sorted in a single shuffle, so the work is
    linear in the row count and no candidate pairs are generated.
    """
    states_df = history_df.dropna(subset=[*keys, time]).select(
        *keys, time, F.col(tie_breaker).alias("_tie"), F.struct(*values).alias("_state")
    )
    combined_df = union_all(
        [
            left_df.withColumn("_is_probe", F.lit(True)),
            states_df.withColumn("_is_probe", F.lit(False)),
        ]
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(time, "_is_probe", "_tie")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        combined_df.withColumn(
            "_state", F.last("_state", ignorenulls=True).over(running_window)
        )
        .filter("_is_probe")
        .select(*left_df.columns, "_state.*")
    )
