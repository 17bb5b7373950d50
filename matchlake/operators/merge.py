"""Deduplicate by key and find rows that are not yet in a target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.joins import BROADCAST_KEYS, salted_lookup
from matchlake.operators.schemas import quoted
from matchlake.sources.location import materialize


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first row per key in ascending `order_by`, selecting only `columns` if given.

    Partial aggregation means each task shuffles at most one row per key, regardless of how many
    duplicates it reads.
    """
    columns = columns or df.columns
    value_cols = [name for name in columns if name not in keys]
    if not value_cols:
        return df.selectExpr(*columns).distinct()
    first_row_expr = f"min_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS winner"
    deduplicated_df = df.groupBy(*keys).agg(F.expr(first_row_expr))
    return deduplicated_df.selectExpr(
        *(name if name in keys else f"winner.{name}" for name in columns)
    )


def anti_join(
    df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    spread_by: str | None = None,
) -> DataFrame:
    """Return rows whose key is not in `target_df`. Duplicates are kept and null keys never match.

    If keys may be heavily skewed, pass a `spread_by` column to salt the join.
    """
    if spread_by is None:
        unmatched_df = df.join(target_df.select(*keys), list(keys), "left_anti")
    else:
        unmatched_df = salted_lookup(
            df, target_df.select(*keys).distinct(), keys, spread_by, "left_anti"
        )
    return unmatched_df.selectExpr(*map(quoted, df.columns))


def prune_to_batch_keys(
    target_df: DataFrame, batch_keys_df: DataFrame, batch_size: int
) -> DataFrame:
    """Prune a large target table to the rows whose keys appear in a batch of known size.

    A small batch's keys are broadcast to filter the scan, so the downstream shuffle scales with
    the batch rather than the table. A large batch is first reduced to the keys already in the
    target, usually few. If there are still too many to broadcast, the full table is returned.
    """
    keys = batch_keys_df.columns
    if batch_size > BROADCAST_KEYS:
        existing_keys_df = (
            target_df.select(*keys)
            .distinct()
            .join(batch_keys_df.distinct(), keys, "left_semi")
        )
        batch_keys_df, batch_size = materialize(existing_keys_df)
    if batch_size > BROADCAST_KEYS:
        return target_df
    return target_df.join(F.broadcast(batch_keys_df), keys, "left_semi")
