"""Null-safe comparison of two versions of a dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from matchlake.operators.schemas import union_all


def reconcile(
    expected_df: DataFrame,
    actual_df: DataFrame,
    keys: Sequence[str],
    value_cols: tuple[str, str],
) -> DataFrame:
    """Reconcile two DataFrames with unique keys; `value_cols` names the value column of each.

    `status` is 'missing' if `actual_df` lacks the key, 'extra' if `expected_df` lacks it,
    'different' if the values differ and 'ok' otherwise.
    """
    expected_value, actual_value = (F.col(name) for name in value_cols)
    status = (
        F.when(actual_value.isNull(), "missing")
        .when(expected_value.isNull(), "extra")
        .when(expected_value != actual_value, "different")
        .otherwise("ok")
    )
    return (
        union_all([expected_df, actual_df])
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in value_cols))
        .withColumn("status", status)
    )


def find_unmatched_rows(
    df: DataFrame, other_df: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return rows with no match in `other_df`; doubles may differ by less than `tolerance`."""

    def build_match_condition(name: str) -> Column:
        left = F.col(f"rows.{name}")
        right = F.col(f"others.{name}")
        if isinstance(df.schema[name].dataType, DoubleType):
            return left.eqNullSafe(right) | (F.abs(left - right) < tolerance)
        return left.eqNullSafe(right)

    conditions = [build_match_condition(name) for name in df.columns]
    return df.alias("rows").join(other_df.alias("others"), conditions, "left_anti")
