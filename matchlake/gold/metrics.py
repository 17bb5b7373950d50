"""Metrics published by a gold run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.schemas import union_all


def run_metrics(
    detail: DataFrame, intervals: DataFrame, aggregates: DataFrame, filtered_rows: int
) -> DataFrame:
    """Return one row of row-count, missing-data and coverage metrics. Distinct counts include null.

    `filtered_rows` is the number of players that the run dropped for a blank position.
    """
    champions = detail.select(
        F.explode(F.array("champion_a_id", "champion_b_id")).alias("id")
    )
    partial_metrics = union_all(
        [
            detail.agg(
                F.count("*").alias("detail_rows"),
                F.lit(filtered_rows).cast("bigint").alias("filtered_rows"),
                _count_distinct("match_id").alias("unique_matches"),
            ),
            champions.agg(_count_distinct("id").alias("unique_champions")),
            detail.agg(_concat_distinct("lane").alias("lanes_covered")),
            intervals.agg(
                F.count("*").alias("interval_rows"),
                F.count_if(F.isnull("total_gold_a")).alias("missing_intervals"),
                _concat_distinct("interval_min").alias("intervals_produced"),
            ),
            aggregates.agg(
                F.count("*").alias("aggregate_rows"),
                _count_distinct("champion_a_id", "champion_b_id").alias(
                    "unique_champion_pairs"
                ),
            ),
            aggregates.agg(
                _concat_distinct("patch").alias("patches"),
                _concat_distinct("tier").alias("tiers"),
                F.bround(F.avg("sample_size"), 1).alias("avg_sample_size"),
            ),
        ]
    )
    return partial_metrics.selectExpr(
        *(f"max({name}) AS {name}" for name in partial_metrics.columns)
    )


def _count_distinct(*columns: str) -> Column:
    return F.count_distinct(F.struct(*columns))


def _concat_distinct(column: str) -> Column:
    """Return the sorted distinct values as a comma-separated string, or null if there are none."""
    values = F.sort_array(F.collect_set(column)).cast("array<string>")
    return F.when(F.count(column) > 0, F.array_join(values, ", "))
