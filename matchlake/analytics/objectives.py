"""Objective analytics: timing of elite monster and building kills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.analytics.champions import filter_ranked_matches
from matchlake.functions.text import coalesce_unknown
from matchlake.gold.labels import match_patches
from matchlake.silver.matches import MATCHES
from matchlake.silver.readers import open_silver
from matchlake.silver.timelines import BUILDING_TYPE, MONSTER_TYPE, events_of_types

MONSTER = "ELITE_MONSTER_KILL"
BUILDING = "BUILDING_KILL"


def objective_timing_stats(events: DataFrame, patches: DataFrame) -> DataFrame:
    """Compute the earliest and median kill time and mean gap per patch, objective and `take_no`.

    `take_no` numbers an objective's kills within a match; the gap is the time since the prior one.
    The exact median counts distinct game times, which are bounded regardless of match volume.
    """
    objective = coalesce_unknown(
        F.expr(f"IF(type = '{MONSTER}', monster_type, building_type)")
    )
    objective_window = Window.partitionBy("match_id", "objective").orderBy("timestamp")
    return (
        events.dropna(subset="timestamp")
        .withColumn("objective", objective)
        .join(patches, "match_id")
        .withColumn("take_no", F.row_number().over(objective_window))
        .withColumn(
            "gap", F.col("timestamp") - F.lag("timestamp").over(objective_window)
        )
        .groupBy("patch", "objective", "take_no")
        .agg(
            F.count("*").alias("matches"),
            F.min("timestamp").alias("earliest_ms"),
            F.median("timestamp").alias("median_ms"),
            F.avg("gap").alias("avg_gap_ms"),
        )
    )


def objective_timings(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-patch timing statistics for the nth kill of each objective in ranked games."""
    events, matches = open_silver(spark, folder).read_all(
        events_of_types(MONSTER, BUILDING).only(
            "type", "timestamp", MONSTER_TYPE, BUILDING_TYPE
        ),
        MATCHES.only("queue_id", "game_version"),
    )
    return objective_timing_stats(events, match_patches(filter_ranked_matches(matches)))
