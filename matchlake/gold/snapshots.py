"""Snapshots of each player's stats at fixed minutes of the game."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchlake.functions.numbers import MILLIS_PER_MINUTE
from matchlake.gold.tables import FRAME_STATS
from matchlake.operators.joins import nearest_to_targets
from matchlake.silver.readers import open_silver
from matchlake.silver.timelines import (
    PARTICIPANT_FRAMES,
    timestamped_participant_frames,
)

INTERVAL_MINUTES = (5, 10, 15, 20)

# A frame further than this from the target minute is stale: the game had already ended.
TOLERANCE_MS = 2 * MILLIS_PER_MINUTE


def frame_snapshots(
    frames: DataFrame, minutes: Sequence[int] = INTERVAL_MINUTES
) -> DataFrame:
    """Return each player's nearest available frame to each target minute, excluding timestamp 0."""
    nearest_frames = nearest_to_targets(
        frames.filter("timestamp > 0"),
        keys=["match_id", "participant_id"],
        time="timestamp",
        targets=[minute * MILLIS_PER_MINUTE for minute in minutes],
        tolerance=TOLERANCE_MS,
        index="frame_index",
    )
    return nearest_frames.selectExpr(
        "match_id",
        "participant_id",
        f"target DIV {MILLIS_PER_MINUTE} AS interval_min",
        "frame_index",
        "timestamp",
        "distance AS distance_ms",
        *frame_stat_columns(frames),
    )


def frame_stat_columns(frames: DataFrame) -> list[str]:
    return [
        c for c in frames.columns if c not in (*PARTICIPANT_FRAMES.keys, "timestamp")
    ]


def nearest_frame_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's nearest frame to 5, 10, 15 and 20 minutes, with a 2-minute tolerance."""
    return frame_snapshots(
        open_silver(spark, folder).read(timestamped_participant_frames(*FRAME_STATS))
    )
