"""Vision analytics: ward placements and kills by position and game phase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.numbers import game_phase
from matchlake.functions.text import coalesce_unknown
from matchlake.silver.participants import PARTICIPANTS
from matchlake.silver.readers import open_silver
from matchlake.silver.timelines import CREATOR_ID, KILLER_ID, WARD_TYPE, events_of_types

_WARD_EVENTS = events_of_types("WARD_PLACED", "WARD_KILL")


def ward_counts(events: DataFrame, participants: DataFrame) -> DataFrame:
    """Count wards placed and destroyed. Events with no matching player get position UNKNOWN."""
    return (
        events.filter("type IN ('WARD_PLACED', 'WARD_KILL') AND timestamp IS NOT NULL")
        .withColumn("is_placed", F.col("type") == "WARD_PLACED")
        .withColumn("participant_id", F.expr("IF(is_placed, creator_id, killer_id)"))
        .join(participants, list(PARTICIPANTS.keys), "left")
        .groupBy(
            coalesce_unknown(F.nullif("team_position", F.lit(""))).alias(
                "team_position"
            ),
            coalesce_unknown(F.col("ward_type")).alias("ward_type"),
            game_phase(F.col("timestamp"), 5).alias("minute_from"),
        )
        .agg(
            F.count_if("is_placed").alias("placed"),
            F.count_if(~F.col("is_placed")).alias("destroyed"),
        )
    )


def ward_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count wards placed and destroyed per position, ward type and five-minute phase."""
    return ward_counts(
        *open_silver(spark, folder).read_all(
            _WARD_EVENTS.only("type", "timestamp", CREATOR_ID, KILLER_ID, WARD_TYPE),
            PARTICIPANTS.only("team_position"),
        )
    )
