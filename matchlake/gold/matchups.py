"""Pair lane opponents, join their interval snapshots and aggregate across matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.numbers import true_fraction
from matchlake.functions.text import is_blank
from matchlake.gold.labels import labelled_players
from matchlake.gold.snapshots import (
    INTERVAL_MINUTES,
    frame_snapshots,
    frame_stat_columns,
)
from matchlake.gold.tables import (
    AGGREGATES,
    END_STATS,
    FRAME_STATS,
    MATCHUP_KEYS,
    add_side_suffixes,
)
from matchlake.operators.flatten import Field
from matchlake.operators.joins import pair_sides
from matchlake.silver.matches import MATCHES, TEAM_A, TEAM_B
from matchlake.silver.participants import PARTICIPANTS
from matchlake.silver.players import LEAGUE_ENTRIES
from matchlake.silver.readers import SilverReader, open_silver
from matchlake.silver.table import SilverTable
from matchlake.silver.timelines import (
    PARTICIPANT_FRAMES,
    timestamped_participant_frames,
)

_CHAMPION_COLUMNS = {
    f"champion_{attr}_{side}": f"champion_{side}_{attr}"
    for attr in ("id", "name")
    for side in "ab"
}


def lane_players(*columns: str | Field) -> SilverTable:
    """Project the participants table to the columns needed for pairing, plus `columns`."""
    return PARTICIPANTS.only("team_id", "team_position", *columns)


GOLD_PLAYERS = lane_players("champion_id", "champion_name", "win", *END_STATS)


def lane_pairs(participants: DataFrame) -> DataFrame:
    """Pair each team 100 player (a) with each team 200 player (b) in the same match and position.

    Players without a position are excluded. Duplicate positions produce every combination.
    """
    players_with_lane = participants.withColumnRenamed("team_position", "lane").filter(
        ~is_blank(F.col("lane"))
    )
    team_id = F.col("team_id")
    pairs = pair_sides(
        players_with_lane, "match_id", "lane", team_id == TEAM_A, team_id == TEAM_B
    )
    return pairs.withColumnsRenamed(_CHAMPION_COLUMNS)


def pair_intervals(
    pairs: DataFrame, frames: DataFrame, minutes: Sequence[int] = INTERVAL_MINUTES
) -> DataFrame:
    """Return one row per pair and minute with both sides' snapshot stats, null where missing.

    Each match's snapshots (one per player and minute) are collected into a map, so a single join
    on match_id covers both sides. The lookup key is the participant rather than the champion,
    which keeps the two players distinct in mirror matchups.
    """
    stats = frame_stat_columns(frames)
    entry_sql = f"struct(participant_id, struct({', '.join(stats)}))"
    by_minute_sql = ", ".join(
        f"{minute}L, map_from_entries(collect_list({entry_sql}) FILTER (WHERE interval_min = {minute}))"
        for minute in minutes
    )
    snapshots = frame_snapshots(frames, minutes)
    match_snapshots = snapshots.groupBy("match_id").agg(
        F.expr(f"map({by_minute_sql}) AS snapshots")
    )
    lookup_template = "snapshots[interval_min][participant_id_{0}] AS {0}"
    side_stats = (f"{side}.{stat} AS {stat}_{side}" for stat in stats for side in "ab")
    return (
        pairs.join(match_snapshots, "match_id", "left")
        .withColumn(
            "interval_min", F.explode(F.lit(list(minutes)).cast("array<bigint>"))
        )
        .selectExpr("* EXCEPT (snapshots)", *map(lookup_template.format, "ab"))
        .selectExpr("* EXCEPT (a, b)", *side_stats)
    )


def with_null_intervals(pairs: DataFrame) -> DataFrame:
    """Add null columns to match the `pair_intervals` schema when there are no timelines."""
    missing_columns = ["interval_min", *add_side_suffixes(FRAME_STATS)]
    return pairs.withColumns(dict.fromkeys(missing_columns, F.lit(None).cast("bigint")))


def matchup_aggregates(intervals: DataFrame, min_sample_size: int = 1) -> DataFrame:
    """Compute mean stats and win rate per champion pair, lane, minute, patch and tier.

    The pairs must be built from `read_labelled_players`. `sample_size` includes rows with null
    stats, while the means ignore nulls. (A, B) and (B, A) are separate matchups.
    """
    return (
        intervals.withColumnsRenamed({"patch_a": "patch", "tier_a": "tier"})
        .groupBy(*MATCHUP_KEYS, "interval_min", "patch", "tier")
        .agg(
            *(
                F.avg(stat).alias(f"avg_{stat}")
                for stat in add_side_suffixes(END_STATS + FRAME_STATS)
            ),
            true_fraction("win_a").alias("win_rate_a"),
            F.count("*").alias("sample_size"),
        )
        .filter(F.col("sample_size") >= min_sample_size)
        .selectExpr(*AGGREGATES.columns)
    )


def read_labelled_players(silver: SilverReader) -> DataFrame:
    participants_table = PARTICIPANTS.only(*GOLD_PLAYERS.columns, "puuid")
    return labelled_players(
        *silver.read_all(
            MATCHES.only("game_version"),
            participants_table,
            LEAGUE_ENTRIES.only("tier"),
        )
    )


def has_timelines(silver: SilverReader) -> bool:
    return not silver.is_empty(PARTICIPANT_FRAMES)


def read_intervals(
    silver: SilverReader,
    participants: DataFrame,
    stats: Sequence[str] = FRAME_STATS,
    minutes: Sequence[int] = INTERVAL_MINUTES,
) -> DataFrame:
    """Return `pair_intervals` for `participants`, or no rows if no timelines are loaded."""
    intervals = pair_intervals(
        lane_pairs(participants),
        silver.read(timestamped_participant_frames(*stats)),
        minutes,
    )
    return intervals if has_timelines(silver) else intervals.limit(0)


def end_of_game_aggregates(silver: SilverReader) -> DataFrame:
    """Compute matchup aggregates from end-of-game stats only, leaving timeline columns null."""
    return matchup_aggregates(
        with_null_intervals(lane_pairs(read_labelled_players(silver)))
    )


def matchup_aggregates_without_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Return matchup averages and win rates in the full gold schema, using only match results."""
    return end_of_game_aggregates(open_silver(spark, folder))


def matchup_min_sample(
    spark: SparkSession, folder: str, min_sample_size: int = 2
) -> DataFrame:
    """Aggregate matchups across all patches and tiers, keeping those meeting `min_sample_size`."""
    stats = ("total_gold", "xp", "minions_killed")
    silver = open_silver(spark, folder)
    return (
        read_intervals(silver, silver.read(lane_players("champion_id", "win")), stats)
        .groupBy("champion_a_id", "champion_b_id", "lane", "interval_min")
        .agg(
            F.count("*").alias("sample_size"),
            true_fraction("win_a").alias("win_rate_a"),
            *(F.avg(stat).alias(f"avg_{stat}") for stat in add_side_suffixes(stats)),
        )
        .filter(F.col("sample_size") >= min_sample_size)
    )
