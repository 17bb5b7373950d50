"""Early advantage analytics: lane gold leads, team gold leads and first objectives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.analytics.champions import filter_ranked_matches
from matchlake.functions.numbers import quantile_sketch, round_down
from matchlake.gold.labels import match_labels
from matchlake.gold.matchups import lane_players, read_intervals
from matchlake.silver.matches import MATCHES, OBJECTIVES, TEAM_A, TEAM_B, TEAMS
from matchlake.silver.participants import PARTICIPANTS
from matchlake.silver.players import LEAGUE_ENTRIES
from matchlake.silver.readers import open_silver
from matchlake.silver.timelines import timestamped_participant_frames

LEAD_BUCKET_SIZE = 500


def lead_conversion(intervals: DataFrame) -> DataFrame:
    """Compute the leading side's win rate per lane, minute and gold lead bucket."""
    lead_bucket = round_down(F.abs("lead"), LEAD_BUCKET_SIZE).alias("lead_from")
    return (
        _with_lead(intervals)
        .filter("lead <> 0 AND win_a IS NOT NULL")
        .groupBy("lane", "interval_min", lead_bucket)
        .agg(
            F.count("*").alias("games"),
            F.expr("count_if(win_a = (lead > 0)) AS leader_wins"),
        )
        .selectExpr("*", "leader_wins / games AS leader_win_rate")
    )


def lead_quantiles(intervals: DataFrame) -> DataFrame:
    """Compute the approximate p10, p50 and p90 of side A's gold lead per lane and minute."""
    return (
        _with_lead(intervals)
        .groupBy("lane", "interval_min")
        .agg(
            F.count("*").alias("samples"),
            quantile_sketch("lead", [0.1, 0.5, 0.9]).alias("q"),
        )
        .selectExpr(
            "lane",
            "interval_min",
            "samples",
            "q[0] AS p10",
            "q[1] AS p50",
            "q[2] AS p90",
        )
    )


def gold_swings(
    participants: DataFrame, teams: DataFrame, frames: DataFrame
) -> DataFrame:
    """Compute the maximum and final team gold leads and the number of lead changes per match.

    Only frames with a non-null gold value for every player on both teams are used.
    """
    rosters = (
        participants.filter(F.col("team_id").isin(TEAM_A, TEAM_B))
        .selectExpr(
            "match_id",
            f"struct(participant_id, IF(team_id = {TEAM_A}, 1, -1)) AS entry",
        )
        .groupBy("match_id")
        .agg(F.map_from_entries(F.collect_list("entry")).alias("sign_of"))
        .filter("size(array_distinct(map_values(sign_of))) = 2")
    )
    leads = (
        frames.join(rosters, "match_id")
        .withColumn("signed_gold", F.expr("total_gold * sign_of[participant_id]"))
        .groupBy("match_id", "frame_index")
        .agg(
            F.sum("signed_gold").alias("lead"),
            (F.count("signed_gold") == F.max(F.size("sign_of"))).alias("is_complete"),
        )
        .filter("is_complete")
    )
    match_window = Window.partitionBy("match_id").orderBy("frame_index")
    preceding_window = match_window.rowsBetween(Window.unboundedPreceding, -1)
    a_is_ahead = F.when(F.col("lead") != 0, F.col("lead") > 0)
    outcomes = teams.filter(F.col("team_id") == TEAM_A).select("match_id", "win")
    return (
        leads.withColumn(
            "has_turned", a_is_ahead != F.last(a_is_ahead, True).over(preceding_window)
        )
        .groupBy("match_id")
        .agg(
            F.count("*").alias("frames"),
            F.expr("greatest(max(lead), 0) AS max_lead_a"),
            F.expr("greatest(max(-lead), 0) AS max_lead_b"),
            F.max_by("lead", "frame_index").alias("final_lead"),
            F.count_if("has_turned").alias("lead_changes"),
        )
        .join(outcomes, "match_id", "left")
        .selectExpr(
            "* EXCEPT (win)",
            "CASE WHEN win THEN max_lead_b WHEN NOT win THEN max_lead_a END AS winner_deficit",
        )
    )


def first_objective_rates(
    objectives: DataFrame, teams: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute the win rate of teams that took an objective first, for the matches in `labels`."""
    return (
        objectives.filter("is_first")
        .join(teams.dropna(subset="win"), list(TEAMS.keys))
        .join(labels, "match_id")
        .groupBy("patch", "tier", "objective_name")
        .agg(
            F.count("*").alias("teams"),
            F.count_if("win").alias("wins"),
            (F.count_if("win") / F.count("*")).alias("win_rate"),
            F.avg("kills").alias("avg_kills"),
        )
    )


def lane_lead_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return win rates by lane gold lead at 5, 10, 15 and 20 minutes."""
    return lead_conversion(_read_lane_gold(spark, folder))


def approx_gold_lead_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of the lane gold difference at each minute mark."""
    return lead_quantiles(_read_lane_gold(spark, folder))


def team_gold_swings(spark: SparkSession, folder: str) -> DataFrame:
    """Return lead change and comeback metrics for each match."""
    tables = (
        PARTICIPANTS.only("team_id"),
        TEAMS,
        timestamped_participant_frames("total_gold"),
    )
    return gold_swings(*open_silver(spark, folder).read_all(*tables))


def first_objective_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranked win rate of teams that took an objective first, per patch and tier."""
    objectives, teams, matches, participants, ladder = open_silver(
        spark, folder
    ).read_all(
        OBJECTIVES,
        TEAMS,
        MATCHES.only("queue_id", "game_version"),
        PARTICIPANTS.only("puuid"),
        LEAGUE_ENTRIES.only("tier"),
    )
    labels = match_labels(filter_ranked_matches(matches), participants, ladder)
    return first_objective_rates(objectives, teams, labels)


def _read_lane_gold(spark: SparkSession, folder: str) -> DataFrame:
    silver = open_silver(spark, folder)
    return read_intervals(silver, silver.read(lane_players("win")), ["total_gold"])


def _with_lead(intervals: DataFrame) -> DataFrame:
    return intervals.selectExpr("*", "total_gold_a - total_gold_b AS lead").dropna(
        subset="lead"
    )
