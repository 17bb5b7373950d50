"""Champion analytics: pick, ban and win rates, counters and synergies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.numbers import true_fraction
from matchlake.gold.labels import match_patches
from matchlake.gold.matchups import lane_pairs, lane_players
from matchlake.operators.ranking import paginate, top_n_per_group
from matchlake.operators.schemas import union_all
from matchlake.silver.matches import BANS, MATCHES, RANKED_QUEUE, TEAMS
from matchlake.silver.participants import PARTICIPANTS
from matchlake.silver.readers import open_silver


def filter_ranked_matches(matches: DataFrame) -> DataFrame:
    return matches.filter(F.col("queue_id") == RANKED_QUEUE)


def top_picks(
    participants: DataFrame, page_size: int = 10, offset: int = 0
) -> DataFrame:
    """Return one page of champions ordered by pick count, with their share of total picks."""
    picks = participants.groupBy("champion_name").agg(F.count("*").alias("picks"))
    pick_share = F.col("picks") / picks.select(F.sum("picks")).scalar()
    page = paginate(
        picks, [F.desc("picks"), F.asc_nulls_last("champion_name")], page_size, offset
    )
    return page.select(
        "place", "champion_name", "picks", pick_share.alias("pick_share")
    )


def patch_rates(
    matches: DataFrame, participants: DataFrame, bans: DataFrame
) -> DataFrame:
    """Compute pick, ban and win rates per patch and champion in ranked games.

    A champion banned by both teams in a match counts as one ban.
    """
    patches = match_patches(filter_ranked_matches(matches))
    match_counts = patches.groupBy("patch").agg(F.count("*").alias("patch_matches"))
    picks_and_bans = union_all(
        [
            participants.selectExpr(
                "match_id", "champion_id", "true AS is_pick", "win"
            ),
            bans.selectExpr("match_id", "champion_id", "false AS is_pick").distinct(),
        ]
    )
    return (
        picks_and_bans.filter("champion_id > 0")
        .join(patches, "match_id")
        .groupBy("patch", "champion_id")
        .agg(
            F.count_if("is_pick").alias("picks"),
            F.count_if(~F.col("is_pick")).alias("bans"),
            true_fraction("win").alias("win_rate"),
        )
        .join(match_counts, "patch")
        .selectExpr(
            "patch",
            "champion_id",
            "patch_matches",
            "picks",
            "bans",
            "picks / patch_matches AS pick_rate",
            "bans / patch_matches AS ban_rate",
            "win_rate",
        )
    )


def patch_rate_changes(rates: DataFrame) -> DataFrame:
    """Compute `patch_rates` deltas between consecutive patches in version order (31.9, 31.10).

    The window input is one row per patch and champion, so it does not grow with match volume.
    """
    version_parts = [
        F.split("patch", "[.]")[i].try_cast("decimal(38,0)") for i in (0, 1)
    ]
    champion_window = Window.partitionBy("champion_id").orderBy("patch_no")
    patch_metrics = F.struct("patch_no", "patch", "picks", "pick_rate", "win_rate")
    return (
        rates.filter(F.col("patch").rlike(r"\A[0-9]+\.[0-9]+\z"))
        .withColumn(
            "patch_no", F.dense_rank().over(Window.orderBy(*version_parts, "patch"))
        )
        .dropna(subset="win_rate")
        .withColumn("before", F.lag(patch_metrics).over(champion_window))
        .filter("before.patch_no = patch_no - 1")
        .selectExpr(
            "patch",
            "champion_id",
            "before.patch AS previous_patch",
            "picks",
            "before.picks AS previous_picks",
            "pick_rate - before.pick_rate AS pick_rate_change",
            "win_rate - before.win_rate AS win_rate_change",
        )
    )


def head_to_head(pairs: DataFrame) -> DataFrame:
    """Count games with a known outcome and wins per lane, champion and opponent, for both sides."""
    return (
        pairs.filter("win_a IS NOT NULL AND champion_a_id <> champion_b_id")
        .selectExpr(
            "lane",
            """stack(2, champion_a_id, champion_b_id, win_a,
                        champion_b_id, champion_a_id, NOT win_a)
                AS (champion_id, opponent_id, won)""",
        )
        .groupBy("lane", "champion_id", "opponent_id")
        .agg(F.count("*").alias("games"), F.count_if("won").alias("wins"))
    )


def read_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    participants = open_silver(spark, folder).read(lane_players("champion_id", "win"))
    return head_to_head(lane_pairs(participants))


def hardest_opponents(
    matchups: DataFrame, min_games: int = 2, top_n: int = 3
) -> DataFrame:
    """Return the `head_to_head` matchups with the lowest win rate per champion and lane."""
    rates = matchups.filter(F.col("games") >= min_games).selectExpr(
        "*", "wins / games AS win_rate"
    )
    order_by = [F.asc("win_rate"), F.desc("games"), F.asc("opponent_id")]
    return top_n_per_group(rates, ["champion_id", "lane"], order_by, top_n).select(
        "champion_id", "lane", "place", "opponent_id", "games", "wins", "win_rate"
    )


def synergies(
    matches: DataFrame, teams: DataFrame, participants: DataFrame, min_games: int = 2
) -> DataFrame:
    """Compare each same-team champion pair's ranked win rate with their mean individual win rate.

    Pairs are generated within each team's row (ten pairs for five champions). Self-pairs are
    also included so that the same aggregation yields each champion's individual win rate.
    """
    lineups = participants.groupBy("match_id", "team_id").agg(
        F.sort_array(F.collect_set("champion_id")).alias("champions")
    )
    outcomes = teams.dropna(subset="win").join(
        filter_ranked_matches(matches), "match_id", "left_semi"
    )
    pair_stats = (
        lineups.join(outcomes, ["match_id", "team_id"])
        .selectExpr("win", "champions", "explode(champions) AS champion_low_id")
        .selectExpr(
            "win",
            "champion_low_id",
            "explode(filter(champions, other -> other >= champion_low_id)) AS champion_high_id",
        )
        .groupBy("champion_low_id", "champion_high_id")
        .agg(F.count("*").alias("games"), F.count_if("win").alias("wins"))
        .selectExpr("*", "wins / games AS win_rate")
    )
    self_pair_rate = F.max(
        F.expr("IF(champion_low_id = champion_high_id, win_rate, NULL)")
    )
    individual_rates = [
        self_pair_rate.over(Window.partitionBy(c))
        for c in ("champion_low_id", "champion_high_id")
    ]
    return (
        pair_stats.withColumn(
            "expected_win_rate", (individual_rates[0] + individual_rates[1]) / 2
        )
        .filter("champion_low_id < champion_high_id")
        .filter(F.col("games") >= min_games)
    )


def champion_top_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most picked champions across all game modes."""
    return top_picks(
        open_silver(spark, folder).read(PARTICIPANTS.only("champion_name"))
    )


def champion_patch_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each champion's ranked pick, ban and win rates per patch."""
    return patch_rates(
        *open_silver(spark, folder).read_all(
            MATCHES.only("queue_id", "game_version"),
            PARTICIPANTS.only("champion_id", "win"),
            BANS,
        )
    )


def patch_win_rate_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patch-over-patch change in each champion's ranked pick and win rates."""
    return patch_rate_changes(champion_patch_rates(spark, folder))


def champion_counters(
    spark: SparkSession, folder: str, min_games: int = 2
) -> DataFrame:
    """Return each champion's top three counters per lane, regardless of team side."""
    return hardest_opponents(read_head_to_head(spark, folder), min_games)


def champion_synergy(spark: SparkSession, folder: str, min_games: int = 2) -> DataFrame:
    """Compare each champion pair's win rate with the rate expected from their individual rates."""
    tables = open_silver(spark, folder).read_all(
        MATCHES.only("queue_id"), TEAMS, PARTICIPANTS.only("team_id", "champion_id")
    )
    return synergies(*tables, min_games)
