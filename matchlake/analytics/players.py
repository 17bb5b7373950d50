"""Player analytics: profiles, ladder standings and distinct player counts per champion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.bronze.tables import LEAGUE_ENTRIES_RAW
from matchlake.functions.text import extract_patch
from matchlake.operators.joins import salted_lookup
from matchlake.silver.current_ladder import newest_per_player, parse_ladder_observations
from matchlake.silver.matches import MATCHES
from matchlake.silver.participants import NON_PLAYER_PUUIDS, PARTICIPANTS
from matchlake.silver.players import ACCOUNTS, LEAGUE_ENTRIES, SUMMONERS
from matchlake.silver.readers import open_silver
from matchlake.sources.lake import Layer

# Ladder tiers and the divisions within a tier, ordered from highest to lowest.
TIERS = "CHALLENGER GRANDMASTER MASTER DIAMOND EMERALD PLATINUM GOLD SILVER BRONZE IRON".split()
DIVISIONS = ["I", "II", "III", "IV"]

# 2^14 HyperLogLog registers give a 0.8% standard error using at most 8 KB per sketch.
_SKETCH_BITS = 14


def filter_human_players(participants: DataFrame) -> DataFrame:
    return participants.filter(~F.col("puuid").isin(*NON_PLAYER_PUUIDS))


def career_stats(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute games, wins, KDA, most played champion and last game end time per player."""
    champion_stats = (
        participants.join(matches, "match_id", "left")
        .groupBy("puuid", "champion_id")
        .agg(
            F.count("*").alias("games"),
            F.count_if("win").alias("wins"),
            F.sum(F.zeroifnull("kills") + F.zeroifnull("assists")).alias("takedowns"),
            F.sum(F.zeroifnull("deaths")).alias("deaths"),
            F.max("game_end_timestamp").alias("last_game_end"),
        )
    )
    champion_sort_key = F.expr(
        "IF(champion_id IS NULL, NULL, struct(-games, champion_id))"
    )
    return champion_stats.groupBy("puuid").agg(
        F.sum("games").alias("games"),
        F.sum("wins").alias("wins"),
        (F.sum("takedowns") / F.greatest(F.sum("deaths"), F.lit(1))).alias("kda"),
        F.min_by("champion_id", champion_sort_key).alias("main_champion_id"),
        F.max("last_game_end").alias("last_game_end"),
    )


def standings(ladder: DataFrame) -> DataFrame:
    """Compute each ranked player's `standing` per region and queue. Ties share a standing.

    To avoid sorting all players, count them per distinct score and join the running total back.
    A ladder has only a few thousand distinct scores regardless of the number of players.
    """
    ladder_keys = ["region", "queue_type"]
    score_keys = [*ladder_keys, "tier", "rank", "league_points"]
    players = ladder.dropna(subset=score_keys).filter(
        F.col("tier").isin(TIERS) & F.col("rank").isin(DIVISIONS)
    )
    ladder_window = Window.partitionBy(*ladder_keys)
    higher_scores_window = ladder_window.orderBy(
        F.array_position(F.lit(TIERS), F.col("tier")),
        F.array_position(F.lit(DIVISIONS), F.col("rank")),
        F.desc("league_points"),
    ).rowsBetween(Window.unboundedPreceding, -1)
    score_counts = players.groupBy(*score_keys).count()
    score_standings = score_counts.select(
        *score_keys,
        (F.zeroifnull(F.sum("count").over(higher_scores_window)) + 1).alias("standing"),
        F.sum("count").over(ladder_window).alias("ladder_size"),
    )
    player_standings = salted_lookup(
        players, score_standings, score_keys, spread_by="puuid"
    )
    return player_standings.select("puuid", *score_keys, "standing", "ladder_size")


def distinct_players(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute exact pick counts and approximate distinct players, cubed by patch and champion.

    One HyperLogLog sketch is built per patch and champion, then merged for the coarser levels.
    """
    sketches = (
        filter_human_players(participants)
        .dropna(subset="champion_id")
        .join(matches, "match_id", "left")
        .groupBy(extract_patch(F.col("game_version")).alias("patch"), "champion_id")
        .agg(
            F.count("*").alias("picks"),
            F.hll_sketch_agg("puuid", _SKETCH_BITS).alias("sketch"),
        )
    )
    level = F.lit(["patch_champion", "patch", "champion", "all"])[
        F.grouping_id().cast("int")
    ]
    return (
        sketches.cube("patch", "champion_id")
        .agg(
            level.alias("level"),
            F.sum("picks").alias("picks"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players"),
        )
        .select("level", "patch", "champion_id", "picks", "players")
    )


def player_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build one profile per ladder player from league, account, summoner and match data."""
    ladder, accounts, summoners, participants, matches = open_silver(
        spark, folder
    ).read_all(
        LEAGUE_ENTRIES.only("tier", "league_points"),
        ACCOUNTS,
        SUMMONERS.only("summoner_level"),
        PARTICIPANTS.only("puuid", "champion_id", "win", "kills", "deaths", "assists"),
        MATCHES.only("game_end_timestamp"),
    )
    stats = career_stats(participants, matches)
    return (
        ladder.join(accounts, "puuid", "left")
        .join(summoners, "puuid", "left")
        .join(stats, "puuid", "left")
        .fillna(0, ["games", "wins"])
        .select(
            *accounts.columns,
            "summoner_level",
            "tier",
            "league_points",
            *stats.columns[1:],
        )
    )


def ladder_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all players on each region's ladder by their latest tier, division and points."""
    raw_entries = Layer.open(spark, folder).read(LEAGUE_ENTRIES_RAW)
    return standings(newest_per_player(parse_ladder_observations(raw_entries)))


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct player count for each champion, per patch and overall."""
    return distinct_players(
        *open_silver(spark, folder).read_all(
            PARTICIPANTS.only("puuid", "champion_id"), MATCHES.only("game_version")
        )
    )
