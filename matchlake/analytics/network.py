"""Graph analytics on players who share matches, showing crawl reachability from the top tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.analytics.players import TIERS, filter_human_players
from matchlake.operators.graph import connected_components, shortest_path_lengths
from matchlake.silver.participants import PARTICIPANTS
from matchlake.silver.players import LEAGUE_ENTRIES
from matchlake.silver.readers import open_silver
from matchlake.sources.location import materialize


def crawl_depths(
    participants: DataFrame, ladder: DataFrame, start_tier: str = TIERS[0]
) -> DataFrame:
    """Compute each player's distance from `start_tier` in shared matches; null if unreachable."""
    memberships, _ = materialize(
        filter_human_players(participants).select("match_id", "puuid")
    )
    ladder_players = ladder.select("puuid", "tier", F.lit(True).alias("on_ladder"))
    players, _ = materialize(
        memberships.select("puuid").distinct().join(ladder_players, "puuid", "left")
    )
    depths = shortest_path_lengths(
        players.filter(F.col("tier") == start_tier), memberships, "match_id", "puuid"
    )
    return players.join(depths, "puuid", "left").selectExpr(
        "puuid", "depth", "on_ladder IS NOT NULL AS on_ladder"
    )


def player_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of players linked by shared matches, excluding bots."""
    participants = open_silver(spark, folder).read(PARTICIPANTS.only("puuid"))
    return connected_components(filter_human_players(participants), "match_id", "puuid")


def player_crawl_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of match history hops needed to reach each player from the top tier."""
    silver = open_silver(spark, folder)
    return crawl_depths(
        *silver.read_all(PARTICIPANTS.only("puuid"), LEAGUE_ENTRIES.only("tier"))
    )
