"""Patch and tier labels for matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.text import UNKNOWN, coalesce_unknown, extract_patch
from matchlake.operators.joins import salted_lookup
from matchlake.silver.matches import MATCHES
from matchlake.silver.participants import NON_PLAYER_PUUIDS, PARTICIPANTS
from matchlake.silver.players import LEAGUE_ENTRIES
from matchlake.silver.readers import open_silver


def with_match_tier(participants: DataFrame, league_entries: DataFrame) -> DataFrame:
    """Add each participant's tier as `vote` and the most frequent vote in the match as `tier`.

    Missing tiers count as UNKNOWN, which can be the mode; ties go to the lexicographic minimum.
    The league entry join is salted to handle skew from shared puuids, such as that of bots.
    """
    player_tiers = league_entries.selectExpr("puuid", "tier AS vote")
    is_hot_key = F.col("puuid").isin(*NON_PLAYER_PUUIDS)
    tier_mode = F.mode("vote", deterministic=True).over(Window.partitionBy("match_id"))
    return (
        salted_lookup(
            participants, player_tiers, ["puuid"], "match_id", is_hot=is_hot_key
        )
        .withColumn("vote", coalesce_unknown(F.col("vote")))
        .withColumn("tier", tier_mode)
    )


def match_patches(matches: DataFrame) -> DataFrame:
    return matches.select(
        "match_id", extract_patch(F.col("game_version")).alias("patch")
    )


def labelled_players(
    matches: DataFrame, participants: DataFrame, league_entries: DataFrame
) -> DataFrame:
    """Return the participants with their match's `patch` and `tier`."""
    players_with_tier = with_match_tier(participants, league_entries).drop(
        "puuid", "vote"
    )
    return players_with_tier.join(match_patches(matches), "match_id", "left").fillna(
        UNKNOWN, "patch"
    )


def match_labels(
    matches: DataFrame, participants: DataFrame, league_entries: DataFrame
) -> DataFrame:
    """Return each match's patch and tier, with participant counts for that tier and in total."""
    match_tiers = (
        with_match_tier(participants, league_entries)
        .groupBy("match_id", "tier")
        .agg(
            F.expr("count_if(vote = tier) AS tier_votes"),
            F.count("*").alias("participants"),
        )
    )
    defaults = {"tier": UNKNOWN, "tier_votes": 0, "participants": 0}
    return match_patches(matches).join(match_tiers, "match_id", "left").fillna(defaults)


def match_patch_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match with its patch, most frequent player tier and player count in that tier."""
    return match_labels(
        *open_silver(spark, folder).read_all(
            MATCHES.only("game_version"),
            PARTICIPANTS.only("puuid"),
            LEAGUE_ENTRIES.only("tier"),
        )
    )
