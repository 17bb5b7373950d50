"""Impute lane positions that the API left blank.

The model is naive Bayes: a Gaussian per position for each per-minute stat, with a prior from how
often the champion is played in that position. Fitting takes two aggregations regardless of data
size, and missing stats are omitted from a player's score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.models.holdout import is_held_out
from matchlake.operators.joins import salted_lookup
from matchlake.silver.matches import LANE_MAP_ID, MATCHES
from matchlake.silver.participants import PARTICIPANTS
from matchlake.silver.readers import open_silver
from matchlake.sources.location import materialize

STATS = (
    "total_minions_killed",
    "neutral_minions_killed",
    "wards_placed",
    "vision_score",
    "gold_earned",
    "champ_experience",
)

# Smoothing keeps a constant stat or an unseen champion-position pair from dominating the score.
_VARIANCE_FLOOR = 1e-3
_PICK_PSEUDOCOUNT = 0.5


def build_position_examples(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """Return players on the lane map with their `split` and log-scaled per-minute `features`."""
    features_sql = ", ".join(
        f"log1p(try_divide({stat}, time_played) * 60)" for stat in STATS
    )
    label = F.nullif("team_position", F.lit(""))
    split = (
        F.when(label.isNull(), "unlabeled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    lane_matches = matches.filter(F.col("map_id") == LANE_MAP_ID).dropna(
        subset="game_id"
    )
    return participants.join(lane_matches, "match_id").select(
        *PARTICIPANTS.keys,
        split.alias("split"),
        label.alias("known_position"),
        "champion_id",
        F.expr(f"array({features_sql}) AS features"),
    )


def predict_positions(examples: DataFrame) -> DataFrame:
    """Fit on the 'train' split and return a `predicted_position` for every example."""
    examples, _ = materialize(examples)
    training = examples.filter("split = 'train'").withColumnRenamed(
        "known_position", "position"
    )
    pick_counts = (
        training.groupBy("champion_id", "position")
        .count()
        .groupBy("champion_id")
        .agg(F.expr("map_from_entries(collect_list(struct(position, count))) AS picks"))
    )
    log_density = (
        "zeroifnull(-(ln(bell.variance) + pow(x - bell.mean, 2) / bell.variance) / 2)"
    )
    score = f"""aggregate(
        zip_with(features, candidate.bells, (x, bell) -> {log_density}),
        ln(zeroifnull(picks[candidate.position]) + {_PICK_PSEUDOCOUNT}),
        (total, term) -> total + term)"""
    best = f"array_max(transform(candidates, candidate -> struct({score}, candidate.position)))"
    return (
        salted_lookup(examples, pick_counts, ["champion_id"], spread_by="match_id")
        .withColumn("candidates", _fit_position_profiles(training).scalar())
        .selectExpr(
            *PARTICIPANTS.keys,
            "split",
            "known_position",
            f"{best}.position AS predicted_position",
        )
    )


def missing_position_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's predicted position alongside the known position, if any."""
    tables = open_silver(spark, folder).read_all(
        PARTICIPANTS.only("team_position", "champion_id", "time_played", *STATS),
        MATCHES.only("map_id", "game_id"),
    )
    return predict_positions(build_position_examples(*tables))


def _fit_position_profiles(training: DataFrame) -> DataFrame:
    """Return a single row listing the mean and variance of every feature for each position."""
    gaussians_sql = ", ".join(
        f"struct(avg({feature}) AS mean, var_pop({feature}) + {_VARIANCE_FLOOR} AS variance)"
        for feature in (f"features[{index}]" for index in range(len(STATS)))
    )
    profiles = training.groupBy("position").agg(
        F.expr(f"array({gaussians_sql}) AS bells")
    )
    return profiles.selectExpr("collect_list(struct(position, bells))")
