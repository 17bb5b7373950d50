"""Predict the winner of a match from the stats of its five lanes at minute 15."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.gold.matchups import lane_players, read_intervals
from matchlake.gold.tables import FRAME_STATS, add_side_suffixes
from matchlake.models.holdout import is_held_out
from matchlake.silver.matches import MATCHES, TEAM_A, TEAMS
from matchlake.silver.readers import open_silver
from matchlake.sources.location import materialize

MINUTE = 15
LANES = 5


def build_win_examples(
    matches: DataFrame, teams: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Build one example per match with a known outcome and complete stats for all five lanes.

    `leads` holds side a's total lead in each stat.
    """
    is_complete = " AND ".join(
        f"{stat} IS NOT NULL" for stat in add_side_suffixes(FRAME_STATS)
    )
    leads_sql = ", ".join(f"double(sum({stat}_a - {stat}_b))" for stat in FRAME_STATS)
    outcomes = teams.filter(F.col("team_id") == TEAM_A).dropna(subset="win")
    return (
        intervals.filter(F.col("interval_min") == MINUTE)
        .groupBy("match_id")
        .agg(
            F.expr(f"array({leads_sql}) AS leads"),
            F.expr(f"count(*) = {LANES} AND every({is_complete}) AS is_usable"),
        )
        .filter("is_usable")
        .join(matches.dropna(subset="game_id"), "match_id")
        .join(outcomes, "match_id")
        .withColumn("is_held_out", is_held_out())
        .selectExpr("match_id", "is_held_out", "win AS win_a", "leads")
    )


def predict_wins(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training split and score all examples.

    Falls back to a probability of 0.5 for every match if the training split lacks either class.
    """
    examples, _ = materialize(examples)
    training = examples.filter("NOT is_held_out").select(
        array_to_vector(F.col("leads")).alias("features"),
        F.expr("double(win_a) AS label"),
    )
    log_odds = "0D"
    if training.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
        terms = (
            f"leads[{i}] * {weight}D"
            for i, weight in enumerate(model.coefficients.toArray())
        )
        log_odds = " + ".join([f"{model.intercept}D", *terms])
    probability = F.expr(f"1 / (1 + exp(-({log_odds})))")
    return examples.withColumn("win_probability", probability).drop("leads")


def win_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that team 100 wins each eligible match."""
    silver = open_silver(spark, folder)
    matches, teams, participants = silver.read_all(
        MATCHES.only("game_id"), TEAMS, lane_players()
    )
    intervals = read_intervals(silver, participants, minutes=[MINUTE])
    return predict_wins(build_win_examples(matches, teams, intervals))
