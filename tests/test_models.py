"""Tests for model accuracy on held-out data, data leakage and degenerate inputs."""

from collections import defaultdict

import numpy as np
import pytest

from matchlake.models.lane_strength import fit_bradley_terry, champion_lane_strength
from matchlake.models.playstyles import STATS, playstyle_clusters, cluster_playstyles
from matchlake.models.positions import missing_position_model, predict_positions
from matchlake.models.win_probability import predict_wins, win_probability_model
from tests.compare import collect_sorted_rows, get_reference_sql_rows


def assert_solves_rating_equations(ratings: list[tuple], records: list[dict]) -> None:
    strengths = {(lane, champion): value for lane, champion, _, _, value in ratings}
    totals = defaultdict(lambda: np.zeros(3))
    for r in records:
        strength = strengths[r["lane"], r["champion_id"]]
        opponent_strength = strengths[r["lane"], r["opponent_id"]]
        expected_wins = r["games"] * strength / (strength + opponent_strength)
        totals[r["lane"], r["champion_id"]] += r["games"], r["wins"], expected_wins
    assert strengths.keys() == totals.keys()
    for lane, champion, games, wins, strength in ratings:
        total_games, total_wins, expected_wins = totals[lane, champion]
        assert (games, wins) == (total_games, total_wins)
        assert wins + 1 == pytest.approx(
            2 * strength / (strength + 1) + expected_wins, rel=0, abs=1e-5
        )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_lane_strength(spark, request, data):
    data_dir = request.getfixturevalue(data)
    ratings = collect_sorted_rows(champion_lane_strength(spark, data_dir))
    assert_solves_rating_equations(
        ratings, get_reference_sql_rows(data_dir, "head_to_head")
    )


def test_lane_strength_converges_on_large_counts_and_one_sided_matchups(spark):
    matchups = [
        (1, 2, 10**9, 6 * 10**8),
        (2, 3, 10**8, 10**7),
        (3, 4, 10**6, 10**6),
        (8, 9, 1, 1),
    ]
    symmetric_matchups = matchups + [
        (b, a, games, games - wins) for a, b, games, wins in matchups
    ]
    columns = ("lane", "champion_id", "opponent_id", "games", "wins")
    records = [dict(zip(columns, ("TOP", *matchup))) for matchup in symmetric_matchups]
    ratings = collect_sorted_rows(fit_bradley_terry(spark.createDataFrame(records)))
    assert_solves_rating_equations(ratings, records)


def test_win_probability_beats_base_rate_on_held_out_matches(spark, large_sample):
    result = win_probability_model(spark, large_sample).toPandas()
    held_out = result[result.is_held_out]
    base_rate = result[~result.is_held_out].win_a.mean()
    brier_score = ((held_out.win_probability - held_out.win_a) ** 2).mean()
    assert len(held_out) >= 60 and result.win_probability.between(0, 1).all()
    assert brier_score <= 0.75 * ((base_rate - held_out.win_a) ** 2).mean()


def test_held_out_labels_do_not_leak_into_win_model(spark):
    def predict_probabilities(label_sql: str) -> list[float]:
        examples_df = spark.range(60).selectExpr(
            "id AS match_id",
            "id % 5 = 0 AS is_held_out",
            f"{label_sql} AS win_a",
            "array(double(id), 0D) AS leads",
        )
        return [
            p
            for _, p in collect_sorted_rows(
                predict_wins(examples_df), "match_id", "win_probability"
            )
        ]

    assert predict_probabilities("id > 25") == pytest.approx(
        predict_probabilities("(id > 25) <> (id % 5 = 0)")
    )
    assert set(predict_probabilities("id % 5 = 0")) == {0.5}


def test_position_model_accuracy_on_held_out_matches(spark, large_sample):
    result = missing_position_model(spark, large_sample).toPandas()
    test_split = result[result.split == "test"]
    assert len(test_split) >= 500
    assert (test_split.predicted_position == test_split.known_position).mean() >= 0.8
    assert set(result.predicted_position) <= set(
        result[result.split == "train"].known_position
    )
    assert ((result.split == "unlabeled") == result.known_position.isna()).all()


def test_predicts_one_position_per_participant_on_edge_case_data(spark, awkward):
    result = missing_position_model(spark, awkward).toPandas()
    assert result.predicted_position.notna().all()
    assert not result.duplicated(["match_id", "participant_id"]).any()


def test_position_model_fits_on_training_rows_only(spark):
    data = [
        ("M", 1, "train", "TOP", 1, [1.0] * 6),
        ("M", 2, "train", "JUNGLE", 2, [5.0] * 6),
        ("M", 3, "test", "MIDDLE", None, [4.9] * 6),
        ("M", 4, "unlabeled", None, 2, [None] * 6),
    ]
    columns_ddl = (
        "match_id string, participant_id int, split string, known_position string"
    )
    examples_df = spark.createDataFrame(
        data, f"{columns_ddl}, champion_id int, features array<double>"
    )
    predicted = [row[-1] for row in collect_sorted_rows(predict_positions(examples_df))]
    assert predicted == ["TOP", "JUNGLE", "JUNGLE", "JUNGLE"]
    untrained_predictions_df = predict_positions(examples_df.where("split <> 'train'"))
    assert (
        collect_sorted_rows(untrained_predictions_df, "predicted_position")
        == [(None,)] * 2
    )


def make_performances_df(spark, stats: list[list[int]]):
    rows = [
        ("M", participant_id, 600, *values)
        for participant_id, values in enumerate(stats)
    ]
    rows += [("M", -1, 599, *[1] * 7), ("M", -2, 600, None, *[1] * 6)]
    columns_ddl = ", ".join(
        f"{name} bigint" for name in ("participant_id", "time_played", *STATS)
    )
    return spark.createDataFrame(rows, f"match_id string, {columns_ddl}")


def test_playstyles_explain_half_the_variance(spark, large_sample):
    result = playstyle_clusters(spark, large_sample).toPandas()
    assert set(result.cluster_id) == set(range(5))
    assert result.squared_distance.mean() <= 3.4


def test_playstyle_distances_are_measured_to_centroids(spark):
    stats = np.random.default_rng(1).integers(0, 50, (80, 7))
    stats[:, 2] = 7
    standardized = (stats - stats.mean(0)) / np.where(stats.std(0) > 0, stats.std(0), 1)
    result = collect_sorted_rows(
        cluster_playstyles(make_performances_df(spark, stats.tolist()))
    )
    _, _, clusters, distances = map(np.array, zip(*result))
    centroids = np.array(
        [standardized[clusters == cluster].mean(0) for cluster in range(5)]
    )
    assert distances == pytest.approx(
        ((standardized - centroids[clusters]) ** 2).sum(1)
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_playstyle_cluster_count_equals_distinct_point_count(spark, distinct):
    stats = [[n**4] * 7 for n in range(distinct) for _ in range(300 if n else 1)]
    result_df = cluster_playstyles(make_performances_df(spark, stats))
    assert result_df.count() == len(stats)
    assert result_df.select("cluster_id").distinct().count() == distinct
