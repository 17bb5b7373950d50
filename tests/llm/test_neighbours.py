import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from matchlake.llm.kmeans_tree import KMeansTree
from matchlake.llm.neighbours import (
    SearchConfig,
    TreeIndex,
    embedding_neighbours,
    nearest_neighbours,
    filter_valid_vectors,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import untidy


def make_embeddings_df(spark, vectors: list):
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )


def find_exact_neighbours(points: np.ndarray, query_ids: range) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        neighbour_ids = [
            n for n in np.argsort(distances, kind="stable") if n != query_id
        ][:10]
        rows += [
            (query_id, rank, n, distances[n]) for rank, n in enumerate(neighbour_ids, 1)
        ]
    return rows


def recall(actual: list[tuple], points: np.ndarray, query_ids: range) -> float:
    exact_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in find_exact_neighbours(points, query_ids)
    }
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    for query_id, _, vec_id, distance in actual:
        assert distance == pytest.approx(
            math.dist(points[query_id], points[vec_id]), rel=1e-14
        )
    return len(
        exact_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(exact_pairs)


def test_best_bin_first_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = np.random.default_rng(0).normal(size=(500, 5))
    tree = KMeansTree.fit(points, branching=4, leaf_points=8)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert [next(tree.best_bins(point)) for point in points] == tree.leaves_of(
        points
    ).tolist()
    assert sorted(tree.best_bins(points[0])) == leaves


def test_calibration_generalizes_to_other_queries_and_prunes_most_leaves(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 12)).repeat(100, axis=0) + rng.normal(
        0, 0.3, (4000, 12)
    )
    vectors_df = filter_valid_vectors(make_embeddings_df(spark, points.tolist()))
    queries_df = vectors_df.filter("vec_id % 8 = 0")
    index = TreeIndex.build(
        vectors_df, SearchConfig(tree_sample=2000, calibration_sample=60, cell_rows=300)
    )
    calibration = index.calibrate(queries_df)
    assert index.rows.count() == len(points)
    assert calibration.visits < len(index.leaf_bounds) / 8
    actual = collect_sorted_rows(index.search(queries_df, calibration.visits))
    assert recall(actual, points, range(0, 4000, 8)) >= 0.9


def test_splits_large_duplicate_cluster_and_breaks_ties_by_lowest_id(spark):
    points = np.random.default_rng(0).integers(1, 4, (300, 3)) + 1e7
    points[::3] = points[0]
    embeddings_df = untidy(make_embeddings_df(spark, points.tolist()), "vec_id")
    config = SearchConfig(recall=1, cell_rows=16, block_queries=4)
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 10 = 0"), config
    )
    assert collect_sorted_rows(result_df) == find_exact_neighbours(
        points, range(0, 300, 10)
    )


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    embeddings_df = make_embeddings_df(
        spark, [[1.0, 0.0], [4.0, 4.0], *invalid_vectors]
    )
    assert collect_sorted_rows(nearest_neighbours(embeddings_df, embeddings_df)) == [
        (0, 1, 1, 5.0),
        (1, 1, 0, 5.0),
    ]


@pytest.mark.parametrize(("rows", "queries"), [(0, 1), (1, 1), (2, 0)])
def test_returns_no_rows_without_candidates_or_queries(spark, rows, queries):
    input_dfs = (make_embeddings_df(spark, [[1.0]] * size) for size in (rows, queries))
    assert collect_sorted_rows(nearest_neighbours(*input_dfs)) == []


def test_recall_on_sample(spark, large_sample):
    table = pq.read_table(f"{large_sample}/embeddings.parquet").sort_by("vec_id")
    points = np.array(table["embedding"].to_pylist())
    actual = collect_sorted_rows(embedding_neighbours(spark, large_sample))
    assert recall(actual, points, range(0, len(points), 100)) >= 0.9
