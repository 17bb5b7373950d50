"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Leaves are
concatenated and partitioned into equal-sized cells, so a skewed leaf is spread across tasks. Each
query traverses the tree best-bin-first and is routed to the cells of the leaves it visits. The
number of visits is increased until a query sample reaches the target recall against brute force.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.llm import arrays
from matchlake.llm.kmeans_tree import KMeansTree, squared_distances, squared_norms
from matchlake.llm.steps import (
    Batches,
    Columns,
    map_batches,
    checkpoint_and_count,
    with_group_aggregates,
)
from matchlake.llm.tables import deduplicate_by_id, read_table

NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"
_TASK_KEYS = ["cell", "block"]
_QUERY_BATCH_SIZE = 256
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters: target recall, sample size limits, tree shape and task sizes."""

    k: int = 10
    recall: float = 0.95
    tree_sample: int = 16_384
    calibration_sample: int = 256
    branching: int = 16
    leaf_points: int = 32
    cell_rows: int = 4096
    block_queries: int = 8192


class Calibration(NamedTuple):
    """The number of leaves to visit and the resulting recall on the query sample."""

    visits: int
    recall: float


@dataclass(frozen=True)
class TreeIndex:
    """Vectors indexed by leaf and cell. `leaf_bounds` holds each node's row offsets across cells."""

    settings: SearchConfig
    tree: Broadcast[KMeansTree]
    leaf_bounds: np.ndarray
    rows: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: SearchConfig = SearchConfig()
    ) -> TreeIndex:
        """Build an index from the output of `filter_valid_vectors`, which must not be empty."""
        points = _to_matrix(
            _sample(vectors, settings.tree_sample)["vector"].combine_chunks()
        )
        fitted_tree = KMeansTree.fit(points, settings.branching, settings.leaf_points)
        tree = vectors.sparkSession.sparkContext.broadcast(fitted_tree)
        schema = "vec_id long, vector array<double>, leaf int"
        with_leaves, _ = checkpoint_and_count(
            map_batches(vectors, _file, schema, tree=tree)
        )
        leaf_sizes = np.zeros(len(fitted_tree.centres), np.int64)
        for leaf, size in with_leaves.groupBy("leaf").count().collect():
            leaf_sizes[leaf] = size
        bounds = arrays.bounds_of(leaf_sizes)
        layout = pa.table(
            {
                "leaf": np.arange(len(leaf_sizes)),
                "first": bounds[:-1],
                "size": leaf_sizes,
            }
        )
        rows = with_leaves.join(
            F.broadcast(vectors.sparkSession.createDataFrame(layout)), "leaf"
        )
        cell_expr = (
            f"(first + pmod(xxhash64(vec_id), size)) DIV {settings.cell_rows} AS cell"
        )
        return cls(
            settings, tree, bounds, rows.selectExpr(*with_leaves.columns, cell_expr)
        )

    def calibrate(self, queries: DataFrame) -> Calibration:
        """Increase leaf visits until the sample recall minus two standard errors meets the target."""
        sample = _sample(queries, self.settings.calibration_sample)
        n_nodes = len(self.leaf_bounds) - 1
        ground_truth = self._nearest(
            queries.sparkSession.createDataFrame(sample), visits=n_nodes
        )
        true_leaves = dict(
            ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
        )
        true_leaf_ranks = []
        for query in sample.to_pylist():
            if query["vec_id"] in true_leaves:
                visit_order = self.tree.value.best_bins(np.array(query["vector"]))
                rank_by_leaf = {leaf: rank for rank, leaf in enumerate(visit_order)}
                true_leaf_ranks.append(
                    np.array(
                        [rank_by_leaf[leaf] for leaf in true_leaves[query["vec_id"]]]
                    )
                )
        visits = 1
        while True:
            recalls = np.array(
                [np.mean(ranks < visits) for ranks in true_leaf_ranks] or [1.0]
            )
            if (
                recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
                >= self.settings.recall
            ):
                return Calibration(visits, float(recalls.mean()))
            visits = math.ceil(1.1 * visits)

    def search(self, queries: DataFrame, visits: int) -> DataFrame:
        """Return the nearest neighbours found in each query's first `visits` leaves.

        Additional leaves are searched if those contain too few candidates.
        """
        return self._nearest(queries, visits).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _nearest(self, queries: DataFrame, visits: int) -> DataFrame:
        schema = "vec_id long, vector array<double>, cell long, leaves array<int>"
        routing_kwargs = {
            "tree": self.tree,
            "bounds": self.leaf_bounds,
            "settings": self.settings,
        }
        probes, _ = checkpoint_and_count(
            map_batches(
                queries, _route_queries, schema, visits=visits, **routing_kwargs
            )
        )
        block_count_expr = (
            f"ceil(count(leaves) / {self.settings.block_queries}) AS blocks"
        )
        vectors_and_probes = self.rows.unionByName(probes, allowMissingColumns=True)
        block_ids_expr = "if(leaves IS NULL, sequence(0, blocks - 1), array(pmod(xxhash64(vec_id), blocks)))"
        tasks = (
            with_group_aggregates(
                vectors_and_probes,
                ["cell"],
                "vec_id",
                block_count_expr,
                having="blocks > 0",
            )
            .withColumn("block", F.explode(F.expr(block_ids_expr)))
            .repartition(*_TASK_KEYS)
            .sortWithinPartitions(*_TASK_KEYS, "leaf")
        )
        schema = "query_id long, vec_id long, leaf int, score double"
        candidates = map_batches(tasks, _search_cells, schema, k=self.settings.k)
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.withColumn("rank", rank).filter(
            F.col("rank") <= self.settings.k
        )


def filter_valid_vectors(
    embeddings: DataFrame, dimension: int | None = None
) -> DataFrame:
    """Return (vec_id, vector) in double precision for `dimension` (default: the most common).

    Drops null vectors, zero vectors and vectors with a null or non-finite component.
    """
    raw_vectors = embeddings.selectExpr(
        "bigint(vec_id) vec_id", "cast(embedding AS array<double>) vector"
    )
    vectors = deduplicate_by_id(raw_vectors, "vec_id", "vector").filter(
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    if dimension is None:
        dimension = vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    return vectors.filter(F.size("vector") == F.lit(dimension))


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, settings: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return approximate nearest neighbours as query_id, rank, vec_id and score (distance).

    Both inputs need vec_id and embedding columns and are filtered by `filter_valid_vectors`. A
    query never matches the row with its own id, but can match identical vectors with other ids.
    Ties are broken by ascending vec_id. If there are fewer than k candidates, all are returned, so
    empty input produces an empty result.
    """
    if not 0 < settings.recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    vectors, n_vectors = checkpoint_and_count(filter_valid_vectors(embeddings))
    if not n_vectors:
        return embeddings.sparkSession.createDataFrame([], NEIGHBOURS_SCHEMA)
    index = TreeIndex.build(vectors, settings)
    queries = filter_valid_vectors(queries, dimension=index.tree.value.centres.shape[1])
    return index.search(queries, index.calibrate(queries).visits)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each vec_id divisible by 100."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"))


def _sample(vectors: DataFrame, max_rows: int) -> pa.Table:
    """Deterministically sample up to `max_rows` rows by hashing vec_id."""
    bucket = F.pmod(
        F.xxhash64("vec_id", F.lit("sample")), F.lit(max(1, vectors.count()))
    )
    return (
        vectors.filter(bucket < max_rows)
        .orderBy(bucket, "vec_id")
        .limit(max_rows)
        .toArrow()
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _file(batches: Batches, tree: Broadcast[KMeansTree]) -> Columns:
    for batch in batches:
        yield batch["vec_id"], batch["vector"], tree.value.leaves_of(
            _to_matrix(batch["vector"])
        )


def _route_queries(
    batches: Batches,
    tree: Broadcast[KMeansTree],
    bounds: np.ndarray,
    settings: SearchConfig,
    visits: int,
) -> Columns:
    leaf_offsets = bounds.tolist()
    cell_size = settings.cell_rows

    def get_leaves_by_cell(query: np.ndarray) -> dict[int, list[int]]:
        leaves_by_cell = defaultdict(list)
        n_candidates = 0
        for n_visited, leaf in enumerate(tree.value.best_bins(query)):
            if n_visited >= visits and n_candidates > settings.k:
                break
            n_candidates += leaf_offsets[leaf + 1] - leaf_offsets[leaf]
            for cell in range(
                leaf_offsets[leaf] // cell_size,
                (leaf_offsets[leaf + 1] - 1) // cell_size + 1,
            ):
                leaves_by_cell[cell].append(leaf)
        return leaves_by_cell

    for batch in batches:
        for offset in range(0, len(batch), _QUERY_BATCH_SIZE):
            queries = batch.slice(offset, _QUERY_BATCH_SIZE)
            routes = enumerate(map(get_leaves_by_cell, _to_matrix(queries["vector"])))
            rows, cells, leaves = zip(
                *((row, *entry) for row, route in routes for entry in route.items())
            )
            yield *queries.select(["vec_id", "vector"]).take(
                list(rows)
            ).columns, cells, leaves


def _search_cells(batches: Batches, k: int) -> Columns:
    for task in arrays.rebatch_by_group(batches, _TASK_KEYS, 1):
        if index_rows := task.filter(task["leaves"].is_null()):
            queries = task.filter(task["leaves"].is_valid())
            for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
                yield _search_cell(
                    index_rows, queries.slice(offset, _QUERY_BATCH_SIZE), k
                )


def _search_cell(
    index_rows: pa.RecordBatch, queries: pa.RecordBatch, k: int
) -> list[np.ndarray]:
    """Find each query's top-k neighbours within one cell.

    Candidates are shortlisted using matrix products, with a tolerance for floating-point error,
    then reranked by exact distance.
    """
    points, ids, leaves = _to_matrix(index_rows["vector"]), *(
        index_rows[c].to_numpy() for c in ("vec_id", "leaf")
    )
    query_vectors = _to_matrix(queries["vector"])
    query_ids = arrays.column_to_numpy(queries, "vec_id")
    visited_leaves = queries["leaves"].flatten().to_numpy()
    query_idx = np.repeat(np.arange(len(queries)), queries["leaves"].value_lengths())
    leaf_order = np.argsort(visited_leaves)
    approx_dists = np.full((len(queries), len(index_rows)), np.inf)
    for visits in np.split(
        leaf_order, arrays.run_bounds(visited_leaves[leaf_order])[1:-1]
    ):
        leaf_slice = slice(
            *np.searchsorted(leaves, visited_leaves[visits[0]] + np.arange(2))
        )
        approx_dists[query_idx[visits], leaf_slice] = squared_distances(
            query_vectors[query_idx[visits]], points[leaf_slice]
        )
    approx_dists[query_ids[:, None] == ids] = np.inf

    kth = min(k, len(index_rows)) - 1
    thresholds = np.partition(approx_dists, kth, axis=1)[:, kth]
    thresholds += _ROUNDING_TOLERANCE * (
        squared_norms(query_vectors) + squared_norms(points).max()
    )
    results = []
    for query_id, query_vector, distances, threshold in zip(
        query_ids, query_vectors, approx_dists, thresholds
    ):
        candidates = np.flatnonzero((distances <= threshold) & (distances < np.inf))
        scores = np.sqrt(squared_norms(points[candidates] - query_vector))
        top_k = np.lexsort((ids[candidates], scores))[:k]
        results.append(
            [
                np.full(len(top_k), query_id),
                ids[candidates[top_k]],
                leaves[candidates[top_k]],
                scores[top_k],
            ]
        )
    return list(map(np.concatenate, zip(*results)))
