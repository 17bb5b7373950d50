"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 10
_MAX_DEPTH = 32


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances.

    Uses a matrix product, so the floating-point error is a few ULPs of the squared norms.
    """
    return (
        squared_norms(points)[:, None]
        - 2 * points @ other_points.T
        + squared_norms(other_points)
    )


def squared_norms(points: np.ndarray) -> np.ndarray:
    return (points * points).sum(axis=1)


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree numbered depth-first from root 0, so leaves with nearby ids are close in space."""

    centres: np.ndarray
    children: list[list[int]]

    @classmethod
    def fit(cls, points: np.ndarray, branching: int, leaf_points: int) -> KMeansTree:
        """Split nodes with k-means until each has at most `leaf_points` or only identical points."""
        rng = np.random.default_rng(0)
        centroids = []
        children = []

        def build_subtree(node_points: np.ndarray, depth: int) -> int:
            node = len(centroids)
            centroids.append(node_points.mean(axis=0))
            children.append([])
            if len(node_points) > leaf_points and depth < _MAX_DEPTH:
                k = min(branching, -(-2 * len(node_points) // leaf_points))
                if len(clusters := _k_means(node_points, k, rng)) > 1:
                    children[node] = [
                        build_subtree(cluster, depth + 1) for cluster in clusters
                    ]
            return node

        build_subtree(points, 0)
        return cls(np.array(centroids), children)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if len(indices) and (children := self.children[node]):
                nearest = squared_distances(
                    points[indices], self.centres[children]
                ).argmin(axis=1)
                stack += [
                    (child, indices[nearest == i]) for i, child in enumerate(children)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent follows the nearest child and pushes its siblings onto a priority queue keyed
        by distance. The next descent starts from the closest queued node.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                distances = squared_norms(self.centres[children] - query).tolist()
                (_, node), *siblings = sorted(zip(distances, children))
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield node


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Run k-means with k-means++ initialization and return the non-empty clusters."""
    centroids = points[rng.integers(len(points))][None]
    while len(centroids) < k:
        min_sq_dists = np.maximum(squared_distances(points, centroids).min(axis=1), 0)
        if not 0 < min_sq_dists.sum() < np.inf:
            break
        centroids = np.vstack(
            [
                centroids,
                points[rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())],
            ]
        )
    for _ in range(_LLOYD_STEPS):
        labels = squared_distances(points, centroids).argmin(axis=1)
        clusters = [points[labels == label] for label in np.unique(labels)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters
