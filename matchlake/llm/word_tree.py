"""A hierarchical softmax that predicts a masked word within its class from its context window."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np

from matchlake.llm import arrays

_ROOT = -1
# Tree traversal costs several NumPy calls per level, so amortize it over multiple minibatches.
_BATCHES_PER_TRAVERSAL = 32

Minibatches = Iterable[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class HuffmanTrees:
    """One Huffman tree per word class, with internal nodes numbered by descending frequency.

    Internal node (fork) n has branches 2n and 2n + 1; `odds` holds the log ratio of their counts.
    `depths` holds the number of internal nodes on each word's path to the root.
    """

    branch_to_word: np.ndarray
    branch_to_fork: np.ndarray
    odds: np.ndarray
    depths: np.ndarray

    @classmethod
    def grow(cls, classes: np.ndarray, counts: np.ndarray) -> HuffmanTrees:
        weights = np.concatenate([counts, np.zeros_like(counts)])
        size = len(counts)
        merges = [np.zeros((0, 2), np.int64)]
        for class_id in np.unique(classes):
            nodes = np.flatnonzero(classes == class_id)
            while len(nodes) > 1:
                nodes = nodes[np.argsort(weights[nodes], kind="stable")]
                # Nodes weighing no more than the two smallest combined can be merged in one pass.
                num_pairs = (
                    np.searchsorted(weights[nodes], weights[nodes[:2]].sum(), "right")
                    // 2
                )
                merges.append(nodes[: 2 * num_pairs].reshape(num_pairs, 2))
                weights[size : size + num_pairs] = weights[merges[-1]].sum(axis=1)
                nodes = np.concatenate(
                    [nodes[2 * num_pairs :], np.arange(size, size + num_pairs)]
                )
                size += num_pairs
        order = np.argsort(-weights[len(counts) : size], kind="stable")
        children = np.concatenate(merges)[order]
        branches = np.full(size, _ROOT, np.int32)
        branches[children.ravel()] = np.arange(children.size)
        log_odds = np.log(weights[children[:, 0]] / weights[children[:, 1]]).astype(
            np.float32
        )
        depths = np.zeros(size, np.uint8)
        for pairs in reversed(merges):
            size -= len(pairs)
            depths[pairs] = depths[size : size + len(pairs), None] + 1
        return cls(
            branches[: len(counts)],
            branches[len(counts) + order],
            log_odds,
            depths[: len(counts)],
        )

    def deepest_first(self, words: np.ndarray) -> np.ndarray:
        """Return the indices of words with nonzero depth, sorted by descending depth."""
        depths = self.depths.take(words)
        return np.argsort(~depths, kind="stable")[: np.count_nonzero(depths)]

    def climb(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the branches at each level, from leaf to root.

        `words` must be sorted by descending depth, so each level covers a prefix of them.
        """
        branches = self.branch_to_word.take(words)
        for num_active in (
            len(words) - np.cumsum(np.bincount(self.depths.take(words)))[:-1]
        ):
            yield branches[:num_active]
            branches = self.branch_to_fork.take(branches[:num_active] >> 1)

    def paths(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated leaf-to-root branch paths and their per-word offsets."""
        bounds = arrays.bounds_of(self.depths.take(words))
        order = self.deepest_first(words)
        starts = bounds.take(order)
        paths = np.empty(bounds[-1], np.int32)
        for level, branches in enumerate(self.climb(words.take(order))):
            paths[level:][starts[: len(branches)]] = branches
        return paths, bounds


@dataclass(frozen=True)
class HierarchicalSoftmax:
    """Shifts each internal node's log-odds by its vector dotted with the summed context embeddings.

    The word and node tables each have `vectors` rows, a power of two: half are reserved for the
    most frequent entries and the rest are shared. Words are identified by frequency rank.
    `dimension` must be even.
    """

    vectors: int = 1 << 15
    dimension: int = 8

    @property
    def size(self) -> int:
        return 2 * self.dimension * self.vectors

    def initial_weights(self) -> np.ndarray:
        """Return initial weights that predict within-class word frequency regardless of context."""
        weights = np.zeros(self.size, np.float32)
        embedding, _ = self._tables(weights)
        embedding[:] = np.random.default_rng(0).normal(0, 0.1, embedding.shape)
        return weights

    def initial_squares(self) -> np.ndarray:
        """Return the initial per-vector squared-gradient accumulators for `descend`."""
        return np.ones((2, self.vectors), np.float32)

    def log_probabilities(
        self,
        weights: np.ndarray,
        trees: HuffmanTrees,
        windows: np.ndarray,
        words: np.ndarray,
    ) -> np.ndarray:
        """Return the log-probability of each word within its class."""
        embedding, node_vectors = self._tables(weights)
        order = trees.deepest_first(words)
        contexts = _context_vectors(embedding, self._rows(windows.take(order, axis=0)))
        log_probs = np.zeros(len(order))
        for branches in trees.climb(words.take(order)):
            nodes = branches >> 1
            active = slice(len(branches))
            scores = _rowwise_dot(
                node_vectors.take(self._rows(nodes), axis=0), contexts[active]
            )
            margins = _branch_signs(branches) * (trees.odds.take(nodes) + scores)
            log_probs[active] += np.minimum(margins, 0) - np.log(
                1 + np.exp(-np.abs(margins))
            )
        return np.bincount(order, log_probs, len(words))

    def descend(
        self,
        weights: np.ndarray,
        accumulators: np.ndarray,
        rate: float,
        trees: HuffmanTrees,
        minibatches: Minibatches,
    ) -> None:
        """Apply one sparse, in-place AdaGrad update per (windows, words) minibatch."""
        (embedding, node_vectors), (word_acc, node_acc) = (
            self._tables(weights),
            accumulators,
        )
        for context_rows, depths, nodes, signs, log_odds in self._walks(
            trees, minibatches
        ):
            contexts = _context_vectors(embedding, context_rows)
            width = context_rows.shape[1]
            path_vectors = node_vectors.take(nodes, axis=0)
            node_updates = contexts.repeat(depths, axis=0)
            errors = 0.5 * (
                signs
                - np.tanh(0.5 * (log_odds + _rowwise_dot(path_vectors, node_updates)))
            )
            path_vectors *= errors[:, None]
            context_grads = np.add.reduceat(
                _as_complex(path_vectors), np.cumsum(depths) - depths
            ).view(np.float32)

            sq_norms = errors * errors * _rowwise_dot(contexts, contexts).repeat(depths)
            node_updates *= (
                errors * _update_adagrad_rates(rate, node_acc, nodes, sq_norms)
            )[:, None]
            _scatter_add_rows(node_vectors, nodes, node_updates)

            # Rotation preserves the gradient norm, so it is the same for every word in a window.
            rows = context_rows.ravel()
            sq_norms = _rowwise_dot(context_grads, context_grads).repeat(width)
            rotated = context_grads @ _build_rotation_matrix(width, self.dimension).T
            embedding_updates = rotated.reshape(-1, self.dimension)
            embedding_updates *= _update_adagrad_rates(rate, word_acc, rows, sq_norms)[
                :, None
            ]
            _scatter_add_rows(embedding, rows, embedding_updates)

    def _tables(self, weights: np.ndarray) -> np.ndarray:
        return weights.reshape(2, self.vectors, self.dimension)

    def _rows(self, ranks: np.ndarray) -> np.ndarray:
        half = self.vectors // 2
        return np.minimum(ranks, half + (ranks & half - 1)).astype(np.intp, copy=False)

    def _walks(self, trees: HuffmanTrees, minibatches: Minibatches) -> Iterator[tuple]:
        """Yield each minibatch's context rows, word depths, and per-node rows, signs and log-odds.

        Single-word classes are skipped: they have no internal nodes and therefore no gradient.
        """
        for group in batched(minibatches, _BATCHES_PER_TRAVERSAL):
            context_batches, target_batches = [], []
            for windows, words in group:
                order = trees.deepest_first(words)
                context_batches.append(self._rows(windows.take(order, axis=0)))
                target_batches.append(words.take(order))
            branches, bounds = trees.paths(np.concatenate(target_batches))
            nodes, depths = branches >> 1, np.diff(bounds)
            rows = self._rows(nodes)
            signs = _branch_signs(branches)
            log_odds = trees.odds.take(nodes)
            batch_bounds = arrays.bounds_of([len(words) for words in target_batches])
            for context_rows, (start, end) in zip(
                context_batches, pairwise(batch_bounds)
            ):
                span = slice(bounds[start], bounds[end])
                yield context_rows, depths[start:end], rows[span], signs[
                    span
                ], log_odds[span]


def _context_vectors(embedding: np.ndarray, context_rows: np.ndarray) -> np.ndarray:
    rotations = _build_rotation_matrix(context_rows.shape[1], embedding.shape[1])
    return embedding.take(context_rows, axis=0).reshape(-1, len(rotations)) @ rotations


@lru_cache(maxsize=1)
def _build_rotation_matrix(width: int, dimension: int) -> np.ndarray:
    """Build a matrix that sums a window's embeddings, rotating each by position to encode order."""
    targets = np.add.outer(np.arange(width), np.arange(dimension)) % dimension
    return np.eye(dimension, dtype=np.float32)[targets.ravel()]


def _branch_signs(branches: np.ndarray) -> np.ndarray:
    return 1 - 2 * (branches & 1).astype(np.float32)


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _update_adagrad_rates(
    rate: float, accumulator: np.ndarray, rows: np.ndarray, sq_norms: np.ndarray
) -> np.ndarray:
    """Accumulate squared gradient norms at `rows` and return each row's learning rate."""
    np.add.at(accumulator, rows, sq_norms.view(np.float32))
    return rate / np.sqrt(accumulator.take(rows))


def _as_complex(vectors: np.ndarray) -> np.ndarray:
    """View as complex so NumPy's column-by-column sums and scatters handle two columns at once."""
    return vectors.view(np.complex64)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    for column, updates in zip(_as_complex(table).T, _as_complex(values).T.copy()):
        np.add.at(column, rows, updates)
