"""Multi-label document classification based only on each document's text.

Spark counts how often each hashed word co-occurs with each binary label across all labelled
documents. A logistic regression then combines a document's most predictive words with its style
features. Only the regression, which has few weights, is fitted on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm import arrays
from matchlake.llm.steps import Batches, Columns, map_batches, checkpoint_and_count
from matchlake.llm.tables import select_document_texts, deduplicate_by_id
from matchlake.operators.joins import broadcast_if_small

SAMPLE_ROWS = 20_000

_WORD_HASH_BITS = 20
_UNLABELLED = -1

# Pseudo-count, in documents, that smooths each word's positive rate towards the base rate.
_WORD_PRIOR = 2
# Each threshold adds a feature counting the words whose log-odds exceed the base log-odds by that margin.
_LOG_ODDS_THRESHOLDS = (1.5, 2.5, 3.5, 4.5)
_RIDGE, _NEWTON_STEPS = 1.0, 25


@dataclass(frozen=True)
class PiecewiseLogisticRegression:
    """Logistic regression on standardised features, each piecewise linear with a knot at its mean."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    base_rate: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray
    ) -> PiecewiseLogisticRegression:
        """Fit with damped Newton steps. If either class is missing, all weights and scores are zero."""
        n_features = features.shape[1]
        base_rate = float(labels.sum() + 1) / (len(labels) + 2)
        weights = np.zeros(2 * n_features + 1)
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(n_features), np.ones(n_features), weights, base_rate)
        model = cls(
            features.mean(axis=0), features.std(axis=0) + 1e-3, weights, base_rate
        )
        design = model._design(features)
        offset = logit(base_rate)
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh((design @ weights + offset) / 2)) / 2
            # Clamp the Hessian weights from below to limit the step size once the classes are separated.
            hessian = (design.T * np.maximum(probs * (1 - probs), 1e-3)) @ design
            gradient = design.T @ (labels - probs) - _RIDGE * weights
            weights += (
                np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient) / 2
            )
        return model

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return each text's log-odds relative to the base rate."""
        return self._design(features) @ self.weights

    def _design(self, features: np.ndarray) -> np.ndarray:
        standardised = (features - self.centre) / self.scale
        return np.hstack(
            [standardised, np.maximum(standardised, 0), np.ones((len(features), 1))]
        )


@dataclass(frozen=True)
class TextClassifier:
    """Multi-label classifier with document counts by class and hashed word, and a regression, per target."""

    word_counts: Broadcast[np.ndarray]
    regressions: list[PiecewiseLogisticRegression]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        targets: Sequence[str],
        sample_rows: int = SAMPLE_ROWS,
    ) -> TextClassifier:
        """Train on the 0/1 `targets` columns of `labels` (doc_id, ...); null means unlabelled."""
        label_values = (
            F.coalesce((F.col(t).cast("int") > 0).cast("int"), F.lit(_UNLABELLED))
            for t in targets
        )
        labels = labels.select(
            F.col("doc_id").cast("long"), F.array(*label_values).alias("labels")
        )
        labels, n_rows = checkpoint_and_count(
            deduplicate_by_id(labels, "doc_id", "labels")
        )
        texts = select_document_texts(docs)
        counts = _collect_word_counts(
            texts.join(broadcast_if_small(labels, n_rows), "doc_id"), len(targets)
        )
        counts = docs.sparkSession.sparkContext.broadcast(counts)

        matched_labels, n_rows = checkpoint_and_count(
            labels.join(texts, "doc_id", "left_semi")
        )
        sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(n_rows, 1)))
        sampled_labels = (
            matched_labels.filter(sample_key < sample_rows)
            .orderBy(sample_key, "doc_id")
            .limit(sample_rows)
        )
        sample = texts.join(broadcast_if_small(sampled_labels, sample_rows), "doc_id")
        schema = "doc_id long, labels array<int>, features array<double>"
        training_table = (
            map_batches(sample, _extract_features, schema, counts=counts)
            .toArrow()
            .sort_by("doc_id")
        )
        label_values, features = (
            training_table[name].combine_chunks().flatten().to_numpy()
            for name in ("labels", "features")
        )
        label_values = label_values.reshape(-1, len(targets)).T
        features = features.reshape(-1, len(targets), _TextBatch.N_FEATURES).swapaxes(
            0, 1
        )
        is_labelled = label_values != _UNLABELLED
        return cls(
            counts,
            [
                PiecewiseLogisticRegression.fit(x[mask], y[mask])
                for x, y, mask in zip(features, label_values, is_labelled)
            ],
        )

    def evidence(self, texts: DataFrame) -> DataFrame:
        """Replace the binary `text` column with n_words and evidence, the log-odds score per target.

        A text with no words scores zero.
        """
        schema = (
            f"{texts.drop('text').schema.toDDL()}, n_words long, evidence array<double>"
        )
        return map_batches(texts, self._weigh, schema)

    def _weigh(self, batches: Batches) -> Columns:
        for batch in arrays.rebatch_by_text_size(batches):
            texts = _TextBatch(batch["text"])
            features = texts.features(self.word_counts.value)
            scores = np.stack(
                [model.evidence(x) for model, x in zip(self.regressions, features)],
                axis=1,
            )
            scores[texts.n_words == 0] = 0
            yield *batch.drop_columns(
                "text"
            ).columns, texts.n_words, _matrix_to_list_array(scores)


def logit(rate: float | np.ndarray) -> float | np.ndarray:
    return np.log(rate / (1 - rate))


class _TextBatch:
    """A batch of texts, with each text's distinct hashed words stored as (`row`, `bucket`) pairs."""

    N_FEATURES = 10 + 1 + len(_LOG_ODDS_THRESHOLDS)

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.bounds = arrays.text_bytes(texts)
        self.in_word = arrays.is_alphanumeric(self.data)
        self.words = arrays.find_words(self.in_word, self.bounds)
        self.n_words = np.diff(self.words.bounds)
        hashes = arrays.range_hashes(arrays.lower_ascii(self.data), *self.words[:2])
        buckets = (hashes >> (64 - _WORD_HASH_BITS)).view(np.int64)
        self.pairs = arrays.segment_ids(self.words.bounds) << _WORD_HASH_BITS | buckets
        distinct, _ = arrays.distinct_counts(self.pairs)
        self.row = distinct >> _WORD_HASH_BITS
        self.bucket = distinct & (1 << _WORD_HASH_BITS) - 1

    def features(
        self, counts: np.ndarray, labels: np.ndarray | None = None
    ) -> list[np.ndarray]:
        """Return a feature matrix per target, using leave-one-out counts for labelled documents."""
        style_features, matrices = self._style(), []
        for target, (neg_counts, pos_counts) in enumerate(counts):
            base_rate = (pos_counts[-1] + 1) / (pos_counts[-1] + neg_counts[-1] + 2)
            doc_label = _UNLABELLED if labels is None else labels[self.row, target]
            smoothed_pos = (
                pos_counts[self.bucket] - (doc_label == 1) + _WORD_PRIOR * base_rate
            )
            smoothed_neg = (
                neg_counts[self.bucket]
                - (doc_label == 0)
                + _WORD_PRIOR * (1 - base_rate)
            )
            log_odds = np.log(smoothed_pos / smoothed_neg) - logit(base_rate)
            mean_log_odds = self._per_text(self.row, log_odds) / np.maximum(
                self._per_text(self.row), 1
            )
            threshold_features = [
                np.log1p(self._per_text(self.row[log_odds > threshold]))
                for threshold in _LOG_ODDS_THRESHOLDS
            ]
            matrices.append(
                np.stack([*style_features, mean_log_odds, *threshold_features], axis=1)
            )
        return matrices

    def _style(self) -> list[np.ndarray]:
        def compute_fraction(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            n_matches = np.diff(np.searchsorted(np.flatnonzero(mask), bounds))
            return n_matches / np.maximum(np.diff(bounds), 1)

        data = self.data
        lengths = self.words.ends - self.words.starts
        is_punctuation = (data == ord(".")) | (data == ord(","))
        is_symbol = arrays.is_non_whitespace(data) & ~self.in_word & ~is_punctuation
        byte_masks = [
            arrays.is_uppercase(data),
            arrays.is_digit(data),
            is_punctuation,
            is_symbol,
            data == ord("\n"),
        ]
        word_masks = [lengths <= 3, lengths >= 12, self.pairs[1:] == self.pairs[:-1]]
        return [
            np.log1p(self.n_words),
            self._per_text(self.row) / np.maximum(self.n_words, 1),
            *(compute_fraction(mask, self.bounds) for mask in byte_masks),
            *(compute_fraction(mask, self.words.bounds) for mask in word_masks),
        ]

    def _per_text(
        self, rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(self.n_words))


def _counts_shape(n_targets: int) -> tuple[int, int, int]:
    """Return the (target, class, bucket) shape. An extra final bucket holds the total document count."""
    return n_targets, 2, (1 << _WORD_HASH_BITS) + 1


def _collect_word_counts(labelled_docs: DataFrame, n_targets: int) -> np.ndarray:
    partial_counts = map_batches(
        labelled_docs, _count_words, "cell int, docs long", n_targets=n_targets
    )
    totals = (
        partial_counts.groupBy("cell").agg(F.expr("float(sum(docs)) AS docs")).toArrow()
    )
    counts = np.zeros(_counts_shape(n_targets), np.float32)
    counts.ravel()[totals["cell"].to_numpy()] = totals["docs"].to_numpy()
    return counts


def _extract_labels(batch: pa.RecordBatch) -> np.ndarray:
    return batch["labels"].flatten().to_numpy().reshape(len(batch), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])


def _count_words(batches: Batches, n_targets: int) -> Columns:
    counts = np.zeros(_counts_shape(n_targets), np.int64)
    for batch in arrays.rebatch_by_text_size(batches):
        texts = _TextBatch(batch["text"])
        for target_counts, labels in zip(counts, _extract_labels(batch).T):
            for label, doc_counts in enumerate(target_counts):
                np.add.at(doc_counts, texts.bucket[labels[texts.row] == label], 1)
                doc_counts[-1] += np.sum(labels == label)
    cells = np.flatnonzero(counts)
    yield cells, counts.ravel()[cells]


def _extract_features(batches: Batches, counts: Broadcast[np.ndarray]) -> Columns:
    for batch in arrays.rebatch_by_text_size(batches):
        features = _TextBatch(batch["text"]).features(
            counts.value, _extract_labels(batch)
        )
        yield batch["doc_id"], batch["labels"], _matrix_to_list_array(
            np.hstack(features)
        )
