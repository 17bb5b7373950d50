"""Score documents by masked pseudo-likelihood, using a model trained on the same corpus.

Each word is masked in turn and predicted from its left and right context:

    P(word | context) = P(class | context) * P(word | class, context)

The first factor is a `WindowNetwork`, the second a `HierarchicalSoftmax`. Both are initialised
from exact word counts and trained in rounds: each task runs gradient descent on its partition,
then Spark averages the weights. Each epoch covers all documents. In-vocabulary ("listed") words
are broadcast and have one leaf each. Out-of-vocabulary (OOV, "unlisted") words are hashed to shared
leaves, whose probability is split in proportion to word counts looked up with a join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import arrays
from matchlake.llm.steps import Batches, Columns, map_batches, checkpoint_and_count
from matchlake.llm.tables import select_document_texts, read_table
from matchlake.llm.window_network import PADDING, RmsProp, WindowNetwork
from matchlake.llm.word_tree import HierarchicalSoftmax, HuffmanTrees

# Words are identified by a hash whose two low bits encode shape: initial capital, final punctuation.
_NUM_WORD_SHAPES = 4
_SLICES_PER_COUNT = 32
# Hashes that share this many high bits are packed into one row to reduce shuffle overhead.
_PREFIX_BITS = 12
_HASHED_LEAVES = 1 << 18
_BLOCK_BYTES = 1 << 12
# Words scored per call: network layers should fit in the CPU cache; tree levels need long vectors.
_NETWORK_CHUNK_SIZE = 1 << 10
_SOFTMAX_CHUNK_SIZE = 1 << 17


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each round of an epoch doubles the documents and halves the learning rate.

    `listed_words` caps the broadcast vocabulary size; counts of rarer words stay in a DataFrame.
    """

    network: WindowNetwork = WindowNetwork()
    epochs: int = 1
    rounds: int = 3
    learning_rate: float = 0.01
    batch_words: int = 1024
    listed_words: int = 1 << 19
    softmax: HierarchicalSoftmax = HierarchicalSoftmax()
    softmax_rate_factor: float = 30

    def parts(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split the weight vector into network weights and softmax weights."""
        return np.split(weights, [-self.softmax.size])


@dataclass(frozen=True)
class Vocabulary:
    """One entry per in-vocabulary word, per used hash leaf, and per shape for unseen words."""

    words: pd.Index
    unlisted_entries: np.ndarray
    inputs: np.ndarray
    classes: np.ndarray
    trees: HuffmanTrees
    log_share_of_leaf: np.ndarray
    class_shares: np.ndarray

    def entries(self, words: np.ndarray) -> np.ndarray:
        entry_ids = self.words.get_indexer(words)
        oov_indices = np.flatnonzero(entry_ids < 0)
        entry_ids[oov_indices] = self.unlisted_entries[
            words[oov_indices] % _HASHED_LEAVES
        ]
        return entry_ids


@dataclass(frozen=True)
class MaskedModel:
    """A fitted masked language model, as returned by `fit_masked_model`."""

    training: TrainingConfig
    weights: np.ndarray
    vocabulary: Broadcast[Vocabulary]
    unlisted_counts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_words, log_likelihood (summed natural log) and pseudo_perplexity.

        Words are split on ASCII whitespace, and unseen words get a count of one. Null or blank
        text has a log-likelihood of 0 and a null perplexity. Texts are never truncated.
        """
        schema = "doc_id long, n_words long, partial double, unlisted array<long>"
        options = {
            "training": self.training,
            "weights": self.weights,
            "known": self.vocabulary,
        }
        scored, _ = checkpoint_and_count(
            map_batches(select_document_texts(docs), _score_batches, schema, **options)
        )
        oov_corrections = (
            scored.selectExpr("doc_id", "explode(unlisted) AS word")
            .join(self.unlisted_counts.where("uses > 1"), "word")
            .groupBy("doc_id")
            .agg(F.expr("sum(ln(uses)) AS rest"))
        )
        return (
            scored.join(oov_corrections, "doc_id", "left")
            .selectExpr(
                "doc_id", "n_words", "partial + zeroifnull(rest) AS log_likelihood"
            )
            .withColumn(
                "pseudo_perplexity", F.expr("exp(-try_divide(log_likelihood, n_words))")
            )
        )


def fit_masked_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Build the vocabulary and train on the full corpus. Empty input gives an untrained model."""
    texts = select_document_texts(docs)
    counts, _ = checkpoint_and_count(_word_counts(texts))
    vocabulary, oov_counts = _build_vocabulary(counts, training)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    weights = training.network.initial_weights(vocabulary.class_shares)
    weights = np.concatenate([weights, training.softmax.initial_weights()])
    for step in range(training.epochs * training.rounds):
        epoch, round_index = divmod(step, training.rounds)
        bucket = (
            F.pmod(F.xxhash64("doc_id", F.lit(epoch)), F.lit(2**training.rounds - 1))
            + 1
        )
        sample = texts.where(bucket.between(2**round_index, 2 ** (round_index + 1) - 1))
        weights = _train_round(
            sample,
            training,
            weights,
            broadcast_vocab,
            training.learning_rate / 2**round_index,
        )
    return MaskedModel(training, weights, broadcast_vocab, oov_counts)


def pseudo_likelihood_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a model on all documents and score each one. High perplexity indicates unusual text."""
    docs = read_table(spark, sf_dir, "documents")
    return fit_masked_model(docs).score(docs)


def _word_counts(texts: DataFrame) -> DataFrame:
    return (
        map_batches(
            texts, _count_words, "prefix long, words array<long>, uses array<long>"
        )
        .repartition("prefix")
        .selectExpr("prefix", "uses", "posexplode(words) AS (place, word)")
        .groupBy("prefix", "word")
        .agg(F.expr("sum(uses[place]) AS uses"))
        .drop("prefix")
    )


def _build_vocabulary(
    counts: DataFrame, training: TrainingConfig
) -> tuple[Vocabulary, DataFrame]:
    """Return a vocabulary of the top log2 frequency bins that fit in full, and the OOV counts."""
    histogram = np.zeros(64, np.int64)
    for frequency_bin, num_words in (
        counts.groupBy(F.length(F.bin("uses"))).count().collect()
    ):
        histogram[frequency_bin] = num_words
    min_bin = max(1, int(np.sum(np.cumsum(histogram[::-1]) > training.listed_words)))
    in_vocab = F.col("uses") >= 2 ** (min_bin - 1)
    vocab_counts = (
        counts.where(in_vocab)
        .toArrow()
        .sort_by([("uses", "descending"), ("word", "ascending")])
    )
    columns = (vocab_counts[name].to_numpy() for name in ("word", "uses"))
    oov_counts = counts.where(~in_vocab)
    leaf_counts = np.zeros(_HASHED_LEAVES, np.int64)
    leaves = (
        oov_counts.groupBy(F.pmod("word", F.lit(_HASHED_LEAVES))).sum("uses").toArrow()
    )
    leaf_counts[leaves[0].to_numpy()] = leaves[1].to_numpy()
    return _assign_word_classes(*columns, leaf_counts, training.network), oov_counts


def _assign_word_classes(
    words: np.ndarray,
    word_counts: np.ndarray,
    leaf_counts: np.ndarray,
    network: WindowNetwork,
) -> Vocabulary:
    """Give half the classes to single frequent words; group the rest by shape and equal-mass band.

    Each class has a Huffman tree over its entries. The network represents a rare context word by
    its class, while the softmax always uses the word's vocabulary entry.
    """
    num_bands = network.classes // (2 * _NUM_WORD_SHAPES)
    num_singletons = network.classes - num_bands * _NUM_WORD_SHAPES
    leaves = np.flatnonzero(leaf_counts)
    shapes = (
        np.concatenate([words, leaves, np.arange(_NUM_WORD_SHAPES)]) % _NUM_WORD_SHAPES
    )
    counts = np.concatenate(
        [word_counts, leaf_counts[leaves], np.ones(_NUM_WORD_SHAPES, np.int64)]
    )
    rank = np.arange(len(counts))
    oov_entries = np.tile(rank[-_NUM_WORD_SHAPES:], _HASHED_LEAVES // _NUM_WORD_SHAPES)
    oov_entries[leaves] = rank[len(words) : -_NUM_WORD_SHAPES]
    in_vocab = rank < len(words)
    is_seen = rank < len(words) + len(leaves)
    is_singleton = in_vocab & (rank < num_singletons)
    banded_counts = np.where(is_singleton, 0, counts)
    band = (np.cumsum(banded_counts) - banded_counts) * num_bands // banded_counts.sum()
    classes = np.where(
        is_singleton, rank, num_singletons + band * _NUM_WORD_SHAPES + shapes
    )
    class_counts = np.bincount(classes, counts, network.classes)
    input_ids = PADDING + 1 + network.classes + rank
    return Vocabulary(
        words=pd.Index(words),
        unlisted_entries=oov_entries,
        inputs=np.where(
            is_seen & (input_ids < network.inputs), input_ids, PADDING + 1 + classes
        ),
        classes=classes,
        trees=HuffmanTrees.grow(classes, counts),
        log_share_of_leaf=np.where(in_vocab, 0, -np.log(counts)),
        class_shares=class_counts / class_counts.sum(),
    )


def _train_round(
    texts: DataFrame,
    training: TrainingConfig,
    weights: np.ndarray,
    known: Broadcast,
    rate: float,
) -> np.ndarray:
    """Train on each partition and average the resulting weights, weighted by word count."""
    options = {"training": training, "weights": weights, "known": known, "rate": rate}
    updates = map_batches(
        texts, _train_partition, "block int, change binary, words long", **options
    )
    means = map_batches(
        updates.repartition("block"), _average_updates, "block int, change array<float>"
    )
    means = checkpoint_and_count(means)[0].toArrow().sort_by("block")
    return (
        weights + means["change"].combine_chunks().flatten().to_numpy()
        if len(means)
        else weights
    )


def _hash_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = arrays.text_bytes(batch["text"])
    starts, ends, word_bounds = arrays.find_words(
        arrays.is_non_whitespace(data), bounds
    )
    shapes = arrays.is_uppercase(data[starts]) + 2 * ~arrays.is_alphanumeric(
        data[ends - 1]
    )
    return (
        arrays.range_hashes(data, starts, ends).view(np.int64) & -_NUM_WORD_SHAPES
        | shapes,
        word_bounds,
    )


def _count_words(batches: Batches) -> Columns:
    hashes = (_hash_words(batch)[0] for batch in arrays.rebatch_by_text_size(batches))
    for hash_arrays in batched(hashes, _SLICES_PER_COUNT):
        words, counts = arrays.distinct_counts(np.concatenate(hash_arrays))
        prefixes = words >> (64 - _PREFIX_BITS)
        runs = arrays.run_bounds(prefixes)
        yield prefixes[runs[:-1]], *(
            pa.ListArray.from_arrays(runs, values) for values in (words, counts)
        )


def _contexts(
    entries: np.ndarray,
    bounds: np.ndarray,
    vocabulary: Vocabulary,
    network: WindowNetwork,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's context window, encoded for the network and for the softmax."""
    inputs, ranks = np.array(
        [vocabulary.inputs[entries], PADDING + 1 + entries], np.int32
    )
    return network.windows(inputs, bounds), network.windows(ranks, bounds)


def _minibatches(
    training: TrainingConfig, *columns: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Build strided minibatches so that each gradient step covers many documents."""
    size = len(columns[0])
    num_steps = -(-size // training.batch_words)
    batch_indices = [np.arange(offset, size, num_steps) for offset in range(num_steps)]
    return zip(
        *([column.take(rows, axis=0) for rows in batch_indices] for column in columns)
    )


def _chunk_slices(size: int, chunk_size: int) -> Iterator[slice]:
    return (slice(start, start + chunk_size) for start in range(0, size, chunk_size))


def _train_partition(
    batches: Batches,
    training: TrainingConfig,
    weights: np.ndarray,
    known: Broadcast,
    rate: float,
) -> Columns:
    vocabulary = known.value
    network = training.network
    softmax = training.softmax
    class_weights, word_weights = training.parts(weights.copy())
    optimizer = RmsProp(class_weights, rate)
    num_words = 0
    softmax_state = (
        word_weights,
        softmax.initial_squares(),
        rate * training.softmax_rate_factor,
    )
    for batch in arrays.rebatch_by_text_size(batches):
        words, bounds = _hash_words(batch)
        entries = vocabulary.entries(words)
        windows, neighbours = _contexts(entries, bounds, vocabulary, network)
        # The two factors share no weights, so train them sequentially for CPU cache locality.
        for minibatch in _minibatches(training, windows, vocabulary.classes[entries]):
            optimizer.step(network.gradient(optimizer.weights, *minibatch))
        softmax.descend(
            *softmax_state,
            vocabulary.trees,
            _minibatches(training, neighbours, entries),
        )
        num_words += len(words)
    if num_words:
        update = np.concatenate([optimizer.weights, word_weights]) - weights
        data = update.astype(np.float16).view(np.uint8)
        blocks = arrays.binary_array(
            data, np.append(np.arange(0, len(data), _BLOCK_BYTES), len(data))
        )
        yield np.arange(len(blocks)), blocks, np.full(len(blocks), num_words)


def _average_updates(batches: Batches) -> Columns:
    sums = defaultdict(float)
    word_totals = defaultdict(int)
    for batch in batches:
        for block, update, num_words in zip(*batch.to_pydict().values()):
            sums[block] += num_words * np.frombuffer(update, np.float16).astype(float)
            word_totals[block] += num_words
    yield list(sums), [
        (sums[block] / word_totals[block]).astype(np.float32) for block in sums
    ]


def _score_batches(
    batches: Batches, training: TrainingConfig, weights: np.ndarray, known: Broadcast
) -> Columns:
    vocabulary = known.value
    network = training.network
    softmax = training.softmax
    class_weights, word_weights = training.parts(weights)
    for batch in arrays.rebatch_by_text_size(batches):
        words, bounds = _hash_words(batch)
        entries = vocabulary.entries(words)
        windows, neighbours = _contexts(entries, bounds, vocabulary, network)
        targets = vocabulary.classes[entries]
        log_probs = vocabulary.log_share_of_leaf[entries]
        for chunk in _chunk_slices(len(words), _NETWORK_CHUNK_SIZE):
            log_probs[chunk] += network.log_probabilities(
                class_weights, windows[chunk], targets[chunk]
            )
        for chunk in _chunk_slices(len(words), _SOFTMAX_CHUNK_SIZE):
            log_probs[chunk] += softmax.log_probabilities(
                word_weights, vocabulary.trees, neighbours[chunk], entries[chunk]
            )
        oov_indices = np.flatnonzero(entries >= len(vocabulary.words))
        yield (
            batch["doc_id"],
            np.diff(bounds),
            np.bincount(arrays.segment_ids(bounds), log_probs, len(batch)),
            pa.ListArray.from_arrays(
                np.searchsorted(oov_indices, bounds), words[oov_indices]
            ),
        )
