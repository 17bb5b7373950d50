import cProfile
import gc
import math
import pstats
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from matchlake.llm import pseudo_likelihood
from matchlake.llm.pseudo_likelihood import (
    TrainingConfig,
    fit_masked_model,
    pseudo_likelihood_scores,
)
from matchlake.llm.window_network import WindowNetwork
from matchlake.llm.word_tree import HierarchicalSoftmax, HuffmanTrees
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    prose,
    load_sample_texts,
    untidy,
)


def compute_unigram_log_likelihoods(texts: dict) -> dict[int, float]:
    words_by_doc = {
        doc_id: (text or "").encode().split() for doc_id, text in texts.items()
    }
    counts = Counter(word for words in words_by_doc.values() for word in words)
    total = counts.total()
    return {
        doc_id: sum(math.log(counts[word] / total) for word in words)
        for doc_id, words in words_by_doc.items()
    }


def release_jvm_objects(spark) -> None:
    """Wait for Py4J's finalizer thread to free unused JVM objects so its calls are not profiled."""
    gc.collect()
    pending = spark.sparkContext._gateway._gateway_client.finalizer_deque
    deadline = time.monotonic() + 60
    while pending and time.monotonic() < deadline:
        time.sleep(0.05)


def test_gradient_matches_finite_differences():
    network = WindowNetwork(inputs=6, radius=2, dimension=3, hidden=4, classes=5)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(network.initial_weights(np.ones(5))))
    batch = rng.integers(0, 6, (20, 4)), rng.integers(0, 5, 20)

    def loss(params: np.ndarray) -> float:
        return -network.log_probabilities(params, *batch).mean()

    numerical_gradient = [
        (loss(weights + d) - loss(weights - d)) / 2e-6
        for d in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, *batch) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_context_window_is_bidirectional_and_excludes_target_and_other_documents():
    windows = WindowNetwork(radius=2).windows(
        np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4])
    )
    assert windows.tolist() == [[0, 0, 2, 3], [0, 1, 3, 0], [1, 2, 0, 0], [0, 0, 0, 0]]


@pytest.mark.parametrize("listed_words", [0, 300, 10_000])
def test_untrained_scores_match_unigram_model_for_any_vocabulary_size(
    spark, listed_words
):
    texts = numbered(
        [*EDGE_CASE_TEXTS, prose(0, 100_000, 200), *(prose(n, 200) for n in range(40))]
    )
    docs_df = untidy(documents(spark, texts))
    model = fit_masked_model(
        docs_df, TrainingConfig(epochs=0, listed_words=listed_words)
    )
    scores = model.score(docs_df).collect()
    assert len(scores) == len(texts)
    actual = {row.doc_id: row.log_likelihood for row in scores}
    assert actual == pytest.approx(compute_unigram_log_likelihoods(texts), rel=1e-4)
    assert all((row.pseudo_perplexity is None) == (row.n_words == 0) for row in scores)


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    rng = random.Random(0)

    def make_text() -> str:
        return " ".join(
            f"open{n} middle close{n}" for n in rng.choices(range(8), k=300)
        )

    corpus_df = documents(spark, {n: make_text() for n in range(1000)}).repartition(3)
    held_out = make_text()
    shuffled = " ".join(rng.sample(held_out.split(), 900))
    scores_df = fit_masked_model(corpus_df).score(
        documents(spark, {1: held_out, 2: shuffled, 3: "new"})
    )
    ordered_ppl, shuffled_ppl, unseen_ppl = (
        row.pseudo_perplexity for row in sorted(scores_df.collect())
    )
    # With left context only, each opening word has eight candidates, giving a perplexity of 2.
    assert 1 <= ordered_ppl < 1.3
    assert shuffled_ppl > 20
    assert 1000 < unseen_ppl < math.inf


@pytest.mark.parametrize("listed_words", [0, 10_000])
def test_context_distinguishes_words_with_same_frequency_and_shape(spark, listed_words):
    rng = random.Random(0)

    def make_text(shift: int = 0) -> str:
        numbers = rng.sample(range(100), 100)
        return " ".join(f"open{n} middle close{(n + shift) % 100}" for n in numbers)

    corpus_df = documents(spark, {n: make_text() for n in range(3000)}).repartition(3)
    model = fit_masked_model(corpus_df, TrainingConfig(listed_words=listed_words))
    scores_df = model.score(documents(spark, {1: make_text(), 2: make_text(shift=1)}))
    matched_ppl, mismatched_ppl = (
        row.pseudo_perplexity for row in sorted(scores_df.collect())
    )
    # Predicting only the word class would leave about 30 candidates, giving a perplexity above 7.
    assert 1 <= matched_ppl < 4
    assert mismatched_ppl > 50


def test_word_probabilities_sum_to_one_per_class_in_any_context():
    rng = np.random.default_rng(0)
    softmax = HierarchicalSoftmax(vectors=16)
    classes = np.append(rng.integers(0, 3, 99), 3)
    trees = HuffmanTrees.grow(classes, rng.integers(1, 1000, 100))
    weights = rng.normal(size=softmax.size)
    for window in rng.integers(0, 100, (5, 4)):
        log_probs = softmax.log_probabilities(
            weights, trees, np.tile(window, (100, 1)), np.arange(100)
        )
        assert np.bincount(classes, np.exp(log_probs)) == pytest.approx(np.ones(4))


def compute_reference_tree_steps(
    trees: HuffmanTrees, embeddings: np.ndarray, windows: np.ndarray, words: np.ndarray
):
    """Yield a tuple for each internal node on each word's Huffman path.

    Each tuple holds the word's batch position, the context and node embedding rows,
    the context vector, the branch sign and the branch probability.
    """
    half = embeddings.shape[1] // 2

    def get_embedding_row(rank: int) -> int:
        return rank if rank < half else half + rank % half

    for position, (window, word) in enumerate(zip(windows, words)):
        context_rows, branch = [
            get_embedding_row(rank) for rank in window
        ], trees.branch_to_word[word]
        context = sum(
            np.roll(embeddings[0, row], shift) for shift, row in enumerate(context_rows)
        )
        while branch >= 0:
            node, sign = branch // 2, 1 - 2 * (branch % 2)
            logit = trees.odds[node] + embeddings[1, get_embedding_row(node)] @ context
            yield position, context_rows, get_embedding_row(node), context, sign, 1 / (
                1 + math.exp(-sign * logit)
            )
            branch = trees.branch_to_fork[node]


def test_softmax_training_and_scoring_match_reference_adagrad():
    rng = np.random.default_rng(0)
    softmax = HierarchicalSoftmax(vectors=16)
    learning_rate = 0.3
    trees = HuffmanTrees.grow(
        np.append(rng.integers(0, 3, 99), 3), rng.integers(1, 1000, 100)
    )
    target_batches = [
        np.array([99, 99]),
        *(rng.integers(70, 100, size) for size in range(1, 40)),
    ]
    minibatches = [
        (rng.integers(0, 100, (len(words), 4)), words) for words in target_batches
    ]
    weights = softmax.initial_weights()
    accumulators = softmax.initial_squares()
    ref_weights = weights.reshape(2, 16, -1).astype(float)
    ref_accumulators = accumulators.astype(float)
    for minibatch in minibatches:
        gradients = Counter()
        for (
            position,
            context_rows,
            node_row,
            context,
            sign,
            prob,
        ) in compute_reference_tree_steps(trees, ref_weights, *minibatch):
            gradients[1, node_row, len(gradients)] = sign * (1 - prob) * context
            for shift, row in enumerate(context_rows):
                gradients[0, row, (position, shift)] += (
                    sign * (1 - prob) * np.roll(ref_weights[1, node_row], -shift)
                )
        for (table, row, _), gradient in gradients.items():
            ref_accumulators[table, row] += gradient @ gradient
        for (table, row, _), gradient in gradients.items():
            ref_weights[table, row] += (
                learning_rate * gradient / math.sqrt(ref_accumulators[table, row])
            )
    softmax.descend(weights, accumulators, learning_rate, trees, minibatches)
    assert weights == pytest.approx(ref_weights.ravel(), abs=1e-5)

    eval_batch = (rng.integers(0, 100, (100, 4)), np.arange(100))
    expected_log_probs = np.zeros(100)
    for position, *_, prob in compute_reference_tree_steps(
        trees, ref_weights, *eval_batch
    ):
        expected_log_probs[position] += math.log(prob)
    assert softmax.log_probabilities(weights, trees, *eval_batch) == pytest.approx(
        expected_log_probs, abs=1e-4
    )


def test_scoring_avoids_per_word_function_calls(spark):
    text = prose(0, 200_000, 20_000)
    model = fit_masked_model(documents(spark, {1: text}), TrainingConfig(epochs=0))
    batches = iter([pa.record_batch({"doc_id": [1], "text": [text.encode()]})])
    release_jvm_objects(spark)
    with cProfile.Profile() as profile:
        (scored_batch,) = pseudo_likelihood._score_batches(
            batches, model.training, model.weights, model.vocabulary
        )
    assert scored_batch[2] == pytest.approx(
        [compute_unigram_log_likelihoods({1: text})[1]], rel=1e-4
    )
    assert pstats.Stats(profile).total_calls < 10_000


def test_high_cardinality_word_count_shuffles_few_rows():
    text = " ".join(f"word{n % 50_000}" for n in range(60_000)).encode()
    ((*_, counts),) = pseudo_likelihood._count_words(
        iter([pa.record_batch({"text": [text]})])
    )
    assert len(counts) < 5_000
    assert Counter(counts.flatten().to_pylist()) == {1: 40_000, 2: 10_000}


def test_null_and_blank_texts_score_zero(spark):
    docs_df = documents(spark, {1: None, 2: " "})
    scores_df = fit_masked_model(docs_df).score(docs_df)
    assert collect_sorted_rows(scores_df, "doc_id", "n_words", "log_likelihood") == [
        (1, 0, 0),
        (2, 0, 0),
    ]


def test_empty_input_returns_no_scores(spark):
    docs_df = documents(spark, {})
    assert collect_sorted_rows(fit_masked_model(docs_df).score(docs_df)) == []


def test_model_outperforms_unigram_baseline_on_sample(spark, sample):
    scores = dict(
        collect_sorted_rows(
            pseudo_likelihood_scores(spark, sample), "doc_id", "log_likelihood"
        )
    )
    baseline = compute_unigram_log_likelihoods(load_sample_texts(sample))
    assert scores.keys() == baseline.keys()
    assert sum(scores.values()) > 0.95 * sum(baseline.values())
