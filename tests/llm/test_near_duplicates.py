import numpy as np
import pytest

from matchlake.llm.near_duplicates import (
    SimilarityConfig,
    near_duplicate_groups,
    find_near_duplicates,
    parity,
    estimate_jaccard,
)
from tests.compare import assert_same_table, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    numbered,
    prose,
    run_reference_sql,
    untidy,
)


def test_connected_components_match_brute_force(spark):
    original = prose(0, 200)
    chain_words = prose(1, 400).split()
    long_text = prose(2, 100_000)
    boundary_words = prose(3, 12).split()
    texts = numbered(
        [
            *EDGE_CASE_TEXTS * 2,
            *["Same Words", "same\twords", "same words here", "É", "é"],
            *[prose(4, 50)] * 30,
            *(apply_random_edits(original, n, 1 + n % 9) for n in range(90)),
            *(
                " ".join(chain_words[start : start + 100])
                for start in range(0, 300, 10)
            ),
            *(f"{prose(5, 60)} {prose(n, n % 30)}" for n in range(100, 160)),
            # Sharing 6 of 8 shingles is exactly at the threshold; 5 of 8 links only via the 6-shingle text.
            *(" ".join(boundary_words[:n]) for n in (12, 10, 9, 7)),
            *[long_text, apply_random_edits(long_text, 0, 500)],
        ]
    )
    result_df = find_near_duplicates(
        untidy(documents(spark, texts)), SimilarityConfig(block_rows=7)
    )
    assert collect_sorted_rows(result_df) == brute_force.near_duplicates(texts)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: None, 3: " "}])
def test_null_and_blank_texts_form_singleton_components(spark, texts):
    assert collect_sorted_rows(find_near_duplicates(documents(spark, texts))) == [
        (n, 0, n, True) for n in texts
    ]


def test_jaccard_estimate_uses_only_bottom_k_of_union():
    candidate_sketches = np.array([[1, 2, 3, 9], [1, 4, 5, 9], [5, 6, 7, 9]])
    assert list(estimate_jaccard(np.array([1, 2, 3, 9]), candidate_sketches)) == [
        1,
        0.25,
        0,
    ]


@pytest.mark.parametrize(
    ("size", "shift", "least"), [(50, 0, 0), (400, 60, 110), (90_000, 30_000, 1)]
)
def test_parity_hamming_distance_is_bounded_by_symmetric_difference(size, shift, least):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, size + shift)
    differing_bits = int.from_bytes(parity(hashes[:size])) ^ int.from_bytes(
        parity(hashes[shift:])
    )
    assert least <= differing_bits.bit_count() <= 2 * shift


def test_symmetric_difference_limit_is_equivalent_to_jaccard_threshold():
    overlap, difference_size = np.indices((60, 60))
    within_limit = difference_size <= SimilarityConfig().most_unshared(
        2 * overlap + difference_size
    )
    assert np.array_equal(
        within_limit, 100 * overlap >= 75 * (overlap + difference_size)
    )


def test_lower_miss_rate_relaxes_candidate_filter():
    assert (
        SimilarityConfig(miss_rate=1e-12).least_shared
        < SimilarityConfig().least_shared
        < 0.75 * 64
    )


def test_sample_matches_reference_sql(spark, sample):
    actual = near_duplicate_groups(spark, sample).toArrow()
    assert_same_table(actual, run_reference_sql(sample, "near_duplicate_groups"))
