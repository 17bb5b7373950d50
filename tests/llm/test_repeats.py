"""Byte- and word-level deduplication, checked against brute-force implementations."""

import hashlib
import os.path
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm.repeats import split_around_spans
from matchlake.llm.substring_dedup import (
    SymbolMatcher,
    remove_repeated_passages,
    repeated_passage_report,
)
from matchlake.llm.suffix_dedup import (
    SuffixMatcher,
    remove_repeated_bytes,
    repeated_byte_report,
)
from matchlake.llm.suffix_sort import PRIME, sort_suffixes
from tests.compare import assert_same_table, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    numbered,
    prose,
    load_sample_texts,
    run_reference_sql,
    untidy,
)


def collect_spans_by_doc(df) -> dict:
    return {row.doc_id: [tuple(span) for span in row.spans] for row in df.collect()}


def make_repetitive_corpus() -> dict:
    passage, original = prose(0, 70), prose(1, 400)
    return numbered(
        [
            *EDGE_CASE_TEXTS,
            *(
                f"{prose(n, n % 9)}\n{passage}\t{prose(-n, n % 70)}"
                for n in range(100, 160)
            ),
            *(apply_random_edits(original, n, 3) for n in range(12)),
            *[prose(2, 90)] * 20,
            *("ha " * n for n in (49, 50, 51, 67, 68, 500)),
            *("to and fro " * n + "end" for n in (16, 17, 90)),
            *(f"{prose(3, 90)} between{n} {prose(3, 90)}" for n in range(4)),
            f"{prose(4, 120_000)} {original}",
        ]
    )


@pytest.mark.parametrize("bucket_rows", [8, 4096])
def test_byte_dedup_is_independent_of_bucket_size(spark, bucket_rows):
    texts = make_repetitive_corpus()
    result_df = remove_repeated_bytes(
        untidy(documents(spark, texts)), bucket_rows=bucket_rows
    )
    assert collect_spans_by_doc(result_df) == brute_force.find_repeated_byte_spans(
        texts, 200
    )


@pytest.mark.parametrize("bucket_rows", [8, 4096])
def test_passage_dedup_is_independent_of_bucket_size(spark, bucket_rows):
    texts = make_repetitive_corpus()
    result_df = remove_repeated_passages(
        untidy(documents(spark, texts)), bucket_rows=bucket_rows
    )
    assert collect_spans_by_doc(result_df) == brute_force.find_repeated_passages(
        texts, 50
    )


def test_byte_dedup_can_keep_first_occurrence(spark):
    rng = random.Random(0)
    texts = numbered(["".join(rng.choices("ab", k=n)) for n in range(90)])
    result_df = remove_repeated_bytes(documents(spark, texts), 12, keep_first=True)
    assert collect_spans_by_doc(result_df) == brute_force.find_previously_seen_spans(
        texts, 12
    )


def test_partial_utf8_character_is_kept_in_bytes_but_dropped_from_text(spark):
    result_df = remove_repeated_bytes(
        documents(spark, {1: "<abcdé>", 2: "[abcdè]", 3: "abcd"}), 5
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_bytes", "kept", "text") == [
        (1, 8, b"<\xa9>", "<>"),
        (2, 8, b"[\xa8]", "[]"),
        (3, 4, b"abcd", "abcd"),
    ]


def test_passage_dedup_ignores_whitespace_but_preserves_case_sensitivity_and_layout(
    spark,
):
    texts = {1: "a b c", 2: "x\n\na\tb  c y\n", 3: "A b c", 4: "p q r p q r"}
    result_df = remove_repeated_passages(documents(spark, texts), window=3)
    assert collect_sorted_rows(result_df, "doc_id", "n_words", "n_removed", "text") == [
        (1, 3, 0, "a b c"),
        (2, 5, 3, "x\n\ny\n"),
        (3, 3, 0, "A b c"),
        (4, 6, 0, "p q r p q r"),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_dedup_handles_empty_and_null_input(spark, remove, texts):
    assert collect_sorted_rows(remove(documents(spark, texts)), "doc_id", "text") == [
        (n, "") for n in texts
    ]


@pytest.mark.parametrize(
    "matcher", [SuffixMatcher(9), *map(SymbolMatcher, (1, 12, 24, 50))]
)
@pytest.mark.parametrize("alphabet", ["ab", "aaab", "abc", "abcdefghij"])
def test_identical_windows_share_anchor_regardless_of_context(matcher, alphabet):
    rng = random.Random(0)
    base_sequences = [rng.choices(alphabet, k=70) for _ in range(60)]
    base_sequences += [
        rng.choices(alphabet, k=period) * (70 // period) for period in range(1, 20)
    ]
    texts = [
        " ".join(
            rng.choices(alphabet, k=n) + sequence[n:-n] + rng.choices(alphabet, k=n)
        )
        for sequence in base_sequences
        for n in range(1, 10)
    ]
    units = matcher.units(pa.array(texts))
    anchors, n_windows = {}, 0
    for _, start, end, anchor, bucket in zip(*matcher.pieces(units)):
        starts = np.arange(start, end - matcher.window + 1)
        n_windows += len(starts)
        for offset, window in zip(
            starts, units.between(starts, starts + matcher.window).to_pylist()
        ):
            assert anchors.setdefault(window, (anchor - offset, bucket)) == (
                anchor - offset,
                bucket,
            )
    assert n_windows == np.maximum(np.diff(units.bounds) - matcher.window + 1, 0).sum()


@settings(deadline=None)
@given(st.text("ab\x00", min_size=1, max_size=24), st.sampled_from([PRIME, 251]))
def test_suffix_sort_handles_hash_collisions(text, prime):
    starts, size = np.arange(len(text)), len(text)
    data = np.frombuffer(text.encode(), np.uint8)
    suffix_array, lcp = sort_suffixes(
        data, starts, np.full(size, size), np.array([0, size]), prime
    )
    expected = sorted(text[start:] for start in starts)
    assert [text[start:] for start in suffix_array] == expected
    assert list(lcp) == [
        -1,
        *(len(os.path.commonprefix(pair)) for pair in pairwise(expected)),
    ]


def test_byte_report_matches_brute_force_on_sample(spark, sample):
    texts, expected = load_sample_texts(sample), []
    for doc_id, spans in sorted(
        brute_force.find_repeated_byte_spans(texts, 200).items()
    ):
        text = texts[doc_id].encode()
        retained_bytes = b"".join(split_around_spans(text, spans))
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append(
            (doc_id, len(text), len(text) - len(retained_bytes), len(spans), digest)
        )
    assert collect_sorted_rows(repeated_byte_report(spark, sample)) == expected


def test_passage_report_matches_reference_sql_on_sample(spark, sample):
    actual = repeated_passage_report(spark, sample).toArrow()
    assert_same_table(actual, run_reference_sql(sample, "repeated_passage_report"))
