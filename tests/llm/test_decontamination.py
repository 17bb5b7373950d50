import pytest

from matchlake.llm import decontamination
from matchlake.llm.decontamination import benchmark_contamination, find_contamination
from tests.compare import assert_same_table, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    prose,
    run_reference_sql,
    untidy,
)


def make_benchmark_df(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(decontamination, "BROADCAST_KEYS", broadcast_keys)
    item_words = prose(0, 30).split()
    items = [
        *[(1, " ".join(item_words))] * 2,
        *((10 + n, prose(n, n, vocabulary=3)) for n in range(1, 14)),
        *[
            (2, " ".join(item_words[5:16])),
            (3, None),
            (4, "?!"),
            (5, "ha " * 12),
            (None, "x"),
        ],
    ]
    texts = numbered(
        [
            *EDGE_CASE_TEXTS,
            *(
                ", ".join(item_words[start : start + n])
                for start in range(0, 21, 4)
                for n in (9, 10)
            ),
            *(prose(n, 150, vocabulary=3) for n in range(20)),
            *[
                " ".join(item_words).replace("w", "W"),
                " ".join(item_words).upper(),
                "ha " * 9,
                "Ha-" * 40,
            ],
            f"{prose(1, 100_000)} {' '.join(item_words * 300)}",
        ]
    )
    result_df = find_contamination(
        untidy(documents(spark, texts)), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(result_df) == brute_force.compute_contamination(
        texts, items
    )


def test_empty_inputs_return_no_matches(spark):
    docs_df = documents(spark, {1: "a b"})
    benchmark_df = make_benchmark_df(spark, [(1, "a b")])
    assert collect_sorted_rows(find_contamination(docs_df, benchmark_df.limit(0))) == [
        (1, 2, [], [])
    ]
    assert collect_sorted_rows(find_contamination(docs_df.limit(0), benchmark_df)) == []


def test_sample_matches_reference_sql(spark, sample):
    actual = benchmark_contamination(spark, sample).toArrow()
    assert any(actual["contaminated"].to_pylist())
    assert_same_table(actual, run_reference_sql(sample, "benchmark_contamination"))
