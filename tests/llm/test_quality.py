import pytest

from matchlake.llm.quality import score_documents, site_posteriors
from matchlake.llm.tables import read_table
from tests.compare import collect_sorted_rows
from tests.llm.corpora import prose, untidy

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, lang string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def compute_posteriors(
    spark, site_counts: dict[tuple[str, str], tuple[int, int]]
) -> dict:
    """Return a zero-evidence document's posterior per (host, path), given (good, bad) counts."""
    rows = [
        (host, path, evidence)
        for (host, path), (n_good, n_bad) in site_counts.items()
        for evidence in [12.0] * n_good + [-12.0] * n_bad + [0.0]
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    evidence_df = spark.createDataFrame(
        rows_with_ids, "doc_id long, host string, path string, evidence double"
    )
    scored_rows = site_posteriors(evidence_df, base_rate=0.5).collect()
    assert all(
        (row.score > 0.5) == (row.evidence > 0) for row in scored_rows if row.evidence
    )
    return {(row.host, row.path): row.score for row in scored_rows if not row.evidence}


def test_ambiguous_document_follows_site_prior_weighted_by_sample_size(spark):
    posteriors = compute_posteriors(
        spark,
        {
            ("good", "news"): (200, 0),
            ("good", "forum"): (10, 30),
            ("good", "new"): (0, 0),
            ("spam", "all"): (10, 190),
            ("sparse", "all"): (0, 1),
            ("unknown", "all"): (0, 0),
        },
    )
    assert posteriors["unknown", "all"] == pytest.approx(0.5, abs=0.01)
    assert (
        posteriors["spam", "all"]
        < 0.1
        < posteriors["sparse", "all"]
        < posteriors["unknown", "all"]
    )
    assert (
        posteriors["good", "forum"]
        < 0.4
        < 0.8
        < posteriors["good", "new"]
        < posteriors["good", "news"]
    )


def test_sites_within_sampling_noise_shrink_to_global_rate(spark):
    site_counts = {
        ("a", ""): (76, 24),
        ("b", ""): (74, 26),
        ("c", ""): (75, 25),
        ("small", ""): (2, 0),
    }
    assert list(compute_posteriors(spark, site_counts).values()) == pytest.approx(
        [0.75] * 4, abs=0.005
    )


def test_held_out_accuracy_on_sample(spark, large_sample):
    docs_df, labels_df = (
        read_table(spark, large_sample, name) for name in ("documents", "labels")
    )
    predictions_df = score_documents(docs_df, labels_df.filter("hash(doc_id) % 4 != 0"))
    rows = predictions_df.join(
        labels_df.filter("hash(doc_id) % 4 = 0"), "doc_id"
    ).collect()

    def compute_keep_rate(subset: list) -> float:
        return sum(row.keep for row in subset) / len(subset)

    assert (
        compute_keep_rate([row for row in rows if row.quality and not row.toxic]) > 0.98
    )
    assert compute_keep_rate([row for row in rows if not row.quality]) < 0.05
    assert compute_keep_rate([row for row in rows if row.toxic]) < 0.1


def test_edge_case_documents_get_one_prediction_each(spark):
    # The spam text is synthetic.
    texts = [prose(n, 40) if n % 2 else "BUY!!! NOW!!! " * (9 + n) for n in range(40)]
    texts += [None, "", "?!", prose(0, 50_000, vocabulary=10**6)]
    rows = [(n, text, ["a", "b", None][n % 3], None) for n, text in enumerate(texts)]
    labels = [*((n, n % 2, 0) for n in range(30)), (30, None, None), (999, 1, 1)]
    input_dfs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )
    assert collect_sorted_rows(
        score_documents(*map(untidy, input_dfs)), "doc_id", "keep"
    ) == [(n, n % 2 == 1 and n != 41) for n in range(44)]


@pytest.mark.parametrize("rows", [[], [(1, "some words", "a", "en")]])
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    input_dfs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA), spark.createDataFrame(
        [], LABELS_SCHEMA
    )
    assert collect_sorted_rows(
        score_documents(*input_dfs), "keep", "quality_score"
    ) == [(True, 0.5)] * len(rows)
