"""Per-stage and end-to-end pipeline tests on a synthetic corpus."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from matchlake.llm.steps import checkpoint_and_count
from matchlake.llm.tables import read_table
from tests.compare import collect_sorted_rows
from tests.llm.corpora import apply_random_edits, prose, untidy

PASSAGE, QUESTION = prose(100, 60), prose(101, 15)
CLEAN_DOCS = {n: prose(n, 150) for n in range(20)}
SPAM_DOCS = {n: "WIN!!! $$$ " * n for n in range(20, 40)}
DUPLICATE_DOCS = {40: CLEAN_DOCS[0], 41: apply_random_edits(CLEAN_DOCS[1], 0, 1)}
REPEATED_PASSAGE_DOCS = {
    42: f"{prose(42, 90)}({PASSAGE})",
    43: f"{prose(43, 90)}[{PASSAGE}]",
    44: PASSAGE,
}
CONTAMINATED_DOCS = {45: f"{prose(45, 140)} {QUESTION}"}
EMPTY_DOCS = {46: None, 47: ""}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    texts = (
        CLEAN_DOCS
        | SPAM_DOCS
        | DUPLICATE_DOCS
        | REPEATED_PASSAGE_DOCS
        | CONTAMINATED_DOCS
        | EMPTY_DOCS
    )
    tables = {
        "documents": [
            {
                "doc_id": n,
                "text": text,
                "lang": "en",
                "source": "web",
                "n_chars": len(text or ""),
            }
            for n, text in texts.items()
        ],
        "labels": [
            {"doc_id": n, "quality": int(n in CLEAN_DOCS), "toxic": 0}
            for n in range(5, 35)
        ],
        "benchmark": [{"item_id": 1, "text": QUESTION}],
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), path / f"{name}.parquet")
    return str(path)


@pytest.mark.parametrize(
    ("stage", "dropped", "rewritten"),
    [
        ("quality_classifier", SPAM_DOCS | EMPTY_DOCS, {}),
        ("minhash_near_dedup", [*DUPLICATE_DOCS, *range(21, 40)], {}),
        ("benchmark_decontamination", CONTAMINATED_DOCS, {}),
        (
            "suffix_array_dedup",
            [44],
            {42: f"{prose(42, 90)}()", 43: f"{prose(43, 90)}[]"},
        ),
    ],
)
def test_stage_changes_only_targeted_rows_and_preserves_schema(
    spark, folder, stage, dropped, rewritten
):
    docs_df = read_table(spark, folder, "documents")
    docs_df = untidy(docs_df.filter("doc_id > 41") if rewritten else docs_df)
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, folder)
    expected = {
        row.doc_id: row.asDict() for row in docs_df.collect() if row.doc_id is not None
    }
    for doc_id, text in rewritten.items():
        expected[doc_id] |= {"text": text, "n_chars": len(text)}
    assert result_df.dtypes == docs_df.dtypes
    assert [row.asDict() for row in result_df.orderBy("doc_id").collect()] == [
        expected[doc_id] for doc_id in sorted(expected) if doc_id not in dropped
    ]


def test_run_packs_documents_that_pass_all_stages(spark, folder):
    assert collect_sorted_rows(corpus_pipeline.run(spark, folder), "doc_id") == [
        (n,) for n in [*CLEAN_DOCS, 42, 43]
    ]


def test_all_stages_handle_empty_input(spark, folder):
    docs_df = read_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs_df, row_count = checkpoint_and_count(stage(spark, docs_df, folder))
        assert row_count == 0
