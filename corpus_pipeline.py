"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` also contains the `labels` and `benchmark`
tables. All stages except the last preserve the columns of `docs`, including any extra columns.
Every stage drops rows with a null id and deduplicates by id, keeping the maximum text value.
Text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.decontamination import find_contamination
from matchlake.llm.near_duplicates import find_near_duplicates
from matchlake.llm.packing import word_level_layout
from matchlake.llm.quality import score_documents
from matchlake.llm.steps import checkpoint_and_count
from matchlake.llm.suffix_dedup import remove_repeated_bytes
from matchlake.llm.tables import deduplicate_by_id, read_table
from matchlake.operators.joins import broadcast_if_small


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality or toxic documents, and those whose text is null or has no words."""
    scores = score_documents(docs, read_table(spark, sf_dir, "labels"))
    return _exclude_docs(docs, scores.filter("NOT keep"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id per near-duplicate cluster. Documents with no words are all kept."""
    return _exclude_docs(docs, find_near_duplicates(docs).filter("NOT kept"))


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings from the text and recompute `n_chars`.

    Documents left with only whitespace are dropped. Documents with no repeated spans, including
    those with null text, are unchanged.
    """
    trimmed_docs = remove_repeated_bytes(docs).filter("size(spans) > 0")
    trimmed_docs, trimmed_count = checkpoint_and_count(
        trimmed_docs.select("doc_id", "text")
    )
    non_blank_docs = trimmed_docs.filter(F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        non_blank_docs = non_blank_docs.withColumn("n_chars", F.length("text"))
    docs = _deduplicate_docs(docs)
    changed = docs.drop("text", "n_chars").join(non_blank_docs, "doc_id")
    unchanged = docs.join(
        broadcast_if_small(trimmed_docs.select("doc_id"), trimmed_count),
        "doc_id",
        "left_anti",
    )
    return unchanged.unionByName(changed).to(docs.schema.toNullable())


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark. Rows with null text are kept."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_docs(docs, contamination.filter("size(hit_words) > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences. Null text yields only the end token."""
    return word_level_layout(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_spans),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, _ = checkpoint_and_count(stage(spark, docs, sf_dir))
    return docs


def _deduplicate_docs(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs, "doc_id", "text")


def _exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = broadcast_if_small(*checkpoint_and_count(rejected.select("doc_id")))
    return (
        _deduplicate_docs(docs)
        .join(rejected_ids, "doc_id", "left_anti")
        .to(docs.schema.toNullable())
    )
