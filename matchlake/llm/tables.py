"""Helpers for reading input tables and deduplicating them by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.steps import checkpoint_and_count
from matchlake.operators.joins import broadcast_if_small
from matchlake.operators.schemas import quoted


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def deduplicate_by_id(rows: DataFrame, id_column: str, *order_by: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the highest `order_by` values for each id.

    Duplicates are detected from the id column alone, so full rows are not shuffled if there are none.
    """
    valid_rows = rows.filter(F.col(id_column).isNotNull())
    duplicate_ids = (
        valid_rows.groupBy(id_column).count().filter("count > 1").select(id_column)
    )
    if duplicate_ids.isEmpty():
        return valid_rows
    duplicate_ids = broadcast_if_small(*checkpoint_and_count(duplicate_ids))
    max_row = F.max_by(F.struct(*map(quoted, rows.columns)), F.struct(*order_by))
    deduplicated = (
        valid_rows.join(duplicate_ids, id_column, "left_semi")
        .groupBy(id_column)
        .agg(max_row.alias("chosen"))
    )
    return deduplicated.select("chosen.*").unionByName(
        valid_rows.join(duplicate_ids, id_column, "left_anti")
    )


def select_document_texts(docs: DataFrame, text_type: str = "binary") -> DataFrame:
    """Return (doc_id, text) deduplicated by id, treating null text as empty.

    The text is cast to `text_type`, either "binary" or "string".
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    return deduplicate_by_id(texts, "doc_id", "text").withColumn(
        "text", F.col("text").cast(text_type)
    )
