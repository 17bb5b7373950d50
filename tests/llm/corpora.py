"""Small synthetic corpora for the tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.cross_checks import sql_statements

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "İstanbul ΟΔΟΣ Straße",
    "a\x00b c 日本語 🙂",
    None,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "_salt bucket chosen component_id count kept length size spans start value words".split()


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for edit_index in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit_index}"
    return " ".join(words)


def numbered(texts: list) -> dict:
    """Key the texts by unique, unsorted random ids, which may be negative."""
    return dict(
        zip(random.Random(1).sample(range(-50, 20 * len(texts)), len(texts)), texts)
    )


def documents(spark: SparkSession, texts: dict) -> DataFrame:
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string")


def untidy(rows: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Add a duplicate and a null-id copy of every row, plus columns with conflicting names."""
    null_id_df = rows.withColumn(id_column, F.lit(None).cast("long"))
    return (
        rows.union(rows)
        .union(null_id_df)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def load_sample_texts(folder: str) -> dict:
    table = pq.read_table(Path(folder) / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_reference_sql(folder: str, query_name: str) -> pa.Table:
    """Run one of the library's reference SQL files in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(sql_statements()[query_name]).to_arrow_table()
