"""Compare refetched documents against the first fetch, which is the version silver keeps."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.bronze.tables import BronzeTable
from matchlake.operators.joins import BROADCAST_KEYS, salted_lookup
from matchlake.operators.schemas import union_all
from matchlake.session import run_concurrently
from matchlake.silver.catalog import SILVER_TABLES, group_by_source
from matchlake.silver.challenges import challenge_text_map
from matchlake.silver.table import SilverTable, parse_documents
from matchlake.sources.lake import Layer
from matchlake.sources.location import materialize


def changed_documents(raw: DataFrame, source: BronzeTable) -> DataFrame:
    """Return the distinct payloads of changed keys, with their first and last ingestion times.

    Changed keys are detected by hash, so the payloads of unchanged keys are never shuffled.
    """
    hashed_df = source.with_stated_key(raw, "stated").withColumn(
        "digest", F.xxhash64("raw_json")
    )
    change_flags = hashed_df.groupBy("stated").agg(
        F.expr("min(digest) <> max(digest) AS has_changed")
    )
    changed_keys, key_count = materialize(
        change_flags.filter("has_changed").select("stated")
    )
    if key_count <= BROADCAST_KEYS:
        versions = hashed_df.join(F.broadcast(changed_keys), "stated")
    else:
        versions = salted_lookup(
            hashed_df, changed_keys, ["stated"], "ingested_at", "inner"
        )
    ingestion_bounds = F.min("ingested_at").alias("ingested_at"), F.max(
        "ingested_at"
    ).alias("last_at")
    return materialize(versions.groupBy("raw_json").agg(*ingestion_bounds))[0]


def find_changed_columns(versions: DataFrame) -> DataFrame:
    """Compare each row's oldest and newest versions from `_extract_row_versions`, column by column."""
    diff_sql = "map_zip_with(oldest, newest, (name, old, new) -> NOT old <=> new)"
    return (
        versions.groupBy("table_name", "record_key", "row_key")
        .agg(
            F.expr("min_by(texts, struct(ingested_at, tie_breaker, place)) AS oldest"),
            F.expr(
                "min_by(texts, struct(-unix_micros(last_at), tie_breaker, place)) AS newest"
            ),
        )
        .selectExpr(
            "table_name", "record_key", f"explode({diff_sql}) AS (column_name, differs)"
        )
        .filter("differs")
        .groupBy("table_name", "record_key", "column_name")
        .agg(F.count("*").alias("changed_rows"))
    )


def silver_refetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows the latest fetch would change, per silver table, match or player, and column."""
    bronze = Layer.open(spark, folder)
    tables_by_source = group_by_source(SILVER_TABLES)
    tasks = {
        s.name: partial(changed_documents, bronze.read(s), s) for s in tables_by_source
    }
    changed_dfs = run_concurrently(spark, tasks)
    return union_all(
        find_changed_columns(
            union_all(
                _extract_row_versions(changed_dfs[source.name], table)
                for table in tables
            )
        )
        for source, tables in tables_by_source.items()
    )


def _extract_row_versions(raw: DataFrame, table: SilverTable) -> DataFrame:
    """Return every version of each row, with a `texts` map of canonical strings for comparison."""
    value_columns = [
        name for name in table.columns if name not in (*table.keys, "challenges_json")
    ]
    value_map = F.expr(
        f"map({', '.join(f'{name!r}, {_canonical_text_expr(name)}' for name in value_columns)})"
    )
    if "challenges_json" in table.columns:
        value_map = F.map_concat(value_map, challenge_text_map())
    versions = table.occurrences(parse_documents(raw, [table], carry=["last_at"]))
    return versions.withColumn("texts", value_map).selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.keys[0]} AS record_key",
        f"array({', '.join(f'string({key})' for key in table.keys)}) AS row_key",
        "texts",
        "ingested_at",
        "last_at",
        "tie_breaker",
        "array(place.*) AS place",
    )


def _canonical_text_expr(column: str) -> str:
    """Build a SQL expression that converts `column` to a canonical string.

    Round-tripping JSON through a variant sorts its keys and removes insignificant whitespace.
    """
    if column.endswith("_json"):
        return f"coalesce(to_json(try_parse_json({column})), {column})"
    return f"string({column})"
