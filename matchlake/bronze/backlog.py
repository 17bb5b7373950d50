"""Compute the fetch backlog by comparing expected and stored keys for each bronze table.

Expected player keys come from the ladder; expected match keys come from the players' match lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from matchlake.bronze.tables import (
    BRONZE_TABLES,
    LEAGUE_ENTRIES_RAW,
    MATCH_IDS_RAW,
    PER_MATCH_TABLES,
    PER_PLAYER_TABLES,
    BronzeTable,
)
from matchlake.functions.json import parse_document
from matchlake.operators.schemas import union_all
from matchlake.sources.lake import Layer


def union_bronze_tables(bronze: Layer, tables: Sequence[BronzeTable]) -> DataFrame:
    """Union the given tables, adding `table_name` and renaming each key column to `record_key`."""
    return union_all(
        bronze.read(table)
        .withColumnRenamed(table.key, "record_key")
        .withColumn("table_name", F.lit(table.name))
        for table in tables
    )


def explode_match_ids(match_lists: DataFrame) -> DataFrame:
    """Explode match lists into one `match_id` row per string element, with envelope metadata."""
    elements = F.flatten(parse_document("raw_json", ArrayType(VariantType())))
    return (
        match_lists.select(
            "puuid", "ingested_at", "region", F.explode(elements).alias("match_id")
        )
        .filter("schema_of_variant(match_id) = 'STRING'")
        .withColumn("match_id", F.col("match_id").cast("string"))
    )


def expected_key_rows(bronze: Layer, table: BronzeTable) -> DataFrame:
    """Return rows with the keys expected in a per-player or per-match table. Keys may repeat."""
    if table in PER_MATCH_TABLES:
        return explode_match_ids(bronze.read(MATCH_IDS_RAW))
    return bronze.read(LEAGUE_ENTRIES_RAW)


def key_states(bronze: Layer, tables: Sequence[BronzeTable]) -> DataFrame:
    """Return (table_name, record_key, is_wanted, is_stored) for tables that expect the same keys.

    A key counts as stored regardless of its payload, so stored error responses are not refetched.
    """
    key_col = tables[0].key
    key_dfs = [
        expected_key_rows(bronze, tables[0]).selectExpr(key_col, "true AS wanted")
    ]
    key_dfs += [
        bronze.read(table).selectExpr(key_col, f"true AS {table.name}")
        for table in tables
    ]
    table_names = [table.name for table in tables]
    return (
        union_all(key_dfs)
        .groupBy(F.col(key_col).alias("record_key"))
        .agg(
            (F.count("wanted") > 0).alias("is_wanted"),
            *((F.count(name) > 0).alias(name) for name in table_names),
        )
        .unpivot(["record_key", "is_wanted"], table_names, "table_name", "is_stored")
    )


def all_key_states(bronze: Layer) -> DataFrame:
    return union_all(
        key_states(bronze, tables) for tables in (PER_PLAYER_TABLES, PER_MATCH_TABLES)
    )


def bronze_stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bronze table's stored keys, which collectors can skip. Reads only key columns."""
    records = union_bronze_tables(Layer.open(spark, folder), BRONZE_TABLES)
    return records.select("table_name", "record_key").distinct()


def bronze_fetch_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys that a restarted collector still needs to fetch, per bronze table."""
    return (
        all_key_states(Layer.open(spark, folder))
        .filter(F.col("is_wanted") & ~F.col("is_stored"))
        .select("table_name", "record_key")
    )


def listed_match_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listed match id with the number of distinct players whose lists contain it."""
    player_matches = explode_match_ids(Layer.open(spark, folder).read(MATCH_IDS_RAW))
    return player_matches.groupBy("match_id").agg(
        F.count_distinct("puuid").alias("listing_players")
    )
