"""Audit bronze data quality and match coverage from bronze through gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from matchlake.bronze.backlog import explode_match_ids, union_bronze_tables
from matchlake.bronze.tables import (
    BRONZE_TABLES,
    MATCH_DETAILS_RAW,
    MATCH_IDS_RAW,
    MATCH_TIMELINES_RAW,
)
from matchlake.functions.json import parse_document
from matchlake.gold.matchups import lane_pairs, lane_players
from matchlake.operators.schemas import struct_of, union_all
from matchlake.silver.matches import MATCHES
from matchlake.silver.readers import ParsedSilverReader, SilverReader
from matchlake.silver.timelines import FRAMES
from matchlake.sources.lake import Layer


def bronze_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, keys, duplicates, malformed JSON and error responses per bronze table and region.

    Changed keys are detected by comparing document hashes, to avoid shuffling the raw JSON.
    """
    parsed = parse_document("raw_json", struct_of(status=StringType()))
    bronze_df = (
        union_bronze_tables(Layer.open(spark, folder), BRONZE_TABLES)
        .withColumn("digest", F.xxhash64("raw_json"))
        .select("*", F.posexplode_outer(parsed).alias("if_valid", "document"))
    )
    key_stats = bronze_df.groupBy("table_name", "region", "record_key").agg(
        F.count("*").alias("copies"),
        (F.min("digest") != F.max("digest")).alias("has_changed"),
        F.count_if(F.isnull("if_valid")).alias("invalid_rows"),
        F.count("document.status").alias("error_rows"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    return key_stats.groupBy("table_name", "region").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("copies") > 1).alias("repeated_keys"),
        F.count_if("has_changed").alias("changed_keys"),
        F.sum("invalid_rows").alias("invalid_rows"),
        F.sum("error_rows").alias("error_rows"),
        F.min("first_ingested").alias("first_ingested"),
        F.max("last_ingested").alias("last_ingested"),
    )


def match_coverage(bronze: Layer, silver: SilverReader) -> DataFrame:
    """Return per-layer row counts and presence flags for every match id found in any source."""
    matches, participants, frames = silver.read_all(
        MATCHES.only(), lane_players(), FRAMES.only()
    )
    sources = {
        "is_listed": explode_match_ids(bronze.read(MATCH_IDS_RAW)),
        "detail_rows": bronze.read(MATCH_DETAILS_RAW),
        "timeline_rows": bronze.read(MATCH_TIMELINES_RAW),
        "has_header": matches,
        "participants": participants,
        "frames": frames,
        "matchups": lane_pairs(participants),
    }
    tagged_match_ids = union_all(
        df.selectExpr("match_id", f"'{name}' AS source") for name, df in sources.items()
    )
    counts = tagged_match_ids.groupBy("match_id").agg(
        *(F.expr(f"count_if(source = '{name}') AS {name}") for name in sources)
    )
    return counts.withColumns(
        {name: F.col(name) > 0 for name in ("is_listed", "has_header")}
    )


def match_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each match id from the players' match lists through bronze and silver to gold."""
    bronze = Layer.open(spark, folder)
    return match_coverage(bronze, ParsedSilverReader(bronze))
