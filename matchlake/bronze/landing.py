"""Ingest API responses into the bronze tables, skipping keys that are already stored."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from matchlake.bronze.backlog import key_states, union_bronze_tables
from matchlake.bronze.batches import append_batches
from matchlake.bronze.tables import (
    LEAGUE_ENTRIES_RAW,
    PER_MATCH_TABLES,
    PER_PLAYER_TABLES,
    BronzeTable,
)
from matchlake.functions.http import is_final_response
from matchlake.functions.json import is_valid_json, parse_document
from matchlake.operators.joins import salted_lookup
from matchlake.operators.merge import first_per_key
from matchlake.plans.control import StopSignal
from matchlake.session import persisted, run_concurrently
from matchlake.sources.feeds import API_RESPONSES
from matchlake.sources.lake import Lake, Layer
from matchlake.sources.run_log import RunLog


def filter_ladder_responses(
    responses: DataFrame, queue: str | None, tiers: Sequence[str] | None
) -> DataFrame:
    """Filter responses to the ladder pages for `queue` and `tiers`; None disables that filter."""
    if queue is None and tiers is None:
        return responses
    page_pattern = (
        rf"\A{re.escape(LEAGUE_ENTRIES_RAW.endpoint)}/([^/]+)/([^/]+)/I\?page="
    )
    for group_index, allowed in enumerate(
        [None if queue is None else [queue], tiers], 1
    ):
        if allowed is not None:
            responses = responses.filter(
                F.regexp_extract("path", page_pattern, group_index).isin(list(allowed))
            )
    return responses


def ladder_pages(responses: DataFrame) -> DataFrame:
    """Return the final responses to ladder page requests, deduplicated by `response_id`."""
    is_page = F.col("path").startswith(f"{LEAGUE_ENTRIES_RAW.endpoint}/")
    return responses.filter(is_page & _is_final_response()).dropDuplicates(
        ["response_id"]
    )


def ladder_entries(responses: DataFrame) -> DataFrame:
    """Explode ladder pages that are JSON arrays into one record per listed player."""
    elements = F.flatten(parse_document("body", ArrayType(StringType())))
    entries = ladder_pages(responses).select(
        F.posexplode(elements).alias("place", "raw_json"),
        F.col("path").alias("endpoint"),
        "status_code",
        "region",
        "response_id",
    )
    return LEAGUE_ENTRIES_RAW.with_stated_key(entries, "puuid").dropna(subset="puuid")


def first_answers(responses: DataFrame, table: BronzeTable) -> DataFrame:
    """Return the earliest accepted response for each key of `table`."""
    prefix, suffix = table.request.split("{key}")
    pattern = rf"\A{re.escape(prefix)}([^/]+){re.escape(suffix)}\z"
    accepted = (
        responses.filter(F.col("path").startswith(prefix) & _is_final_response())
        .withColumn(table.key, F.regexp_extract("path", pattern, 1))
        .filter((F.col(table.key) != "") & is_valid_json("body"))
        .withColumnRenamed("body", "raw_json")
    )
    output_cols = [table.key, "raw_json", "status_code", "region"]
    return first_per_key(
        accepted, [table.key], ["received_at", "response_id"], output_cols
    )


def land_ladder(
    bronze: Layer,
    responses: DataFrame,
    log: RunLog,
    batch_size: int | None = None,
    stop: StopSignal | None = None,
) -> int:
    """Append all ladder entries for players who were not in the table before this call."""
    table = LEAGUE_ENTRIES_RAW
    stored_players = (
        bronze.read(table).select("puuid", F.lit(True).alias("is_stored")).distinct()
    )
    entries = ladder_entries(responses).withColumn(
        "sighting", F.hash("response_id", "place")
    )
    entries = salted_lookup(entries, stored_players, ["puuid"], spread_by="sighting")
    with log.stage(table.name, endpoint=table.endpoint) as metrics, persisted(entries):
        new_entries = entries.filter(F.col("is_stored").isNull())
        rows_written = append_batches(bronze, table, new_entries, log, batch_size, stop)
        players = entries.select("puuid", "is_stored").distinct()
        total, skipped = players.select(F.count("*"), F.count("is_stored")).first()
        metrics.update(total=total, new=total - skipped, skipped=skipped)
    return rows_written


def land_missing_keys(
    bronze: Layer,
    responses: DataFrame,
    tables: Sequence[BronzeTable],
    log: RunLog,
    batch_size: int | None = None,
    stop: StopSignal | None = None,
) -> dict[str, int]:
    """Append one row for each expected key that has an accepted response and is not yet stored.

    `tables` must be all per-player or all per-match. They are independent of each other, so they
    share one pass over the expected keys and are written concurrently.
    """
    with persisted(key_states(bronze, tables).filter("is_wanted")) as expected_keys:
        counts = expected_keys.groupBy("table_name").agg(
            F.count("*"), F.count_if("is_stored")
        )
        key_counts = {
            name: (total, skipped) for name, total, skipped in counts.collect()
        }

        def land_table(table: BronzeTable) -> int:
            total, skipped = key_counts.get(table.name, (0, 0))
            metrics = {"total": total, "new": total - skipped, "skipped": skipped}
            with log.stage(table.name, endpoint=table.endpoint, **metrics):
                missing_keys = expected_keys.filter(
                    (F.col("table_name") == table.name) & ~F.col("is_stored")
                )
                records = first_answers(responses, table).join(
                    missing_keys, F.col(table.key) == F.col("record_key"), "left_semi"
                )
                return append_batches(bronze, table, records, log, batch_size, stop)

        return run_concurrently(
            bronze.spark, {table.name: partial(land_table, table) for table in tables}
        )


def bronze_ingest_league_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest pending ladder pages into a scratch lake and return the new rows."""
    lake = Lake.scratch(spark, folder)
    land_ladder(lake.bronze, lake.bronze.read(API_RESPONSES), lake.new_run())
    return lake.bronze.changes().read(LEAGUE_ENTRIES_RAW).drop("ingested_at")


def bronze_ingest_players(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest accounts, summoners and match lists into a scratch lake and return the new rows."""
    return _land_in_working_copy(spark, folder, PER_PLAYER_TABLES).select(
        "table_name",
        F.col("record_key").alias("puuid"),
        "raw_json",
        "status_code",
        "region",
    )


def bronze_ingest_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest match details and timelines into a scratch lake and return the new rows."""
    return _land_in_working_copy(spark, folder, PER_MATCH_TABLES).select(
        "table_name",
        F.col("record_key").alias("match_id"),
        F.length("raw_json").cast("bigint").alias("raw_length"),
        "status_code",
        "region",
    )


def _land_in_working_copy(
    spark: SparkSession, folder: str, tables: Sequence[BronzeTable]
) -> DataFrame:
    lake = Lake.scratch(spark, folder)
    land_missing_keys(
        lake.bronze, lake.bronze.read(API_RESPONSES), tables, lake.new_run()
    )
    return union_bronze_tables(lake.bronze.changes(), tables)


def _is_final_response() -> Column:
    return is_final_response(F.col("status_code"), F.col("content_type"))
