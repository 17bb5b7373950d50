"""End-to-end lake builds from bronze tables or source files."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.bronze.json_files import land_json_files
from matchlake.errors import JobFailed, MissingInput
from matchlake.gold.tables import GOLD_TABLES
from matchlake.operators.schemas import union_all
from matchlake.plans.catalog import register_views
from matchlake.plans.control import Outcome, StopSignal
from matchlake.plans.extraction import UNBATCHED_LANDING, Landing, run_extraction
from matchlake.plans.gold_build import build_gold
from matchlake.plans.silver_load import CHUNK_ROWS, load_silver
from matchlake.silver.catalog import SILVER_TABLES
from matchlake.silver.readers import StoredSilverReader
from matchlake.sources.lake import Declared, Lake
from matchlake.sources.location import Location
from matchlake.sources.run_log import RunLog

TABLE_NAMES = tuple(table.name for table in (*SILVER_TABLES, *GOLD_TABLES))


def build_lake(
    lake: Lake,
    table_names: Collection[str] = TABLE_NAMES,
    *,
    chunk_rows: float = CHUNK_ROWS,
    ingested_before: datetime | None = None,
    strict: bool = False,
    min_sample_size: int = 1,
    stop: StopSignal | None = None,
    log: RunLog | None = None,
) -> dict[str, Outcome]:
    """Load the named silver tables from bronze, then rebuild the named gold tables from silver.

    Tables with missing input are skipped and marked as such in the results.
    """
    if unknown_tables := set(table_names) - set(TABLE_NAMES):
        raise MissingInput(f"no such table: {', '.join(sorted(unknown_tables))}")
    stop = stop or StopSignal()
    log = log or lake.new_run()
    results = load_silver(
        lake,
        [table for table in SILVER_TABLES if table.name in table_names],
        chunk_rows=chunk_rows,
        ingested_before=ingested_before,
        strict=strict,
        stop=stop,
        log=log,
    )
    if gold_tables := [table for table in GOLD_TABLES if table.name in table_names]:
        stop.before_step("gold")
        results |= build_gold(
            StoredSilverReader(lake.silver),
            lake.gold,
            log,
            gold_tables,
            min_sample_size,
        )
    return results


def refresh_lake(
    lake: Lake,
    responses_df: DataFrame,
    landing_config: Landing = UNBATCHED_LANDING,
    stop: StopSignal | None = None,
) -> dict[str, Outcome]:
    """Land `responses_df` in bronze, load new rows into silver and rebuild gold in one run."""
    log = lake.new_run()
    landed_counts = run_extraction(lake, responses_df, landing_config, stop, log)
    results = {name: Outcome(row_count) for name, row_count in landed_counts.items()}
    return results | build_lake(lake, stop=stop, log=log)


def count_layer_rows(
    layer_name: str, layer: Layer, tables: Iterable[Declared]
) -> DataFrame:
    """Return (table_name, layer, row_count) for each of the given tables in a layer."""
    return union_all(
        layer.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"'{layer_name}' AS layer",
            "count(*) AS row_count",
        )
        for table in tables
    )


def count_table_rows(lake: Lake) -> DataFrame:
    """Count the rows in each silver and gold table; `passed` is true for non-empty tables."""
    silver_counts_df = count_layer_rows("silver", lake.silver, SILVER_TABLES)
    counts_df = silver_counts_df.union(count_layer_rows("gold", lake.gold, GOLD_TABLES))
    return counts_df.withColumn("passed", F.col("row_count") > 0)


def run_smoke_test(lake: Lake, source_location: Location) -> DataFrame:
    """Build a new lake from JSON array files and return the result of `count_table_rows`.

    The lake must be empty so that data left by a previous run cannot make a table pass.
    """
    if any(
        layer.location.children() for layer in (lake.bronze, lake.silver, lake.gold)
    ):
        raise JobFailed(
            f"a smoke run needs an empty location, and {lake.root} holds tables"
        )
    land_json_files(lake.bronze, source_location, lake.new_run())
    build_lake(lake)
    return count_table_rows(lake)


def materialize_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Build all eleven silver and three gold tables in a scratch lake and count their rows.

    Also registers the tables as temporary views in the Spark session.
    """
    lake = Lake.scratch(spark, folder)
    build_lake(lake)
    register_views(lake)
    return count_table_rows(lake).select("table_name", "row_count")
