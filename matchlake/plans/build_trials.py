"""Trial builds in a scratch lake that report the state after a refresh, failure or killed run."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from matchlake.bronze.tables import BRONZE_TABLES
from matchlake.errors import JobFailed
from matchlake.gold.tables import GOLD_TABLES, INTERVALS
from matchlake.monitoring.run_logs import reconstruct_run_status
from matchlake.operators.schemas import union_all
from matchlake.plans.build import (
    TABLE_NAMES,
    build_lake,
    count_layer_rows,
    refresh_lake,
    count_table_rows,
)
from matchlake.plans.control import CallbackRunLog
from matchlake.silver.catalog import SILVER_TABLES
from matchlake.sources.feeds import API_RESPONSES
from matchlake.sources.lake import Declared, Lake, Layer
from matchlake.sources.location import Location, materialize
from matchlake.sources.table import Manifest, Table


def refresh_all_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Build a lake and count rows in all twenty tables before and after loading pending responses."""
    lake = Lake.scratch(spark, folder)

    def count_rows(count_col: str) -> DataFrame:
        layer_counts = count_layer_rows(
            "bronze", lake.bronze, BRONZE_TABLES
        ), count_table_rows(lake)
        return union_all(layer_counts).selectExpr(
            "table_name", "layer", f"row_count AS {count_col}"
        )

    build_lake(lake)
    before_df, _ = materialize(count_rows("rows_before"))
    refresh_lake(lake, lake.bronze.read(API_RESPONSES))
    return before_df.join(count_rows("rows_after"), ["table_name", "layer"])


def publish_open_tables(
    spark: SparkSession,
    folder: str,
    first_until: datetime = datetime(2025, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Count rows read as plain Parquet after a partial build, a full build and a failed rebuild."""
    lake = Lake.scratch(spark, folder)
    build_lake(lake, ingested_before=first_until)
    snapshots = [_read_parquet_counts(lake, 1)]
    build_lake(lake)
    snapshots.append(_read_parquet_counts(lake, 2))
    with suppress(_WriteInterrupted):
        failing_lake = replace(lake, gold=_FailingLayer(lake.gold.location))
        build_lake(failing_lake, [table.name for table in GOLD_TABLES])
    return union_all([*snapshots, _read_parquet_counts(lake, 3)])


def killed_run_post_mortem(spark: SparkSession, folder: str) -> DataFrame:
    """Report table status from the logs of a build killed at the intervals stage and its rerun."""
    lake = Lake.scratch(spark, folder)

    def simulate_kill() -> None:
        raise _SimulatedKill

    run_logs = [
        CallbackRunLog(lake.logs, [(INTERVALS.name, "stage_start")], simulate_kill),
        lake.new_run(),
    ]
    for log in run_logs:
        with suppress(_SimulatedKill):
            build_lake(lake, log=log)
    return union_all(
        reconstruct_run_status(spark, log.folder.uri, TABLE_NAMES).selectExpr(
            f"{run_no} AS run_no", "*"
        )
        for run_no, log in enumerate(run_logs, 1)
    )


def _read_parquet_counts(lake: Lake, build_no: int) -> DataFrame:
    """Count each table's rows and distinct IDs by reading its directory as plain Parquet."""

    def count_rows_and_ids(table: Declared, layer: Layer) -> DataFrame:
        df = lake.spark.read.parquet(
            (layer.location / table.name).uri, mergeSchema=True
        )
        return df.selectExpr(
            f"{build_no} AS build_no",
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {df.columns[0]}) AS id_count",
        )

    layers = [(lake.silver, SILVER_TABLES), (lake.gold, GOLD_TABLES)]
    return materialize(
        union_all(
            count_rows_and_ids(t, layer) for layer, tables in layers for t in tables
        )
    )[0]


class _SimulatedKill(BaseException):
    """Simulates a process kill by bypassing `Exception` handlers, so nothing more is logged."""


class _WriteInterrupted(JobFailed):
    pass


class _FailingTable(Table):
    def _publish(self, staging_location: Location, manifest: Manifest) -> None:
        raise _WriteInterrupted(f"{self.location} has rows written but is not finished")


class _FailingLayer(Layer):
    def table(self, spec: Declared) -> Table:
        return _FailingTable(self.location / spec.name, spec.schema)
