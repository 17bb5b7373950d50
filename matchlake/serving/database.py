"""Atomically replace the three gold tables in the serving database."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import nullcontext
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.errors import LoadRolledBack
from matchlake.gold.tables import AGGREGATES, GOLD_TABLES, LOOKUPS, GoldTable
from matchlake.operators.schemas import dataframe_from_literals
from matchlake.plans.gold_build import scratch_gold
from matchlake.quality.keys import key_violations, mark_violations
from matchlake.session import run_concurrently
from matchlake.sources.jdbc import Database, Transaction, embedded_database
from matchlake.sources.lake import Layer
from matchlake.sources.location import Location
from matchlake.sources.table import Table

SCHEMA = "gold"
URL_SETTING = "spark.matchlake.serving.url"

# Standard SQL types supported by both PostgreSQL and Derby.
_SQL_TYPES = {
    "string": "VARCHAR(32000)",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
}


def build_table_ddl(table: GoldTable) -> list[str]:
    """Return the DDL statements that create a serving table with its constraints and indexes."""
    column_defs = [
        f'"{name}" {sql_type}{" NOT NULL" if name in table.required else ""}'
        for name, sql_type in _column_types(table).items()
    ]
    body = ", ".join(
        [*column_defs, f"PRIMARY KEY ({_quote_identifiers(table.primary_key)})"]
    )
    indexes = LOOKUPS if table is AGGREGATES else {}
    return [f"CREATE TABLE {qualified(table.name)} ({body})"] + [
        f'CREATE INDEX "{table.name}_by_{name}" ON {qualified(table.name)} ({_quote_identifiers(keys)})'
        for name, keys in indexes.items()
    ]


def export_database(
    gold: Layer, database: Database, rejects: Location | None = None
) -> dict[str, int]:
    """Reload the serving tables from gold, creating them if needed, and return their row counts.

    Executors write the staging tables in parallel. A single transaction then deletes and reloads
    the rows of all three serving tables, so readers see either the old data or the new. A missing
    gold table or a constraint violation leaves the data unchanged. If `rejects` is given, rows
    that violate a constraint are quarantined there instead and the valid rows are loaded.
    """
    gold.require(GOLD_TABLES)
    suffix = uuid.uuid4().hex[:8]
    staging_tables = {table: f"{table.name}_{suffix}" for table in GOLD_TABLES}

    def stage_table(table: GoldTable) -> int:
        df = gold.read(table)
        if rejects is not None:
            flagged_df = mark_violations(df, table)
            Table(rejects / table.name).replace(
                flagged_df.filter("violation IS NOT NULL")
            )
            df = flagged_df.filter("violation IS NULL").drop("violation")
        database.create_table(qualified(staging_tables[table]), df)
        return df.count()

    _create_missing_tables(database)
    try:
        row_counts = run_concurrently(
            gold.spark, {t.name: partial(stage_table, t) for t in GOLD_TABLES}
        )
        _publish_staging_tables(database, staging_tables, row_counts)
    finally:
        with database.transaction() as txn:
            for name in staging_tables.values():
                if txn.has_table(SCHEMA, name):
                    txn.execute(f"DROP TABLE {qualified(name)}")
    return row_counts


def gold_export_database(
    spark: SparkSession, folder: str, set_aside: bool = False
) -> DataFrame:
    """Build gold and load it into the database at `URL_SETTING`, or an embedded one if unset.

    Returns the `status`, gold and loaded row counts, and violated constraints for each table.
    Any violation rolls back the whole load, unless `set_aside` is true, in which case the
    invalid rows are quarantined.
    """
    lake, build_results = scratch_gold(spark, folder)
    url = spark.conf.get(URL_SETTING, None)
    with (
        nullcontext(Database(spark, url)) if url else embedded_database(spark)
    ) as database:
        try:
            rejects = lake.root / "rejects" if set_aside else None
            status, loaded_counts = "committed", export_database(
                lake.gold, database, rejects
            )
        except LoadRolledBack:
            status, loaded_counts = "rolled_back", dict.fromkeys(build_results, 0)
    report_rows = [
        {
            "table_name": name,
            "status": status,
            "gold_rows": build_results[name].rows,
            "loaded_rows": row_count,
        }
        for name, row_count in loaded_counts.items()
    ]
    violations_expr = (
        "array_join(sort_array(collect_list(rule) FILTER (WHERE bad_rows > 0)), ', ')"
    )
    violations_df = (
        key_violations(lake.gold)
        .groupBy("table_name")
        .agg(F.expr(f"{violations_expr} AS broken_rules"))
    )
    return (
        dataframe_from_literals(spark, report_rows)
        .join(violations_df, "table_name")
        .select("table_name", "status", "gold_rows", "loaded_rows", "broken_rules")
    )


def qualified(name: str) -> str:
    return f'"{SCHEMA}"."{name}"'


def _create_missing_tables(database: Database) -> None:
    with database.transaction() as txn:
        if not txn.has_schema(SCHEMA):
            txn.execute(f'CREATE SCHEMA "{SCHEMA}"')
        for table in GOLD_TABLES:
            if not txn.has_table(SCHEMA, table.name):
                for statement in build_table_ddl(table):
                    txn.execute(statement)


def _publish_staging_tables(
    database: Database,
    staging_tables: Mapping[GoldTable, str],
    expected_counts: Mapping[str, int],
) -> None:
    try:
        with database.transaction() as txn:
            for table, staging_table in staging_tables.items():
                if (
                    _reload_table(txn, table, staging_table)
                    != expected_counts[table.name]
                ):
                    raise LoadRolledBack(f"{table.name} holds repeated rows")
    except Py4JJavaError as error:
        raise LoadRolledBack(error.java_exception.getMessage()) from error


def _reload_table(txn: Transaction, table: GoldTable, staging_table: str) -> int:
    """Reload a serving table from staging. DISTINCT removes duplicates written by task retries."""
    select_list = ", ".join(
        f'CAST("{name}" AS {sql_type})'
        for name, sql_type in _column_types(table).items()
    )
    txn.execute(f"DELETE FROM {qualified(table.name)}")
    return txn.execute(
        f"INSERT INTO {qualified(table.name)} ({_quote_identifiers(table.columns)}) "
        f"SELECT DISTINCT {select_list} FROM {qualified(staging_table)}"
    )


def _column_types(table: GoldTable) -> dict[str, str]:
    return {
        field.name: _SQL_TYPES[field.dataType.simpleString()] for field in table.schema
    }


def _quote_identifiers(names: tuple[str, ...] | list[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)
