"""Helpers for order-insensitive row comparison and running SQL over a folder of Parquet tables."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlake.cross_checks import sql_statements
from tests.builders import INPUT_TABLES


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            if (file := Path(folder) / f"{name}.parquet").exists():
                connection.read_parquet(str(file)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_reference_sql_rows(folder: str, query_name: str) -> list[dict]:
    """Run one of the library's reference SQL files and return its rows."""
    return run_sql(folder, sql_statements()[query_name]).to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row) for row in selected_df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    actual_counts, expected_counts = (
        Counter(map(_normalize_row, rows)) for rows in (actual, expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _normalize_row(row: dict) -> tuple:
    def normalize_value(name: str, value: object) -> object:
        if isinstance(value, float):
            return round(value, 9)
        if isinstance(value, list):
            return tuple(value)
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        if name.endswith("_json") and value is not None:
            return json.dumps(json.loads(value), sort_keys=True)
        return value

    return tuple(
        (name, normalize_value(name, value)) for name, value in sorted(row.items())
    )
