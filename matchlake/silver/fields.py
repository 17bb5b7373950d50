"""Helpers for declaring silver columns. Column names default to the snake_case JSON field name."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.types import BooleanType, DataType, LongType, StringType

from matchlake.functions.text import TRY_CAST_BIGINT_SQL, to_snake_case
from matchlake.operators.flatten import Field, ExtractionKind, split_path


def typed_field(path: str, data_type: DataType, name: str | None = None) -> Field:
    """Declare a field for the value at `path`. Missing values and type mismatches become null."""
    return Field(name or to_snake_case(split_path(path)[-1]), path, data_type)


def text(path: str, name: str | None = None) -> Field:
    """Declare a string field. Non-string values are read as JSON text."""
    return typed_field(path, StringType(), name)


def long_field(path: str, name: str | None = None) -> Field:
    return typed_field(path, LongType(), name)


def boolean_field(path: str, name: str | None = None) -> Field:
    return typed_field(path, BooleanType(), name)


def lenient_long_field(path: str) -> Field:
    """Declare a long field that accepts both quoted and unquoted integers."""
    return replace(long_field(path), convert=TRY_CAST_BIGINT_SQL)


def lenient_boolean_field(path: str, name: str) -> Field:
    """Declare a boolean field that is true for `true` or "true" and false for any other value."""
    return replace(boolean_field(path, name), convert="{0} = 'true'")


def index_field(path: str, name: str) -> Field:
    """Declare a field for the zero-based index of the array element at `path`."""
    return replace(long_field(path, name), part=ExtractionKind.POSITION)


def object_key_field(field: Field, convert: str) -> Field:
    """Derive `field` from the JSON object key at its path instead of the value."""
    return replace(field, convert=convert, part=ExtractionKind.MEMBER_NAME)


def strictly(field: Field) -> Field:
    """Make a lenient long field fail the job when a non-null value cannot be parsed."""
    if field.convert != TRY_CAST_BIGINT_SQL or field.part is not ExtractionKind.VALUE:
        return field
    error_expr = f"raise_error('unreadable number in {field.path}: ' || {{0}})"
    return replace(
        field,
        convert=f"IF({{0}} IS NULL, NULL, coalesce({TRY_CAST_BIGINT_SQL}, {error_expr}))",
    )


MATCH_ID = text("metadata.matchId")
