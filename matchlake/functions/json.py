"""Strict JSON parsing as column expressions.

`from_json` alone is too permissive for raw API responses: it returns partial results for
truncated input, ignores trailing content, and nulls a whole array on a single type mismatch.
Expressions are built as SQL strings so that they reach the JVM in a single call.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'misfit')"""

# Use a random key so that the input cannot spoof the wrapper document.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"
_ITEMS = f"enclosed.{_SENTINEL_KEY}['items']"
_IS_SINGLE_VALUE = f"map_keys(enclosed.{_SENTINEL_KEY}) = array('items', '{_SENTINEL_KEY}') AND size({_ITEMS}) = 1"


def parse_document(column: str, schema: DataType) -> Column:
    """Parse `column` as `schema` into a single-element array, or null if the JSON is invalid.

    A value that does not match its declared type becomes null without affecting other values.
    Pass the result to `explode` (or `explode_outer`, to keep invalid rows): filters are not
    pushed through a generator, so the JSON is parsed once regardless of downstream operations.
    """
    result_sql = f"""CASE
        WHEN enclosed.misfit IS NULL THEN IF({_IS_SINGLE_VALUE}, {_ITEMS}, NULL)
        WHEN {_is_valid(column)} THEN array({_parse_by_level(column, schema)})
    END"""
    return F.expr(_let("enclosed", _parse_wrapped(column, schema), result_sql))


def is_valid_json(column: str) -> Column:
    """Check whether `column` holds exactly one JSON value. Null and '' are invalid."""
    return F.expr(_is_valid(column))


def _is_valid(json_sql: str) -> str:
    return _let(
        "enclosed",
        _parse_wrapped(json_sql, StringType()),
        f"({_IS_SINGLE_VALUE}) IS TRUE",
    )


def _parse_wrapped(json_sql: str, schema: DataType) -> str:
    """Parse the JSON inside a wrapper whose trailing sentinel is reached only for valid input.

    The wrapper is parsed as a map to detect input that closes the array and opens another.
    """
    wrapped_sql = f"""concat('{{"{_SENTINEL_KEY}":{{"items":[', {json_sql}, '],"{_SENTINEL_KEY}":[]}}}}')"""
    wrapper_schema = (
        f"{_SENTINEL_KEY} map<string, array<{schema.simpleString()}>>, misfit string"
    )
    return f"from_json({wrapped_sql}, '{wrapper_schema}', {_STRICT_JSON_OPTIONS})"


def _parse_by_level(json_sql: str, schema: DataType) -> str:
    """Slow path: parse collections as strings first, so a type mismatch nulls only one element."""
    if isinstance(schema, ArrayType) and not _accepts_any_json(schema.elementType):
        element_sql = _parse_by_level("item", schema.elementType)
        return (
            f"transform(from_json({json_sql}, 'array<string>'), item -> {element_sql})"
        )
    if isinstance(schema, MapType) and not _accepts_any_json(schema.valueType):
        value_sql = _parse_by_level("item", schema.valueType)
        return f"transform_values(from_json({json_sql}, 'map<string,string>'), (_, item) -> {value_sql})"
    if isinstance(schema, StructType) and _contains_collection(schema):
        deferred = {
            field.name for field in schema if _contains_collection(field.dataType)
        }
        shallow_fields = (
            f"{f.name}:string" if f.name in deferred else f.simpleString()
            for f in schema
        )
        field_exprs = {name: f"item.{name}" for name in schema.names}
        field_exprs |= {
            name: _parse_by_level(field_exprs[name], schema[name].dataType)
            for name in deferred
        }
        fields_sql = ", ".join(
            f"{expr} AS {name}" for name, expr in field_exprs.items()
        )
        parsed_sql = f"from_json({json_sql}, 'struct<{','.join(shallow_fields)}>')"
        return _if_object(json_sql, _let("item", parsed_sql, f"struct({fields_sql})"))
    if isinstance(schema, StructType):
        return _if_object(json_sql, f"from_json({json_sql}, '{schema.simpleString()}')")
    if isinstance(schema, ArrayType | MapType):
        return f"from_json({json_sql}, '{schema.simpleString()}')"
    return f"try_cast({json_sql} AS {schema.simpleString()})"


def _if_object(json_sql: str, parsed_sql: str) -> str:
    return rf"IF({json_sql} RLIKE r'\A\s*\{{', {parsed_sql}, NULL)"


def _accepts_any_json(schema: DataType) -> bool:
    return schema.typeName() in ("string", "variant")


def _contains_collection(schema: DataType) -> bool:
    if isinstance(schema, StructType):
        return any(_contains_collection(field.dataType) for field in schema)
    return isinstance(schema, ArrayType | MapType)


def _let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` in `body`, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
