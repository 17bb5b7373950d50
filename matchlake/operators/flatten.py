"""Flatten nested JSON documents into rows using a list of field definitions.

Each field locates its value with a path such as `info.teams[].objectives.*.kills`. A name
selects an object member, `[]` selects every array element and `*` selects every member of an
object with dynamic keys. Only the listed paths are parsed; the rest is skipped.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

PathSegments = tuple[str, ...]

_ARRAY_WILDCARD = "[]"
_OBJECT_WILDCARD = "*"


class ExtractionKind(StrEnum):
    """What a field extracts at its path. Each enum value names the column that holds it."""

    VALUE = "_value"
    POSITION = "_position"
    MEMBER_NAME = "_name"


@dataclass(frozen=True)
class Field:
    """An output column of `data_type`. `convert` is a SQL template where `{0}` is the JSON text."""

    name: str
    path: str
    data_type: DataType
    convert: str | None = None
    part: ExtractionKind = ExtractionKind.VALUE

    @property
    def steps(self) -> PathSegments:
        return split_path(self.path)

    @property
    def parsed_type(self) -> DataType | None:
        if self.part is not ExtractionKind.VALUE:
            return None
        return StringType() if self.convert else self.data_type

    def select(self, source_expr: str) -> str:
        return f"{(self.convert or '{0}').format(source_expr)} AS {self.name}"


def split_path(path: str) -> PathSegments:
    return tuple(re.findall(r"\[]|[^.\[]+", path))


def build_document_schema(fields: Iterable[Field], below: str = "") -> DataType:
    """Build the minimal schema covering `fields`, rooted at the document or at the path `below`."""
    depth = len(split_path(below))
    return _build_schema([(field.steps[depth:], field.parsed_type) for field in fields])


def flatten(
    documents_df: DataFrame, column: str, row_path: str, fields: Sequence[Field]
) -> DataFrame:
    """Explode the parsed documents in `column` into one row per value at `row_path`.

    The result has the other columns of `documents_df`, the `fields`, and `place`: a struct of the
    row's index in each enclosing collection. Fields may belong to any enclosing object. Each
    level's fields are projected before the next level is exploded, to avoid copying the parent
    object into every row.
    """
    levels = _nesting_levels(split_path(row_path))
    fields_by_level = _group_by_level(fields, levels)
    passthrough_cols = [name for name in documents_df.columns if name != column]
    index_cols: list[str] = []
    df, value_col = documents_df, column
    for level, next_level in zip(levels, levels[1:]):
        field_exprs = _level_select_exprs(
            fields_by_level[level], level, value_col, index_cols
        )
        collection_expr = _nested_field_expr(value_col, next_level[len(level) : -1])
        df = df.selectExpr(
            *passthrough_cols,
            *index_cols,
            *field_exprs,
            f"{collection_expr} AS _collection",
        )
        passthrough_cols += [field.name for field in fields_by_level[level]]
        index_col = f"_place{len(index_cols)}"
        value_col = ExtractionKind.VALUE
        aliases = (
            [index_col, ExtractionKind.MEMBER_NAME, value_col]
            if next_level[-1] == _OBJECT_WILDCARD
            else [index_col, value_col]
        )
        explode_expr = f"posexplode(_collection) AS ({', '.join(aliases)})"
        df = df.selectExpr(*passthrough_cols, *index_cols, explode_expr)
        index_cols.append(index_col)
    field_exprs = _level_select_exprs(
        fields_by_level[levels[-1]], levels[-1], value_col, index_cols
    )
    return df.selectExpr(
        *passthrough_cols,
        *field_exprs,
        f"struct({', '.join(index_cols) or 0}) AS place",
    )


def element_column_exprs(fields: Sequence[Field], path: str, column: str) -> list[str]:
    """Build SQL for the `fields` at or under `path`, given its parsed value in `column`."""
    return _level_select_exprs(fields, split_path(path), column, [])


def extract_json_fields(
    df: DataFrame, column: str, path: str, fields: Sequence[Field]
) -> DataFrame:
    """Add the `fields` nested under `path`, given its value as a JSON string in `column`."""
    parsed_expr = _from_json_expr(column, fields, split_path(path))
    return df.selectExpr("*", *element_column_exprs(fields, path, parsed_expr))


def path_values_expr(document_expr: str, path: str) -> str:
    """Build SQL for an array of all values at `path` in a parsed document, without exploding."""
    values_expr = f"array({document_expr})"
    levels = _nesting_levels(split_path(path))
    for level, next_level in zip(levels, levels[1:]):
        collection_expr = _nested_field_expr("item", next_level[len(level) : -1])
        elements_expr = (
            f"map_values({collection_expr})"
            if next_level[-1] == _OBJECT_WILDCARD
            else collection_expr
        )
        values_expr = (
            f"flatten(array_compact(transform({values_expr}, item -> {elements_expr})))"
        )
    return values_expr


def _nesting_levels(segments: PathSegments) -> list[PathSegments]:
    """Return the root path, followed by each path prefix that ends in a wildcard."""
    ends = [
        end
        for end, segment in enumerate(segments, 1)
        if segment in (_ARRAY_WILDCARD, _OBJECT_WILDCARD)
    ]
    return [segments[:end] for end in [0, *ends]]


def _group_by_level(
    fields: Sequence[Field], levels: list[PathSegments]
) -> Mapping[PathSegments, list[Field]]:
    fields_by_level = defaultdict(list)
    for field in fields:
        enclosing_levels = [
            level for level in levels if field.steps[: len(level)] == level
        ]
        fields_by_level[enclosing_levels[-1]].append(field)
    return fields_by_level


def _level_select_exprs(
    fields: Sequence[Field], level: PathSegments, value_expr: str, index_cols: list[str]
) -> list[str]:
    """Build SQL for one level's fields. An element kept as a raw JSON string is parsed again."""
    parent_expr = value_expr
    if any(
        field.steps == level and field.parsed_type == StringType() for field in fields
    ):
        parent_expr = _from_json_expr(
            value_expr, [field for field in fields if field.steps != level], level
        )

    def build_source_expr(field: Field) -> str:
        if field.part is ExtractionKind.POSITION:
            return f"CAST({index_cols[-1]} AS BIGINT)"
        if field.part is ExtractionKind.MEMBER_NAME:
            return field.part
        return (
            value_expr
            if field.steps == level
            else _nested_field_expr(parent_expr, field.steps[len(level) :])
        )

    return [field.select(build_source_expr(field)) for field in fields]


def _from_json_expr(
    json_expr: str, fields: Sequence[Field], level: PathSegments
) -> str:
    """Build a `from_json` call. Setting an option makes Spark reuse one parse for all fields."""
    schema = _build_schema(
        [(field.steps[len(level) :], field.parsed_type) for field in fields]
    )
    return (
        f"from_json({json_expr}, '{schema.simpleString()}', map('mode', 'PERMISSIVE'))"
    )


def _nested_field_expr(parent_expr: str, segments: PathSegments) -> str:
    return ".".join([parent_expr, *segments])


def _build_schema(leaves: Sequence[tuple[PathSegments, DataType | None]]) -> DataType:
    children = defaultdict(list)
    for segments, data_type in leaves:
        if segments:
            children[segments[0]].append((segments[1:], data_type))
        elif data_type is not None:
            return data_type
    if _ARRAY_WILDCARD in children:
        return ArrayType(_build_schema(children[_ARRAY_WILDCARD]))
    if _OBJECT_WILDCARD in children:
        return MapType(StringType(), _build_schema(children[_OBJECT_WILDCARD]))
    return StructType(
        [
            StructField(name, _build_schema(child_leaves))
            for name, child_leaves in children.items()
        ]
    )
