"""Helpers for keeping column types consistent across empty inputs and schema evolution."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
)


def struct_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier; names derived from data may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def dataframe_from_literals(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame of literal rows in the JVM to avoid starting a Python worker."""
    json_literal = F.lit(json.dumps(rows))
    parsed_rows = F.from_json(json_literal, F.schema_of_json(json_literal))
    return spark.range(1, numPartitions=1).select(F.inline(parsed_rows))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def replace_null_types(schema: StructType) -> StructType:
    """Change NullType columns to StringType for compatibility with other systems."""
    types = {field.name: field.dataType for field in schema}
    return struct_of(
        **{name: StringType() if t == NullType() else t for name, t in types.items()}
    )


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas, using the narrowest common type for each column."""
    types: dict[str, DataType] = {}
    for schema in schemas:
        for field in schema.toNullable():
            types[field.name] = _widen_type(
                types.get(field.name, NullType()), field.dataType
            )
    return struct_of(**types)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns of `df` to their types in `schema`."""
    target_types = {field.name: field.dataType for field in schema.toNullable()}
    casts = {
        field.name: _cast_field(field, target_types[field.name])
        for field in df.schema.toNullable()
        if field.dataType != target_types.get(field.name, field.dataType)
    }
    return df.withColumns(casts) if casts else df


def union_with_type_widening(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames, widening columns whose types differ."""
    if len(dfs) == 1:
        return dfs[0]
    schema = merge_schemas(df.schema for df in dfs)
    return union_all(cast_to_schema(df, schema) for df in dfs)


def _widen_type(left: DataType, right: DataType) -> DataType:
    non_null_types = {left, right} - {NullType()}
    if len(non_null_types) <= 1:
        return next(iter(non_null_types), NullType())
    return (
        DoubleType() if non_null_types == {LongType(), DoubleType()} else StringType()
    )


def _cast_field(field: StructField, target_type: DataType) -> Column:
    """Cast a field. String is the widest type, so a string column being recast must be all null."""
    column = (
        F.lit(None) if field.dataType == StringType() else F.col(quoted(field.name))
    )
    return (
        F.to_json(column)
        if isinstance(field.dataType, ArrayType)
        else column.cast(target_type)
    )
