"""Infer the schema of the participants' dynamic `challenges` object and flatten it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.arrays import deduplicate_by_field
from matchlake.functions.text import SNAKE_CASE_SQL
from matchlake.operators.schemas import quoted
from matchlake.silver.participants import PARTICIPANTS
from matchlake.silver.readers import ParsedSilverReader
from matchlake.sources.lake import Layer

# One bit flag per value kind, so the kinds observed in a column can be combined with bitwise OR.
_WHOLE = 1
_FRACTION = 2
_BOOLEAN = 4
_WHOLE_LIST = 8
_OTHER = 16
_SQL_TYPE_BY_KINDS = {
    _WHOLE: "bigint",
    _FRACTION: "double",
    _WHOLE | _FRACTION: "double",
    _BOOLEAN: "boolean",
    _WHOLE_LIST: "array<bigint>",
}


def explode_challenges(participants: DataFrame) -> DataFrame:
    """Return one row per participant and `column_name`, with `key`, variant `value` and `kind`.

    If multiple keys normalize to the same column name, the last one is kept.
    """
    exploded_df = participants.select(
        *PARTICIPANTS.keys, F.inline(_challenge_entries())
    )
    return exploded_df.withColumn("kind", _infer_value_kind(F.col("value")))


def challenge_text_map() -> Column:
    """Map column names to challenge values as strings; null unless a number or integer array."""

    def to_map_entry(challenge: Column) -> Column:
        value = challenge["value"]
        number_text, array_text = (
            value.cast(sql_type).cast("string")
            for sql_type in ("double", "array<bigint>")
        )
        kind = _infer_value_kind(value)
        text = F.when(kind.isin(_WHOLE, _FRACTION), number_text).when(
            kind == _WHOLE_LIST, array_text
        )
        return F.struct(challenge["column_name"], text)

    return F.map_from_entries(
        F.coalesce(F.transform(_challenge_entries(), to_map_entry), F.array())
    )


def build_column_catalog(participants: DataFrame) -> DataFrame:
    """Return the inferred type, non-null count and source JSON keys of each challenge column."""
    type_map = F.create_map(
        *(F.lit(item) for pair in _SQL_TYPE_BY_KINDS.items() for item in pair)
    )
    return (
        explode_challenges(participants)
        .groupBy("column_name", "key")
        .agg(F.bit_or("kind").alias("kinds"), F.count("kind").alias("filled_rows"))
        .groupBy("column_name")
        .agg(
            F.coalesce(type_map[F.bit_or("kinds")], F.lit("string")).alias("data_type"),
            F.sum("filled_rows").alias("filled_rows"),
            F.collect_list("key").alias("keys"),
        )
    )


def flatten_challenges(participants: DataFrame) -> DataFrame:
    """Replace `challenges_json` with one typed `challenges_*` column per key found in any row.

    Schema inference requires an extra scan of `participants`, so persist it before calling.
    """
    columns = build_column_catalog(participants).orderBy("column_name").collect()
    if not columns:
        return participants.drop("challenges_json")
    types_by_key = {
        key: column.data_type for column in columns for key in column["keys"]
    }
    aliases = {key: f"slot{index}" for index, key in enumerate(types_by_key)}
    source_schema = ", ".join(
        f"{quoted(key)}: {data_type}" for key, data_type in types_by_key.items()
    )
    aliased_schema = ", ".join(
        f"{aliases[key]}: {data_type}" for key, data_type in types_by_key.items()
    )
    # Spark resolves names case-insensitively, so use positional aliases to avoid ambiguous keys.
    parsed = F.from_json("challenges_json", f"struct<{source_schema}>").cast(
        f"struct<{aliased_schema}>"
    )
    challenges_struct = F.struct(
        *(_column_value(column, aliases) for column in columns)
    )
    select_exprs = [
        "_spread.*" if name == "challenges_json" else name
        for name in participants.columns
    ]
    return (
        participants.withColumn("_parsed", parsed)
        .withColumn("_spread", challenges_struct)
        .selectExpr(*select_exprs)
    )


def challenge_column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Report the silver column name, type and fill rate for every challenge key in the data."""
    participants = _read_challenges(spark, folder)
    # Unlike count(*), this reads the same columns as the catalog, so Spark can reuse the shuffle.
    total_count_df = participants.selectExpr(
        "count(challenges_json) + count_if(challenges_json IS NULL)"
    )
    catalog = build_column_catalog(participants).drop("keys")
    return catalog.withColumn(
        "fill_rate", F.col("filled_rows") / total_count_df.scalar()
    )


def participant_challenges(spark: SparkSession, folder: str) -> DataFrame:
    """Return numeric and array challenges in long format, so new keys need no schema change."""
    is_int_array = F.col("kind") == _WHOLE_LIST
    return (
        explode_challenges(_read_challenges(spark, folder))
        .filter(F.col("kind").isin(_WHOLE, _FRACTION, _WHOLE_LIST))
        .select(
            *PARTICIPANTS.keys,
            "column_name",
            F.when(~is_int_array, F.col("value").cast("double")).alias("number_value"),
            F.when(is_int_array, F.col("value").cast("array<bigint>")).alias(
                "list_value"
            ),
        )
    )


def _read_challenges(spark: SparkSession, folder: str) -> DataFrame:
    return ParsedSilverReader(Layer.open(spark, folder)).read(
        PARTICIPANTS.only("challenges_json")
    )


def _challenge_entries() -> Column:
    entries = F.expr(f"""transform(
            map_entries(from_json(challenges_json, 'map<string,variant>')),
            m -> struct(
                'challenges_' || {SNAKE_CASE_SQL.format("m.key")} AS column_name,
                m.key AS key,
                m.value AS value))""")
    return deduplicate_by_field(F.reverse(entries), "column_name")


def _infer_value_kind(value: Column) -> Column:
    """Return the kind flag of a variant value, or null for a JSON null."""
    sql_type = F.schema_of_variant(value)
    is_int_array = sql_type.isin("ARRAY<BIGINT>", "ARRAY<VOID>") & ~F.to_json(
        value
    ).contains("null")
    return (
        F.when(sql_type == "BIGINT", _WHOLE)
        .when(sql_type.startswith("DECIMAL") | (sql_type == "DOUBLE"), _FRACTION)
        .when(sql_type == "BOOLEAN", _BOOLEAN)
        .when(is_int_array, _WHOLE_LIST)
        .when(sql_type != "VOID", _OTHER)
    )


def _column_value(column: Row, aliases: dict[str, str]) -> Column:
    """Build the expression for one challenge column.

    An all-null column is left as NullType so that a later load can determine its type.
    """
    values = {key: F.col(f"_parsed.{aliases[key]}") for key in column["keys"]}
    if not column.filled_rows:
        value = F.lit(None)
    elif len(values) == 1:
        (value,) = values.values()
    else:
        json_keys = F.json_object_keys("challenges_json")
        candidates = (
            F.struct(
                F.array_position(json_keys, key).alias("place"), value.alias("value")
            )
            for key, value in values.items()
        )
        value = F.greatest(*candidates)["value"]
    return value.alias(column.column_name)
