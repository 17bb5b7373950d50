"""Headerless CSV in the database bulk load dialect (`COPY ... WITH (FORMAT csv)`).

Null and '' are both written as an empty field, booleans as t and f, and strings are quoted only
if they contain a comma, a double quote or a line feed. Spark's CSV writer has different trimming
and quoting rules, so records are built as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from matchlake.sources.location import Location

RECORDS_PER_FILE = 200_000

_READ_OPTIONS = {"multiLine": True, "lineSep": "\n", "escape": '"', "mode": "FAILFAST"}

# A record ends at the first unquoted line feed.
_RECORD_PATTERN = '((?:[^"\n]++|"[^"]*+")*+)\n'


def write_csv(df: DataFrame, directory: Location) -> int:
    """Write `df` to a new directory and return the row count."""
    record_expr = f"concat_ws(',', {', '.join(map(_csv_field_expr, df.schema))})"
    observation = Observation()
    records = df.selectExpr(record_expr).observe(
        observation, F.count("*").alias("rows")
    )
    records.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        directory.uri, lineSep="\n"
    )
    return observation.get["rows"]


def read_csv(directory: Location, schema: StructType) -> DataFrame:
    """Read a CSV export, treating empty fields as null as a database would."""
    string_schema = ", ".join(f"{name} string" for name in schema.names)
    raw_df = (
        directory.spark.read.options(**_READ_OPTIONS)
        .schema(string_schema)
        .csv(directory.uri)
    )
    return raw_df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()})" for f in schema)
    )


def read_records(directory: Location) -> DataFrame:
    """Read each record verbatim as `line`. A task holds one file of bounded size at a time."""
    files = directory.spark.read.text(directory.uri, wholetext=True)
    return files.select(
        F.explode(F.regexp_extract_all("value", F.lit(_RECORD_PATTERN))).alias("line")
    )


def _csv_field_expr(field: StructField) -> str:
    name = field.name
    if isinstance(field.dataType, BooleanType):
        expr = f"left(string({name}), 1)"
    elif isinstance(field.dataType, StringType):
        expr = rf"""IF({name} RLIKE '[,"\n]', '"' || replace({name}, '"', '""') || '"', {name})"""
    else:
        expr = f"string({name})"
    return f"coalesce({expr}, '')"
