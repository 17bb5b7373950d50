"""Ingest JSON files, such as dumps and sample data, into the bronze layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from matchlake.bronze.tables import SELF_KEYED_TABLES, BronzeTable
from matchlake.functions.http import OK
from matchlake.functions.json import parse_document
from matchlake.operators.running import running_total
from matchlake.session import run_concurrently
from matchlake.sources.lake import Layer
from matchlake.sources.location import Location, materialize
from matchlake.sources.run_log import RunLog

DEFAULT_REGION = "americas"

# Small enough to fit in a task's memory even at a 20:1 compression ratio.
WHOLE_FILE_BYTES = 8 << 20


def read_json_arrays(
    source: Location, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Return one `raw_json` row per element of each file's top-level array, keeping all fields.

    Files up to `whole_file_bytes` are read by a single task; larger files are split across tasks.
    Empty files produce no rows. Any other file that is not a JSON array fails the job.
    """
    is_small = F.col("_metadata.file_size") <= whole_file_bytes
    small_files = (
        source.spark.read.text(source.uri, wholetext=True)
        .filter(is_small)
        .filter("value <> ''")
    )
    arrays = small_files.selectExpr("_metadata.file_path", "value", "0 AS fillers")
    fragments = source.spark.read.text(source.uri, lineSep="}").filter(~is_small)
    if not fragments.isEmpty():
        arrays = arrays.union(_split_json_arrays(fragments))
    elements = F.flatten(parse_document("value", ArrayType(StringType())))
    parse_error = F.raise_error(
        F.concat(F.lit("not a JSON array: "), F.col("file_path"))
    )
    exploded = F.posexplode(F.coalesce(elements, parse_error)).alias(
        "place", "raw_json"
    )
    return (
        arrays.select("fillers", exploded).filter("place >= fillers").select("raw_json")
    )


def land_documents(
    bronze: Layer,
    table: BronzeTable,
    documents: DataFrame,
    region: str = DEFAULT_REGION,
) -> int:
    """Append `raw_json` documents using the key extracted from each, dropping those with no key."""
    keyed = table.with_stated_key(documents, table.key).dropna(subset=table.key)
    records = keyed.withColumns({"status_code": F.lit(OK), "region": F.lit(region)})
    return bronze.table(table).append(table.envelope(records))


def land_json_files(
    bronze: Layer, folder: Location, log: RunLog, region: str = DEFAULT_REGION
) -> dict[str, int]:
    """Ingest `<folder>/<table>.json` (a file or a directory) for each table that has one."""

    def land_table(table: BronzeTable, source: Location) -> int:
        with log.stage(table.name, endpoint=table.endpoint):
            rows_written = land_documents(
                bronze, table, read_json_arrays(source), region
            )
            log.info(
                table.name, "batch_written", endpoint=table.endpoint, batch=rows_written
            )
        return rows_written

    sources = {table: folder / f"{table.name}.json" for table in SELF_KEYED_TABLES}
    jobs = {
        t.name: partial(land_table, t, source)
        for t, source in sources.items()
        if source.exists()
    }
    return run_concurrently(bronze.spark, jobs)


def _split_json_arrays(fragments: DataFrame) -> DataFrame:
    """Reassemble file fragments delimited by closing braces into one segment per top-level object.

    Running counts of quotes, then of brackets, identify the braces that close top-level objects.
    Each segment becomes a standalone array, padded with a null if it starts with a comma.
    """

    def add_running_total(df: DataFrame, weight_sql: str, output_col: str) -> DataFrame:
        weighted, _ = materialize(df.withColumn("weight", F.expr(weight_sql)))
        totals = running_total(
            weighted, ["file_path"], "position", "weight", F.col("block")
        )
        return totals.withColumnRenamed("total", output_col)

    df = fragments.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value",
    )
    without_escapes = r"regexp_replace(value || '}', r'\\.', '')"
    df = add_running_total(df, f"""regexp_count({without_escapes}, '"')""", "quotes")
    with_opening_quote = (
        f"""repeat('"', int((quotes - weight) % 2)) || {without_escapes}"""
    )
    without_strings = f"""regexp_replace({with_opening_quote}, '"[^"]*"?', '')"""
    df = add_running_total(
        df,
        rf"regexp_count({without_strings}, r'[\[{{]') - regexp_count({without_strings}, r'[\]}}]')",
        "depth",
    )
    segments, _ = materialize(
        add_running_total(df, "int(depth = 1 AND quotes % 2 = 0)", "cuts")
        .groupBy("file_path", F.expr("cuts - weight AS piece"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(block, position, value))).value AS parts"
            )
        )
    )
    last_segments = segments.groupBy("file_path").agg(
        F.max("piece").alias("piece"), F.lit("").alias("end")
    )
    return segments.join(last_segments, ["file_path", "piece"], "left").selectExpr(
        "file_path",
        "IF(piece > 0, '[null', '') || array_join(parts, '}') || coalesce(end, '}]') AS value",
        "int(piece > 0) AS fillers",
    )
