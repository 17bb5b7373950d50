"""Profile raw JSON documents, inferring their structure from the data rather than a declared schema."""

from __future__ import annotations

import json
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.bronze.backlog import union_bronze_tables
from matchlake.bronze.tables import BRONZE_TABLES
from matchlake.functions.text import coalesce_unknown
from matchlake.silver.readers import open_silver
from matchlake.silver.timelines import EVENTS
from matchlake.sources.lake import Layer
from matchlake.sources.shipping import ship_package

# Objects keyed by id; all their values are profiled under a single wildcard path.
ID_KEYED_FIELDS = ("participantFrames",)

# Numbers are decoded as bytes to preserve their original formatting.
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bytes: "number",
    bool: "boolean",
    type(None): "null",
}
_PARTIAL_PROFILE_SCHEMA = pa.schema(
    [
        ("table_name", pa.string()),
        ("path", pa.string()),
        ("json_type", pa.string()),
        ("occurrences", pa.int64()),
        ("documents", pa.int64()),
        ("example", pa.string()),
    ]
)


def profile_fields(documents: DataFrame) -> DataFrame:
    """Return the value count, document count and an example per `table_name`, JSON path and type.

    Variants reformat numbers and need one pass per nesting level, so each Arrow batch of `raw_json`
    is aggregated in Python instead. Only the partial aggregates, a few hundred rows, are shuffled.
    """
    ship_package(documents.sparkSession)
    partial_profiles = documents.select("table_name", "raw_json").mapInArrow(
        _profile_batches,
        "table_name string, path string, json_type string,"
        " occurrences bigint, documents bigint, example string",
    )
    return partial_profiles.groupBy("table_name", "path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("documents").alias("documents"),
        F.min("example").alias("example"),
    )


def count_event_fields(events: DataFrame) -> DataFrame:
    """Count the events containing each top-level field, even if null, per event type."""
    field_names = F.array_distinct(F.json_object_keys("event_json")).alias("fields")
    schema_counts = events.groupBy(
        coalesce_unknown(F.col("type")).alias("event_type"), field_names
    ).count()
    totals = schema_counts.groupBy("event_type").agg(
        F.sum("count").alias("type_events")
    )
    return (
        schema_counts.withColumn("field", F.explode_outer("fields"))
        .groupBy("event_type", "field")
        .agg(F.sum("count").alias("present"))
        .dropna(subset="field")
        .join(totals, "event_type")
        .withColumn("share", F.col("present") / F.col("type_events"))
    )


def json_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report every JSON path in the six bronze tables, with its types, frequency and an example."""
    return profile_fields(union_bronze_tables(Layer.open(spark, folder), BRONZE_TABLES))


def event_field_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields of each timeline event type and their frequencies."""
    return count_event_fields(
        open_silver(spark, folder).read(EVENTS.only("type", "event_json"))
    )


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        value_counts, document_counts, examples = Counter(), Counter(), {}
        payload_counts = Counter(
            zip(batch["table_name"].to_pylist(), batch["raw_json"].to_pylist())
        )
        for (table_name, raw_json), payload_count in payload_counts.items():
            try:
                document = _decode_json(raw_json)
            except ValueError:
                continue
            seen = set()
            for path, value_type, count, example in _group_values_by_path(document):
                key = (table_name, path, _TYPE_NAMES[value_type])
                value_counts[key] += count * payload_count
                seen.add(key)
                if key not in examples:
                    examples[key] = _example_text(example)
            document_counts.update(dict.fromkeys(seen, payload_count))
        rows = [
            (*map(_sanitize_utf8, k), value_counts[k], document_counts[k], examples[k])
            for k in examples
        ]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_PARTIAL_PROFILE_SCHEMA.names, row)) for row in rows],
            _PARTIAL_PROFILE_SCHEMA,
        )


def _decode_json(text: str) -> object:
    """Decode JSON, falling back to the pure-Python scanner beyond the C scanner's fixed depth limit."""
    decoder = json.JSONDecoder(
        parse_float=str.encode,
        parse_int=str.encode,
        parse_constant=_reject_json_constant,
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        decoder.scan_once, original_limit = (
            json.scanner.py_make_scanner(decoder),
            sys.getrecursionlimit(),
        )
    sys.setrecursionlimit(original_limit + 2 * len(text))
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)


def _group_values_by_path(document: object) -> Iterator[tuple[str, type, int, object]]:
    """Yield (path, type, count, example) for a document's values, grouped by path and type."""
    stack = [("$", [document])]
    while stack:
        path, values = stack.pop()
        value_types = set(map(type, values))
        for value_type in value_types:
            typed_values = (
                values
                if len(value_types) == 1
                else [v for v in values if type(v) is value_type]
            )
            yield path, value_type, len(typed_values), typed_values[0]
            if value_type is list:
                stack.append((f"{path}[]", list(chain.from_iterable(typed_values))))
            elif value_type is dict and path.rpartition(".")[2] in ID_KEYED_FIELDS:
                stack.append(
                    (
                        f"{path}.*",
                        list(chain.from_iterable(map(dict.values, typed_values))),
                    )
                )
            elif value_type is dict:
                stack += [
                    (f"{path}.{key}", children)
                    for key, children in _group_values_by_key(typed_values).items()
                ]


def _group_values_by_key(objects: list[dict]) -> dict[str, list]:
    """Group values by key, transposing objects with the same keys in bulk rather than per field."""
    rows_by_schema = defaultdict(list)
    values_by_key = defaultdict(list)
    for item in objects:
        rows_by_schema[tuple(item)].append(item.values())
    for keys, rows in rows_by_schema.items():
        for key, column in zip(keys, zip(*rows)):
            values_by_key[key] += column
    return values_by_key


def _example_text(value: object) -> str | None:
    if isinstance(value, str):
        return _sanitize_utf8(value)
    if isinstance(value, bytes):
        return value.decode()
    return json.dumps(value) if isinstance(value, bool) else None


def _sanitize_utf8(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text.encode(errors="replace").decode()


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
