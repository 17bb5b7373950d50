"""Detect and quarantine raw match documents with missing required fields.

Parsing is permissive and loads missing fields as null, so this check reports them separately.
Only absent and null values count as missing; empty arrays and values of the wrong type do not.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from matchlake.bronze.tables import MATCH_DETAILS_RAW, MATCH_TIMELINES_RAW, BronzeTable
from matchlake.errors import CheckFailed
from matchlake.functions.json import parse_document
from matchlake.operators.flatten import build_document_schema, path_values_expr
from matchlake.operators.schemas import dataframe_from_literals, union_all
from matchlake.silver.fields import text
from matchlake.silver.matches import BANS, OBJECTIVES, TEAMS
from matchlake.silver.timelines import EVENTS, FRAMES, PARTICIPANT_FRAMES, STATE_FIELDS
from matchlake.sources.lake import Lake, Layer
from matchlake.sources.location import materialize
from matchlake.sources.table import Table

Rules = Mapping[str, tuple[str, Sequence[str]]]

# For each table, maps an object kind to its JSON path and required fields.
REQUIRED_FIELD_RULES: Mapping[BronzeTable, Rules] = {
    MATCH_DETAILS_RAW: {
        "detail": ("", ("metadata.matchId", "info.teams", "info.participants")),
        "team": (TEAMS.row_path, ("teamId", "win", "bans", "objectives")),
        "ban": (BANS.row_path, ("championId", "pickTurn")),
        "objective": (OBJECTIVES.row_path, ("first", "kills")),
    },
    MATCH_TIMELINES_RAW: {
        "timeline": ("", ("metadata.matchId", "info.frames")),
        "frame": (FRAMES.row_path, ("timestamp",)),
        "event": (EVENTS.row_path, ("timestamp", "type")),
        "participant_frame": (PARTICIPANT_FRAMES.row_path, STATE_FIELDS),
    },
}


def check_required_fields(
    bronze: Layer, quarantine: Table, fail: bool = False
) -> DataFrame:
    """Count checked objects and missing values per object kind and field in one bronze scan.

    Overwrites `quarantine` with the rows that have invalid JSON or a missing field, each with a
    `reason`. If `fail` is true and any rows were quarantined, raises `CheckFailed`.
    """
    validated_df, _ = materialize(
        union_all(
            _validate_rows(bronze.read(table), table) for table in REQUIRED_FIELD_RULES
        )
    )
    invalid_count = quarantine.replace(
        validated_df.filter("reason IS NOT NULL").drop("findings")
    )
    if fail and invalid_count:
        raise CheckFailed(
            f"{invalid_count} faulty documents were set aside in {quarantine.location}"
        )
    zero_counts = [
        {"object_kind": kind, "field": field, "checked": 0, "missing": 0}
        for rules in REQUIRED_FIELD_RULES.values()
        for kind, (_, fields) in rules.items()
        for field in fields
    ]
    return (
        union_all(
            [
                validated_df.select(F.inline("findings")),
                dataframe_from_literals(bronze.spark, zero_counts),
            ]
        )
        .groupBy("object_kind", "field")
        .agg(F.sum("checked").alias("checked"), F.sum("missing").alias("missing"))
    )


def required_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing required fields at every level of the raw match and timeline documents."""
    lake = Lake.scratch(spark, folder)
    return check_required_fields(lake.bronze, Table(lake.root / "quarantine"))


def _validate_rows(raw_df: DataFrame, table: BronzeTable) -> DataFrame:
    """Return `findings` for every row, plus `reason` and `raw_json` for invalid rows."""
    rules = REQUIRED_FIELD_RULES[table]
    parsed = F.posexplode_outer(parse_document("raw_json", _schema(rules)))
    object_exprs = (
        f"{path_values_expr('document', path)} AS {kind}"
        for kind, (path, _) in rules.items()
    )
    findings_expr = ", ".join(
        f"struct('{kind}' AS object_kind, '{field}' AS field, size({kind}) AS checked,"
        f" {_missing_count_expr(rules, kind, field)} AS missing)"
        for kind, (_, fields) in rules.items()
        for field in fields
    )
    missing_fields_expr = "transform(filter(findings, f -> f.missing > 0), f -> f.object_kind || '.' || f.field)"
    reason_expr = f"""IF(findings IS NULL,
        'invalid JSON',
        'missing ' || nullif(array_join({missing_fields_expr}, ', '), ''))"""
    source_columns = [table.key, "ingested_at", "raw_json"]
    return (
        raw_df.select(*source_columns, parsed.alias("if_valid", "document"))
        .selectExpr(*source_columns, "if_valid", *object_exprs)
        .selectExpr(
            *source_columns,
            f"IF(if_valid IS NULL, NULL, array({findings_expr})) AS findings",
        )
        .selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr(
            f"'{table.name}' AS table_name",
            table.key,
            "ingested_at",
            "reason",
            "IF(reason IS NULL, NULL, raw_json) AS raw_json",
            "findings",
        )
    )


def _schema(rules: Rules) -> DataType:
    """Build the parse schema. Fields are strings, which accept any value, except object collections."""
    paths = [
        _join_path(path, field) for path, fields in rules.values() for field in fields
    ]
    return build_document_schema(
        text(path) for path in paths if not _is_object_collection(rules, path)
    )


def _missing_count_expr(rules: Rules, kind: str, field: str) -> str:
    """Build a SQL expression that counts the objects of `kind` that are missing `field`.

    A collection also parses as null on a type mismatch, so null collections are reparsed as
    strings to confirm that they are missing.
    """
    path = rules[kind][0]
    count_template = f"size(filter({{0}}, item -> item.{field} IS NULL))"
    if not _is_object_collection(rules, _join_path(path, field)):
        return count_template.format(kind)
    reparse_expr = f"from_json(raw_json, '{build_document_schema([text(_join_path(path, field))]).simpleString()}')"
    return f"IF({count_template.format(kind)} = 0, 0, {count_template.format(path_values_expr(reparse_expr, path))})"


def _is_object_collection(rules: Rules, path: str) -> bool:
    return any(
        object_path in (f"{path}[]", f"{path}.*") for object_path, _ in rules.values()
    )


def _join_path(path: str, field: str) -> str:
    return f"{path}.{field}" if path else field
