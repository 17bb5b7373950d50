"""Detect schema drift between API documents and the declared fields.

A type change fails the check, an almost entirely null field warns, and an undeclared field is dropped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from matchlake.bronze.tables import MATCH_DETAILS_RAW
from matchlake.errors import CheckFailed
from matchlake.gold.labels import match_patches
from matchlake.operators.schemas import struct_of, union_all
from matchlake.silver.catalog import SILVER_TABLES
from matchlake.silver.fields import text, typed_field
from matchlake.silver.matches import MATCHES
from matchlake.silver.participants import (
    NESTED_FIELDS,
    PARTICIPANT,
    PARTICIPANTS,
    SCALAR_TYPES,
)
from matchlake.silver.readers import open_silver
from matchlake.silver.table import parse_documents, deduplicate_documents
from matchlake.sources.lake import Layer

NULL_RATE_THRESHOLD = 0.95

# A signature has one type code per declared field, the first letter of its value's variant type:
# B for boolean, S for string, V for null or missing, and so on. All numeric types map to N.
_EXPECTED_TYPE_CODES = {
    field: {"string": "S", "boolean": "B"}.get(data_type.typeName(), "N")
    for field, data_type in SCALAR_TYPES.items()
}
_UNDECLARED_FIELDS_TYPE = ArrayType(struct_of(field=StringType(), found=StringType()))
_SIGNATURES = PARTICIPANTS.only(
    text(f"{PARTICIPANT}.letters"),
    typed_field(f"{PARTICIPANT}.others", _UNDECLARED_FIELDS_TYPE),
)


def participant_signatures(match_details: DataFrame) -> DataFrame:
    """Return the `patch` and type signature of each deduplicated participant.

    `letters` holds the type codes of the declared fields and `others` lists the undeclared fields.
    Signatures are computed during parsing to avoid shuffling the participant JSON.
    """
    versions = MATCHES.only("game_version")
    documents = parse_documents(
        match_details, [versions, PARTICIPANTS.only(text(PARTICIPANT, "whole"))]
    )
    known_fields_sql = ", ".join(map(repr, [*_EXPECTED_TYPE_CODES, *NESTED_FIELDS]))
    default_codes_sql = ", ".join(f"'{field}', 'V'" for field in _EXPECTED_TYPE_CODES)
    type_code_sql = "IF(type RLIKE '^(BIGINT|D)', 'N', left(type, 1))"
    field_types_sql = f"""transform(document.info.participants, whole -> struct(
        from_json(whole, 'participantId bigint').participantId AS id,
        transform_values(
            transform_values(from_json(whole, 'map<string,variant>'), (_, v) -> schema_of_variant(v)),
            (_, type) -> {type_code_sql}) AS types))"""
    signatures_sql = f"""transform({field_types_sql}, one -> struct(
        one.id AS participantId,
        left(array_join(map_values(
            map_zip_with(map({default_codes_sql}), one.types, (_, absent, found) -> coalesce(found, absent))
        ), ''), {len(_EXPECTED_TYPE_CODES)}) AS letters,
        transform(
            array_except(map_keys(one.types), array({known_fields_sql})),
            field -> struct(field, one.types[field] AS found)) AS others))"""
    document_with_signatures = F.col("document").withField(
        "info.participants", F.expr(signatures_sql)
    )
    documents = deduplicate_documents(
        documents.withColumn("document", document_with_signatures)
    )
    patches = match_patches(versions.from_documents(documents))
    return _SIGNATURES.from_documents(documents).join(patches, "match_id")


def detect_participant_drift(signatures: DataFrame) -> DataFrame:
    """Classify every declared or observed field, exploding each distinct signature once per patch."""
    expected_codes_sql = ", ".join(
        f"'{field}', '{code}'" for field, code in _EXPECTED_TYPE_CODES.items()
    )
    fields_sql = f"""concat(
        transform(map_entries(map({expected_codes_sql})), (one, at) -> struct(
            one.key AS field, one.value AS expected, substr(letters, at + 1, 1) AS found)),
        transform(others, one -> struct(one.field, string(NULL) AS expected, one.found)))"""
    # Declared fields appear in every signature, so the maximum count is the total for the patch.
    total_participants = F.max("players").over(Window.partitionBy("patch"))
    return (
        signatures.groupBy("patch", "letters", "others")
        .agg(F.count("*").alias("players"))
        .selectExpr("patch", "players", f"inline({fields_sql})")
        .withColumn("found", F.expr("nullif(found, 'V')"))
        .groupBy("patch", "field", "expected")
        .agg(
            F.sum("players").alias("players"),
            F.expr("sum(IF(found IS NULL, 0, players)) AS filled"),
            F.expr("sum(IF(found <> expected, players, 0)) AS wrong_type"),
        )
        .withColumn("participants", total_participants)
        .selectExpr(
            "patch",
            "field",
            "participants",
            "(participants - filled) / participants AS null_rate",
            "wrong_type",
            f"""CASE WHEN expected IS NULL THEN 'drop' WHEN wrong_type > 0 THEN 'fail'
                WHEN null_rate > {NULL_RATE_THRESHOLD} THEN 'warn' ELSE 'keep' END AS action""",
        )
    )


def require_no_type_changes(findings: Iterable[Row]) -> None:
    if failed_fields := {
        finding.field for finding in findings if finding.action == "fail"
    }:
        raise CheckFailed(f"changed type: {', '.join(sorted(failed_fields))}")


def compute_null_rates(df: DataFrame) -> DataFrame:
    """Return each column's null rate (null for empty input) and whether it exceeds the threshold."""
    non_null_counts_sql = ", ".join(f"'{name}', count({name})" for name in df.columns)
    return (
        df.selectExpr("count(*) AS row_count", f"map({non_null_counts_sql}) AS filled")
        .selectExpr("row_count", "explode(filled) AS (column_name, filled)")
        .selectExpr(
            "column_name",
            "row_count",
            "try_divide(row_count - filled, row_count) AS null_rate",
            f"(null_rate > {NULL_RATE_THRESHOLD}) IS TRUE AS has_vanished",
        )
    )


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the null rate, type mismatch count and action per patch and participant field."""
    bronze = Layer.open(spark, folder)
    bronze.require([MATCH_DETAILS_RAW])
    return detect_participant_drift(
        participant_signatures(bronze.read(MATCH_DETAILS_RAW))
    )


def silver_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Report column null rates for the ten silver tables not covered by the drift report."""
    tables = [table for table in SILVER_TABLES if table is not PARTICIPANTS]
    return union_all(
        compute_null_rates(df).selectExpr(f"'{table.name}' AS table_name", "*")
        for table, df in zip(tables, open_silver(spark, folder).read_all(*tables))
    )
