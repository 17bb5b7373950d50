"""Parse, flatten and deduplicate raw documents into silver tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.bronze.tables import PER_MATCH_TABLES, BronzeTable
from matchlake.errors import MissingInput
from matchlake.functions.json import parse_document
from matchlake.operators.flatten import (
    Field,
    build_document_schema,
    extract_json_fields,
    flatten,
)
from matchlake.operators.merge import first_per_key
from matchlake.operators.schemas import struct_of
from matchlake.silver.fields import strictly
from matchlake.sources.lake import Layer

DEDUP_ORDER = ("ingested_at", "tie_breaker", "place")


@dataclass(frozen=True)
class SilverTable:
    """A table with one row per value at `row_path` in the `source` documents, deduplicated by key.

    Keys are read from the documents, not from the bronze key column. Deduplication keeps the
    first occurrence in the earliest ingested document, so incremental loads applied oldest first
    produce the same table as a single full load.
    """

    name: str
    source: BronzeTable
    row_path: str
    keys: tuple[str, ...]
    fields: tuple[Field, ...]
    json_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return struct_of(**{field.name: field.data_type for field in self.fields})

    def only(self, *columns: str | Field) -> SilverTable:
        """Project the table to its keys and `columns`, so that no other fields are parsed.

        Pass a `Field` to add a column that the table does not declare.
        """
        fields_by_name = {field.name: field for field in self.fields}
        selected = [
            fields_by_name[c] if isinstance(c, str) else c
            for c in (*self.keys, *columns)
        ]
        return replace(self, fields=tuple(dict.fromkeys(selected)))

    def strict(self) -> SilverTable:
        """Return a copy that fails on invalid numbers instead of silently casting them to null."""
        return replace(self, fields=tuple(map(strictly, self.fields)))

    def occurrences(self, documents: DataFrame) -> DataFrame:
        """Flatten parsed documents into rows with non-null keys, including duplicates."""
        df = flatten(documents, "document", self.row_path, self.fields)
        return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in self.keys))

    def thinned(self, documents: DataFrame) -> DataFrame:
        """Prune parsed data that this table does not output. A no-op by default."""
        return documents

    def from_documents(self, documents: DataFrame) -> DataFrame:
        return first_per_key(
            self.occurrences(documents), self.keys, DEDUP_ORDER, self.columns
        )

    def from_layer(self, silver: Layer) -> DataFrame:
        """Read the stored table, extracting any missing columns from `json_column`."""
        silver.require([self])
        df = silver.read(self)
        if missing_fields := [
            field for field in self.fields if field.name not in df.columns
        ]:
            if self.json_column is None:
                raise MissingInput(
                    f"{self.name} is stored without {missing_fields[0].name}"
                )
            df = extract_json_fields(
                df, self.json_column, self.row_path, missing_fields
            )
        return df.selectExpr(*self.columns)

    def from_bronze(self, raw_df: DataFrame) -> DataFrame:
        return self.from_documents(parse_documents(raw_df, [self]))

    def row_by_row(self, raw_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Parse and flatten raw rows without deduplicating. Invalid JSON is read as all nulls."""
        document_col = F.explode_outer(
            parse_document("raw_json", build_document_schema(self.fields))
        )
        documents = raw_df.select(*carry, document_col.alias("document"))
        return flatten(documents, "document", self.row_path, self.fields).drop("place")


def parse_documents(
    raw_df: DataFrame, tables: Sequence[SilverTable], carry: Sequence[str] = ()
) -> DataFrame:
    """Parse each valid `raw_json` once, extracting the fields for `tables` that share a source.

    Returns `document`, `document_key`, `ingested_at` and a `tie_breaker` that orders documents
    within a batch: the raw JSON for the small player documents, or its hash for matches.
    """
    source = tables[0].source
    schema = build_document_schema(field for table in tables for field in table.fields)
    tie_breaker = (
        F.xxhash64("raw_json") if source in PER_MATCH_TABLES else F.col("raw_json")
    )
    document_col = F.explode(parse_document("raw_json", schema))
    return (
        raw_df.withColumn("tie_breaker", tie_breaker)
        .select("ingested_at", "tie_breaker", *carry, document_col.alias("document"))
        .withColumn("document_key", F.col(f"document.{source.document_key}"))
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate identical documents, keeping the earliest ingested.

    Tables derived from the result all reuse the same shuffle, which Spark computes once.
    """
    return first_per_key(documents, ["tie_breaker", "document_key"], ["ingested_at"])
