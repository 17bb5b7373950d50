"""Readers that load silver tables from storage or derive them directly from bronze.

Both readers return the same rows, so gold jobs and reports can run on a loaded lake or on raw
data that has never been loaded.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.bronze.tables import BronzeTable
from matchlake.silver.catalog import SILVER_TABLES, group_by_source
from matchlake.silver.table import SilverTable, parse_documents, deduplicate_documents
from matchlake.sources.lake import Layer


@dataclass(frozen=True)
class StoredSilverReader:
    """Reads materialized tables from a silver layer."""

    layer: Layer

    def has(self, table: SilverTable) -> bool:
        return self.layer.has(table)

    def is_empty(self, table: SilverTable) -> bool:
        return not (self.has(table) and self.read(table.only()).take(1))

    def read(self, table: SilverTable) -> DataFrame:
        return table.from_layer(self.layer)

    def read_all(self, *tables: SilverTable) -> list[DataFrame]:
        return [self.read(table) for table in tables]


@dataclass(frozen=True)
class ParsedSilverReader:
    """Derives silver tables on the fly from a bronze layer, with an optional ingestion cutoff."""

    bronze: Layer
    ingested_before: datetime | None = None

    def has(self, table: SilverTable) -> bool:
        return self.bronze.has(table.source)

    def is_empty(self, table: SilverTable) -> bool:
        """Check whether the table is empty, stopping at the first document that yields a row."""
        if not self.has(table):
            return True
        keys_table = table.only()
        return not keys_table.occurrences(
            parse_documents(self._raw(table.source), [keys_table])
        ).take(1)

    def read(self, table: SilverTable) -> DataFrame:
        return self.read_all(table)[0]

    def read_all(self, *tables: SilverTable) -> list[DataFrame]:
        """Read distinct tables for a single query, scanning and parsing each source only once."""
        documents_by_source = {}
        for source, source_tables in group_by_source(tables).items():
            parsed_df = parse_documents(self._raw(source), source_tables)
            for table in source_tables:
                parsed_df = table.thinned(parsed_df)
            documents_by_source[source] = (
                deduplicate_documents(parsed_df)
                if len(source_tables) > 1
                else parsed_df
            )
        return [
            table.from_documents(documents_by_source[table.source]) for table in tables
        ]

    def _raw(self, source: BronzeTable) -> DataFrame:
        self.bronze.require([source])
        raw_df = self.bronze.read(source)
        if self.ingested_before is None:
            return raw_df
        return raw_df.filter(F.col("ingested_at") < self.ingested_before)


SilverReader = StoredSilverReader | ParsedSilverReader


class SilverFolder(str):
    """Marks a path as a silver layer. Pass it to a report instead of a bronze directory."""


def open_silver(spark: SparkSession, path: str) -> SilverReader:
    """Return a reader for stored silver if `path` is a `SilverFolder`, otherwise for bronze.

    Reading a table fails if the table, or its bronze source, is missing.
    """
    layer = Layer.open(spark, path)
    return (
        StoredSilverReader(layer)
        if isinstance(path, SilverFolder)
        else ParsedSilverReader(layer)
    )
