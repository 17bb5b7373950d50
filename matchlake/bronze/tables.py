"""Definitions of the six bronze tables and the ingestion metadata stored with each document."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType, TimestampType

from matchlake.functions.json import parse_document
from matchlake.operators.flatten import Field, build_document_schema
from matchlake.operators.schemas import struct_of


@dataclass(frozen=True)
class BronzeTable:
    """A table of raw documents.

    `request` is the API path template for fetching one key, `endpoint` is the label stored with
    the rows, and `document_key` is the JSON path to the key, if the document contains it.
    """

    name: str
    key: str
    request: str
    endpoint: str
    document_key: str | None

    @property
    def schema(self) -> StructType:
        return struct_of(
            **{self.key: StringType()},
            raw_json=StringType(),
            ingested_at=TimestampType(),
            endpoint=StringType(),
            status_code=IntegerType(),
            region=StringType(),
        )

    def with_stated_key(self, df: DataFrame, output_col: str) -> DataFrame:
        """Extract the key from `raw_json` as `output_col`; null for invalid JSON or a missing key."""
        schema = build_document_schema(
            [Field(output_col, self.document_key, StringType())]
        )
        parsed = df.withColumn(
            output_col, F.explode_outer(parse_document("raw_json", schema))
        )
        return parsed.withColumn(output_col, F.col(f"{output_col}.{self.document_key}"))

    def envelope(
        self, records: DataFrame, ingested_at: Column | None = None, *extra_cols: str
    ) -> DataFrame:
        """Add ingestion metadata to records (key, raw_json, status_code, region).

        `ingested_at` defaults to the current timestamp, and a missing `endpoint` column defaults
        to the table's endpoint. The result has the table's schema followed by `extra_cols`.
        """
        metadata_cols = {
            "ingested_at": F.current_timestamp() if ingested_at is None else ingested_at
        }
        if "endpoint" not in records.columns:
            metadata_cols["endpoint"] = F.lit(self.endpoint)
        extra_fields = [records.schema[name] for name in extra_cols]
        return records.withColumns(metadata_cols).to(
            StructType([*self.schema, *extra_fields])
        )


LEAGUE_ENTRIES_RAW = BronzeTable(
    name="league_entries_raw",
    key="puuid",
    request="/lol/league-exp/v4/entries/{queue}/{tier}/I?page={page}",
    endpoint="/lol/league-exp/v4/entries",
    document_key="puuid",
)
ACCOUNTS_RAW = BronzeTable(
    name="accounts_raw",
    key="puuid",
    request="/riot/account/v1/accounts/by-puuid/{key}",
    endpoint="/riot/account/v1/accounts/by-puuid",
    document_key="puuid",
)
SUMMONERS_RAW = BronzeTable(
    name="summoners_raw",
    key="puuid",
    request="/lol/summoner/v4/summoners/by-puuid/{key}",
    endpoint="/lol/summoner/v4/summoners/by-puuid",
    document_key="puuid",
)
MATCH_IDS_RAW = BronzeTable(
    name="match_ids_raw",
    key="puuid",
    request="/lol/match/v5/matches/by-puuid/{key}/ids",
    endpoint="/lol/match/v5/matches/by-puuid",
    document_key=None,
)
MATCH_DETAILS_RAW = BronzeTable(
    name="match_details_raw",
    key="match_id",
    request="/lol/match/v5/matches/{key}",
    endpoint="/lol/match/v5/matches",
    document_key="metadata.matchId",
)
MATCH_TIMELINES_RAW = BronzeTable(
    name="match_timelines_raw",
    key="match_id",
    request="/lol/match/v5/matches/{key}/timeline",
    endpoint="/lol/match/v5/matches/timeline",
    document_key="metadata.matchId",
)

PER_PLAYER_TABLES = (ACCOUNTS_RAW, SUMMONERS_RAW, MATCH_IDS_RAW)
PER_MATCH_TABLES = (MATCH_DETAILS_RAW, MATCH_TIMELINES_RAW)
BRONZE_TABLES = (LEAGUE_ENTRIES_RAW, *PER_PLAYER_TABLES, *PER_MATCH_TABLES)
SELF_KEYED_TABLES = tuple(table for table in BRONZE_TABLES if table.document_key)
