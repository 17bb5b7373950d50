"""The collector's backlog: missing keys, unfetched ladder pages and unusable responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from matchlake.bronze.backlog import expected_key_rows
from matchlake.bronze.landing import ladder_pages
from matchlake.bronze.tables import (
    BRONZE_TABLES,
    PER_MATCH_TABLES,
    PER_PLAYER_TABLES,
    SUMMONERS_RAW,
    BronzeTable,
)
from matchlake.functions.json import parse_document
from matchlake.operators.merge import anti_join, first_per_key
from matchlake.operators.schemas import union_all
from matchlake.sources.feeds import API_RESPONSES
from matchlake.sources.lake import Layer

# API routing values per region: (platform route for summoners, regional route for the rest).
ROUTES = {
    "br": ("br1", "americas"),
    "eune": ("eun1", "europe"),
    "euw": ("euw1", "europe"),
    "jp": ("jp1", "asia"),
    "kr": ("kr", "asia"),
    "la1": ("la1", "americas"),
    "la2": ("la2", "americas"),
    "na": ("na1", "americas"),
    "oce": ("oc1", "sea"),
    "ph": ("ph2", "sea"),
    "ru": ("ru", "europe"),
    "sg": ("sg2", "sea"),
    "th": ("th2", "sea"),
    "tr": ("tr1", "europe"),
    "tw": ("tw2", "sea"),
    "vn": ("vn2", "sea"),
}

_PAGE_PATH_PATTERN = r"/entries/([^/]+)/([^/]+)/I\?page=([0-9]+)\z"
_JSON_ARRAY_SCHEMA = ArrayType(StringType())


def pending_requests(bronze: Layer, table: BronzeTable) -> DataFrame:
    """Build a request for each key missing from `table`, using its earliest source row's region."""
    source_rows = expected_key_rows(bronze, table)
    expected_keys = first_per_key(
        source_rows, [table.key], ["ingested_at", "region"], [table.key, "region"]
    )
    route_index = 0 if table is SUMMONERS_RAW else 1
    routes_sql = ", ".join(
        f"'{region}', '{routes[route_index]}'" for region, routes in ROUTES.items()
    )
    stored_keys = bronze.read(table).select(table.key).distinct()
    return anti_join(expected_keys, stored_keys, [table.key]).selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.key} AS record_key",
        "region",
        f"map({routes_sql})[lower(region)] AS route",
        f"replace('{table.request}', '{{key}}', {table.key}) AS path",
    )


def page_progress(responses: DataFrame) -> DataFrame:
    """Return the fetched page count and the next page to request per region, queue and tier.

    Pagination runs from page 1 to the first empty page. `next_page` is the first missing page in
    that range, or null once the ladder is complete.
    """
    ladder_keys = ["region", "queue", "tier"]
    queue, tier, page = (
        F.regexp_extract("path", _PAGE_PATH_PATTERN, group_index)
        for group_index in (1, 2, 3)
    )
    pages = (
        ladder_pages(responses)
        .withColumn("entries", F.explode(parse_document("body", _JSON_ARRAY_SCHEMA)))
        .withColumns({"queue": queue, "tier": tier, "page": page.try_cast("bigint")})
        .filter("entries IS NOT NULL AND page > 0")
        .groupBy(*ladder_keys, "page")
        .agg(F.expr("max(size(entries)) = 0 AS is_empty"))
    )
    is_contiguous = F.col("page") == F.row_number().over(
        Window.partitionBy(*ladder_keys).orderBy("page")
    )
    return (
        pages.withColumn("no_gap_yet", is_contiguous)
        .groupBy(*ladder_keys)
        .agg(
            F.count("*").alias("pages"),
            F.expr(
                "IF(any(no_gap_yet AND is_empty), NULL, count_if(no_gap_yet) + 1) AS next_page"
            ),
        )
    )


def find_invalid_keys(raw_df: DataFrame, table: BronzeTable) -> DataFrame:
    """Return keys for which every document is an error body, is malformed or lacks its key field."""
    if table.document_key:
        parsed = table.with_stated_key(raw_df, "content")
    else:
        parsed = raw_df.withColumn(
            "content", F.explode_outer(parse_document("raw_json", _JSON_ARRAY_SCHEMA))
        )
    return (
        parsed.groupBy(
            F.lit(table.name).alias("table_name"), F.col(table.key).alias("record_key")
        )
        .agg(F.count("*").alias("copies"), F.count("content").alias("usable"))
        .filter("usable = 0")
        .drop("usable")
    )


def bronze_request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the request path and API route (null if unknown) for each missing key."""
    bronze = Layer.open(spark, folder)
    return union_all(
        pending_requests(bronze, t) for t in (*PER_PLAYER_TABLES, *PER_MATCH_TABLES)
    )


def ladder_page_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ladder's pagination progress and next page, based on the pending responses."""
    return page_progress(Layer.open(spark, folder).read(API_RESPONSES))


def bronze_unusable_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return keys that produce no silver rows but count as stored, so are never refetched."""
    bronze = Layer.open(spark, folder)
    return union_all(
        find_invalid_keys(bronze.read(table), table) for table in BRONZE_TABLES
    )
