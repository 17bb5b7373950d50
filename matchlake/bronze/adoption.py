"""Import raw tables collected by external tools into the bronze layer."""

from __future__ import annotations

from matchlake.bronze.tables import BRONZE_TABLES
from matchlake.sources.lake import Layer
from matchlake.sources.location import Location


def import_tables(
    bronze: Layer, folder: Location, file_format: str = "parquet"
) -> dict[str, int]:
    """Copy each `<folder>/<table>` not already in bronze, preserving ingestion timestamps.

    Supports any format Spark can read, provided the source has the six envelope columns.
    """
    reader = bronze.spark.read.format(file_format)
    row_counts = {}
    for table in BRONZE_TABLES:
        source = folder / table.name
        if source.exists() and not bronze.has(table):
            df = reader.load(source.uri).select(*table.schema.names).to(table.schema)
            row_counts[table.name] = bronze.table(table).append(df)
    return row_counts
