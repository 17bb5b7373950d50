"""Top-N selection, pagination and global row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.sources.location import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per group, with a one-based rank in `place`.

    Spark applies the limit within each task before the shuffle, so group size does not matter.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def paginate(
    df: DataFrame, order_by: Sequence[Column], size: int, offset: int = 0
) -> DataFrame:
    """Return `size` sorted rows after skipping `offset`, with a one-based global rank in `place`.

    Each task keeps only its top rows, and the window runs only over the requested page.
    """
    page_df = df.orderBy(*order_by).offset(offset).limit(size)
    return page_df.withColumn(
        "place", F.row_number().over(Window.orderBy(*order_by)) + offset
    )


def add_row_numbers(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a zero-based `row_no` ordered by `order_by`, without moving all rows to one partition.

    Range partitions are sorted, numbered independently and materialized to keep the numbers stable.
    """
    sorted_df = df.repartitionByRange(
        *order_by, F.hash(*df.columns)
    ).sortWithinPartitions(*order_by)
    id_cols = {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    indexed_df, _ = materialize(sorted_df.withColumns(id_cols))
    offsets_df = (
        indexed_df.groupBy("_range")
        .agg(F.count("*").alias("size"), F.min("_id").alias("first_id"))
        .selectExpr(
            "_range", "sum(size) OVER (ORDER BY _range) - size - first_id AS _shift"
        )
    )
    row_no = (F.col("_id") + F.col("_shift")).alias("row_no")
    return indexed_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, row_no
    )
