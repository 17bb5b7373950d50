"""Lookup-optimized layouts of the aggregates, equivalent to the two database indexes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from matchlake.gold.tables import AGGREGATES, LOOKUPS, MATCHUP_KEYS
from matchlake.operators.schemas import union_all
from matchlake.plans.gold_build import scratch_gold
from matchlake.session import run_concurrently
from matchlake.sources.location import Location

SHARDS = 16

_STORED_SCHEMA = StructType([*AGGREGATES.schema, StructField("shard", IntegerType())])


def write_layouts(aggregates: DataFrame, target: Location) -> None:
    """Write one copy per lookup to a new folder, hash-partitioned and sorted by the lookup keys.

    A lookup reads a single shard and skips row groups within it. Partitioning by the key values
    would allow the same pruning, but would convert an empty-string patch to null.
    """

    def write_layout(lookup: str) -> None:
        keys = LOOKUPS[lookup]
        sharded_df = aggregates.withColumn("shard", _shard_id(keys)).hint(
            "rebalance", "shard"
        )
        sorted_df = sharded_df.sortWithinPartitions("shard", *keys)
        sorted_df.write.partitionBy("shard").parquet((target / lookup).uri)

    run_concurrently(
        target.spark, {lookup: partial(write_layout, lookup) for lookup in LOOKUPS}
    )


def lookup_aggregates(target: Location, lookup: str, *values: object) -> DataFrame:
    """Return the stored aggregates whose keys equal `values`, given in `LOOKUPS[lookup]` order."""
    key_literals = {
        key: F.lit(value).cast(AGGREGATES.schema[key].dataType)
        for key, value in zip(LOOKUPS[lookup], values, strict=True)
    }
    df = target.spark.read.schema(_STORED_SCHEMA).parquet((target / lookup).uri)
    for name, value in {
        "shard": _shard_id(list(key_literals.values())),
        **key_literals,
    }.items():
        df = df.filter(F.col(name) == value)
    return df.drop("shard")


def gold_serving_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Write both layouts and query each for the key with the largest total sample size."""
    lake, _ = scratch_gold(spark, folder, [AGGREGATES])
    aggregates = lake.gold.read(AGGREGATES)
    target = lake.root / "lookups"
    write_layouts(aggregates, target)
    hottest_keys = run_concurrently(
        spark, {name: partial(_get_hottest_key, aggregates, name) for name in LOOKUPS}
    )
    output_columns = [
        *MATCHUP_KEYS,
        "interval_min",
        "patch",
        "tier",
        "win_rate_a",
        "sample_size",
    ]
    return union_all(
        lookup_aggregates(target, name, *values).selectExpr(
            f"'{name}' AS lookup", *output_columns
        )
        for name, values in hottest_keys.items()
    )


def _get_hottest_key(aggregates: DataFrame, lookup: str) -> Row | list[None]:
    keys = LOOKUPS[lookup]
    totals = (
        aggregates.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.sum("sample_size").alias("total"))
    )
    return totals.orderBy(F.desc("total"), *keys).select(*keys).first() or [None] * len(
        keys
    )


def _shard_id(keys: Sequence[str | Column]) -> Column:
    return F.pmod(F.hash(*keys), F.lit(SHARDS))
