"""Shared Spark helpers for the operators: Arrow batch mapping, checkpointing and skew-safe joins."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlake.operators.joins import BROADCAST_KEYS
from matchlake.session import limit_arrow_batch_size, scoped_settings
from matchlake.sources.location import materialize
from matchlake.sources.shipping import ship_package

Batches = Iterator[pa.RecordBatch]
Columns = Iterator[Sequence]

# Salts are tracked in a 64-bit mask, one bit per salt.
NUM_SALTS = 64
_SALT_MASK_SQL = "bit_or(shiftleft(1L, _salt)) AS _salt"

# Blocked Bloom filter: each id hashes to one 64-bit slot and sets three bits in it.
_BLOOM_SLOT_SQL = f"pmod(xxhash64(doc_id), {BROADCAST_KEYS})"
_BLOOM_BITS_SQL = " | ".join(f"shiftleft(1L, hash(doc_id, {n}) & 63)" for n in range(3))


def map_batches(
    rows: DataFrame, task: Callable[..., Columns], schema: str, **options
) -> DataFrame:
    """Run `task(batches, **options)` on each partition. The task must yield columns matching `schema`."""
    ship_package(rows.sparkSession)
    limit_arrow_batch_size(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    return rows.mapInArrow(
        partial(
            _run_task_with_schema,
            partial(task, **options),
            to_arrow_schema(spark_schema),
        ),
        spark_schema,
    )


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` to shared storage and clean up the upstream shuffle files.

    Returns the checkpointed DataFrame, which survives executor loss, and its row count.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with scoped_settings(rows.sparkSession, cleanup_conf):
        return materialize(rows)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *agg_exprs: str,
    having: str = "true",
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy `having`.

    Unlike a window function, this never shuffles a whole group to one task: it uses partial
    aggregation, then joins the results back on the salts present in each group. Keys must not be null.
    """
    salted = rows.withColumn("_salt", _salt(salt_by))
    aggregates = (
        salted.groupBy(*keys)
        .agg(*map(F.expr, [*agg_exprs, _SALT_MASK_SQL]))
        .where(having)
    )
    return salted.join(_replicate_per_salt(aggregates), [*keys, "_salt"]).drop("_salt")


def salted_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted join, replicating each `lookup` row only for the salts its key has in `facts`."""
    salted = facts.withColumn("_salt", _salt(salt_by))
    lookup_with_masks = (
        salted.groupBy(*join_keys)
        .agg(F.expr(_SALT_MASK_SQL))
        .join(lookup, list(join_keys))
    )
    return salted.join(
        _replicate_per_salt(lookup_with_masks), [*join_keys, "_salt"], how
    ).drop("_salt")


def split_by_bloom_filter(
    docs: DataFrame, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows whose doc_id may be in `lookup` and rows whose doc_id definitely is not.

    `docs` is not shuffled, and only the first result needs to be joined with `lookup`. The broadcast
    filter has a fixed number of slots, so more ids raise its false positive rate rather than its size.
    """
    bloom_filter = lookup.groupBy(F.expr(f"{_BLOOM_SLOT_SQL} AS _slot")).agg(
        F.expr(f"bit_or({_BLOOM_BITS_SQL}) AS _bits")
    )
    joined = docs.join(
        F.broadcast(bloom_filter), F.expr(f"{_BLOOM_SLOT_SQL} = _slot"), "left"
    )
    might_match = F.expr(f"(({_BLOOM_BITS_SQL}) & ~zeroifnull(_bits)) = 0")
    return joined.where(might_match).drop(*bloom_filter.columns), joined.where(
        ~might_match
    ).drop(*bloom_filter.columns)


def _salt(salt_by: str) -> Column:
    return F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS)).cast("int")


def _replicate_per_salt(groups: DataFrame) -> DataFrame:
    return (
        groups.withColumnRenamed("_salt", "_used")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1))))
        .where("bit_get(_used, _salt) = 1")
        .drop("_used")
    )


def _run_task_with_schema(
    task: Callable[[Batches], Columns], schema: pa.Schema, batches: Batches
) -> Batches:
    for columns in task(batches):
        arrays = [
            (
                values.cast(data_type)
                if isinstance(values, pa.Array)
                else pa.array(values, data_type)
            )
            for values, data_type in zip(columns, schema.types, strict=True)
        ]
        if len(arrays[0]):
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)
    _release_freed_memory()


def _release_freed_memory() -> None:
    """Return freed memory to the OS so Spark's reused Python workers don't stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
