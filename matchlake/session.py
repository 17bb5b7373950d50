"""Spark session configuration and helpers for jobs that run multiple actions."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SETTINGS = {
    # Raw JSON compresses about 20x, so even a small file split is expensive to parse, and
    # a batch of documents (up to 1 MB each) must fit in task memory.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Whole-stage codegen for the widest tables emits one huge method that is slow to compile.
    "spark.sql.codegen.maxFields": "45",
    # Allow adaptive query execution (AQE) to resize the partitions of cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Duplicate object keys are valid JSON and must not make the whole value fail to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams that never drop late data keep more state than fits on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Applied to sessions created by this library; most cannot be changed after startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # One build generates several hundred classes, which are reused across chunks and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the default job settings without overriding values set by the cluster or the user."""
    for key, value in SETTINGS.items():
        _set_default(spark, key, value)
    # File size is a poor estimate of exploded JSON size. Broadcast only when AQE's runtime shuffle
    # statistics show that a join side is small enough; otherwise use a shuffle join.
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        _set_default(spark, "spark.sql.adaptive.autoBroadcastJoinThreshold", "10m")
    if is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        _set_default(spark, "spark.sql.shuffle.partitions", str(cores))
    return spark


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few MB, unless a limit is already set.

    The JVM and the Python worker hold several off-heap copies of each batch.
    """
    _set_default(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("matchlake")
    builder = builder.config(map=_STARTUP_SETTINGS | dict(settings or {}))
    if master is not None:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply `settings` for the duration of the block, skipping keys that are already set."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the block. Partitions lost to an executor failure are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    if len(actions) <= 1:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def _set_default(spark: SparkSession, key: str, value: str) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
