"""Parquet file sources for streaming, and helpers for replaying a stored table through them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from matchlake.bronze.chunks import plan_chunks
from matchlake.sources.lake import Declared
from matchlake.sources.location import Location, create_scratch_location

NUM_DELIVERIES = 3


@dataclass(frozen=True)
class Inbox:
    """A streaming source directory for the `declared` table. `max_bytes` limits micro-batch size."""

    location: Location
    declared: Declared
    max_bytes: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, table_spec: Declared) -> Inbox:
        return cls(create_scratch_location(spark), table_spec)

    def stream(self) -> DataFrame:
        reader = self.location.spark.readStream.schema(self.declared.schema)
        if self.max_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes)
        return reader.parquet(self.location.uri, recursiveFileLookup=True)

    def deliveries(self, df: DataFrame, delivery_expr: Column) -> Iterator[int]:
        """Stage `df` unchanged, then move one delivery partition into the inbox per iteration."""
        staging_dir = create_scratch_location(self.location.spark) / "waiting"
        df.withColumn("delivery", delivery_expr).write.partitionBy("delivery").parquet(
            staging_dir.uri
        )
        for delivery_id in range(NUM_DELIVERIES):
            partition_dir = staging_dir / f"delivery={delivery_id}"
            if partition_dir.exists():
                partition_dir.move_to(self.location / str(delivery_id))
            yield delivery_id


def assign_deliveries_unordered(*columns: str) -> Column:
    """Hash-partition rows into deliveries regardless of time, so that most arrive out of order."""
    return F.pmod(F.hash(*columns), F.lit(NUM_DELIVERIES))


def assign_deliveries_by_ingestion_time(raw_df: DataFrame, key: str) -> Column:
    """Assign bronze rows to equally sized deliveries, oldest first."""
    chunks = plan_chunks(
        raw_df, key, max(raw_df.count() / NUM_DELIVERIES, 1), at_least=NUM_DELIVERIES
    )
    delivery_exprs = (
        F.when(chunk.condition(key), delivery_id)
        for delivery_id, chunk in enumerate(chunks)
    )
    return F.coalesce(*delivery_exprs, F.lit(0))


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: Location,
) -> DataStreamWriter:
    """Build a checkpointed writer. `process_batch` must be idempotent, as batches can be replayed."""
    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", checkpoint.uri)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
