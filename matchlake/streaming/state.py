"""Materialize streaming aggregation results in the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from matchlake.operators.merge import first_per_key
from matchlake.sources.change_log import ChangeLog
from matchlake.sources.lake import Lake
from matchlake.streaming.inbox import for_each_batch


class LiveView(ChangeLog):
    """A materialized view of a streaming aggregation, with one row per key.

    Each batch appends only the changed rows, and reads return the latest version per key, so
    replaying a batch is idempotent. Versions keep increasing even if the checkpoint is reset.
    """

    def __init__(self, name: str, keys: tuple[str, ...], schema: StructType) -> None:
        super().__init__(
            name,
            StructType([*schema, StructField("version", LongType())]),
            fold=lambda changes: first_per_key(changes, keys, ["-version"]),
            present=lambda latest_df: latest_df.drop("version"),
        )

    def writer(self, aggregated_df: DataFrame, lake: Lake) -> DataStreamWriter:
        changes_table = self.changes(lake)

        def append_changes(batch_df: DataFrame, _: int) -> None:
            changes_table.append(
                batch_df.selectExpr("*", f"{changes_table.manifest().last}L AS version")
            )

        return for_each_batch(aggregated_df, append_changes, lake.streams / self.name)
