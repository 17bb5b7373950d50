"""Merge-on-read tables. Updates are appended, so their cost scales with the size of the change."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from matchlake.sources.lake import Lake
from matchlake.sources.table import Table

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ChangeLog:
    """A log of changes with `schema`. `fold` merges them and `present` builds the output rows."""

    name: str
    schema: StructType
    fold: Transform
    present: Transform

    def changes(self, lake: Lake) -> Table:
        return Table(lake.root / "live" / self.name, self.schema)

    def read(self, lake: Lake) -> DataFrame:
        return self.present(self.fold(self.changes(lake).read()))

    def compact(self, lake: Lake) -> int:
        """Overwrite the log with its merged changes. The log's writer must not be running."""
        return self.changes(lake).replace(self.fold(self.changes(lake).read()))
