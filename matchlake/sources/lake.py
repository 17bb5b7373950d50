"""Storage layout of the data lake and its layers."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchlake.errors import MissingInput
from matchlake.session import configure
from matchlake.sources.location import Location, create_scratch_location
from matchlake.sources.run_log import RunLog
from matchlake.sources.table import Table


class Declared(Protocol):
    """A table definition with a name and a schema."""

    @property
    def name(self) -> str: ...

    @property
    def schema(self) -> StructType: ...


@dataclass(frozen=True)
class PlainTable:
    name: str
    schema: StructType


@dataclass(frozen=True)
class Layer:
    """A directory of tables, optionally a writable overlay on a read-only `base` layer."""

    location: Location
    base: Layer | None = None
    not_copied: frozenset[str] = frozenset()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Layer:
        """Open an existing directory of tables."""
        location = Location(configure(spark), path)
        if not location.exists():
            raise MissingInput(f"no folder at {path}")
        return cls(location)

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    def changes(self) -> Layer:
        """Return a layer with only the data written to this overlay."""
        return Layer(self.location)

    def without(self, spec: Declared) -> Layer:
        """Return a copy of this overlay that does not inherit the given table from the base."""
        return replace(self, not_copied=self.not_copied | {spec.name})

    def table(self, spec: Declared) -> Table:
        is_inherited = self.base is not None and spec.name not in self.not_copied
        base = self.base.table(spec) if is_inherited else None
        return Table(self.location / spec.name, spec.schema, base)

    def has(self, spec: Declared) -> bool:
        return self.table(spec).exists()

    def require(self, tables: Iterable[Declared]) -> None:
        if missing := [table.name for table in tables if not self.has(table)]:
            raise MissingInput(f"{self.location} lacks {', '.join(missing)}")

    def read(self, spec: Declared) -> DataFrame:
        return self.table(spec).read()


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold layers, plus the run log directory."""

    bronze: Layer
    silver: Layer
    gold: Layer
    root: Location

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        bronze: str | None = None,
        silver: str | None = None,
        gold: str | None = None,
    ) -> Lake:
        """Return the lake at `root`, with optional path overrides for each layer."""
        root_dir = Location(configure(spark), root)
        layer_paths = {"bronze": bronze, "silver": silver, "gold": gold}
        layers = {
            name: Layer(Location(spark, path) if path else root_dir / name)
            for name, path in layer_paths.items()
        }
        return cls(root=root_dir, **layers)

    @classmethod
    def scratch(cls, spark: SparkSession, bronze_dir: str | None = None) -> Lake:
        """Create a temporary lake in shared storage, with an overlay on `bronze_dir` if given."""
        base = Layer.open(spark, bronze_dir) if bronze_dir is not None else None
        root_dir = create_scratch_location(configure(spark))
        return cls(
            Layer(root_dir / "bronze", base),
            Layer(root_dir / "silver"),
            Layer(root_dir / "gold"),
            root_dir,
        )

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @property
    def logs(self) -> Location:
        return self.root / "_logs"

    @property
    def streams(self) -> Location:
        """The directory for streaming checkpoints and state."""
        return self.root / "streams"

    def new_run(self) -> RunLog:
        return RunLog(self.logs)
