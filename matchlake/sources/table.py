"""Parquet tables that any reader can open, written one load at a time.

A table's directory contains only its current rows, in `load=<n>` partitions with consistent column
types. Each load is staged and committed by rename, so a crash never exposes a partial load. Every
load includes a manifest for the whole table, and opening a table reads only the latest one. Data
superseded by an overwrite is moved to `_upkeep/<table>`, next to the tables, for a retention job.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from matchlake.errors import MissingInput
from matchlake.operators.merge import anti_join, prune_to_batch_keys
from matchlake.operators.schemas import (
    cast_to_schema,
    empty_dataframe,
    replace_null_types,
    union_with_type_widening,
    merge_schemas,
)
from matchlake.session import persisted
from matchlake.sources.location import Location, write_parquet

LOAD_COLUMN = "load"
_MANIFEST = "_TABLE.json"

TableProperties = Mapping[str, object]


@dataclass(frozen=True)
class Manifest:
    """Table metadata: load ID range, schema, and the properties (`notes`) that track job progress."""

    first: int = 1
    last: int = 0
    was_replaced: bool = False
    schema: StructType = field(default_factory=StructType)
    notes: TableProperties = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> Manifest:
        metadata = json.loads(text)
        return cls(**metadata | {"schema": StructType.fromJson(metadata["schema"])})

    @property
    def loads(self) -> range:
        return range(self.first, self.last + 1)

    def text(self) -> str:
        return json.dumps(vars(self) | {"schema": self.schema.toNullable().jsonValue()})

    def following(
        self,
        schema: StructType,
        properties: TableProperties | None,
        replaces: bool = False,
    ) -> Manifest:
        first_load_id = self.last + 1 if replaces else self.first
        properties = {**self.notes, **(properties or {})}
        return Manifest(
            first_load_id,
            self.last + 1,
            replaces or self.was_replaced,
            schema,
            properties,
        )


class Table:
    """A Parquet table consisting of the loads committed since the last overwrite.

    Until the first overwrite, it also exposes as load 0 the rows of `<table>.parquet`, if that
    plain Parquet source exists, and the rows of `base`. A table with a base is a zero-copy clone
    that never modifies the original. Concurrent writers are not supported.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | None = None,
        base: Table | None = None,
    ) -> None:
        self.location = location
        self.upkeep = location.parent / "_upkeep" / location.name
        self._schema = schema
        self._base = base
        self._spark = location.spark
        self._delivered = Location(location.spark, f"{location.uri}.parquet")
        self._successor = self.upkeep / "successor"

    def exists(self) -> bool:
        return (
            self._delivered.exists()
            or self._last_load() is not None
            or (self._base is not None and self._base.exists())
        )

    def manifest(self) -> Manifest:
        last_load = self._last_load()
        return (
            Manifest()
            if last_load is None
            else Manifest.parse((last_load / _MANIFEST).read_text())
        )

    def unused_folders(self) -> list[str]:
        """Return the URIs of superseded and uncommitted loads, for a retention job to remove."""
        return [
            (self.upkeep / name).uri
            for name in self.upkeep.children("{draft,retired}-*")
        ]

    def read(
        self, load_ids: Collection[int] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read the current snapshot, or only `load_ids`; `numbered` adds the `load` column.

        A missing table reads as empty if it has a declared schema. Later appends do not affect
        the result, but an overwrite invalidates it.
        """
        dfs = self._parts(load_ids)
        if not dfs and self._schema is None:
            raise MissingInput(f"no table at {self.location}")
        df = union_with_type_widening(
            dfs or [_with_initial_load_id(empty_dataframe(self._spark, self._schema))]
        )
        return df if numbered else df.drop(LOAD_COLUMN)

    def append(self, rows: DataFrame, properties: TableProperties | None = None) -> int:
        """Atomically append `rows` and update `properties`; return the number of rows appended.

        Creates the table if needed. Adding columns needs no rewrite, but widening a column's type
        rewrites the table.
        """
        manifest = self.manifest()
        schema = merge_schemas([manifest.schema, rows.schema])
        staging_dir = self._new_draft()
        row_count = write_parquet(
            cast_to_schema(rows, replace_null_types(schema)), staging_dir
        )
        if not (row_count or properties) and self.exists():
            staging_dir.discard()
        elif (
            replace_null_types(schema).fields[: len(manifest.schema)]
            == replace_null_types(manifest.schema).fields
        ):
            self._publish(staging_dir, manifest.following(schema, properties))
        else:
            staged_df = self._spark.read.schema(replace_null_types(schema)).parquet(
                staging_dir.uri
            )
            rewrite_dir = self._new_draft()
            write_parquet(
                cast_to_schema(self.read(), staged_df.schema).unionByName(
                    staged_df, True
                ),
                rewrite_dir,
            )
            self._publish(
                rewrite_dir, manifest.following(schema, properties, replaces=True)
            )
            staging_dir.discard()
        return row_count

    def append_in_parts(self, rows: DataFrame, partition_column: str) -> Iterator[int]:
        """Stage `rows` in a single job, then commit one partition as a load per iteration.

        `partition_column` is an integer column that is not stored; its values are yielded in order.
        """
        staging_dir = self._new_draft()
        schema = rows.drop(partition_column).schema
        rows.write.partitionBy(partition_column).parquet(staging_dir.uri)
        manifest = self.manifest()
        try:
            for value in sorted(
                int(name.split("=")[1])
                for name in staging_dir.children(f"{partition_column}=*")
            ):
                manifest = manifest.following(
                    merge_schemas([manifest.schema, schema]), None
                )
                self._publish(staging_dir / f"{partition_column}={value}", manifest)
                yield value
        finally:
            staging_dir.discard()

    def replace(
        self,
        rows: DataFrame,
        properties: TableProperties | None = None,
        keep_if_empty: bool = False,
    ) -> int:
        """Overwrite the table with `rows`; `keep_if_empty` preserves existing data on empty input."""
        staging_dir = self._new_draft()
        row_count = write_parquet(
            cast_to_schema(rows, replace_null_types(rows.schema)), staging_dir
        )
        if row_count or not (keep_if_empty and self.exists()):
            self._publish(
                staging_dir,
                self.manifest().following(rows.schema, properties, replaces=True),
            )
        else:
            staging_dir.discard()
        return row_count

    def insert_absent(
        self, rows: DataFrame, keys: Sequence[str], salt_column: str | None = None
    ) -> int:
        """Insert-only merge: append rows with new keys via `anti_join`. `salt_column` is not stored."""
        helper_columns = [salt_column] if salt_column else []
        if not self.exists():
            return self.append(rows.drop(*helper_columns))
        with persisted(rows):
            row_count = rows.count()
            if not row_count:
                return 0
            existing_df = prune_to_batch_keys(
                self.read(), rows.select(*keys), row_count
            )
            return self.append(
                anti_join(rows, existing_df, keys, salt_column).drop(*helper_columns)
            )

    def compact(self) -> int:
        """Compact small loads into one. The scan packs small files, so row order is preserved."""
        return self.replace(cast_to_schema(self.read(), self.manifest().schema))

    def _folder(self) -> Location:
        """Return the active data directory: the successor, if a crash interrupted its swap."""
        return self._successor if self._successor.exists() else self.location

    def _last_load(self) -> Location | None:
        return self._folder().last_child(f"{LOAD_COLUMN}=*")

    def _parts(self, load_ids: Collection[int] | None) -> list[DataFrame]:
        manifest, dfs = self.manifest(), []
        if not manifest.was_replaced and (load_ids is None or 0 in load_ids):
            dfs += self._base._parts(None) if self._base is not None else []
            if self._delivered.exists():
                reader = (
                    self._spark.read.schema(self._schema)
                    if self._schema
                    else self._spark.read
                )
                dfs.append(reader.parquet(self._delivered.uri))
        dfs = list(map(_with_initial_load_id, dfs))
        if selected_ids := [
            n for n in manifest.loads if load_ids is None or n in load_ids
        ]:
            data_dir = self._folder()
            schema = StructType(
                [
                    *replace_null_types(manifest.schema),
                    StructField(LOAD_COLUMN, IntegerType()),
                ]
            )
            uris = (
                [data_dir.uri]
                if load_ids is None
                else [(data_dir / _load_partition_name(n)).uri for n in selected_ids]
            )
            dfs.append(
                self._spark.read.schema(schema)
                .option("basePath", data_dir.uri)
                .parquet(*uris)
            )
        return dfs

    def _new_draft(self) -> Location:
        return self.upkeep / f"draft-{uuid.uuid4().hex}"

    def _publish(self, staging_dir: Location, manifest: Manifest) -> None:
        (staging_dir / _MANIFEST).write_text(manifest.text())
        self._move_successor_in()
        if manifest.first == manifest.last and self.location.exists():
            new_table_dir = self._new_draft()
            staging_dir.move_to(new_table_dir / _load_partition_name(manifest.last))
            new_table_dir.move_to(self._successor)
            self._move_successor_in()
        else:
            staging_dir.move_to(self.location / _load_partition_name(manifest.last))

    def _move_successor_in(self) -> None:
        if self._successor.exists():
            if self.location.exists():
                self.location.move_to(self.upkeep.next_numbered("retired-"))
            self._successor.move_to(self.location)


def _load_partition_name(load_id: int) -> str:
    return f"{LOAD_COLUMN}={load_id:08d}"


def _with_initial_load_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn(LOAD_COLUMN, F.lit(0))
