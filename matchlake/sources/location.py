"""Path utilities for Spark-accessible file systems and the shared scratch directory."""

from __future__ import annotations

import tempfile
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matchlake.errors import MissingInput
from matchlake.session import is_local


class Location:
    """A file or directory accessed via Hadoop's FileSystem API (HDFS, object store, local disk)."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __repr__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        parent_uri, separator, _ = self.uri.rpartition("/")
        return Location(self.spark, parent_uri if separator else ".")

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)

    @cached_property
    def _path(self):
        return self._java_class("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The fully qualified URI, usable by programs that lack Hadoop's default configuration."""
        return self._file_system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def children(self, pattern: str = "*") -> list[str]:
        """List the sorted entry names matching a glob. Empty if this directory does not exist."""
        entries = self._file_system.globStatus((self / pattern)._path) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def last_child(self, pattern: str) -> Location | None:
        """Return the last entry in `children` order, without fetching the other names."""
        entries = self._file_system.globStatus((self / pattern)._path)
        return self / entries[-1].getPath().getName() if entries else None

    def numbered(self, prefix: str) -> list[Location]:
        """List the entries named `<prefix><number>`, oldest first."""
        return [self / name for name in self.children(f"{prefix}*")]

    def next_numbered(self, prefix: str) -> Location:
        existing_numbers = [
            int(entry.uri.rpartition(prefix)[2]) for entry in self.numbered(prefix)
        ]
        return self / f"{prefix}{max(existing_numbers, default=0) + 1:08d}"

    def read_text(self) -> str:
        """Read a small control file as text."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a small control file."""
        self._drafted(content).move_to(self)

    def rewrite_text(self, text: str) -> None:
        """Create a small file, or overwrite one created by this run."""
        temp_file = self._drafted(text.encode())
        if not self._file_system.rename(temp_file._path, self._path):
            self.discard()
            temp_file.move_to(self)

    def discard(self) -> None:
        """Recursively delete a file or directory created by this run."""
        self._file_system.delete(self._path, True)

    def _drafted(self, content: bytes) -> Location:
        temp_file = self.parent / f".{self.name}.{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_file

    def move_to(self, target: Location) -> None:
        """Rename to a path that does not exist yet."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")


def create_scratch_location(spark: SparkSession) -> Location:
    """Create an empty directory shared by all executors and deleted when the application exits."""
    directory = Location(spark, _shared_root(spark)) / f"matchlake-{uuid.uuid4().hex}"
    directory.make_folder()
    directory._file_system.deleteOnExit(directory._path)
    return directory


def write_parquet(df: DataFrame, directory: Location) -> int:
    """Write `df` to a new directory and return the row count observed during the write."""
    observation = Observation()
    df.observe(observation, F.expr("count(*) AS rows")).write.parquet(directory.uri)
    return observation.get["rows"]


def materialize(
    df: DataFrame, directory: Location | None = None
) -> tuple[DataFrame, int]:
    """Truncate lineage by writing to shared storage, which survives executor loss.

    Returns the materialized DataFrame and its row count.
    """
    directory = directory or create_scratch_location(df.sparkSession) / "rows"
    row_count = write_parquet(df, directory)
    return df.sparkSession.read.schema(df.schema).parquet(directory.uri), row_count


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise MissingInput(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matchlake-"))
    return sc.getCheckpointDir()
