"""Distribute this package to the executors so their Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from matchlake.sources.location import create_scratch_location

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and send it to the executors, once per application.

    If the package is not a directory, it was already distributed as an archive via `--py-files`.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE.parent))
    target = create_scratch_location(spark) / f"{_PACKAGE.name}-source.zip"
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.uri)
    _shipped_contexts.add(sc)
