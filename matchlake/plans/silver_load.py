"""Incrementally load silver tables from bronze. Loads only insert new keys, so they are idempotent.

Each table checkpoints the bronze chunks it has loaded. A run recounts the rows in those chunks,
reading two narrow columns, and parses only new data and chunks with late-arriving rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import astuple, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.bronze.chunks import (
    Chunk,
    split_at_boundaries,
    plan_chunks,
    find_unchanged_chunks,
)
from matchlake.bronze.tables import BronzeTable
from matchlake.errors import Stopped
from matchlake.operators.joins import BROADCAST_KEYS, broadcast_if_small
from matchlake.operators.merge import anti_join, prune_to_batch_keys
from matchlake.plans.control import Outcome, StopSignal
from matchlake.session import persisted, run_concurrently
from matchlake.silver.catalog import SILVER_TABLES, group_by_source
from matchlake.silver.challenges import flatten_challenges
from matchlake.silver.frame_contents import FrameChildTable
from matchlake.silver.table import SilverTable, parse_documents
from matchlake.sources.key_index import find_loads_with_keys
from matchlake.sources.lake import Lake, Layer
from matchlake.sources.run_log import RunLog
from matchlake.sources.table import TableProperties, Table

# About 200 GB of JSON per chunk for timelines, the largest documents.
CHUNK_ROWS = 1_000_000

_LOADED_CHUNKS_KEY = "bronze_chunks"


def load_silver(
    lake: Lake,
    tables: Sequence[SilverTable] = SILVER_TABLES,
    *,
    chunk_rows: float = CHUNK_ROWS,
    min_chunks: int = 1,
    ingested_before: datetime | None = None,
    strict: bool = False,
    stop: StopSignal | None = None,
    log: RunLog | None = None,
) -> dict[str, Outcome]:
    """Incrementally load `tables`, skipping with a warning any whose bronze source is missing.

    Input is processed oldest first in chunks of about `chunk_rows`, each cached and written before
    the next begins; an initial load uses at least `min_chunks`. With `strict`, an unparseable number
    fails the run instead of becoming null.
    """
    log = log or lake.new_run()
    run = _SilverLoadRun(
        lake, chunk_rows, min_chunks, ingested_before, stop or StopSignal(), log
    )
    tables_by_source = group_by_source(
        table.strict() if strict else table for table in tables
    )
    tasks = {
        source.name: partial(run.load, source, group)
        for source, group in tables_by_source.items()
    }
    source_results = run_concurrently(lake.spark, tasks).values()
    results = {
        name: result
        for table_results in source_results
        for name, result in table_results.items()
    }
    row_counts = {name: result.rows for name, result in results.items()}
    log.info(
        "silver",
        "silver_loaded",
        tables=row_counts,
        total_rows=sum(row_counts.values()),
    )
    return results


@contextmanager
def logged_stages(log: RunLog, tables: Sequence[SilverTable]) -> Iterator[Counter[str]]:
    """Open a log stage per table and yield a row counter whose totals are logged on completion."""
    row_counts: Counter[str] = Counter()
    with ExitStack() as stack:
        stage_metrics = {
            table.name: stack.enter_context(log.stage(table.name)) for table in tables
        }
        yield row_counts
        for name, metrics in stage_metrics.items():
            metrics["rows"] = row_counts[name]


def merge_batch(
    raw: DataFrame,
    tables: Sequence[SilverTable],
    silver: Layer,
    log: RunLog,
    properties: Mapping[SilverTable, TableProperties] | None = None,
) -> dict[str, int]:
    """Parse a bronze batch once and insert rows with new keys into each of `tables`."""
    documents = parse_documents(raw, tables)

    def write_rows(table: SilverTable, df: DataFrame) -> int:
        rows_added = _append(
            silver.table(table), df, properties[table] if properties else None
        )
        log.info(table.name, "silver_chunk_written", chunk_rows=rows_added)
        return rows_added

    def insert_new_rows(table: SilverTable, batch: _ParsedBatch) -> int:
        return write_rows(table, batch.absent_from(silver.table(table), table))

    # The initial load of a single small table reads the documents only once, so skip caching.
    if len(tables) == 1 and not (
        isinstance(tables[0], FrameChildTable) or silver.has(tables[0])
    ):
        return {
            tables[0].name: write_rows(tables[0], tables[0].from_documents(documents))
        }
    with persisted(documents):
        batch = _ParsedBatch.of(documents)
        return run_concurrently(
            raw.sparkSession,
            {t.name: partial(insert_new_rows, t, batch) for t in tables},
        )


@dataclass(frozen=True)
class _ParsedBatch:
    """Cached documents, their count, and their duplicate keys if few enough to broadcast."""

    documents: DataFrame
    size: int
    refetched: DataFrame | None

    @classmethod
    def of(cls, documents: DataFrame) -> _ParsedBatch:
        key_counts = documents.groupBy("document_key").count()
        ((size, duplicate_key_count),) = key_counts.selectExpr(
            "sum(count)", "count_if(count > 1)"
        ).collect()
        refetched = (
            F.broadcast(key_counts.filter("count > 1"))
            if duplicate_key_count <= BROADCAST_KEYS
            else None
        )
        return cls(documents, size or 0, refetched)

    def rows(self, table: SilverTable) -> DataFrame:
        if isinstance(table, FrameChildTable) and self.refetched is not None:
            return table.from_mostly_single(self.documents, self.refetched)
        return table.from_documents(self.documents)

    def absent_from(self, target: Table, table: SilverTable) -> DataFrame:
        """Return the rows whose keys are not in `target`.

        Most batches share few or no keys with the target, in which case their rows need no shuffle.
        """
        df = self.rows(table)
        if not target.exists():
            return df
        batch_keys = self.documents.selectExpr(f"document_key AS {table.keys[0]}")
        loads = (
            find_loads_with_keys(target, batch_keys, self.size)
            if isinstance(table, FrameChildTable)
            else None
        )
        existing_keys = prune_to_batch_keys(
            target.read(loads).select(*table.keys), batch_keys, self.size
        )
        key_count = existing_keys.count()
        return (
            anti_join(df, broadcast_if_small(existing_keys, key_count), table.keys)
            if key_count
            else df
        )


@dataclass(frozen=True)
class _SilverLoadRun:
    lake: Lake
    chunk_rows: float
    min_chunks: int
    ingested_before: datetime | None
    stop: StopSignal
    log: RunLog

    def load(
        self, source: BronzeTable, tables: Sequence[SilverTable]
    ) -> dict[str, Outcome]:
        if not self.lake.bronze.has(source):
            for table in tables:
                self.log.warning(
                    table.name, "input_absent", message=f"{source.name} does not exist"
                )
            return {table.name: Outcome(skipped=True) for table in tables}
        raw = self.lake.bronze.read(source)
        if self.ingested_before is not None:
            raw = raw.filter(F.col("ingested_at") < self.ingested_before)
        with logged_stages(self.log, tables) as row_counts:
            for batch, checkpoints in self._pending(raw, source.key, tables):
                allowed_tables = [
                    table for table in checkpoints if self.stop.allows_step()
                ]
                if allowed_tables:
                    row_counts.update(
                        merge_batch(
                            batch,
                            allowed_tables,
                            self.lake.silver,
                            self.log,
                            checkpoints,
                        )
                    )
                if len(allowed_tables) < len(checkpoints):
                    raise Stopped(f"stopped while loading {source.name}")
        return {table.name: Outcome(row_counts[table.name]) for table in tables}

    def _pending(
        self, raw: DataFrame, key: str, tables: Sequence[SilverTable]
    ) -> Iterator[tuple[DataFrame, dict[SilverTable, TableProperties]]]:
        """Yield each pending chunk with an updated checkpoint for every table that needs it."""
        loaded = {
            table: _read_loaded_chunks(self.lake.silver.table(table))
            for table in tables
        }
        boundaries = [
            boundary
            for chunks in loaded.values()
            for chunk in chunks
            for boundary in chunk.cuts
        ]
        segments = split_at_boundaries(raw, key, boundaries)
        loaded = {
            t: find_unchanged_chunks(chunks, segments, self.chunk_rows)
            for t, chunks in loaded.items()
        }
        if not segments:
            yield raw, {
                table: {} for table in tables if not self.lake.silver.has(table)
            }
        for segment in segments:
            pending_tables = [
                t
                for t in tables
                if not any(chunk.covers(segment) for chunk in loaded[t])
            ]
            chunks, min_chunks = [segment] if pending_tables else [], (
                1 if boundaries else self.min_chunks
            )
            if pending_tables and (segment.rows > self.chunk_rows or min_chunks > 1):
                chunks = plan_chunks(
                    raw.filter(segment.condition(key)), key, self.chunk_rows, min_chunks
                )
            for chunk in chunks:
                for table in pending_tables:
                    loaded[table].append(chunk)
                checkpoints = {
                    t: {_LOADED_CHUNKS_KEY: list(map(astuple, loaded[t]))}
                    for t in pending_tables
                }
                yield raw.filter(chunk.condition(key)), checkpoints


def _read_loaded_chunks(table: Table) -> list[Chunk]:
    serialized_chunks = table.manifest().notes.get(_LOADED_CHUNKS_KEY, [])
    return [
        Chunk(tuple(first), tuple(last), row_count)
        for first, last, row_count in serialized_chunks
    ]


def _append(target: Table, df: DataFrame, properties: TableProperties | None) -> int:
    if "challenges_json" not in df.columns:
        return target.append(df, properties)
    with persisted(df):
        return target.append(flatten_challenges(df), properties)
