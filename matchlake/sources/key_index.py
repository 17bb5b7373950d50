"""Index for looking up a batch's keys without scanning a table with hundreds of rows per key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchlake.operators.joins import broadcast_if_small
from matchlake.sources.table import LOAD_COLUMN, Table

_LAST_INDEXED_LOAD_KEY = "last_indexed_load"


def find_loads_with_keys(table: Table, keys_df: DataFrame, key_count: int) -> set[int]:
    """Return the ids of the loads in an existing `table` that contain any key in `keys_df`.

    The lookup uses a narrow index table of distinct keys per load. The index is updated here
    incrementally, so each load is indexed once, regardless of which job wrote it.
    """
    index = Table(table.upkeep / f"loads_by_{'_'.join(keys_df.columns)}")
    manifest = table.manifest()
    last_indexed = index.manifest().notes.get(_LAST_INDEXED_LOAD_KEY, -1)
    if last_indexed < manifest.last:
        unindexed_df = table.read(
            range(last_indexed + 1, manifest.last + 1), numbered=True
        )
        write_index = index.replace if last_indexed < manifest.first else index.append
        write_index(
            unindexed_df.selectExpr(
                *keys_df.columns, f"{LOAD_COLUMN} AS held_in"
            ).distinct(),
            {_LAST_INDEXED_LOAD_KEY: manifest.last},
        )
    matched_df = index.read().join(
        broadcast_if_small(keys_df, key_count), keys_df.columns, "left_semi"
    )
    return {row.held_in for row in matched_df.select("held_in").distinct().collect()}
