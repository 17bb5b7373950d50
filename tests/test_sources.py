"""Tests for table storage, scratch directories and run logs."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from matchlake.errors import MissingInput
from matchlake.session import configure
from matchlake.sources.lake import Layer
from matchlake.sources.location import Location, create_scratch_location
from matchlake.sources.run_log import REQUIRED_FIELDS
from matchlake.sources.table import Table
from tests.compare import collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(Location(spark, str(tmp_path / "numbers")), spark.range(0).schema)


def ids(table: Table) -> list[int]:
    return [row[0] for row in collect_sorted_rows(table.read(), "id")]


def test_missing_table_reads_as_empty_only_with_schema(table):
    assert not table.exists()
    assert table.read().dtypes == [("id", "bigint")]
    assert ids(table) == []
    with pytest.raises(MissingInput):
        Table(table.location).read()


def test_opening_missing_layer_raises(spark, tmp_path):
    with pytest.raises(MissingInput):
        Layer.open(spark, str(tmp_path / "misspelt"))


def test_appends_accumulate_after_last_replace(spark, table):
    assert table.append(spark.range(2)) == 2
    table.replace(table.read().selectExpr("id + 10 AS id"))
    snapshot_df = table.read()
    table.append(spark.range(5, 6), {"added": "five"})
    assert ids(table) == [5, 10, 11]
    assert table.manifest().notes == {"added": "five"}
    assert collect_sorted_rows(snapshot_df) == [(10,), (11,)]


def test_direct_parquet_read_returns_only_current_rows(spark, table):
    for start in (0, 10, 20):
        table.replace(spark.range(start, start + 2))
    assert collect_sorted_rows(spark.read.parquet(table.location.uri), "id") == [
        (20,),
        (21,),
    ]


def test_empty_append_does_not_commit_load(spark, table):
    table.append(spark.range(1))
    table.append(spark.range(0))
    assert len(table.manifest().loads) == 1


def test_keep_if_empty_preserves_existing_rows(spark, table):
    table.replace(spark.range(0), keep_if_empty=True)
    assert table.exists()
    table.replace(spark.range(2))
    table.replace(spark.range(0), keep_if_empty=True)
    assert ids(table) == [0, 1]


def test_failed_write_does_not_affect_reads_or_later_writes(spark, table):
    table.append(spark.range(1))
    with pytest.raises(PySparkException, match="bad row"):
        table.replace(
            spark.range(100).selectExpr("IF(id = 99, raise_error('bad row'), id) AS id")
        )
    orphaned_staging_dir = table.upkeep / "draft-interrupted"
    spark.range(50, 60).write.parquet(orphaned_staging_dir.uri)
    table.append(spark.range(1, 2))
    assert ids(table) == [0, 1]
    assert orphaned_staging_dir.uri in table.unused_folders()


def test_insert_absent_is_idempotent(spark, table):
    inserted_counts = [
        table.insert_absent(spark.range(size), ["id"]) for size in (2, 2, 0, 3)
    ]
    assert inserted_counts == [2, 0, 0, 1]
    assert ids(table) == [0, 1, 2]


def test_working_copy_does_not_modify_base_table(spark, table, tmp_path):
    spark.range(1).write.parquet(f"{table.location}.parquet")
    table.append(spark.range(1, 2))
    working_copy = Table(Location(spark, str(tmp_path / "copy")), base=table)
    working_copy.insert_absent(spark.range(3), ["id"])
    assert (ids(table), ids(working_copy)) == ([0, 1], [0, 1, 2])


def test_compaction_preserves_rows_and_manifest_notes(spark, table):
    for start in range(3):
        table.append(spark.range(start, start + 1), {str(start): start})
    assert table.compact() == 3
    assert table.manifest().notes == {"0": 0, "1": 1, "2": 2}
    assert (len(table.manifest().loads), ids(table)) == (1, [0, 1, 2])
    (previous_version_uri,) = table.unused_folders()
    assert collect_sorted_rows(
        spark.read.parquet(previous_version_uri), "id", "load"
    ) == [(0, 1), (1, 2), (2, 3)]


def test_null_type_column_reads_as_string_until_typed_append(spark, table):
    table.append(spark.sql("SELECT 1L AS id, NULL AS extra"))
    assert dict(table.read().dtypes)["extra"] == "string"
    table.append(spark.sql("SELECT 2L AS id, 0.5D AS extra"))
    assert collect_sorted_rows(table.read()) == [(1, None), (2, 0.5)]


def test_scratch_locations_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_location(spark)
    second = create_scratch_location(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first.uri != second.uri
    assert (
        first.uri.startswith(checkpoint_dir) and first.exists() and not first.children()
    )


def test_configure_preserves_user_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    assert configure(session).conf.get("spark.sql.files.maxPartitionBytes") == "1g"


def test_failed_stage_logs_start_and_error_events(lake):
    log = lake.new_run()
    log_path = Path(lake.logs.uri) / log.run_id / "asset.jsonl"
    with pytest.raises(ValueError, match="went wrong"), log.stage(
        "asset", endpoint="/x"
    ):
        assert "stage_start" in log_path.read_text()
        raise ValueError("went wrong")
    start, failure = map(json.loads, log_path.read_text().splitlines())
    assert all(
        type(event[field]) is str
        for event in (start, failure)
        for field in REQUIRED_FIELDS
    )
    assert (start["event_type"], start["endpoint"]) == ("stage_start", "/x")
    assert (failure["severity"], failure["message"]) == ("ERROR", "went wrong")
