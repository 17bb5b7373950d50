"""Ingestion of API responses and files into the bronze layer."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from matchlake.bronze.adoption import import_tables
from matchlake.bronze.backlog import (
    bronze_fetch_backlog,
    listed_match_ids,
    union_bronze_tables,
)
from matchlake.bronze.chunks import plan_chunks
from matchlake.bronze.json_files import land_json_files, read_json_arrays
from matchlake.bronze.tables import ACCOUNTS_RAW, BRONZE_TABLES, MATCH_DETAILS_RAW
from matchlake.errors import Stopped
from matchlake.plans.control import StopSignal
from matchlake.plans.extraction import UNBATCHED_LANDING, run_extraction
from matchlake.sources.feeds import API_RESPONSES
from matchlake.sources.lake import Layer
from tests.builders import (
    make_ladder_entry,
    make_bronze_row,
    make_api_response,
    write_tables,
)
from tests.compare import collect_sorted_rows

LADDER_PAGE_PATH = "/lol/league-exp/v4/entries/RANKED_SOLO_5x5/MASTER/I?page=1"
EXPECTED_BRONZE_ROWS = [
    ("accounts_raw", "a", "/riot/account/v1/accounts/by-puuid"),
    ("league_entries_raw", "a", LADDER_PAGE_PATH),
    ("league_entries_raw", "b", LADDER_PAGE_PATH),
    ("match_details_raw", "M1", "/lol/match/v5/matches"),
    ("match_ids_raw", "a", "/lol/match/v5/matches/by-puuid"),
    ("match_timelines_raw", "M1", "/lol/match/v5/matches/timeline"),
    ("summoners_raw", "b", "/lol/summoner/v4/summoners/by-puuid"),
]


@pytest.fixture
def responses(spark, tmp_path):
    endpoint_payloads = [
        ("/lol/match/v5/matches/M1/timeline", {}),
        ("/lol/match/v5/matches/M1", {}),
        ("/lol/match/v5/matches/UNLISTED", {}),
        ("/lol/match/v5/matches/by-puuid/a/ids", ["M1", "M2"]),
        ("/lol/summoner/v4/summoners/by-puuid/b", {}),
        ("/riot/account/v1/accounts/by-puuid/a", {}),
        (LADDER_PAGE_PATH, [make_ladder_entry("a"), make_ladder_entry("b")]),
    ]
    rows = [
        make_api_response(i, *response) for i, response in enumerate(endpoint_payloads)
    ]
    return Layer.open(spark, write_tables(tmp_path / "in", api_responses=rows)).read(
        API_RESPONSES
    )


def collect_bronze_rows(lake) -> list[tuple]:
    return collect_sorted_rows(
        union_bronze_tables(lake.bronze, BRONZE_TABLES),
        "table_name",
        "record_key",
        "endpoint",
    )


def test_extraction_populates_empty_lake_and_is_idempotent(lake, responses):
    run_extraction(lake, responses)
    (log_path,) = Path(lake.logs.uri).glob("*/match_details_raw.jsonl")
    start_event = json.loads(log_path.read_text().splitlines()[0])
    assert (start_event["total"], start_event["new"], start_event["skipped"]) == (
        2,
        2,
        0,
    )
    assert set(run_extraction(lake, responses).values()) == {0}
    assert collect_bronze_rows(lake) == EXPECTED_BRONZE_ROWS
    batches_df = union_bronze_tables(lake.bronze, BRONZE_TABLES).select(
        "table_name", "ingested_at"
    )
    assert batches_df.dropna().distinct().count() == len(BRONZE_TABLES)


@pytest.mark.parametrize(("steps", "rows_kept"), [(1, 2), (4, 5)])
def test_stopped_extraction_resumes_on_next_run(lake, responses, steps, rows_kept):
    with pytest.raises(Stopped):
        run_extraction(lake, responses, UNBATCHED_LANDING, StopSignal(max_steps=steps))
    assert len(collect_bronze_rows(lake)) == rows_kept
    run_extraction(lake, responses)
    assert collect_bronze_rows(lake) == EXPECTED_BRONZE_ROWS


def test_backlog_treats_missing_tables_as_empty(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        league_entries_raw=[make_bronze_row("a", {})],
        accounts_raw=[make_bronze_row("a", "")],
    )
    backlog = collect_sorted_rows(bronze_fetch_backlog(spark, data_dir))
    assert backlog == [("match_ids_raw", "a"), ("summoners_raw", "a")]


def test_listed_match_ids_ignores_non_string_elements(spark, tmp_path):
    match_ids_json = '["M1", "7", 7, null, ["M2"], {"twice": 1, "twice": 2}]'
    data_dir = write_tables(
        tmp_path, match_ids_raw=[make_bronze_row("a", match_ids_json)]
    )
    assert collect_sorted_rows(listed_match_ids(spark, data_dir)) == [
        ("7", 1),
        ("M1", 1),
    ]


def test_json_ingestion_preserves_all_fields_and_drops_records_without_key(
    lake, tmp_path
):
    account = {"puuid": " Ä ", "extra": {"deep": [1, 2.5, None, "😀"]}}
    elements = [account, account, {"puuid": None}, {}, None, 3]
    (tmp_path / "accounts_raw.json").write_text(json.dumps(elements, indent=2))
    assert land_json_files(lake.bronze, lake.root, lake.new_run()) == {
        "accounts_raw": 2
    }
    stored_df = lake.bronze.read(ACCOUNTS_RAW)
    assert stored_df.schema == ACCOUNTS_RAW.schema
    row = stored_df.first()
    assert (row.puuid, json.loads(row.raw_json), row.region) == (
        " Ä ",
        account,
        "americas",
    )


def test_json_ingestion_handles_compressed_and_empty_files(lake, tmp_path):
    (input_dir := tmp_path / "accounts_raw.json").mkdir()
    for i, content in enumerate([b'[{"puuid": "a"}]', b"[]", b""]):
        (input_dir / f"{i}.json.gz").write_bytes(gzip.compress(content))
    assert land_json_files(lake.bronze, lake.root, lake.new_run()) == {
        "accounts_raw": 1
    }


def test_json_ingestion_fails_on_truncated_file(lake, tmp_path):
    # The JSON is intentionally truncated.
    (tmp_path / "accounts_raw.json").write_text('[{"puuid": "a"}, {"pu')
    with pytest.raises(PySparkException, match="accounts_raw.json"):
        land_json_files(lake.bronze, lake.root, lake.new_run())
    assert not lake.bronze.has(ACCOUNTS_RAW)


def test_import_tables_preserves_timestamps_and_is_idempotent(spark, lake, awkward):
    original_df = Layer.open(spark, awkward).read(ACCOUNTS_RAW)
    external_df = original_df.withColumn(
        "status_code", original_df.status_code.cast("bigint")
    )
    external_df.write.parquet((lake.root / "old" / ACCOUNTS_RAW.name).uri)
    assert import_tables(lake.bronze, lake.root / "old") == {
        ACCOUNTS_RAW.name: original_df.count()
    }
    assert import_tables(lake.bronze, lake.root / "old") == {}
    assert lake.bronze.read(ACCOUNTS_RAW).schema == ACCOUNTS_RAW.schema
    assert collect_sorted_rows(lake.bronze.read(ACCOUNTS_RAW)) == collect_sorted_rows(
        original_df
    )


def test_chunks_cover_all_rows_in_order_and_split_large_batch(spark, tmp_path):
    rows = [make_bronze_row(f"M{n}", {}, day=0 if n < 60 else n) for n in range(100)]
    data_dir = write_tables(tmp_path, match_details_raw=rows)
    df = Layer.open(spark, data_dir).read(MATCH_DETAILS_RAW)
    chunks = plan_chunks(df, "match_id", chunk_rows=25)
    conditions = [chunk.condition("match_id") for chunk in chunks]
    parts = [
        collect_sorted_rows(df.filter(condition), "ingested_at", "match_id")
        for condition in conditions
    ]
    assert [len(part) for part in parts] == [chunk.rows for chunk in chunks]
    assert all(23 <= len(part) <= 27 for part in parts)
    assert all(
        earlier[-1][0] <= later[0][0] for earlier, later in zip(parts, parts[1:])
    )
    assert len({match_id for part in parts for _, match_id in part}) == 100


def test_minimum_chunk_count_is_met_when_last_batch_is_skewed(spark, tmp_path):
    rows = [make_bronze_row(f"M{n}", {}, day=n) for n in range(6)] + [
        make_bronze_row("M6", {}, day=6)
    ] * 4
    df = Layer.open(spark, write_tables(tmp_path, match_details_raw=rows)).read(
        MATCH_DETAILS_RAW
    )
    chunks = plan_chunks(df, "match_id", chunk_rows=4, at_least=3)
    assert [chunk.rows for chunk in chunks] == [4, 2, 4]


def test_large_json_array_is_split_on_element_boundaries(lake, tmp_path):
    elements = [{"puuid": f'p{n}}}"]\\', "deep": [{"n": n}, {}]} for n in range(5)]
    (tmp_path / "large.json").write_text(json.dumps(elements, indent=1))
    rows = collect_sorted_rows(
        read_json_arrays(lake.root / "large.json", whole_file_bytes=10), "raw_json"
    )
    assert (
        sorted((json.loads(text) for (text,) in rows), key=lambda e: e["puuid"])
        == elements
    )
