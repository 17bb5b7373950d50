"""Tests for loading silver tables."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from matchlake.bronze.tables import LEAGUE_ENTRIES_RAW
from matchlake.errors import Stopped
from matchlake.functions.text import to_snake_case
from matchlake.plans.control import StopSignal
from matchlake.plans.replay import TEAM_FEATS, backfill_fields
from matchlake.plans.silver_load import load_silver
from matchlake.plans.silver_trials import silver_match_participants
from matchlake.silver.catalog import MATCH_TABLES, SILVER_TABLES, TIMELINE_TABLES
from matchlake.silver.current_ladder import CURRENT_LADDER, upsert_ladder
from matchlake.silver.matches import MATCHES, TEAMS
from matchlake.silver.participants import PARTICIPANTS, SCALAR_TYPES
from matchlake.silver.players import ACCOUNTS, LEAGUE_ENTRIES
from matchlake.silver.readers import ParsedSilverReader, open_silver
from tests.brute_force import get_deduplicated_participants
from tests.builders import (
    INPUT_TABLES,
    make_match_detail,
    make_ladder_entry,
    make_participant,
    make_bronze_row,
    make_team,
    write_tables,
)
from tests.compare import assert_same_rows, assert_same_table, collect_sorted_rows

COMPATIBLE_PYTHON_TYPES = {
    "long": (int,),
    "double": (int, float),
    "boolean": (bool,),
    "string": (str,),
}


def get_added_row_counts(outcomes) -> list[int]:
    return [outcome.rows for outcome in outcomes.values()]


def make_match_row_with_challenges(match_id: str, *challenges: dict | None) -> dict:
    participants = [
        make_participant(n, challenges=value) for n, value in enumerate(challenges, 1)
    ]
    return make_bronze_row(
        match_id, make_match_detail(match_id, participants=participants)
    )


def test_column_counts():
    assert len(SCALAR_TYPES) == 143
    assert [len(table.columns) for table in SILVER_TABLES] == [
        16,
        148,
        3,
        4,
        5,
        3,
        50,
        8,
        12,
        4,
        3,
    ]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_participants_match_python_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    participants_df = silver_match_participants(spark, data_dir)
    challenge_dtypes = {
        name: dtype
        for name, dtype in participants_df.dtypes
        if name.startswith("challenges_")
    }

    def build_expected_row(match_id: str, participant: dict) -> dict:
        row = {"match_id": match_id} | dict.fromkeys(challenge_dtypes)
        for field, data_type in SCALAR_TYPES.items():
            value = participant.get(field)
            row[to_snake_case(field)] = (
                value
                if type(value) in COMPATIBLE_PYTHON_TYPES[data_type.typeName()]
                else None
            )
        for field in ("perks", "missions", "PlayerBehavior"):
            value = participant.get(field)
            row[f"{to_snake_case(field)}_json"] = (
                None if value is None else json.dumps(value)
            )
        for key, value in (participant.get("challenges") or {}).items():
            name = f"challenges_{to_snake_case(key)}"
            should_serialize = challenge_dtypes[name] == "string" and not isinstance(
                value, str | None
            )
            row[name] = (
                json.dumps(value, separators=(",", ":")) if should_serialize else value
            )
        return row

    expected = [
        build_expected_row(key[0], participant)
        for key, participant in get_deduplicated_participants(data_dir).items()
    ]
    assert_same_rows(participants_df.toArrow().to_pylist(), expected)


def test_incremental_load_inserts_new_matches_without_updating_existing(lake, tmp_path):
    first_batch = [
        make_bronze_row(match_id, make_match_detail(match_id))
        for match_id in ("M1", "M2")
    ]
    write_tables(tmp_path / "bronze", match_details_raw=first_batch)
    assert get_added_row_counts(load_silver(lake, MATCH_TABLES)) == [2, 20, 4, 20, 24]
    second_batch = [
        make_bronze_row("M3", make_match_detail("M3"), day=1),
        make_bronze_row("M1", make_match_detail("M1", queueId=1), day=1),
    ]
    write_tables(tmp_path / "bronze", match_details_raw=first_batch + second_batch)
    assert get_added_row_counts(load_silver(lake, MATCH_TABLES)) == [1, 10, 2, 10, 12]
    assert collect_sorted_rows(lake.silver.read(MATCHES), "queue_id") == [(420,)] * 3
    assert len(lake.silver.read(PARTICIPANTS).columns) == 147


def test_empty_bronze_creates_empty_tables_with_declared_schema(lake, tmp_path):
    write_tables(tmp_path / "bronze", **dict.fromkeys(INPUT_TABLES, []))
    assert set(get_added_row_counts(load_silver(lake, chunk_rows=10))) == {0}
    for table in SILVER_TABLES:
        expected_fields = [
            field for field in table.schema if field.name != "challenges_json"
        ]
        assert lake.silver.has(table)
        assert lake.silver.read(table).schema.fields == expected_fields


def test_missing_bronze_table_is_skipped_with_warning(lake, tmp_path):
    write_tables(
        tmp_path / "bronze",
        league_entries_raw=[make_bronze_row("a", make_ladder_entry("a"))],
    )
    outcomes = load_silver(lake, [LEAGUE_ENTRIES, ACCOUNTS])
    assert [(o.rows, o.skipped) for o in outcomes.values()] == [(1, False), (0, True)]
    assert not lake.silver.has(ACCOUNTS)
    (log_file,) = Path(lake.logs.uri).glob("*/accounts.jsonl")
    assert json.loads(log_file.read_text())["severity"] == "WARNING"


def test_strict_load_fails_only_on_unparseable_number(lake, tmp_path):
    valid_row = make_bronze_row("a", make_ladder_entry("a", wins="7", losses=None))
    write_tables(tmp_path / "bronze", league_entries_raw=[valid_row])
    assert get_added_row_counts(load_silver(lake, [LEAGUE_ENTRIES], strict=True)) == [1]
    write_tables(
        tmp_path / "bronze",
        league_entries_raw=[make_bronze_row("b", make_ladder_entry("b", wins=12.5))],
    )
    with pytest.raises(PySparkException, match="unreadable number in wins: 12.5"):
        load_silver(lake, [LEAGUE_ENTRIES], strict=True)
    assert collect_sorted_rows(lake.silver.read(LEAGUE_ENTRIES), "puuid", "wins") == [
        ("a", 7)
    ]


def test_schema_evolution_adds_and_widens_challenge_columns(lake, tmp_path):
    bronze_rows = [
        make_match_row_with_challenges("M1", {"kda": 2, "late": None}, None),
        make_match_row_with_challenges("M2", {"kda": 2.5, "late": [1], "newKey": True}),
    ]
    for row in bronze_rows:
        write_tables(tmp_path / "bronze", match_details_raw=[row])
        load_silver(lake, [PARTICIPANTS])
    columns = ("challenges_kda", "challenges_late", "challenges_new_key")
    silver_rows = collect_sorted_rows(lake.silver.read(PARTICIPANTS), *columns)
    assert silver_rows == [(None, None, None), (2.0, None, None), (2.5, [1], True)]


def test_hundreds_of_challenge_keys_are_flattened_to_columns(spark, tmp_path):
    challenges = {f"key{n}": n for n in range(300)}
    data_dir = write_tables(
        tmp_path, match_details_raw=[make_match_row_with_challenges("M1", challenges)]
    )
    row = silver_match_participants(spark, data_dir).first()
    assert {key: row[f"challenges_{key}"] for key in challenges} == challenges


def test_thousands_of_challenge_keys_leave_other_matches_intact(spark, tmp_path):
    challenges = {f"key{n}": n for n in range(2001)}
    details = [
        make_match_row_with_challenges("M1", challenges),
        make_match_row_with_challenges("M2", {"kda": 2}),
    ]
    participants_df = silver_match_participants(
        spark, write_tables(tmp_path, match_details_raw=details)
    )
    wide_row, regular_row = sorted(
        participants_df.toArrow().to_pylist(), key=lambda row: row["match_id"]
    )
    assert {key: wide_row[f"challenges_{key}"] for key in challenges} == challenges
    assert regular_row["challenges_kda"] == 2


def test_late_arriving_row_reprocesses_only_affected_chunk(lake, tmp_path):
    rows = [
        make_bronze_row(f"p{day}", make_ladder_entry(f"p{day}"), day=day)
        for day in range(6)
    ]
    write_tables(tmp_path / "bronze", league_entries_raw=rows)
    load_silver(lake, [LEAGUE_ENTRIES], chunk_rows=2)
    late_row = make_bronze_row("late", make_ladder_entry("late"), day=0.5)
    write_tables(tmp_path / "bronze", league_entries_raw=[*rows, late_row])
    assert get_added_row_counts(
        load_silver(lake, [LEAGUE_ENTRIES], chunk_rows=3, stop=StopSignal(1))
    ) == [1]
    assert get_added_row_counts(
        load_silver(lake, [LEAGUE_ENTRIES], chunk_rows=3, stop=StopSignal(0))
    ) == [0]
    assert len(lake.silver.table(LEAGUE_ENTRIES).manifest().loads) == 4


@pytest.mark.parametrize(("chunk_rows", "steps"), [(14, 5), (1000, 1)])
def test_resumed_chunked_load_matches_single_pass_result(
    lake, awkward, tmp_path, chunk_rows, steps
):
    (tmp_path / "bronze").symlink_to(awkward)
    with pytest.raises(Stopped):
        load_silver(
            lake, TIMELINE_TABLES, chunk_rows=chunk_rows, stop=StopSignal(steps)
        )
    load_silver(lake, TIMELINE_TABLES, chunk_rows=chunk_rows)
    for table in TIMELINE_TABLES:
        expected_df = ParsedSilverReader(lake.bronze).read(table)
        assert_same_table(lake.silver.read(table).toArrow(), expected_df.toArrow())
    immediate_stop = StopSignal(max_steps=0)
    rerun_outcomes = load_silver(
        lake, TIMELINE_TABLES, chunk_rows=chunk_rows, stop=immediate_stop
    )
    assert get_added_row_counts(rerun_outcomes) == [0, 0, 0]


def test_backfill_is_idempotent(lake, tmp_path):
    teams = [make_team(100, feats={"FIRST_BLOOD": {"featState": 3}}), make_team(200)]
    write_tables(
        tmp_path / "bronze",
        match_details_raw=[make_bronze_row("M1", make_match_detail("M1", teams=teams))],
    )
    load_silver(lake, [TEAMS])
    for _ in range(2):
        backfill_fields(lake, TEAMS, TEAM_FEATS)
        assert collect_sorted_rows(lake.silver.read(TEAMS)) == [
            ("M1", 100, True, None, 3, None),
            ("M1", 200, False, None, None, None),
        ]


def test_ladder_upsert_is_idempotent_and_atomic(lake, awkward, tmp_path):
    (tmp_path / "bronze").symlink_to(awkward)
    raw_df = lake.bronze.read(LEAGUE_ENTRIES_RAW)
    upsert_ladder(lake, raw_df)
    assert CURRENT_LADDER.changes(lake).read().schema == CURRENT_LADDER.schema
    rows_before = collect_sorted_rows(CURRENT_LADDER.read(lake))
    upsert_ladder(lake, raw_df.filter("region = 'kr'"))
    with pytest.raises(PySparkException, match="lost input"):
        upsert_ladder(
            lake, raw_df.filter("IF(region = 'kr', raise_error('lost input'), true)")
        )
    assert collect_sorted_rows(CURRENT_LADDER.read(lake)) == rows_before


def test_silver_reader_ignores_empty_table_dir_and_json_with_trailing_text(
    spark, tmp_path
):
    # The second JSON document is intentionally malformed.
    accounts = [
        make_bronze_row("a", {"puuid": "a"}),
        make_bronze_row("b", '{"puuid":"b"}],"x":['),
    ]
    data_dir = write_tables(tmp_path, accounts_raw=accounts)
    (tmp_path / ACCOUNTS.name).mkdir()
    assert collect_sorted_rows(
        open_silver(spark, data_dir).read(ACCOUNTS), "puuid"
    ) == [("a",)]
