"""End-to-end tests of the lake through the CLI."""

import json

import pytest
from pyspark.sql import functions as F

from matchlake.bronze.tables import LEAGUE_ENTRIES_RAW
from matchlake.cli import main
from matchlake.gold.tables import AGGREGATES
from matchlake.plans.build import count_table_rows
from matchlake.reports import REPORTS
from matchlake.sources.lake import Lake
from matchlake.streaming.matches import MATCHUP_TOTALS
from tests.builders import (
    make_api_call,
    make_match_detail,
    make_frame,
    make_ladder_entry,
    make_bronze_row,
    make_timeline,
    write_tables,
)
from tests.compare import assert_same_rows, collect_sorted_rows, get_reference_sql_rows


def write_json_files(output_dir, with_events: bool = True) -> str:
    events = [{"timestamp": 0, "type": "PAUSE_END"}] if with_events else []
    frames = [
        make_frame(0, events=events),
        *(make_frame(minute) for minute in range(1, 21)),
    ]
    records_by_table = {
        "match_details_raw": [
            make_match_detail("M1"),
            make_match_detail("M2", gameVersion="31.11.1"),
        ],
        "match_timelines_raw": [
            make_timeline("M1", frames),
            make_timeline("M2", frames),
        ],
        "league_entries_raw": [make_ladder_entry(f"player{i}") for i in range(10)],
        "summoners_raw": [{"puuid": "player1"}, {"puuid": "player2"}],
        "accounts_raw": [{"puuid": "player1"}, {"puuid": "player2"}],
    }
    for name, records in records_by_table.items():
        (output_dir / f"{name}.json").write_text(json.dumps(records))
    return str(output_dir)


@pytest.fixture(scope="module")
def tidy(spark, tmp_path_factory) -> str:
    """Build a lake from two complete matches with a smoke run and return its root path."""
    root = str(tmp_path_factory.mktemp("tidy"))
    assert (
        main(
            [
                "smoke",
                "--lake",
                root,
                write_json_files(tmp_path_factory.mktemp("files")),
            ]
        )
        == 0
    )
    return root


@pytest.fixture(scope="module")
def untidy(spark, tmp_path_factory, awkward) -> list[str]:
    """Build a lake from the edge-case tables and return the CLI options that select it."""
    options = ["--lake", str(tmp_path_factory.mktemp("untidy")), "--bronze", awkward]
    assert main(["build", *options]) == 0
    return options


def test_smoke_run_populates_all_tables(spark, tidy):
    assert dict(
        collect_sorted_rows(
            count_table_rows(Lake.at(spark, tidy)), "table_name", "row_count"
        )
    ) == {
        "matches": 2,
        "match_participants": 20,
        "match_teams": 4,
        "match_teams_bans": 20,
        "match_teams_objectives": 24,
        "match_timeline_frames": 42,
        "match_timeline_participant_frames": 420,
        "match_timeline_events": 2,
        "league_entries": 10,
        "summoners": 2,
        "accounts": 2,
        "matchup_detail": 10,
        "matchup_intervals": 40,
        "matchup_aggregates": 40,
    }


def test_smoke_run_fails_on_existing_lake_or_empty_table(tidy, tmp_path, capsys):
    input_dir = write_json_files(tmp_path, with_events=False)
    assert main(["smoke", "--lake", tidy, input_dir]) == 1
    assert "needs an empty location" in capsys.readouterr().err
    assert main(["smoke", "--lake", str(tmp_path / "lake"), input_dir]) == 1
    assert "no rows in match_timeline_events" in capsys.readouterr().err


@pytest.mark.parametrize("check", ["check-keys", "check-drift", "check-fields"])
def test_quality_checks_pass_on_clean_data_and_fail_on_dirty_data(tidy, untidy, check):
    assert main([check, "--lake", tidy]) == 0
    assert main([check, *untidy]) == 1


def test_check_gold_fails_on_empty_or_mismatched_table(
    spark, tidy, untidy, tmp_path, capsys
):
    assert main(["check-gold", *untidy]) == 0
    check_args = ["check-gold", "--lake", tidy, "--gold", str(tmp_path)]
    assert main(check_args) == 1
    assert "has no rows" in capsys.readouterr().err
    stored_df = Lake.at(spark, tidy).gold.read(AGGREGATES)
    modified_df = stored_df.withColumn(
        "sample_size", F.expr("sample_size + int(lane = 'TOP')")
    )
    Lake.at(spark, tidy, gold=str(tmp_path)).gold.table(AGGREGATES).replace(modified_df)
    assert main(check_args) == 1
    assert "'different': 2" in capsys.readouterr().err


def test_single_table_can_be_rebuilt(tidy, tmp_path, capsys):
    options = [
        "build",
        "--lake",
        tidy,
        "--gold",
        str(tmp_path),
        "--tables",
        "matchup_aggregates",
    ]
    assert main(options) == 0
    assert capsys.readouterr().out == "matchup_aggregates: 40\n"
    assert main([*options, "--silver", str(tmp_path / "absent")]) == 0
    assert capsys.readouterr().out == "matchup_aggregates: skipped\n"


def test_tables_can_be_queried_by_name(spark, tidy, tmp_path):
    query = "SELECT count(*) AS n FROM matchup_detail JOIN matches USING (match_id)"
    assert main(["sql", "--lake", tidy, query, "--output", str(tmp_path / "out")]) == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [(10,)]


def test_ingestion_and_compaction(lake, awkward, capsys):
    for command in (["land", awkward], ["land", awkward], ["update-ladder"]):
        assert main([*command, "--lake", lake.root.uri]) == 0
    ladder = lake.bronze.table(LEAGUE_ENTRIES_RAW)
    assert len(ladder.manifest().loads) == 1
    expected_count = 2 * ladder.append(ladder.read())
    capsys.readouterr()
    assert main(["compact", "--lake", lake.root.uri]) == 0
    assert (len(ladder.manifest().loads), ladder.read().count()) == (1, expected_count)
    assert "_upkeep/league_entries_raw/retired-" in capsys.readouterr().out


def test_stream_processes_backlog_in_micro_batches(lake, tmp_path):
    for match_id in ("M1", "M2"):
        batch_dir = tmp_path / "in" / "match_details_raw" / match_id
        write_tables(
            batch_dir,
            match_details_raw=[make_bronze_row(match_id, make_match_detail(match_id))],
        )
    options = ["--lake", lake.root.uri, "--max-bytes", "1"]
    assert main(["stream", "totals", str(tmp_path / "in"), *options]) == 0
    assert len(MATCHUP_TOTALS.changes(lake).manifest().loads) == 2
    assert collect_sorted_rows(MATCHUP_TOTALS.read(lake), "games") == [(2,)] * 5


def test_live_view_can_be_queried_by_name(spark, lake, tmp_path):
    write_tables(
        tmp_path / "in" / "api_calls",
        api_calls=[make_api_call(1, 0), make_api_call(2, 1)],
    )
    lake_args = ["--lake", lake.root.uri]
    output = str(tmp_path / "out")
    assert (
        main(
            [
                "stream",
                "rates",
                str(tmp_path / "in"),
                "--max-delay",
                "1 day",
                *lake_args,
            ]
        )
        == 0
    )
    assert (
        main(["sql", "SELECT calls FROM rate_windows", "--output", output, *lake_args])
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output)) == [(2,), (2,)]


@pytest.mark.parametrize(
    "name",
    ["kill_gold_context", "kill_heatmap", "keystone_win_rates"],
)
def test_reports_from_stored_silver_match_reference_sql(
    spark, untidy, awkward, tmp_path, name
):
    source_args = ["--from-silver", f"{untidy[1]}/silver"]
    assert main(["report", name, *source_args, "--output", str(tmp_path / "out")]) == 0
    actual = spark.read.parquet(str(tmp_path / "out")).toArrow().to_pylist()
    assert_same_rows(actual, get_reference_sql_rows(awkward, name))


def test_all_reports_have_docstrings():
    assert all(report.__doc__ for report in REPORTS.values())
