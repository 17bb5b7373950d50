"""End-to-end tests for refreshes and stopped, killed or failed runs on a two-match dataset."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchlake.reports import REPORTS
from tests.builders import (
    make_match_detail,
    make_ladder_entry,
    make_bronze_row,
    make_api_response,
    make_timeline,
    write_tables,
)

TRIALS = (
    "publish_open_tables",
    "refresh_all_from_responses",
    "killed_run_post_mortem",
    "bronze_configured_run",
)
LADDER_PATH_TEMPLATE = "/lol/league-exp/v4/entries/RANKED_SOLO_5x5/{}/I?page=1"


@pytest.fixture(scope="module")
def outcome(spark, tmp_path_factory):
    """Yield a function that returns a trial's report rows for one table.

    M1 is from March and M2 is from April. M3 has an API response that has not been ingested yet.
    """
    day_offsets = {"M1": 0, "M2": 40}
    data_dir = write_tables(
        tmp_path_factory.mktemp("trials"),
        match_details_raw=[
            make_bronze_row(key, make_match_detail(key), day)
            for key, day in day_offsets.items()
        ],
        match_timelines_raw=[
            make_bronze_row(key, make_timeline(key), day)
            for key, day in day_offsets.items()
        ],
        league_entries_raw=[make_bronze_row("player1", make_ladder_entry("player1"))],
        accounts_raw=[make_bronze_row("player1", {"puuid": "player1"})],
        summoners_raw=[make_bronze_row("player1", {"puuid": "player1"})],
        match_ids_raw=[make_bronze_row("player1", ["M1", "M2"])],
        api_responses=[
            make_api_response(
                1, LADDER_PATH_TEMPLATE.format("MASTER"), [make_ladder_entry("player2")]
            ),
            make_api_response(
                2,
                LADDER_PATH_TEMPLATE.format("GOLD"),
                [make_ladder_entry("player3", tier="GOLD")],
            ),
            make_api_response(3, "/lol/match/v5/matches/by-puuid/player2/ids", ["M3"]),
            make_api_response(4, "/lol/match/v5/matches/M3", make_match_detail("M3")),
        ],
    )

    def run_trial(name: str) -> list[dict]:
        return REPORTS[name](spark, data_dir).toArrow().to_pylist()

    with ThreadPoolExecutor(len(TRIALS)) as pool:
        futures = {name: pool.submit(run_trial, name) for name in TRIALS}
        yield lambda name, table: [
            r for r in futures[name].result() if r["table_name"] == table
        ]


def test_direct_reads_return_single_version_after_rebuilds_and_failure(outcome):
    for table, rows_per_match in {
        "matches": 1,
        "matchup_detail": 5,
        "matchup_intervals": 20,
    }.items():
        counts_by_build = {
            r["build_no"]: r["row_count"] for r in outcome("publish_open_tables", table)
        }
        assert counts_by_build == {
            1: rows_per_match,
            2: 2 * rows_per_match,
            3: 2 * rows_per_match,
        }


@pytest.mark.parametrize(
    ("table", "before", "after"),
    [
        ("league_entries", 1, 3),
        ("matchup_detail", 10, 15),
        ("match_timeline_frames", 42, 42),
    ],
)
def test_refresh_propagates_new_responses_to_gold(outcome, table, before, after):
    (row,) = outcome("refresh_all_from_responses", table)
    assert (row["rows_before"], row["rows_after"]) == (before, after)


def test_killed_run_logs_identify_unfinished_stage(outcome):
    def get_status_by_run(table: str) -> dict[int, str]:
        return {
            row["run_no"]: row["status"]
            for row in outcome("killed_run_post_mortem", table)
        }

    assert get_status_by_run("matches") == {1: "complete", 2: "complete"}
    assert get_status_by_run("matchup_intervals") == {1: "unfinished", 2: "complete"}


def test_next_run_resumes_stopped_ingestion_of_configured_tiers(outcome):
    def get_ingestion_counts(table: str) -> tuple[int, int, int]:
        (row,) = outcome("bronze_configured_run", table)
        return row["rows_at_stop"], row["rows_added"], row["keys_missing"]

    assert get_ingestion_counts("league_entries_raw") == (1, 1, 0)
    assert get_ingestion_counts("match_details_raw") == (0, 1, 0)
    assert get_ingestion_counts("match_timelines_raw") == (0, 0, 1)
