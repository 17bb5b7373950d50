"""Tests for streaming crash recovery, restarts and replay."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from matchlake.bronze.tables import ACCOUNTS_RAW, MATCH_DETAILS_RAW
from matchlake.silver.catalog import MATCH_TABLES
from matchlake.silver.participants import PARTICIPANTS
from matchlake.sources.feeds import API_CALLS, API_RESPONSES
from matchlake.sources.table import Table
from matchlake.streaming.inbox import Inbox, run_available_now
from matchlake.streaming.matches import MATCHUP_TOTALS, silver_writer, totals_writer
from matchlake.streaming.monitors import RATE_WINDOWS, rate_writer
from matchlake.streaming.responses import landing_writer, stream_bronze_landing
from tests.builders import (
    make_api_call,
    make_match_detail,
    make_participant,
    make_bronze_row,
    make_api_response,
    write_tables,
)
from tests.compare import sort_rows, collect_sorted_rows, get_reference_sql_rows


@pytest.fixture
def arrive(lake, tmp_path):
    """Return a helper that writes rows to the inbox and returns a streaming DataFrame over it."""

    def write_to_inbox(table_spec, rows: list[dict]):
        batch_number = len(list(tmp_path.glob("inbox/*")))
        write_tables(tmp_path / "inbox" / str(batch_number), **{table_spec.name: rows})
        return Inbox(lake.root / "inbox", table_spec).stream()

    return write_to_inbox


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that runs a writer and fails it before or after an append to a given table."""

    def run_with_failure(writer, table_name: str, after_append: bool) -> None:
        original_append = Table.append

        def failing_append(table: Table, *args) -> int:
            is_target = table.location.uri.endswith(table_name)
            row_count = (
                original_append(table, *args) if after_append or not is_target else 0
            )
            if is_target:
                raise OSError("made-up crash")
            return row_count

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "append", failing_append)
            run_available_now(writer)

    return run_with_failure


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_each_key_with_accepted_response_is_ingested_once(spark, request, data):
    data_dir = request.getfixturevalue(data)
    responses = get_reference_sql_rows(data_dir, "first_answers")
    expected = [
        (response["table_name"], response["record_key"], 1) for response in responses
    ]
    assert [
        row[:3] for row in collect_sorted_rows(stream_bronze_landing(spark, data_dir))
    ] == sort_rows(expected)


def test_landing_recovers_from_crash_and_ignores_late_duplicate(lake, arrive, crash):
    format_path = ACCOUNTS_RAW.request.format
    stream = arrive(
        API_RESPONSES, [make_api_response(1, format_path(key="a"), ' {"first": 1} ')]
    )
    crash(landing_writer(stream, lake), ACCOUNTS_RAW.name, after_append=True)
    stream = arrive(
        API_RESPONSES,
        [make_api_response(n, format_path(key=k), {}) for n, k in enumerate("ab", 2)],
    )
    run_available_now(landing_writer(stream, lake))
    stored_rows = collect_sorted_rows(
        lake.bronze.read(ACCOUNTS_RAW), "puuid", "raw_json"
    )
    assert stored_rows == [("a", ' {"first": 1} '), ("b", "{}")]


def test_silver_is_idempotent_after_crash_and_replay_without_checkpoint(
    lake, arrive, crash
):
    stream = arrive(MATCH_DETAILS_RAW, [make_bronze_row("M1", make_match_detail("M1"))])
    crash(silver_writer(stream, lake), "match_teams", after_append=False)
    match_with_new_field = make_match_detail(
        "M2", participants=[make_participant(1, challenges={"lateKey": 3})]
    )
    stream = arrive(
        MATCH_DETAILS_RAW, [make_bronze_row("M2", match_with_new_field, day=1)]
    )
    run_available_now(silver_writer(stream, lake))
    run_available_now(
        silver_writer(stream, replace(lake, root=lake.root / "no_progress"))
    )
    assert [lake.silver.read(table).count() for table in MATCH_TABLES] == [
        2,
        11,
        4,
        20,
        24,
    ]
    assert collect_sorted_rows(lake.silver.read(PARTICIPANTS), "challenges_late_key")[
        -2:
    ] == [(None,), (3,)]


@pytest.mark.parametrize("after_append", [False, True])
def test_totals_count_each_match_once_after_crash(lake, arrive, crash, after_append):
    stream = arrive(
        MATCH_DETAILS_RAW, [make_bronze_row("M1", make_match_detail("M1"))] * 2
    )
    crash(totals_writer(stream, lake), MATCHUP_TOTALS.name, after_append)
    stream = arrive(
        MATCH_DETAILS_RAW,
        [make_bronze_row(key, make_match_detail(key), day=1) for key in ("M1", "M2")],
    )
    run_available_now(totals_writer(stream, lake))
    assert (
        collect_sorted_rows(MATCHUP_TOTALS.read(lake), "games", "decided", "wins_a")
        == [(2, 2, 2)] * 5
    )


def test_windows_count_late_and_duplicate_calls_once_after_crash(lake, arrive, crash):
    stream = arrive(API_CALLS, [make_api_call(1, 90_000), make_api_call(2, 0)])
    crash(rate_writer(stream, lake), RATE_WINDOWS.name, after_append=True)
    stream = arrive(
        API_CALLS, [make_api_call(2, 0), make_api_call(3, 59, status_code=429)]
    )
    run_available_now(rate_writer(stream, lake))
    assert RATE_WINDOWS.compact(lake) == 4
    assert collect_sorted_rows(RATE_WINDOWS.read(lake), "calls", "rejected") == [
        (1, 0),
        (1, 0),
        (2, 1),
        (2, 1),
    ]


def test_watermark_drops_late_calls(lake, arrive):
    for calls in (
        [make_api_call(1, 90_000)],
        [make_api_call(2, 90_001)],
        [make_api_call(3, 0)],
    ):
        run_available_now(
            rate_writer(arrive(API_CALLS, calls), lake, max_delay="1 hour")
        )
    assert collect_sorted_rows(RATE_WINDOWS.read(lake), "calls") == [(2,), (2,)]
