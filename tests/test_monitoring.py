"""Tests for rate-limit windows and log queries, using handwritten rows."""

from datetime import timedelta

from matchlake.monitoring.rate_limits import rate_app_sliding_usage, rate_header_usage
from matchlake.monitoring.run_logs import (
    filter_incidents,
    read_log_lines,
    run_log_summary,
)
from tests.builders import (
    START_TIME,
    make_api_call,
    make_log_entry,
    make_log_line,
    write_tables,
)
from tests.compare import collect_sorted_rows


def test_sixteenth_call_within_one_second_is_flagged_near_limit(spark, tmp_path):
    calls = [make_api_call(n, 119.5) for n in range(15)] + [
        make_api_call(15, 120.499999),
        make_api_call(16, 120.5),
    ]
    usage_df = rate_app_sliding_usage(
        spark, write_tables(tmp_path, api_calls=calls * 2)
    )
    assert collect_sorted_rows(
        usage_df, "call_id", "calls_1s", "calls_120s", "near_limit"
    )[14:] == [
        (14, 15, 15, False),
        (15, 16, 16, True),
        (16, 2, 17, False),
    ]


def test_malformed_usage_count_shifts_subsequent_counts(spark, tmp_path):
    calls = [make_api_call(1, 0, app_limit="20:1,100:120", app_count="x:1,30:120")]
    usage_df = rate_header_usage(spark, write_tables(tmp_path, api_calls=calls))
    assert collect_sorted_rows(usage_df, "window_no", "used", "usage") == [
        (1, 30, 1.5),
        (2, 0, 0.0),
    ]


def test_filters_incidents_by_severity_endpoint_and_time_range(spark, tmp_path):
    entries = [
        make_log_entry(0, severity="ERROR", endpoint="/a"),
        make_log_entry(10, severity="WARNING", endpoint="/a"),
        make_log_entry(20, severity="ERROR", endpoint="/b"),
        make_log_entry(10),
    ]
    data_dir = write_tables(
        tmp_path, run_log_lines=[make_log_line(n, e) for n, e in enumerate(entries)]
    )

    def get_incident_line_ids(**filters) -> list[int]:
        return [
            n
            for n, in collect_sorted_rows(
                filter_incidents(read_log_lines(spark, data_dir), **filters), "line_id"
            )
        ]

    assert get_incident_line_ids(severities=["ERROR"]) == [0, 2]
    assert get_incident_line_ids(endpoint="/a") == [0, 1]
    assert get_incident_line_ids(
        since=START_TIME + timedelta(seconds=10),
        until=START_TIME + timedelta(seconds=20),
    ) == [1]


def test_lake_run_logs_are_queryable(spark, lake):
    log = lake.new_run()
    with log.stage("done"):
        log.info("done", "batch_written", batch=5)
    log.info("open", "stage_start")
    log.warning("open", "input_absent")
    summary_df = run_log_summary(spark, lake.logs.uri).filter("first_ts <= last_ts")
    metric_columns = ("lines", "warnings", "rows_written", "unfinished_stages")
    assert collect_sorted_rows(summary_df, *metric_columns) == [
        (2, 1, 0, 1),
        (3, 0, 5, 0),
    ]
    warnings_df = filter_incidents(read_log_lines(spark, lake.logs.uri))
    assert collect_sorted_rows(warnings_df, "run_id", "asset_name") == [
        (log.run_id, "open")
    ]
