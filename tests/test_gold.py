"""Tests for gold tables, using small matches with hand-computed expected results."""

import pytest

from matchlake.gold.labels import match_patch_tier
from matchlake.gold.snapshots import nearest_frame_snapshots
from tests.builders import (
    make_match_detail,
    make_frame,
    make_ladder_entry,
    make_participant,
    make_bronze_row,
    make_timeline,
    write_tables,
)
from tests.compare import collect_sorted_rows


def test_nearest_frame_ties_and_tolerance(spark, tmp_path):
    timestamps = [0, 360_000, 240_000, 240_000, 720_000, 1_020_001, 1_320_001]
    frames = [make_frame(0, timestamp=timestamp) for timestamp in timestamps]
    data_dir = write_tables(
        tmp_path,
        match_timelines_raw=[make_bronze_row("M1", make_timeline("M1", frames))],
    )
    snapshots_df = nearest_frame_snapshots(spark, data_dir).filter("participant_id = 1")
    assert collect_sorted_rows(snapshots_df, "interval_min", "frame_index") == [
        (5, 2),
        (10, 4),
    ]


def test_match_tier_counts_players_with_unknown_tier(spark, tmp_path):
    ladder = [
        make_bronze_row(f"player{n}", make_ladder_entry(f"player{n}"))
        for n in range(1, 6)
    ]
    nine_player_match = make_match_detail(
        "M2", participants=[make_participant(n) for n in range(2, 11)]
    )
    details = [
        make_bronze_row("M1", make_match_detail("M1")),
        make_bronze_row("M2", nine_player_match),
    ]
    data_dir = write_tables(
        tmp_path, match_details_raw=details, league_entries_raw=ladder
    )
    assert collect_sorted_rows(match_patch_tier(spark, data_dir)) == [
        ("M1", "31.10", "MASTER", 5, 10),
        ("M2", "31.10", "UNKNOWN", 5, 9),
    ]
