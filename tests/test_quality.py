"""Tests for profiling and schema drift (against brute-force results) and validation failures."""

import json
from collections import Counter, defaultdict

import pytest

from matchlake.bronze.tables import BRONZE_TABLES
from matchlake.errors import CheckFailed
from matchlake.quality.drift import schema_drift_report
from matchlake.quality.profile import json_field_profile
from matchlake.quality.required_fields import check_required_fields
from matchlake.silver.participants import NESTED_FIELDS, SCALAR_TYPES
from matchlake.sources.table import Table
from tests.brute_force import (
    get_json_type,
    get_deduplicated_participants,
    get_patches_by_match,
    iter_valid_documents,
)
from tests.builders import (
    make_match_detail,
    make_frame,
    make_bronze_row,
    make_team,
    make_timeline,
    write_tables,
)
from tests.compare import sort_rows, collect_sorted_rows


def walk_json(value: object, path: str = "$"):
    yield path, value
    if isinstance(value, list):
        for element in value:
            yield from walk_json(element, f"{path}[]")
    if isinstance(value, dict):
        for name, member in value.items():
            segment = "*" if path.endswith(".participantFrames") else name
            yield from walk_json(member, f"{path}.{segment}")


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_field_profile(spark, request, data):
    data_dir = request.getfixturevalue(data)
    values = defaultdict(list)
    document_counts = Counter()
    for table in BRONZE_TABLES:
        for document in iter_valid_documents(data_dir, table.name):
            occurrences = [
                ((table.name, path, get_json_type(v)), v)
                for path, v in walk_json(document)
            ]
            document_counts.update({key for key, _ in occurrences})
            for key, value in occurrences:
                values[key].append(value)
    profile = collect_sorted_rows(json_field_profile(spark, data_dir))
    expected = sort_rows(
        (*key, len(occurrences), document_counts[key])
        for key, occurrences in values.items()
    )
    assert [row[:5] for row in profile] == expected
    for table_name, path, json_type, _, _, example in profile:
        if json_type in ("object", "array", "null"):
            assert example is None
        else:
            value = example if json_type == "string" else json.loads(example)
            assert value in values[table_name, path, json_type]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_drift_report(spark, request, data):
    data_dir = request.getfixturevalue(data)
    patches_by_match = get_patches_by_match(data_dir)
    participants_by_patch = defaultdict(list)
    for (match_id, _), participant in get_deduplicated_participants(data_dir).items():
        participants_by_patch[patches_by_match[match_id]].append(participant)

    def classify_field(field: str, participants: list[dict]) -> tuple:
        json_types = [
            get_json_type(participant.get(field)) for participant in participants
        ]
        null_rate = json_types.count("null") / len(json_types)
        if field not in SCALAR_TYPES:
            return null_rate, 0, "drop"
        declared_type = SCALAR_TYPES[field].typeName()
        expected_type = (
            "number" if declared_type in ("long", "double") else declared_type
        )
        mismatch_count = sum(
            json_type not in ("null", expected_type) for json_type in json_types
        )
        return (
            null_rate,
            mismatch_count,
            "fail" if mismatch_count else "warn" if null_rate > 0.95 else "keep",
        )

    expected_rows = sort_rows(
        (patch, field, len(participants), *classify_field(field, participants))
        for patch, participants in participants_by_patch.items()
        for field in set(SCALAR_TYPES).union(*participants) - set(NESTED_FIELDS)
    )
    assert collect_sorted_rows(schema_drift_report(spark, data_dir)) == expected_rows


def test_invalid_documents_are_quarantined_with_reason(lake, tmp_path):
    # One JSON document is intentionally truncated.
    details = [
        make_bronze_row(
            "FINE",
            make_match_detail(
                "FINE", teams=[make_team(100, bans="mistyped", win=3)], participants=[]
            ),
        ),
        make_bronze_row("CUT", '{"metadata": {'),
        make_bronze_row(
            "NO_WIN",
            make_match_detail(
                "NO_WIN", teams=[make_team(100, win=None)], participants=None
            ),
        ),
    ]
    timelines = [
        make_bronze_row(
            "NO_TYPE",
            make_timeline("NO_TYPE", [make_frame(0, events=[{"timestamp": 1}])]),
        )
    ]
    write_tables(
        tmp_path / "bronze", match_details_raw=details, match_timelines_raw=timelines
    )
    quarantine = Table(lake.root / "quarantine")
    with pytest.raises(CheckFailed, match="3 faulty"):
        check_required_fields(lake.bronze, quarantine, fail=True)
    assert collect_sorted_rows(quarantine.read(), "match_id", "reason", "raw_json") == [
        ("CUT", "invalid JSON", details[1]["raw_json"]),
        ("NO_TYPE", "missing event.type", timelines[0]["raw_json"]),
        (
            "NO_WIN",
            "missing detail.info.participants, team.win",
            details[2]["raw_json"],
        ),
    ]


def test_report_lists_all_required_fields_for_empty_lake(lake):
    report_df = check_required_fields(
        lake.bronze, Table(lake.root / "quarantine"), fail=True
    )
    assert collect_sorted_rows(report_df, "checked", "missing") == [(0, 0)] * 26
