"""Tests for column expressions. Malformed inputs are intentional."""

import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from matchlake.functions.arrays import deduplicate_by_field
from matchlake.functions.http import (
    is_final_response,
    parse_rate_limits,
    method_key,
    parse_usage_counts,
)
from matchlake.functions.json import is_valid_json, parse_document
from matchlake.functions.numbers import floor_div, game_phase, utc_date
from matchlake.functions.text import (
    SNAKE_CASE_SQL,
    TRY_CAST_BIGINT_SQL,
    extract_patch,
    to_snake_case,
)

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=5),
    lambda children: st.lists(children)
    | st.dictionaries(st.text(max_size=3), children),
    max_leaves=8,
)


def assert_expression_results(spark, expression, cases: dict) -> None:
    """Assert that `expression` maps each key of `cases`, passed as column `text`, to its value."""
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    rows = input_df.select("text", expression.alias("result")).toArrow().to_pylist()
    assert {row["text"]: row["result"] for row in rows} == cases


def is_valid_python_json(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_is_valid_json_requires_single_complete_value(spark):
    valid = ["{}", " [1] ", "null", "0", '"text"', '{"a": 1, "a": 2}']
    invalid = [None, "", " ", "{} x", "{}{}", "1,2", "{}]"]
    invalid += ["{'a': 1}", "NaN", "[1,]", '"a\nb"', "01"]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_expression_results(spark, is_valid_json("text"), expected)


@settings(max_examples=10, deadline=None, database=None)
@given(values=st.lists(JSON_VALUES, min_size=1, max_size=10))
def test_is_valid_json_matches_python_on_truncated_input(spark, values):
    texts = [json.dumps(value) for value in values]
    fragments = {
        fragment for t in texts for i in range(len(t)) for fragment in (t[:i], t[i:])
    }
    assert_expression_results(
        spark,
        is_valid_json("text"),
        {fragment: is_valid_python_json(fragment) for fragment in fragments},
    )


def test_parse_document_nulls_only_type_mismatched_values(spark):
    schema = DataType.fromDDL("id string, items array<struct<n: bigint>>")
    null_field_item = {"n": None}
    valid_item = {"n": 2}
    cases = {
        '{"id": 7, "items": [{"n": "1"}, 5, null, {"n": 1.5}, {"n": 2}]}': [
            {
                "id": "7",
                "items": [null_field_item, None, None, null_field_item, valid_item],
            }
        ],
        '{"items": {"n": 1}, "id": "a"}': [{"id": "a", "items": None}],
        "[1]": [None],
        '{"id": "a", "items": [{"n": 1}, {"n":': None,
    }
    assert_expression_results(spark, parse_document("text", schema), cases)


def test_snake_case_splits_every_capital_in_python_and_in_sql(spark):
    cases = {
        "participantId": "participant_id",
        "timeCCingOthers": "time_c_cing_others",
        "PlayerScore10": "player_score10",
        "12AssistStreakCount": "12_assist_streak_count",
        "_Private": "__private",
        "kills": "kills",
    }
    assert {name: to_snake_case(name) for name in cases} == cases
    assert_expression_results(spark, F.expr(SNAKE_CASE_SQL.format("text")), cases)


def test_try_cast_bigint_returns_null_for_invalid_input(spark):
    cases = {
        "12": 12,
        "-3": -3,
        "12.5": None,
        "n/a": None,
        "": None,
        "9" * 20: None,
        None: None,
    }
    assert_expression_results(spark, F.expr(TRY_CAST_BIGINT_SQL.format("text")), cases)


def test_extract_patch_returns_major_minor_version(spark):
    cases = {
        "31.10.428.1207": "31.10",
        "31.9": "31.9",
        "31": "31",
        "": "",
        None: "UNKNOWN",
    }
    assert_expression_results(spark, extract_patch(F.col("text")), cases)


def test_method_key(spark):
    cases = {
        "//lol/match//v5/x": "lol.match.v5",
        "/lol/status/": "lol.status",
        "/": "unknown",
    }
    assert_expression_results(spark, method_key("text"), cases)


def test_malformed_header_entries_are_skipped(spark):
    expected_limit = {"max_calls": 20, "window_seconds": 1}
    cases = {
        " +20 : 1 ,": [expected_limit],
        "x:y,0:5,-1:5,1:2:3,9,20:1": [expected_limit],
        "": [],
        None: None,
    }
    assert_expression_results(spark, parse_rate_limits("text"), cases)
    assert_expression_results(
        spark, parse_usage_counts("text"), {"x:1,0:1,-2:y,1:2:3": [0, -2], "": []}
    )


@pytest.mark.parametrize(
    ("status", "content_type", "is_final"),
    [
        (200, "application/json;charset=utf-8", True),
        (200, "Application/JSON", False),
        (200, None, False),
        (404, None, True),
        (403, "application/json", False),
        (429, "application/json", False),
        (500, "application/json", False),
        (None, "application/json", None),
    ],
)
def test_is_final_response(spark, status, content_type, is_final):
    is_final_col = is_final_response(
        F.lit(status).cast("int"), F.lit(content_type).cast("string")
    )
    assert spark.range(1).select(is_final_col).first()[0] is is_final


def test_bins_round_down_including_negative_values(spark):
    bins = (
        floor_div(F.lit(-1), 1000),
        game_phase(F.lit(599_999), 5),
        game_phase(F.lit(-1), 10),
    )
    assert tuple(spark.range(1).select(*bins).first()) == (-1, 5, -10)


def test_utc_date_ignores_session_time_zone(spark):
    tokyo_session = spark.newSession()
    tokyo_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    end_of_day_utc = F.expr("timestamp '2025-03-01T23:59:59Z'")
    assert tokyo_session.range(1).select(utc_date(end_of_day_utc)).first()[0] == date(
        2025, 3, 1
    )


def test_deduplicate_by_field_preserves_order(spark):
    structs = F.expr("transform(array('b', 'a', 'b'), (name, at) -> struct(name, at))")
    deduplicated = (
        spark.range(1).select(deduplicate_by_field(structs, "name")).first()[0]
    )
    assert [tuple(item) for item in deduplicated] == [("b", 0), ("a", 1)]
