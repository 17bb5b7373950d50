"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from matchlake.bronze.chunks import plan_chunks
from matchlake.bronze.tables import MATCH_TIMELINES_RAW
from matchlake.reports import REPORTS
from matchlake.sources.lake import Layer

MULTI_TABLE_REPORTS = """
    champion_patch_rates champion_synergy champion_top_picks challenge_column_catalog
    event_field_catalog first_objective_win_rates kill_gold_context ladder_standings
    matchup_aggregates_without_timelines matchup_min_sample player_profiles schema_drift_report
    team_gold_swings timeline_kill_reconcile
""".split()


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_files(df: DataFrame) -> list[str]:
    """Execute the query and return the file read by each scan. Reused exchanges count once."""

    def collect_scans(node) -> list[str]:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return [node.relation().location().rootPaths().head().getName()]
        if node_type == "AdaptiveSparkPlanExec":
            return collect_scans(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return collect_scans(node.plan())
        child_seqs = node.children(), node.subqueries()
        children = [
            nodes.apply(index) for nodes in child_seqs for index in range(nodes.size())
        ]
        return [scan for child in children for scan in collect_scans(child)]

    df.collect()
    return collect_scans(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("name", MULTI_TABLE_REPORTS)
def test_reports_scan_bronze_once_and_avoid_unscalable_operators(
    spark, sample, plan_of, name
):
    report_df = REPORTS[name](spark, sample)
    assert not re.search("Cartesian|Broadcast|EvalPython", plan_of(report_df))
    scans = get_scanned_files(report_df)
    assert scans and sorted(scans) == sorted(set(scans))


def test_key_scans_prune_non_key_columns(spark, sample, plan_of):
    schemas = re.findall(
        "ReadSchema: (.*)", plan_of(REPORTS["bronze_stored_keys"](spark, sample))
    )
    assert set(schemas) == {"struct<puuid:string>", "struct<match_id:string>"}


def test_chunk_time_range_filter_is_pushed_down(spark, sample, plan_of):
    raw_df = Layer.open(spark, sample).read(MATCH_TIMELINES_RAW)
    chunk = plan_chunks(raw_df, "match_id", chunk_rows=20)[1]
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*)", plan_of(raw_df.filter(chunk.condition("match_id")))
    )
    assert (
        "GreaterThanOrEqual(ingested_at" in pushed_filters
        and "LessThanOrEqual(ingested_at" in pushed_filters
    )
