"""Check sketch estimates against exact values, and player graph results against brute force."""

from collections import defaultdict

import pytest

from matchlake.analytics.leads import approx_gold_lead_quantiles
from matchlake.analytics.network import player_components, player_crawl_depth
from matchlake.analytics.players import approx_distinct_players, distinct_players
from matchlake.monitoring.requests import approx_endpoint_latency
from tests.brute_force import (
    compute_bfs_depths,
    get_deduplicated_participants,
    build_adjacency_sets,
    get_patches_by_match,
)
from tests.compare import sort_rows, collect_sorted_rows, get_reference_sql_rows

parametrize_datasets = pytest.mark.parametrize("data", ["sample", "awkward"])


@pytest.fixture
def folder(request, data) -> str:
    return request.getfixturevalue(data)


def assert_quantile(estimate: int | None, values: list[int], quantile: float) -> None:
    ranks = [rank for rank, value in enumerate(sorted(values), 1) if value == estimate]
    if values:
        assert any(
            abs(rank - quantile * len(values)) <= 0.01 * len(values) + 1
            for rank in ranks
        )
    else:
        assert estimate is None


def get_human_participants(data_dir: str) -> list[tuple[str, dict]]:
    participants = get_deduplicated_participants(data_dir).items()
    return [
        (key[0], p)
        for key, p in participants
        if p.get("puuid") not in (None, "", "BOT")
    ]


@parametrize_datasets
def test_distinct_players(spark, folder):
    patches_by_match = get_patches_by_match(folder)
    picks = defaultdict(list)
    for match_id, player in get_human_participants(folder):
        patch = patches_by_match[match_id]
        champion = player.get("championId")
        if type(champion) is int:
            picks["patch_champion", patch, champion].append(player["puuid"])
            picks["patch", patch, None].append(player["puuid"])
            picks["champion", None, champion].append(player["puuid"])
            picks["all", None, None].append(player["puuid"])
    estimates = collect_sorted_rows(approx_distinct_players(spark, folder))
    assert [row[:4] for row in estimates] == sort_rows(
        (*key, len(p)) for key, p in picks.items()
    )
    for row in estimates:
        assert row[4] == pytest.approx(len(set(picks[row[:3]])), rel=0.05, abs=2)


def test_distinct_players_when_cardinality_exceeds_sketch_size(spark):
    participants_df = spark.range(200_000).selectExpr(
        "string(id % 2) AS match_id", "string(id DIV 2) AS puuid", "1L AS champion_id"
    )
    matches_df = spark.range(2).selectExpr(
        "string(id) AS match_id", "'31.' || id AS game_version"
    )
    estimates = [
        row.players for row in distinct_players(participants_df, matches_df).collect()
    ]
    assert estimates == pytest.approx([100_000] * 6, rel=0.03)


@parametrize_datasets
def test_endpoint_latency(spark, folder):
    calls = defaultdict(list)
    for call in get_reference_sql_rows(folder, "distinct_calls"):
        calls[call["requested_at"].date(), call["method_key"]].append(call)
    estimates = collect_sorted_rows(approx_endpoint_latency(spark, folder))
    assert [row[:2] for row in estimates] == sort_rows(calls)
    for day, endpoint, *counts, median, p95 in estimates:
        statuses = [call["status_code"] or 0 for call in calls[day, endpoint]]
        assert counts == [
            len(statuses),
            statuses.count(429),
            sum(s >= 500 for s in statuses),
        ]
        latencies = [
            c["latency_ms"] for c in calls[day, endpoint] if c["latency_ms"] is not None
        ]
        assert_quantile(median, latencies, 0.5)
        assert_quantile(p95, latencies, 0.95)


@parametrize_datasets
def test_player_components(spark, folder):
    adjacency = build_adjacency_sets(
        (match_id, p["puuid"]) for match_id, p in get_human_participants(folder)
    )
    reachable = {
        player: compute_bfs_depths(adjacency, {player}) for player in adjacency
    }
    expected = sort_rows(
        (player, min(component), len(component))
        for player, component in reachable.items()
    )
    assert collect_sorted_rows(player_components(spark, folder)) == expected


@parametrize_datasets
def test_player_crawl_depth(spark, folder):
    adjacency = build_adjacency_sets(
        (match_id, p["puuid"]) for match_id, p in get_human_participants(folder)
    )
    tiers = {
        row["puuid"]: row["tier"]
        for row in get_reference_sql_rows(folder, "silver_league_entries")
    }
    depths = compute_bfs_depths(
        adjacency, {player for player in adjacency if tiers.get(player) == "CHALLENGER"}
    )
    expected = sort_rows(
        (player, depths.get(player), player in tiers) for player in adjacency
    )
    assert collect_sorted_rows(player_crawl_depth(spark, folder)) == expected
