"""Tests for generic operators, mostly compared with brute-force results on random data."""

from random import Random

import pytest
from pyspark.sql import functions as F

from matchlake.functions.numbers import round_down
from matchlake.operators.compare import reconcile, find_unmatched_rows
from matchlake.operators.graph import connected_components, shortest_path_lengths
from matchlake.operators.joins import (
    BROADCAST_KEYS,
    as_of_join,
    nearest_to_targets,
    pair_sides,
    salted_lookup,
)
from matchlake.operators.merge import anti_join, first_per_key, prune_to_batch_keys
from matchlake.operators.ranking import paginate, top_n_per_group
from matchlake.operators.running import running_total, trailing_counts
from matchlake.operators.schemas import (
    cast_to_schema,
    replace_null_types,
    union_with_type_widening,
)
from tests.brute_force import compute_bfs_depths, build_adjacency_sets
from tests.compare import sort_rows, collect_sorted_rows


def to_storage_types(df):
    return cast_to_schema(df, replace_null_types(df.schema))


@pytest.fixture
def random() -> Random:
    return Random(3)


def test_first_per_key_keeps_one_intact_row(spark):
    data = [("a", 2, 1), ("a", 1, None), (None, 1, 5)]
    df = spark.createDataFrame(data, "k string, at int, v int")
    assert collect_sorted_rows(first_per_key(df, ["k"], ["at"])) == [
        (None, 1, 5),
        ("a", 1, None),
    ]


@pytest.mark.parametrize("spread_by", [None, "v"])
def test_anti_join_keeps_duplicates_and_null_keys(spark, spread_by):
    df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "b"), (3, None)], "v int, k string"
    )
    existing_df = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    assert collect_sorted_rows(anti_join(df, existing_df, ["k"], spread_by)) == [
        (2, "b"),
        (2, "b"),
        (3, None),
    ]


@pytest.mark.parametrize("size", [6, BROADCAST_KEYS + 1])
def test_prune_to_batch_keys_handles_small_and_large_batches(spark, size):
    existing_df = spark.range(5)
    batch_df = spark.range(3, 3 + size)
    assert collect_sorted_rows(prune_to_batch_keys(existing_df, batch_df, size)) == [
        (3,),
        (4,),
    ]


def test_pruning_is_skipped_when_shared_keys_exceed_broadcast_limit(spark):
    existing_df = spark.range(BROADCAST_KEYS + 1)
    assert (
        prune_to_batch_keys(existing_df, existing_df, BROADCAST_KEYS + 1) is existing_df
    )


def test_pair_sides_matches_self_join(spark, random):
    data = [
        (random.randrange(6), random.choice("xy"), random.randrange(3), n)
        for n in range(60)
    ]
    df = spark.createDataFrame(data, "game int, lane string, side int, n int")
    paired_df = pair_sides(df, "game", "lane", F.col("side") == 0, F.col("side") == 1)
    side_a, side_b = ([row for row in data if row[2] == side] for side in (0, 1))
    expected = [(a[3], b[3]) for a in side_a for b in side_b if a[:2] == b[:2]]
    assert collect_sorted_rows(paired_df, "n_a", "n_b") == sort_rows(expected)


def test_salted_lookup_matches_left_join(spark):
    facts_df = spark.range(300).selectExpr(
        "id", "IF(id < 200, 0, nullif(id % 4, 3)) AS k"
    )
    lookup_df = spark.range(2).selectExpr("id AS k", "id + 10 AS v")
    expected = collect_sorted_rows(facts_df.join(lookup_df, "k", "left"))
    assert (
        collect_sorted_rows(salted_lookup(facts_df, lookup_df, ["k"], "id")) == expected
    )


def test_nearest_to_targets(spark, random):
    data = [(random.randrange(15), random.randrange(40), index) for index in range(100)]
    df = spark.createDataFrame(data, "k int, at bigint, index bigint")
    expected = []
    for key in range(15):
        for target in (5, 8, 30):
            candidates = [
                (abs(ts - target), ts, index) for k, ts, index in data if k == key
            ]
            if within_tolerance := [row for row in candidates if row[0] <= 4]:
                expected.append((key, target, *min(within_tolerance)))
    nearest_df = nearest_to_targets(
        df, ["k"], "at", [5, 8, 30], tolerance=4, index="index"
    )
    assert (
        collect_sorted_rows(nearest_df, "k", "target", "distance", "at", "index")
        == expected
    )


def test_as_of_join(spark, random):
    def random_nullable_int(limit: int) -> int | None:
        return random.choice([None, *range(limit)])

    history = [
        (random_nullable_int(3), random_nullable_int(9), n, random_nullable_int(3))
        for n in range(40)
    ]
    probes = [(random_nullable_int(4), random_nullable_int(9)) for _ in range(60)]

    def get_value_as_of(key, time):
        if key is None or time is None:
            return None
        candidates = [
            row
            for row in history
            if row[0] == key and row[1] is not None and row[1] <= time
        ]
        return max(candidates)[3] if candidates else None

    joined_df = as_of_join(
        spark.createDataFrame(probes, "k int, at int"),
        spark.createDataFrame(history, "k int, at int, n int, v int"),
        keys=["k"],
        time="at",
        values=["v"],
        tie_breaker="n",
    )
    assert collect_sorted_rows(joined_df) == sort_rows(
        (*probe, get_value_as_of(*probe)) for probe in probes
    )


def test_running_total_accumulates_across_buckets(spark, random):
    data = [(random.choice("aab"), random.randrange(-20, 50), n % 3) for n in range(90)]
    df = spark.createDataFrame(data, "k string, at int, w int")
    expected = [
        (*row, sum(w for k, ts, w in data if k == row[0] and ts <= row[1]))
        for row in data
    ]
    totals_df = running_total(df, ["k"], "at", "w", round_down(F.col("at"), 7))
    assert collect_sorted_rows(totals_df) == sort_rows(expected)


def test_trailing_counts_include_ties_and_exclude_window_start(spark, random):
    data = [(random.choice("aab"), random.randrange(-15, 60)) for _ in range(150)]

    def count_in_window(key: str, end: int, window_size: int) -> int:
        return sum(k == key and end - window_size < ts <= end for k, ts in data)

    df = spark.createDataFrame(data, "k string, at bigint")
    counts_df = trailing_counts(df, ["k"], F.col("at"), {"short": 3, "long": 10})
    assert collect_sorted_rows(counts_df) == sort_rows(
        (*row, count_in_window(*row, 3), count_in_window(*row, 10)) for row in data
    )


def test_top_n_per_group_and_pagination(spark):
    df = spark.range(10).selectExpr("id % 2 AS k", "id")
    assert collect_sorted_rows(top_n_per_group(df, ["k"], [F.desc("id")], 1)) == [
        (0, 8, 1),
        (1, 9, 1),
    ]
    page_df = paginate(df, [F.desc("id")], size=2, offset=3)
    assert collect_sorted_rows(page_df, "place", "id") == [(4, 6), (5, 5)]


def test_reconcile_matches_null_keys(spark):
    expected_df = spark.createDataFrame(
        [(None, 1), ("a", 1), ("b", 1)], "k string, wanted int"
    )
    actual_df = spark.createDataFrame(
        [(None, 1), ("a", 2), ("c", 1)], "k string, found int"
    )
    statuses = collect_sorted_rows(
        reconcile(expected_df, actual_df, ["k"], ("wanted", "found")), "k", "status"
    )
    assert statuses == [
        (None, "ok"),
        ("a", "different"),
        ("b", "missing"),
        ("c", "extra"),
    ]


def test_find_unmatched_rows_tolerates_only_rounding_error(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("b", 1.0), (None, None)], "k string, x double"
    )
    other_df = spark.createDataFrame(
        [("a", 1.0000001), ("b", 1.00001), (None, None)], df.schema
    )
    assert collect_sorted_rows(find_unmatched_rows(df, other_df)) == [("b", 1.0)]


def test_union_widens_types(spark):
    old_df = spark.sql(
        "SELECT 1L AS number, NULL AS late, array(1L) AS mixed, NULL AS never"
    )
    new_df = spark.sql("SELECT 2.5D AS number, true AS late, 'x' AS mixed, 3L AS added")
    merged_df = to_storage_types(union_with_type_widening([old_df, new_df]))
    assert [
        dtype for _, dtype in merged_df.dtypes
    ] == "double boolean string string bigint".split()
    assert collect_sorted_rows(merged_df) == [
        (1.0, None, "[1]", None, None),
        (2.5, True, "x", None, 3),
    ]


def make_edge_case_graph(random: Random, chain: int) -> list[tuple]:
    """Build (group, node) rows: a chain, a star, random groups and a duplicated isolated node."""
    rows = [(f"chain{n}", f"c{n + step}") for n in range(chain) for step in (0, 1)]
    rows += [(f"star{n}", node) for n in range(40) for node in ("hub", f"s{n}")]
    rows += [
        (f"mix{n}", f"m{random.randrange(60)}") for n in range(20) for _ in range(3)
    ]
    return [*rows, ("solo", "É"), ("solo", "É")]


def test_connected_components(spark, random):
    graph = make_edge_case_graph(random, chain=40)
    reachable_by_node = {
        node: compute_bfs_depths(build_adjacency_sets(graph), {node})
        for _, node in graph
    }
    components_df = connected_components(
        spark.createDataFrame(graph, "g string, n string"), "g", "n"
    )
    assert collect_sorted_rows(components_df) == sort_rows(
        (node, min(reachable), len(reachable))
        for node, reachable in reachable_by_node.items()
    )


def test_shortest_path_lengths(spark, random):
    graph = make_edge_case_graph(random, chain=7)
    sources = {"c0", "s3", "É"}
    path_lengths_df = shortest_path_lengths(
        spark.createDataFrame([(node,) for node in sources], "n string"),
        spark.createDataFrame(graph, "g string, n string"),
        "g",
        "n",
    )
    assert collect_sorted_rows(path_lengths_df) == sort_rows(
        compute_bfs_depths(build_adjacency_sets(graph), sources).items()
    )
