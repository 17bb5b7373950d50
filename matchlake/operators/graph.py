"""Graph algorithms over group memberships, where two nodes are adjacent if they share a group.

Groups must be small, such as the players in a match; a node may belong to any number of them.
Groups are never expanded into pairwise edges. Each iteration is materialized to shared storage
to truncate lineage, so losing an executor costs only one task.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from matchlake.operators.joins import BROADCAST_KEYS, salted_lookup
from matchlake.sources.location import materialize, create_scratch_location


def connected_components(
    memberships_df: DataFrame, group_col: str, node_col: str
) -> DataFrame:
    """Label each node with `component_id` (its component's lowest node) and `component_size`.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020): every node merges into
    the neighbor with the lowest hash, and groups reduced to a single node are dropped. The graph
    shrinks by a constant factor per iteration, so even a long chain converges in a logarithmic
    number of iterations.
    """
    groups_df, group_count = materialize(
        _node_sets(memberships_df, group_col, node_col)
    )
    merge_mappings: list[DataFrame] = []
    while group_count or not merge_mappings:
        members_df = _members_with_leader(groups_df, seed=len(merge_mappings))
        merge_mappings.append(
            members_df.groupBy("node").agg(F.expr("min(leader).node AS merged"))
        )
        relabeled_df = salted_lookup(
            members_df.drop("leader"), merge_mappings[-1], ["node"], spread_by="group"
        )
        contracted_df = _node_sets(relabeled_df, "group", "merged")
        groups_df, group_count = materialize(contracted_df.filter("size(nodes) > 1"))
    roots_df = merge_mappings.pop()
    for mapping_df in reversed(merge_mappings):
        root_lookup_df = roots_df.selectExpr("node AS merged", "merged AS root")
        roots_df = salted_lookup(
            mapping_df, root_lookup_df, ["merged"], "node"
        ).selectExpr("node", "coalesce(root, merged) AS merged")
    roots_df, _ = materialize(roots_df)
    components_df = roots_df.groupBy("merged").agg(
        F.min("node").alias("component_id"), F.count("*").alias("component_size")
    )
    labeled_df = salted_lookup(roots_df, components_df, ["merged"], "node")
    return labeled_df.selectExpr(
        f"node AS {node_col}", "component_id", "component_size"
    )


def shortest_path_lengths(
    sources_df: DataFrame, memberships_df: DataFrame, group_col: str, node_col: str
) -> DataFrame:
    """Return each node reachable from `sources_df` with its `depth` in hops (0 for sources).

    Runs a breadth-first search with one iteration per depth. Every iteration scans
    `memberships_df`, so materialize it first.
    """
    levels_dir = create_scratch_location(memberships_df.sparkSession)
    frontier_df, frontier_size = materialize(
        sources_df.select(node_col).distinct(), levels_dir / "depth=0"
    )
    prev_frontier_df = frontier_df.limit(0)
    for depth in count(1):
        if not frontier_size:
            break
        if frontier_size <= BROADCAST_KEYS:
            frontier_groups_df = memberships_df.join(
                F.broadcast(frontier_df), node_col, "left_semi"
            )
        else:
            frontier_groups_df = salted_lookup(
                memberships_df, frontier_df, [node_col], group_col, "left_semi"
            )
        neighbors_df = memberships_df.join(
            frontier_groups_df.select(group_col).distinct(), group_col, "left_semi"
        )
        # The graph is undirected, so any visited neighbor is in one of the last two levels.
        unvisited_df = (
            neighbors_df.select(node_col)
            .distinct()
            .join(frontier_df.union(prev_frontier_df), node_col, "left_anti")
        )
        prev_frontier_df = frontier_df
        frontier_df, frontier_size = materialize(
            unvisited_df, levels_dir / f"depth={depth}"
        )
    schema = StructType([*frontier_df.schema, StructField("depth", IntegerType())])
    return memberships_df.sparkSession.read.schema(schema).parquet(levels_dir.uri)


def _node_sets(memberships_df: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Return the distinct groups, each as a sorted `nodes` array."""
    nodes = F.sort_array(F.collect_set(node_col)).alias("nodes")
    return memberships_df.groupBy(group_col).agg(nodes).select("nodes").distinct()


def _members_with_leader(groups_df: DataFrame, seed: int) -> DataFrame:
    """Return one row per group and node, with the group's lowest-hash node as `leader`."""
    return groups_df.selectExpr(
        "unhex(md5(to_json(nodes))) AS group",
        f"array_min(transform(nodes, n -> struct(xxhash64({seed}, n), n AS node))) AS leader",
        "nodes",
    ).selectExpr("group", "leader", "explode(nodes) AS node")
