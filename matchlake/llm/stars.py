"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Edges are rewired until each component is a star centred on its minimum id. Near-duplicates are
usually already linked to their minimum id, so one or two rounds typically suffice. For a chain,
the number of rounds is logarithmic in its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.steps import (
    salted_lookup_join,
    checkpoint_and_count,
    with_group_aggregates,
)


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Map each id (`high`) to its component's minimum id (`low`), given edges with low < high.

    A component's minimum id has no row of its own. `edges` is read several times.
    """
    while not _non_star_ids(edges).isEmpty():
        edges, _ = checkpoint_and_count(_large_star(edges))
        edges, _ = checkpoint_and_count(_small_star(edges))
    return edges


def _non_star_ids(edges: DataFrame) -> DataFrame:
    """Return the ids that have an edge to a smaller id and at least one other edge."""
    endpoints = edges.selectExpr("posexplode(array(low, high)) AS (is_high, id)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("max(is_high) * count(*) AS links"))
        .filter("links > 1")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum id in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return salted_lookup_join(
        edges, min_neighbours, ["low"], "high", "left"
    ).selectExpr("coalesce(least, low) AS low", "high")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    return (
        with_group_aggregates(edges, ["high"], "low", "min(low) AS least")
        .selectExpr("least AS low", "if(low = least, high, low) AS high")
        .distinct()
    )
