"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The iteration count is logarithmic in the longest path, and the edge count never increases.
Adjacency lists are never collected: each step is a per-node minimum followed by a lookup join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from cartlake.operators.joins import lookup
from cartlake.sources.scratch import materialize_measured


def _with_lowest_neighbour(edges: DataFrame, node_column: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )
    # Force a sort-merge join: edges compress so well that millions of rows look small enough to broadcast.
    return lookup(edges, min_neighbours.hint("merge"), node_column)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it is lower."""
    return _with_lowest_neighbour(edges, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other lower neighbours to that minimum."""
    return _with_lowest_neighbour(edges, "high").selectExpr(
        "IF(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )


def component_roots(input_edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots have no row."""
    edges = input_edges.filter(f"{src} != {dst}").selectExpr(
        f"greatest({src}, {dst}) AS high",
        f"least({src}, {dst}) AS low",
        "true AS moved",
    )
    while True:
        distinct_edges = edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        edges, metrics = materialize_measured(
            distinct_edges, "edges", moved=count_if("moved")
        )
        if not metrics["moved"]:
            return edges.selectExpr("high AS node", "low AS root")
        edges = _small_star(_large_star(edges))
