"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014).

The iteration count is logarithmic in path length. No step collects a node's neighbours in one
partition: a high-degree node's minimum neighbour comes from a lookup, without shuffling its edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators.lookup import Lookup
from stationflow.sources.storage import WorkingTable, scratch_scope


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component.

    ``input_edges`` holds undirected edges between ``a`` and ``b``. Roots have no row of their own.
    """
    oriented_edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = WorkingTable(oriented_edges.distinct(), "edges")
    while not _is_star_forest(edges.rows):
        with scratch_scope():
            edges.advance(_small_star(_large_star(edges.rows)))
    return edges.rows.selectExpr("high AS node", "low AS root")


def _find_min_neighbours(edges: DataFrame, join_key: str) -> Lookup:
    min_neighbours = edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )
    return Lookup(min_neighbours, [join_key])


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = _find_min_neighbours(edges, "low").attach(edges, "left")
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = _find_min_neighbours(edges, "high").attach(edges)
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS is_tangled")
    )
    return node_flags.filter("is_tangled").isEmpty()
