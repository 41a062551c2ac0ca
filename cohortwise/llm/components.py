"""Connected components by alternating large-star and small-star steps, in DataFrame operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
Adjacency lists are never collected: each step is a partially aggregated minimum and a join with
salted hot keys, so nodes can have arbitrarily high degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.skew import detect_hot_keys, lookup_join
from cohortwise.sources.scratch import materialize, workspace


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))


def _with_min_neighbour(
    edges: DataFrame, endpoint_col: str, hot_keys: list
) -> DataFrame:
    """Add ``lowest``, the minimum lower neighbour of ``endpoint_col``, or null if it has none."""
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint_col)).agg(
        F.min("low").alias("lowest")
    )
    return lookup_join(edges, min_neighbours, endpoint_col, "left", hot_keys)


def _large_star(edges: DataFrame, hot_keys: list) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = _with_min_neighbour(edges, "low", hot_keys)
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, hot_keys: list) -> DataFrame:
    """Connect each node and its lower neighbours to their minimum."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = _with_min_neighbour(edges, "high", hot_keys)
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    is_inner = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        _explode_endpoints(edges)
        .groupBy("node")
        .agg(is_inner.alias("inner"))
        .filter("inner")
        .count()
        == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node reachable from it.

    Edges have numeric or string ``left`` and ``right`` endpoints. Self-loops and edges with a null
    endpoint are ignored. Every iteration is checkpointed to the shared scratch directory, so
    losing an executor only recomputes part of one iteration.
    """
    endpoints = (
        F.greatest("left", "right").alias("high"),
        F.least("left", "right").alias("low"),
    )
    with workspace(edges.sparkSession, "stars") as space:
        graph = space.table(
            edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
        )
        while not _is_star_forest(graph):
            hot_keys = detect_hot_keys(_explode_endpoints(graph), "node")
            graph = space.table(_small_star(_large_star(graph, hot_keys), hot_keys))
        leaves = graph.select(
            F.col("high").alias("node"), F.col("low").alias("component")
        )
        roots = leaves.select(F.col("component").alias("node"), "component").distinct()
        return materialize(leaves.unionByName(roots), "components")
