"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The iteration count grows with the
logarithm of a component's size rather than with its diameter, and no step collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parwatch.operators.skew import join_null_safe
from parwatch.sources import scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Given ``(node, other)`` edges, return one edge from each non-root node to its component's root (minimum node)."""
    edges = scratch.materialize(_canonicalize_edges(edges), "links")
    while not _is_star_forest(edges):
        edges = scratch.materialize(_large_star(edges), "links")
        edges = scratch.materialize(_small_star(edges), "links")
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.filter("node <> other").select(*endpoints).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_null_safe(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "other"),
        ["other"],
        "left",
    )
    return joined.select("node", F.coalesce("least", "other").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    joined = join_null_safe(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), F.col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("other", "node")).alias("is_leaf", "node")
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(is_leaf) = 1 AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
