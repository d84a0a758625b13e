"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm.documents import checkpoint_and_clean_shuffles


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), label each `node` with its `component`, identified by the component's smallest node.

    The smallest node itself and isolated nodes are omitted. Alternating large-star and small-star steps
    (Kiveris et al., 2014) reduce each component to a star. A node's neighbours are only ever aggregated to their
    minimum, so high-degree nodes do not overload a task.
    """
    edges = checkpoint_and_clean_shuffles(
        input_edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_and_clean_shuffles(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS component")


def _with_parent(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add a `parent` column: the minimum of the node in `endpoint_col` and its neighbours."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    # A derived join key forces a separate shuffle, so AQE can split partitions skewed by high-degree nodes.
    parents = parents.select(F.bitwise_not("high").alias("key"), "parent")
    joined = edges.join(parents, F.bitwise_not(endpoint_col) == F.col("key"), "left")
    return joined.select(
        "high", "low", F.coalesce("parent", endpoint_col).alias("parent")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its parent."""
    return _with_parent(edges, "low").selectExpr("high", "parent AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its parent."""
    return (
        _with_parent(edges, "high")
        .selectExpr("if(low = parent, high, low) AS high", "parent AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_high) AND count(*) > 1 AS chained"))
        .filter("chained")
        .count()
        == 0
    )
