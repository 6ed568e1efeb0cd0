"""Distributed connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A node's neighbours are only ever
reduced to their minimum, with map-side aggregation, so no task has to collect all edges of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.llm.documents import Materializer


def connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Given edges between ``node`` and ``root``, map each node to the minimum node of its component.

    The minimum nodes themselves have no output row. ``materialize`` truncates the lineage after each step.
    """
    oriented = input_edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = materialize(oriented.filter("node != root").distinct())
    use_large_star = False
    while not _is_star_forest(edges):
        # Materializing the minima makes them an independent join side that Spark can replicate to split a skewed key.
        min_neighbours = materialize(
            edges.groupBy(F.col("node").alias("centre")).agg(
                F.min("root").alias("least")
            )
        )
        edges = materialize(
            (_large_star if use_large_star else _small_star)(
                edges, min_neighbours
            ).distinct()
        )
        use_large_star = not use_large_star
    return edges


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(least, F.col("root") == F.col("centre"), "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    joined = edges.join(least, F.col("node") == F.col("centre"))
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots or is both a child and a root."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, has_root, is_root)"
    )
    return (
        endpoints.groupBy("node")
        .agg((F.sum("has_root") + F.max("is_root")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )
