"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.scratch import ScratchSpace, broadcast_if_small


def connected_components(input_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Given edges `(a, b)`, return `(node, root)` for every non-root node. A component's root is its smallest node.

    The number of iterations is logarithmic in component size, and no step collects a node's adjacency list.
    """
    edges = input_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = scratch.store(edges.filter("node != root").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = scratch.store(
            _small_star(scratch.store(_large_star(edges, scratch), "edges"), scratch),
            "edges",
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter("points = 1 AND degree > 1").count() == 0


def _large_star(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = broadcast_if_small(
        _find_min_neighbours(edges, scratch).withColumnRenamed("node", "root")
    )
    return edges.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(
        broadcast_if_small(_find_min_neighbours(edges, scratch)), "node"
    )
    new_edges = joined.select(
        F.explode(F.array("node", "root")).alias("node"), F.col("lowest").alias("root")
    )
    return new_edges.filter("node != root").distinct()


def _find_min_neighbours(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    return scratch.store(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), "lowest-neighbours"
    )
