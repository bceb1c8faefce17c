"""Connected components of a graph of links, by alternating large and small stars.

Each step takes a minimum for every node, combined before the shuffle, writes
it, and joins it to the links.  As the minimum is read from a table, Spark can
split the links of a node that has very many, so none are gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.storage import materialize


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = materialize(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")), "least_neighbours")
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (edges run from larger ``a`` to smaller ``b``)."""
    least = materialize(edges.groupBy("a").agg(F.min("b").alias("least")), "least_neighbours")
    moved = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach.

    ``links`` has integer columns ``a`` and ``b``; order, repeats and links of
    a node to itself do not matter.  Returns ``node, component`` without the
    nodes that are their own component.
    """
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        found = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if tuple(found) == state or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = tuple(found)
        edges = materialize(small_star(materialize(large_star(edges), "links")), "links")
