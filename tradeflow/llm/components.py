"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; component is the smallest
    node reachable. links: (a, b) long, any order, repeats and a = b allowed.

    Each step points a node's neighbours at the smallest node near it. Minima
    are combined before the shuffle and written, so the join that follows has
    plain tables on both sides and Spark can split a hub's rows.
    """
    edges = stored(_downward(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))),
                   "component-edges")
    while not _only_stars(edges):
        edges = _small_star(_large_star(edges))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where("a > b").distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node has one link down and none of those ends has one."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("down")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("down")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.down").alias("down"), F.min("end.down").alias("centre"))
    return nodes.where("down > 1 or (down = 1 and centre = 0)").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node near it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")), "component-lows")
    joined = both.join(nearest, "a").where("b > a")
    return stored(_downward(joined.select(F.col("b").alias("a"), F.col("low").alias("b"))), "component-edges")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    nearest = stored(edges.groupBy("a").agg(F.min("b").alias("low")), "component-lows")
    moved = edges.join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return stored(_downward(moved.unionByName(nearest.select("a", F.col("low").alias("b")))), "component-edges")
