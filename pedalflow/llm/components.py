"""Connected components of a graph kept in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.batches import written


def _nearest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of every node ``a``."""
    return edges.groupBy("a").agg(F.min("b").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    hubs = _nearest(both).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(hubs, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every smaller neighbour of a node, and the node, to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    hubs = _nearest(down)
    moved = down.join(hubs, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(hubs.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Maps every node of ``edges`` (``a``, ``b``: long) to the smallest node it reaches.

    Returns ``node``, ``component``; nodes that are their own smallest are left out,
    as are self-links, repeated links and links with a null end.  Large-star and
    small-star steps alternate until the links stand still, which takes about as many
    rounds as the logarithm of the largest component.  All steps are aggregations and
    equi-joins, so a component of any size stays spread over the cluster.
    """
    current = written(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b"), "links")
    mark = None
    while True:
        current = written(_small_star(_large_star(current)), "links")
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
