"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.session import reliable_checkpoint


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them, over larger or over smaller neighbours."""
    if both_ways:
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    joined = sides.join(least, "a")
    linked = joined.where("b > a" if both_ways else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not both_ways:
        linked = linked.unionByName(least.select("a", F.col("least").alias("b")))
    return linked.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of the edges (``a``, ``b``) can reach.

    Returns ``node`` and ``component``.  Edges are turned into stars around
    the smallest node by alternating large-star and small-star steps (Kiveris
    et al., 2014); the number of steps grows with the logarithm of the size.
    """
    edges = reliable_checkpoint(edges.select("a", "b").where("a <> b").distinct())
    state = None
    while True:
        edges = reliable_checkpoint(_star(_star(edges, True), False))
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    stars = edges.groupBy("a").agg(F.min("b").alias("b"))
    centres = stars.select(F.col("b").alias("a"), "b").distinct()
    return stars.unionByName(centres).select(F.col("a").alias("node"), F.col("b").alias("component"))
