"""Connected components of an edge table, in a number of rounds that grows with log(size), not with chain length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it (itself included)."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = _lowest_neighbour(both).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller-or-equal neighbour of a node to the smallest of them.  Edges run from larger to smaller."""
    lowest = _lowest_neighbour(edges)
    moved = edges.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(lowest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node on an edge; component is the smallest node reachable.

    Alternates large-star and small-star steps until the edges are a forest
    of stars.  A node with very many neighbours is aggregated map-side and
    its join is split by adaptive execution.  Each round is written by
    checkpoint(), so a lost executor never restarts the iteration.  Edges
    with a NULL end or equal ends link nothing and are left out.
    """
    now = (edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).alias("_a"), F.col(b).alias("_b"))
           .where("_a != _b").select("a", "b").distinct().checkpoint())
    seen = None
    while True:
        now = _small_star(_large_star(now)).checkpoint()
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
    roots = now.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
