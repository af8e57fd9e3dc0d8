"""Connected components with the alternating large-star / small-star algorithm.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce
and Beyond" (SoCC 2014).  Each round is a few joins and aggregations over the edge list, the
number of rounds grows with the logarithm of the component size, and no vertex ever gathers
its neighbour list: a hub vertex costs one partial ``min`` and a (skew-split) join.  The edge
list is written to the shared checkpoint folder every round, so lineage stays short and a
lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("x"), F.col("b").alias("y")).unionByName(
        edges.select(F.col("b").alias("x"), F.col("a").alias("y")))
    low = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    return (both.where(F.col("y") > F.col("x")).join(low, "x")
            .select(F.col("y").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = (edges.join(low, "a").where(F.col("b") != F.col("m"))
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return moved.unionByName(low.select("a", F.col("m").alias("b"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Every vertex points at one root, and no root points anywhere."""
    fanned = edges.groupBy("a").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
    chained = edges.select(F.col("b").alias("a")).join(edges.select("a"), "a", "left_semi")
    return fanned.isEmpty() and chained.isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, root)`` for every vertex of the undirected edge list ``(a, b)`` of whole numbers.

    ``root`` is the smallest vertex of the component.
    """
    vertices = edges.select(F.col("a").alias("vertex")).unionByName(
        edges.select(F.col("b").alias("vertex"))).distinct()
    current = (edges.where(F.col("a") != F.col("b"))
               .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .distinct())
    current = materialize(current, "components")
    while not _is_star_forest(current):
        current = materialize(_small_star(_large_star(current)), "components")
    return (vertices.join(current.withColumnRenamed("a", "vertex"), "vertex", "left")
            .select("vertex", F.coalesce("b", "vertex").alias("root")))
