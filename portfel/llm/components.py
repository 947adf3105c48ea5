"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portfel.llm.common import Workspace


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step that hangs neighbours below the smallest one; edges are (a, b) with a > b.

    The large step moves a node's larger neighbours, the small step its smaller ones and itself.
    """
    if large:
        seen = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = edges.select(F.col("a").alias("v"), F.col("b").alias("a")).join(least, "a")
        return moved.select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a")
    return (moved.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
            .union(least.select("a", F.col("m").alias("b"))).distinct())


def connected_components(work: Workspace, edges: DataFrame, name: str) -> DataFrame:
    """(node, root) of every node with an edge; the root is its component's smallest node.

    ``edges`` has two columns of node ids. Each step is written, so a lost executor costs
    little; the number of steps grows with the logarithm of the longest path.
    """
    a, b = edges.columns
    now = work.keep(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), f"{name} 0")
    before, k = None, 0
    mark = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    while (state := mark(now)) != before:
        before, k = state, k + 1
        now = work.keep(_star(work.keep(_star(now, True), f"{name} {k} large"), False), f"{name} {k}")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
