"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's greater (or else smaller) neighbours to its smallest one."""
    both = edges if not large else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("_low")).select(
        F.col("a").alias("_node"), F.least("a", "_low").alias("_low"))
    linked = both.join(least, F.col("a") == F.col("_node"))
    if large:
        return linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_low").alias("b"))
    return linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("_low").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``.

    A component is named by its smallest node.  Edges may repeat and point
    either way; null ends and loops are ignored.  Stars shrink to their
    smallest node in turns until no edge changes, which takes about as many
    turns as the logarithm of the longest path.  Each turn is checkpointed.
    """
    edges = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        edges = _star(_star(edges, large=True).where("a != b"), large=False)
        edges = edges.where("a != b").distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
