"""Approximate nearest neighbours by NN-descent and greedy graph search.

Equal vectors share one node.  A first graph links nodes that fall on the same
side of some random planes, and nodes dealt into the same random part, so that
a node far from all others has links too.  Each round of NN-descent then joins
the graph with itself: neighbours of a node are introduced to each other and
keep the nearest they have met.  A query starts from its own node and keeps
walking to the neighbours of the nearest nodes it has seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.session import ensure_checkpoint_dir
from contrail.sources.tables import read_table

LINK = "node long, nbr long, d double"


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The Euclidean distance of ``target`` and ``vec``, in double precision."""
    for batch in batches:
        if len(batch):
            apart = _matrix(batch.column("target")) - _matrix(batch.column("vec"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("query"), batch.column("node"), pa.array(np.sqrt((apart ** 2).sum(axis=1)))],
                names=["query", "node", "d"])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, vec)`` of the rows that can take part, one for each vec_id.

    Null and zero vectors, those with a null or non-finite component, and those
    whose length is not the commonest one are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .select("vec_id", F.col("embedding").alias("vec")).dropDuplicates(["vec_id"]))
    length = rows.agg(F.mode(F.size("vec"), True)).first()[0]
    return rows.where(F.size("vec") == (length or 0))


def _first(rows: DataFrame, keys: list[str], order: list[Column | str], count: int) -> DataFrame:
    """At most ``count`` rows of each key, in order; tasks drop the rest before the shuffle."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", place).where(F.col("_place") <= count).drop("_place")


def _planes(trees: int, bits: int, size: int):
    """Rows ``(node, tree, leaf, packed)``: the sides of ``bits`` planes in each tree."""
    planes = np.random.default_rng(7).normal(size=(size, trees * bits)).astype(np.float32)
    powers = 1 << np.arange(bits, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            matrix = batch.column("vec").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), size)
            matrix = (matrix / np.abs(matrix).max(axis=1, keepdims=True)).astype(np.float32)
            sides = ((matrix @ planes) > 0).reshape(len(batch), trees, bits) @ powers
            for tree in range(trees):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), pa.array(np.full(len(batch), tree, np.int32)),
                     pa.array(sides[:, tree]), batch.column("vec").cast(pa.list_(pa.float32()))],
                    names=["node", "tree", "leaf", "vec"])
    return run


def _near(matrix: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances between all rows of two matrices."""
    squares = (matrix ** 2).sum(1)[:, None] + (others ** 2).sum(1)[None] - 2 * matrix @ others.T
    return np.sqrt(np.maximum(squares, 0))


def _link_leaf(k: int):
    def run(leaf: pa.Table) -> pa.Table:
        leaf = leaf.combine_chunks()
        nodes = leaf["node"].to_numpy()
        matrix = leaf["vec"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1).astype(np.float64)
        count = min(k, len(nodes) - 1)
        links = []
        for start in range(0, len(nodes) if count else 0, 500):
            far = _near(matrix[start:start + 500], matrix)
            far[np.arange(len(far)), start + np.arange(len(far))] = np.inf
            best = np.argpartition(far, count - 1, axis=1)[:, :count]
            links.append((np.repeat(nodes[start:start + 500], count), nodes[best].ravel(),
                          np.take_along_axis(far, best, 1).ravel()))
        columns = [np.concatenate(c) for c in zip(*links)] if links else [[], [], []]
        return pa.table({"node": pa.array(columns[0], pa.int64()), "nbr": pa.array(columns[1], pa.int64()),
                         "d": pa.array(columns[2], pa.float64())})
    return run


def _first_graph(nodes: DataFrame, count: int, size: int, k: int, trees: int, leaf: int) -> DataFrame:
    bits = max(1, math.ceil(math.log2(max(2.0, count / leaf))))
    sided = nodes.mapInArrow(_planes(trees, bits, size), "node long, tree int, leaf long, vec array<float>")
    # One more tree has random parts for leaves: no node is alone in all trees.
    part = F.pmod(F.xxhash64("node"), F.lit(math.ceil(max(1, count) / (2 * leaf))))
    sided = sided.unionByName(nodes.select("node", F.lit(trees).alias("tree"), part.alias("leaf"),
                                           F.col("vec").cast("array<float>").alias("vec")))
    # A leaf that holds too many nodes is dealt into random parts.
    sizes = sided.groupBy("tree", "leaf").agg(F.ceil(F.count(F.lit(1)) / (4 * leaf)).alias("_parts"))
    dealt = (sided.join(sizes, ["tree", "leaf"])
             .withColumn("part", F.pmod(F.xxhash64("node", "tree"), F.col("_parts"))))
    links = dealt.groupBy("tree", "leaf", "part").applyInArrow(_link_leaf(k), LINK)
    return _first(links.groupBy("node", "nbr").agg(F.min("d").alias("d")), ["node"], ["d", "nbr"], k)


def _both_ways(graph: DataFrame, most: int) -> DataFrame:
    """The graph's links and, for each node, at most ``most`` of those that lead to it."""
    back = _first(graph.select(F.col("nbr").alias("node"), F.col("node").alias("nbr"), "d"),
                  ["node"], ["d", "nbr"], most)
    return graph.unionByName(back).select("node", "nbr").distinct()


def _introduce(best: int):
    """Tell each neighbour of a node about the nearest others that improve its list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.column("met"):
                met = row.values
                ids, worst = met.field("nbr").to_numpy(), met.field("worst").to_numpy()
                matrix = met.field("vec").flatten().to_numpy().reshape(len(ids), -1)
                if len(ids) < 2:
                    continue
                matrix = matrix.astype(np.float64)
                far = _near(matrix, matrix)
                np.fill_diagonal(far, np.inf)
                near = np.argsort(far, axis=1)[:, :best]
                far = np.take_along_axis(far, near, 1)
                a, b = np.nonzero(far < worst[:, None])
                found.append((ids[a], ids[near[a, b]], far[a, b]))
            columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.float64())], names=["node", "nbr", "d"])
    return run


def neighbour_graph(nodes: DataFrame, k: int = 20, trees: int = 12, leaf: int = 256,
                    rounds: int = 3) -> DataFrame:
    """``(node, nbr, d)``: about the ``k`` nearest others of every row ``(node, vec)``."""
    count, size = nodes.agg(F.count(F.lit(1)), F.max(F.size("vec"))).first()
    graph = _first_graph(nodes, count, size or 1, k, trees, leaf).checkpoint()
    for _ in range(rounds if count > leaf else 0):
        # A list with room left takes any link.
        worst = (graph.groupBy(F.col("node").alias("nbr"))
                 .agg(F.when(F.count(F.lit(1)) < k, float("inf")).otherwise(F.max("d")).alias("worst")))
        told = nodes.select(F.col("node").alias("nbr"), F.col("vec").cast("array<float>").alias("vec"))
        met = (_both_ways(graph, k // 2).join(told.join(worst, "nbr"), "nbr").groupBy("node")
               .agg(F.collect_list(F.struct("nbr", "worst", "vec")).alias("met")))
        links = graph.unionByName(met.select("met").mapInArrow(_introduce(5), LINK))
        links = links.groupBy("node", "nbr").agg(F.min("d").alias("d"))
        graph = _first(links, ["node"], ["d", "nbr"], k).checkpoint()
    return graph


def _walk(starts: DataFrame, nodes: DataFrame, graph: DataFrame, beam: int, steps: int) -> DataFrame:
    """``(query, node, d)``: the nearest nodes seen from ``(query, target, node)``."""
    ways = _both_ways(graph, 20).checkpoint()
    targets = starts.select("query", "target").dropDuplicates(["query"])

    def measured(pairs: DataFrame) -> DataFrame:
        return (pairs.join(nodes, "node").join(targets, "query")
                .select("query", "node", "target", "vec")
                .mapInArrow(_distances, "query long, node long, d double").withColumn("left", F.lit(False)))

    seen = measured(starts.select("query", "node").distinct()).checkpoint()
    for _ in range(steps):
        fresh = seen.where("NOT left")
        if fresh.isEmpty():
            break
        reached = (fresh.select("query", "node").join(ways, "node")
                   .select("query", F.col("nbr").alias("node")).distinct()
                   .join(seen.select("query", "node"), ["query", "node"], "left_anti"))
        seen = _first(seen.withColumn("left", F.lit(True)).unionByName(measured(reached)),
                      ["query"], ["d", "node"], beam).checkpoint()
    return seen.drop("left")


def nearest(vectors: DataFrame, queries: Column, count: int = 10, beam: int = 300,
            steps: int = 6) -> DataFrame:
    """The nearest rows of each row of ``vectors`` for which ``queries`` holds.

    Returns ``(query_id, rank, vec_id, score)`` with the Euclidean distance as
    score, nearest first, ties to the smaller vec_id, without the query itself.
    Rows that cannot take part (see ``usable_vectors``) are neither queries nor
    results.  Where fewer others exist, all are returned.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = usable_vectors(vectors)
    # Of equal vectors only the first ids can be results.
    members = _first(rows, ["vec"], ["vec_id"], count + 1)
    members = members.withColumn("node", F.min("vec_id").over(Window.partitionBy("vec"))).checkpoint()
    nodes = members.where("node = vec_id").select("node", "vec")
    asked = rows.where(queries).join(nodes, "vec").select(F.col("vec_id").alias("query_id"), "node").checkpoint()
    # Equal queries share one walk, and what it finds is cut before it is handed to each of them.
    starts = asked.select("node").distinct().join(nodes, "node").select(
        F.col("node").alias("query"), F.col("vec").alias("target"), "node")
    found = _walk(starts, nodes, neighbour_graph(nodes), max(beam, count + 1), steps)
    near = _first(found.join(members.select("node", "vec_id"), "node").select("query", "vec_id", "d"),
                  ["query"], ["d", "vec_id"], count + 1)
    results = (asked.join(near.withColumnRenamed("query", "node"), "node").where("vec_id != query_id")
               .select("query_id", "vec_id", F.col("d").alias("score")))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (results.withColumn("rank", place).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(read_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)
