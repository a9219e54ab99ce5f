"""Groups of near-duplicate vectors by an epsilon grid order join.

Vectors are scaled to length 1, where a cosine is a distance, and sorted by
their grid cells on the leading principal dimensions.  The join takes the
sorted sequence with itself: two intervals whose bounding boxes are too far
apart cannot hold a link and are skipped, others are split and joined again.
The last intervals are compared in full inside tasks.  Tasks return how many
links each vector has and only those links that join two groups, so groups of
copies stay small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.components import components
from contrail.llm.forest import Forest
from contrail.llm.rows import in_sequence, join_facts, stored
from contrail.session import ensure_checkpoint_dir
from contrail.sources.tables import read_table

#: Vectors of an interval that one task compares with another interval.
INTERVAL = 8192
#: Vectors on each side that are compared at once.
PIECE = 1024
#: Leading principal dimensions of the bounding boxes, and of the grid.
LEADING, GRID = 16, 6
#: An interval has so many parts.
FAN = 3  # as a power of two


def _directions(column: pa.Array, size: int) -> np.ndarray:
    """Vectors scaled to length 1, short ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = np.zeros((len(column), size))
    matrix[np.arange(size)[None] < lengths[:, None]] = flat
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _moments(size: int):
    """Count, sums and products of directions, one row for each task and row of the matrix."""
    def run(batches):
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if len(batch):
                rows = np.hstack([np.ones((len(batch), 1)), _directions(batch.column("vec"), size)])
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(list(total))], names=["i", "row"])
    return run


def _axes(vectors: DataFrame, size: int) -> np.ndarray:
    """The leading principal dimensions of all directions, from ``size`` x ``size`` sums."""
    cells = (vectors.select("vec").mapInArrow(_moments(size), "i long, row array<double>")
             .select("i", F.posexplode("row").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")))
    total = np.zeros((size + 1, size + 1))
    for i, j, x in cells.collect():  # bounded by the square of a vector's length
        total[i, j] = x
    mean = total[0, 1:] / total[0, 0]
    values, axes = np.linalg.eigh(total[1:, 1:] / total[0, 0] - np.outer(mean, mean))
    return axes[:, np.argsort(-values)[:LEADING]]


def _coordinates(directions: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Place on each axis, and what is left over; distances between these are never too large."""
    lead = directions @ axes
    rest = np.sqrt(np.maximum(0, 1 - (lead ** 2).sum(1, keepdims=True)))
    return np.hstack([lead, rest])


def _locate(axes: np.ndarray, far: float):
    def run(batches):
        for batch in batches:
            if len(batch):
                at = _coordinates(_directions(batch.column("vec"), len(axes)), axes)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(np.floor(at[:, :GRID] / far).astype(np.int32))), pa.array(list(at))],
                    names=[*batch.schema.names, "cell", "at"])
    return run


def _compare(cosine: float, axes: np.ndarray, far: float):
    """Links inside a pair of intervals: each vector's number of them, and those that join groups."""
    def run(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("place").combine_chunks()
        place, copies = tile["place"].to_numpy(), tile["copies"].to_numpy()
        rows = _directions(tile["vec"].combine_chunks(), len(axes))
        rough, at = rows.astype(np.float32), _coordinates(rows, axes)
        links, forest = np.zeros(len(rows), np.int64), Forest(len(rows))

        def join(a: slice, b: slice) -> None:
            gap = np.maximum(at[a].min(0) - at[b].max(0), at[b].min(0) - at[a].max(0))
            if (np.maximum(gap, 0) ** 2).sum() > far ** 2 + 1e-9:
                return
            long, short = (a, b) if a.stop - a.start >= b.stop - b.start else (b, a)
            if long.stop - long.start > PIECE:
                middle = (long.start + long.stop) // 2
                halves = slice(long.start, middle), slice(middle, long.stop)
                if a == b:
                    join(halves[0], halves[1])
                    join(halves[0], halves[0])
                    join(halves[1], halves[1])
                else:
                    for half in halves:
                        join(half, short)
                return
            if (rough[a] @ rough[b].T).max() < cosine - 1e-5:
                return
            near = rows[a] @ rows[b].T >= cosine
            if a == b:
                np.fill_diagonal(near, False)
            else:
                links[b] += copies[a] @ near
            links[a] += near @ copies[b]
            x, y = np.nonzero(near)
            forest.link(x + a.start, y + b.start)

        first = np.searchsorted(place, (place[0] // INTERVAL + 1) * INTERVAL) if len(place) else 0
        own, other = slice(0, int(first)), slice(int(first), len(place))
        join(own, other if other.start < other.stop else own)
        used = np.nonzero(links)[0]
        a, b = forest.edges()
        return pa.table({"node": np.concatenate([place[used], place[a]]),
                         "links": np.concatenate([links[used], np.zeros(len(a), np.int64)]),
                         "other": pa.concat_arrays([pa.nulls(len(used), pa.int64()), pa.array(place[b], pa.int64())])})
    return run


def _near(far: float) -> Column:
    """Whether two bounding boxes are at most ``far`` apart."""
    apart = F.zip_with(F.zip_with("a.low", "b.high", lambda x, y: x - y), F.zip_with("b.low", "a.high", lambda x, y: x - y),
                       lambda x, y: F.greatest(x, y, F.lit(0.0)))
    return F.aggregate(apart, F.lit(0.0), lambda total, x: total + x * x) <= far ** 2 + 1e-9


def _interval_pairs(sequence: DataFrame, far: float) -> DataFrame:
    """Pairs ``(a, b)`` of intervals of the sequence that may hold links, found from the whole sequence down."""
    parts = range(LEADING + 1)
    sides = [F.min(F.get("at", F.lit(i))).alias(f"l{i}") for i in parts] + [
        F.max(F.get("at", F.lit(i))).alias(f"h{i}") for i in parts]
    boxes = stored(sequence.groupBy(F.expr(f"place div {INTERVAL}").alias("id")).agg(*sides), "vector-boxes")
    count = (boxes.agg(F.max("id")).first()[0] or 0) + 1
    pairs = sequence.sparkSession.range(1).select(F.col("id").alias("a"), F.col("id").alias("b"))
    for level in reversed(range(0, max(1, (count - 1).bit_length()), FAN)):
        inner = boxes.groupBy(F.shiftright("id", level).alias("id")).agg(
            F.array(*[F.min(f"l{i}") for i in parts]).alias("low"), F.array(*[F.max(f"h{i}") for i in parts]).alias("high"))
        a, b = (inner.select(F.shiftright("id", FAN).alias(f"_{side}"), F.struct("id", "low", "high").alias(f"{side}x"))
                for side in "ab")
        pairs = (pairs.join(a, F.col("a") == F.col("_a")).join(b, F.col("b") == F.col("_b"))
                 .select(F.col("ax").alias("a"), F.col("bx").alias("b")).where("a.id <= b.id").where(_near(far))
                 .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))
    return pairs


def vector_groups(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding)``.

    Two vectors are linked if their cosine is at least ``cosine``; ``n_links``
    counts the rows linked directly.  A component is all that links reach, named
    by its smallest vec_id, which is the one kept.

    Vectors that are null, empty or zero, or hold a null or non-finite entry, are
    linked with nothing and kept.  Shorter vectors count as filled up with
    zeros.  Rows that share a vec_id are vectors of their own.  Other columns are
    ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    far = float(np.sqrt(2 - 2 * cosine))
    fit = (F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
           & F.exists("vec", lambda x: x != 0))
    rows = vectors.select("vec_id", F.col("embedding").alias("vec"))
    key = F.struct(F.xxhash64("vec"), F.xxhash64(F.lit(1), "vec"))
    rows = stored(rows.select("vec_id", F.when(fit, F.col("vec")).alias("vec"), F.when(fit, key).alias("key")), "vectors")
    distinct = stored(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.first("vec").alias("vec"), F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    size = distinct.agg(F.max(F.size("vec"))).first()[0]
    if size is None:
        alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
        return alone.withColumn("kept", F.lit(True))
    axes = _axes(distinct, size)
    located = distinct.mapInArrow(_locate(axes, far), T.StructType(
        [*distinct.schema, T.StructField("cell", T.ArrayType(T.IntegerType())), T.StructField("at", T.ArrayType(T.DoubleType()))]))
    sequence = stored(in_sequence(located, "vector-order", "cell", "key"), "vector-sequence")
    pairs = stored(_interval_pairs(sequence, far), "vector-tiles")
    needed = pairs.select(F.struct("a", "b").alias("tile"), F.explode(F.array_distinct(F.array("a", "b"))).alias("part"))
    members = sequence.select(F.expr(f"place div {INTERVAL}").alias("part"), "place", "copies", "vec")
    found = stored(needed.join(members, "part").select("tile", "place", "copies", "vec").groupBy("tile")
                   .applyInArrow(_compare(cosine, axes, far), "node long, links long, other long"), "vector-links")
    counts = found.groupBy(F.col("node").alias("place")).agg(F.sum("links").alias("links"))
    groups = components(found.where("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")))
    placed = (sequence.select("place", "key", "least", "copies").join(counts, "place", "left")
              .join(groups.withColumnRenamed("node", "place"), "place", "left")
              .withColumn("component", F.coalesce("component", "place")))
    placed = stored(placed, "vector-groups")
    names = placed.groupBy("component").agg(F.min("least").alias("component_id"), F.count(F.lit(1)).alias("_members"))
    facts = join_facts(placed, names, "component", "_members").select(
        "key", "copies", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = join_facts(rows.drop("vec"), facts, "key", "copies")
    return (known.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate vectors among all ``embeddings``."""
    return vector_groups(read_table(spark, tables, "embeddings"))
