"""Vectors projected on their leading principal components and scaled to variance 1.

The components come from the centred vectors themselves, never from products of
them, which would halve the digits: every task reduces its rows to a small
triangular matrix by blockwise QR, these are reduced together, and the last one
gives its singular values and vectors (see ``singular``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.rows import stored
from contrail.llm.singular import right_singular_vectors
from contrail.sources.tables import read_table

#: Rows that are reduced at once.
BLOCK = 4096
#: Parts in which the tasks' triangular matrices are reduced before the last one.
PARTS = 32


@dataclass
class Whitening:
    """What is needed to whiten a vector: everything here has the size of one vector or its square."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.count * x - self.sums) / self.count

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def _integers(column: pa.Array, size: int) -> np.ndarray:
    """Arrays as rows of a matrix, short ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(column), size), np.int64)
    matrix[np.arange(size)[None] < lengths[:, None]] = column.flatten().to_numpy()
    return matrix


def grid_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, x)``: entries times ``scale``, rounded down, of all vectors without null or non-finite entries."""
    fit = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(fit).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale)).alias("x"))


def _summed(rows: DataFrame, width: int, kind: str, row_sums) -> np.ndarray:
    """The sum of ``row_sums(x)``, an array of ``width`` numbers, over all batches of rows."""
    def run(batches):
        total = np.zeros(width, np.int64 if kind == "long" else np.float64)
        for batch in batches:
            if len(batch):
                total += row_sums(batch.column("x"))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], names=["i", "total"])
    parts = rows.select("x").mapInArrow(run, f"i long, total {kind}")
    found = dict(parts.groupBy("i").agg(F.sum("total")).collect())
    return np.array([found.get(i, 0) for i in range(width)])


def _reduce(rows: np.ndarray | None, more: np.ndarray) -> np.ndarray:
    """The triangular factor of two blocks of rows, one below the other."""
    both = more if rows is None else np.vstack([rows, more])
    return np.linalg.qr(both, mode="r")


def _triangle(fit: DataFrame, model: Whitening) -> np.ndarray:
    """A square matrix ``R`` for which ``R'R`` is the sum of products of all centred rows."""
    size = len(model.sums)

    def reduce_rows(batches):
        done = None
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                done = _reduce(done, model.centred(_integers(batch.column("x").slice(start, BLOCK), size)))
        if done is not None:
            yield pa.RecordBatch.from_arrays([pa.array([done.ravel()], pa.list_(pa.float64()))], names=["r"])

    def reduce_parts(part: pa.Table) -> pa.Table:
        done = None
        for r in part["r"].to_pylist():
            done = _reduce(done, np.array(r).reshape(-1, size))
        return pa.table({"r": pa.array([done.ravel()], pa.list_(pa.float64()))})

    reduced = (fit.select("x").mapInArrow(reduce_rows, "r array<double>")
               .groupBy((F.spark_partition_id() % PARTS).alias("part")).applyInArrow(reduce_parts, "r array<double>"))
    done = np.zeros((size, size))
    for (r,) in reduced.collect():  # one small matrix for each of the parts
        done = _reduce(done, np.array(r).reshape(-1, size))
    return done


def learn_whitening(rows: DataFrame, components: int = 4) -> Whitening | None:
    """Fit to the distinct ``x`` of the rows, each counted once; None without rows.

    Components without variance are left out, so there can be fewer than asked for.
    """
    fit = stored(rows.select("x").distinct(), "whitening-fit")
    count, size = fit.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    if not count or not size:
        return None
    sums = _summed(fit, size, "long", lambda x: _integers(x, size).sum(0))
    model = Whitening(count, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    triangle = _triangle(fit, model) / np.sqrt(count)
    model.total = float((triangle ** 2).sum())
    model.variances, model.components = right_singular_vectors(triangle, components)
    kept = len(model.variances)
    if kept:
        mean = _summed(fit, kept, "double", lambda x: model.whiten(_integers(x, size)).sum(0)) / count

        def products(x: pa.Array) -> np.ndarray:
            off = model.whiten(_integers(x, size)) - mean
            return (off.T @ off).ravel()
        spread = _summed(fit, kept ** 2, "double", products).reshape(kept, kept) / count
        model.identity_error = float(np.abs(spread - np.eye(kept)).max())
    return model


def whiten_vectors(rows: DataFrame, model: Whitening) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` of all rows ``(vec_id, x)``.

    Components count from 1, that of the greatest variance.  ``deviation`` is
    the exact squared distance of ``n`` times the vector from the sum of all;
    it is null where a long cannot hold it.
    """
    size, kept = len(model.sums), len(model.variances)

    def run(batches):
        for batch in batches:
            x = _integers(batch.column("x"), size)
            apart = model.count * x - model.sums
            fits = (apart.astype(np.float64) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
            exact = pa.array((apart ** 2).sum(1), mask=~fits)
            white = model.whiten(x)
            for i in range(kept):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(np.full(len(x), i + 1, np.int32)), exact, pa.array(white[:, i]),
                     pa.array(np.full(len(x), model.variances[i] / model.total))],
                    names=["vec_id", "component", "deviation", "whitened", "explained"])
    found = rows.mapInArrow(run, "vec_id long, component int, deviation long, whitened double, explained double")
    return found.select("vec_id", "component", F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                        "explained", F.lit(model.identity_error).alias("identity_error"))


def whitened_vectors(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Whiten the rows ``(vec_id, embedding)`` by their own components.

    Vectors that are null or hold a null or non-finite entry are left out;
    shorter ones count as filled up with zeros.  Repeated vectors are whitened
    each time but weigh once in the fit.  Without any variance, as in an empty
    table or with one distinct vector, there are no components and no rows.
    Other columns are ignored.
    """
    rows = stored(grid_vectors(vectors, scale).select(F.col("vec_id").cast("long").alias("vec_id"), "x"), "whitening-rows")
    none = Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    return whiten_vectors(rows, learn_whitening(rows, components) or none)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All ``embeddings`` on their four leading components."""
    return whitened_vectors(read_table(spark, tables, "embeddings"))
