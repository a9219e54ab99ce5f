"""Stored steps, places in a sort order, and joins in which few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import fresh_dir


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows, written as Parquet below the shared folder and read from there."""
    path = fresh_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def in_sequence(rows: DataFrame, label: str, *order: str) -> DataFrame:
    """The rows with their ``place`` from 0 in the sort order, nulls first.

    Rows are sorted by range over all tasks, and only the number of rows of each
    task is summed up.  Equal rows are told apart by where they are stored, so
    they spread over tasks too.
    """
    rows = stored(rows, label).withColumn("_row", F.monotonically_increasing_id())
    placed = stored(rows.repartitionByRange(*order, "_row").sortWithinPartitions(*order, "_row").drop("_row")
                    .withColumn("_at", F.monotonically_increasing_id()), label)
    task = F.shiftright("_at", 33)
    tasks = placed.groupBy(task.alias("_task")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_count"))
    before = F.sum("_count").over(Window.orderBy("_task")) - F.col("_count")
    tasks = tasks.select("_task", (before - F.col("_first")).alias("_shift"))  # one row for each task
    return (placed.join(F.broadcast(tasks), task == F.col("_task"))
            .withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift"))


def join_facts(rows: DataFrame, facts: DataFrame, key: str, weight: str, most: int = 10_000) -> DataFrame:
    """Left join of ``rows`` with the one row of ``facts`` that each ``key`` has.

    ``weight`` tells how many rows a key has.  At most ``most`` keys can each
    have more than that share of all rows; they are broadcast, so that their
    rows stay where they are, and only rows of other keys are shuffled.  Rows
    without a key stay where they are too.  ``rows`` is read three times, so it
    should be a stored table.
    """
    total = facts.agg(F.sum(weight)).first()[0] or 0
    heavy = F.col(weight) * most > total
    hot, rest = F.broadcast(facts.where(heavy).drop(weight)), facts.where(~heavy).drop(weight)
    shuffled = rows.join(hot.select(key), key, "left_anti").where(F.col(key).isNotNull()).join(rest, key, "left")
    return (rows.join(hot, key).unionByName(shuffled)
            .unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True))
