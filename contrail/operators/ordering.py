"""Global row positions without moving a whole result into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import ensure_checkpoint_dir

#: The bits of ``monotonically_increasing_id`` that count the rows of a partition; those above number the partitions.
PLACES = 2**33 - 1


def with_position(df: DataFrame, lead: str, then: Sequence[Column], lead_desc: bool = False,
                  name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in the order ``lead``, then ``then``.

    Rows are numbered inside each group of equal ``lead`` values (a parallel
    window partitioned by ``lead``); each group's offset is the number of rows
    in the groups before it, worked out over the small table of group sizes.
    ``lead`` sorts ascending (or descending) with nulls last, and ``then`` must
    make the order total.

    The rows are checkpointed first (to the session's checkpoint folder), so
    the numbering and the group sizes read one materialised copy instead of
    computing the input twice.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    group = F.col("_pos_lead")
    group_order = group.desc_nulls_last() if lead_desc else group.asc_nulls_last()
    sizes = df.groupBy(F.col(lead).alias("_pos_lead")).agg(F.count(F.lit(1)).alias("_pos_n"))
    before = Window.orderBy(group_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, F.coalesce(F.sum("_pos_n").over(before), F.lit(0))
                           .alias("_pos_offset"))
    numbered = df.withColumn("_pos_rn", F.row_number().over(
        Window.partitionBy(F.col(lead)).orderBy(*then)))
    joined = numbered.join(offsets, numbered[lead].eqNullSafe(offsets["_pos_lead"]), "inner")
    return joined.select((F.col("_pos_offset") + F.col("_pos_rn")).cast("long").alias(name),
                         *[numbered[c] for c in df.columns])


def sorted_parts(df: DataFrame, order: Sequence[str], once: bool = False) -> DataFrame:
    """The rows, sorted over all tasks, with ``_part`` and ``_at``: the part of the order, and the place in it.

    Parts follow each other in the order, nulls first, and are about equally
    long whatever the values are, as ``order`` must make the order total.  With
    ``once``, of rows that are equal in ``order`` one is kept; they meet in one
    part, next to each other, so this moves no rows.  The rows are checkpointed
    before and after sorting, so they are computed once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    parts = df.checkpoint().repartitionByRange(*order)
    if once:
        copy = F.row_number().over(Window.partitionBy(*order).orderBy(order[-1]))
        parts = parts.withColumn("_copy", copy).where("_copy = 1").drop("_copy")
    parts = parts.sortWithinPartitions(*order)
    return parts.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")).checkpoint()


def last_before(df: DataFrame, order: Sequence[str], value: Column) -> DataFrame:
    """The rows with ``latest``: the last non-null ``value`` of the rows before them in the order.

    Each part of the order is worked on by itself; the last value of the parts
    before it comes from a table with one row for each part.
    """
    rows = sorted_parts(df.withColumn("_value", value), order)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("_part").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_at"))).alias("_last"))
    carried = carried.select("_part", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    own = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_latest", F.last("_value", ignorenulls=True).over(own)).join(carried, "_part")
            .select(*df.columns, F.coalesce("_latest", "_carried").alias("latest")))


def count_before(df: DataFrame, order: Sequence[str], marked: Column, once: bool = False,
                 with_marked: bool = True) -> DataFrame:
    """The rows with ``marks``: how many rows up to and with them in the order are ``marked``.

    With ``once``, rows equal in ``order`` count once.  Without ``with_marked``,
    only the rows that are not marked are returned.

    Rows stay in the part they were sorted into: a row's place among all rows
    of its part, less its place among the unmarked ones, is the number of
    marked rows before it.
    """
    rows = sorted_parts(df.withColumn("_mark", F.coalesce(marked, F.lit(False))), order, once)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("_part").agg(F.count_if("_mark").alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carried"))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(PLACES))
    counted = rows.where("NOT _mark").withColumn("_own", F.col("_at").bitwiseAND(F.lit(PLACES)) - place)
    if with_marked:
        counted = counted.unionByName(rows.where("_mark").withColumn("_own", place + 1))
    # One row for each part, so a small table however many rows there are.
    return counted.join(F.broadcast(carried), "_part").select(*df.columns, (F.col("_own") + F.col("_carried")).alias("marks"))
