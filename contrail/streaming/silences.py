"""Stretches in which a feed was quiet, corrected when late messages arrive.

State is a small versioned table of busy stretches: runs of messages that are no
further apart than the allowed gap.  A micro-batch is first reduced to the
earliest and latest time of each slot as long as that gap, then joined with the
stretches of the batch before.  So a late message can shorten, split or remove a
silence reported long ago, and the state grows with the number of silences, not
with that of the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.fills import message_times
from contrail.session import delete_path, finished_batches
from contrail.streaming.jobs import with_trigger
from contrail.streaming.sources import read_trade_stream

STRETCH_SCHEMA = "feed string, since long, until long"


def busy_slots(times: DataFrame, gap: int) -> DataFrame:
    """``(feed, since, until)``: first and last of the ``micros`` in each slot of ``gap`` microseconds.

    Times within a slot are never further apart than the gap, and map tasks
    reduce them before the shuffle.
    """
    slot = F.col("micros") - F.pmod("micros", F.lit(gap))
    return (times.where("micros IS NOT NULL").groupBy("feed", slot.alias("_slot"))
            .agg(F.min("micros").alias("since"), F.max("micros").alias("until")).drop("_slot"))


def joined_stretches(stretches: DataFrame, gap: int) -> DataFrame:
    """Stretches with those joined that overlap or are at most ``gap`` microseconds apart.

    Each feed is put in order by one task, which gets at most one row for each slot of time.
    """
    order = Window.partitionBy("feed").orderBy("since", "until")
    reached = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("since") - F.col("_reached") <= gap, 0).otherwise(1)
    return (stretches.withColumn("_reached", reached).withColumn("_run", F.sum(starts).over(order))
            .groupBy("feed", "_run").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("_run"))


def silences(stretches: DataFrame) -> DataFrame:
    """``(feed, quiet_from, quiet_until)``: what lies between neighbouring busy stretches."""
    before = F.lag("until").over(Window.partitionBy("feed").orderBy("since"))
    return (stretches.withColumn("_before", before).where("_before IS NOT NULL")
            .select("feed", F.timestamp_micros("_before").alias("quiet_from"),
                    F.timestamp_micros("since").alias("quiet_until")))


def latest_silences(spark: SparkSession, path: str) -> DataFrame:
    """The silences known after the last finished micro-batch."""
    done = finished_batches(spark, path)
    return silences(_version(spark, path, done[-1] if done else None))


def _version(spark: SparkSession, path: str, batch: int | None) -> DataFrame:
    if batch is None:
        return spark.createDataFrame([], STRETCH_SCHEMA)
    return spark.read.schema(STRETCH_SCHEMA).parquet(f"{path}/batch={batch}")


def feed_silences_job(spark: SparkSession, feeds: dict[str, str], path: str, checkpoint: str, seconds: int = 60,
                      kind: str = "files", starting: str | None = None, trigger: str | None = "60 seconds",
                      available_now: bool = False, max_files_per_trigger: int | None = None,
                      **source_options: str) -> StreamingQuery:
    """Keep the silences of more than ``seconds`` of each feed below ``path`` while the feeds run.

    ``feeds`` names each feed's topic or folder.  Messages without a time do not
    end a silence.  Read the result with ``latest_silences``.
    """
    starting = starting or ("latest" if kind == "kafka" else "earliest")
    gap, times, written = seconds * 1_000_000, None, set()
    for feed, source in feeds.items():
        messages = read_trade_stream(spark, source, kind=kind, starting=starting,
                                     max_files_per_trigger=max_files_per_trigger, **source_options)
        part = message_times(messages).select(F.lit(feed).alias("feed"), "micros")
        times = part if times is None else times.unionByName(part)

    def update(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        done = finished_batches(session, path)
        if (number and number - 1 not in done) or (done and done[-1] > number):
            raise RuntimeError(f"{path} does not end before batch {number}; start with a new folder and checkpoint")
        known = _version(session, path, number - 1 if number else None)
        stretches = joined_stretches(known.unionByName(busy_slots(batch, gap)), gap)
        stretches.write.mode("overwrite").parquet(f"{path}/batch={number}")
        written.add(number)
        for old in [n for n in written if n < number - 1]:
            delete_path(session, f"{path}/batch={old}")
            written.discard(old)

    writer = times.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return with_trigger(writer, trigger, available_now).start()
