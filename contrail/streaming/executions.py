"""Executions joined to their orders while both feeds run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.fills import fill_reports, order_messages
from contrail.streaming.jobs import with_trigger
from contrail.streaming.sources import read_trade_stream

#: Three minutes, and a second because rows exactly at the watermark are dropped.
LATENESS = "3 minutes 1 second"


def order_fills(orders: DataFrame, fills: DataFrame, within: str = "24 hours", lateness: str = LATENESS) -> DataFrame:
    """``(order_id, ordered_at, trade_id, traded_at, price, amount)`` of each order and each of its trades.

    ``orders`` and ``fills`` are raw messages, as streams or tables.  A pair is
    given once, as soon as both messages are there, whichever comes first, if
    their own times are at most ``within`` apart.  Repeated deliveries are
    forgotten once they would be too late, and both sides once nothing on time
    can meet them, so the state is bounded by that span of time.
    """
    created = (order_messages(orders).where("event = 'order_created' AND order_id IS NOT NULL AND micros IS NOT NULL")
               .select("order_id", F.timestamp_micros("micros").alias("ordered_at"))
               .withWatermark("ordered_at", lateness).dropDuplicates(["order_id", "ordered_at"]))
    traded = (fill_reports(fills).where("id IS NOT NULL AND micros IS NOT NULL")
              .select(F.col("id").cast("string").alias("trade_id"), F.timestamp_micros("micros").alias("traded_at"),
                      "price", "amount", F.col("order_ids").cast("array<string>").alias("order_ids"))
              .withWatermark("traded_at", lateness).dropDuplicates(["trade_id", "traded_at"])
              .select(F.explode("order_ids").alias("_order"), "trade_id", "traded_at", "price", "amount"))
    near = F.expr(f"traded_at BETWEEN ordered_at - INTERVAL {within} AND ordered_at + INTERVAL {within}")
    return created.join(traded, (F.col("order_id") == F.col("_order")) & near).select(
        "order_id", "ordered_at", F.col("trade_id").cast("long").alias("trade_id"), "traded_at", "price", "amount")


def order_fills_job(spark: SparkSession, orders: str, fills: str, output: str, checkpoint: str, kind: str = "files",
                    starting: str | None = None, trigger: str | None = "60 seconds", available_now: bool = False,
                    max_files_per_trigger: int | None = None, **source_options: str) -> StreamingQuery:
    """Append every order's executions to Parquet files as they happen, resuming from ``checkpoint``.

    ``orders`` and ``fills`` are two topics or two folders of messages.
    """
    starting = starting or ("latest" if kind == "kafka" else "earliest")
    feeds = [read_trade_stream(spark, source, kind=kind, starting=starting,
                               max_files_per_trigger=max_files_per_trigger, **source_options)
             for source in (orders, fills)]
    writer = (order_fills(*feeds).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger, available_now).start(output)
