"""Per-minute trade statistics on a stream: final windows and live snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.trades import parse_trades, window_aggregates


def finalized_trade_windows(trades: DataFrame, duration: str = "1 minute",
                            lateness: str = "3 minutes") -> DataFrame:
    """Tumbling-window statistics that accept out-of-order trades.

    With append output each window is emitted once, when the watermark (the
    largest event time seen minus ``lateness``) passes its end; rows older than
    the watermark are dropped and window state is evicted, so state stays
    bounded by the lateness allowance.
    """
    return (trades.where(F.col("event_time").isNotNull())
            .withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", duration).alias("window"))
            .agg(*window_aggregates()))


def without_repeats(trades: DataFrame, duration: str = "1 minute", lateness: str = "3 minutes") -> DataFrame:
    """The first delivery of each message, with its ``window``.

    A message is remembered by a digest of its text until the watermark passes
    the end of its window.  After that, repeats are too late to count anyway.
    """
    return (trades.where(F.col("event_time").isNotNull())
            .withWatermark("event_time", lateness)
            .withColumn("window", F.window("event_time", duration))
            .withColumn("_digest", F.unhex(F.sha2("message", 256)))
            .dropDuplicates(["_digest", "window"]))


def running_trade_windows(trades: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Window statistics over everything read so far, late rows included.

    Meant for complete output: each micro-batch restates every window.
    """
    return (trades.where(F.col("event_time").isNotNull())
            .groupBy(F.window("event_time", duration).alias("window"))
            .agg(*window_aggregates()))


def window_file_layout(windows: DataFrame) -> DataFrame:
    """Columns of the written window files: ``window{start,end}, Count, AvgPrice, SalesTotal``."""
    return windows.select("window", F.col("trade_count").alias("Count"),
                          F.col("avg_price").alias("AvgPrice"),
                          F.col("sales_total").alias("SalesTotal"))


def flat_windows(windows: DataFrame) -> DataFrame:
    """``window_start, window_end, trade_count, avg_price, sales_total``."""
    return windows.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"),
                          "trade_count", "avg_price", "sales_total")


def flat_window_files(written: DataFrame) -> DataFrame:
    """Read-back window files in the flat column layout."""
    return written.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"),
                          F.col("Count").alias("trade_count"),
                          F.col("AvgPrice").alias("avg_price"),
                          F.col("SalesTotal").alias("sales_total"))


def trade_windows_from_messages(messages: DataFrame, duration: str = "1 minute",
                                lateness: str | None = "3 minutes", once: bool = False) -> DataFrame:
    """Messages -> typed trades -> windows (finalized when ``lateness`` is set).

    With ``once``, repeated deliveries of a message are left out of finalized windows.
    """
    trades = parse_trades(messages)
    if once and lateness is not None:
        return without_repeats(trades, duration, lateness).groupBy("window").agg(*window_aggregates())
    if lateness is None:
        return running_trade_windows(trades, duration)
    return finalized_trade_windows(trades, duration, lateness)
