"""Streaming entry points: per-minute trade statistics and the top-price list."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.trades import price_candidates
from contrail.session import delete_path, finished_batches
from contrail.streaming.leaderboard import price_list, running_top_trades
from contrail.streaming.sources import read_trade_stream
from contrail.streaming.windows import trade_windows_from_messages, window_file_layout


def with_trigger(writer, trigger: str | None, available_now: bool):
    """Apply a timer trigger, or drain what is available now and stop."""
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def write_json_stream(windows: DataFrame, path: str, checkpoint: str,
                      trigger: str | None = "60 seconds", available_now: bool = False,
                      name: str | None = None) -> StreamingQuery:
    """Append finished windows as JSON lines on a timer, resuming from ``checkpoint``.

    The file sink records each committed batch in its own log, so a restart
    neither repeats nor loses a window.
    """
    writer = (window_file_layout(windows).writeStream
              .format("json")
              .outputMode("append")
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger, available_now).start(path)


def trade_stats_job(spark: SparkSession, source: str, output_path: str, checkpoint: str,
                    kind: str = "files", starting: str | None = None,
                    trigger: str | None = "60 seconds", available_now: bool = False,
                    max_files_per_trigger: int | None = None, duration: str = "1 minute",
                    lateness: str = "3 minutes", once: bool = False, **source_options: str) -> StreamingQuery:
    """Continuous per-minute count, mean price and sales of the feed.

    A live topic starts at the latest offset unless ``starting`` says
    otherwise; a folder is read from its first file.  With ``once``, a message
    that is delivered several times counts once.
    """
    if starting is None:
        starting = "latest" if kind == "kafka" else "earliest"
    messages = read_trade_stream(spark, source, kind=kind, starting=starting,
                                 max_files_per_trigger=max_files_per_trigger, **source_options)
    windows = trade_windows_from_messages(messages, duration, lateness, once)
    return write_json_stream(windows, output_path, checkpoint, trigger, available_now)


def snapshot_version(snapshot_path: str, batch_id: int) -> str:
    return f"{snapshot_path.rstrip('/')}/batch={batch_id}"


def latest_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame | None:
    """The most recent window snapshot, or None before the first micro-batch."""
    finished = finished_batches(spark, snapshot_path)
    return spark.read.parquet(snapshot_version(snapshot_path, finished[-1])) if finished else None


def snapshot_stream(aggregated: DataFrame, snapshot_path: str, checkpoint: str,
                    trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Restate a streaming aggregate in full after each micro-batch.

    Complete output goes through ``foreachBatch`` into ``<snapshot_path>/batch=N``
    (a parquet folder per batch, rewritten on replay), so the snapshot is
    queryable by any reader (see ``latest_snapshot``) instead of living in the
    driver's memory.  Snapshots older than the previous one that this run
    wrote are removed.
    """
    written: set[int] = set()

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(snapshot_version(snapshot_path, batch_id))
        written.add(batch_id)
        for old_id in [b for b in written if b < batch_id - 1]:
            delete_path(batch.sparkSession, snapshot_version(snapshot_path, old_id))
            written.discard(old_id)

    writer = (aggregated.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    return with_trigger(writer, trigger, available_now).start()


def snapshot_trade_windows_job(spark: SparkSession, source: str, snapshot_path: str,
                               checkpoint: str, kind: str = "files", starting: str = "earliest",
                               trigger: str | None = None, available_now: bool = False,
                               max_files_per_trigger: int | None = None,
                               duration: str = "1 minute", **source_options: str) -> StreamingQuery:
    """Every window's totals so far, late rows included, restated each micro-batch."""
    messages = read_trade_stream(spark, source, kind=kind, starting=starting,
                                 max_files_per_trigger=max_files_per_trigger, **source_options)
    windows = trade_windows_from_messages(messages, duration, lateness=None)
    return snapshot_stream(windows, snapshot_path, checkpoint, trigger, available_now)


def show_price_list(board: DataFrame, batch_id: int, counts: dict | None = None) -> None:
    """Print the list cheapest first with prices to two decimals."""
    skipped = f", {counts['skipped']} of {counts['messages']} messages skipped" if counts else ""
    print(f"top prices after batch {batch_id}{skipped}:")
    price_list(board).orderBy("position").show(truncate=False)


def top_price_job(spark: SparkSession, source: str, board_path: str, checkpoint: str,
                  k: int = 10, kind: str = "files", starting: str = "earliest",
                  trigger: str | None = None, available_now: bool = False,
                  max_files_per_trigger: int | None = None,
                  on_update: Callable[[DataFrame, int, dict], None] | None = show_price_list,
                  **source_options: str) -> StreamingQuery:
    """Running list of the ``k`` dearest valid orders, kept across restarts.

    Invalid messages (not strict JSON, no object ``data``, a price that is not a
    number or an id that is not text) are skipped, counted per micro-batch
    below ``<board_path>/_counts`` and never stop the job.
    """
    messages = read_trade_stream(spark, source, kind=kind, starting=starting,
                                 max_files_per_trigger=max_files_per_trigger, **source_options)
    return running_top_trades(price_candidates(messages), board_path, checkpoint, k,
                              trigger=trigger, available_now=available_now, on_update=on_update)
