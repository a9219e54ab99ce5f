"""The running list of the k dearest valid orders, kept across micro-batches.

State is a small versioned table: after micro-batch N the list is written to
``<board>/batch=N``.  Each batch first reduces its own candidates to their k
best with a distributed top-k, then merges them with the list of batch N-1 and
keeps k rows, so state never exceeds k rows whatever the input size.  A batch
replayed after a restart rebuilds its version from the previous one, which
makes the update idempotent; source progress lives in the query checkpoint.
Versions older than N-1 that the running query wrote itself are removed, so
the folder stays small however long the stream runs.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.session import (
    delete_path, finished_batches, path_exists, read_small_text, write_small_text,
)

BOARD_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("message", T.StringType()),
])


def candidate_order():
    """Highest price first, then id descending, then message descending (binary text)."""
    return [F.col("price").desc(), F.col("id").desc(), F.col("message").desc()]


def best_k(candidates: DataFrame, k: int) -> DataFrame:
    """The k best candidates with their 1-based rank."""
    top = candidates.select("id", "price", "message").orderBy(*candidate_order()).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*candidate_order())))
            .select("rank", "id", "price", "message"))


COUNT_FIELDS = ("messages", "skipped", "total_messages", "total_skipped")
COUNTS_SCHEMA = T.StructType([T.StructField("batch", T.LongType())]
                             + [T.StructField(f, T.LongType()) for f in COUNT_FIELDS])


def board_version(board: str, batch_id: int) -> str:
    return f"{board.rstrip('/')}/batch={batch_id}"


def counts_version(board: str, batch_id: int) -> str:
    # A leading underscore keeps the counts out of readers of the list itself.
    return f"{board.rstrip('/')}/_counts/batch-{batch_id}.json"


def read_counts(spark: SparkSession, board: str, batch_id: int) -> dict:
    """The counts record of micro-batch ``batch_id`` (zeros before the first batch)."""
    text = read_small_text(spark, counts_version(board, batch_id)) if batch_id >= 0 else None
    if not text:
        return {"batch": batch_id, **{f: 0 for f in COUNT_FIELDS}}
    return json.loads(text)


def skipped_messages(spark: SparkSession, board: str) -> dict:
    """Messages read and skipped in the latest micro-batch and in total."""
    ids = finished_batches(spark, board)
    return read_counts(spark, board, ids[-1] if ids else -1)


def read_board(spark: SparkSession, board: str, batch_id: int) -> DataFrame:
    """The list as it stood after micro-batch ``batch_id`` (empty if never written)."""
    path = board_version(board, batch_id)
    if batch_id < 0 or not path_exists(spark, path):
        return spark.createDataFrame([], BOARD_SCHEMA)
    return spark.read.schema(BOARD_SCHEMA).parquet(path)


def latest_board(spark: SparkSession, board: str) -> DataFrame:
    """The most recent list below ``board``, found by listing its versions."""
    ids = finished_batches(spark, board)
    return read_board(spark, board, ids[-1] if ids else -1)


def board_updater(board: str, k: int = 10,
                  on_update: Callable[[DataFrame, int, dict], None] | None = None):
    """A ``foreachBatch`` function that merges each micro-batch into the list.

    The batch holds every message with its ``status`` (see
    ``price_candidates``).  Valid messages are ranked and invalid ones only
    counted, in one pass: the bounded sort puts valid rows first and the
    filter runs on its k rows.  ``on_update(list_df, batch_id, counts)`` runs
    after each new version is written, for example to print the current list.
    """
    written: set[int] = set()

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = Observation(f"top_prices_{batch_id}")
        observed = batch.observe(seen, F.count(F.lit(1)).alias("messages"),
                                 F.count_if(F.col("status") != "ok").alias("skipped"))
        valid = F.col("status") == "ok"
        fresh = (observed.orderBy(valid.desc(), *candidate_order()).limit(k)
                 .where(valid).select("id", "price", "message"))
        finished = finished_batches(spark, board)
        if batch_id > 0 and batch_id - 1 not in finished:
            raise RuntimeError(f"{board} lacks the list before batch {batch_id}; "
                               "start with a new board and a new checkpoint")
        if finished and finished[-1] > batch_id:
            raise RuntimeError(f"{board} already holds batch {finished[-1]} of another stream")
        previous = read_board(spark, board, batch_id - 1).select("id", "price", "message")
        merged = best_k(previous.unionByName(fresh), k)
        merged.coalesce(1).write.mode("overwrite").parquet(board_version(board, batch_id))
        before = read_counts(spark, board, batch_id - 1)
        messages = int(seen.get.get("messages", 0))
        skipped = int(seen.get.get("skipped", 0))
        counts = {"batch": batch_id, "messages": messages, "skipped": skipped,
                  "total_messages": before["total_messages"] + messages,
                  "total_skipped": before["total_skipped"] + skipped}
        write_small_text(spark, counts_version(board, batch_id), json.dumps(counts) + "\n")
        written.add(batch_id)
        for old_id in [b for b in written if b < batch_id - 1]:
            delete_path(spark, board_version(board, old_id))
            delete_path(spark, counts_version(board, old_id))
            written.discard(old_id)
        if on_update is not None:
            on_update(read_board(spark, board, batch_id), batch_id, counts)
    return update


def running_top_trades(candidates: DataFrame, board: str, checkpoint: str, k: int = 10,
                       trigger: str | None = None, available_now: bool = False,
                       on_update: Callable[[DataFrame, int, dict], None] | None = None):
    """Start a stream keeping the ``k`` best of ``candidates`` seen so far in ``board``.

    ``candidates`` is a stream with ``status``, ``id``, ``price`` and
    ``message`` (see ``price_candidates``); only rows with status 'ok' rank.
    Returns the running ``StreamingQuery``.
    """
    writer = (candidates.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(board_updater(board, k, on_update)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def price_list(board: DataFrame) -> DataFrame:
    """The list cheapest first: ``position, id, price, price_text`` (two decimals).

    The list holds at most k rows, so one ordered window over it is cheap.
    """
    return board.select(F.row_number().over(Window.orderBy(F.col("rank").desc())).alias("position"),
                        "id", "price", F.format_string("%.2f", F.col("price")).alias("price_text"))
