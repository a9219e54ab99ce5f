"""Streams over folders of message files: watermarks, restarts, snapshots, top prices."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from contrail.operators import trades as trade_ops
from contrail.streaming import jobs
from contrail.streaming.leaderboard import best_k, latest_board, price_list, skipped_messages
from contrail.streaming.sources import read_trade_stream

WINDOWS = T.StructType([
    T.StructField("window", T.StructType([T.StructField("start", T.TimestampType()),
                                          T.StructField("end", T.TimestampType())])),
    T.StructField("Count", T.LongType()),
    T.StructField("AvgPrice", T.DoubleType()),
    T.StructField("SalesTotal", T.DoubleType()),
])


def message(seconds: int, price: float = 1.0, ident: str = "1") -> str:
    # Made-up order message in the feed's shape.
    return ('{"event":"order_created","data":{"id_str":"%s","datetime":"%d","price":%s,'
            '"amount":1}}' % (ident, seconds, price))


class Feed:
    """A folder that receives one file per batch, in increasing modification time."""

    def __init__(self, root: str):
        self.folder = os.path.join(root, "feed")
        os.makedirs(self.folder)
        self.n = 0

    def add(self, lines: list[str]) -> None:
        path = os.path.join(self.folder, f"batch-{self.n:04d}.txt")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        stamp = 1_700_000_000 + self.n * 10
        os.utime(path, (stamp, stamp))
        self.n += 1


def _drain(query):
    query.awaitTermination(600)
    assert not query.isActive
    assert query.exception() is None


def run_windows(spark, feed: Feed, out: str, ckpt: str) -> dict[int, int]:
    _drain(jobs.trade_stats_job(spark, feed.folder, out, ckpt, available_now=True,
                                max_files_per_trigger=1))
    rows = spark.read.schema(WINDOWS).json(out).collect()
    starts = [int(r.window.start.timestamp()) for r in rows]
    assert len(starts) == len(set(starts)), "a window was written twice"
    return {int(r.window.start.timestamp()): r.Count for r in rows}


@pytest.mark.parametrize("batches, expected", [
    ([[6010, 6239]], {}),
    ([[6010, 6240]], {6000: 1}),
    ([[6010], [6270], [6020], [6600]], {6000: 2, 6240: 1}),
    ([[6010, 6070], [6270], [6271], [6020, 6075], [6600]], {6000: 1, 6060: 2, 6240: 2}),
])
def test_watermark_cases(spark, scratch, batches, expected):
    feed = Feed(scratch)
    for batch in batches:
        feed.add([message(s) for s in batch])
    assert run_windows(spark, feed, f"{scratch}/out", f"{scratch}/ckpt") == expected


def test_restart_neither_repeats_nor_loses_windows(spark, scratch):
    feed = Feed(scratch)
    feed.add([message(s) for s in (60, 61, 125)])
    feed.add([message(s) for s in (400,)])
    first = run_windows(spark, feed, f"{scratch}/out", f"{scratch}/ckpt")
    assert first == {60: 2, 120: 1}
    feed.add([message(s) for s in (410, 700)])
    feed.add(["not json", message(1000)])
    both = run_windows(spark, feed, f"{scratch}/out", f"{scratch}/ckpt")
    assert both == {60: 2, 120: 1, 360: 2, 660: 1}


def test_snapshot_equals_batch_with_late_rows(spark, scratch):
    feed = Feed(scratch)
    values = [[message(600, 2.0), message(30, 1.0)], [message(5000, 4.0)], [message(20, 3.0)]]
    for v in values:
        feed.add(v)
    out = f"{scratch}/snap"
    _drain(jobs.snapshot_trade_windows_job(spark, feed.folder, out, f"{scratch}/ckpt",
                                           available_now=True, max_files_per_trigger=1))
    assert sorted(p for p in os.listdir(out) if p.startswith("batch=")) == ["batch=1", "batch=2"]
    final = {(int(r.window.start.timestamp()), r.trade_count, r.avg_price)
             for r in jobs.latest_snapshot(spark, out).collect()}
    msgs = spark.createDataFrame([(v,) for batch in values for v in batch], "value string")
    batch = {(int(r.window_start.timestamp()), r.trade_count, r.avg_price)
             for r in trade_ops.trade_window_stats(trade_ops.parse_trades(msgs)).collect()}
    assert final == batch == {(0, 2, 2.0), (600, 1, 2.0), (4980, 1, 4.0)}


def test_top_prices_across_restart(spark, scratch):
    feed = Feed(scratch)
    batches = [
        [message(1, 10.0, "a"), message(1, 12.0, "b"), "heartbeat", '{"data":{"price":"99","id_str":"q"}}'],
        [message(1, 12.0, "b"), message(1, 11.0, "c"), message(1, 12.0, "z")],
        [message(1, 9.0, "d"), '{"data":{"price":NaN,"id_str":"n"}}', message(1, 12.0, "c")],
        [message(1, 13.0, "e")] + [message(1, 5.0, str(i)) for i in range(20)],
    ]
    board, ckpt = f"{scratch}/board", f"{scratch}/ckpt"
    for b in batches[:2]:
        feed.add(b)
    _drain(jobs.top_price_job(spark, feed.folder, board, ckpt, k=4, available_now=True,
                              max_files_per_trigger=1, on_update=None))
    mid = [(r.rank, r.id, r.price) for r in latest_board(spark, board).orderBy("rank").collect()]
    assert mid == [(1, "z", 12.0), (2, "b", 12.0), (3, "b", 12.0), (4, "c", 11.0)]
    for b in batches[2:]:
        feed.add(b)
    _drain(jobs.top_price_job(spark, feed.folder, board, ckpt, k=4, available_now=True,
                              max_files_per_trigger=1, on_update=None))
    final = latest_board(spark, board).orderBy("rank")
    msgs = spark.createDataFrame([(v,) for b in batches for v in b], "value string")
    expected = best_k(trade_ops.valid_candidates(msgs), 4).orderBy("rank")
    assert final.collect() == expected.collect()
    assert [r.id for r in final.collect()] == ["e", "z", "c", "b"]
    counts = skipped_messages(spark, board)
    assert counts["batch"] == 3 and counts["skipped"] == 0 and counts["messages"] == 21
    assert counts["total_skipped"] == 3
    assert counts["total_messages"] == sum(len(b) for b in batches)
    # Each run removes only the old versions it wrote itself.
    versions = sorted(p for p in os.listdir(board) if p.startswith("batch="))
    assert versions == ["batch=0", "batch=1", "batch=2", "batch=3"]
    shown = price_list(final).orderBy("position").collect()
    assert [(r.position, r.price_text) for r in shown] == [
        (1, "12.00"), (2, "12.00"), (3, "12.00"), (4, "13.00")]


def test_price_list_prunes_its_own_old_versions(spark, scratch):
    feed = Feed(scratch)
    for i in range(5):
        feed.add([message(1, float(i), f"id{i}")])
    board = f"{scratch}/board"
    _drain(jobs.top_price_job(spark, feed.folder, board, f"{scratch}/ckpt", k=2,
                              available_now=True, max_files_per_trigger=1, on_update=None))
    assert sorted(p for p in os.listdir(board) if p.startswith("batch=")) == ["batch=3", "batch=4"]
    assert [r.id for r in latest_board(spark, board).orderBy("rank").collect()] == ["id4", "id3"]
    assert skipped_messages(spark, board)["total_messages"] == 5


def test_folder_source_only_starts_at_earliest(spark, scratch):
    with pytest.raises(ValueError):
        read_trade_stream(spark, scratch, kind="files", starting="latest")
