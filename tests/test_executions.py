"""Streams that join orders to their trades, and that count repeated messages once."""

from __future__ import annotations

from contrail.streaming import jobs
from contrail.streaming.executions import order_fills, order_fills_job
from tests.feeds import START, order, random_feeds, table, trade
from tests.test_streaming import WINDOWS, Feed, _drain, message

HOUR = 3_600_000_000


def test_streamed_pairs_equal_the_batch_join_across_a_restart(spark, scratch, tmp_path):
    orders, fills = Feed(scratch), Feed(str(tmp_path / "fills"))
    out, ckpt = f"{scratch}/pairs", f"{scratch}/pairs-ckpt"
    said, traded = [], []
    for step in range(4):
        now = START + step * HOUR
        new = [order("order_created", str(10 * step + i), now + i) for i in range(5)]
        # A trade can come before its order, and long after it.
        done = [trade(100 * step + i, now + i, buy=10 * (step + 1), sell=10 * step + i) for i in range(4)]
        said, traded = said + new, traded + done
        orders.add(new + new[:2])
        fills.add(done[::-1] + done)
        if step in (1, 3):
            _drain(order_fills_job(spark, orders.folder, fills.folder, out, ckpt, available_now=True, max_files_per_trigger=1))
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    want = [tuple(r) for r in order_fills(table(spark, said), table(spark, traded)).collect()]
    assert len(want) == 4 * 4 + 3 * 4
    assert sorted(got) == sorted(want)


def test_only_near_pairs_of_whole_messages(spark):
    orders = [order("order_created", "1", START), order("order_created", "2", START + 25 * HOUR),
              order("order_changed", "3", START), order("order_created", 4, START)]
    fills = [trade(i, START, buy=i, sell=i) for i in range(1, 5)] + [trade(9, START + 24 * HOUR, buy=1, sell=2)]
    got = order_fills(table(spark, orders), table(spark, fills)).select("order_id", "trade_id").collect()
    assert sorted(map(tuple, got)) == [("1", 1), ("1", 9), ("2", 9)]
    assert order_fills(*(table(spark, feed) for feed in random_feeds(4))).count() > 0


def test_repeated_messages_count_once(spark, scratch):
    feed, out, ckpt = Feed(scratch), f"{scratch}/once", f"{scratch}/once-ckpt"
    first = [message(600, 2.0), message(601, 2.0), message(601, 2.0, "2")]
    feed.add(first * 2)
    feed.add([message(700), *first])
    for more in ([message(5000)], [message(9000), *first]):  # the last repeats come after their window was written
        feed.add(more)
        _drain(jobs.trade_stats_job(spark, feed.folder, out, ckpt, available_now=True, max_files_per_trigger=1, once=True))
    rows = spark.read.schema(WINDOWS).json(out).collect()
    assert sorted((int(r.window.start.timestamp()), r.Count, r.SalesTotal) for r in rows) == [
        (600, 3, 6.0), (660, 1, 1.0), (4980, 1, 1.0)]
