"""Silences of a stream equal those of all its times at once; all messages are made up."""

from __future__ import annotations

import random

from contrail.streaming.silences import feed_silences_job, latest_silences
from tests.feeds import START, micros_of, order
from tests.test_streaming import Feed, _drain

SECOND = 1_000_000


def _gaps(times: list[int], seconds: int = 60) -> set[tuple[int, int]]:
    ordered = sorted(set(times))
    return {(a, b) for a, b in zip(ordered, ordered[1:]) if b - a > seconds * SECOND}


def test_late_and_repeated_messages_correct_reported_silences(spark, scratch, tmp_path):
    pick = random.Random(5)
    feeds = {"orders": Feed(scratch), "trades": Feed(str(tmp_path / "trades"))}
    out, ckpt = f"{scratch}/silences", f"{scratch}/silences-ckpt"
    times: dict[str, list[int]] = {"orders": [], "trades": []}
    # Exactly a minute apart is no silence, a microsecond more is one; times before 1970 count too.
    steps = [[-90 * SECOND, -1, START, START + 60 * SECOND, START + 120 * SECOND + 1],
             *[[START + pick.randrange(0, 7200, 20) * SECOND for _ in range(25)] for _ in range(3)]]
    for number, new in enumerate(steps):
        for name, feed in feeds.items():
            part = new if name == "orders" else new[::2]
            times[name] += part
            feed.add([order("order_created", "1", t) for t in part + part[:3]] + ["{", '{"event": "heartbeat"}'])
        if number != 1:
            _drain(feed_silences_job(spark, {n: f.folder for n, f in feeds.items()}, out, ckpt, available_now=True,
                                     max_files_per_trigger=1))
            got = {(r.feed, micros_of(r.quiet_from), micros_of(r.quiet_until))
                   for r in latest_silences(spark, out).collect()}
            assert got == {(name, *gap) for name, known in times.items() for gap in _gaps(known)}
