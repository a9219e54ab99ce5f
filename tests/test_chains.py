"""Delay chains, price gaps and delay quantiles against plain computations on made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date

from pyspark.sql import functions as F

from contrail.operators.book import order_price_gaps
from contrail.operators.chains import delay_chains
from contrail.operators.ordering import count_before, last_before
from contrail.operators.summaries import delay_summaries, moving_quantiles
from tests.feeds import at, fields, number, random_feeds, table

SCHEMA = "year int, month int, day int, airline string, tail_number string, scheduled_departure string, departure_delay string"


def flights() -> list[tuple]:
    pick = random.Random(11)
    rows = [(pick.choice([2015, 2016]), pick.choice([*range(1, 13), None]), pick.choice([1, 2, 31]),
             pick.choice(["AA", "aa", None]), pick.choice(["N1", "N1", "N1", "N2", "", None]),
             pick.choice(["0600", "1200", None]), pick.choice(["20", "15", "+90", "14", "-3", "NA", None])) for _ in range(900)]
    return rows + rows[:50]


def usable(text: str | None) -> bool:
    return text not in (None, "NA")


def test_chains_equal_a_walk_through_each_aircrafts_flights(spark):
    by_tail = defaultdict(list)
    for y, m, d, _, tail, time, delay in set(flights()):
        if tail and usable(delay) and m and not (d == 31 and m in (2, 4, 6, 9, 11)):
            by_tail[tail].append((date(y, m, d), time is not None, time or "", int(delay) >= 15, int(delay)))
    want = []
    for tail, own in by_tail.items():
        run: list = []
        for flight in [*sorted(own), None]:
            if flight and flight[3]:
                run.append(flight)
            elif run:
                delays = [f[4] for f in run]
                want.append((tail, run[0][0], run[0][2] or None, run[-1][0], run[-1][2] or None,
                             len(run), sum(delays), max(delays)))
                run = []
    got = [tuple(r) for r in delay_chains(spark.createDataFrame(flights(), SCHEMA)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_values_are_carried_over_long_gaps(spark):
    rows = spark.range(5000).repartition(8)
    latest = last_before(rows, ["id"], F.when(F.col("id").isin(3, 4000), F.col("id")))
    assert {r.id: r.latest for r in latest.collect()} == {i: None if i < 4 else 3 if i < 4001 else 4000 for i in range(5000)}
    counted = count_before(rows, ["id"], F.col("id") % 1000 == 7)
    assert all(r.marks == (r.id + 993) // 1000 for r in counted.collect())


def test_equal_rows_count_once_when_asked(spark):
    rows = spark.range(3000).selectExpr("id DIV 3 AS id", "if(id DIV 3 % 5 = 0, NULL, 'x') AS name").repartition(8)
    for once, copies in ((True, 1), (False, 3)):
        got = count_before(rows, ["id", "name"], F.col("name").isNull(), once=once, with_marked=False).collect()
        assert sorted(map(tuple, got)) == sorted([(i, "x", (i // 5 + 1) * copies) for i in range(1000) if i % 5] * copies)


def test_sorted_rows_are_counted_where_they_are(spark):
    counted = count_before(spark.range(5000), ["id"], F.col("id") % 1000 == 7)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # the sums of the parts


def test_gaps_equal_a_search_for_the_last_trade(spark):
    orders, trades = random_feeds(9)
    first: dict = {}
    for found in filter(None, map(fields, orders)):
        time, d = found
        if d["event"] == "order_created" and isinstance(d.get("id_str"), str) and number(d["price"]):
            first.setdefault(d["id_str"], (time, d["price"]))
    done: dict = {}
    for found in filter(None, map(fields, trades)):
        time, d = found
        if d["event"] == "trade" and isinstance(d["id"], int) and number(d["price"]) and number(d["amount"]):
            done.setdefault(d["id"], (time, d["id"], d["price"]))
    want = {}
    for ident, (time, price) in first.items():
        last = max((t for t in done.values() if t[0] < time), default=None)
        want[ident] = (at(time).replace(tzinfo=None), price, *((at(last[0]).replace(tzinfo=None), last[2], price - last[2]) if last else [None] * 3))
    got = order_price_gaps(table(spark, orders), table(spark, trades)).selectExpr(
        "order_id", "cast(ordered_at AS timestamp_ntz)", "order_price", "cast(last_trade_at AS timestamp_ntz)",
        "last_trade_price", "price_gap").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want


def test_moving_quantiles_stay_within_the_rank_error(spark):
    pick = random.Random(3)
    rows = [(2015 + i % 2, pick.choice([1, 2, 3, 11]), 1, pick.choice(["AA", None]), "N", "0600", str(int(pick.gauss(10, 40))))
            for i in range(20_000)]
    stored = delay_summaries(spark.createDataFrame([*rows, (2015, 13, 1, "AA", "N", "", "1"), (2015, 4, 1, "AA", "N", "", "NA")], SCHEMA))
    for months in (12, 2):
        got = moving_quantiles(stored, {"q50": 0.5, "q90": 0.9}, months).collect()
        assert len(got) == 2 * 8
        for r in got:
            last = r.last_month.year * 12 + r.last_month.month
            own = [int(row[6]) for row in rows if row[3] == r.airline_code and 0 <= last - row[0] * 12 - row[1] < months]
            assert r.flights == len(own)
            for q, value in ((0.5, r.q50), (0.9, r.q90)):
                assert sum(d < value for d in own) <= (q + 0.01) * len(own)
                assert sum(d <= value for d in own) >= (q - 0.01) * len(own)
