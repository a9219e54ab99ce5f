"""Best prices of the order book against a replay of the feeds, minute by minute."""

from __future__ import annotations

import pytest

from contrail.functions.messages import parse_message
from contrail.operators.book import best_prices, live_orders
from contrail.operators.fills import counted_fills, order_outcomes, trade_bars
from contrail.sources.tables import read_table
from tests.feeds import START, fields, micros_of, number, order, random_feeds, table, trade

MINUTE = 60_000_000


def outcome(ident: str, orders: list[tuple], trades: list[tuple]) -> str | None:
    """What became of an order, told from messages ``(delivery, time, data)`` in order of delivery."""
    own = [d for _, _, d in orders if d.get("id_str") == ident]
    amounts = [d["amount"] for d in own if d["event"] == "order_created" and number(d["amount"])]
    first: dict = {}
    for _, _, d in trades:
        if d["event"] == "trade" and isinstance(d.get("id"), int) and number(d["price"]) and number(d["amount"]):
            first.setdefault(d["id"], d)
    done = sum(d["amount"] for d in first.values() if ident in (str(d["buy_order_id"]), str(d["sell_order_id"])))
    if not amounts:
        return None
    if done > amounts[0] - 5e-9:
        return "filled"
    return "deleted" if any(d["event"] == "order_deleted" for d in own) else "open"


def replay(orders: list[str], trades: list[str]) -> dict[int, tuple]:
    feeds = [[(i, *found) for i, value in enumerate(feed) if (found := fields(value))] for feed in (orders, trades)]
    result = {}
    for start in sorted({t // MINUTE * MINUTE for feed in feeds for _, t, _ in feed}):
        known = [[m for m in feed if m[1] < start + MINUTE] for feed in feeds]
        best: dict = {0: [], 1: []}
        for ident in {d.get("id_str") for _, _, d in known[0] if isinstance(d.get("id_str"), str)}:
            priced = [((t, d["event"] == "order_changed", -i), d) for i, t, d in known[0]
                      if d.get("id_str") == ident and d["event"] in ("order_created", "order_changed")
                      and number(d["price"]) and d["order_type"] in (0, 1)]
            if priced and outcome(ident, *known) == "open":
                latest = max(priced, key=lambda p: p[0])[1]
                best[latest["order_type"]].append(latest["price"])
        result[start] = (max(best[0], default=None), min(best[1], default=None))
    return result


@pytest.mark.parametrize("seed", [1, 2])
def test_best_prices_equal_a_replay(spark, seed):
    orders, trades = random_feeds(seed)
    got = best_prices(table(spark, orders), table(spark, trades)).collect()
    assert {micros_of(r.window_start): (r.best_buy, r.best_sell) for r in got} == replay(orders, trades)
    assert all(micros_of(r.window_end) - micros_of(r.window_start) == MINUTE for r in got)


def test_a_long_lived_order_stays_in_the_book(spark):
    hours = 100
    orders = [order("order_created", "1", START, price=50.0), order("order_deleted", "1", START + hours * 60 * MINUTE),
              *[order("order_created", "2", START + h * 60 * MINUTE, price=1.0) for h in range(hours + 3)]]
    got = best_prices(table(spark, orders), table(spark, [])).orderBy("window_start").collect()
    assert [r.best_buy for r in got] == [50.0] * hours + [1.0] * 3


def test_an_order_keeps_its_last_price_until_it_is_deleted(spark):
    created = (1, 0, 0, 2.0)
    rows = [("1", 5, created, False, 10.0, True, None), ("1", 7, None, False, None, None, 1.0), ("1", 8, None, False, 9.0, False, None),
            ("1", 9, None, True, None, None, None), ("2", 5, None, False, 3.0, True, None), (None, 6, None, None, None, None, None)]
    states = spark.createDataFrame(rows, "order_id string, minute long, created struct<ts:int,partition:int,offset:int,amount:double>, "
                                         "deleted boolean, price double, buys boolean, executed double")
    assert sorted(map(tuple, live_orders(states).collect())) == [(5, 7, 10.0, True), (7, 8, 10.0, True), (8, 9, 9.0, False)]


def test_outcomes_equal_brute_force(spark):
    orders, trades = random_feeds(3)
    feeds = [[(i, *found) for i, value in enumerate(feed) if (found := fields(value))] for feed in (orders, trades)]
    got = order_outcomes(table(spark, orders), counted_fills(table(spark, trades))).collect()
    found = {r.order_id: r.outcome for r in got if r.order_id != "8"}  # order 8 has no time
    assert found == {i: o for i in map(str, range(60)) if i != "8" and (o := outcome(i, *feeds))}


def test_each_message_is_parsed_once(spark, sf001):
    def parses(frame) -> int:
        return frame._jdf.queryExecution().optimizedPlan().toString().count("parseJson")
    messages = read_table(spark, sf001, "trade_messages")
    single = parses(messages.select(parse_message("value")))
    fills = counted_fills(messages)
    assert parses(trade_bars(fills)) == single
    assert parses(order_outcomes(messages, fills)) == 2 * single  # orders and trades
