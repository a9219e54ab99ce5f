"""Made-up order and trade messages, and a plain reader of their fields."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

START = 1_772_409_600_000_000  # a full minute
SCHEMA = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def order(event: str, ident, micros, price=10.0, amount=1.0, side=0) -> str:
    return json.dumps({"event": event, "data": {"id_str": ident, "microtimestamp": str(micros), "price": price,
                                                "amount": amount, "order_type": side}})


def trade(ident, micros, buy=None, sell=None, price=10.0, amount=1.0) -> str:
    return json.dumps({"event": "trade", "data": {"id": ident, "microtimestamp": str(micros), "price": price,
                                                  "amount": amount, "buy_order_id": buy, "sell_order_id": sell}})


def at(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)


def micros_of(value: datetime) -> int:
    value = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    return (value - _EPOCH) // timedelta(microseconds=1)


def table(spark, values: list[str]):
    """Messages in order of delivery, dealt over two partitions."""
    rows = [(i % 2, i // 2, at(START + i * 1000), value) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def random_feeds(seed: int, count: int = 400) -> tuple[list[str], list[str]]:
    """Orders and trades with few ids, prices and times, so that every kind of tie and conflict occurs."""
    pick = random.Random(seed)

    def time() -> int:
        return START + pick.randrange(0, 3600 * 5, 5) * 1_000_000
    events = ["order_created"] * 3 + ["order_changed"] * 3 + ["order_deleted"]
    orders = [order(pick.choice(events), str(pick.randrange(60)), time(), pick.choice([9, 10.5, 11, None, "12"]),
                    pick.choice([1, 2, 3.5, None]), pick.choice([0, 1, 2])) for _ in range(count)]
    trades = [trade(pick.randrange(60), time(), pick.choice([None, *range(60)]), pick.randrange(60),
                    pick.choice([10, 11.5, 12, None]), pick.choice([0.5, 1, 1.5])) for _ in range(count // 4)]
    odd = ["", "{", "[]", '{"data": {}}', order("order_created", 7, START), order("order_created", "8", "soon"),
           trade("9", START), json.dumps({"data": {"microtimestamp": str(START - 90_000_000)}})]
    for feed in (orders, trades):
        feed += odd + feed[:20]
        pick.shuffle(feed)
    return orders, trades


def fields(value: str) -> tuple[int, dict] | None:
    """A message's time, and its event and data in one; None without a time."""
    try:
        found = json.loads(value)
        data = found["data"]
        return int(data["microtimestamp"]), data | {"event": found.get("event")}
    except (ValueError, KeyError, TypeError):
        return None


def number(value) -> bool:
    return isinstance(value, (int, float))
