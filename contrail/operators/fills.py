"""Executed trades: market bars, and what became of each order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.messages import is_json_integer, json_number, json_text, parse_message
from contrail.functions.text import INTEGER_PATTERN
from contrail.operators.trades import TIME_RANGE

DELIVERY = ["kafka_ts", "kafka_partition", "kafka_offset"]
# Amounts have eight decimals, so half of the last one separates full from partial execution.
AMOUNT_TOLERANCE = 0.000000005


def _integer(v: Column, path: str) -> Column:
    return F.when(is_json_integer(v, path), F.try_variant_get(v, path, "decimal(38,0)"))


def _rows(messages: DataFrame, *columns: Column) -> DataFrame:
    """One row for each message with columns of its parsed text ``_v``.

    The columns pass through an array of one, so that later filters stay above
    the parse: Spark would push them below it and parse each message again.
    """
    keys = [c for c in DELIVERY if c in messages.columns]
    parsed = messages.select(*keys, parse_message("value").alias("_v"))
    return parsed.select(F.inline(F.array(F.struct(*keys, *columns))))


def message_micros(v: Column) -> Column:
    """A message's own time in epoch microseconds, null outside the years 1 to 9999."""
    text = json_text(v, "$.data.microtimestamp")
    micros = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))
    return F.when(micros.between(TIME_RANGE[0] * 1_000_000, TIME_RANGE[1] * 1_000_000 + 999_999), micros)


def message_times(messages: DataFrame) -> DataFrame:
    """The time of every message of either feed as ``micros``, null where it has none."""
    return _rows(messages, message_micros(F.col("_v")).alias("micros"))


def fill_reports(messages: DataFrame) -> DataFrame:
    """Every message of the trade feed with its time; ``id`` is null unless it is a complete trade report."""
    v = F.col("_v")
    price, amount = json_number(v, "$.data.price"), json_number(v, "$.data.amount")
    complete = (json_text(v, "$.event") == "trade") & price.isNotNull() & amount.isNotNull()
    return _rows(
        messages, message_micros(v).alias("micros"), F.when(complete, _integer(v, "$.data.id")).alias("id"),
        price.alias("price"), amount.alias("amount"),
        F.array_distinct(F.array_compact(F.array(
            _integer(v, "$.data.buy_order_id"), _integer(v, "$.data.sell_order_id")))).alias("order_ids"))


def order_messages(messages: DataFrame) -> DataFrame:
    """Every message of the order feed with its time, and null for what it does not hold."""
    v = F.col("_v")
    return _rows(
        messages, message_micros(v).alias("micros"), json_text(v, "$.data.id_str").alias("order_id"),
        json_text(v, "$.event").alias("event"), json_number(v, "$.data.price").alias("price"),
        json_number(v, "$.data.amount").alias("amount"), json_number(v, "$.data.order_type").alias("order_type"))


def counted_fills(messages: DataFrame) -> DataFrame:
    """One row per executed trade, from its first delivery.

    Messages that are no complete trade report are left out, also those whose
    time is outside the years 1 to 9999.
    """
    first = F.min(F.struct(*DELIVERY, "micros", "price", "amount", "order_ids")).alias("_first")
    return fill_reports(messages).dropna(subset=["id", "micros"]).groupBy("id").agg(first).select(
        "id", *[F.col(f"_first.{c}").alias(c) for c in ("micros", "price", "amount", "order_ids")])


def trade_bars(fills: DataFrame, duration: str = "1 minute") -> DataFrame:
    """First, highest, lowest and last price, volume and value of each window with a fill."""
    order = F.struct("micros", "id")
    return (fills.groupBy(F.window(F.timestamp_micros("micros"), duration).alias("window"))
            .agg(F.count(F.lit(1)).alias("trade_count"),
                 F.min_by("price", order).alias("open_price"), F.max("price").alias("high_price"),
                 F.min("price").alias("low_price"), F.max_by("price", order).alias("close_price"),
                 F.sum("amount").alias("volume"), F.sum(F.col("amount") * F.col("price")).alias("sales_total"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "trade_count", "open_price", "high_price", "low_price", "close_price",
                    "volume", "sales_total"))


def order_outcomes(messages: DataFrame, fills: DataFrame) -> DataFrame:
    """Ordered and executed amount of every created order: 'filled', 'deleted' or 'open'.

    The first delivered creation message counts.  Fills are summed for each
    order before the join, so an order with very many fills is one row there.
    """
    created = (F.col("event") == "order_created") & F.col("amount").isNotNull()
    orders = (order_messages(messages).where("order_id IS NOT NULL").groupBy("order_id")
              .agg(F.min(F.when(created, F.struct(*DELIVERY, "amount"))).alias("_created"),
                   F.max(F.col("event") == "order_deleted").alias("_deleted"))
              .where("_created IS NOT NULL"))
    executed = (fills.select(F.explode(F.col("order_ids").cast("array<string>")).alias("order_id"), "amount", "price")
                .groupBy("order_id").agg(
                    F.count(F.lit(1)).alias("fills"), F.sum("amount").alias("executed_amount"),
                    F.sum(F.col("amount") * F.col("price")).alias("_value")))
    ordered, done = F.col("_created.amount"), F.coalesce("executed_amount", F.lit(0.0))
    return orders.join(executed, "order_id", "left").select(
        "order_id", ordered.alias("ordered_amount"), F.coalesce("fills", F.lit(0)).cast("long").alias("fills"),
        done.alias("executed_amount"), F.when(done != 0, F.col("_value") / done).alias("avg_fill_price"),
        F.when(done > ordered - AMOUNT_TOLERANCE, "filled").when(F.col("_deleted"), "deleted")
        .otherwise("open").alias("outcome"))
