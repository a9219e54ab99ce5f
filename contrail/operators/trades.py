"""Order-feed operators: message checks, typed trades, windows and top prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.messages import (
    is_json_object, json_number, json_text, message_status, parse_message,
)
from contrail.functions.text import INTEGER_PATTERN

TRADE_KEYS = ["kafka_partition", "kafka_offset"]
# Epoch seconds of the years 1 to 9999, which a timestamp can hold.
TIME_RANGE = (-62_135_596_800, 253_402_300_799)


def _keys(messages: DataFrame) -> list[str]:
    return [c for c in TRADE_KEYS if c in messages.columns]


def trade_columns(v: Column, value: Column) -> list[Column]:
    """Typed trade fields of a parsed message ``v`` whose text is ``value``."""
    when_text = json_text(v, "$.data.datetime")
    seconds = F.when(when_text.rlike(INTEGER_PATTERN), when_text.try_cast("long"))
    seconds = F.when(seconds.between(*TIME_RANGE), seconds)
    price = json_number(v, "$.data.price")
    amount = json_number(v, "$.data.amount")
    return [
        json_text(v, "$.data.id_str", numbers=True).alias("id"),
        F.timestamp_seconds(seconds).alias("event_time"),
        price.alias("price"),
        amount.alias("amount"),
        (amount * price).alias("sales"),
        value.alias("message"),
    ]


def event_window_stats(messages: DataFrame, duration: str = "1 minute") -> DataFrame:
    """``trade_window_stats`` of each kind of event, as the messages name it.

    The event is null where it is not a JSON string.
    """
    v = F.col("_v")
    named = _parsed(messages).select(*_keep(
        is_json_object(v, "$.data"), json_text(v, "$.event").alias("event"),
        *trade_columns(v, F.lit(None))))
    return (named.where(F.col("event_time").isNotNull())
            .groupBy(F.window("event_time", duration).alias("window"), "event")
            .agg(*window_aggregates())
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "event", "trade_count", "avg_price", "sales_total"))


def _parsed(messages: DataFrame) -> DataFrame:
    """Keys, the message text and its VARIANT ``_v``, parsed once per message."""
    return messages.select(*_keys(messages), F.col("value"),
                                   parse_message("value").alias("_v"))


def _keep(condition: Column, *columns: Column) -> list[Column]:
    """``inline`` of a one-row array when ``condition`` holds, else of nothing.

    Dropping rows this way, rather than with a filter, keeps the parse in a
    single projection: a filter would be pushed below it and parse again.
    """
    return [F.inline(F.when(condition, F.array(F.struct(*columns))))]


def parse_trades(messages: DataFrame) -> DataFrame:
    """Typed trades from strict-JSON messages whose ``data`` is an object.

    Truncated text, NaN, bare words and other shapes give no row; a quoted,
    null or missing price is a null price; a subscription message gives a row
    of nulls.  Works on a batch or a stream.
    """
    keys = _keys(messages)
    v = F.col("_v")
    return _parsed(messages).select(
        *_keep(is_json_object(v, "$.data"), *keys, *trade_columns(v, F.col("value"))))


def validate_trades(messages: DataFrame) -> DataFrame:
    """Label each message 'ok', 'unparseable', 'missing_field' or 'bad_type'."""
    keys = _keys(messages)
    extra = [c for c in messages.columns if c not in keys and c != "value"]
    parsed = messages.select(*keys, *extra, "value", parse_message("value").alias("_v"))
    return parsed.select(*keys, *extra, "value", message_status(F.col("_v")).alias("status"))


def valid_candidates(messages: DataFrame) -> DataFrame:
    """Messages labelled 'ok' as price-list candidates ``(id, price, message)``."""
    v = F.col("_v")
    keys = _keys(messages)
    return _parsed(messages).select(*_keep(
        message_status(v) == "ok", *keys,
        F.try_variant_get(v, "$.data.id_str", "string").alias("id"),
        F.try_variant_get(v, "$.data.price", "double").alias("price"),
        F.col("value").alias("message")))


def price_candidates(messages: DataFrame) -> DataFrame:
    """Every message with its ``status``; ``id`` and ``price`` are set only when 'ok'.

    Unlike ``valid_candidates`` nothing is dropped, so a consumer can count
    the skipped messages in the same pass that ranks the valid ones.
    """
    v = F.col("_v")
    keys = _keys(messages)
    ok = F.col("status") == "ok"
    labelled = _parsed(messages).select(*keys, F.col("value"), v,
                                        message_status(v).alias("status"))
    return labelled.select(
        *keys, "status",
        F.when(ok, F.try_variant_get(v, "$.data.id_str", "string")).alias("id"),
        F.when(ok, F.try_variant_get(v, "$.data.price", "double")).alias("price"),
        F.col("value").alias("message"))


def trade_status_counts(messages: DataFrame) -> DataFrame:
    """Messages per (partition, status) with the first and last broker time."""
    return (validate_trades(messages)
            .groupBy("kafka_partition", "status")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("kafka_ts").alias("first_ts"),
                 F.max("kafka_ts").alias("last_ts")))


def price_order(with_keys: bool = True):
    order = [F.col("price").desc_nulls_last(), F.col("id").desc_nulls_last()]
    if with_keys:
        order += [F.col("kafka_partition").asc(), F.col("kafka_offset").asc()]
    else:
        order += [F.col("message").desc_nulls_last()]
    return order


def top_trades(trades: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` dearest trades with a price and an id; equal prices each take a place.

    Ties go to the greater id, then the earlier delivery.  ``orderBy().limit()``
    keeps k rows per task before the final merge.
    """
    order = price_order(with_keys=True)
    top = trades.where(F.col("price").isNotNull() & F.col("id").isNotNull()).orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "id", "price", "message"))


def window_aggregates() -> list[Column]:
    """Priced trades, their unweighted mean price and total sales of a window."""
    return [F.count("price").alias("trade_count"),
            F.avg("price").alias("avg_price"),
            F.sum("sales").alias("sales_total")]


def trade_window_stats(trades: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Per tumbling window: priced trades, their unweighted mean price, total sales.

    Rows without an event time are left out; empty windows give no row.
    """
    return (trades.where(F.col("event_time").isNotNull())
            .groupBy(F.window("event_time", duration).alias("window"))
            .agg(*window_aggregates())
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "trade_count", "avg_price", "sales_total"))
