"""The order book over time: which orders are live, and the best prices among them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.fills import AMOUNT_TOLERANCE, DELIVERY, counted_fills, fill_reports, order_messages
from contrail.operators.ordering import last_before
from contrail.session import ensure_checkpoint_dir

MINUTE = 60_000_000
#: Minutes are counted from before the year 1, so that none is negative, and stay below 2^33.
FIRST_MINUTE, LEVELS = 2**30, 33


def _minute(micros: Column | str) -> Column:
    micros = F.col(micros) if isinstance(micros, str) else micros
    return F.call_function("div", micros - F.pmod(micros, F.lit(MINUTE)), F.lit(MINUTE)) + FIRST_MINUTE


def _fill_changes(messages: DataFrame) -> DataFrame:
    """``(order_id, minute, executed)``: by how much each minute changes an order's executed amount.

    Of the reports of one trade, the first delivered counts among those whose
    time has come.  A report with a later time but an earlier delivery therefore
    takes the place of another one when its time comes.
    """
    # Other messages only tell that their minute has one, so a row for each minute is enough.
    time = F.when(F.col("id").isNotNull(), F.col("micros")).otherwise(F.col("micros") - F.pmod("micros", F.lit(MINUTE)))
    reports = (fill_reports(messages).where("micros IS NOT NULL").groupBy("id", time.alias("micros"))
               .agg(F.min(F.struct(*DELIVERY, "amount", "order_ids")).alias("_first")))
    earlier = Window.partitionBy("id").orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    until = F.when(F.col("id").isNotNull(), F.min("micros").over(earlier))
    start, amount = _minute("micros"), F.col("_first.amount")
    counted = F.col("id").isNotNull() & (F.col("until").isNull() | (F.col("until") > F.col("micros")))
    changes = F.array(F.struct(start.alias("minute"), F.when(counted, amount).alias("executed")),
                      F.when(counted & F.col("until").isNotNull(),
                             F.struct(_minute("until").alias("minute"), (-amount).alias("executed"))))
    return (reports.withColumn("until", until)
            .select(F.explode_outer(F.when(F.col("id").isNotNull(), F.col("_first.order_ids").cast("array<string>")))
                    .alias("order_id"), F.array_compact(changes).alias("_changes"))
            .select("order_id", F.inline("_changes").alias("minute", "executed")))


def order_states(messages: DataFrame, fills: DataFrame) -> DataFrame:
    """What each minute changes for each order; rows without an order only tell that the minute has messages.

    Messages are summed up by order and minute before anything is sorted, so an
    order with very many messages has one row for each minute.
    """
    event, order_type = F.col("event"), F.col("order_type")
    priced = (event.isin("order_created", "order_changed") & F.col("price").isNotNull() & order_type.isin(0, 1))
    # The latest message gives the price: changed before created, then the first delivered.
    rank = F.struct("micros", (event == "order_changed").alias("changed"), (-F.unix_micros("kafka_ts")).alias("ts"),
                    (-F.col("kafka_partition")).alias("partition"), (-F.col("kafka_offset")).alias("offset"),
                    "price", (order_type == 0).alias("buys"))
    created = (event == "order_created") & F.col("amount").isNotNull()
    orders = order_messages(messages).where("micros IS NOT NULL").select(
        "order_id", _minute("micros").alias("minute"), F.when(created, F.struct(*DELIVERY, "amount")).alias("created"),
        (event == "order_deleted").alias("deleted"), F.when(priced, rank).alias("priced"))
    return (orders.unionByName(_fill_changes(fills), allowMissingColumns=True).groupBy("order_id", "minute")
            .agg(F.min("created").alias("created"), F.max("deleted").alias("deleted"),
                 F.max("priced").alias("priced"), F.sum("executed").alias("executed"))
            .select("order_id", "minute", "created", "deleted", "priced.price", "priced.buys", "executed"))


def live_orders(states: DataFrame) -> DataFrame:
    """``(start, stop, price, buys)``: from which minute until before which one an order had a price and was live."""
    order = Window.partitionBy("order_id").orderBy("minute")
    running = states.where("order_id IS NOT NULL").select(
        F.col("minute").alias("start"), F.lead("minute", 1, 2**LEVELS).over(order).alias("stop"),
        F.min("created").over(order).alias("created"), F.max("deleted").over(order).alias("deleted"),
        # A later minute's price is the later one, so no time has to come along.
        *[F.last(c, ignorenulls=True).over(order).alias(c) for c in ("price", "buys")],
        F.coalesce(F.sum("executed").over(order), F.lit(0.0)).alias("executed"))
    live = (F.col("created").isNotNull() & ~F.coalesce("deleted", F.lit(False)) & F.col("price").isNotNull()
            & (F.col("executed") <= F.col("created.amount") - AMOUNT_TOLERANCE))
    return running.where(live).select("start", "stop", "price", "buys")


def _spans(start: str, stop: str) -> Column:
    """The fewest spans of 1, 2, 4, 8... aligned minutes that together cover ``start`` until before ``stop``."""
    return F.expr(f"""array_compact(flatten(transform(sequence(0, length(bin({stop} - {start})) - 1), k ->
        transform(array(struct(shiftright({start} - 1, k) + 1 AS low, shiftright({stop}, k) AS high)), s -> array(
            if(s.low < s.high AND s.low % 2 = 1, struct(k AS level, s.low AS span), NULL),
            if(s.low < s.high AND s.high % 2 = 1, struct(k AS level, s.high - 1 AS span), NULL)))[0])))""")


def best_prices(messages: DataFrame, fills: DataFrame) -> DataFrame:
    """``(window_start, window_end, best_buy, best_sell)`` of each minute in which either feed has a message.

    These are the highest price of the buy orders and the lowest of the sell
    orders that are live when the minute ends: created, and neither deleted nor
    filled.  Time is the messages' own, so late and repeated ones change
    nothing.

    An order that lives long is not copied into every minute: its life is cut
    into few spans of doubling length, and a minute looks at the spans it lies in.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    states = order_states(messages, fills).checkpoint()
    spans = live_orders(states).select(F.inline(_spans("start", "stop")), "price", "buys").groupBy("level", "span").agg(
        F.max(F.when(F.col("buys"), F.col("price"))).alias("buy"), F.min(F.when(~F.col("buys"), F.col("price"))).alias("sell"))
    around = F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), lambda k: F.struct(
        k.alias("level"), F.call_function("shiftright", F.col("minute"), k).alias("span")))
    start = F.timestamp_micros((F.col("minute") - FIRST_MINUTE) * MINUTE)
    return (states.select("minute").distinct().select("minute", F.inline(around)).join(spans, ["level", "span"], "left")
            .groupBy("minute").agg(F.max("buy").alias("best_buy"), F.min("sell").alias("best_sell"))
            .select(start.alias("window_start"), (start + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
                    "best_buy", "best_sell"))


def order_price_gaps(messages: DataFrame, fills: DataFrame) -> DataFrame:
    """Each new order's price against that of the last trade before it, by the messages' own times.

    The first delivered creation message of an order counts.  Trades at the very
    time of an order do not come before it.  The three last columns are null for
    orders before the first trade.
    """
    created = order_messages(messages).where(
        "event = 'order_created' AND order_id IS NOT NULL AND price IS NOT NULL AND micros IS NOT NULL")
    orders = created.groupBy("order_id").agg(F.min(F.struct(*DELIVERY, "micros", "price")).alias("_first")).select(
        F.col("_first.micros").alias("micros"), F.lit(None).cast("decimal(38,0)").alias("trade"), "order_id",
        F.col("_first.price").alias("price"))
    trades = counted_fills(fills).select("micros", F.col("id").alias("trade"), F.lit(None).cast("string").alias("order_id"), "price")
    # Orders have no trade number, and nulls sort first: they precede the trades of the same time.
    latest = last_before(orders.unionByName(trades), ["micros", "trade", "order_id"],
                         F.when(F.col("trade").isNotNull(), F.struct("micros", "price")))
    return latest.where("trade IS NULL").select(
        "order_id", F.timestamp_micros("micros").alias("ordered_at"), F.col("price").alias("order_price"),
        F.timestamp_micros("latest.micros").alias("last_trade_at"), F.col("latest.price").alias("last_trade_price"),
        (F.col("price") - F.col("latest.price")).alias("price_gap"))
