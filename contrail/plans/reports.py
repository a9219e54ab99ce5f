"""Reports over the parquet tables below a root folder.

Every function takes ``(spark, root)``, reads ``<root>/<table>.parquet`` and
returns a lazy DataFrame.  The carrier and airport lists are small, fixed
lookups; the flight, line and message tables are the ones that grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.flags import cancelled_flag
from contrail.functions.text import integer_text
from contrail.operators import airports as airport_ops
from contrail.operators import book as book_ops
from contrail.operators import cancellations as cancel_ops
from contrail.operators import chains as chain_ops
from contrail.operators import delays as delay_ops
from contrail.operators import dimensions as dim_ops
from contrail.operators import fills as fill_ops
from contrail.operators import trades as trade_ops
from contrail.sources.files import positional_fields
from contrail.sources.tables import read_table

# The one airport whose cancellation rows go to their own output.
SELECTED_AIRPORT = "Tallgrass Regional Airport"


def flights(spark: SparkSession, root: str) -> DataFrame:
    """The flight records table."""
    return read_table(spark, root, "flights")


def flight_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw landed CSV lines with their file name and line number."""
    return read_table(spark, root, "flight_lines")


def trade_messages(spark: SparkSession, root: str) -> DataFrame:
    """The order-feed messages with their partition, offset and broker time."""
    return read_table(spark, root, "trade_messages")


def airlines_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Carrier code to name, one row per code."""
    return dim_ops.dimension_lookup(read_table(spark, root, "airlines"), "iata_code", "airline")


def airports_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Airport code to name, one row per code."""
    return dim_ops.dimension_lookup(read_table(spark, root, "airports"), "iata_code", "airport")


# ---------------------------------------------------------------- delays

def delay_means(flights_df: DataFrame) -> DataFrame:
    return delay_ops.avg_delay_by_airline(delay_ops.valid_delays(flights_df))


def delay_report_frame(flights_df: DataFrame, airlines: DataFrame, n: int | None = 5) -> DataFrame:
    """Most delayed airlines, named ('Unknown' for unlisted or null codes)."""
    means = delay_means(flights_df)
    if n is not None:
        means = means.orderBy(*delay_ops.delay_order()).limit(n)
    named = dim_ops.lookup_name(means, airlines, "airline_code", "airline_name")
    return named.select("airline_code", "airline_name", "avg_delay")


def line_means_frame(lines: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per-code mean delay from raw lines, named, the literal 'null' for unlisted codes."""
    means = delay_ops.line_delay_means(lines)
    named = dim_ops.lookup_name(means, airlines, "airline_code", "airline_name", default="null")
    return named.select("airline_code", "airline_name", "avg_delay")


def top_distinct_named(means: DataFrame, n: int = 5, ascending: bool = False) -> DataFrame:
    """The ``n`` greatest (or least) distinct means with the greatest code's row."""
    groups = delay_ops.distinct_delay_groups(means)
    order = F.col("avg_delay").asc_nulls_last() if ascending else F.col("avg_delay").desc_nulls_last()
    return groups.orderBy(order).limit(n)


def avg_delay_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Mean integer-text departure delay per airline code as written."""
    return delay_means(flights(spark, root))


def valid_delays(spark: SparkSession, root: str) -> DataFrame:
    """Flights whose departure delay is integer text, as (airline, delay)."""
    return delay_ops.valid_delays(flights(spark, root))


def delay_input_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines that carry a delay, those that parse, and the rest."""
    return delay_ops.delay_input_counts(flight_lines(spark, root))


def flight_line_status(spark: SparkSession, root: str) -> DataFrame:
    """How the delay reader treats each raw line, with its field count."""
    return (delay_ops.line_delay_status(flight_lines(spark, root))
            .select("file_name", "line_no", "status", "fields"))


def lookup_name(spark: SparkSession, root: str) -> DataFrame:
    """Per-airline mean delay with the carrier name ('Unknown' when unlisted)."""
    return dim_ops.lookup_name(avg_delay_by_airline(spark, root), airlines_lookup(spark, root),
                               "airline_code", "airline_name")


def join_known_airlines(spark: SparkSession, root: str) -> DataFrame:
    """Flights of listed carriers with the carrier name and the delay text."""
    return dim_ops.join_known_airlines(flights(spark, root), read_table(spark, root, "airlines"))


def top_delays(spark: SparkSession, root: str) -> DataFrame:
    """The five highest mean delays, ties by code, with rank."""
    return delay_ops.top_delays(avg_delay_by_airline(spark, root), 5)


def top_distinct_delays(spark: SparkSession, root: str) -> DataFrame:
    """The five highest distinct mean delays, greatest code per mean, with rank."""
    return delay_ops.top_distinct_delays(avg_delay_by_airline(spark, root), 5, ascending=False)


def delay_report(spark: SparkSession, root: str) -> DataFrame:
    """The five most delayed airlines, named."""
    return delay_report_frame(flights(spark, root), airlines_lookup(spark, root), 5)


def delay_report_all_airlines(spark: SparkSession, root: str) -> DataFrame:
    """Every airline's mean delay, named and ranked highest first."""
    named = delay_report_frame(flights(spark, root), airlines_lookup(spark, root), None)
    return (delay_ops.ranked_delays(named)
            .select("rank", "airline_code", "airline_name", "avg_delay"))


def delay_report_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean delay per calendar month and airline, ranked within the month."""
    delays = flights(spark, root).select("month", F.col("airline").alias("airline_code"),
                                         integer_text(F.col("departure_delay")).alias("delay"))
    means = (delays.where(F.col("delay").isNotNull()).groupBy("month", "airline_code")
             .agg(F.avg("delay").alias("avg_delay")))
    named = dim_ops.lookup_name(means, airlines_lookup(spark, root), "airline_code", "airline_name")
    place = Window.partitionBy("month").orderBy(F.col("avg_delay").desc(), F.col("airline_code").asc_nulls_last())
    return named.select("month", F.row_number().over(place).alias("rank"), "airline_code",
                        "airline_name", "avg_delay")


def cancellation_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled flights per airline and reason, a missing reason being its own group."""
    cancelled = flights(spark, root).where(cancelled_flag(F.col("cancelled")) == 1)
    counts = cancelled.groupBy(F.col("airline").alias("airline_code"), "cancellation_reason").agg(
        F.count(F.lit(1)).alias("cancelled"))
    named = dim_ops.lookup_name(counts, airlines_lookup(spark, root), "airline_code", "airline_name")
    return named.select("airline_code", "airline_name", "cancellation_reason", "cancelled")


def delay_causes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes of arrival delay per airline and cause, with each cause's share."""
    named = dim_ops.lookup_name(delay_ops.delay_causes(flights(spark, root)), airlines_lookup(spark, root),
                                "airline_code", "airline_name")
    return named.select("airline_code", "airline_name", "cause", "flights", "minutes", "share")


def trade_stats_by_event(spark: SparkSession, root: str) -> DataFrame:
    """Trade count, mean price and sales of every minute and kind of order event."""
    return trade_ops.event_window_stats(read_table(spark, root, "trade_messages"))


def airline_delay_means(spark: SparkSession, root: str) -> DataFrame:
    """Per-code mean delay from raw lines, named, 'null' for unlisted codes."""
    return line_means_frame(flight_lines(spark, root), airlines_lookup(spark, root))


def delay_top5_single_pass(spark: SparkSession, root: str) -> DataFrame:
    """The five greatest distinct line means, listed ascending."""
    return single_pass_top(flight_lines(spark, root), airlines_lookup(spark, root), 5)


def single_pass_top(lines: DataFrame, airlines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` greatest distinct line means, listed ascending with a position."""
    top = top_distinct_named(delay_ops.line_delay_means(lines, header_token=None), n)
    named = dim_ops.lookup_name(top, airlines, "airline_code", "airline_name", default="null")
    return (named.withColumn("position", F.row_number().over(
                Window.orderBy(F.col("avg_delay").asc())))
            .select("position", "airline_code", "airline_name", "avg_delay"))


# ---------------------------------------------------------------- airports

def monthly_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Flights per calendar month and destination code."""
    return airport_ops.monthly_arrivals(flights(spark, root))


def monthly_peak(spark: SparkSession, root: str) -> DataFrame:
    """The largest destination count of each month."""
    return airport_ops.monthly_peak(monthly_arrivals(spark, root))


def busiest_airport(spark: SparkSession, root: str) -> DataFrame:
    """One busiest destination per month, smallest code on ties."""
    return airport_ops.busiest_airport(monthly_arrivals(spark, root))


def busiest_airports_with_ties(spark: SparkSession, root: str) -> DataFrame:
    """Every destination that reaches its month's largest count."""
    return airport_ops.busiest_airports_with_ties(monthly_arrivals(spark, root))


def airport_month_profile(spark: SparkSession, root: str) -> DataFrame:
    """A zero-filled 12-month arrival vector per listed airport."""
    return airport_ops.airport_month_profile(monthly_arrivals(spark, root),
                                             airports_lookup(spark, root))


def popular_airports_frame(arrivals: DataFrame, airports: DataFrame) -> DataFrame:
    """Every tied monthly leader, named; a null destination shows as 'Unknown'."""
    return airport_ops.name_airports(airport_ops.busiest_airports_with_ties(arrivals), airports)


def popular_airports_report(spark: SparkSession, root: str) -> DataFrame:
    """Every tied busiest destination per month, named."""
    return popular_airports_frame(monthly_arrivals(spark, root), airports_lookup(spark, root))


def busiest_by_month_frame(arrivals: DataFrame, airports: DataFrame) -> DataFrame:
    return airport_ops.name_airports(airport_ops.busiest_airport(arrivals), airports)


def busiest_airport_by_month(spark: SparkSession, root: str) -> DataFrame:
    """One busiest destination per month from raw lines, named."""
    return busiest_by_month_frame(airport_ops.line_arrivals(flight_lines(spark, root)),
                                  airports_lookup(spark, root))


def sort_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The popular-airports rows in month order with their position."""
    return airport_ops.sort_by_month(popular_airports_report(spark, root))


# ---------------------------------------------------------------- cancellations

def cancellation_rates(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled and total flights and their ratio per airline and origin."""
    return cancel_ops.cancellation_rates(flights(spark, root))


def flag_cancelled(spark: SparkSession, root: str) -> DataFrame:
    """A 0/1 cancellation flag per flight."""
    return cancel_ops.flag_cancelled(flights(spark, root))


def name_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation rates with airline and airport names."""
    return cancel_ops.name_cancellations(cancellation_rates(spark, root),
                                         airlines_lookup(spark, root), airports_lookup(spark, root))


def cancellation_report(spark: SparkSession, root: str) -> DataFrame:
    """Named cancellation shares per airline and origin airport."""
    return name_cancellations(spark, root).select(*cancel_ops.REPORT_COLUMNS)


def cancellation_report_nested(spark: SparkSession, root: str) -> DataFrame:
    """Named cancellation shares per airline and origin from raw lines."""
    rates = cancel_ops.line_cancellation_rates(flight_lines(spark, root))
    return (cancel_ops.name_cancellations(rates, airlines_lookup(spark, root),
                                          airports_lookup(spark, root))
            .select(*cancel_ops.REPORT_COLUMNS))


def split_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Named cancellation rows flagged when their airport is the selected one."""
    return cancel_ops.route_by_airport(cancellation_report(spark, root), SELECTED_AIRPORT)


def sort_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Named cancellation rows with their place: airline, highest rate, airport."""
    return cancel_ops.sort_cancellations(cancellation_report(spark, root), "code")


def flights_per_airline(spark: SparkSession, root: str) -> DataFrame:
    """Flights per airline code, listed carriers without flights as 0."""
    return cancel_ops.flights_per_airline(cancellation_rates(spark, root),
                                          airlines_lookup(spark, root))


def nest_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """One row per airline with its airports, highest cancellation rate first."""
    return cancel_ops.nest_by_airline(cancellation_report(spark, root))


# ---------------------------------------------------------------- lists and lines

def dimension_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the carrier and airport lists."""
    return dim_ops.dimension_counts(read_table(spark, root, "airlines"),
                                    read_table(spark, root, "airports"))


def read_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Both lists as code-to-name lookups."""
    return dim_ops.named_lookups(read_table(spark, root, "airlines"),
                                 read_table(spark, root, "airports"))


def read_positional(spark: SparkSession, root: str) -> DataFrame:
    """Fields picked by index from the raw lines, header lines dropped."""
    return positional_fields(flight_lines(spark, root))


# ---------------------------------------------------------------- trades

def parse_trades(spark: SparkSession, root: str) -> DataFrame:
    """Typed trades from the strict-JSON feed messages."""
    return trade_ops.parse_trades(trade_messages(spark, root))


def validate_trades(spark: SparkSession, root: str) -> DataFrame:
    """The validation status of every feed message."""
    return (trade_ops.validate_trades(trade_messages(spark, root))
            .select("kafka_partition", "kafka_offset", "status"))


def trade_message_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per partition and status with first and last broker time."""
    return trade_ops.trade_status_counts(trade_messages(spark, root))


def top_trades(spark: SparkSession, root: str) -> DataFrame:
    """The ten dearest priced trades with rank."""
    return trade_ops.top_trades(parse_trades(spark, root), 10)


def trade_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute trade count, mean price and sales value."""
    return trade_ops.trade_window_stats(parse_trades(spark, root))


def executed_trade_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute market bars of the executed trades."""
    return fill_ops.trade_bars(fill_ops.counted_fills(read_table(spark, root, "fill_messages")))


def order_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How much of every order was executed, and whether it is filled, deleted or open."""
    fills = fill_ops.counted_fills(read_table(spark, root, "fill_messages"))
    return fill_ops.order_outcomes(trade_messages(spark, root), fills)


def best_prices_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Highest live buy and lowest live sell price at the end of every minute."""
    return book_ops.best_prices(trade_messages(spark, root), read_table(spark, root, "fill_messages"))


def order_price_gap(spark: SparkSession, root: str) -> DataFrame:
    """How far the price of each new order lies from that of the last trade before it."""
    return book_ops.order_price_gaps(trade_messages(spark, root), read_table(spark, root, "fill_messages"))


def aircraft_delay_chains(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive late departures of each aircraft."""
    return chain_ops.delay_chains(flights(spark, root))
