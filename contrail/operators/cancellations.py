"""Cancellation shares per airline and origin airport, and their report shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.flags import cancelled_flag, is_cancelled_text
from contrail.functions.text import csv_fields, field
from contrail.operators.dimensions import lookup_name
from contrail.operators.ordering import with_position
from contrail.schemas import FIELD

REPORT_COLUMNS = ["airline_code", "airline_name", "airport_code", "airport_name", "cancel_rate"]


def flag_cancelled(flights: DataFrame) -> DataFrame:
    """``(airline, origin_airport, cancelled_flag)`` with a 0/1 flag per flight."""
    return flights.select("airline", "origin_airport",
                          cancelled_flag(_flag_text(flights)).alias("cancelled_flag"))


def rates_from_counts(counts: DataFrame) -> DataFrame:
    """Add ``cancel_rate`` to per-(airline, airport) ``cancelled`` and ``total`` counts."""
    return counts.withColumn("cancel_rate", F.col("cancelled").cast("double") / F.col("total"))


def _rates(keyed: DataFrame) -> DataFrame:
    return (keyed.groupBy("airline_code", "airport_code")
            .agg(F.sum("_flag").cast("long").alias("cancelled"),
                 F.count(F.lit(1)).alias("total"))
            .withColumn("cancel_rate", F.col("cancelled").cast("double") / F.col("total")))


def _flag_text(flights: DataFrame):
    # A flag column typed on read is judged by its text form ('1', '0').
    c = F.col("cancelled")
    return c if dict(flights.dtypes).get("cancelled") == "string" else c.cast("string")


def cancellation_rates(flights: DataFrame) -> DataFrame:
    """Cancelled and total flights and their ratio per (airline, origin) as written."""
    return _rates(flights.select(F.col("airline").alias("airline_code"),
                                 F.col("origin_airport").alias("airport_code"),
                                 cancelled_flag(_flag_text(flights)).alias("_flag")))


def line_cancellation_rates(lines: DataFrame) -> DataFrame:
    """The same from raw CSV lines: field 4 airline, field 7 origin, field 24 flag.

    Header lines and lines without field 24 are skipped.
    """
    parts = csv_fields(F.col("line"))
    flag = field(parts, FIELD["cancelled"])
    header = F.coalesce(field(parts, 0) == "YEAR", F.lit(False))
    return _rates(lines.select(field(parts, FIELD["airline"]).alias("airline_code"),
                               field(parts, FIELD["origin_airport"]).alias("airport_code"),
                               flag.alias("_raw"), header.alias("_hdr"))
                  .where(~F.col("_hdr") & F.col("_raw").isNotNull())
                  .select("airline_code", "airport_code",
                          is_cancelled_text(F.col("_raw")).cast("int").alias("_flag")))


def name_cancellations(rates: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Add airline and airport names; a null code is shown as 'Unknown'."""
    named = lookup_name(lookup_name(rates, airlines, "airline_code", "airline_name"),
                        airports, "airport_code", "airport_name")
    unknown = F.lit("Unknown")
    return named.select(F.coalesce("airline_code", unknown).alias("airline_code"),
                        "airline_name",
                        F.coalesce("airport_code", unknown).alias("airport_code"),
                        "airport_name", "cancel_rate")


def report_order(by: str = "code"):
    """Sort keys of the report: airline, highest rate first, then airport code."""
    lead = ([F.col("airline_code").asc_nulls_last()] if by == "code"
            else [F.col("airline_name").asc_nulls_last(), F.col("airline_code").asc_nulls_last()])
    return lead + [F.col("cancel_rate").desc_nulls_last(), F.col("airport_code").asc_nulls_last()]


def sort_cancellations(report: DataFrame, by: str = "code") -> DataFrame:
    """Report rows with their 1-based place in ``report_order(by)``."""
    if by == "code":
        return with_position(report, "airline_code", report_order("code")[1:])
    return with_position(report, "airline_name", report_order("name")[1:])


def route_by_airport(report: DataFrame, airport: str) -> DataFrame:
    """Flag the rows whose airport name equals ``airport`` exactly (null never does)."""
    return report.withColumn("selected",
                             F.coalesce(F.col("airport_name") == F.lit(airport), F.lit(False)))


def split_by_airport(report: DataFrame, airport: str) -> tuple[DataFrame, DataFrame]:
    """``(rest, selected)``: two complementary outputs that hold every row once."""
    routed = route_by_airport(report, airport)
    rest = routed.where(~F.col("selected")).drop("selected")
    chosen = routed.where(F.col("selected")).drop("selected")
    return rest, chosen


def flights_per_airline(rates: DataFrame, airlines: DataFrame) -> DataFrame:
    """Total flights per airline code, 0 for listed carriers without flights.

    ``rates`` are the per-(airline, airport) totals; ``airlines`` is a
    ``(code, name)`` lookup.  Listed codes add a zero row each and one grouping
    merges them with the totals, so unlisted codes (and null) are kept too.
    """
    totals = rates.select("airline_code", F.col("total").alias("flights"))
    listed = airlines.select(F.col("code").alias("airline_code"),
                             F.lit(0).cast("long").alias("flights"))
    return (totals.unionByName(listed)
            .groupBy("airline_code")
            .agg(F.sum("flights").cast("long").alias("flights")))


def nest_by_airline(report: DataFrame) -> DataFrame:
    """One row per airline with its airports, highest rate first, then code.

    Each array holds one entry per origin airport of the airline, so its size
    is bounded by the airport codes, not by the flights.
    """
    entry = F.struct(F.negative(F.col("cancel_rate")).alias("neg_rate"),
                     F.col("airport_code").alias("code"),
                     F.col("airport_name").alias("name"))
    ordered = F.array_sort(F.collect_list(entry))
    airports = F.transform(ordered, lambda e: F.struct(
        e["name"].alias("name"), e["code"].alias("code"),
        F.negative(e["neg_rate"]).alias("cancelRate")))
    return (report.groupBy("airline_code")
            .agg(F.max("airline_name").alias("name"), airports.alias("airports"))
            .select("name", F.col("airline_code").alias("code"), "airports"))
