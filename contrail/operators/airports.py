"""Destination popularity: monthly arrivals, monthly winners and month profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.text import csv_fields, field, integer_text
from contrail.operators.dimensions import lookup_name
from contrail.operators.ordering import with_position
from contrail.schemas import FIELD

MONTHS = range(1, 13)


def monthly_arrivals(flights: DataFrame) -> DataFrame:
    """Flights per (month, destination); years merge and null is its own group."""
    return (flights.groupBy(F.col("month").alias("month"),
                            F.col("destination_airport").alias("airport_code"))
            .agg(F.count(F.lit(1)).alias("flights")))


def line_arrivals(lines: DataFrame) -> DataFrame:
    """Flights per (month, destination) from raw CSV lines.

    A line counts when field 0 is not 'YEAR', it has field 8, and field 1 is
    integer text; field 8 is the code as written, an empty field included.
    """
    parts = csv_fields(F.col("line"))
    month = integer_text(field(parts, FIELD["month"]))
    code = field(parts, FIELD["destination_airport"])
    header = F.coalesce(field(parts, 0) == "YEAR", F.lit(False))
    return (lines.select(month.alias("month"), code.alias("airport_code"), header.alias("_hdr"))
            .where(~F.col("_hdr") & F.col("month").isNotNull() & F.col("airport_code").isNotNull())
            .groupBy("month", "airport_code")
            .agg(F.count(F.lit(1)).alias("flights")))


def monthly_peak(arrivals: DataFrame) -> DataFrame:
    """The largest destination count of each month, the null month included."""
    return arrivals.groupBy("month").agg(F.max("flights").alias("flights"))


def busiest_airport(arrivals: DataFrame) -> DataFrame:
    """Exactly one winner per month: most flights, then the smallest code, null last."""
    best = F.min(F.struct(
        F.negative(F.col("flights")).alias("neg_flights"),
        F.col("airport_code").isNull().alias("code_is_null"),
        F.col("airport_code").alias("code")))
    return (arrivals.groupBy("month").agg(best.alias("_best"))
            .select("month", F.col("_best.code").alias("airport_code"),
                    F.negative(F.col("_best.neg_flights")).alias("flights")))


def busiest_airports_with_ties(arrivals: DataFrame) -> DataFrame:
    """Every destination that reaches its month's largest count.

    A rank filter over the per-month window plans as a window group limit, so
    each month keeps only its leaders before the window is evaluated.
    """
    w = Window.partitionBy("month").orderBy(F.col("flights").desc())
    return (arrivals.withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1)
            .select("month", "airport_code", "flights"))


def airport_month_profile(arrivals: DataFrame, airports: DataFrame) -> DataFrame:
    """A zero-filled 12-month arrival vector for every listed airport code.

    ``airports`` is a ``(code, name)`` lookup (broadcast when it carries the
    mark of ``dimension_lookup``).  Arrivals are matched to the list by an
    inner join, and every listed code adds a row of zeros, so one grouping
    yields the vector without an outer join.
    """
    codes = airports.select(F.col("code").alias("airport_code"))
    known = (arrivals.where(F.col("month").between(1, 12))
             .join(codes, "airport_code", "inner")
             .select("airport_code", "month", "flights"))
    zeros = codes.select("airport_code", F.lit(None).cast("int").alias("month"),
                         F.lit(0).cast("long").alias("flights"))
    months = [F.sum(F.when(F.col("month") == m, F.col("flights")).otherwise(F.lit(0)))
              .cast("long") for m in MONTHS]
    return (known.unionByName(zeros)
            .groupBy("airport_code")
            .agg(F.array(*months).alias("counts")))


def name_airports(winners: DataFrame, airports: DataFrame) -> DataFrame:
    """Add airport names; a null code is shown as 'Unknown' with name 'Unknown'."""
    named = lookup_name(winners, airports, "airport_code", "airport_name")
    return named.select("month",
                        F.coalesce(F.col("airport_code"), F.lit("Unknown")).alias("airport_code"),
                        "airport_name", "flights")


def sort_by_month(report: DataFrame) -> DataFrame:
    """Rows in numeric month order (null month last), then airport code, with position."""
    return with_position(report, "month", [F.col("airport_code").asc_nulls_last()])
