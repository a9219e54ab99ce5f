"""Monthly summaries of departure delays that combine into quantiles of any span of months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import integer_text

#: Size of a sketch; at 1000, ranks are off by about 0.3 %, and never with fewer flights than that.
SKETCH_SIZE = 1000


def delay_summaries(flights: DataFrame) -> DataFrame:
    """``(airline_code, month, flights, sketch)``: a few kilobytes for each airline and calendar month.

    Flights count if their month is 1 to 12 and their delay is integer text.
    Codes are taken as written; null is a group of its own.
    """
    delay = integer_text("departure_delay").cast("long")
    month = F.when(F.col("month").between(1, 12), F.make_date("year", "month", F.lit(1)))
    return (flights.select(F.col("airline").alias("airline_code"), month.alias("month"), delay.alias("delay"))
            .where("month IS NOT NULL AND delay IS NOT NULL").groupBy("airline_code", "month")
            .agg(F.count(F.lit(1)).alias("flights"), F.kll_sketch_agg_bigint("delay", F.lit(SKETCH_SIZE)).alias("sketch")))


def _merged() -> Column:
    sketches = F.collect_list("sketch")
    return F.aggregate(F.slice(sketches, 2, F.greatest(F.lit(1), F.size(sketches))), F.get(sketches, F.lit(0)),
                       lambda a, b: F.kll_sketch_merge_bigint(a, b))


def moving_quantiles(summaries: DataFrame, quantiles: dict[str, float], months: int = 12) -> DataFrame:
    """Quantiles of each airline's delays over every span of ``months`` that ends in a month with flights.

    Returns ``airline_code, last_month, flights`` and a column for each of
    ``quantiles``.  Only summaries are read: each one is sent to the spans that
    it belongs to.
    """
    spans = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.struct(
        F.add_months("month", i).alias("last_month"), (i == 0).alias("_own")))
    found = (summaries.select("airline_code", "flights", "sketch", F.inline(spans)).groupBy("airline_code", "last_month")
             .agg(F.sum("flights").alias("flights"), F.max("_own").alias("_own"), _merged().alias("_all")).where("_own"))
    return found.select("airline_code", "last_month", "flights", *[
        F.kll_sketch_get_quantile_bigint("_all", F.lit(float(q))).cast("double").alias(name) for name, q in quantiles.items()])
