"""How long a departure delay follows an aircraft from flight to flight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import integer_text
from contrail.operators.lateness import LATE_MINUTES
from contrail.operators.ordering import count_before


def delay_chains(flights: DataFrame) -> DataFrame:
    """One row for each run of consecutive late departures of an aircraft.

    Flights without a date, a tail number or a usable delay are skipped and break
    no chain; repeated rows count once.  At equal times, flights that are not
    late come first.  A chain is a group of late flights with equally many
    flights in time before them, so one aircraft may have nearly all rows.
    Flights in time only part the chains, so their delays and hashes are left
    out; as nulls, they also sort first.
    """
    date = F.format_string("%04d-%02d-%02d", "year", "month", "day").try_cast("date")
    every = [F.col(c) for c in flights.columns]
    # Hashes skip nulls, so where the nulls are is hashed too.
    row = [F.xxhash64(F.lit(seed), *every, *[c.isNull() for c in every]) for seed in (1, 2)]
    known = (flights.select("tail_number", date.alias("date"), F.col("scheduled_departure").alias("departure"),
                            integer_text("departure_delay").alias("delay"), row[0].alias("_h1"), row[1].alias("_h2"))
             .where("date IS NOT NULL AND tail_number != '' AND delay IS NOT NULL"))
    late = F.col("delay") >= LATE_MINUTES
    marked = known.select("tail_number", "date", "departure",
                          *[F.when(late, F.col(c)).alias(c) for c in ("delay", "_h1", "_h2")])
    counted = count_before(marked, marked.columns, F.col("delay").isNull(), once=True, with_marked=False)
    flight = F.struct("date", "departure")
    return (counted.groupBy("tail_number", "marks")
            .agg(F.min(flight).alias("_first"), F.max(flight).alias("_last"), F.count(F.lit(1)).alias("late_flights"),
                 F.sum("delay").alias("total_delay"), F.max("delay").alias("max_delay"))
            .select("tail_number", F.col("_first.date").alias("first_date"), F.col("_first.departure").alias("first_departure"),
                    F.col("_last.date").alias("last_date"), F.col("_last.departure").alias("last_departure"),
                    "late_flights", "total_delay", "max_delay"))
