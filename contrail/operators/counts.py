"""Flight counts that follow each load of landed lines.

Every load stores only the flights that it adds or changes, by month of flight,
and the new totals.  To see what a line replaces, a load reads the stored
flights of its own months alone, so its cost follows the size of the load and
not that of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.history import FLIGHT_KEY, LINE_KEY, classified_lines, latest_lines
from contrail.session import finished_batches, list_names

COUNT_KEY = ["report", "month", "airline_code", "airport_code"]
COUNT_SCHEMA = ("report string, month int, airline_code string, airport_code string, "
                "flights long, cancelled long")
_FACTS = "file_name string, line_no long, destination_airport string, cancelled int"
_STORED = (f"flight_date date, airline string, flight_number string, origin_airport string, "
           f"scheduled_departure string, now struct<{_FACTS}>, before struct<{_FACTS}>, batch int, flight_month int")


def _stored_flights(spark: SparkSession, path: str, batches: list[int]) -> DataFrame:
    return spark.read.schema(_STORED).parquet(f"{path}/flights").where(F.col("batch").isin(batches))


def changed_flights(lines: DataFrame, path: str, batches: list[int]) -> DataFrame:
    """The flights that ``lines`` add or change, as they are ``now`` and were ``before``.

    ``before`` is null for a new flight.  A line that is older than the stored
    one of its flight, or the same, changes nothing.
    """
    usable = latest_lines(classified_lines(lines).where("reason IS NULL").drop("reason"))
    month = (F.year("flight_date") * 100 + F.month("flight_date")).alias("flight_month")
    rows = usable.select(*FLIGHT_KEY, month, F.struct(*LINE_KEY, "destination_airport", "cancelled").alias("_line"),
                         F.lit(True).alias("_new"))
    if batches:
        months = [r.flight_month for r in rows.select("flight_month").distinct().collect()]
        stored = _stored_flights(lines.sparkSession, path, batches).where(F.col("flight_month").isin(months))
        rows = rows.unionByName(stored.select(*FLIGHT_KEY, "flight_month", F.col("now").alias("_line"),
                                              F.lit(False).alias("_new")))
    newest = (F.max(F.when(F.col("_new"), F.col("_line"))).alias("now"),
              F.max(F.when(~F.col("_new"), F.col("_line"))).alias("before"))
    place = [F.struct(*[F.col(f"{side}.{c}") for c in LINE_KEY]) for side in ("now", "before")]
    return (rows.groupBy(*FLIGHT_KEY, "flight_month").agg(*newest)
            .where(F.col("now").isNotNull() & (F.col("before").isNull() | (place[0] > place[1]))))


def count_changes(changed: DataFrame) -> DataFrame:
    """What changed flights add to each count, or take from it."""
    def arrival(side: str, sign: int):
        return F.when(F.col(side).isNotNull(), F.struct(
            F.lit("arrivals").alias("report"), F.month("flight_date").alias("month"),
            F.lit(None).cast("string").alias("airline_code"), F.col(f"{side}.destination_airport").alias("airport_code"),
            F.lit(sign).cast("long").alias("flights"), (F.col(f"{side}.cancelled") * sign).cast("long").alias("cancelled")))

    def departure(side: str, sign: int):
        return F.when(F.col(side).isNotNull(), F.struct(
            F.lit("cancellations").alias("report"), F.lit(None).cast("int").alias("month"),
            F.col("airline").alias("airline_code"), F.col("origin_airport").alias("airport_code"),
            F.lit(sign).cast("long").alias("flights"), (F.col(f"{side}.cancelled") * sign).cast("long").alias("cancelled")))

    parts = F.array(arrival("now", 1), arrival("before", -1), departure("now", 1), departure("before", -1))
    return _summed(changed.select(F.inline(F.filter(parts, lambda p: p.isNotNull()))))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*COUNT_KEY).agg(F.sum("flights").alias("flights"), F.sum("cancelled").alias("cancelled"))


def update_flight_counts(lines: DataFrame, path: str) -> None:
    """Load landed lines ``(file_name, line_no, line)`` and bring the counts below ``path`` up to date.

    Loads may come in any order, and again.  Nothing stored is rewritten: each
    load has a number of its own and counts only once its totals are complete,
    so one that failed can be repeated.  One load runs at a time.
    """
    spark = lines.sparkSession
    done = finished_batches(spark, f"{path}/counts")
    begun = [int(name.split("=", 1)[1]) for name in list_names(spark, f"{path}/flights/batch=*")]
    batch = 1 + max(begun, default=0)
    written = f"{path}/flights/batch={batch}"
    changed_flights(lines, path, done).write.partitionBy("flight_month").parquet(written)
    changes = count_changes(_stored_flights(spark, path, [batch]))
    totals = _summed(flight_counts(spark, path).unionByName(changes)).where("flights > 0")
    totals.write.parquet(f"{path}/counts/batch={batch}")


def flight_counts(spark: SparkSession, path: str) -> DataFrame:
    """The counts after the last complete load.

    ``arrivals`` has one row per calendar month and destination, and
    ``cancellations`` one per airline and origin; both count all flights and the
    cancelled ones.  A missing code is a group of its own.
    """
    done = finished_batches(spark, f"{path}/counts")
    if not done:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return spark.read.schema(COUNT_SCHEMA).parquet(f"{path}/counts/batch={done[-1]}")
