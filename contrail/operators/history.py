"""A lasting table of flights, extended by each load of landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.text import csv_fields, field, integer_text
from contrail.schemas import FIELD
from contrail.session import path_exists

FLIGHT_KEY = ["flight_date", "airline", "flight_number", "origin_airport", "scheduled_departure"]
LINE_KEY = ["file_name", "line_no"]
_TEXT = ["airline", "flight_number", "origin_airport", "destination_airport", "scheduled_departure"]


def classified_lines(lines: DataFrame) -> DataFrame:
    """Typed fields of each line but headers, with the ``reason`` of unusable ones."""
    def text(name: str):
        return F.nullif(field(F.col("_f"), FIELD[name]), F.lit(""))

    year, month, day = (field(F.col("_f"), i) for i in range(3))
    digits = year.rlike(r"\A[0-9]{4}\z") & month.rlike(r"\A[0-9]{1,2}\z") & day.rlike(r"\A[0-9]{1,2}\z")
    date = F.when(digits, F.concat_ws("-", year, month, day).try_cast("date"))
    return (lines.select(*LINE_KEY, csv_fields("line").alias("_f")).where(year != "YEAR")
            .select(date.alias("flight_date"), *[text(c).alias(c) for c in _TEXT],
                    integer_text(text("departure_delay")).alias("departure_delay"),
                    F.when(F.coalesce(text("cancelled"), F.lit("0")) == "0", 0).otherwise(1).alias("cancelled"),
                    text("cancellation_reason").alias("cancellation_reason"), *LINE_KEY,
                    F.when(F.size("_f") <= FIELD["departure_delay"], "too_short")
                    .when(date.isNull(), "bad_date").alias("reason")))


def latest_lines(records: DataFrame) -> DataFrame:
    """One row per flight: that of the greatest file name, then line number."""
    rest = [c for c in records.columns if c not in FLIGHT_KEY + LINE_KEY]
    last = F.max(F.struct(*LINE_KEY, *rest)).alias("_last")
    return records.groupBy(*FLIGHT_KEY).agg(last).select(
        *[F.col(c) if c in FLIGHT_KEY else F.col(f"_last.{c}").alias(c) for c in records.columns])


def _append(rows: DataFrame, path: str) -> None:
    if path_exists(rows.sparkSession, f"{path}/_SUCCESS"):
        stored = rows.sparkSession.read.parquet(path).select(*LINE_KEY)
        rows = rows.join(stored, LINE_KEY, "left_anti")
    rows.write.mode("append").parquet(path)


def load_flights(lines: DataFrame, path: str) -> None:
    """Add landed lines ``(file_name, line_no, line)`` to the history below ``path``.

    Lines already stored are not added again, and nothing stored is rewritten,
    so a load that failed can be repeated.  Unusable lines go to ``rejected``.
    """
    known = classified_lines(lines)
    _append(latest_lines(known.where("reason IS NULL").drop("reason")), f"{path}/flights")
    _append(known.where("reason IS NOT NULL").select(*LINE_KEY, "reason").distinct(), f"{path}/rejected")


def flight_history(spark: SparkSession, path: str) -> DataFrame:
    """The flights of all loads, each as its latest line has it."""
    return latest_lines(spark.read.parquet(f"{path}/flights"))


def rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, reason)`` of the lines set aside in all loads."""
    return spark.read.parquet(f"{path}/rejected")
