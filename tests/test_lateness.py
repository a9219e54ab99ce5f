"""Late departures are predicted from the schedule alone."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from contrail.functions.text import integer_text
from contrail.operators.lateness import SCHEDULE, learn_lateness, score_lateness
from contrail.plans.roundtrips import predict_late_departures
from contrail.sources.tables import read_table
from tests.conftest import data_root


def test_next_year_is_predicted_better_than_by_the_share(spark):
    folder = f"{data_root()}/sf0.1"
    known = (integer_text("departure_delay") >= 15).cast("int")
    share = read_table(spark, folder, "flights").where("year = 2015").agg(F.avg(known)).first()[0]
    scored = predict_late_departures(spark, folder)
    row = scored.agg(F.avg((F.col("late_probability") - known) ** 2), F.avg((F.lit(share) - known) ** 2),
                     F.min("late_probability"), F.max("late_probability"), F.count("late_probability"),
                     F.count(F.lit(1))).first()
    assert row[0] < row[1] and 0 <= row[2] <= row[3] <= 1 and row[4] == row[5]


def test_without_flights_to_learn_from(spark):
    spark.range(3).observe(Observation(), F.count(F.lit(1))).collect()  # a session that has observed metrics
    flights = read_table(spark, f"{data_root()}/sf0.001", "flights")
    scored = score_lateness(flights, learn_lateness(flights.where("year = 1900")))
    assert scored.columns == [*SCHEDULE, "departure_delay", "late_probability"]
    assert scored.where("abs(late_probability - 0.5) > 0.001 OR late_probability IS NULL").isEmpty()
