"""How likely a flight is to depart late, learned from the flights of another year."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import integer_text
from contrail.session import stored_model

SCHEDULE = ["month", "day", "day_of_week", "airline", "flight_number", "origin_airport",
            "destination_airport", "scheduled_departure", "scheduled_time", "distance"]
LATE_MINUTES = 15
_TRAITS = ["_month", "_weekday", "_airline", "_from", "_to", "_hour"]


def _with_traits(flights: DataFrame) -> DataFrame:
    """The schedule as categories; a null is a category that has no influence."""
    sources = ["month", "day_of_week", "airline", "origin_airport", "destination_airport"]
    hour = F.substring("scheduled_departure", 1, 2)
    return flights.withColumns(
        {trait: F.col(source).cast("string") for trait, source in zip(_TRAITS, sources)} | {"_hour": hour})


def learn_lateness(flights: DataFrame) -> PipelineModel:
    """Fit the chance of a departure at least ``LATE_MINUTES`` late to the schedule.

    Flights without a usable delay are not used.  One flight of each outcome
    without any schedule is added, so the model is defined for any input.
    """
    late = (integer_text("departure_delay") >= LATE_MINUTES).cast("double")
    known = _with_traits(flights).select(*_TRAITS, late.alias("_late")).where("_late IS NOT NULL")
    blank = flights.sparkSession.range(2).select(
        *[F.lit(None).cast("string").alias(t) for t in _TRAITS], F.col("id").cast("double").alias("_late"))
    hasher = FeatureHasher(inputCols=_TRAITS, outputCol="_features", numFeatures=1 << 14)
    fit = LogisticRegression(featuresCol="_features", labelCol="_late", probabilityCol="_chance",
                             rawPredictionCol="_raw", predictionCol="_guess",
                             regParam=0.01, standardization=False, maxIter=50)
    model = Pipeline(stages=[hasher, fit]).fit(known.unionByName(blank))
    return stored_model(flights.sparkSession, model, "lateness-model")


def score_lateness(flights: DataFrame, model: PipelineModel) -> DataFrame:
    """Every flight's schedule and delay with its ``late_probability``."""
    return model.transform(_with_traits(flights.select(*SCHEDULE, "departure_delay"))).select(
        *SCHEDULE, "departure_delay", vector_to_array("_chance")[1].alias("late_probability"))
