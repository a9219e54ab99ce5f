"""Reports that are written to files or catalog tables and read back.

Each function takes ``(spark, root)``, writes below a fresh folder in the
shared area named by ``spark.checkpoint.dir`` and returns what a reader of the
written output sees, so the result checks the writer as well as the report.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators import cancellations as cancel_ops
from contrail.operators import counts, history, lateness, summaries
from contrail.operators.history import LINE_KEY
from contrail.plans import jobs, reports
from contrail.schemas import NESTED_AIRLINE
from contrail.session import fresh_dir
from contrail.sources.catalog import save_result_table as save_table
from contrail.sources.files import ROUND_TRIP_READ_OPTIONS, read_delay_results as read_results
from contrail.sources.sinks import write_csv as csv_sink
from contrail.sources.sinks import write_json_document as document_sink
from contrail.sources.sinks import write_json_lines as json_sink
from contrail.sources.sinks import write_tsv as tsv_sink

# The time stamp used for the scheduled-run report when none is given.
DEFAULT_RUN_TIME = datetime(2026, 3, 4, 12, 0, 0)
# Loads that a backlog of landed files is dealt over.
MOST_LOADS = 8


def _read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str,
                    header: bool) -> DataFrame:
    return (spark.read.options(**ROUND_TRIP_READ_OPTIONS)
            .option("header", "true" if header else "false")
            .option("sep", sep)
            .option("quote", "" if sep == "\t" else '"')
            .schema(schema)
            .csv(path))


def write_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Popular-airports rows written as one TSV file with a header, read back."""
    report = reports.popular_airports_report(spark, root)
    path = fresh_dir(spark, "popular-tsv")
    tsv_sink(report, path, header=True, single_file=True,
             order=[F.col("month").asc_nulls_last(), F.col("airport_code").asc()])
    return _read_delimited(spark, path, report.schema, "\t", header=True)


def write_csv(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation rows written as one sorted CSV file with a header, read back."""
    report = reports.cancellation_report(spark, root)
    path = fresh_dir(spark, "cancellation-csv")
    csv_sink(report, path, header=True, single_file=True, order=cancel_ops.report_order("code"))
    return _read_delimited(spark, path, report.schema, ",", header=True)


def write_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation rows written as JSON lines, read back with the same schema."""
    report = reports.cancellation_report(spark, root)
    path = fresh_dir(spark, "cancellation-json")
    json_sink(report, path)
    return spark.read.schema(report.schema).json(path)


def write_json_document(spark: SparkSession, root: str) -> DataFrame:
    """Per-airline nested rows written as one JSON document, parsed back per airline."""
    nested = reports.nest_by_airline(spark, root)
    path = fresh_dir(spark, "cancellation-document")
    document_sink(nested, path)
    schema = T.StructType([T.StructField("airlines", T.ArrayType(NESTED_AIRLINE))])
    doc = spark.read.schema(schema).json(path)
    return doc.select(F.explode("airlines").alias("a")).select("a.name", "a.code", "a.airports")


def save_result_table(spark: SparkSession, root: str) -> DataFrame:
    """The delay report stored as a CSV-backed catalog table, read back through the catalog."""
    report = reports.delay_report(spark, root)
    table = f"delay_report_{uuid.uuid4().hex[:12]}"
    return save_table(report, table, fresh_dir(spark, "delay-report-table"))


def _delay_result_files(spark: SparkSession, root: str) -> str:
    """Write the per-code delay means of the landed lines as TSV parts; return the folder."""
    path = fresh_dir(spark, "delay-means")
    lines = reports.flight_lines(spark, root)
    named = reports.line_means_frame(lines, reports.airlines_lookup(spark, root))
    tsv_sink(named, path, header=False, single_file=False)
    return path


def read_delay_results(spark: SparkSession, root: str) -> DataFrame:
    """All delay result part files read back as one table."""
    return read_results(spark, _delay_result_files(spark, root))


def top_delay_airlines(spark: SparkSession, root: str) -> DataFrame:
    """The five greatest distinct means of the delay result files, greatest first."""
    return jobs.run_top_delay_airlines(spark, _delay_result_files(spark, root), 5)


def hourly_flight_reports(spark: SparkSession, root: str) -> DataFrame:
    """One scheduled run of both flight reports into a fresh output folder."""
    return jobs.run_flight_reports(spark, root, fresh_dir(spark, "flight-reports"),
                                   DEFAULT_RUN_TIME)


def load_flight_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per flight, from a history table loaded with all landed lines."""
    path = fresh_dir(spark, "flight-history")
    history.load_flights(reports.flight_lines(spark, root), path)
    return history.flight_history(spark, path)


def updated_flight_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flight counts by month and by airline, brought up to date as the landed files come in.

    Files are loaded in the order of their names, and many small ones together,
    because each load has a fixed cost of its own.
    """
    path, lines = fresh_dir(spark, "flight-counts"), reports.flight_lines(spark, root)
    files = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    for load in file_loads(files):
        counts.update_flight_counts(lines_of_files(lines, load), path)
    return counts.flight_counts(spark, path)


def file_loads(files: list[str | None], most: int = MOST_LOADS) -> list[list[str | None]]:
    """All ``files`` in order, dealt evenly over at most ``most`` loads."""
    loads = min(most, len(files))
    return [files[i * len(files) // loads:(i + 1) * len(files) // loads] for i in range(loads)]


def lines_of_files(lines: DataFrame, files: list[str | None]) -> DataFrame:
    """The landed lines of some files, spread over tasks; None stands for lines without a file name.

    Lines of one file stand together in storage, so one task would parse nearly all of a load.
    The rows pass through an array of one, because Spark would push filters on parsed fields
    below the shuffle and parse there.
    """
    named = F.col("file_name").isin([name for name in files if name is not None])
    chosen = lines.where(named | F.col("file_name").isNull() if None in files else named)
    return chosen.repartition(*LINE_KEY).select(F.inline(F.array(F.struct(*lines.columns))))


def predict_late_departures(spark: SparkSession, root: str) -> DataFrame:
    """The flights of 2016 with their chance of a late start, by a stored model of 2015."""
    flights, path = reports.flights(spark, root), fresh_dir(spark, "lateness")
    lateness.learn_lateness(flights.where("year = 2015")).write().save(path)
    return lateness.score_lateness(flights.where("year = 2016"), PipelineModel.load(path))


def delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile delay over moving years, from stored monthly summaries."""
    path = fresh_dir(spark, "delay-summaries")
    summaries.delay_summaries(reports.flights(spark, root)).write.parquet(path)
    return summaries.moving_quantiles(spark.read.parquet(path), {"median_delay": 0.5, "p90_delay": 0.9})
