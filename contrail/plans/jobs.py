"""File-to-file jobs: each reads landed files, computes a report and writes it.

These are the entry points a scheduler or ``spark-submit`` calls (see
``contrail.cli``).  Writers default to failing on an existing output; pass
``mode="overwrite"`` to replace one on purpose.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contrail.functions.flags import cancelled_flag
from contrail.functions.text import csv_fields, field, integer_text
from contrail.operators import airports as airport_ops
from contrail.operators import cancellations as cancel_ops
from contrail.operators import delays as delay_ops
from contrail.operators import dimensions as dim_ops
from contrail.plans import reports
from contrail.schemas import FIELD
from contrail.session import path_exists
from contrail.sources.catalog import register_tables, save_result_table
from contrail.sources.files import read_csv, read_delay_results, read_flights, read_lines
from contrail.sources.sinks import write_csv, write_json_document, write_json_lines, write_tsv
from contrail.sources.tables import read_table

# Column headings of the written report files.
POPULAR_FILE_COLUMNS = ["MONTH", "DESTINATION_AIRPORT", "AIRPORT", "FLIGHT_NUM"]
CANCEL_FILE_COLUMNS = ["AIRLINE_CODE", "AIRLINE_NAME", "AIRPORT_CODE", "AIRPORT_NAME", "CANCEL_PERCENT"]

# Top five known airlines by mean delay, over the catalog tables of a database.
# Flights are aggregated per code before the join to the small carrier list.
DELAY_REPORT_SQL = """
WITH means AS (
  SELECT airline, avg(departure_delay) AS avg_delay
  FROM {db}.flights
  GROUP BY airline
), names AS (
  SELECT iata_code, max(airline) AS airline_name
  FROM {db}.airlines
  GROUP BY iata_code
)
SELECT m.airline AS airline_code, n.airline_name, m.avg_delay
FROM means m JOIN names n ON m.airline = n.iata_code
ORDER BY m.avg_delay DESC NULLS LAST, airline_code ASC
LIMIT {n}
"""


def _renamed(df: DataFrame, names: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(n) for c, n in zip(df.columns, names)])


def _airline_lookup(spark: SparkSession, path: str) -> DataFrame:
    return dim_ops.dimension_lookup(read_csv(spark, path))


# ---------------------------------------------------------------- delays

def run_delay_report(spark: SparkSession, flights_path: str, airlines_path: str, output_path: str,
                     n: int | None = 5, mode: str = "errorifexists") -> DataFrame:
    """Most delayed airlines from flight CSV files with the declared schema.

    Writes headerless tab-separated lines ``code, name, mean``, highest first.
    """
    report = reports.delay_report_frame(read_flights(spark, flights_path),
                                        _airline_lookup(spark, airlines_path), n)
    write_tsv(report, output_path, header=False, single_file=True,
              order=delay_ops.delay_order(), mode=mode)
    return report


@dataclass
class InputCounts:
    seen: int
    parsed: int

    @property
    def bad_number(self) -> int:
        return self.seen - self.parsed


def run_airline_delay_means(spark: SparkSession, flights_path: str, airlines_path: str,
                            output_path: str, mode: str = "errorifexists") -> InputCounts:
    """Per-code mean delay from raw flight lines, as headerless TSV parts.

    Short, header and unparseable lines are skipped.  The seen and parsed
    counts come from the same aggregate as the means.
    """
    labelled = delay_ops.line_delay_status(read_lines(spark, flights_path))
    by_code = labelled.groupBy("airline_code").agg(
        F.avg(F.when(F.col("status") == "ok", F.col("delay"))).cast("double").alias("avg_delay"),
        F.count_if(F.col("status").isin("ok", "bad_number")).alias("seen"),
        F.count_if(F.col("status") == "ok").alias("parsed")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        named = dim_ops.lookup_name(by_code.where("parsed > 0"), _airline_lookup(spark, airlines_path),
                                    "airline_code", "airline_name", default="null")
        write_tsv(named.select("airline_code", "airline_name", "avg_delay"), output_path,
                  header=False, single_file=False, mode=mode)
        counts = by_code.agg(F.sum("seen"), F.sum("parsed")).first()
    finally:
        by_code.unpersist()
    return InputCounts(int(counts[0] or 0), int(counts[1] or 0))


def run_top_delay_airlines(spark: SparkSession, results_path: str, n: int = 5) -> DataFrame:
    """The ``n`` greatest distinct means from delay result files, greatest first."""
    top = reports.top_distinct_named(read_delay_results(spark, results_path), n)
    return top.select("airline_code", "airline_name", "avg_delay")


def run_delay_top5_single_pass(spark: SparkSession, flights_path: str, airlines_path: str,
                               output_path: str, n: int = 5,
                               mode: str = "errorifexists") -> tuple[DataFrame, int]:
    """Five greatest distinct means from raw lines, written in ascending order.

    Returns the listed rows and the number of lines whose delay parsed.
    """
    lines = read_lines(spark, flights_path)
    obs = Observation("parsed_lines")
    parsed_flag = integer_text(field(csv_fields(F.col("line")), FIELD["departure_delay"])).isNotNull()
    observed = lines.observe(obs, F.count_if(parsed_flag).alias("parsed"))
    top = reports.single_pass_top(observed, _airline_lookup(spark, airlines_path), n)
    write_tsv(top.select("airline_code", "airline_name", "avg_delay"), output_path,
              header=False, single_file=True, order=[F.col("avg_delay").asc()], mode=mode)
    # Without a usable delay the observed scan can be skipped, and nothing parsed.
    return top, 0 if top.isEmpty() else int(obs.get.get("parsed", 0))


def delay_report_sql(spark: SparkSession, db: str, n: int = 5) -> DataFrame:
    """Top ``n`` known airlines by mean delay over the catalog tables of ``db``."""
    return spark.sql(DELAY_REPORT_SQL.format(db="`" + db.replace("`", "``") + "`", n=int(n)))


def run_delay_report_sql(spark: SparkSession, db: str, flights_path: str, airlines_path: str,
                         result_table: str, result_path: str, n: int = 5,
                         reset: bool = False, db_location: str | None = None) -> DataFrame:
    """The delay report in SQL over external CSV tables, stored as a CSV table.

    ``reset`` first drops the database with all its tables.
    """
    register_tables(spark, db, flights_path, airlines_path, reset=reset, location=db_location)
    return save_result_table(delay_report_sql(spark, db, n), result_table, result_path)


# ---------------------------------------------------------------- airports

def write_popular_airports(report: DataFrame, profile: DataFrame, output_path: str,
                           profile_path: str | None, mode: str = "errorifexists") -> None:
    write_tsv(_renamed(report, POPULAR_FILE_COLUMNS), output_path, header=True, single_file=True,
              order=[F.col("MONTH").asc_nulls_last(), F.col("DESTINATION_AIRPORT").asc()], mode=mode)
    if profile_path:
        write_json_lines(profile, profile_path, mode=mode)


def run_popular_airports(spark: SparkSession, flights_path: str, airports_path: str,
                         output_path: str, profile_path: str | None = None,
                         mode: str = "errorifexists") -> DataFrame:
    """Tied monthly leaders as one TSV file with a header, plus month profiles.

    The monthly counts are computed once and feed both outputs.
    """
    airports = dim_ops.dimension_lookup(read_csv(spark, airports_path))
    arrivals = airport_ops.monthly_arrivals(read_flights(spark, flights_path))
    arrivals = arrivals.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = reports.popular_airports_frame(arrivals, airports)
        profile = airport_ops.airport_month_profile(arrivals, airports)
        write_popular_airports(report, profile, output_path, profile_path, mode)
    finally:
        arrivals.unpersist()
    return report


def run_busiest_airport_by_month(spark: SparkSession, flights_path: str, airports_path: str,
                                 output_path: str, profile_path: str | None = None,
                                 mode: str = "errorifexists") -> DataFrame:
    """One leader per month from raw lines, as headerless TSV ``month, code, name, count``."""
    airports = dim_ops.dimension_lookup(read_csv(spark, airports_path))
    arrivals = airport_ops.line_arrivals(read_lines(spark, flights_path))
    arrivals = arrivals.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = reports.busiest_by_month_frame(arrivals, airports)
        write_tsv(report, output_path, header=False, single_file=True,
                  order=[F.col("month").asc()], mode=mode)
        if profile_path:
            write_json_lines(airport_ops.airport_month_profile(arrivals, airports), profile_path,
                             mode=mode)
    finally:
        arrivals.unpersist()
    return report


# ---------------------------------------------------------------- cancellations

def write_cancellation_outputs(report: DataFrame, totals: DataFrame, output_path: str,
                               airport: str, mode: str = "errorifexists") -> tuple[int, int]:
    """Selected airport to one CSV with a header, the rest to JSON lines, plus totals.

    Returns the numbers of CSV and JSON rows written.
    """
    rest, chosen = cancel_ops.split_by_airport(report, airport)
    csv_obs, json_obs = Observation("csv_rows"), Observation("json_rows")
    chosen = _renamed(chosen, CANCEL_FILE_COLUMNS).observe(csv_obs, F.count(F.lit(1)).alias("rows"))
    rest = _renamed(rest, CANCEL_FILE_COLUMNS).observe(json_obs, F.count(F.lit(1)).alias("rows"))
    order = [F.col("AIRLINE_CODE").asc(), F.col("CANCEL_PERCENT").desc(), F.col("AIRPORT_CODE").asc()]
    write_csv(chosen, f"{output_path}/output_csv", header=True, single_file=True, order=order,
              mode=mode)
    write_json_lines(rest, f"{output_path}/output_json", mode=mode)
    write_csv(totals, f"{output_path}/flights_per_airline", header=True, single_file=True,
              order=["airline_code"], mode=mode)
    return int(csv_obs.get.get("rows", 0)), int(json_obs.get.get("rows", 0))


def run_cancellation_report(spark: SparkSession, flights_path: str, airports_path: str,
                            airlines_path: str, output_path: str,
                            airport: str = reports.SELECTED_AIRPORT,
                            mode: str = "errorifexists") -> DataFrame:
    """Named cancellation shares: one airport to CSV, the rest to JSON lines, totals aside.

    An unlisted airline is named 'Unknown' and never fails the job.
    """
    airlines = _airline_lookup(spark, airlines_path)
    airports = dim_ops.dimension_lookup(read_csv(spark, airports_path))
    rates = cancel_ops.cancellation_rates(read_flights(spark, flights_path, typed=False))
    rates = rates.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = cancel_ops.name_cancellations(rates, airlines, airports)
        totals = cancel_ops.flights_per_airline(rates, airlines)
        write_cancellation_outputs(report, totals, output_path, airport, mode)
    finally:
        rates.unpersist()
    return report


def run_cancellation_report_nested(spark: SparkSession, flights_path: str, airlines_path: str,
                                   airports_path: str, output_path: str,
                                   airport: str = reports.SELECTED_AIRPORT,
                                   mode: str = "errorifexists") -> DataFrame:
    """Cancellation shares from raw lines as one nested JSON document by airline.

    The selected airport's rows go to a headerless CSV with the name before the
    code; flight totals per airline go aside.
    """
    airlines = _airline_lookup(spark, airlines_path)
    airports = dim_ops.dimension_lookup(read_csv(spark, airports_path))
    rates = cancel_ops.line_cancellation_rates(read_lines(spark, flights_path))
    rates = rates.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = cancel_ops.name_cancellations(rates, airlines, airports)
        rest, chosen = cancel_ops.split_by_airport(report, airport)
        write_json_document(cancel_ops.nest_by_airline(rest), f"{output_path}/output.json", mode,
                            bare_file=True)
        write_csv(chosen.select("airline_name", "airline_code", "airport_name", "airport_code",
                                "cancel_rate"),
                  f"{output_path}/output_csv", header=False, single_file=True,
                  order=cancel_ops.report_order("name"), mode=mode)
        write_csv(cancel_ops.flights_per_airline(rates, airlines),
                  f"{output_path}/flights_per_airline", header=True, single_file=True,
                  order=["airline_code"], mode=mode)
    finally:
        rates.unpersist()
    return report


# ---------------------------------------------------------------- scheduled run

def combined_flight_counts(flights: DataFrame) -> DataFrame:
    """Arrivals per (month, destination) and flights per (airline, origin) in one pass.

    A single grouping-sets aggregate reads the flights once and shuffles one
    partially aggregated stream; ``_by_airline`` tells the two sets apart.
    """
    keyed = flights.select("month", "destination_airport", "airline", "origin_airport",
                           cancelled_flag(F.col("cancelled").cast("string")).alias("_flag"))
    return (keyed.groupingSets([["month", "destination_airport"], ["airline", "origin_airport"]],
                               "month", "destination_airport", "airline", "origin_airport")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.sum("_flag").cast("long").alias("cancelled"),
                 F.grouping("month").alias("_by_airline")))


def run_flight_reports(spark: SparkSession, input_dir: str, output_dir: str,
                       run_time: datetime, airport: str = reports.SELECTED_AIRPORT) -> DataFrame:
    """Both flight reports from one scan into time-stamped folders.

    Writes ``pop_airports/<stamp>/`` and ``canceled/<stamp>/`` below
    ``output_dir``, stamp ``yyyyMMdd-HHmmss``.  An existing stamp folder is an
    error and nothing is written.  Returns one row per report with the number
    of report rows written (header lines excluded).
    """
    stamp = run_time.strftime("%Y%m%d-%H%M%S")
    out = output_dir.rstrip("/")
    pop_dir, can_dir = f"{out}/pop_airports/{stamp}", f"{out}/canceled/{stamp}"
    for folder in (pop_dir, can_dir):
        if path_exists(spark, folder):
            raise FileExistsError(f"output folder already exists: {folder}")

    airlines = reports.airlines_lookup(spark, input_dir)
    airports = reports.airports_lookup(spark, input_dir)
    counts = combined_flight_counts(read_table(spark, input_dir, "flights"))
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        arrivals = (counts.where(F.col("_by_airline") == 0)
                    .select("month", F.col("destination_airport").alias("airport_code"),
                            F.col("total").alias("flights")))
        rates = cancel_ops.rates_from_counts(
            counts.where(F.col("_by_airline") == 1)
            .select(F.col("airline").alias("airline_code"),
                    F.col("origin_airport").alias("airport_code"), "cancelled", "total"))

        pop_obs = Observation("pop_rows")
        popular = reports.popular_airports_frame(arrivals, airports)
        write_popular_airports(popular.observe(pop_obs, F.count(F.lit(1)).alias("rows")),
                               airport_ops.airport_month_profile(arrivals, airports),
                               f"{pop_dir}/report", f"{pop_dir}/airport_months")

        report = cancel_ops.name_cancellations(rates, airlines, airports)
        totals = cancel_ops.flights_per_airline(rates, airlines)
        csv_rows, json_rows = write_cancellation_outputs(report, totals, can_dir, airport)
    finally:
        counts.unpersist()
    rows = [("pop_airports", stamp, int(pop_obs.get.get("rows", 0))),
            ("canceled", stamp, csv_rows + json_rows)]
    return spark.createDataFrame(rows, "report string, stamp string, rows bigint")
