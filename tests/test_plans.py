"""Physical plans: pruned scans, broadcast lookups, partial aggregation, no Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from contrail.plans import reports


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


BATCH = ["delay_report", "cancellation_report", "popular_airports_report", "airport_month_profile",
         "flights_per_airline", "busiest_airport", "trade_window_stats", "top_trades",
         "airline_delay_means", "sort_cancellations", "validate_trades"]


@pytest.mark.parametrize("name", BATCH)
def test_batch_plans_stay_in_the_jvm(spark, sf001, name):
    text = formatted(getattr(reports, name)(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas", "PythonUDF"):
        assert python_node not in text


def test_flight_scan_reads_only_needed_columns(spark, sf001):
    text = formatted(reports.delay_report(spark, sf001))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line and "departure_delay" in line]
    assert schemas, text
    assert all("tail_number" not in s and "distance" not in s for s in schemas)


def test_lookups_are_broadcast(spark, sf001):
    text = formatted(reports.cancellation_report(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text


def test_aggregates_are_partial_before_the_shuffle(spark, sf001):
    text = formatted(reports.avg_delay_by_airline(spark, sf001))
    assert "partial_avg" in text


def test_top_k_is_a_bounded_sort(spark, sf001):
    text = formatted(reports.top_trades(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_building_a_lookup_starts_no_job(spark, sf001):
    spark.sparkContext.setJobGroup("lookup", "lookup")
    reports.airlines_lookup(spark, sf001)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("lookup")
    # Reading the schema of a parquet file may take one small job; counting rows would add more.
    assert len(jobs) <= 1


def test_month_filter_reaches_the_scan(spark, sf001):
    text = formatted(reports.airport_month_profile(spark, sf001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line and "month" in line]
    assert pushed and "GreaterThanOrEqual(month,1)" in pushed[0]
    assert "LessThanOrEqual(month,12)" in pushed[0]
