"""Small inputs with answers worked out by hand; all rows are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.operators import airports as A
from contrail.operators import dimensions as M
from contrail.operators import trades as T
from contrail.plans import reports


@pytest.fixture()
def carriers(spark):
    rows = [("Q1", "Quail Air"), ("Q2", "Heron Lines"), ("Q2", "Heron Airlines"), ("Q9", "Idle Wings")]
    return M.dimension_lookup(spark.createDataFrame(rows, "iata_code string, airline string"))


@pytest.fixture()
def fields(spark):
    rows = [("NOR", "North Field"), ("SOU", "South Field"), ("EAS", "East Field")]
    return M.dimension_lookup(spark.createDataFrame(rows, "iata_code string, airport string"))


@pytest.fixture()
def arrivals(spark):
    landings = [(7, "SOU")] * 5 + [(7, "NOR")] * 5 + [(7, "EAS")] + [(11, "EAS")] * 2 + [(11, "ZZZ")] * 3
    return A.monthly_arrivals(spark.createDataFrame(landings, "month int, destination_airport string"))


def test_month_leaders_with_and_without_ties(arrivals, fields):
    single = {r.month: (r.airport_code, r.airport_name, r.flights)
              for r in reports.busiest_by_month_frame(arrivals, fields).collect()}
    assert single == {7: ("NOR", "North Field", 5), 11: ("ZZZ", "Unknown", 3)}
    tied = {(r.month, r.airport_code) for r in A.busiest_airports_with_ties(arrivals).collect()}
    assert tied == {(7, "NOR"), (7, "SOU"), (11, "ZZZ")}


def test_profiles_hold_every_listed_airport(arrivals, fields):
    profile = {r.airport_code: list(r.counts) for r in A.airport_month_profile(arrivals, fields).collect()}
    assert profile == {"NOR": [0] * 6 + [5] + [0] * 5, "SOU": [0] * 6 + [5] + [0] * 5,
                       "EAS": [0] * 6 + [1, 0, 0, 0, 2, 0]}


@pytest.fixture()
def feed(spark):
    values = ['{"event":"hello","data":{}}'] + [
        '{"event":"order_created","data":{"id_str":"%s","datetime":"%d","price":%s,"amount":%s}}' % row
        for row in [("a", 1700000040, 10, 2), ("b", 1700000099, 20, 0.5), ("c", 1700000100, 20, 1)]]
    return spark.createDataFrame([(0, i, v) for i, v in enumerate(values)],
                                 "kafka_partition int, kafka_offset long, value string")


def test_minutes_of_a_feed(feed):
    stats = sorted(tuple(r)[2:] for r in T.trade_window_stats(T.parse_trades(feed)).collect())
    assert stats == [(1, 20.0, 20.0), (2, 15.0, 30.0)]
    assert {r.event for r in T.event_window_stats(feed).collect()} == {"order_created"}


def test_dearest_orders(feed):
    assert [r.id for r in T.top_trades(T.parse_trades(feed), 2).orderBy("rank").collect()] == ["c", "b"]
