"""Flight counts follow each load and equal a full recount; all lines are made up."""

from __future__ import annotations

import random

import pytest

from contrail.operators import counts as count_ops
from contrail.operators.counts import changed_flights, flight_counts, update_flight_counts
from contrail.operators.history import flight_history, load_flights
from contrail.plans.roundtrips import MOST_LOADS, updated_flight_counts
from contrail.session import fresh_dir


def _line(pick: random.Random) -> str:
    fields = ["2015", pick.choice("123"), pick.choice(["1", "2", "40"]), "1", pick.choice(["QQ", "RR", ""]),
              pick.choice("12"), "N1", pick.choice(["AAA", "BBB", ""]), pick.choice(["AAA", "CCC", ""]), "0900",
              "0910", "5", *[""] * 12, pick.choice(["0", "1", ""])]
    return ",".join(fields[:pick.choice([5, 25, 25, 25, 25])])


def _recount(flights) -> set[tuple]:
    counts: dict[tuple, list[int]] = {}
    for r in flights:
        for key in (("arrivals", r.flight_date.month, None, r.destination_airport),
                    ("cancellations", None, r.airline, r.origin_airport)):
            found = counts.setdefault(key, [0, 0])
            found[0] += 1
            found[1] += r.cancelled
    return {(*key, *found) for key, found in counts.items()}


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 2, 1]])
def test_counts_equal_a_recount_after_every_load(spark, order):
    pick = random.Random(sum(order))
    rows = [(f"{name}.csv", i, _line(pick)) for name in "abc" for i in range(1, 60)]
    lines = spark.createDataFrame(rows + rows[:9], "file_name string, line_no long, line string")
    counts, history = fresh_dir(spark, "counts-test"), fresh_dir(spark, "history-test")
    assert flight_counts(spark, counts).count() == 0
    for part in order:
        load = lines.where(f"file_name = '{'abc'[part]}.csv'")
        update_flight_counts(load, counts)
        load_flights(load, history)
        assert {tuple(r) for r in flight_counts(spark, counts).collect()} == _recount(
            flight_history(spark, history).collect())


def test_unfinished_load_does_not_count(spark):
    line = "2015,1,2,1,QQ,1,N1,AAA,BBB,0900,0910,5"
    lines = spark.createDataFrame([("a.csv", 2, line)], "file_name string, line_no long, line string")
    path = fresh_dir(spark, "counts-test")
    # A load that stopped after its flights: they are there, but no totals.
    changed_flights(lines, path, []).write.partitionBy("flight_month").parquet(f"{path}/flights/batch=1")
    assert flight_counts(spark, path).count() == 0
    update_flight_counts(lines, path)
    assert {tuple(r) for r in flight_counts(spark, path).collect()} == {
        ("arrivals", 1, None, "BBB", 1, 0), ("cancellations", None, "QQ", "AAA", 1, 0)}


def test_a_backlog_of_many_files_takes_few_loads(spark, scratch, monkeypatch):
    pick = random.Random(7)
    rows = [(None if f == 30 else f"{f:02d}.csv", i, _line(pick)) for f in range(31) for i in range(1, 9)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    lines.write.parquet(f"{scratch}/flight_lines.parquet")
    loads, load = [], count_ops.update_flight_counts
    monkeypatch.setattr(count_ops, "update_flight_counts", lambda part, path: (loads.append(part.count()), load(part, path)))
    got = updated_flight_counts(spark, scratch)
    history = fresh_dir(spark, "history-test")
    load_flights(lines, history)
    assert {tuple(r) for r in got.collect()} == _recount(flight_history(spark, history).collect())
    assert len(loads) == MOST_LOADS and sum(loads) == len(rows)
