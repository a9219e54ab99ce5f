"""The flight history grows by loads; all lines are made up."""

from __future__ import annotations

from contrail.operators.history import flight_history, load_flights, rejected_lines
from contrail.session import fresh_dir


def _line(day: str, number: str, delay: str) -> str:
    return f"2015,3,{day},1,QQ,{number},N1,AAA,BBB,0900,0910,{delay}"


def test_loads_in_any_order_and_twice_give_one_table(spark):
    rows = [("a.csv", 1, "YEAR,MONTH"), ("a.csv", 2, _line("4", "7", "5")), ("a.csv", 3, _line("31", "8", "x")),
            ("b.csv", 2, _line("4", "7", "9")), ("b.csv", 3, _line("32", "7", "1")), ("b.csv", 4, "2015,3,4")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    first, second = lines.where("file_name = 'a.csv'"), lines.where("file_name = 'b.csv'")
    for loads in ([lines], [first, second], [second, first, first, second]):
        path = fresh_dir(spark, "history-test")
        for load in loads:
            load_flights(load, path)
        got = {(r.flight_number, r.departure_delay, r.file_name, r.line_no)
               for r in flight_history(spark, path).collect()}
        assert got == {("7", 9, "b.csv", 2), ("8", None, "a.csv", 3)}
        assert sorted(map(tuple, rejected_lines(spark, path).collect())) == [
            ("b.csv", 3, "bad_date"), ("b.csv", 4, "too_short")]
