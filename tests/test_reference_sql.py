"""Every report with reference SQL equals that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import duckdb
import pytest

from contrail.plans import reports, roundtrips
from contrail.plans.reference import reference_names, reference_sql
from tests.conftest import assert_same_rows, normalise

TABLES = ["flights", "flight_lines", "airlines", "airports", "trade_messages", "fill_messages"]
NAMES = [n for n in reference_names() if hasattr(reports, n) or hasattr(roundtrips, n)]


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    df = con.execute(sql).fetchdf()
    return list(df.columns), [tuple(normalise(v) for v in row)
                              for row in df.itertuples(index=False, name=None)]


def _spark(spark, folder: str, name: str):
    fn = getattr(reports, name, None) or getattr(roundtrips, name)
    df = fn(spark, folder)
    return df.columns, [tuple(normalise(r[c]) for c in df.columns) for r in df.collect()]


def test_every_sql_file_has_a_report():
    assert set(NAMES) == set(reference_names())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_report_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    s_cols, s_rows = _spark(spark, root, name)
    d_cols, d_rows = _duck(root, reference_sql(name))
    if name == "hourly_flight_reports":
        # The stamp column is fixed by the run time; compare the counts.
        s_rows = [(r[0], r[2]) for r in s_rows]
        d_rows = [(r[0], r[2]) for r in d_rows]
    assert s_cols == d_cols
    assert_same_rows(s_rows, d_rows)
