"""Property checks: the JVM-side rules agree with plain Python statements of them."""

from __future__ import annotations

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.functions import csv_fields, integer_text
from contrail.functions.messages import message_status, parse_message

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

DIGITISH = st.text(alphabet="0123456789+-. e, ١x", max_size=14)


def python_integer_text(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        return None
    value = int(text)
    return value if -2**31 <= value < 2**31 else None


@SETTINGS
@given(st.lists(st.one_of(DIGITISH, st.integers(-2**33, 2**33).map(str)), min_size=1, max_size=200))
def test_integer_text_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r.i: r.v for r in df.select("i", integer_text("s").alias("v")).collect()}
    assert got == {i: python_integer_text(v) for i, v in enumerate(values)}


@SETTINGS
@given(st.lists(st.text(alphabet=',ab "é', max_size=20), min_size=1, max_size=200))
def test_comma_split_matches_python(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", csv_fields("line").alias("f")).collect()}
    assert got == {i: v.split(",") for i, v in enumerate(lines)}


def _reject_constant(name):
    raise ValueError(name)


def _unique_members(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated member")
    return dict(pairs)


def python_status(text):
    try:
        doc = json.loads(text, parse_constant=_reject_constant, object_pairs_hook=_unique_members)
    except ValueError:
        return "unparseable"
    data = doc.get("data") if isinstance(doc, dict) else None
    if not isinstance(data, dict) or "price" not in data or "id_str" not in data:
        return "missing_field"
    price = data["price"]
    number = isinstance(price, (int, float)) and not isinstance(price, bool)
    if not number or not isinstance(data["id_str"], str):
        return "bad_type"
    return "ok"


JSON_SCALARS = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                         st.floats(allow_nan=False, allow_infinity=False, width=32),
                         st.text(alphabet="ab1 ", max_size=4))
DATA = st.dictionaries(st.sampled_from(["price", "id_str", "amount", "x"]), JSON_SCALARS, max_size=4)
MESSAGES = st.one_of(
    DATA.map(lambda d: json.dumps({"event": "e", "data": d})),
    DATA.map(lambda d: json.dumps({"data": d})[:-3]),
    st.sampled_from(['{"data":{"price":NaN,"id_str":"a"}}', "heartbeat", '"x"', "[1]",
                     '{"data":{"price":1,"id_str":"a","price":2}}', '{"data":5}', "{}"]),
)


@SETTINGS
@given(st.lists(MESSAGES, min_size=1, max_size=150))
def test_message_status_matches_python(spark, messages):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(messages)], "i int, value string")
    got = {r.i: r.s for r in df.select(
        "i", message_status(parse_message(F.col("value"))).alias("s")).collect()}
    assert got == {i: python_status(v) for i, v in enumerate(messages)}


ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)),
                          st.one_of(st.none(), st.sampled_from(["a", "b", "B", "ab", "é"])),
                          st.floats(0, 1, allow_nan=False)),
                min_size=1, max_size=120)


@SETTINGS
@given(ROWS, st.booleans())
def test_positions_match_a_python_sort(spark, rows, lead_desc):
    from contrail.operators.ordering import with_position

    keyed = [(i, lead, code, rate) for i, (lead, code, rate) in enumerate(rows)]
    df = spark.createDataFrame(keyed, "i int, lead int, code string, rate double")
    ranked = with_position(df, "lead", [F.col("rate").desc(), F.col("code").asc_nulls_last(),
                                        F.col("i").asc()], lead_desc=lead_desc)
    got = {r.i: r.position for r in ranked.collect()}

    def key(row):
        i, lead, code, rate = row
        lead_key = (lead is None, -(lead or 0) if lead_desc else (lead or 0))
        code_key = (code is None, (code or "").encode("utf-8"))
        return (lead_key, -rate, code_key, i)

    want = {row[0]: pos for pos, row in enumerate(sorted(keyed, key=key), start=1)}
    assert got == want


PRICED = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "aa"]),
                            st.sampled_from([1.0, 2.0, 2.5, 3.0]),
                            st.booleans()),
                  min_size=1, max_size=40)


@settings(max_examples=3, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(PRICED, st.integers(1, 4))
def test_running_top_k_equals_batch_top_k(spark, tmp_path, orders, splits):
    import os

    from contrail.operators.trades import valid_candidates
    from contrail.streaming.jobs import top_price_job
    from contrail.streaming.leaderboard import best_k, latest_board

    # Made-up order messages; some carry a quoted price and must be skipped.
    values = [('{"data":{"id_str":"%s","price":%s,"n":%d}}' if good else
               '{"data":{"id_str":"%s","price":"%s","n":%d}}') % (ident, price, n)
              for n, (ident, price, good) in enumerate(orders)]
    root = tmp_path / f"run-{len(os.listdir(tmp_path))}"
    feed = root / "feed"
    feed.mkdir(parents=True)
    size = -(-len(values) // splits)
    for part, start in enumerate(range(0, len(values), size)):
        path = feed / f"part-{part:02d}.txt"
        path.write_text("\n".join(values[start:start + size]) + "\n", encoding="utf-8")
        os.utime(path, (1_700_000_000 + part, 1_700_000_000 + part))
    query = top_price_job(spark, str(feed), str(root / "board"), str(root / "ckpt"), k=3,
                          available_now=True, max_files_per_trigger=1, on_update=None)
    query.awaitTermination(300)
    streamed = [tuple(r) for r in latest_board(spark, str(root / "board")).orderBy("rank").collect()]
    msgs = spark.createDataFrame([(v,) for v in values], "value string")
    batch = [tuple(r) for r in best_k(valid_candidates(msgs), 3).orderBy("rank").collect()]
    assert streamed == batch
