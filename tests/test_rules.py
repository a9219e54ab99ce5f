"""Edge cases of the parsing and matching rules."""

from __future__ import annotations

import contextlib
import io


from contrail.functions import cancelled_flag, integer_text
from contrail.functions.messages import message_status, parse_message
from contrail.operators import dimensions as M
from contrail.operators import trades as T


def test_integer_text(spark):
    cases = {"+7": 7, "-5": -5, "007": 7, " 12": None, "12 ": None, "12.0": None, "1e2": None,
             "-": None, "": None, "NA": None, "Error": None, "2147483647": 2147483647,
             "2147483648": None, "-2147483648": -2147483648, "١٢": None, "12\n": None}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.v for r in df.select("s", integer_text("s").alias("v")).collect()}
    assert got == {**cases, None: None}


def test_cancelled_flag(spark):
    cases = {"0": 0, "": 0, None: 0, "1": 1, "1.0": 1, "yes": 1, " 0": 1}
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r.c: r.f for r in df.select("c", cancelled_flag("c").alias("f")).collect()}
    assert got == cases


def test_message_status(spark):
    # Made-up feed messages covering every status.
    cases = {
        '{"data":{"price":61242,"id_str":"1"}}': "ok",
        '{"data":{"price":61242.5,"id_str":"1"}}': "ok",
        '{"data":{"price":"61242","id_str":"1"}}': "bad_type",
        '{"data":{"price":null,"id_str":"1"}}': "bad_type",
        '{"data":{"price":1,"id_str":2}}': "bad_type",
        '{"data":{"price":NaN,"id_str":"1"}}': "unparseable",
        '{"data":{"price":1,"id_str":"1"': "unparseable",
        "heartbeat": "unparseable",
        '"heartbeat"': "missing_field",
        '{"data":{}}': "missing_field",
        '{"data":5}': "missing_field",
        '{"event":"x"}': "missing_field",
        '{"data":{"id_str":"1"}}': "missing_field",
        '[1,2]': "missing_field",
    }
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r.value: r.s for r in df.select("value", message_status(parse_message("value"))
                                             .alias("s")).collect()}
    assert got == cases


def test_parse_trades_fields(spark):
    # Made-up feed messages, one valid, one with wrong types, two unusable.
    rows = [(0, 0, '{"data":{"id_str":"a","datetime":"100","price":2,"amount":0.5}}'),
            (0, 1, '{"data":{"id_str":7,"datetime":" 100","price":"2","amount":0.5}}'),
            (0, 2, '{"data":{}}'),
            (0, 3, 'heartbeat'),
            (0, 4, '{"data":{"price":NaN}}')]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value string")
    got = {r.kafka_offset: r for r in T.parse_trades(df).collect()}
    assert set(got) == {0, 1, 2}
    assert (got[0].id, got[0].price, got[0].amount, got[0].sales) == ("a", 2.0, 0.5, 1.0)
    assert got[0].event_time.timestamp() == 100
    assert (got[1].id, got[1].event_time, got[1].price, got[1].sales) == ("7", None, None, None)
    assert (got[2].id, got[2].price, got[2].event_time) == (None, None, None)


def test_lookup_one_row_per_code_greatest_name(spark):
    dim = spark.createDataFrame([("GX", "Granite Express"), ("GX", "Granite Express Airlines"),
                                 ("AE", "Aérolignes Boréales Ltd."), (None, "nameless")],
                                "iata_code string, airline string")
    lookup = M.dimension_lookup(dim)
    assert sorted(lookup.collect()) == [("AE", "Aérolignes Boréales Ltd."),
                                        ("GX", "Granite Express Airlines")]
    facts = spark.createDataFrame([("GX",), ("gx",), ("GX ",), (None,), ("AE",)], "airline_code string")
    named = M.lookup_name(facts, lookup, "airline_code", "name").collect()
    assert len(named) == 5
    assert {(r.airline_code, r.name) for r in named} == {
        ("GX", "Granite Express Airlines"), ("gx", "Unknown"), ("GX ", "Unknown"),
        (None, "Unknown"), ("AE", "Aérolignes Boréales Ltd.")}


def test_join_known_airlines_exact_codes(spark):
    flights = spark.createDataFrame([("GX", "5"), ("gx", "1"), ("ZZ", "2"), (None, "3"), ("GX", "x")],
                                    "airline string, departure_delay string")
    dim = spark.createDataFrame([("GX", "A"), ("GX", "B")], "iata_code string, airline string")
    rows = M.join_known_airlines(flights, dim).collect()
    assert sorted(rows) == [("GX", "B", "5"), ("GX", "B", "x")]


def test_text_behind_a_message_is_unparseable(spark):
    # Made-up messages: one valid order, then the same with something behind it.
    order = '{"data":{"id_str":"5","price":2.5,"datetime":"1700000000"}}'
    rows = [order, order + " ", order + " trailing", order + "}", order + order, order + "," + order]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(rows)],
                               "kafka_partition int, kafka_offset long, value string")
    status = {r.kafka_offset: r.status for r in T.validate_trades(df).collect()}
    assert [status[i] for i in range(6)] == ["ok", "ok"] + ["unparseable"] * 4


def test_datetime_out_of_range_is_null(spark):
    # Made-up message whose seconds are in fact microseconds.
    value = '{"data":{"id_str":"5","price":2.5,"datetime":"1700000000000000"}}'
    df = spark.createDataFrame([(0, 0, value)], "kafka_partition int, kafka_offset long, value string")
    row = T.parse_trades(df).first()
    assert row.event_time is None and row.price == 2.5
