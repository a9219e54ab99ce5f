"""Strict JSON checks of feed messages, on Spark's VARIANT type.

``try_parse_json`` accepts only strict JSON (no NaN, no truncated text, no
repeated member names) and returns null otherwise.  ``schema_of_variant`` tells
a JSON number from a quoted number or a JSON null, which a typed ``from_json``
cannot: it would turn a numeric id into text and quietly null a quoted price.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


# The parser stops after the first complete value, so text behind a message would
# go unseen.  Inside an array that ends with this mark, such text breaks the array.
_END = "\u241eend of message\u241e"


def parse_message(value: Column | str) -> Column:
    """The message as a VARIANT, null when it is not exactly one strict JSON value."""
    text = F.col(value) if isinstance(value, str) else value
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    alone = ((F.try_variant_get(both, "$[1]", "string") == _END)
             & F.try_variant_get(both, "$[2]", "variant").isNull())
    return F.when(alone, F.try_variant_get(both, "$[0]", "variant"))


def _member(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(_member(v, path))


def is_json_object(v: Column, path: str = "$") -> Column:
    """Whether the member at ``path`` is a JSON object.

    Casting to an empty struct succeeds exactly for objects and, unlike
    ``schema_of_variant``, never renders the object's members.
    """
    return F.try_variant_get(v, path, "struct<>").isNotNull()


def is_json_number(v: Column, path: str) -> Column:
    t = _type_of(v, path)
    return F.coalesce(t.isin(*NUMERIC_VARIANT_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def is_json_integer(v: Column, path: str) -> Column:
    return F.coalesce(_type_of(v, path).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"), F.lit(False))


def is_json_string(v: Column, path: str) -> Column:
    return F.coalesce(_type_of(v, path) == "STRING", F.lit(False))


def json_number(v: Column, path: str) -> Column:
    """The member as a double when it is a JSON number, else null."""
    return F.when(is_json_number(v, path), F.try_variant_get(v, path, "double"))


def json_text(v: Column, path: str, numbers: bool = False) -> Column:
    """The member as text when it is a JSON string (or, optionally, a number)."""
    ok = is_json_string(v, path)
    if numbers:
        ok = ok | is_json_number(v, path)
    return F.when(ok, F.try_variant_get(v, path, "string"))


def message_status(v: Column) -> Column:
    """'unparseable', 'missing_field', 'bad_type' or 'ok' for a parsed message.

    A message is usable for the price list when ``data`` is an object holding a
    numeric ``price`` and a string ``id_str``.  A ``data`` member can only be
    found in an object, so the check of ``data`` covers the whole message.
    """
    data_ok = is_json_object(v, "$.data")
    has_fields = _member(v, "$.data.price").isNotNull() & _member(v, "$.data.id_str").isNotNull()
    typed = is_json_number(v, "$.data.price") & is_json_string(v, "$.data.id_str")
    return (F.when(v.isNull(), F.lit("unparseable"))
            .when(~(data_ok & has_fields), F.lit("missing_field"))
            .when(~typed, F.lit("bad_type"))
            .otherwise(F.lit("ok")))
