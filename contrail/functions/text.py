"""Text helpers: strict integer parsing and comma-split field access."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: an optional sign then ASCII digits, nothing else (no white
# space, no decimal point, no exponent).  \A and \z anchor the whole value.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    """True when the text is integer text within the 32-bit range."""
    c = _col(c)
    return c.rlike(INTEGER_PATTERN) & c.try_cast("int").isNotNull()


def integer_text(c: Column | str) -> Column:
    """The int value of integer text, else null ('+7' -> 7, ' 12' -> null)."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def csv_fields(line: Column | str) -> Column:
    """Split a line on every comma; quotes mean nothing and empty fields stay."""
    return F.split(_col(line), ",", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, null when the line is shorter."""
    return F.get(fields, index)
