"""The cancellation flag, which lands as free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_cancelled_text(c: Column | str) -> Column:
    """False for null, empty or exactly '0'; true for any other text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(~c.isin("", "0"), F.lit(False))


def cancelled_flag(c: Column | str) -> Column:
    """0/1 int flag: 0 when the field is null, empty or '0', else 1."""
    return is_cancelled_text(c).cast("int")
