"""Code-to-name lookups over the carrier and airport lists, and joins to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension_lookup(dim: DataFrame, code: str | None = None, name: str | None = None) -> DataFrame:
    """``(code, name)`` with one row per non-null code, the greatest name winning.

    By default the first two columns are code and name.  Codes compare exactly:
    case, white space and Unicode as they are.  Spark's own size estimate and
    adaptive execution decide whether a join broadcasts the lookup.
    """
    code = code or dim.columns[0]
    name = name or dim.columns[1]
    pairs = (dim.select(F.col(code).alias("code"), F.col(name).alias("name"))
             .where(F.col("code").isNotNull()))
    return pairs.groupBy("code").agg(F.max("name").alias("name"))


def lookup_name(df: DataFrame, lookup: DataFrame, key: str, out: str,
                default: str | None = "Unknown") -> DataFrame:
    """Left-join a ``(code, name)`` lookup on ``key`` and add the name as ``out``.

    One row per input row, never more, since the lookup has one row per code.
    Codes the lookup lacks, and null codes, get ``default``.
    """
    right = lookup.select(F.col("code").alias("_lk_code"), F.col("name").alias("_lk_name"))
    joined = df.join(right, df[key] == right["_lk_code"], "left")
    name = F.col("_lk_name") if default is None else F.coalesce(F.col("_lk_name"), F.lit(default))
    return joined.select(*[df[c] for c in df.columns], name.alias(out))


def join_known_airlines(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Flights whose carrier is listed, with its name; unlisted and null codes drop out."""
    lookup = dimension_lookup(airlines)
    return (flights.join(lookup, flights["airline"] == lookup["code"], "inner")
            .select(flights["airline"], lookup["name"].alias("airline_name"),
                    flights["departure_delay"]))


def dimension_counts(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Row count of each list, repeated codes and incomplete rows included."""
    def count_of(df: DataFrame, label: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(label).alias("dimension"), "rows")
    return count_of(airlines, "airlines").unionByName(count_of(airports, "airports"))


def named_lookups(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Both lists as ``(dimension, code, name)``."""
    return (dimension_lookup(airlines).select(F.lit("airlines").alias("dimension"), "code", "name")
            .unionByName(dimension_lookup(airports)
                         .select(F.lit("airports").alias("dimension"), "code", "name")))
