"""Word patterns and column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def whole_text(column: str | Column = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that other letters keep their code points."""
    return F.translate(text, UPPER, UPPER.lower())


def words_of(text: Column, pattern: str = WORD) -> Column:
    """Every match of ``pattern``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def removed_chars(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` match the one-character ``pattern``."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def fold_of(key: Column, folds: int) -> Column:
    """A repeatable fold number from 0 for a row's key."""
    return F.crc32(key.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    key: str = "doc_id") -> DataFrame:
    """``(key, text, label)`` of at most ``max_rows`` labelled documents, chosen by hash.

    ``max_rows`` bounds the broadcast side, so the texts are never shuffled.
    Rows without a key or a label are not used.
    """
    chosen = (labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
              .where(F.col("_key").isNotNull() & F.col("label").isNotNull())
              .orderBy(F.xxhash64("_key"), "_key", "label").limit(max_rows))
    texts = docs.select(F.col(key).alias("_key"), whole_text().alias("text"))
    return (texts.join(F.broadcast(chosen), "_key")
            .select(F.col("_key").alias(key), "text", "label"))
