"""Conversations as marked-up training text that parses back to the same turns.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break.  Each turn is first written as it is and read
back by the same strict parser that readers use.  Where the recovered turn
differs from the source, because the text holds a control string or something
that looks escaped, the turn is written escaped.  Escaping puts one more
backslash between ``<`` and ``|``, so it can always be undone and leaves no
control string in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
_OPEN, _CLOSE = r"<\|im_start\|>", r"<\|im_end\|>"


def escape(text: Column) -> Column:
    """One more backslash inside every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit("\n"), text, F.lit(CLOSE + "\n"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``.

    A piece that breaks the grammar, for example by a control string inside
    its text, gives a turn of nulls.
    """
    def turn(piece: Column) -> Column:
        body = F.left(piece, F.length(piece) - F.lit(len(CLOSE) + 1))
        cut = F.locate("\n", body)
        valid = (piece.endswith(CLOSE + "\n") & (cut > 0) & ~F.contains(body, F.lit(CLOSE)))
        return F.struct(
            F.when(valid, _unescape_role(F.substring(body, F.lit(1), cut - 1))).alias("role"),
            F.when(valid, unescape(F.substring(body, cut + 1, F.length(body)))).alias("text"))

    pieces = F.split(formatted, _OPEN)
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def masked_text(formatted: Column, spans: Column) -> Column:
    """The unescaped text under the loss spans of a formatted conversation, joined."""
    return F.array_join(F.transform(
        spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def format_conversations(conversations: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row ``(conv_id, formatted, loss_spans, n_turns, identical)`` per conversation.

    Rows are ordered by turn (null first), then role and text, and repeated
    rows are kept.  A null role or text counts as empty.  ``loss_spans`` holds
    the zero-based start and the length, in characters, of each text of
    ``learn_role``; ``identical`` tells whether the parsed turns equal the source.
    Other columns of the input are ignored.
    """
    def text_or_empty(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(""))

    rows = conversations.select(
        "conv_id", F.col("turn").alias("_turn"), text_or_empty("role").alias("_role"),
        text_or_empty("text").alias("_text"))
    plain = _render(F.col("_role"), F.col("_text"))
    source = F.array(F.struct(F.col("_role").alias("role"), F.col("_text").alias("text")))
    rows = rows.withColumn("_safe", parse_turns(plain) == source)
    rows = (rows.withColumn("_r", F.when(F.col("_safe"), F.col("_role"))
                            .otherwise(_escape_role(F.col("_role"))))
            .withColumn("_t", F.when(F.col("_safe"), F.col("_text"))
                        .otherwise(escape(F.col("_text")))))
    rows = rows.withColumn("_piece", _render(F.col("_r"), F.col("_t")))
    order = Window.partitionBy("conv_id").orderBy("_turn", "_role", "_text")
    rows = (rows.withColumn("_no", F.row_number().over(order))
            .withColumn("_end", F.sum(F.length("_piece")).over(
                order.rowsBetween(Window.unboundedPreceding, 0))))
    length = F.length("_t")
    span = F.when(F.col("_role") == learn_role, F.struct(
        (F.col("_end") - F.lit(len(CLOSE) + 1) - length).cast("int").alias("start"),
        length.alias("length")))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "_no", "_piece", span.alias("span"), F.col("_role").alias("role"),
        F.col("_text").alias("text")))).alias("_turns"))
    formatted = turns.select(
        "conv_id", F.array_join(F.col("_turns._piece"), "").alias("formatted"),
        F.filter(F.col("_turns.span"), lambda s: s.isNotNull()).alias("loss_spans"),
        F.size("_turns").cast("long").alias("n_turns"),
        F.transform("_turns", lambda t: F.struct(t["role"], t["text"])).alias("_source"))
    return formatted.select("conv_id", "formatted", "loss_spans", "n_turns",
                            (parse_turns(F.col("formatted")) == F.col("_source"))
                            .alias("identical"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of formatted conversations, read back from their text."""
    turns = parse_turns(F.col("formatted"))
    read = formatted.select(
        "conv_id", "formatted", "identical", turns.alias("_turns"),
        masked_text(F.col("formatted"), F.col("loss_spans")).alias("_loss"))
    told = F.array_join(F.transform("_turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"), F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("_loss"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "identical")
