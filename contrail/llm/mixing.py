"""Mixing the sources of a corpus to target weights, by whole-number quotas.

Words are counted in blocks of equal length.  The Sainte-Lague method gives the
blocks of the mix to sources, and those of each source to its shards: every
next block goes to the highest quotient of size over twice the blocks held plus
one.  Inside a shard, documents stand in a seeded order and the quota takes
every block as often as it goes, then a seeded run of blocks for the remainder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.text import free_name, whole_text
from contrail.session import ensure_checkpoint_dir
from contrail.sources.tables import read_table

WHITE = r"[\x20\x09-\x0D]+"


def apportion(units: DataFrame, group: list[str], votes: str, seats: str, out: str) -> DataFrame:
    """Add ``out``: the share of each row in its group's ``seats`` by Sainte-Lague.

    ``votes`` are not negative and ``seats`` is equal within a group.  A first
    division leaves at most a few seats for each row; only the quotients that
    can win those are ranked.  Rows must differ.  Ties go to the smaller row.
    """
    own = Window.partitionBy(*group)
    names = units.columns
    total, rows = F.sum(votes).over(own), F.count(F.lit(1)).over(own)
    sized = units.withColumns({"_total": total, "_rows": rows})
    share = F.coalesce(F.try_divide(F.col(votes), F.col("_total")), F.lit(0.0))
    sure = F.floor(share * F.greatest(F.col(seats) - F.col("_rows") / 2, F.lit(0.0)) + 0.4999999)
    sized = sized.withColumn("_sure", F.when(F.col(votes) > 0, sure).otherwise(0).cast("long"))
    sized = sized.withColumn("_open", F.col(seats) - F.sum("_sure").over(own))
    tries = F.when(F.col(votes) > 0, F.ceil(share * F.col("_rows") * 2) + 2).otherwise(1)
    bids = sized.withColumn("_try", F.explode(F.sequence(F.lit(1).cast("long"), tries.cast("long"))))
    quotient = F.col(votes) / (2 * (F.col("_sure") + F.col("_try")) - 1)
    place = F.row_number().over(own.orderBy(quotient.desc(), *[F.col(n).asc_nulls_last() for n in names]))
    won = (place <= F.col("_open")) & (F.col(votes) > 0)
    return (bids.withColumn("_won", won.cast("long")).groupBy(*names, "_sure")
            .agg(F.sum("_won").alias("_more"))
            .select(*names, (F.col("_sure") + F.col("_more")).alias(out)))


def source_targets(sizes: DataFrame, weights: Column | None = None, most: int = 3) -> DataFrame:
    """``(source, source_size, target)`` in words, from rows of ``source`` and ``size``.

    All targets together equal all sizes.  A target is in proportion to the
    source's weight but at most ``most`` times its size; what that cuts off is
    shared by the others, by weight.  ``weights`` may use ``_no``, the number
    of the source from 0 in the order of its name, null last; by default
    sources weigh 1, 2, 3 and so on in turn.
    """
    weight = (F.col("_no") % 3 + 1 if weights is None else weights).cast("double")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    sources = sources.withColumn("_no", F.row_number().over(by_name) - 1).withColumn("_weight", weight)
    limit = F.col("source_size") * most
    # Those that reach their limit come first, so running totals find the common level.
    filling = Window.partitionBy(F.lit(0)).orderBy(limit / F.col("_weight"), "_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    sources = sources.withColumn("_level", left / F.sum("_weight").over(after))
    level = F.max(F.when(limit / F.col("_weight") > F.col("_level"), F.col("_level"))).over(everything)
    target = F.least(limit.cast("double"), F.coalesce(level * F.col("_weight"), limit.cast("double")))
    return sources.select("source", "source_size", target.alias("target"))


def _overlap(start: Column, stop: Column) -> Column:
    """Words of the document that lie in a stretch of its shard, as (from, to)."""
    first = F.greatest(start, F.col("_start")) - F.col("_start")
    last = F.least(stop, F.col("_start") + F.col("size")) - F.col("_start")
    return F.when(first < last, F.struct(first.alias("from"), last.alias("to")))


def mix_sources(docs: DataFrame, block_words: int = 16, shard_docs: int = 20_000, most: int = 3,
                seed: int = 1) -> DataFrame:
    """How often the mix takes each document, as whole copies and pieces of it.

    Returns ``doc_id, size, source, source_size, target, taken, copies, pieces``:
    words in the document, the source's size and target, words taken, whole
    copies, and the further stretches of words (from, to) that are taken once.
    A null or empty text has size 0 and is not taken; a null source is a source.
    A source's words differ from its target by about a block for each shard of
    ``shard_docs`` documents.  Equal input gives an equal mix, in any order of rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.size(F.array_remove(F.split(whole_text(), WHITE), "")).cast("long")
    sizes = docs.select("doc_id", "source", size.alias("size")).checkpoint()
    targets = source_targets(sizes, most=most)
    blocks = F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words
    quotas = apportion(targets.withColumns({"_all": F.lit(0), "_blocks": F.round(blocks).cast("long")}),
                       ["_all"], "target", "_blocks", "_quota")
    counts = sizes.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / shard_docs).alias("_shards"))
    quotas = (quotas.join(counts, quotas["source"].eqNullSafe(counts["source"]))
              .select(quotas["source"].alias("_source"), "source_size", "target", "_quota", "_shards"))
    placed = (sizes.join(quotas, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("_shards"))))
    shards = apportion(
        placed.groupBy("_source", "_shard", "_quota").agg(F.sum("size").alias("_words")),
        ["_source"], "_words", "_quota", "_share")
    shards = shards.select(F.col("_source").alias("_s"), F.col("_shard").alias("_d"), "_words", "_share")
    order = (Window.partitionBy("source", "_shard")
             .orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size"))
    placed = placed.withColumn("_start", F.sum("size").over(order) - F.col("size"))
    rows = placed.join(shards, F.col("source").eqNullSafe(F.col("_s"))
                       & (F.col("_shard") == F.col("_d")))
    rows = rows.withColumn("_n", F.greatest(F.ceil(F.col("_words") / block_words), F.lit(1)))
    rows = rows.withColumn("_share", F.least("_share", F.col("_n") * most))
    rows = rows.withColumns({
        "_times": F.floor(F.col("_share") / F.col("_n")), "_rest": F.col("_share") % F.col("_n"),
        "_first": F.pmod(F.xxhash64(F.lit(seed + 2), "source", "_shard"), F.col("_n"))})
    end = F.col("_first") + F.col("_rest")
    pieces = F.filter(F.array(
        _overlap(F.lit(0), (end - F.col("_n")) * block_words),
        _overlap(F.col("_first") * block_words, end * block_words)), lambda p: p.isNotNull())
    rows = rows.withColumn("_pieces", F.when(F.col("size") > 0, pieces).otherwise(F.slice(pieces, 1, 0)))
    words = F.aggregate("_pieces", F.lit(0).cast("long"), lambda a, p: a + p["to"] - p["from"])
    whole = (words == F.col("size")) & (F.col("size") > 0)
    return rows.select(
        "doc_id", "size", "source", "source_size", "target",
        (F.col("_times") * F.col("size") + words).alias("taken"),
        F.when(F.col("size") > 0, F.col("_times") + whole.cast("long")).otherwise(0).alias("copies"),
        F.when(whole, F.slice("_pieces", 1, 0)).otherwise(F.col("_pieces")).alias("pieces"))


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows that ``mix_sources`` takes, each copy and piece a row with ``docs``' columns.

    Pieces keep the white space that follows each word.  Rows that share a
    doc_id are taken alike.  ``n_chars``, where there is one, follows the text.
    """
    own, told, piece = (free_name(docs, name) for name in ("_id", "_plan", "_piece"))
    plan = (mix.groupBy(F.col("doc_id").alias(own))
            .agg(F.max(F.struct("copies", "pieces")).alias(told)))
    rows = docs.join(plan, docs["doc_id"].eqNullSafe(plan[own]))
    whole = F.array_repeat(F.lit(None).cast("struct<from:bigint,to:bigint>"),
                           F.col(f"{told}.copies").cast("int"))
    rows = rows.withColumn(piece, F.explode(F.concat(whole, F.col(f"{told}.pieces"))))
    spaced = F.regexp_extract_all(F.col("text"), F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.array_join(F.slice(spaced, (F.col(f"{piece}.from") + 1).cast("int"),
                               (F.col(f"{piece}.to") - F.col(f"{piece}.from")).cast("int")), "")
    rows = rows.withColumn("text", F.when(F.col(piece).isNull(), F.col("text")).otherwise(cut))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """``mix_sources`` over all documents below the folder ``tables``."""
    mix = mix_sources(read_table(spark, tables, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", "pieces")
