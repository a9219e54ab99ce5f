"""Near-duplicate documents by min-max hashing of their word shingles.

Each permutation gives two signature values, the smallest and the greatest
hash, so half as many hash evaluations fill the bands.  Documents that agree
in a band are candidates unless one-bit sketches of their signatures differ too
much.  Candidates form groups, and within these a link counts only if the full
shingle sets confirm it.  Both steps compare inside tasks and return no more
links than there are documents, however large a group is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.components import components
from contrail.llm.forest import Forest
from contrail.llm.rows import join_facts
from contrail.llm.text import whole_text
from contrail.session import ensure_checkpoint_dir
from contrail.sources.tables import read_table

BANDS, ROWS = 24, 5
#: Bits of a set's sketch, one for each value of its min-max signature.
SKETCH = 1024
#: Documents of a bucket, and shingles of a group, that are compared in one task.
BUCKET, BLOCK = 4096, 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(20)
_PERMUTATIONS = _random.integers(0, 2**31, SKETCH // 2).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_BAND = _random.integers(0, 2**63, (BANDS, ROWS + 1)).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and where each text ends."""
    texts = pc.ascii_lower(texts).cast(pa.large_string())
    words = pc.split_pattern_regex(texts, r"[\x20\x09-\x0D]+")
    owner, flat = pc.list_parent_indices(words), pc.list_flatten(words)
    real = pc.not_equal(flat, "")
    known = flat.filter(real).dictionary_encode()
    names = known.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
    counts = np.bincount(owner.filter(real).to_numpy(), minlength=len(texts))
    return hashes[known.indices.to_numpy()], np.cumsum(counts)


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``k``-word shingles.

    A text with fewer words has one shingle, and one without words has none.
    """
    hashes, ends = _word_hashes(texts)
    start = 0
    for end in ends:
        own = hashes[start:end]
        start = end
        width = min(k, len(own))
        rolled = np.full(max(0, len(own) - width + 1) if width else 0, len(own) if width < k else k, np.uint64)
        for i in range(width):
            rolled = (rolled ^ own[i:len(own) - width + 1 + i]) * _MIX
            rolled ^= rolled >> np.uint64(29)
        yield np.unique(rolled)


def _signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One number for each band of the set's min-max signature, and its sketch."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(_PERMUTATIONS), np.iinfo(np.uint32).max, np.uint32)
    high = np.zeros(len(_PERMUTATIONS), np.uint32)
    for start in range(0, len(short), 512):
        permuted = short[None, start:start + 512] * _PERMUTATIONS[:, None]
        low, high = np.minimum(low, permuted.min(axis=1)), np.maximum(high, permuted.max(axis=1))
    half = BANDS * ROWS // 2
    rows = np.concatenate([low[:half], high[:half]]).reshape(ROWS, BANDS).T.astype(np.uint64)
    mixed = _BAND[:, ROWS].copy()
    for i in range(ROWS):
        mixed = (mixed ^ rows[:, i]) * _BAND[:, i]
        mixed ^= mixed >> np.uint64(31)
    values = np.concatenate([low, high])
    bits = ((values ^ values >> np.uint32(15)) * np.uint32(0x9E3779B1)) >> np.uint32(31)
    return mixed.view(np.int64), np.packbits(bits.astype(np.uint8)).view(np.int64)


def _few(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _signatures(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            sizes, keys, signed = [], [], []
            for own in shingle_sets(batch.column("text"), k):
                sizes.append(len(own))
                keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                signed.append(_signature(own) if len(own) else (None, None))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 *[pa.array(list(part), pa.list_(pa.int64())) for part in zip(*signed)]],
                names=["doc_id", "n_shingles", "set_key", "bands", "sketch"])
    return run


def _sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            sets = [own.view(np.int64) for own in shingle_sets(batch.column("text"), k)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])
    return run


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold all rows of their tiles, from batches sorted by tile."""
    kept: list[pa.Table] = []
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        tile = np.array([table[c].to_numpy() for c in ("key", "part")])
        changes = np.nonzero((tile[:, 1:] != tile[:, :-1]).any(0))[0]
        if kept and any(kept[-1][c][-1] != table[c][0] for c in ("key", "part")):
            yield pa.concat_tables(kept)
            kept = []
        if len(changes):
            yield pa.concat_tables([*kept, table.slice(0, changes[-1] + 1)])
            kept, table = [], table.slice(changes[-1] + 1)
        kept.append(table)
    if kept:
        yield pa.concat_tables(kept)


def _shared(x: np.ndarray, y: np.ndarray) -> int:
    """How many numbers two sorted sets share."""
    if len(x) < len(y):
        x, y = y, x
    return int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())


def _links(percent: int):
    """Links inside tiles that join two groups, from full sets where the rows have them, else from sketches.

    Every row meets those that follow it in its tile, unless both are in one
    group already.
    """
    most = _most_different(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            table = table.combine_chunks()
            nodes, place = np.unique(table["node"].to_numpy(), return_inverse=True)
            size, side = table["size"].to_numpy(), table["side"].to_numpy()
            tile = np.array([table[c].to_numpy() for c in ("key", "part")])
            sketch = table["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(table), -1)
            sets = None
            if "shingles" in table.column_names:
                column = table["shingles"].combine_chunks()
                flat, ends = column.flatten().to_numpy(), column.offsets.to_numpy() - column.offsets[0].as_py()
                sets = [flat[start:end] for start, end in zip(ends, ends[1:])]
            forest, first, step = Forest(len(nodes)), np.arange(len(table)), 0
            while len(first):
                step += 1
                first = first[first + step < len(table)]
                first = first[(tile[:, first] == tile[:, first + step]).all(0)]
                near = first[~forest.same(place[first], place[first + step])]
                x, y = near, near + step
                close = ((side[x] != side[y]) | (side[x] == 0)) & (
                    100 * np.minimum(size[x], size[y]) >= percent * np.maximum(size[x], size[y]))
                x, y = x[close], y[close]
                close = np.bitwise_count(sketch[x] ^ sketch[y]).sum(1, dtype=np.int64) <= most
                x, y = x[close], y[close]
                if sets is not None:
                    both = np.array([_shared(sets[i], sets[j]) for i, j in zip(x, y)], np.int64)
                    close = 100 * both >= percent * (size[x] + size[y] - both)
                    x, y = x[close], y[close]
                forest.link(place[x], place[y])
            a, b = forest.edges()
            yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], names=["a", "b"])
    return run


def _most_different(percent: int) -> float:
    """How many bits differ at most between sketches of sets that overlap by ``percent``.

    At that overlap, three of a million pairs exceed the limit.
    """
    mean = SKETCH * (100 - percent) / 200
    return mean + 4.5 * math.sqrt(mean * (1 - mean / SKETCH)) + 1


def _groups(members: DataFrame, nodes: DataFrame, block: int, percent: int) -> DataFrame:
    """``(node, component)`` of all nodes that are linked within a key of ``members (key, node, weight)``.

    The members of a key are dealt into blocks of about ``block`` weight.  Each
    block is compared with itself and with the first one, which finds the bulk
    of a large group.  Then the members of such a key that are not in its
    largest component are compared with all others.  So the work grows with the
    square of a group only as far as the group falls apart, and only links that
    join two components leave a task.
    """
    def compare(tiles: DataFrame) -> DataFrame:
        rows = tiles.join(nodes, "node").repartition("key", "part").sortWithinPartitions("key", "part")
        return rows.mapInArrow(_links(percent), "a long, b long").checkpoint()

    def spread(own: Column, count: str) -> Column:
        return F.explode(F.when(own, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(F.array("own"))).alias("part")

    def blocks(weight: Column) -> Column:
        return F.greatest(F.lit(1), F.ceil(F.sum(weight) / block)).cast("long")

    counts = members.groupBy("key").agg(blocks(F.col("weight")).alias("blocks"))
    dealt = members.join(counts, "key").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    links = compare(dealt.select("key", "node", spread(F.col("own") == 0, "blocks"), F.lit(0).alias("side")))
    groups = components(links)
    large = dealt.where("blocks > 1").checkpoint()
    if large.isEmpty():
        return groups
    large = large.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    main = (large.groupBy("key", "component").agg(F.count(F.lit(1)).alias("_count")).groupBy("key")
            .agg(F.max_by("component", F.struct("_count", "component")).alias("_main"), F.count(F.lit(1)).alias("_parts"))
            .where("_parts > 1").drop("_parts"))
    large = large.join(main, "key").withColumn("apart", F.col("component") != F.col("_main")).checkpoint()
    few = large.where("apart").groupBy("key").agg(blocks(F.col("weight")).alias("few"))
    large = large.join(few, "key")
    # A tile is numbered by a block of all members and one of those apart.
    every = large.select("key", "node", F.explode(F.sequence(F.lit(0), F.col("few") - 1)).alias("_j"),
                         F.col("own").alias("_i"), "few", F.lit(1).alias("side"))
    apart = large.where("apart").select(
        "key", "node", F.pmod(F.xxhash64("node", F.lit(1)), "few").alias("_j"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("_i"), "few", F.lit(2).alias("side"))
    tiles = every.unionByName(apart).select("key", "node", (F.col("_i") * F.col("few") + F.col("_j")).alias("part"), "side")
    return components(links.unionByName(compare(tiles)))


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    Two documents are linked if their sets of ``k``-word shingles share at
    least ``percent`` of their union; a component is all that links reach, and
    keeps its smallest doc_id.  Words are lower-cased in A-Z.  A document
    without words, or without a doc_id, is linked with nothing and kept.  Rows
    that share a doc_id count as one document.  Other columns are ignored.

    A pair at exactly 80 % shares a band with a probability above 0.9999.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    signed = texts.mapInArrow(_signatures(k), "doc_id long, n_shingles long, set_key binary, "
                              "bands array<long>, sketch array<long>").checkpoint()
    real = signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    distinct = real.groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch"))
    banded = distinct.select(F.explode("bands").alias("key"), "node", F.lit(1).alias("weight"))
    shared = (banded.groupBy("key").agg(F.min("node").alias("_a"), F.max("node").alias("_b"))
              .where("_a != _b").select("key"))
    members = banded.join(shared, "key").checkpoint()
    nodes = distinct.select("node", "size", "sketch")
    # Sketches tell which documents can be linked at all; only those are read again for their full sets.
    alike = _groups(members, nodes, BUCKET, percent).checkpoint()
    sets = (texts.join(alike.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
            .mapInArrow(_sets(k), "node long, shingles array<long>")
            .groupBy("node").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("shingles")))).alias("shingles")))
    nodes = nodes.join(alike, "node").drop("component").join(sets, "node").checkpoint()
    members = alike.select(F.col("component").alias("key"), "node").join(
        nodes.select("node", F.col("size").alias("weight")), "node")
    groups = _groups(members, nodes, BLOCK, percent)
    named = (real.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("_copies"))
             .join(groups, "node", "left")
             .select("set_key", "_copies", F.coalesce("component", "node").alias("_component")).checkpoint())
    own = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("_component")), F.col("doc_id"))
    return (join_facts(signed.drop("bands", "sketch"), named, "set_key", "_copies")
            .select("doc_id", "n_shingles", own.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """The documents that ``near_duplicates`` keeps, with all their columns."""
    dropped = near_duplicates(docs, k, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of two words."""
    return near_duplicates(read_table(spark, tables, "documents"), k=2)
