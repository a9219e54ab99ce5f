"""A hash tree over all documents, and the check of each document against its root.

Each language has a binary tree over its documents, and the trees' roots are
the leaves of one more tree.  The tree is stored from the leaves up as rows
that name their parent.  A row spans eight levels and holds the siblings
passed on the way, so a recursive query reaches the root of a billion
documents in a few steps.  It starts at every document, appends siblings and
folds the document's hash with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.rows import in_sequence, stored
from contrail.sources.tables import read_table

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Levels between a row and its parent row.
SPAN = 8
#: Up to 2^16 neighbouring leaves climb along one copy of the rows above them.
SHARE = 16
#: The tree over the languages' roots.
TOP = -1

_HASH = "unhex(sha2(lower(hex({})), 256))"
#: All levels of a block, from its members up; a node without a sibling is hashed alone.
_LEVELS = f"""aggregate(array_repeat(0, steps), array(members.hash), (levels, _) -> concat(levels, array(
    transform(sequence(0, (size(element_at(levels, -1)) - 1) div 2), j ->
        {_HASH.format("concat(element_at(levels, -1)[2 * j], coalesce(get(element_at(levels, -1), 2 * j + 1), X''))")}))))"""
_PATHS = """transform(members, (m, i) -> struct(m AS member,
    transform(slice(levels, 1, steps), (level, l) -> struct(
        shiftright(i, l) % 2 = 1 AS left, coalesce(get(level, shiftright(i, l) ^ 1), X'') AS hash)) AS path,
    if(i = 0, element_at(levels, -1)[0], NULL) AS above))"""
_FOLD = "aggregate({path}, {start}, (h, s) -> " + _HASH.format("if(s.left, concat(s.hash, h), concat(h, s.hash))") + ")"
_JOINED = "aggregate({path}, X'', (a, s) -> concat(a, s.hash))"

_CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT doc_id, hash AS leaf, low AS share, CAST(NULL AS BINARY) AS subroot,
           {_JOINED.format(path="path")} AS proof, {_FOLD.format(path="path", start="claimed")} AS folded, parent
    FROM {{leaves}}
    UNION ALL
    SELECT doc_id, leaf, c.share, if(node.tree = {TOP} AND node.depth = 0, hash, subroot),
           concat(proof, {_JOINED.format(path="path")}), {_FOLD.format(path="path", start="folded")}, l.parent
    FROM climb c JOIN {{links}} l
    ON c.parent.tree = node.tree AND c.parent.depth = node.depth AND c.parent.pos = node.pos AND c.share = l.share)
SELECT * FROM climb LIMIT ALL"""


def record_hash(columns: dict[str, Column]) -> Column:
    """Hash of a document's fields, each with its length in bytes so that none runs into the next."""
    told = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")),
                       F.lit("-")) for c in (columns[name] for name in FIELDS)]
    return F.unhex(F.sha2(F.concat(*told), 256))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Leaves with their place ``pos`` from 0 in their language's tree, the tree's number and its size."""
    placed = in_sequence(leaves, "manifest-leaves", "lang", "doc_id", "hash")
    trees = placed.groupBy(F.col("lang").alias("_lang")).agg(F.min("place").alias("_start"), F.count(F.lit(1)).alias("size"))
    number = F.row_number().over(Window.orderBy("_start")) - 1  # one row for each language
    trees = trees.withColumn("tree", number.cast("long"))
    return (placed.join(trees, F.col("lang").eqNullSafe(F.col("_lang")))
            .select("doc_id", "hash", "claimed", "tree", (F.col("place") - F.col("_start")).alias("pos"), "size"))


def _level(nodes: DataFrame, depth: int) -> DataFrame:
    """The nodes with their ``parent`` row and the siblings on the way to it, stored.

    The first node of each block also holds the hash ``above`` it.
    """
    extra = [c for c in nodes.columns if c not in ("tree", "pos", "size")]
    blocks = (nodes.groupBy("tree", "size", F.shiftright("pos", SPAN).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("pos", *extra))).alias("members"),
                   F.min("low").alias("_low"), F.max("high").alias("_high"))
              .withColumn("steps", F.when(F.col("size") == 1, 0)
                          .otherwise(F.least(F.lit(SPAN), F.length(F.bin(F.col("size") - 1)))))
              .withColumn("levels", F.expr(_LEVELS))
              .withColumn("left", F.expr("shiftright(size - 1, steps) + 1")))
    inside = F.struct(F.col("tree"), F.lit(depth + 1).alias("depth"), F.col("block").alias("pos"))
    top = F.struct(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("depth"), F.col("tree").alias("pos"))
    parent = F.when(F.col("left") > 1, inside).when(F.col("tree") != TOP, top)
    return stored(blocks.select("tree", "block", "left", "_low", "_high", parent.alias("parent"),
                                 F.inline(F.expr(_PATHS)))
                   .select("*", "member.*").drop("member"), "manifest-level")


def _tree(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``nodes``, lowest first, and the root of each tree."""
    levels, roots = [], None
    while roots is None or not nodes.isEmpty():
        levels.append(_level(nodes, len(levels)))
        above = levels[-1].where("above IS NOT NULL").select(
            "tree", F.col("block").alias("pos"), F.col("left").alias("size"), F.col("above").alias("hash"),
            F.col("_low").alias("low"), F.col("_high").alias("high"))
        done, nodes = above.where("size = 1"), above.where("size > 1")
        roots = done if roots is None else roots.unionByName(done)
    return levels, roots


def _links(level: DataFrame, depth: int) -> DataFrame:
    """A level's rows, once for each share of leaves that climbs through them."""
    node = F.struct("tree", F.lit(depth).alias("depth"), "pos").alias("node")
    return level.select(node, F.explode(F.sequence("low", "high")).alias("share"), "hash", "path", "parent")


def verify_documents(docs: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)`` of every document.

    ``received`` gives the fields ``doc_id, source, lang, n_chars, text`` as they
    are in the copy to be checked, where they differ from ``docs``.  A copy's
    hash, folded with the siblings of the original, gives the root only if the
    document is unchanged.  Hashes are lower-case hex SHA-256.

    Null fields have a hash of their own, different from an empty text.  Null
    languages form a tree, the first one.  Rows that share a doc_id are leaves of
    their own, ordered by hash.  An empty table gives no rows.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    own = {name: F.col(name) for name in FIELDS}
    copy = own | (received or {})
    same = F.lit(True)
    for name in received or {}:
        same = same & own[name].eqNullSafe(copy[name])
    leaves = docs.select("doc_id", "lang", record_hash(own).alias("hash"),
                         F.when(~same, record_hash(copy)).alias("claimed"))
    share = F.shiftright("pos", SHARE)
    levels, roots = _tree(_numbered(leaves).withColumns(
        {"claimed": F.coalesce("claimed", "hash"), "low": share, "high": share}))
    tops, root = _tree(roots.withColumns(
        {"pos": F.col("tree"), "tree": F.lit(TOP).cast("long"), "size": F.lit(roots.count())}))
    links = [_links(level, depth) for depth, level in enumerate(levels) if depth]
    links += [_links(level, depth) for depth, level in enumerate(tops)]
    climbed = spark.sql(_CLIMB, leaves=levels[0], links=stored(reduce(DataFrame.unionByName, links), "manifest-links"))
    found = root.select(F.lower(F.hex("hash"))).first()
    root_hash = F.lit(found[0] if found else None).cast("string")
    text = {name: F.lower(F.hex(name)) for name in ("leaf", "subroot", "proof", "folded")}
    return climbed.where("parent IS NULL").select(
        "doc_id", text["leaf"].alias("leaf"), text["subroot"].alias("subroot"), root_hash.alias("root"),
        F.sha2(text["proof"], 256).alias("proof_sha256"), text["folded"].alias("folded_root"),
        (text["folded"] == root_hash).alias("verified"))


def tampered_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Proofs of all documents, checked against a copy in which every seventh has a wrong length."""
    wrong = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1)
    return verify_documents(read_table(spark, tables, "documents"),
                            {"n_chars": F.coalesce(wrong, F.col("n_chars"))})
