"""Secrets in texts: long random strings, sifted by a random forest.

Every long run of key-like characters is a candidate, and most candidates are
harmless: long words, numbers, identifiers.  The forest tells them apart by
their length, changes between kinds of characters, how much of them common
letter groups cover, where the text comes from, and the words next to them.

It learns from reviewed findings if there are any, and else from candidates
whose surroundings or form leave no doubt.  Each secret it learns from counts
once with its surroundings and once without, so that it also finds keys in
plain prose.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.rows import stored
from contrail.llm.text import free_name, whole_text
from contrail.session import stored_model
from contrail.sources.tables import read_table

WHITE = r"[\x20\x09-\x0D]+"
CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}"
#: The places within a word where a further assignment begins, as in a=1&b=2 or {"a":1,"b":2}.
NEXT_ASSIGNMENT = r"(?<=[&,;?#|])(?=[^&,;?#|=:]*[=:])"
#: Names to which people assign secrets.
SECRET_NAME = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth)"
#: Names of fingerprints, which look like keys and are public.
FINGERPRINT_NAME = r"(?i)(commit|revision|checksum|digest|integrity|etag|uuid|guid|\b(sha|md5|hash|crc)[-0-9]*\b)"
#: Forms that providers give their keys: cloud access keys, code hosts, payments, chat, maps, signed tokens.
KNOWN_KEY = (r"\A((AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_\-]{20,}|[rs]k_live_[A-Za-z0-9]{16,}"
             r"|xox[abprs]-[A-Za-z0-9\-]{16,}|AIza[A-Za-z0-9_\-]{35}|eyJ[A-Za-z0-9_\-]{20,})\z")
#: Letter groups that fill ordinary words of several European languages.
COMMON = ("tion ment ing the and ent ion her ere con res ver ter est que les des ung ich sch ein "
          "ado ció ie er en an th re on in at or es ou le ai de ra co el os ar be ge st ch").split()
FEATURES = ["length", "digit_share", "changes", "case_changes", "variety", "covered", "test_path",
            "named", "assigned", "quoted", "fingerprint"]
#: What a candidate's surroundings tell.
SURROUNDINGS = ["test_path", "named", "assigned", "quoted"]
MARK = "[secret]"


def _share(text: Column, pattern: str) -> Column:
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.length(text)


def _led_candidates(part: Column) -> Column:
    """The candidates of a part of a word, each with what leads to it.

    That is the text up to the second candidate, as the first one may be a name,
    and the candidate just before with the text between.
    """
    found, gaps = F.regexp_extract_all(part, F.lit(CANDIDATE), F.lit(0)), F.split(part, CANDIDATE)
    first = F.concat(F.get(found, F.lit(0)), F.get(gaps, F.lit(1)))
    return F.transform(found, lambda x, i: F.struct(x.alias("candidate"), F.concat_ws(
        " ", F.get(gaps, F.lit(0)), F.when(i > 0, first),
        F.concat(F.get(found, i - 1), F.get(gaps, i))).alias("lead")))


def secret_candidates(docs: DataFrame, path: str | None = "source") -> DataFrame:
    """One row per candidate: ``doc_id, place, candidate`` and the features.

    ``place`` is the number of the word, from 0, that holds it.  ``path`` names
    the column that says where a text comes from, if there is one.  A null or
    empty text has no candidates.  Other columns are ignored.
    """
    origin = F.col(path) if path in docs.columns else F.lit(None)
    rows = docs.select("doc_id", F.coalesce(origin.cast("string"), F.lit("")).alias("_path"),
                       F.split(whole_text(), WHITE).alias("_w"))
    places = F.filter(F.sequence(F.lit(0), F.size("_w") - 1),
                      lambda i: (F.length(F.get("_w", i)) >= 16) & F.get("_w", i).rlike(CANDIDATE))
    near = F.transform(places, lambda i: F.struct(
        i.alias("place"), F.split(F.get("_w", i), NEXT_ASSIGNMENT).alias("parts"),
        F.get("_w", i).rlike("[\"'`]").alias("in_quotes"),
        F.concat_ws(" ", F.get("_w", i - 2), F.get("_w", i - 1),
                    F.get(F.split(F.get("_w", i), CANDIDATE, 2), F.lit(0))).alias("before")))
    rows = rows.select("doc_id", "_path", F.explode(near).alias("_n")).select("doc_id", "_path", "_n.*")
    rows = rows.withColumn("part", F.explode("parts")).drop("parts")
    rows = rows.withColumn("_c", F.explode(_led_candidates(F.col("part")))).select("*", "_c.*")
    text = F.col("candidate")
    before = F.concat_ws(" ", "before", "lead")
    return rows.select(
        "doc_id", "place", "candidate",
        F.least(F.length(text), F.lit(200)).cast("double").alias("length"),
        _share(text, "[0-9]").alias("digit_share"),
        (F.regexp_count(text, F.lit("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")) / F.length(text)).alias("changes"),
        (F.regexp_count(text, F.lit("(?<=[a-z])(?=[A-Z])")) / F.length(text)).alias("case_changes"),
        (F.size(F.array_distinct(F.split(F.substring(text, 1, 64), ""))) / F.least(F.length(text), F.lit(64)))
        .alias("variety"),
        _share(F.lower(text), "|".join(COMMON)).alias("covered"),
        F.col("_path").rlike("(?i)(test|example|sample|mock|fixture)").cast("double").alias("test_path"),
        before.rlike(SECRET_NAME).cast("double").alias("named"),
        before.rlike("[=:]").cast("double").alias("assigned"),
        F.col("in_quotes").cast("double").alias("quoted"),
        before.rlike(FINGERPRINT_NAME).cast("double").alias("fingerprint"))


def label_by_assignment(candidates: DataFrame) -> DataFrame:
    """Label candidates by their surroundings and form, for corpora without reviewed findings.

    The label is 1 for a string with digits that is assigned to the name of a
    secret, and for one in a provider's form.  It is 0 for long words, plain
    numbers and named fingerprints.  Others could be either, as a key in prose
    has no name: their label is null.
    """
    assigned = (F.col("named") == 1) & (F.col("assigned") == 1)
    secret = (assigned & (F.col("digit_share") > 0)) | F.col("candidate").rlike(KNOWN_KEY)
    words = (F.col("digit_share") == 0) & (F.col("covered") >= 0.25)
    harmless = ~assigned & (words | ~F.col("candidate").rlike("[A-Za-z]") | (F.col("fingerprint") == 1))
    return candidates.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0))


def label_by_review(candidates: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Label candidates by reviewed findings ``(doc_id, candidate, is_secret)``, others as ``label_by_assignment`` does.

    A string that was reviewed several times in a document is a secret if any review says so.
    """
    told = (reviewed.where("is_secret IS NOT NULL").groupBy(F.col("doc_id").alias("_doc"), F.col("candidate").alias("_text"))
            .agg(F.max(F.col("is_secret").cast("boolean")).cast("double").alias("_label")))
    rows = label_by_assignment(candidates).join(
        told, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("candidate") == F.col("_text")), "left")
    return rows.withColumn("label", F.coalesce("_label", "label")).drop("_doc", "_text", "_label")


def learn_secrets(findings: DataFrame, max_findings: int = 20_000, trees: int = 20,
                  depth: int = 6, seed: int = 5) -> RandomForestClassificationModel | None:
    """A forest from labelled findings: the features and ``label`` 0, 1 or null, which is not used.

    Uses at most half of ``max_findings`` of either label, chosen by hash.
    None if no finding has label 1; if all have, the forest accepts everything.
    """
    order = [F.xxhash64("candidate"), F.col("candidate"), F.col("doc_id"), F.col("place")]
    parts = [findings.where(F.col("label") == label).orderBy(*order).limit(max_findings // 2)
             for label in (0.0, 1.0)]
    bare = parts[1].withColumns({name: F.lit(0.0) for name in SURROUNDINGS})
    sample = parts[0].unionByName(parts[1]).unionByName(bare).select("label", *FEATURES).persist()
    try:
        if sample.where("label = 1").isEmpty():
            return None
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample)
        model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(rows)
        return stored_model(findings.sparkSession, model, "secret-forest")
    finally:
        sample.unpersist()


def find_secrets(candidates: DataFrame, model: RandomForestClassificationModel | None,
                 least: float = 0.5) -> DataFrame:
    """``(doc_id, place, secret, score)`` of the candidates that score at least ``least``."""
    if model is None:
        return candidates.select("doc_id", "place", F.col("candidate").alias("secret"),
                                 F.lit(0.0).alias("score")).where(F.lit(False))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates)
    score = F.get(vector_to_array("probability"), F.lit(1))
    return (model.transform(rows).select("doc_id", "place", F.col("candidate").alias("secret"),
                                         score.alias("score")).where(F.col("score") >= least))


def scan_secrets(docs: DataFrame, reviewed: DataFrame | None = None) -> DataFrame:
    """The secrets of ``docs``, by a forest that learns from them and from ``reviewed`` findings, if given."""
    candidates = stored(secret_candidates(docs), "secret-candidates")
    labelled = label_by_assignment(candidates) if reviewed is None else label_by_review(candidates, reviewed)
    return find_secrets(candidates, learn_secrets(labelled))


def redact_secrets(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """``docs`` with each secret of a document replaced by ``[secret]``.

    Documents without secrets stay as they are; ``n_chars`` follows the text.
    """
    own, told = free_name(docs, "_id"), free_name(docs, "_secrets")
    found = (secrets.groupBy(F.col("doc_id").alias(own))
             .agg(F.sort_array(F.collect_set("secret"), asc=False).alias(told)))
    clean = F.aggregate(told, F.col("text"), lambda t, s: F.replace(t, s, F.lit(MARK)))
    rows = docs.join(found, F.col("doc_id").eqNullSafe(F.col(own)), "left")
    rows = rows.withColumn("text", F.when(F.col(told).isNull(), F.col("text")).otherwise(clean))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        rows = rows.withColumn("n_chars", F.when(F.col(told).isNull(), F.col("n_chars")).otherwise(length))
    return rows.select(*docs.columns)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """``scan_secrets`` over all documents below the folder ``tables``."""
    return scan_secrets(read_table(spark, tables, "documents"))
