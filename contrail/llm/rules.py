"""Quality rules learned as an ordered list of threshold conditions.

Every document gets a row of text statistics.  Sequential covering then learns
which ranges of them mark bad documents: a rule grows by the condition that
gains most, is pruned on rows held back for that, and the rows that it covers
are set aside before the next rule.  The result is a plain Spark conditional
expression, so applying it costs no more than the statistics.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text import fold_of, labelled_sample, removed_chars, whole_text
from contrail.sources.tables import read_table

SYMBOL = r"[#*$%&|<>]"
WHITE = r"[\x20\x09-\x0D]+"
FEATURES = ("n_words", "mean_word", "symbol_share", "upper_share", "shout_share",
            "dup_line_share", "repeat_share")


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold`` when ``above``, else ``feature < threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.above else value < self.threshold


def _repeat_words() -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    ``_sorted`` holds the hash and the place of every window, so equal windows are neighbours.
    """
    def repeated(x: Column, i: Column) -> Column:
        return (F.coalesce(F.get("_sorted", i - 1)["hash"] == x["hash"], F.lit(False))
                | F.coalesce(F.get("_sorted", i + 1)["hash"] == x["hash"], F.lit(False)))

    places = F.sort_array(F.transform(F.filter("_sorted", repeated), lambda x: x["place"]))
    start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(
        places, start,
        lambda a, p: F.struct(p.alias("last"),
                              (a["words"] + F.least(F.lit(3).cast("long"), p - a["last"])).alias("words")),
        lambda a: a["words"])


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` with counts and shares of each whole text.

    A null or empty text has zero in every statistic.  Any other column of the
    input is ignored.
    """
    text = whole_text()
    rows = docs.select(*keep, text.alias("_text"),
                       F.array_remove(F.split(text, WHITE), "").alias("_words"),
                       F.regexp_replace(text, r"[^#*$%&|<>!A-Z]+", "").alias("_marks"))
    rows = rows.withColumn("n_words", F.size("_words").cast("long"))
    windows = F.when(F.col("n_words") > 3, F.transform(
        F.sequence(F.lit(1), F.size("_words") - 2),
        lambda i: F.xxhash64(F.get("_words", i - 1), F.get("_words", i), F.get("_words", i + 1))))
    rows = rows.withColumn("_windows", windows)
    lines = F.filter(F.split(F.col("_text"), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        *keep, "n_words", F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        removed_chars(F.col("_marks"), SYMBOL).alias("n_symbols"),
        removed_chars(F.col("_marks"), "[A-Z]").alias("_upper"),
        removed_chars(F.col("_marks"), "!").alias("_shout"), lines.alias("_lines"),
        "_windows", (F.size(F.array_distinct("_windows")) < F.size("_windows")).alias("_repeats"))
    rows = rows.withColumn("_sorted", F.when(F.col("_repeats"), F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("place"))))))
    rows = rows.select(
        *keep, "n_words", "word_chars", "n_symbols", "_upper", "_shout",
        F.size("_lines").cast("long").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("_repeats"), _repeat_words()).otherwise(F.lit(0).cast("long"))
        .alias("n_repeat_words"))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")

    return rows.select(
        *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("word_chars", "n_words").alias("mean_word"),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("_upper", "word_chars").alias("upper_share"),
        share("_shout", "word_chars").alias("shout_share"),
        share("n_dup_lines", "_n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"))


def _thresholds(stats: DataFrame) -> dict[str, list[float]]:
    """Quantiles of each feature among good and bad rows: the cuts a rule may use."""
    shares = [i / 20 for i in range(1, 20)]
    found = stats.groupBy("label").agg(
        *[F.percentile_approx(f, shares, 1000).alias(f) for f in FEATURES]).collect()
    return {f: sorted({float(v) for row in found for v in row[f] or []}) for f in FEATURES}


def _bin(feature: str, cuts: list[float]) -> Column:
    """How many of the cuts the feature reaches."""
    return F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c <= F.col(feature)))


def _best_condition(counts: dict[tuple[int, int], tuple[int, int]],
                    cuts: dict[str, list[float]]) -> tuple[float, Condition | None]:
    """The condition with the greatest information gain over counts of (feature, bin)."""
    best: tuple[float, Condition | None] = (0.0, None)
    for place, feature in enumerate(FEATURES):
        bins = [counts.get((place, b), (0, 0)) for b in range(len(cuts[feature]) + 1)]
        bad, good = sum(b for b, _ in bins), sum(g for _, g in bins)
        if not bad:
            continue
        low_bad = low_good = 0
        for i, threshold in enumerate(cuts[feature]):
            low_bad, low_good = low_bad + bins[i][0], low_good + bins[i][1]
            for above, p, n in ((False, low_bad, low_good),
                                (True, bad - low_bad, good - low_good)):
                if p:
                    gain = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good)))
                    if gain > best[0] + 1e-9:
                        best = gain, Condition(feature, above, threshold)
    return best


def _all(conditions: list[Condition]) -> Column:
    """Whether every condition holds."""
    out = F.lit(True)
    for condition in conditions:
        out = out & condition.column()
    return out


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3,
                min_precision: float = 0.95, min_cover: int = 3) -> list[list[Condition]]:
    """Ordered rules for bad documents from ``(doc_id, text, label)``, label 1 being good.

    Two thirds of the rows grow the rules and the rest prune them.  A rule is
    kept if, on the pruning rows that earlier rules left, it covers at least
    ``min_cover`` bad rows with at least ``min_precision``.  Without rows of
    both kinds there are no rules.  Only counts by feature and bin reach the
    driver.
    """
    stats = text_statistics(labelled, "doc_id", "label").persist()
    try:
        cuts = _thresholds(stats)
        bins = F.array(*[_bin(f, cuts[f]) for f in FEATURES])
        bad, good = F.sum(1 - F.col("label")), F.sum("label")
        growing = fold_of(F.col("doc_id"), 3) != 0
        rules: list[list[Condition]] = []
        left = F.lit(True)
        while len(rules) < max_rules:
            rule: list[Condition] = []
            while len(rule) < max_conditions:
                rows = (stats.where(growing & left & _all(rule)).select("label", F.posexplode(bins))
                        .groupBy("pos", "col").agg(bad.alias("bad"), good.alias("good")).collect())
                _, condition = _best_condition({(r["pos"], r["col"]): (r["bad"], r["good"])
                                                for r in rows}, cuts)
                if condition is None:
                    break
                rule.append(condition)
            if not rule:
                break
            tests = [_all(rule[:i + 1]).cast("int") for i in range(len(rule))]
            held = stats.where(~growing & left).agg(*[
                F.coalesce(F.sum(t * v), F.lit(0)) for t in tests
                for v in (1 - F.col("label"), F.col("label"))]).first()
            worth = [((held[2 * i] - held[2 * i + 1]) / max(1, held[2 * i] + held[2 * i + 1]),
                      held[2 * i], -i) for i in range(len(rule))]
            value, covered, place = max(worth)
            if covered < min_cover or (value + 1) / 2 < min_precision:
                break
            rule = rule[:1 - place]
            rules.append(rule)
            left = left & ~_all(rule)
        return rules
    finally:
        stats.unpersist()


def verdict(rules: list[list[Condition]]) -> Column:
    """The rules as one ordered conditional: the text of the first that holds, else null."""
    out = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        told = " and ".join(f"{c.feature} {'>=' if c.above else '<'} {c.threshold:g}" for c in rule)
        out = out.when(_all(rule), F.lit(told))
    return out


def quality_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Statistics and verdict of every document.

    ``base_failed`` marks texts with fewer than 50 words or with more than half
    of their words in repeated three-word windows.  ``rule`` names the learned
    rule that rejects a document, and ``kept`` tells that neither does.  The
    rules are learned from at most ``max_labelled`` rows of ``labels``.
    """
    rules = learn_rules(labelled_sample(docs, labels, "quality", max_labelled))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = text_statistics(docs, "doc_id").select("*", failed.alias("base_failed"),
                                                    verdict(rules).alias("rule"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")


def document_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """``quality_rules`` over the documents and labels below the folder ``tables``."""
    return quality_rules(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
