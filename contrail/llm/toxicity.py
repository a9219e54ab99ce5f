"""Toxicity by a weighted finite-state grammar over clauses.

Every word gets a symbol: insult, threat, target, negation or reported speech.
A lexicon of word beginnings, weighted by labelled documents, adds insults that
the built-in words lack; the longest known beginning decides.  Where words are not
spaced, one is looked up from every letter on.  Small
transducers then read each clause that holds an insult or a threat, one passing
its output to the next: reported speech and negation mark what follows them,
targets bind to what stands near them, and the last one accepts the clause as
one of a few patterns.  A document's score weighs its accepted clauses.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text import fold_of, labelled_sample, whole_text
from contrail.sources.tables import read_table

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
WORDS = {
    INSULT: "idiot moron stupid dumb loser scum trash clown pathetic worthless disgusting vermin",
    THREAT: "kill hurt destroy beat burn shoot hang",
    TARGET: "you your they them he she people du ihr sie tu vous ils usted ellos",
    NEGATION: "not never no without nicht kein nie ne pas jamais nunca sin",
    REPORT: "said says wrote quoted called claimed sagte schrieb dit dijo",
}
SYMBOLS = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
PATTERNS = ("plain", "targeted", "negated", "reported")
#: How many words a negation, a reporting verb or a target reaches.
REACH = {NEGATION: 2, REPORT: 6, TARGET: 3}
#: What words consist of, both for learning and for scoring.
LETTER = r"\p{L}"
_SHORTEST, _LONGEST = 4, 10
#: Letters of scripts without spaces, and their shortest entries.
UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
_UNSPACED_NAMES = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")
_SHORTEST_UNSPACED = 2
#: Longer runs of letters hold more than one word in any script.
_RUN = 24


def _unspaced(run: str) -> bool:
    return max(run, default="") >= "\u0e00" and any(unicodedata.name(letter, "").startswith(_UNSPACED_NAMES) for letter in run)


def _every_start(parts: str) -> str:
    """``parts`` with a word from every letter on where a run of letters may hold several."""
    return " ".join(" ".join(run[i:i + _LONGEST] for i in range(len(run))) if len(run) > _RUN or _unspaced(run) else run
                    for run in parts.split(" "))


def _mark(clause: list[tuple[int, float]], symbol: int) -> list[bool]:
    """A transducer that marks the words within reach after ``symbol``."""
    marked, left = [], 0
    for own, _ in clause:
        marked.append(left > 0)
        left = REACH[symbol] if own == symbol else left - 1
    return marked


def clause_weights(clause: list[tuple[int, float]]) -> Counter:
    """The weight that a clause of ``(symbol, weight)`` gives to each pattern."""
    reported, negated = _mark(clause, REPORT), _mark(clause, NEGATION)
    ahead, behind = _mark(clause, TARGET), _mark(clause[::-1], TARGET)[::-1]
    found: Counter = Counter()
    for i, (symbol, weight) in enumerate(clause):
        aimed = ahead[i] or behind[i]
        if symbol == INSULT or symbol == THREAT and aimed:
            found["reported" if reported[i] else "negated" if negated[i]
                  else "targeted" if aimed else "plain"] += weight
    return found


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """All words and clause ends of the texts, in order.

    Returns their numbers, where each text ends among them, and the name of
    each number; a line feed stands for the end of a clause.
    """
    tokens = pc.split_pattern(pc.replace_substring(texts, "\n", " \n ").cast(pa.large_string()), " ")
    coded = pc.list_flatten(tokens).dictionary_encode()
    # Each distinct token is taken apart once.
    parts = pc.replace_substring_regex(coded.dictionary, r"[.!?;:](\s|\z)", "\n")
    parts = pc.replace_substring_regex(parts, rf"[^{LETTER}\n]+", " ")
    parts = pc.replace_substring(parts, "\n", " \n ")
    # Letters of scripts without spaces take at least three bytes each.
    letters = pc.utf8_length(parts)
    several = pc.or_(pc.greater(letters, _RUN), pc.greater_equal(pc.subtract(pc.binary_length(parts), letters), 2))
    parts = pc.replace_with_mask(parts, several, pa.array([_every_start(part) for part in parts.filter(several).to_pylist()],
                                                          parts.type))
    parts = pc.split_pattern(parts, " ")
    names = pc.list_flatten(parts).dictionary_encode()
    numbered = pa.LargeListArray.from_arrays(parts.offsets.cast(pa.int64()), names.indices)
    found = numbered.take(coded.indices)
    index = pc.list_flatten(found).to_numpy()
    names = names.dictionary.to_pylist()
    kept = np.array([name != "" for name in names], bool)[index]
    # From the end of each text in tokens to its end in parts, and then in those kept.
    ends = np.cumsum(pc.list_value_length(tokens).to_numpy(zero_copy_only=False))
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(found).to_numpy(zero_copy_only=False))])[ends]
    return index[kept], np.concatenate([[0], np.cumsum(kept)])[ends], names


@dataclass
class ToxicityModel:
    """Weights of word beginnings (a whole word ends in a space) and of the patterns."""

    lexicon: dict[str, float]
    pattern_weights: np.ndarray | None = None

    def symbol(self, word: str) -> tuple[int, float]:
        """The symbol and weight of a word."""
        word = word.lower()
        spelled, weight = word + " ", None
        for end in range(min(len(spelled), _LONGEST), _SHORTEST_UNSPACED - 1, -1):
            weight = self.lexicon.get(spelled[:end])
            if weight is not None:
                break
        if word in SYMBOLS:
            return SYMBOLS[word], max(3.0, weight or 0.0)
        return (INSULT, weight) if weight else (OTHER, 0.0)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Pattern weights of each text, as sums and by length."""
        index, ends, names = _words(texts)
        symbols = [self.symbol(name) for name in names]
        breaks = np.array([name == "\n" for name in names], bool)[index]
        spelled = ~breaks
        breaks[ends[ends > 0] - 1] = True
        hits = np.flatnonzero(np.array([s in (INSULT, THREAT) for s, _ in symbols], bool)[index])
        stops = np.flatnonzero(breaks)
        sums = np.zeros((len(texts), len(PATTERNS)))
        for stop in np.unique(np.searchsorted(stops, hits)):
            start = stops[stop - 1] + 1 if stop else 0
            doc = int(np.searchsorted(ends, start, side="right"))
            for name, weight in clause_weights([symbols[i] for i in index[start:stops[stop] + 1]]).items():
                sums[doc, PATTERNS.index(name)] += weight
        lengths = np.diff(np.concatenate([[0], np.cumsum(spelled)])[np.concatenate([[0], ends])])[:, None] + 20
        return np.hstack([np.log1p(sums), np.log1p(sums / lengths * 100),
                          np.log1p(sums.sum(axis=1, keepdims=True)), np.log(lengths)])

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.pattern_weights is None:
            return np.full(len(texts), 0.5)
        rows = self.features(texts)
        return 1 / (1 + np.exp(-np.clip(rows @ self.pattern_weights[1:] + self.pattern_weights[0], -30, 30)))


def _few(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _fit(rows: np.ndarray, labels: np.ndarray, penalty: float = 0.5, steps: int = 30) -> np.ndarray:
    """Logistic weights, the first being the constant, by Newton's method."""
    rows = np.hstack([np.ones((len(rows), 1)), rows])
    weights = np.zeros(rows.shape[1])
    ridge = np.diag([1e-6, *[penalty] * (rows.shape[1] - 1)])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - labels) + ridge @ weights
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + ridge
        weights -= np.linalg.solve(curve, slope)
    return weights


def _lexicon(sample: DataFrame, max_entries: int, least_docs: int) -> dict[str, float]:
    """Word beginnings that tell toxic documents from others, with their log-odds.

    A longer beginning is listed too where its weight has the other sign.
    """
    runs = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(LETTER + "+"), F.lit(0)), F.lower))
    letters = "[" + UNSPACED.replace("{", "{Is") + "]"

    def unspaced(run: Column) -> Column:
        # These letters take at least three bytes each, which is quicker to see.
        return (F.octet_length(run) >= F.length(run) + 2) & run.rlike(letters)

    def words(run: Column) -> Column:
        starts = F.transform(F.sequence(F.lit(1), F.length(run)), lambda i: F.substring(run, i, F.lit(_LONGEST)))
        return F.when((F.length(run) > _RUN) | unspaced(run), starts).otherwise(F.array(run))

    def beginnings(word: Column) -> Column:
        least = F.when(unspaced(word), _SHORTEST_UNSPACED).otherwise(_SHORTEST)
        most = F.least(F.length(word) + 1, F.lit(_LONGEST))
        return F.when(most >= least, F.transform(
            F.sequence(least, F.greatest(least, most)), lambda n: F.substring(F.concat(word, F.lit(" ")), F.lit(1), n)))

    found = F.array_distinct(F.flatten(F.transform(runs, words)))
    pieces = F.array_distinct(F.flatten(F.array_compact(F.transform(F.filter(
        found, lambda w: (F.length(w) >= _SHORTEST) | unspaced(w)), beginnings))))
    counted = (sample.select("label", F.explode(pieces).alias("piece")).groupBy("piece")
               .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("docs")))
    total = sample.agg(F.sum("label"), F.count(F.lit(1))).first()
    toxic, clean = (total[0] or 0) + 1, total[1] - (total[0] or 0) + 1
    weight = (F.log((F.col("toxic") + 0.1) / toxic)
              - F.log((F.col("docs") - F.col("toxic") + 0.5) / clean))
    rows = (counted.where(F.col("toxic") >= least_docs).withColumn("weight", weight)
            .orderBy(F.abs("weight").desc(), "piece").limit(max_entries).collect())
    return {r["piece"]: r["weight"] if r["weight"] > math.log(12) else 0.0 for r in rows}


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 12_000,
                   max_entries: int = 20_000, least_docs: int = 4) -> ToxicityModel:
    """Learn the lexicon and the pattern weights from at most ``max_labelled`` documents.

    One half of them gives the lexicon for fitting the pattern weights on the
    other half; the final lexicon comes from all.  A lexicon keeps the
    ``max_entries`` entries of the greatest weight.  Without labels of both
    kinds the model scores every text 0.5.
    """
    sample = labelled_sample(docs, labels, "toxic", max_labelled).persist()
    try:
        half = fold_of(F.concat(F.col("doc_id").cast("string"), F.lit("/")), 2)
        rows, truth = [], []
        for part in (0, 1):
            model = ToxicityModel(_lexicon(sample.where(half != part), max_entries, max(2, least_docs // 2)))

            def run(batches, model=model):
                for batch in _few(batches):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("label"), pa.array(list(model.features(batch.column("text"))),
                                                         pa.list_(pa.float64()))], names=["label", "features"])

            found = (sample.where(half == part).select("label", "text")
                     .mapInArrow(run, "label int, features array<double>").toArrow())
            rows += found["features"].to_pylist()
            truth += found["label"].to_pylist()
        if len(set(truth)) < 2:
            return ToxicityModel({})
        return ToxicityModel(_lexicon(sample, max_entries, least_docs),
                             _fit(np.array(rows), np.array(truth, float)))
    finally:
        sample.unpersist()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` of every whole text, from 0 to 1, higher for toxic texts.

    A null text counts as empty; an empty text has a low score.  Other columns
    are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(batch.column("text")), pa.float64())],
                names=["doc_id", "score"])
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, f"doc_id {key}, score double")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity scores of all documents; labels of every third document are held out."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    scores = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
