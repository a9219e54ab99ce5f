"""Text quality by attention over passages.

A document is a bag of passages of which only some may be bad.  Every passage
is encoded from its letters and its repetition, gated attention weighs the
passages, and the weighted sum gives the score.  The labels are of documents
only; the attention learns which passages carry them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text import fold_of, labelled_sample, whole_text
from contrail.sources.tables import read_table

PASSAGE = 1024
SLICE_BYTES = 4 * 1024 * 1024
#: Kinds of bytes whose shares describe a passage; the rest is the last kind.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\t\r",
         b".,;:'\"()-", b"!?", b"|", b"#*$%&<>@^~=_+/\\{}[]`", bytes(range(128, 256))]
N_FEATURES = len(KINDS) + 4
_KIND = np.full(256, len(KINDS), np.int64)
for _number, _letters in enumerate(KINDS):
    _KIND[list(_letters)] = _number


def passage_features(text: bytes) -> np.ndarray:
    """One row of features for each passage of ``PASSAGE`` bytes; one for an empty text."""
    count = max(1, -(-len(text) // PASSAGE))
    letters = np.zeros(count * PASSAGE + 3, np.uint8)
    letters[:len(text)] = np.frombuffer(text, np.uint8)
    lengths = np.minimum(PASSAGE, np.maximum(1, len(text) - np.arange(count) * PASSAGE))
    passage = np.arange(len(text)) // PASSAGE
    kinds = np.bincount(passage * (len(KINDS) + 1) + _KIND[letters[:len(text)]],
                        minlength=count * (len(KINDS) + 1)).reshape(count, -1)
    wide = letters.astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    grams = np.sort(grams.reshape(count, PASSAGE), axis=1)
    distinct = (grams[:, 1:] != grams[:, :-1]).sum(axis=1) + (lengths == PASSAGE)
    out = np.empty((count, N_FEATURES), np.float32)
    out[:, :len(KINDS) + 1] = kinds / lengths[:, None]
    out[:, -3] = distinct / lengths
    out[:, -2] = np.log(lengths) / 7
    out[:, -1] = np.log1p(len(text)) / 10
    return out


def _sum_by(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts, axis=0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the attention gates and the document score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = (rows - self.mean) / self.scale
        counts = np.diff(np.append(starts, len(rows)))
        hidden = np.tanh(x @ w["encode"] + w["shift"])
        value, gate = np.tanh(hidden @ w["value"]), _sigmoid(hidden @ w["gate"])
        energy = (value * gate) @ w["attend"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), counts))
        share = energy / np.repeat(_sum_by(energy, starts), counts)
        bag = _sum_by(share[:, None] * hidden, starts)
        return {"x": x, "counts": counts, "hidden": hidden, "value": value, "gate": gate, "share": share,
                "bag": bag, "score": _sigmoid(bag @ w["out"] + w["bias"])}

    def scores(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One score from 0 to 1 for each document; ``starts`` are the first rows of each."""
        return self._forward(rows, starts)["score"]

    def gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(rows, starts)
        error = (f["score"] - labels) / len(labels)
        back = np.repeat(error[:, None] * w["out"], f["counts"], axis=0)
        pull = (back * f["hidden"]).sum(axis=1)
        energy = f["share"] * (pull - np.repeat(_sum_by(f["share"] * pull, starts), f["counts"]))
        both = energy[:, None] * w["attend"]
        value = both * f["gate"] * (1 - f["value"] ** 2)
        gate = both * f["value"] * f["gate"] * (1 - f["gate"])
        hidden = f["share"][:, None] * back + value @ w["value"].T + gate @ w["gate"].T
        hidden *= 1 - f["hidden"] ** 2
        return {"encode": f["x"].T @ hidden, "shift": hidden.sum(axis=0), "value": f["hidden"].T @ value,
                "gate": f["hidden"].T @ gate, "attend": (f["value"] * f["gate"]).T @ energy,
                "out": f["bag"].T @ error, "bias": error.sum(keepdims=True)}


def fit(rows: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 400, width: int = 12,
        rate: float = 0.02, decay: float = 1e-4) -> AttentionModel:
    """Fit the model with Adam on all given documents at once."""
    random = np.random.default_rng(3)
    shapes = {"encode": (rows.shape[1], width), "value": (width, width), "gate": (width, width),
              "attend": (width,), "out": (width,)}
    weights = {name: random.normal(0, 0.3, shape) for name, shape in shapes.items()}
    good = np.clip(labels.mean(), 0.01, 0.99)
    weights |= {"shift": np.zeros(width), "bias": np.array([np.log(good / (1 - good))])}
    model = AttentionModel(rows.mean(axis=0), rows.std(axis=0) + 1e-3, weights)
    first = {name: np.zeros_like(w) for name, w in weights.items()}
    second = {name: np.zeros_like(w) for name, w in weights.items()}
    for step in range(1, steps + 1):
        for name, slope in model.gradients(rows, starts, labels).items():
            slope = slope + decay * weights[name]
            first[name] = 0.9 * first[name] + 0.1 * slope
            second[name] = 0.99 * second[name] + 0.01 * slope ** 2
            weights[name] -= (rate * first[name] / (1 - 0.9 ** step)
                              / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8))
    return model


def thinned_features(text: bytes, most: int) -> np.ndarray:
    """The features of at most ``most`` passages, spread evenly over the text."""
    rows = passage_features(text)
    return rows[np.unique(np.linspace(0, len(rows) - 1, min(len(rows), most)).astype(int))]


def learn_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 6000,
                  max_passages: int = 64) -> AttentionModel | None:
    """Fit on at most ``max_labelled`` labelled documents; None without labels.

    Passages beyond ``max_passages`` of a document are thinned evenly, for
    fitting only, before they leave their task.  So the model is fitted on no
    more than the product of the two bounds.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [thinned_features(text.encode(), max_passages).ravel() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.list_(pa.float32()))],
                                             names=["label", "features"])

    sample = labelled_sample(docs, labels, "quality", max_labelled).select("label", "text")
    found = sample.mapInArrow(run, "label int, features array<float>").toArrow()
    if not len(found):
        return None
    bags = [np.asarray(row, np.float64).reshape(-1, N_FEATURES) for row in found["features"].to_pylist()]
    starts = np.cumsum([0, *map(len, bags[:-1])])
    return fit(np.concatenate(bags), starts, found["label"].to_numpy().astype(np.float64))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + SLICE_BYTES)))
        yield batch.slice(start, stop - start)
        start = stop


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """``(doc_id, score)`` of every whole text, from 0 to 1, higher for better texts.

    A null text counts as empty, and an empty text has a score like any other.
    Without a model every score is 0.5.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                bags = [passage_features(text.encode()) for text in part.column("text").to_pylist()]
                starts = np.cumsum([0, *map(len, bags[:-1])])
                scores = np.full(len(bags), 0.5) if model is None else model.scores(np.concatenate(bags), starts)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())],
                                                 names=["doc_id", "score"])
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, f"doc_id {key}, score double")


def drop_poor(docs: DataFrame, model: AttentionModel | None, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                bags = [passage_features((text or "").encode()) for text in part.column(place).to_pylist()]
                starts = np.cumsum([0, *map(len, bags[:-1])])
                good = (np.ones(len(bags), bool) if model is None
                        else model.scores(np.concatenate(bags), starts) >= least)
                yield part.filter(pa.array(good))
    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of all documents; labels of every fifth document are held out."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    scores = score_quality(docs, learn_quality(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
