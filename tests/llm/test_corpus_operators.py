"""Duplicates, mixing, vectors and classifiers against brute force or held-out rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contrail.llm import components, mixing, near, neighbours, quality, toxicity
from contrail.llm.text import fold_of
from contrail.sources.tables import read_table
from tests.conftest import data_root


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    got = dict(components.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 120)}


def test_near_duplicates(docs, no_docs):
    got = {r.doc_id: r for r in near.near_duplicates(docs).collect()}
    assert {i for i, r in got.items() if not r.kept} == {4, 7, 8}
    assert got[0].n_shingles == 0 and got[8].component_id == 6
    assert near.near_duplicates(no_docs).count() == 0
    assert near.drop_near_duplicates(docs).columns == docs.columns


def test_seats_follow_highest_quotients(spark):
    votes = random.Random(4).choices(range(0, 1000), k=30)
    rows = spark.createDataFrame([(0, i, float(v), 77) for i, v in enumerate(votes)], "g int, i int, v double, s long")
    got = {r.i: r.won for r in mixing.apportion(rows, ["g"], "v", "s", "won").collect()}
    seats = [0] * len(votes)
    for _ in range(77):
        best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * seats[i] + 1), -i))
        seats[best] += 1
    assert [got[i] for i in range(len(votes))] == seats


def test_mix_reaches_targets(docs, no_docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 3 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 32
    mixed = mixing.apply_mix(docs, mixing.mix_sources(docs))
    words = mixed.agg(F.sum(F.size(F.array_remove(F.split("text", mixing.WHITE), "")))).first()[0]
    assert words == sum(r.taken for r in rows)
    assert mixing.mix_sources(no_docs).count() == 0


def test_nearest_vectors(spark):
    pick = random.Random(9)
    rows = [(i, [pick.gauss(0, 1) for _ in range(8)]) for i in range(1500)]
    rows += [(1500 + i, rows[0][1]) for i in range(30)]
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [math.nan] * 8), (5003, [None] * 8), (5004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, F.col("vec_id") % 100 == 0).collect()
    vectors = {r.vec_id: r.embedding for r in table.where("vec_id < 5000").collect()}
    hits = total = 0
    for query in range(0, 1530, 100):
        near_ids = sorted((math.dist(vectors[query], v), i) for i, v in vectors.items() if i != query)[:10]
        hits += len({i for _, i in near_ids} & {r.vec_id for r in got if r.query_id == query})
        total += 10
    assert hits / total >= 0.95
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 0] == list(range(1500, 1510))
    # An equal query has the same neighbours but for itself.
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 1500] == [0, *range(1501, 1510)]
    assert neighbours.nearest(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_nearest_of_far_vectors(spark):
    two = spark.createDataFrame([(1, [1.0, 2.0]), (2, [-1.0, -2.0])], "vec_id long, embedding array<float>")
    assert {(r.query_id, r.vec_id) for r in neighbours.nearest(two, F.lit(True)).collect()} == {(1, 2), (2, 1)}
    # Most vectors share a direction, and a few point anywhere.
    pick = np.random.default_rng(3)
    vectors = np.vstack([3 + pick.normal(size=(6000, 16)) * 0.3, pick.normal(size=(40, 16)) * 4]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<float>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, F.col("vec_id") >= 6000).collect()}
    far = np.linalg.norm(vectors[6000:, None].astype(float) - vectors[None], axis=2)
    true = {(6000 + i, int(j)) for i, row in enumerate(far) for j in np.argsort(row)[1:11]}
    print("share found", len(found & true) / len(true), len(found))
    assert len(found) == len(true) and len(found & true) / len(true) >= 0.9


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_held_out_labels(spark, kind):
    # The smaller tables hold too few toxic documents to learn a lexicon from.
    folder = f"{data_root()}/sf0.1"
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held = fold_of(F.col("doc_id"), 4) == 0
    if kind == "quality":
        scores = quality.score_quality(docs, quality.learn_quality(docs, labels.where(~held)))
    else:
        scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels.where(~held)))
    rows = scores.join(labels.where(held), "doc_id").select("score", kind).collect()
    ones, zeros = [r.score for r in rows if r[1] == 1], [r.score for r in rows if r[1] == 0]
    better = sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros) / (len(ones) * len(zeros))
    assert better > 0.9


def test_scores_without_labels_or_rows(docs, no_docs, no_labels):
    model = quality.learn_quality(docs, no_labels)
    assert {r.score for r in quality.score_quality(docs, model).collect()} == {0.5}
    grammar = toxicity.learn_toxicity(docs, no_labels)
    assert toxicity.score_toxicity(docs, grammar).count() == docs.count()
    assert toxicity.score_toxicity(no_docs, grammar).count() == 0


def test_clauses():
    insult, other = (toxicity.INSULT, 2.0), (toxicity.OTHER, 0.0)
    assert toxicity.clause_weights([other, insult]) == {"plain": 2.0}
    assert toxicity.clause_weights([(toxicity.NEGATION, 0.0), insult]) == {"negated": 2.0}
    assert toxicity.clause_weights([(toxicity.REPORT, 0.0), other, insult]) == {"reported": 2.0}
    assert toxicity.clause_weights([(toxicity.TARGET, 0.0), (toxicity.THREAT, 1.0)]) == {"targeted": 1.0}


def test_every_word_of_a_text_counts():
    # Made-up insults.
    model = toxicity.ToxicityModel({})
    texts = ["you idiot", "you\tidiot", "l'idiot you", "well-known/idiot you", "", " ", "42 -", "fine. x", "idiot.\tyou 3.5",
             "a\tb\tc\tyou\tidiot"]
    sums = np.expm1(model.features(pa.array(texts))[:, :4])
    targeted, plain = toxicity.PATTERNS.index("targeted"), toxicity.PATTERNS.index("plain")
    assert np.allclose(sums[:, targeted], [3, 3, 3, 3, 0, 0, 0, 0, 0, 3])
    assert np.allclose(sums[:, plain], [0, 0, 0, 0, 0, 0, 0, 0, 3, 0])
    lengths = np.exp(model.features(pa.array(["a\tb c-d", "", "1 2"]))[:, -1]) - 20
    assert np.allclose(lengths, [4, 0, 0])


def test_insults_late_in_a_long_run_count():
    # Made-up insults, also in a script without spaces.
    model = toxicity.ToxicityModel({"idio": 3.0, "笨蛋": 3.0}, np.array([0.0] + [1.0] * 10))
    texts = ["x" * 40 + "y" * 40, "x" * 40 + "idiot" + "y" * 40, "他昨天在会议上说的那些话真的很好", "他昨天在会议上说的那些话真是笨蛋"]
    insults = model.features(pa.array(texts))[:, :4].sum(axis=1)
    assert insults[0] == insults[2] == 0 and insults[1] > 0 and insults[3] > 0


def test_insults_are_learned_without_spaces(spark):
    # Made-up sentences; those labelled toxic end in a made-up insult.
    pick = random.Random(2)
    rows = [(i, "".join(pick.choices("他昨天在会议上说的那些话真是很好明我们去学校", k=30)) + ("笨蛋" if i % 3 == 0 else "先生"))
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels.where("doc_id < 200"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect() if r.doc_id >= 200}
    assert min(s for i, s in scores.items() if i % 3 == 0) > max(s for i, s in scores.items() if i % 3)
