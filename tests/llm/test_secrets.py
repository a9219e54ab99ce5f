"""Secrets in prose, in settings and in links, among long strings that are harmless."""

from __future__ import annotations

import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from contrail.llm import mixing, secrets

WORDS = ["internationalisation", "unveränderlichkeiten", "representationalism", "desenvolvimentista", "misunderstandings"]


def made_up_key(pick: random.Random, size: int = 32) -> str:
    return "".join(pick.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=size))


def corpus() -> tuple[list[tuple], set[tuple], set[tuple]]:
    """Texts with made-up keys: some assigned, some in plain prose, and fingerprints and numbers among them."""
    pick, rows, assigned, prose = random.Random(6), [], set(), set()
    for i in range(400):
        key, extra = made_up_key(pick), pick.choice(WORDS)
        form = i % 8
        if form == 0:
            rows.append((i, f"the settings say token = {key} for {extra}"))
            assigned.add((i, key))
        elif form == 1:
            rows.append((i, f"open https://example.org/v1/items?api_key={key}&page=2 to see it"))
            assigned.add((i, key))
        elif form == 2:
            rows.append((i, f"please use {key} when you log in, said the {extra}"))
            prose.add((i, key))
        elif form == 3:
            rows.append((i, f"fixed in commit {pick.getrandbits(160):040x} by the {extra}"))
        elif form == 4:
            rows.append((i, f"invoice {pick.getrandbits(60):019d} is about {extra}"))
        else:
            rows.append((i, f"nothing but {extra} and {pick.choice(WORDS)} here"))
    return rows, assigned, prose


def test_keys_in_prose_are_found_without_false_alarms(spark):
    spark.range(3).observe(Observation(), F.count(F.lit(1))).collect()  # a session that has observed metrics
    rows, assigned, prose = corpus()
    found = {(r.doc_id, r.secret) for r in secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert assigned <= found
    assert len(prose & found) >= 0.9 * len(prose)
    assert len(found - assigned - prose) <= 0.01 * len(rows)


def test_reviews_decide(spark):
    rows, assigned, prose = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # Reviewers found that here only keys in prose are real, and those in settings are placeholders.
    told = [(i, k, False) for i, k in assigned] + [(i, k, True) for i, k in prose]
    reviewed = spark.createDataFrame([*told, (1, "not there", None)], "doc_id long, candidate string, is_secret boolean")
    labels = secrets.label_by_review(secrets.secret_candidates(docs), reviewed).where("label = 1").collect()
    assert {(r.doc_id, r.candidate) for r in labels} == prose
    found = {(r.doc_id, r.secret) for r in secrets.scan_secrets(docs, reviewed).collect()}
    assert prose <= found and not assigned & found


def test_columns_of_any_name_survive(spark):
    # A made-up credential.
    rest = " b" * 40
    docs = spark.createDataFrame([(1, f"a token=abcd1234efgh5678{rest}", "s", "x", "y", "z", "p", "q")],
                                 "doc_id long, text string, source string, _id string, _secrets string, _ID2 string, _plan string, _piece string")
    clean = secrets.redact_secrets(docs, spark.createDataFrame([(1, "abcd1234efgh5678")], "doc_id long, secret string"))
    assert tuple(clean.first())[1:] == (f"a token={secrets.MARK}{rest}", "s", "x", "y", "z", "p", "q")
    mixed = mixing.apply_mix(docs, mixing.mix_sources(docs))
    assert mixed.columns == docs.columns and mixed.select(F.min("_piece"), F.max("_plan")).first() == ("q", "p")
