"""Document proofs against a hash tree built and climbed one document at a time."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from contrail.llm.manifest import FIELDS, verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, hash string, tree int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def root_of(hashes: list[str]) -> str:
    while len(hashes) > 1:
        hashes = [digest(*hashes[i:i + 2]) for i in range(0, len(hashes), 2)]
    return hashes[0]


def siblings(hashes: list[str], at: int) -> list[str]:
    found = []
    while len(hashes) > 1:
        found += hashes[at ^ 1:(at ^ 1) + 1]
        hashes, at = [digest(*hashes[i:i + 2]) for i in range(0, len(hashes), 2)], at // 2
    return found


def brute_force(rows: list[tuple]) -> list[tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, v or ""))
    trees = [sorted((r[0] is not None, r[0] or 0, leaf(r), r[0]) for r in rows if r[2] == lang) for lang in langs]
    hashes = [[entry[2] for entry in tree] for tree in trees]
    tops = [root_of(tree) for tree in hashes]
    return [(entry[3], entry[2], tops[t], root_of(tops), digest(*siblings(hashes[t], i), *siblings(tops, t)))
            for t, tree in enumerate(trees) for i, entry in enumerate(tree)]


def documents() -> list[tuple]:
    rows = [(i, f"s{i % 3}", "en", i, f"text {i}", "clash", 7) for i in range(600)]
    rows += [(1000 + i, None, "de", None, "é" * i, None, None) for i in range(3)]
    rows += [(2000, "s", None, 1, None, None, None), (2001, "s", "fr", 0, "", None, None)]
    return rows + [(2001, "s", "fr", 0, "", None, None), (None, None, "fr", 0, "", None, None)]


def test_proofs_equal_brute_force(spark):
    rows = documents()
    found = verify_documents(spark.createDataFrame(rows, SCHEMA))
    assert found.where("NOT verified OR folded_root != root").count() == 0
    got = [tuple(r)[:5] for r in found.collect()]
    assert sorted(got, key=str) == sorted(brute_force(rows), key=str)


def test_only_changed_documents_fail(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    copy = {"text": F.when(F.col("doc_id").isin(5, 599, 1001, 2000), F.lit("changed")).otherwise(F.col("text"))}
    failed = verify_documents(docs, copy).where("NOT verified").collect()
    assert sorted(r.doc_id for r in failed) == [5, 599, 1001, 2000]
    assert all(r.folded_root != r.root for r in failed)


@pytest.mark.parametrize("count", [0, 1])
def test_tiny_tables(spark, count):
    rows = documents()[:count]
    found = verify_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.doc_id, r.root, r.proof_sha256) for r in found] == [(r[0], leaf(r), digest()) for r in rows]
    assert len(FIELDS) == 5
