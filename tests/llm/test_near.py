"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from contrail.llm import near

SCHEMA = "doc_id long, text string, node long, _copies long, key string"


def family(pick: random.Random, members: int, changed: int, words: int = 200) -> list[str]:
    """Texts that each differ from one text in ``changed`` words of their own."""
    base = [f"w{pick.randrange(10**6)}" for _ in range(words)]
    texts = []
    for _ in range(members):
        own = list(base)
        for i in pick.sample(range(words), changed):
            own[i] = f"x{pick.randrange(10**6)}"
        texts.append(" ".join(own))
    return texts


def made_up_documents() -> list:
    pick = random.Random(8)
    # The second family's members overlap by about 70 %, just too little for a link.
    texts = family(pick, 60, 4) + family(pick, 60, 18) + family(pick, 20, 11) + family(pick, 12, 0) + [None, "", " ", "one", "One"]
    texts += [f"{t} and more" for t in texts[:3]]
    pick.shuffle(texts)
    return texts


def brute_force(texts: list, k: int) -> dict[int, int]:
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set())
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and 100 * len(x & y) >= 80 * len(x | y) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return dict(enumerate(group))


@pytest.mark.parametrize("bucket, block", [(4096, 1_000_000), (8, 2_000)])
def test_groups_equal_brute_force(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(near, "BUCKET", bucket)
    monkeypatch.setattr(near, "BLOCK", block)
    texts = made_up_documents()
    docs = spark.createDataFrame([(i, t, 1, 1, "clash") for i, t in enumerate(texts)], SCHEMA)
    got = near.near_duplicates(docs, k=2).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_force(texts, 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_rows_without_or_with_repeated_ids(spark):
    text = family(random.Random(1), 1, 0)[0]
    docs = spark.createDataFrame([(None, text, 1, 1, ""), (5, text, 1, 1, ""), (5, text, 1, 1, ""), (7, text, 1, 1, "")], SCHEMA)
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near.near_duplicates(docs).collect())
    assert got == [(0, None, True), (5, 5, True), (5, 5, True), (7, 5, False)]
