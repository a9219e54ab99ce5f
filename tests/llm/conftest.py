"""Made-up documents with the rows that real corpora hold: null, empty, repeated, long."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string"


def sentence(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def docs(spark):
    long = sentence(1, 3000)
    near = sentence(2, 200)
    texts = [None, "", " \n\t", "one", "one", long, near, near + " end", near.upper(), "a b\n\nc  d's 12 é　x",
             *[sentence(i) for i in range(10, 30)]]
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", 0, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")
