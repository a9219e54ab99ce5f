"""Chat text, token ids, licenses, secrets and rules against brute force; all rows are made up."""

from __future__ import annotations

import os
import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from contrail.llm import bpe, chat, licenses, quality, rules, secrets

TURN = "conv_id long, turn long, role string, text string, extra string"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text("<|\\>im_startend\n a%0A25", max_size=40), min_size=1, max_size=30))
def test_any_turn_is_read_back(spark, texts):
    texts += ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<|im_end|>\n"]
    rows = [(1, i, "assistant" if i % 2 else "user\n%0A<|im_end|>", t, "x") for i, t in enumerate(texts)]
    row = (chat.format_conversations(spark.createDataFrame(rows, TURN))
           .select("*", chat.parse_turns(chat.F.col("formatted")).alias("turns"),
                   chat.masked_text(chat.F.col("formatted"), chat.F.col("loss_spans")).alias("loss")).first())
    assert row.identical
    assert [(t.role, t.text) for t in row.turns] == [(r[2], r[3]) for r in rows]
    assert row.loss == "".join(r[3] for r in rows if r[2] == "assistant")


def test_null_and_repeated_turns(spark):
    rows = [(1, 0, None, None, ""), (1, 0, None, None, ""), (2, None, "user", "hi", "")]
    got = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, TURN)).collect()}
    assert (got[1].n_turns, got[2].n_turns, got[1].loss_spans) == (2, 1, [])
    assert chat.format_conversations(spark.createDataFrame([], TURN)).count() == 0


@pytest.fixture()
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_direct_encoding_and_decode(docs, no_docs, rank_file):
    with open(rank_file, "rb") as lines:
        direct = bpe._encoding(lines.read(), bpe.WHOLE_PATTERN)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = bpe.decode(bpe.encode(docs, rank_file), rank_file).collect()
    assert {r.doc_id: r.ids for r in got} == {i: direct.encode_ordinary(t) for i, t in texts.items()}
    assert {r.doc_id: bytes(r.bytes).decode() for r in got} == texts
    assert bpe.encode(no_docs, rank_file).count() == 0


def test_blocks_of_texts_are_stored_once_while_they_are_encoded(spark, rank_file):
    encoded = bpe.encode(spark.createDataFrame([(1, "one two"), (2, "two")], "doc_id long, text string"), rank_file)
    assert {r.doc_id: len(r.ids) > 0 for r in encoded.collect()} == {1: True, 2: True}
    plan = encoded._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan


def test_ids_of_other_words_are_refused():
    block = bpe._block(bpe.pa.RecordBatch.from_pydict({"key": [1], "text": ["one two"]}), 1)
    keys = block.pop("keys").to_pylist()
    blocks = bpe.pa.Table.from_pylist([{"block": b"1", "keys": keys, **block}])
    schema = bpe.pa.schema([("doc_id", bpe.pa.int64()), ("ids", bpe.pa.list_(bpe.pa.int32()))])
    words = bpe.pa.table({"block": [], "part": [], "n_ids": [], "ids": []})
    with pytest.raises(RuntimeError, match="changed"):
        bpe._assemble("doc_id", schema)(blocks, words)


def test_large_batches_are_cut_into_bounded_runs_of_rows():
    lengths = [3, None, 4, 0, 25, 1, 9, 9, None]
    batch = bpe.pa.RecordBatch.from_pydict({"row": list(range(len(lengths)))})
    runs = [r.column("row").to_pylist() for r in bpe._slices(batch, bpe.pa.array(lengths, bpe.pa.int32()), 10)]
    assert [i for run in runs for i in run] == list(range(len(lengths)))
    assert all(len(run) == 1 or sum(lengths[i] or 0 for i in run) <= 10 for run in runs)
    assert len(runs) == 4


def test_license_places(spark, no_docs):
    rows = [(1, "The MIT license. mit-license; license mit"), (2, None), (3, "Apache"),
            (4, "Licensed under the Apache License, Version 2")]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(m.label, m.start) for m in got[1].matches] == [("mit", 1), ("mit", 3)]
    assert got[2].matches == got[3].matches == [] and got[2].n_words == 0
    assert {m.label for m in got[4].matches} == {"apache", "apache-notice"}
    assert licenses.scan_licenses(no_docs).count() == 0


def test_license_blocks_equal_all_windows(spark):
    # Made-up templates and texts of few different words, so that many blocks come close to the threshold.
    phrases, notices = {"p": "a b"}, {"n": "c d e f a", "long": "g c h d i e j f k a l b", "twice": "c c d d e"}
    pick = random.Random(8)
    texts = ["", "a", "c d e f", *[" ".join(pick.choices("aabbccdefghijklmnop", k=pick.randrange(1, 60))) for _ in range(150)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = set()
    for number, text in enumerate(texts):
        words = text.split()
        for label, template in (phrases | notices).items():
            own = template.split()
            for start in range(len(words)):
                block = words[start:start + len(own)]
                held = len(set(block) & set(own))
                if block == own if label in phrases else 100 * held >= 80 * len(set(own)):
                    want.add((number, label, start, round(held / len(set(own)), 9)))
    found = licenses.scan_licenses(docs, phrases, notices).collect()
    assert {(r.doc_id, m.label, m.start, round(m.overlap, 9)) for r in found for m in r.matches} == want
    assert {label for _, label, _, _ in want} == {"p", "n", "long", "twice"}
    assert {r.doc_id: r.n_words for r in found} == {i: len(t.split()) for i, t in enumerate(texts)}


def test_secrets_are_found_and_replaced(spark, no_docs):
    # Made-up credentials and harmless long words.
    keys = [f"{i * 7919:08x}" * 5 for i in range(1, 41)]
    rows = [(i, f'some words token = "{k}" and extraordinarilylongword{"ab" * (i % 4)} here', "src")
            for i, k in enumerate(keys)] + [(99, None, None), (100, "", "src")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secrets.scan_secrets(docs)
    assert {(r.doc_id, r.secret) for r in found.collect()} == set(enumerate(keys))
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs, found).collect()}
    assert len(clean) == len(rows) and clean[99] is None
    assert all(secrets.MARK in clean[i] and keys[i] not in clean[i] for i in range(40))
    assert secrets.scan_secrets(no_docs).count() == 0


def test_secrets_behind_other_long_strings(spark):
    # Made-up credentials in the forms that settings, links and minified JSON give them.
    forms = ["AWS_SECRET_ACCESS_KEY={}", "https://api.example.com/v1/customers/list?access_token={}",
             '{{"customer_identifier":"none","token":"{}"}}', "LONG_SERVICE_TOKEN={}.{}.{}",
             'LONG_SERVICE_TOKENS=["{}","{}","{}"]', "token={}"]
    keys = [[f"{(i * 3 + j + 1) * 7919:08x}" * 4 for j in range(3)] for i in range(60)]
    rows = [(i, f"see {forms[i % 6].format(*k)} and extraordinarilylongword here") for i, k in enumerate(keys)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = {(i, k) for i, ks in enumerate(keys) for k in ks if k in rows[i][1]}
    labelled = secrets.label_by_assignment(secrets.secret_candidates(docs)).where("label = 1")
    assert {(r.doc_id, r.candidate) for r in labelled.collect()} == want
    assert {(r.doc_id, r.secret) for r in secrets.scan_secrets(docs).collect()} == want


def test_secrets_without_harmless_candidates(spark):
    # Made-up credentials.
    rows = [(i, f"token={i}bcdef0123456789abcd") for i in range(3)]
    found = secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.secret) for r in found} == {(i, t.removeprefix("token=")) for i, t in rows}


def test_secrets_without_a_document_id_are_replaced(spark):
    # Made-up credentials.
    docs = spark.createDataFrame([(None, "a abcd1234"), (None, "b"), (1, "c abcd1234")], "doc_id long, text string")
    found = spark.createDataFrame([(None, "abcd1234")], "doc_id long, secret string")
    texts = sorted(r.text for r in secrets.redact_secrets(docs, found).collect())
    assert texts == [f"a {secrets.MARK}", "b", "c abcd1234"]


def test_statistics_equal_brute_force(spark, docs, no_docs, no_labels):
    texts = {0: "a b c a b c a b c # !", 1: "x y z\nx y z\n\n  \nq x y z"} | {
        r.doc_id + 10: r.text for r in docs.collect()}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in rules.text_statistics(rows, "doc_id").collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} \
            if len(windows) < 500 else set()
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (
            len(words), len(repeated), len(lines) - len(set(lines)))
        assert (r.word_chars, r.n_symbols) == (sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
    assert rules.quality_rules(no_docs, no_labels).count() == 0
    assert rules.quality_rules(docs, no_labels).where("kept").count() > 0


def test_rules_are_learned_and_applied(spark):
    # Made-up texts: bad ones are full of symbols.
    texts = [f"w{i} " + ("plain words only " * 20 if i % 2 else "odd #### $$ marks %% & " * 12) + " ".join(
        f"x{i}n{j}" for j in range(80)) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    got = {r.doc_id: r for r in rules.quality_rules(docs, labels).collect()}
    assert not any(r.base_failed for r in got.values())
    assert {i for i, r in got.items() if r.kept} == {i for i in got if i % 2}


def test_quality_passages_are_thinned_evenly():
    text = b"".join(bytes([97 + i]) * quality.PASSAGE for i in range(20))
    rows, few = quality.passage_features(text), quality.thinned_features(text, 5)
    assert (few == rows[[0, 4, 9, 14, 19]]).all()
    assert (quality.thinned_features(text, 20) == rows).all() and len(quality.thinned_features(b"", 5)) == 1
