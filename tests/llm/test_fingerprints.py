"""Fingerprints: edits of the next text, and what likeness tells apart."""

import hashlib
import random

from cellar.llm.fingerprints import SEGMENT, fingerprint, fingerprint_documents, likeness


def made_up_text(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij é") for _ in range(rng.randint(2, 9))) for _ in range(words))


def test_next_text_across_partitions(spark):
    texts = {k * 7: made_up_text(k, k * 3) for k in range(60)} | {1: None, 2: "", 3: "ab"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(9)
    rows = {r["doc_id"]: r for r in fingerprint_documents(docs).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(rows, reverse=True) == order
    for own, following in zip(order, order[1:] + order[:1]):
        text, other = texts[own] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        row = rows[own]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["fingerprint"] == fingerprint(text.encode())
        assert row["edited_fingerprint"] == fingerprint(edited.encode())
        assert 0 <= row["near_next"] <= 1
        if len(text) > 200:
            assert row["near_edited"] > 0.3 > row["near_next"]


def test_likeness_falls_with_edits():
    text = made_up_text(1, 800)
    prints = [fingerprint(x.encode()) for x in (text, text[:2000] + "!" + text[2001:], made_up_text(2, 800))]
    assert likeness(prints[0], prints[0]) == 1
    assert likeness(prints[0], prints[1]) > 0.9
    assert likeness(prints[0], prints[2]) == 0


def test_repetitive_and_long_texts():
    for text in (b"a", b"a" * 100_000, b"ab " * 50_000, made_up_text(4, 200).encode() * (SEGMENT // 500)):
        block, one, two = fingerprint(text).split(":")
        assert int(block) >= 1 and len(one) <= 64 and len(two) <= 64
    assert fingerprint(b"") == "1::"


def test_single_and_no_documents(spark):
    one = spark.createDataFrame([(5, "only one here")], "doc_id long, text string")
    row = fingerprint_documents(one).collect()[0]
    assert row["edited_sha256"] == hashlib.sha256(b"only one" [:7] + b"only o").hexdigest() and row["near_next"] == 1
    assert fingerprint_documents(one.limit(0)).collect() == []
