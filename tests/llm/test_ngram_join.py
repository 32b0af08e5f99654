"""Near-duplicate classes against a comparison of all pairs."""

import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cellar.llm import ngram_join, words
from cellar.llm.components import connected_components
from cellar.llm.ngram_join import near_duplicate_classes, signatures


def shingles(text, width):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def all_pairs(rows, width, percent):
    """Classes by comparing every pair of rows."""
    sets = [shingles(text, width) for _, text in rows]
    root = {doc_id: doc_id for doc_id, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(rows[a][0]), find(rows[b][0])))
            root[high] = low
    return {(doc_id, len(s), find(doc_id)) for (doc_id, _), s in zip(rows, sets)}


def made_up_copies(seed):
    """Texts of random words with copies that differ by a few of them."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = []
    for size in (1, 3, 4, 5, 8, 12, 20, 60, 150, 400):
        text = [rng.choice(vocabulary) for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 3, 5, 9):
            copy = list(text)
            for _ in range(edits):
                copy[rng.randrange(size)] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80), (1, 60)])
def test_classes_match_all_pairs(spark, width, percent):
    rows = made_up_copies(width)
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), words=width, percent=percent)
    assert {tuple(r) for r in found.collect()} == all_pairs(rows, width, percent)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t ", None), (4, "One two", "x"), (5, "oNE\rTWO", "x"),
            (6, "one", "x"), (7, "long " * 5000, "x"), (7, "long " * 5000, "x"), (8, "long " * 4000, "y"),
            (9, "a b c d e", "y"), (None, "one two", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    found = sorted(((r[0] or 0, r[1], r[2]) for r in near_duplicate_classes(docs).collect()))
    assert found == [(0, 1, 4), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7),
                     (7, 1, 7), (8, 1, 7), (9, 1, 9)]


def test_no_documents(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("percent", [80, 85, 95])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for size in [6, 7, 10, 19, 40, 99, 300, 1500]:
        for _ in range(30):
            differing = 2 * size * (100 - percent) // (100 + percent)
            gone = rng.integers(0, differing + 1)
            one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            two = np.sort(np.concatenate([one[gone:], rng.integers(0, 1 << 63, differing - gone, dtype=np.uint64)]))
            if np.array_equal(one, two) or 100 * (size - gone) < percent * (size + differing - gone):
                continue
            found, owner = signatures(np.concatenate([one, two]), np.array([len(one), len(two)]), percent)
            assert set(found[owner == 0]) & set(found[owner == 1])


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for node, root in found:
        groups.setdefault(root, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [list(range(41)), list(range(100, 130)), [200, 201]]


def test_bits_never_rule_out_a_link():
    rng = np.random.default_rng(8)
    for size in (1, 2, 7, 8, 9, 60, 300):
        for kept in (0, size // 2, size):
            one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            two = np.unique(np.concatenate([one[:kept], rng.integers(0, 1 << 63, rng.integers(1, 2 * size + 1), dtype=np.uint64)]))
            differ = len(np.setxor1d(one, two))
            assert ngram_join.least_difference(ngram_join.bit_set(one), ngram_join.bit_set(two)) <= differ
            assert ngram_join.least_difference(ngram_join.bit_set(two), ngram_join.bit_set(two)) == 0
    unrelated = [ngram_join.bit_set(rng.integers(0, 1 << 63, 400, dtype=np.uint64)) for _ in range(2)]
    assert ngram_join.least_difference(*unrelated) > 0.25 * 400


def test_unrelated_texts_share_few_signatures():
    """Signatures of places where texts have no words used to gather unrelated texts."""
    rng = np.random.default_rng(1)
    for size in (100, 310, 640):
        counts = rng.integers(size, size + 25, 3000)
        sets = rng.integers(0, 1 << 63, counts.sum()).astype(np.uint64)
        _, times = np.unique(signatures(sets, counts, 80)[0], return_counts=True)
        assert times.max() < 32


def test_signatures_take_little_memory(monkeypatch):
    """A task signs its texts a few at a time, however many a batch brings."""
    monkeypatch.setattr(words, "_POWER_CACHE", {})
    # 11 MB of texts, made up for the test.
    texts = pa.array([" ".join(f"w{k}x{i}" for i in range(300)) for k in range(4_000)])
    tracemalloc.start()
    try:
        for _ in ngram_join._signed(5, 80, np.zeros(0, np.uint64))(iter([pa.RecordBatch.from_arrays([texts], names=["text"])])):
            pass
        assert tracemalloc.get_traced_memory()[1] < 80_000_000
    finally:
        tracemalloc.stop()
