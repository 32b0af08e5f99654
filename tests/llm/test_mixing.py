"""Source mixing against apportionment seat by seat."""

import random

from pyspark.sql import functions as F

from cellar.llm.mixing import apportion, mix_sources, source_targets, taken_texts, word_count


def filled(sizes, weights, cap):
    """Targets by handing the excess on until no source is above its cap."""
    total, full = sum(sizes), set()
    while True:
        left = total - sum(cap * sizes[k] for k in full)
        share = sum(w for k, w in enumerate(weights) if k not in full)
        targets = [cap * s if k in full else left * weights[k] / share for k, s in enumerate(sizes)]
        over = {k for k, s in enumerate(sizes) if targets[k] > cap * s}
        if not over:
            return targets
        full |= over


def test_targets_stop_at_the_cap(spark):
    sizes = {"a": 900, "B": 10, "é": 100, "c": 40, "d": 3000, None: 1}
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    found = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    order = ["B", "a", "c", "d", "é", None]
    expected = filled([sizes[s] for s in order], [1, 2, 3, 1, 2, 3], 3)
    assert all(abs(found[s] - t) < 1e-6 for s, t in zip(order, expected))


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(3)
    votes = [(shard, f"s{k}", rng.choice([1, 5, 40, 300, 2000]) * rng.random()) for shard in range(20) for k in range(9)]
    found = {(r[0], r[1]): r[2] for r in apportion(
        spark.createDataFrame(votes, "shard long, source string, votes double"), 20).collect()}
    for shard in range(20):
        own = {s: v for k, s, v in votes if k == shard}
        seats = dict.fromkeys(own, 0)
        for _ in range(int(sum(own.values()) / 20 + 0.5)):
            seats[max(own, key=lambda s: own[s] / (2 * seats[s] + 1))] += 1
        assert seats == {s: found.get((shard, s), 0) for s in own}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(5)
    rows = [(k, rng.choice(["big", "big", "big", "small", "tiny", None]), rng.randrange(0, 900)) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    for shard_words in (5_000_000, 200_000):
        mixed = mix_sources(docs, shard_words=shard_words).collect()
        again = mix_sources(docs.repartition(7), shard_words=shard_words).collect()
        assert sorted(map(str, mixed)) == sorted(map(str, again))
        assert len(mixed) == len(rows) and all(0 <= r["taken"] <= 3 * r["size"] for r in mixed)
        for source in ("big", "small", "tiny", None):
            own = [r for r in mixed if r["source"] == source]
            assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.01 * own[0]["target"]


def test_taken_words_become_texts(spark):
    docs = spark.createDataFrame([(1, "a b\n c ", 3, 7), (2, "x y", 2, 0), (3, None, 0, 0), (4, " p  q\tr", 3, 2)],
                                 "doc_id long, text string, size long, taken long")
    found = sorted((r["doc_id"], r["text"]) for r in taken_texts(docs).collect())
    assert found == [(1, "a"), (1, "a b\n c "), (1, "a b\n c "), (4, " p  q")]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (1, None, None), (None, "s", 4), (2, "s", 0)],
                                 "doc_id long, source string, size long").withColumn("target", F.lit("mine"))
    assert sorted(r["taken"] for r in mix_sources(docs).collect()) == [0, 0, 0, 4]
    assert mix_sources(docs.limit(0)).collect() == []
    counted = spark.createDataFrame([(None,), ("",), (" \t",), ("a b c\x0bd",)], "text string")
    assert [r[0] for r in counted.select(word_count(F.col("text"))).collect()] == [0, 0, 0, 3]
