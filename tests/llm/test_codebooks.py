"""Vector codes against a plain Lloyd that compares every entry in every round."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellar.llm.codebooks import code_text, encode_vectors, reassign


def plain_codes(vectors, parts, entries, rounds, factor=1024):
    rows = {i: [math.floor(factor * x) for x in v] for i, v in vectors}
    ids, width = sorted(rows), len(next(iter(rows.values()))) // parts
    part = lambda i, p: rows[i][p * width:(p + 1) * width]
    books = [[part(i, p) for i in ids[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def assign():
        return {i: [min((far(part(i, p), e), k) for k, e in enumerate(books[p])) for p in range(parts)] for i in ids}

    for _ in range(rounds):
        codes = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [part(i, p) for i in ids if codes[i][p][1] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    return {i: ([k for _, k in c], [d for d, _ in c]) for i, c in assign().items()}, books


@pytest.mark.parametrize("digits, scale", [(1, 1), (6, 1), (2, 30_000)])
def test_codes_equal_a_full_search(spark, digits, scale):
    rng = np.random.default_rng(5)
    vectors = [(i, (scale * rng.normal(size=8).round(digits)).tolist()) for i in range(300)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(3)
    found, books = encode_vectors(table, parts=4, entries=10, rounds=5)
    expected, expected_books = plain_codes(vectors, 4, 10, 5)
    assert {r["vec_id"]: (r["code"], r["distance"]) for r in found.collect()} == expected
    assert books.tolist() == expected_books


def test_unmoved_entries_need_no_new_comparison():
    rng = np.random.default_rng(6)
    rows, entries = rng.integers(-4, 5, (500, 2)), rng.integers(-4, 5, (12, 2))
    code, distance = reassign(rows, entries, np.ones(12, dtype=bool), np.zeros(500, dtype=int), np.zeros(500))
    for changed in ([3], [0, 7, 11], []):
        later, moved = entries.copy(), np.isin(np.arange(12), changed)
        later[moved] = rng.integers(-4, 5, (len(changed), 2))
        full = ((rows[:, None] - later) ** 2).sum(axis=2)
        new_code, new_distance = reassign(rows, later, moved, code, distance)
        assert (new_code == full.argmin(axis=1)).all() and (new_distance == full.min(axis=1)).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(4, [1.0, 2.0], "a"), (1, None, "b"), (2, [1.0, None], "c"), (3, [nan, 1.0], "d"), (5, [inf, 1.0], "e"),
            (6, [1.0], "f"), (7, [], "g"), (None, [0.5, -0.5], None), (4, [1.0, 2.0], "a"), (8, [1e30, 0.0], "h")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string")
    found, books = encode_vectors(table.withColumnRenamed("code", "v2"), parts=2, entries=2, keep=["v2"])
    assert sorted((str(r["vec_id"]), r["v2"] or "", r["code"]) for r in found.collect()) == [
        ("4", "a", [1, 1]), ("4", "a", [1, 1]), ("None", "", [0, 0])]
    assert books[:, 0].tolist() == [[512], [-512]]
    empty, books = encode_vectors(table.where(F.lit(False)))
    assert empty.collect() == [] and books.size == 0


def test_code_text(spark):
    row = spark.range(1).select(code_text(F.array(F.lit(0), F.lit(10), F.lit(255))).alias("x")).first()
    assert row["x"] == "000aff"
