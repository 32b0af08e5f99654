"""Top-k search against scoring every row."""

import math

import numpy as np
from pyspark.sql import functions as F

from cellar.llm.topk import top_k


def every_score(vectors, is_query, k):
    rows = {i: [math.floor(256 * x) for x in v] for i, v in vectors}
    out = set()
    for i, v in rows.items():
        if is_query(i):
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in rows.items() if j != i and len(w) == len(v))
            out |= {(i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:k])}
    return out


def test_best_rows_with_ties(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(size=6).round(1 if i % 3 else 0).tolist()) for i in range(900)]
    docs = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    expected = every_score(vectors, lambda i: i % 9 == 0, 5)
    for cells in (16_384, 100):
        found = top_k(docs, F.col("vec_id") % 9 == 0, rows_per_cell=cells, queries_per_cell=cells)
        assert {tuple(r) for r in found.collect()} == expected


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [0.5, 0.5]), (6, [1.0]),
            (None, [1.0, 1.0]), (7, []), (5, [0.5, 0.5])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    assert [tuple(r) for r in top_k(docs, F.col("vec_id") == 0).collect()] == [(0, 1, 5, 256 * 128 + 512 * 128)]
    assert top_k(docs.limit(0), F.col("vec_id") == 0).collect() == []
