"""Sketch accuracy, sampling, clustering and classification quality."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellar.operators import ml, profile
from cellar.plans import cells as C
from cellar.plans import records as R
from cellar.plans import wine_lines as W
from cellar.schemas import WINE_MEASURES
from cellar.sources import delimited


def test_approx_distinct_within_bounds(spark, sf01):
    row = W.wine_approx_distinct_rec_keys(spark, sf01).first()
    lines = spark.read.parquet(f"{sf01}/wine_lines.parquet")
    exact = lines.select("rec_key").distinct().count()
    assert row.rows == lines.count()
    assert abs(row.distinct_keys - exact) <= 0.03 * exact
    days = {r.day: r.rows for r in C.cell_puts_approx_distinct_rows_per_day(spark, sf01).collect()}
    puts = spark.read.parquet(f"{sf01}/cell_puts.parquet")
    for r in puts.groupBy(F.to_date("received_at").alias("day")).agg(
            F.count_distinct("row_key").alias("n")).collect():
        assert abs(days[r.day] - r.n) <= 0.05 * r.n
    fn = {r.native_country: r for r in R.adult_approx_distinct_fnlwgt_by_country(spark, sf01).collect()}
    recs = R.distinct_records(spark.read.parquet(f"{sf01}/adult_records.parquet").where(
        F.col("native_country").isNotNull() & F.col("fnlwgt").isNotNull()))
    for r in recs.groupBy("native_country").agg(F.count("*").alias("n"),
                                                F.count_distinct("fnlwgt").alias("d")).collect():
        assert fn[r.native_country].records == r.n
        assert abs(fn[r.native_country].distinct_fnlwgt - r.d) <= 0.05 * r.d


def rank_ok(values, v, target, slack):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below - slack <= target <= at_or_below + slack


def test_quantiles_and_deciles(spark, sf01):
    valid = delimited.valid_wine(spark.read.parquet(f"{sf01}/wine_lines.parquet"))
    by_type = {}
    for r in valid.where(F.col("type").isin("type_1", "type_2", "type_3")).select("type", "alc").collect():
        by_type.setdefault(r.type, []).append(r.alc)
    for r in W.wine_approx_quantiles_by_type(spark, sf01).collect():
        vals = by_type[r.type]
        assert r.n == len(vals)
        assert rank_ok(vals, r.p50, 0.5 * r.n, 0.01 * r.n)
        assert rank_ok(vals, r.p90, 0.9 * r.n, 0.01 * r.n)
    proline = [r[0] for r in valid.select("proline").collect()]
    cuts = sorted(W.wine_proline_deciles(spark, sf01).collect())
    assert [c.decile for c in cuts] == list(range(1, 10))
    assert [c.proline for c in cuts] == sorted(c.proline for c in cuts)
    for c in cuts:
        assert rank_ok(proline, c.proline, c.decile * 0.1 * len(proline), 0.005 * len(proline))


def test_sample_is_reproducible_and_sized(spark, sf01):
    a = sorted(map(tuple, W.wine_sample_lines(spark, sf01).collect()))
    lines = spark.read.parquet(f"{sf01}/wine_lines.parquet")
    b = sorted(map(tuple, profile.bernoulli_sample(
        spark.read.option("maxPartitionBytes", 4096).parquet(f"{sf01}/wine_lines.parquet"),
        0.01, 42).select("rec_key", "line").collect()))
    assert a == b
    n = lines.count()
    assert abs(len(a) - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5
    counts = {}
    for r in lines.collect():
        counts[tuple(r)] = counts.get(tuple(r), 0) + 1
    for r in a:
        counts[r] -= 1
        assert counts[r] >= 0


def brute_kmeans(x, centres, max_rounds=100):
    prev = None
    for rounds in range(1, max_rounds + 1):
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        if prev is not None and (a == prev).all():
            break
        new = centres.copy()
        for k in range(len(centres)):
            if (a == k).any():
                new[k] = x[a == k].mean(axis=0)
        centres, prev = new, a
    return centres, np.bincount(a, minlength=len(centres))


def test_kmeans_matches_brute_force(spark, data_root):
    result = sorted(R.wine_kmeans_measures(spark, os.path.join(data_root, "sf0.01")).collect())
    recs = R._complete_wine(spark, os.path.join(data_root, "sf0.01")).toPandas()
    x = recs[WINE_MEASURES].to_numpy(dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    init = np.array([z[(recs["type"] == t).to_numpy()].mean(axis=0)
                     for t in ["type_1", "type_2", "type_3"]])
    centres, sizes = brute_kmeans(z, init)
    assert [r.records for r in result] == list(sizes)
    for r, c in zip(result, centres):
        assert np.allclose(r.centre, c, atol=1e-6)


def test_kmeans_keeps_an_empty_cluster(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (0.1, 0.0), (5.0, 5.0)], "a double, b double")
    centres, sizes, _ = ml.kmeans(pts, ["a", "b"], [[0.0, 0.0], [5.0, 5.0], [100.0, 100.0]])
    assert sizes == [2, 1, 0] and centres[2] == [100.0, 100.0]


def test_classifiers_meet_their_bars(spark, data_root, tmp_out):
    sf = os.path.join(data_root, "sf0.1")
    wine = R.wine_type_classifier(spark, sf, f"{tmp_out}/wine-model")
    truth = R._complete_wine(spark, sf).select("seq_no", "type")
    held = truth.where(F.pmod("seq_no", F.lit(5)) == 0)
    scored = wine.join(held, "seq_no")
    assert scored.count() == held.count() == wine.count()
    assert ml.accuracy(scored, "type", "predicted") >= 0.75
    assert os.path.isdir(f"{tmp_out}/wine-model")
    salary = R.adult_salary_classifier(spark, sf, f"{tmp_out}/salary-model")
    labels = R.distinct_records(spark.read.parquet(f"{sf}/adult_records.parquet")
                                .where(F.col("salary_range").isNotNull())).select("seq_no", "salary_range")
    held = labels.where(F.pmod("seq_no", F.lit(5)) == 0)
    scored = salary.join(held, "seq_no")
    assert scored.count() == held.count() == salary.count()
    assert scored.where((F.col("p_above") < 0) | (F.col("p_above") > 1)).count() == 0
    assert ml.accuracy(scored, "salary_range", "predicted") >= 0.78
