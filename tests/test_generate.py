"""Synthetic records: reproducible across layouts, within their domains,
and equal to the same hash arithmetic in DuckDB."""

import duckdb
from pyspark.sql import functions as F

from cellar.sources import generate as G


def test_wine_is_reproducible_and_in_range(spark):
    a = sorted(map(tuple, G.generate_wine(spark, 1000, 42, partitions=1).collect()))
    b = sorted(map(tuple, G.generate_wine(spark, 1000, 42, partitions=7).collect()))
    assert a == b
    df = G.generate_wine(spark, 1000, 42)
    assert {r[0] for r in df.select("type").distinct().collect()} == set(G.WINE_REGIONS)
    for t, regions in G.WINE_REGIONS.items():
        lo, hi = df.where(F.col("type") == t).agg(F.min("region"), F.max("region")).first()
        assert 0 <= lo and hi < regions
    for m, (lo, hi) in G.WINE_MEASURE_RANGES.items():
        mn, mx = df.agg(F.min(m), F.max(m)).first()
        assert lo <= mn and mx < hi
    assert sorted(map(tuple, G.generate_wine(spark, 1000, 43).collect())) != a


def test_adult_domains(spark):
    df = G.generate_adult(spark, 2000, 42)
    assert df.where(F.col("occupation").isNotNull() | F.col("salary_range").isNotNull()).count() == 0
    assert {r[0] for r in df.select("native_country").distinct().collect()} <= set(
        G.ADULT_NATIVE_COUNTRY)
    for f, (lo, hi) in G.ADULT_INT_RANGES.items():
        mn, mx = df.agg(F.min(f), F.max(f)).first()
        assert lo <= mn and mx <= hi


def test_draws_match_duckdb(spark):
    got = sorted((r.id, r.type, r.region, r.alc) for r in G.generate_wine(spark, 500, 42).collect())
    sql = """
        WITH d AS (SELECT range AS id,
            ('0x' || left(md5('42:' || range || ':type'), 15))::BIGINT AS t,
            ('0x' || left(md5('42:' || range || ':region'), 15))::BIGINT AS r,
            ('0x' || left(md5('42:' || range || ':alc'), 15))::BIGINT AS a FROM range(500))
        SELECT id, ['type_1', 'type_2', 'type_3'][t % 3 + 1] AS type,
            CAST(r % [10, 100, 1000][t % 3 + 1] AS INTEGER) AS region,
            (a % 5000000 + 10000000) / 1000000.0 AS alc FROM d ORDER BY id"""
    want = [tuple(r) for r in duckdb.sql(sql).fetchall()]
    assert got == sorted(want)
