"""URL verdicts against trying every rule on every URL."""

import random

import duckdb
from pyspark.sql import functions as F

from cellar.llm import queries, url_filter
from cellar.llm.url_filter import judge_urls


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    plain = rest.split("?")[0].split("#")[0]
    host, slash, path = plain.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    best = None
    for rule, verdict in rules:
        own, slash, start = rule.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith(slash + start):
            best = max(best or (0, 0, "", ""), (len(rule), len(own), verdict, rule))
    return host, path, best and best[3], best[2] if best else "allow"


def test_many_rules(spark):
    draw = random.Random(3)
    label = lambda: draw.choice(["a", "b", "c", "dd", "e1"])
    host = lambda: ".".join(label() for _ in range(draw.randint(1, 4)))
    rules = sorted({(f"{host()}/{''.join(draw.choice('xy/') for _ in range(draw.randint(0, 3)))}", draw.choice(["allow", "block"]))
                    for _ in range(300)})
    urls = [f"{draw.choice(['http', 'x'])}://{host()}{draw.choice(['', '/', '/?', '#', '/xy/x', '/x//y?/x', '/yy#x'])}" for _ in range(3000)]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(table, spark.createDataFrame(rules, "rule string, verdict string"))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {n: plain_verdict(u, rules) for n, u in enumerate(urls)}


def test_cascade_answers_exactly(spark):
    keys = spark.range(40_000).select(F.col("id").cast("string").alias("key"))
    filters = url_filter.build_cascade(keys.where("key % 40 = 3"), keys)
    assert len(filters) > 2
    wrong = keys.where(url_filter.is_listed(F.col("key"), filters) != F.expr("key % 40 = 3"))
    assert wrong.count() == 0


def test_odd_urls(spark):
    urls = [None, "", "no scheme.net/", "http://", "HTTP://WWW.Example.NET/en/1?u=http://x.org/", "http://example.net", "http://xnet/",
            "http://a.b.net./", "http://net/", "a://b://example.com/de/", "http://ÉCOLE.org/fr/ü", "http://" + "a." * 50_000 + "net/" + "x" * 100_000,
            "http://user@example.com:80/de/", "http://example.com/de/\nx#y"]
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
    table = spark.createDataFrame([(n, u, "x", "y") for n, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    listed = spark.createDataFrame(rules + [(None, "block"), ("/x", "block"), ("com/", None)], "rule string, verdict string")
    found = {r[0]: tuple(r[1:]) for r in judge_urls(table, listed).collect()}
    assert found == {n: plain_verdict(u, rules) for n, u in enumerate(urls)}
    assert judge_urls(table.limit(0), listed).collect() == []
    assert {r["verdict"] for r in judge_urls(table, listed.limit(0)).collect()} == {"allow"}


def test_query_equals_its_sql(spark, sf001):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW pages AS SELECT * FROM '{sf001}/pages.parquet'")
    expected = db.execute(queries.JUDGED_URLS_SQL).fetchall()
    assert sorted(map(tuple, queries.judged_urls(spark, sf001).collect())) == sorted(expected)
