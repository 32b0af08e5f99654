"""Judging URLs by a rule list held in a cascade of Bloom filters.

A Bloom filter over the listed keys also lets some others pass.  Here every key that
will ever be asked is known, as it comes from the URLs of the corpus.  So a second
filter holds those that pass the first one wrongly, a third the listed keys that pass
the second, and so on until nobody passes wrongly.  The filters are small enough to
travel with the query plan, and answer exactly for every key of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.staging import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICTS = ("allow", "block")
# One in so many keys passes a later filter wrongly.
LATER_ODDS = 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, with A-Z in lower case, and the path
    without query and fragment; both empty without ``://`` or a URL."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    plain = F.regexp_extract(rest, "^[^?#]*", 0)
    host = F.regexp_extract(plain, "^[^/]*", 0)
    return F.translate(host, UPPER, LOWER), F.substring(plain, F.length(host) + 1, F.length(plain))


def _bit(key: Column, level: int, n: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(n)), F.lit(bits))


class BloomFilter:
    """One filter: its bits as 64-bit words, and how many hashes set them."""

    def __init__(self, words: list[int], hashes: int, level: int):
        self.size, self.hashes, self.level = 64 * len(words), hashes, level
        # The optimizer turns this text into one literal, however long the filter is.
        self.words = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")

    def may_hold(self, key: Column) -> Column:
        """False only for keys that are not in the filter."""
        found = F.lit(True)
        for n in range(self.hashes):
            bit = _bit(key, self.level, n, self.size)
            word = F.get(self.words, F.shiftright(bit, 6).cast("int"))
            found = found & (F.getbit(word, (bit % 64).cast("int")) == 1)
        return found


def build_filter(keys: DataFrame, count: int, odds: int, level: int) -> BloomFilter:
    """A filter over ``count`` different values of ``key`` that one in ``odds`` others passes."""
    hashes = math.ceil(math.log2(odds))
    words = 1 + math.ceil(count * hashes / math.log(2) / 64)
    bits = keys.select(F.explode(F.array(*[_bit(F.col("key"), level, n, 64 * words) for n in range(hashes)])).alias("bit"))
    set_bit = F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))")
    filled = [0] * words
    for word, value in bits.groupBy(F.shiftright("bit", 6)).agg(set_bit).collect():
        filled[word] = value
    return BloomFilter(filled, hashes, level)


def build_cascade(listed: DataFrame, asked: DataFrame) -> list[BloomFilter]:
    """Filters that tell which keys of ``asked`` are in ``listed``; both have a column ``key``.

    The first filter lets about as many other keys pass as there are listed ones, so
    together they take 1.5 bits a listed key for each doubling of ``asked``, and some
    ten more.  Only this much comes to the driver.
    """
    listed = listed.select("key").distinct()
    count = listed.count()
    if not count:
        return []
    filters = [build_filter(listed, count, max(2, asked.count() // count), 0)]
    passed = asked.where(filters[0].may_hold(F.col("key")))
    known = stage(passed.select("key", F.lit(False).alias("rule")).unionByName(listed.withColumn("rule", F.lit(True)))
                        .groupBy("key").agg(F.max("rule").alias("rule")), "url-keys")
    held, wrong = [known.where("rule")], known.where("not rule")
    while count := wrong.count():
        filters.append(build_filter(wrong, count, LATER_ODDS, len(filters)))
        held.append(wrong)
        wrong = held[-2].where(filters[-1].may_hold(F.col("key")))
    return filters


def is_listed(key: Column, filters: list[BloomFilter]) -> Column:
    """Whether a key that the cascade was built for is a listed one."""
    found = F.lit(False)
    for bloom in reversed(filters):
        found = bloom.may_hold(key) & ~found
    return found


def _candidates(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """For each verdict, the rules of the given shapes (labels of the host, characters
    of the path) that would fit a URL."""
    labels = F.size(F.split(host, r"\."))
    rules = [F.when((labels >= n) & (F.length(path) >= size),
                    F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, size))) for n, size in shapes]
    fitting = F.filter(F.array(*rules), lambda rule: rule.isNotNull())
    return F.flatten(F.transform(fitting, lambda rule: F.array(*[
        F.struct(F.length(rule).alias("length"), F.locate("/", rule).alias("host_end"), F.lit(verdict).alias("verdict"),
                 rule.alias("rule")) for verdict in VERDICTS])))


def _key(verdict: Column, rule: Column) -> Column:
    return F.concat_ws(" ", verdict, rule)


def judge_urls(urls: DataFrame, rules: DataFrame, url_id: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules`` has the columns ``rule``, a host and the beginning of a path like
    ``example.org/en/``, and ``verdict``, ``allow`` or ``block``.  A rule fits its host
    and all hosts below it, where the URL's path starts with the rule's.  Of equally
    long rules, the one with the longer host wins, then ``block``.  Returns
    ``url_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``, which is
    ``allow`` without a rule.  URLs that are null or lack ``://`` have an empty host and
    path.  Repeated rows stay; null rules and those without a host are left out.
    """
    host, path = host_and_path(F.col(url))
    parts = urls.select(F.col(url_id), F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    listed = rules.where(F.col("verdict").isin(*VERDICTS) & F.col("rule").rlike("^[^/]")).select(
        "verdict", F.translate(F.regexp_extract("rule", "^[^/]+", 0), UPPER, LOWER).alias("host"),
        F.regexp_extract("rule", "/.*$", 0).alias("path"))
    shapes = [tuple(r) for r in listed.select(F.size(F.split("host", r"\.")), F.length("path")).distinct().collect()]
    if not shapes:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    offered = parts.withColumn("_fits", _candidates(F.col("host"), F.col("path"), sorted(shapes)))
    cascade = build_cascade(listed.select(_key(F.col("verdict"), F.concat("host", "path")).alias("key")),
                            offered.select(F.explode("_fits").alias("x")).select(_key(F.col("x.verdict"), F.col("x.rule")).alias("key")))
    best = F.array_max(F.filter("_fits", lambda x: is_listed(_key(x["verdict"], x["rule"]), cascade)))
    return offered.withColumn("_best", best).select(
        url_id, "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit("allow")).alias("verdict"))
