"""Removal of repeated runs of lines by winnowing.

A gram is the shortest run of lines from some line on that has enough words, so
a long line is a gram of its own.  Of the grams that begin within a window of
words, the one with the smallest hash is a fingerprint, so two texts that share
enough lines in a row also share a fingerprint in them.  Each fingerprint leads to
its first occurrence; the match is extended both ways line by line, and the later
copy is deleted.  Blank lines are left out of all this and follow their neighbours.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.staging import stage


def winnow(hashes: list[int], words: list[int], gram_words: int, window_words: int) -> list[tuple[int, int]]:
    """Fingerprints ``(hash, line)`` of a text's lines.

    Every run of at least ``gram_words + window_words`` words has one that
    depends on the run alone.
    """
    grams, end, total = [], 0, 0
    for start, own in enumerate(words):
        while end < len(words) and total < gram_words:
            total += words[end]
            end += 1
        if total < gram_words:
            break
        grams.append((xxhash.xxh64_intdigest(repr(hashes[start:end])) - (1 << 63), start))
        total -= own
    ahead = [0]
    for n in words:
        ahead.append(ahead[-1] + n)
    chosen, window, last = [], deque(), 0
    for _, first in grams:
        while last < len(grams) and ahead[grams[last][1]] - ahead[first] < window_words:
            while window and window[-1][0] > grams[last][0]:
                window.pop()
            window.append(grams[last])
            last += 1
        while window[0][1] < first:
            window.popleft()
        if not chosen or chosen[-1] != window[0]:
            chosen.append(window[0])
    return chosen


def _fingerprints(gram_words: int, window_words: int):
    """Hashes and places of the lines that are not blank, and the fingerprints among them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, places, found, sizes = [], [], [], []
            for text in batch.column(1):
                split = text.as_py().split("\n")
                full = [(at, line) for at, line in enumerate(map(str.strip, split)) if line]
                hashes = [xxhash.xxh64_intdigest(line) - (1 << 63) for _, line in full]
                lines.append(hashes)
                places.append([at for at, _ in full])
                sizes.append(len(split))
                found.append([{"gram": g, "line": at} for g, at in winnow(
                    hashes, [len(line.split()) for _, line in full], gram_words, window_words)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lines, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32())),
                 pa.array(sizes, pa.int32()),
                 pa.array(found, pa.list_(pa.struct([("gram", pa.int64()), ("line", pa.int32())])))],
                names=["doc", "lines", "places", "size", "found"])
    return run


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of the later text that belong to a run around a fingerprint."""
    for batch in batches:
        out = []
        _, first, at, own, other = (c.to_pylist() for c in batch.columns)
        for begin, marks, a, b in zip(first, at, own, other):
            same = [x == y for x, y in zip(a, b)]
            gone, done = [], -1
            for mark in sorted(marks):
                k = mark - begin
                if k <= done:
                    continue
                lo = k
                while lo > done + 1 and same[lo - 1]:
                    lo -= 1
                while k < len(same) and same[k]:
                    k += 1
                gone += range(begin + lo, begin + k)
                done = k
            out.append(gone)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(out, pa.list_(pa.int32()))], names=["doc", "gone"])


def with_blanks(places: list[int], size: int, gone: set[int]) -> list[int]:
    """Places of the deleted lines and of the blank ones between them, or all if only blank ones are left."""
    if len(gone) == len(places):
        return list(range(size))
    out = []
    for k in sorted(gone):
        out += range(places[k - 1] + 1 if k - 1 in gone else places[k], places[k] + 1)
    return out


def _kept_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left between deleted lines, as runs: first line from 1, lines."""
    for batch in batches:
        out, removed = [], []
        for places, size, lists in zip(*(c.to_pylist() for c in batch.columns[1:])):
            gone = with_blanks(places, size, {line for part in lists for line in part})
            edges = [-1, *gone, size]
            out.append([{"at": a + 2, "n": b - a - 1} for a, b in zip(edges, edges[1:]) if b - a > 1])
            removed.append(len(gone))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(out, pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int32())]))),
             pa.array(removed, pa.int64())], names=["doc", "kept", "removed"])


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        gram_words: int = 5, window_words: int = 5) -> DataFrame:
    """Delete lines that an earlier document, or the same one, has already.

    Documents come in order of their ids, and the first copy of every run of lines
    stays.  Found are all repeated lines of at least ``gram_words`` and
    ``window_words`` words, and all repeated runs of shorter lines that have
    ``gram_words + window_words`` words together.  Shorter lines that repeat on
    their own stay, such as a closing brace in code or a "Yes." in a dialogue; with
    1 and 1, they go too.  Blank lines go if they lie between deleted ones.  Lines
    are compared without white space at their ends.

    Returns all columns and rows of ``docs`` with the shortened text, and
    ``lines_removed``.  A document whose lines all repeat is left with an empty
    text.  A null text stays null; rows with equal id and text count as one
    document, so all of them keep their lines.  A null id comes first.
    """
    names = [c for c in docs.columns if c != "lines_removed"]
    key = F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("hash"))
    id_type = docs.schema[doc_id].dataType.simpleString()
    kind = f"struct<id:{id_type},hash:bigint>"
    lines = stage(docs.where(F.col(text).isNotNull()).select(key.alias("doc"), F.col(text).alias("text"))
                      .mapInArrow(_fingerprints(gram_words, window_words),
                                  f"doc {kind}, lines array<long>, places array<int>, size int, "
                                  "found array<struct<gram:long,line:int>>"),
                  "lines").dropDuplicates(["doc"])
    marks = lines.select("doc", F.inline("found"))
    first = marks.groupBy("gram").agg(F.min(F.struct("doc", "line")).alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = stage(marks.join(first.where("n > 1").drop("n"), "gram")
                          .where(F.struct("doc", "line") > F.col("first"))
                          .groupBy("doc", F.col("first.doc").alias("source"),
                                   (F.col("line") - F.col("first.line")).alias("shift"))
                          .agg(F.collect_set("line").alias("at")), "repeated")
    # Past its outermost fingerprints, a run has fewer words than this, and so fewer lines.
    reach = gram_words + window_words
    begin = F.greatest(F.lit(0), F.col("shift"), F.array_min("at") - reach)
    spans = repeated.withColumn("begin", begin).withColumn("n", F.array_max("at") + reach + 1 - F.col("begin"))
    of_source = lines.select(F.col("doc").alias("source"), F.col("lines").alias("source_lines"))
    spans = spans.join(of_source, "source").select(
        "doc", "begin", "at", "n", F.slice("source_lines", F.col("begin") - F.col("shift") + 1, F.col("n")).alias("other"))
    spans = spans.join(lines.select("doc", "lines"), "doc").select(
        "doc", "begin", "at", F.slice("lines", F.col("begin") + 1, F.col("n")).alias("own"), "other")
    gone = spans.mapInArrow(_extend, f"doc {kind}, gone array<int>").groupBy("doc").agg(
        F.collect_list("gone").alias("gone"))
    runs = stage(gone.join(lines.select("doc", "places", "size"), "doc").select("doc", "places", "size", "gone")
                     .mapInArrow(_kept_runs, f"doc {kind}, kept array<struct<at:int,n:int>>, removed long"), "runs")
    joined = docs.select(*names, key.alias("_doc")).join(
        runs.select(F.col("doc").alias("_doc"), F.col("kept").alias("_kept"), F.col("removed").alias("lines_removed")),
        "_doc", "left")
    split = F.split(F.col(text), "\n")
    short = F.array_join(F.flatten(F.transform("_kept", lambda r: F.slice(split, r["at"], r["n"]))), "\n")
    return joined.withColumn(text, F.when(F.col("_kept").isNull(), F.col(text)).otherwise(short)).select(
        *names, F.coalesce("lines_removed", F.lit(0)).cast("long").alias("lines_removed"))
