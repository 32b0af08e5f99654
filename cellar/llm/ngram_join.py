"""Near-duplicate classes by an exact Jaccard join on word shingles.

Two texts link when their sets of shingles overlap by at least a given share
of their union.  Sets of about equal size that are this similar differ in at
most k shingles.  The join cuts the shingle domain into groups of partitions,
more groups than k differences can spoil, so linked sets agree on all but one
partition of some group.  The signatures of a set are its contents on these
subsets of partitions; only sets that share one are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.components import connected_components
from cellar.llm.staging import stage
from cellar.llm.words import mix, shingle_sets, text_groups

# Growth of set sizes from one band to the next.  It is over 1 / similarity,
# so a set has partners in its own band and at most one next to it.
BAND = 1.27
# One group more for so many that are needed.
SPARE = 2
# All texts of a bucket of so many, and texts that share so many signatures with
# a third, are compared as one family, in blocks of about so many shingles.
LARGE_BUCKET = 32
FAMILY_SHARES = 3
BLOCK_SHINGLES = 1 << 19
# Shingles that so many of about so many texts have say little about two texts.  At most
# COMMON_TEXTS / COMMON times the mean set size can be so common, however many texts there are.
COMMON = 6
COMMON_TEXTS = 20_000
# Their weight, a power of two so that sums are exact in any order.
COMMON_WEIGHT = 2.0 ** -10


def size_bands(percent: int, largest: int) -> list[int]:
    """Lower bounds of the bands of set sizes, from 1 up to over ``largest``."""
    growth = max(BAND, 101 / percent)
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * growth)))
    return bounds


def band_plan(lower: int, upper: int, percent: int) -> tuple[int, int, int]:
    """Groups, partitions by group and spare groups for sizes up to ``upper - 1``.

    Linked sets of a and b shingles differ in at most
    (a + b)(100 - percent) / (100 + percent) of them.  At most half of these
    many groups hold two differences or more; each other group agrees on all
    but one partition.  Besides the one that must agree, the plan has spare
    groups, so that each set may leave out as many.
    """
    differing = 2 * (upper - 1) * (100 - percent) // (100 + percent)
    needed = differing // 2 + 1
    spare = needed // SPARE + 2 if differing else 0
    return needed + spare, 3 if differing <= 6 else 2, spare


def signatures(sets: np.ndarray, counts: np.ndarray, percent: int,
               common: np.ndarray = np.zeros(0, np.uint64)) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set and the set's index, for all sets together.

    Sets that are too small to link with any but their equals have none.
    Shingles in ``common``, which is sorted, hardly count as content.
    """
    telling = np.ones(len(sets))
    if len(common):
        telling[common[np.minimum(np.searchsorted(common, sets), len(common) - 1)] == sets] = COMMON_WEIGHT
    bounds = np.array(size_bands(percent, 2 * int(counts.max(initial=0)) + 2))
    plans = np.array([band_plan(lo, hi, percent) for lo, hi in zip(bounds, bounds[1:])])
    own = np.searchsorted(bounds, counts, side="right") - 1
    at = np.cumsum(counts) - counts
    mixed = mix(sets)
    found, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    # Every set signs for its own band, and for the next if partners fit there.
    for band, rows in ((own, np.flatnonzero(counts > 0)),
                       (own + 1, np.flatnonzero((counts > 0) & (100 * counts >= percent * bounds[own + 1])))):
        rows = rows[plans[band[rows], 2] > 0]
        if not len(rows):
            continue
        groups, width, spare = plans[band[rows]].T
        cells = groups * width
        base = np.cumsum(cells) - cells
        size = counts[rows]
        spread = lambda v: np.repeat(v, size)
        take = spread(at[rows] - (np.cumsum(size) - size)) + np.arange(size.sum())
        group = ((mixed[take] >> np.uint64(34)) % spread(groups).astype(np.uint64)).astype(np.int64)
        part = ((mixed[take] & np.uint64(0xFFFFFFFF)) % spread(width).astype(np.uint64)).astype(np.int64)
        cell = spread(base) + group * spread(width) + part
        total = int(cells.sum())
        sums = np.zeros(total, dtype=np.uint64)
        np.add.at(sums, cell, sets[take])
        held = np.bincount(cell, telling[take], minlength=total)
        # The partitions of a group lie together: the content of all but one.
        row = np.repeat(np.arange(len(rows)), cells)
        inner = np.arange(total) - base[row]
        starts = np.flatnonzero(inner % width[row] == 0)
        by_group = np.repeat(np.arange(len(starts)), width[row[starts]])
        rest = np.add.reduceat(sums, starts)[by_group] - sums
        rest_n = np.add.reduceat(held, starts)[by_group] - held
        label = ((band[rows][row] << 40) + inner).astype(np.uint64)
        signature = mix(mix(rest + np.uint64(1)) ^ mix(label))
        # Equal amounts of content are told apart by the signature, the same way in all sets.
        rest_n += (signature >> np.uint64(44)) * 2.0 ** -32
        # Signatures on few telling shingles gather unrelated texts.  Each set leaves out
        # those below the highest content that spares no more groups than it may.
        # Of two linked sets the stricter one still keeps a group that agrees.
        least = np.minimum.reduceat(rest_n, starts)
        order = np.lexsort((least, row[starts]))
        floor = least[order][np.cumsum(groups) - groups + np.minimum(spare, groups - 1)]
        keep = rest_n >= floor[row]
        found.append(signature[keep])
        owner.append(rows[row[keep]])
    return np.concatenate(found), np.concatenate(owner)


def set_keys(sets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One hash for each whole set; equal sets have equal keys."""
    ahead = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets))])
    ends = np.cumsum(counts)
    return mix(ahead[ends] - ahead[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def _digests(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_groups(batch.column(1)):
                sets, counts = shingle_sets(data, offsets, width)
                keys = set_keys(sets, counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], pa.array(counts.astype(np.int64)), pa.array(keys, mask=counts == 0)],
                    names=["doc_id", "n_shingles", "node"])
    return run


def _shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_groups(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(data, offsets, width)[0].view(np.int64))], names=["shingle"])
    return run


def common_shingles(texts: DataFrame, n_texts: int, width: int) -> np.ndarray:
    """Shingles that many different texts have, such as those of notices and quoted
    passages, sorted.  They are counted in a sample, as they only make the join faster."""
    share = 1 + n_texts // COMMON_TEXTS
    some = texts.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0).dropDuplicates(["text"])
    found = (some.mapInArrow(_shingles(width), "shingle long").groupBy("shingle").count()
                 .where(F.col("count") >= COMMON).select("shingle").toArrow())
    return np.sort(found.column(0).to_numpy().view(np.uint64))


def _signed(width: int, percent: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # sets of this task: copies send nothing more
        for batch in batches:
            for _, _, data, offsets in text_groups(batch.column(0)):
                sets, counts = shingle_sets(data, offsets, width)
                keys = set_keys(sets, counts)
                fresh = np.zeros(len(keys), dtype=bool)
                for k, key in enumerate(keys.tolist()):
                    if counts[k] and key not in seen:
                        seen.add(key)
                        fresh[k] = True
                sets = sets[np.repeat(fresh, counts)]
                found, owner = signatures(sets, counts[fresh], percent, common)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(keys[fresh][owner])],
                    names=["signature", "node"])
    return run


def bit_set(shingles: np.ndarray) -> bytes:
    """A bit for each remainder of a set's shingles; there are about as many bits as shingles."""
    bits = max(8, 1 << (len(shingles) - 1).bit_length())
    held = np.zeros(bits, dtype=bool)
    held[shingles & np.uint64(bits - 1)] = True
    return np.packbits(held, bitorder="little").tobytes()


def least_difference(one: bytes, two: bytes) -> int:
    """Shingles that two sets differ in, at least: each bit that only one of them has is one."""
    short, long = sorted((np.frombuffer(x, dtype=np.uint8) for x in (one, two)), key=len)
    return int(np.bitwise_count(short ^ np.bitwise_or.reduce(long.reshape(-1, len(short)), axis=0)).sum())


def _distinct_texts(width: int):
    """One text for each set that a task meets, with the set's size and bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for lo, hi, data, offsets in text_groups(batch.column(0)):
                sets, counts = shingle_sets(data, offsets, width)
                keys, ends = set_keys(sets, counts).tolist(), np.cumsum(counts)
                fresh = []
                for k, key in enumerate(keys):
                    if counts[k] and key not in seen:
                        seen.add(key)
                        fresh.append(k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([keys[k] for k in fresh], pa.int64()), batch.column(0)[lo:hi].take(pa.array(fresh, pa.int64())),
                     pa.array([int(counts[k]) for k in fresh], pa.int64()),
                     pa.array([bit_set(sets[ends[k] - counts[k]:ends[k]]) for k in fresh], pa.binary())],
                    names=["node", "text", "size", "bits"])
    return run


def _may_link(percent: int):
    """Keep pairs whose bits don't rule out that they are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("a_size").to_numpy() + batch.column("b_size").to_numpy()
            differ = [least_difference(a.as_py(), b.as_py()) for a, b in zip(batch.column("a_bits"), batch.column("b_bits"))]
            near = (100 + percent) * np.array(differ, dtype=np.int64) <= (100 - percent) * sizes
            yield batch.select(["a", "b"]).filter(pa.array(near))
    return run


def _linked(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last = "", np.zeros(0, np.uint64)
            good = []
            b_text = batch.column(3)
            for lo, hi, data, offsets in text_groups(batch.column(2)):
                sets, counts = shingle_sets(data, offsets, width)
                ends = np.cumsum(counts)
                for k in range(lo, hi):
                    text = b_text[k].as_py()
                    if text != last[0]:
                        raw = np.frombuffer(text.encode(), dtype=np.uint8)
                        last = text, shingle_sets(raw, np.array([0, len(raw)]), width)[0]
                    one, two = sets[ends[k - lo] - counts[k - lo]:ends[k - lo]], last[1]
                    place = np.minimum(np.searchsorted(two, one), max(len(two) - 1, 0))
                    both = int((two[place] == one).sum()) if len(two) else 0
                    good.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))
    return run


def _linked_within(width: int, percent: int):
    """Compare all texts of a group with each other.  Only links that connect
    texts for the first time leave the task, fewer than there are texts."""
    def run(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_pylist()
        parts = [shingle_sets(data, offsets, width)
                 for _, _, data, offsets in text_groups(group.column("text").combine_chunks())]
        counts = np.concatenate([c for _, c in parts])
        _, shingle = np.unique(np.concatenate([s for s, _ in parts]), return_inverse=True)
        ends = np.cumsum(counts)
        root, links = np.arange(len(nodes)), []
        here = np.zeros(int(shingle.max()) + 1, dtype=bool)
        for k in range(len(nodes) - 1):
            own = shingle[ends[k] - counts[k]:ends[k]]
            here[own] = True
            shared = np.add.reduceat(here[shingle[ends[k]:]], ends[k:-1] - ends[k], dtype=np.int64)
            here[own] = False
            near = 100 * shared >= percent * (counts[k] + counts[k + 1:] - shared)
            for j in (np.flatnonzero(near) + k + 1).tolist():
                if root[j] != root[k]:
                    links.append((nodes[k], nodes[j]))
                    root[root == root[j]] = root[k]
        a, b = zip(*links) if links else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
    return run


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           words: int = 4, percent: int = 85) -> DataFrame:
    """One row for each document with the class that its links lead to.

    Texts are compared by their distinct shingles of ``words`` words (with
    fewer words, the whole text is one shingle); two link when ``100 * shared
    >= percent * union``.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that a document reaches by links, its own
    included.  A null, empty or blank text has no shingles and no links.
    Repeated rows stay and share a class.  Other columns are not read.

    Equal sets count as one node from the start, so copies cost one row for
    each task.  Texts that share several signatures form families, which are
    compared in blocks of bounded size without listing their pairs; what shares
    a signature across families is compared pair by pair.  Nodes and shingles are
    64-bit hashes.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = plain.schema["doc_id"].dataType.simpleString()
    digests = stage(plain.mapInArrow(
        _digests(words), f"doc_id {id_type}, n_shingles long, node long"), "digests")
    common = common_shingles(plain.select("text"), digests.count(), words)
    by_signature = Window.partitionBy("signature")
    shared = stage(
        plain.select("text").mapInArrow(_signed(words, percent, common), "signature long, node long")
             .withColumn("centre", F.min("node").over(by_signature))
             .withColumn("most", F.max("node").over(by_signature))
             .withColumn("bucket", F.count(F.lit(1)).over(by_signature))
             .where("centre <> most").drop("most"), "signatures")

    # One text for each node that shares a signature.  Texts always go to their nodes,
    # so the plan is the same for all sizes.
    chosen = stage(shared.select("node").distinct(), "chosen")
    texts = stage(plain.select("text").mapInArrow(_distinct_texts(words), "node long, text string, size long, bits binary")
                       .join(chosen.hint("merge"), "node", "left_semi").dropDuplicates(["node"]), "texts")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs that link.  Bits, a few in a hundred of the texts' length, rule most others out."""
        def both(pairs: DataFrame, *columns: str) -> DataFrame:
            for end in ("a", "b"):
                pairs = pairs.join(texts.select(F.col("node").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in columns]), end)
            return pairs
        near = stage(both(pairs, "size", "bits").mapInArrow(_may_link(percent), "a long, b long"), "near")
        return stage(both(near, "text").select("a", "b", "a_text", "b_text")
                                       .mapInArrow(_linked(words, percent), "a long, b long"), "verified")

    # Families: a node goes with the first of its large buckets, and with the one
    # that comes first in most of its buckets.  So pairs across families come from
    # small buckets only, and are at most so many times the rows.
    stars = shared.where("node <> centre").groupBy(F.col("node").alias("a"), F.col("centre").alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.max("bucket").alias("bucket"))
    closest = stars.where(F.col("n") >= FAMILY_SHARES).groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b"))
    stars = stars.where(F.col("bucket") >= LARGE_BUCKET).select("a", "b").union(closest)
    families = connected_components(stars)
    sizes = families.join(texts.select("node", "size"), "node").groupBy("root").agg(
        F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cells = (texts.select("node", "text").join(families.join(sizes, "root"), "node").withColumn("one", block)
                  .withColumn("two", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                  .select("root", F.least("one", "two").alias("low"), F.greatest("one", "two").alias("high"), "node", "text"))
    within = stage(cells.groupBy("root", "low", "high").applyInArrow(_linked_within(words, percent), "a long, b long"),
                   "within")

    # Pairs of a bucket from different families.
    across = (shared.select("signature", "node").join(families, "node", "left")
                    .withColumn("root", F.coalesce("root", "node"))
                    .withColumn("least", F.min("root").over(by_signature))
                    .withColumn("most", F.max("root").over(by_signature))
                    .where("least <> most").select("signature", "node", "root"))
    across = stage(across, "across")
    other = across.select("signature", F.col("node").alias("b"), F.col("root").alias("b_root"))
    pairs = (across.withColumnRenamed("node", "a").join(other, "signature").where("root < b_root")
                   .select("a", "b").distinct())
    roots = connected_components(within.union(verified(pairs)))

    labelled = digests.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = labelled.where("root is not null").groupBy("root").agg(
        F.min("doc_id").alias("component_id"))
    return labelled.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
