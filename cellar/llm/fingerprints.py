"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash of the last bytes decides where a text is cut, so the cuts move
with the content.  Every chunk adds one letter to the fingerprint, and two
fingerprints are compared by edit distance where their block sizes agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.staging import stage

LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
LONGEST = 64
SHORTEST = 12
SEGMENT = 1 << 22
WINDOW = 8
# Fingerprints without a common run of this many letters are unrelated.
COMMON_RUN = 4


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


_CODES = _mix(np.arange(1, 257, dtype=np.uint32))
_K = [np.uint32(pow(0x9E3779B1, n, 1 << 32)) for n in (1, 2, 4)]


def _rolling(data: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Hash of the eight bytes that end at each byte of ``data``."""
    x = _CODES[np.concatenate([before, data])]
    for step, k in zip((1, 2, 4), _K):
        x = x[step:] + k * x[:-step]
    return _mix(x)


def fingerprint(data: bytes) -> str:
    """``block:chunks:chunks at twice the block`` of a text's bytes.

    The block is the expected chunk length, a power of two that gives about 32
    to 64 letters.  It is halved while a repetitive text gives under 12.  Of a run
    of equal chunks three count, and what follows the 63rd chunk is the last one.
    """
    size = len(data)
    if not size:
        return "1::"
    raw = np.frombuffer(data, dtype=np.uint8)
    before = np.zeros(WINDOW - 1, dtype=np.uint8)
    block = 1 << max(0, (size - 1) // LONGEST).bit_length()
    steps = [1 << b for b in range(block.bit_length() + 1)]
    cuts: dict[int, list[np.ndarray]] = {step: [] for step in steps}
    total = np.uint32(0)
    counts = dict.fromkeys(steps, 0)
    for at in range(0, size, SEGMENT):
        rolled = _rolling(raw[at:at + SEGMENT], before)
        before = raw[max(0, at + SEGMENT - WINDOW + 1):at + SEGMENT]
        sums = np.cumsum(_mix(rolled + np.uint32(1)), dtype=np.uint32) + total
        total = sums[-1]
        for step in reversed(steps):
            if size <= SEGMENT and step < block and counts[step * 2] >= SHORTEST:
                break  # smaller blocks are not needed
            hit = np.flatnonzero((rolled & np.uint32(step - 1)) == step - 1)
            cuts[step].append(sums[hit])
            counts[step] += len(hit)
    while block > 1 and counts[block] < SHORTEST:
        block //= 2
    return f"{block}:{_letters(cuts[block], total)}:{_letters(cuts[block * 2], total)}"


def _letters(ends: list[np.ndarray], total: np.uint32) -> str:
    marks = np.concatenate([np.zeros(1, np.uint32), *ends, [total]]).astype(np.uint32)
    chunks = np.diff(marks)
    if len(chunks) > 1 and chunks[-1] == 0:
        chunks = chunks[:-1]
    if len(chunks) > 3:
        same = chunks[1:] == chunks[:-1]
        chunks = chunks[np.concatenate([[True] * 3, ~(same[:-2] & same[1:-1] & same[2:])])]
    if len(chunks) > LONGEST:
        chunks = np.append(chunks[:LONGEST - 1], chunks[LONGEST - 1:].sum(dtype=np.uint32))
    return LETTERS[_mix(chunks) >> np.uint32(26)].tobytes().decode()


def _common(one: str, two: str) -> float:
    """Share of letters that the shortest edit by insertions and deletions keeps."""
    if one == two:
        return 1.0
    run = min(COMMON_RUN, max(2, min(len(one), len(two)) // 3))
    if not {one[k:k + run] for k in range(len(one) - run + 1)} & {
            two[k:k + run] for k in range(len(two) - run + 1)}:
        return 0.0
    places: dict[str, int] = {}
    for k, letter in enumerate(one):
        places[letter] = places.get(letter, 0) | 1 << k
    free = full = (1 << len(one)) - 1
    for letter in two:  # one bit for each letter of `one` outside the longest common subsequence
        hit = free & places.get(letter, 0)
        free = (free + hit | free - hit) & full
    return 2 * (len(one) - free.bit_count()) / (len(one) + len(two))


def likeness(one: str, two: str) -> float:
    """How alike two fingerprints are, from 0 to 1; 0 if their blocks differ
    by more than a factor of two."""
    if one == two:
        return 1.0
    a, a1, a2 = one.split(":")
    b, b1, b2 = two.split(":")
    a, b = int(a), int(b)
    if a == b:
        return max(_common(a1, b1), _common(a2, b2))
    if a == 2 * b:
        return _common(a1, b2)
    return _common(a2, b1) if b == 2 * a else 0.0


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _described(text: str, own: str, following: str, following_print: str) -> tuple:
    changed = edited_text(text, following).encode()
    changed_print = fingerprint(changed)
    return (len(text), hashlib.sha256(changed).hexdigest(), own, changed_print,
            likeness(own, changed_print), likeness(own, following_print))


_RESULT = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")
_TYPES = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
_NAMES = [x.split()[0] for x in _RESULT.split(", ")]


def _along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Describe each text with the one after it.  The first and the last text
    of the partition are passed on, for their neighbours are elsewhere."""
    part = TaskContext.get().partitionId()
    kind, last = pa.int64(), None

    def edge(ids: pa.Array, text: str, which: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [ids, *(pa.nulls(1, t) for t in _TYPES), pa.array([part], pa.int32()), pa.array([which]),
             pa.array([text])], names=["doc_id", *_NAMES, "part", "edge", "text"])

    for batch in batches:
        kind, rows, ids = batch.schema.field(0).type, [], []
        for k in range(batch.num_rows):
            text = batch.column(1)[k].as_py() or ""
            now = batch.column(0)[k], text, fingerprint(text.encode())
            if last is None:
                yield edge(pa.array([now[0].as_py()], kind), text, "first")
            else:
                ids.append(last[0].as_py())
                rows.append(_described(*last[1:], *now[1:]))
            last = now
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, kind), *(pa.array(x, t) for x, t in zip(zip(*rows), _TYPES)),
                 pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.string()),
                 pa.nulls(len(rows), pa.string())], names=["doc_id", *_NAMES, "part", "edge", "text"])
    if last is not None:
        yield edge(pa.array([last[0].as_py()], kind), last[1], "last")


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_described(a, fingerprint(a.encode()), b, fingerprint(b.encode()))
                for a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, t) for x, t in zip(zip(*rows), _TYPES))],
                names=["doc_id", *_NAMES])


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every whole text, and see how the fingerprint bears an edit.

    The edit replaces a text's last half by as many characters from the start
    of the next text, in descending order of ids; after the last comes the
    first.  Returns one row for each document: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the
    likeness of the fingerprint to the edited text's (``near_edited``) and to
    the next text's (``near_next``).  A null text counts as empty, a null id
    comes last, rows of one id are ordered by text, and a single document
    follows itself.  Other columns are not read.

    The texts are sorted across partitions once.  Where a partition ends, the
    neighbours are joined afterwards: two texts for each partition.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    kind = plain.schema["doc_id"].dataType.simpleString()
    order = F.col("doc_id").desc_nulls_last()
    found = stage(plain.repartitionByRange(order).sortWithinPartitions(order, "text").mapInArrow(
        _along, f"doc_id {kind}, {_RESULT}, part int, edge string, text string"), "fingerprints")
    inner = found.where("edge is null").select("doc_id", *_NAMES)
    firsts = found.where("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("next_text"))
    parts = found.where("edge = 'first'").select("part")
    following = parts.select("part", F.coalesce(
        F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy())).alias("next_part"))
    ends = (found.where("edge = 'last'").select("part", "doc_id", "text").join(following, "part")
                 .join(firsts, "next_part").select("doc_id", "text", "next_text"))
    return inner.unionByName(ends.mapInArrow(_across, f"doc_id {kind}, {_RESULT}"))
