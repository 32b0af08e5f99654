"""Best-fit packing of tokenized documents into sequences of bounded length.

Only lengths decide how documents fit together, and there are at most as many
lengths as a sequence has tokens.  So the packing is planned on the counts of
each length, and Spark then gives every document a place in the plan.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.staging import stage

# Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 600_000


class WordIds(dict):
    """Token ids of words between spaces, as little-endian 32-bit bytes.

    Valid for tokenizers that never join characters across white space.  Words
    of lower-case letters go straight to the model; others to the whole
    tokenizer, after a full stop or comma at the end is split off.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _ByteLetters()

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in (".", ",") and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isalpha() and word == word.lower() and unicodedata.is_normalized("NFC", word):
            found = self.tokenizer.model.tokenize(word.translate(self.letters))
            ids = np.array([t.id for t in found], dtype="<u4").tobytes()
        elif word.isascii() and word.isalpha():
            ids = self[word.lower()]
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        self[word] = ids
        return ids


class _ByteLetters(dict):
    """The letters by which byte-level models spell each character."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel
        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        self[code] = "".join(piece for piece, _ in spelled)
        return self[code]


_WORDS: dict[str, WordIds] = {}


def _ids_of(path: str) -> WordIds:
    """The worker's word table, begun anew when it is full."""
    if path not in _WORDS or len(_WORDS[path]) > REMEMBERED_WORDS:
        _WORDS[path] = WordIds(path)
    return _WORDS[path]


def _cut(path: str, capacity: int, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()
    step = 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = [[], [], [], [], []]
            for k, value in enumerate(batch.column(1)):
                words = _ids_of(path)
                text = (value.as_py() or "").replace("\n", " ")
                ids = b"".join(map(words.__getitem__, text.split(" "))) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    for column, x in zip(rows, (k, piece, at // 4, len(part) // 4, zlib.crc32(part))):
                        column.append(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows[0], pa.int64())), pa.array(rows[1], pa.int32()),
                 *(pa.array(x, pa.int64()) for x in rows[2:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def token_pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                 capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize documents and cut those over ``capacity`` tokens.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Returns ``doc_id, piece, start, length, ids_crc32``.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = plain.schema["doc_id"].dataType.simpleString()
    return plain.mapInArrow(_cut(tokenizer, capacity, end_id),
                            f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-two-fit on counts of lengths.

    A sequence starts with the longest length left and takes the longest that
    still fits until none does.  Then its shortest document makes way for two
    that fill the gap better, if there are such.  The same filling is used as
    often as the counts allow.  Returns runs of places: length, first rank
    among the documents of this length, places, copies in a sequence, first
    sequence, offset.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    rank = np.zeros(capacity + 1, dtype=np.int64)
    runs, sequence = [], 0
    while True:
        lengths = np.flatnonzero(left)
        if not len(lengths):
            return runs
        used = {int(lengths[-1]): 1}
        gap = capacity - int(lengths[-1])
        below = int(np.searchsorted(lengths, gap, side="right"))
        while below:
            length = int(lengths[below - 1])
            fit = min(gap // length, int(left[length]) - used.get(length, 0))
            if fit > 0:
                used[length] = used.get(length, 0) + fit
                gap -= fit * length
            below = min(below - 1, int(np.searchsorted(lengths, gap, side="right")))
        shortest = min(used)
        if gap and sum(used.values()) > 1:
            spare = left[lengths].copy()
            for length, n in used.items():
                spare[np.searchsorted(lengths, length)] -= n
            free = lengths[spare > 0]
            room = gap + shortest
            one = free[free < room]
            at = np.searchsorted(free, room - one, side="right") - 1
            one, two = one[at >= 0], free[at[at >= 0]]
            twice = one == two
            single = np.isin(one, lengths[spare == 1])
            total = np.where(twice & single, 0, one + two)
            if len(total) and total.max() > shortest:
                best = int(total.argmax())
                used[shortest] -= 1
                for length in (int(one[best]), int(two[best])):
                    used[length] = used.get(length, 0) + 1
        used = {length: n for length, n in used.items() if n}
        times = min(int(left[length]) // n for length, n in used.items())
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            runs.append((length, int(rank[length]), times * n, n, sequence, offset))
            offset += n * length
            rank[length] += times * n
            left[length] -= times * n
        sequence += times


def pack(pieces: DataFrame, capacity: int = 4096, ranked_rows: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``.

    Needs ``doc_id`` and ``piece`` to order rows of equal length.  The plan has
    at most a few runs for each length, whatever the number of rows, so it is
    made on the driver and broadcast.  Rows of one length are numbered in
    slices of about ``ranked_rows``, so a common length is no task of its own.
    """
    staged = stage(pieces, "pieces")
    counts = {r[0]: r[1] for r in staged.groupBy("length").count().collect()}
    slices = 1 + sum(counts.values()) // ranked_rows
    sliced = staged.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    earlier = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    ahead = sliced.groupBy("length", "_slice").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_ahead", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    within = Window.partitionBy("length", "_slice").orderBy("doc_id", "piece")
    ranked = sliced.withColumn("_place", F.row_number().over(within) - 1).join(
        ahead, ["length", "_slice"]).withColumn("_rank", F.col("_place") + F.col("_ahead"))
    plan = pieces.sparkSession.createDataFrame(
        plan_sequences(counts, capacity),
        "_length long, _first long, _places long, _copies long, _sequence long, _offset long")
    nth = F.col("_rank") - F.col("_first")
    placed = ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (nth >= 0)
                         & (nth < F.col("_places")))
    return placed.select(
        *pieces.columns, (F.col("_sequence") + F.floor(nth / F.col("_copies"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_copies") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096,
                   end_id: int = 1) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and pack the pieces into sequences.

    ``tokenizer`` is the path of a tokenizer file, which every executor reads;
    by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    Repeated rows are packed as often as they come; no documents give no rows.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path, capacity=capacity, end_id=end_id), capacity)
