"""Links between the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes, so they are merged like sorted lists:
a link joins two tokens whose bytes overlap, and where both end, a cut begins a
new group.  All documents of a batch are merged in lockstep, one link each per
step.  The links of a whole corpus tell which tokens correspond.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.staging import stage

# Tokens merged at once, tokens between the places where merging begins in a long
# document, and characters of one block of documents and of one part of a text.
MERGED_TOKENS, LANE_TOKENS, BLOCK_CHARS, PART_CHARS = 1_000_000, 512, 8_000_000, 100_000
# A single space between visible characters: no token of either kind spans it.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
# How byte-level tokenizers split a text, and white space that is too long for fast splitting.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{10000}")

# Rows of many MB: a task writes and reads a few of them at a time, not a hundred.
FEW_LARGE_ROWS = {"parquet.page.size.row.check.min": "1", "parquet.block.size": str(32 << 20)}

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _byte_of_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible
    Latin-1 characters for themselves, those from 256 on for the other bytes."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(others)}


class TokenBytes:
    """Both tokenizers, with the bytes that each of their tokens stands for."""

    def __init__(self, first: str, second: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer
        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True
        letters = _byte_of_letters()
        model = json.loads(self.first.to_str())["model"]
        ranks = {bytes(letters[c] for c in token): n for token, n in model["vocab"].items() if set(token) <= set(letters)}
        special = {t.content for t in self.first.get_added_tokens_decoder().values()}
        ranks = {token: n for token, n in ranks.items() if token.decode(errors="replace") not in special}
        # Its ids are in the order of its merges, so they serve as ranks.
        self.fast = Encoding(first, pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_file=second)
        self.b_bytes = [bytes([int(piece[1:-1], 16)]) if self.second.is_byte(n) else piece.replace("▁", " ").encode()
                        for n, piece in ((n, self.second.id_to_piece(n)) for n in range(self.second.get_piece_size()))]
        self.most = max(len(self.b_bytes), *ranks.values())
        self.a_size = np.zeros(1 + max(ranks.values()), dtype=np.int64)
        self.a_size[list(ranks.values())] = [len(token) for token in ranks]
        self.b_size = np.array([len(token) for token in self.b_bytes], dtype=np.int64)

    def parts(self, text: str) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of a text in both tokenizers, a long one in parts that end
        between words; none if its bytes don't come back."""
        found, at = [], 0
        while at < len(text):
            cut = BETWEEN_WORDS.search(text, at + PART_CHARS)
            part = text[at:cut.start() if cut else None]
            at = cut.end() if cut else len(text)
            spaced = " " + part
            a = (self.first.encode(spaced, add_special_tokens=False).ids if LONG_SPACE.search(spaced)
                 else self.fast.encode_ordinary(spaced))
            b = self.second.encode(part)
            if not self.fast.decode_bytes(a) == b"".join(map(self.b_bytes.__getitem__, b)) == spaced.encode():
                return []
            found.append((np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)))
        return found


_TOKENS: dict[tuple[str, str], TokenBytes] = {}


def merge_ends(a_end: np.ndarray, b_end: np.ndarray, a_first: np.ndarray):
    """Links and cuts of all documents at once.

    ``a_end`` and ``b_end`` are the byte offsets at which the tokens of all
    documents, one after the other, end; ``a_first`` are the first tokens of each.
    Long documents are merged from several places.  Every step links the current
    tokens of each document that isn't finished, then goes on in the sequence whose
    token ends first, or in both.  Returns the places of the linked tokens, and
    those of the tokens before a cut.
    """
    a = np.union1d(a_first, np.arange(0, len(a_end), LANE_TOKENS))
    stop = np.append(a[1:], len(a_end))
    b = np.searchsorted(b_end, np.where(a > 0, a_end[a - 1], 0), side="right")
    links, cuts = [], []
    while len(a):
        links.append((a, b))
        a_at, b_at = a_end[a], b_end[b]
        both = a_at == b_at
        cuts.append((a[both], b[both]))
        a, b = a + (a_at <= b_at), b + (b_at <= a_at)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return tuple(np.concatenate(x) for x in zip(*links)), tuple(np.concatenate(x) for x in zip(*cuts))


def _digits(most: int) -> tuple[np.ndarray, np.ndarray]:
    """Each number's decimal digits, right-aligned before a free place, and how many there are."""
    numbers = np.arange(most + 1)
    width = len(str(most))
    table = np.zeros((most + 1, width + 1), dtype=np.uint8)
    for k in range(width):
        table[:, width - 1 - k] = 48 + numbers // 10 ** k % 10
    return table, 1 + sum(numbers >= 10 ** k for k in range(1, width))


def group_texts(a_ids, b_ids, a_last, b_last, digits) -> tuple[np.ndarray, np.ndarray]:
    """The groups written as bytes ``a1,a2|b1;a3|b2,b3;``, and the bytes up to
    each token in the order of the text, 0 first.  ``a_last`` and ``b_last`` mark
    the tokens before a cut."""
    table, count = digits
    a_first, b_first = (np.concatenate([[0], np.flatnonzero(x) + 1]) for x in (a_last, b_last))
    group = lambda last: np.cumsum(last) - last
    a_place = np.arange(len(a_ids)) + b_first[group(a_last)]
    b_place = np.arange(len(b_ids)) + a_first[group(b_last) + 1]
    ids = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
    after = np.full(len(ids), ord(","), dtype=np.uint8)
    ids[a_place], ids[b_place] = a_ids, b_ids
    after[a_place[a_last]], after[b_place[b_last]] = ord("|"), ord(";")
    rows, sizes = table[ids], count[ids] + 1
    rows[:, -1] = after
    written = rows[np.arange(rows.shape[1]) >= rows.shape[1] - sizes[:, None]]
    return written, np.concatenate([[0], np.cumsum(sizes)])


class _Block:
    """Documents whose links share one list of distinct pairs of tokens."""

    def __init__(self, tokens: TokenBytes, digest: bool):
        self.tokens, self.digest = tokens, digest
        self.digits = _digits(tokens.most)
        self.counts: list[list[int]] = []
        self.texts: list = []
        self.found: list[np.ndarray] = []
        self.chars = 0
        self._begin()

    def _begin(self) -> None:
        self.owner, self.a, self.b, self.held = [], [], [], 0

    def add(self, text: str) -> None:
        self.chars += len(text)
        k = len(self.counts)
        self.counts.append([0, 0, 0, 0])
        self.texts.append(None)
        for a, b in self.tokens.parts(text):
            self.owner.append(k)
            self.a.append(a)
            self.b.append(b)
            self.held += len(a)
            if self.held >= MERGED_TOKENS:
                self._merge()

    def _merge(self) -> None:
        if not self.owner:
            return
        a_ids, b_ids = map(np.concatenate, (self.a, self.b))
        a_stop, b_stop = (np.cumsum([len(x) for x in parts]) for parts in (self.a, self.b))
        (a, b), cuts = merge_ends(np.cumsum(self.tokens.a_size[a_ids]), np.cumsum(self.tokens.b_size[b_ids]),
                                  np.append(0, a_stop[:-1]))
        a_last, b_last = np.zeros(len(a_ids), dtype=bool), np.zeros(len(b_ids), dtype=bool)
        a_last[cuts[0]], b_last[cuts[1]] = True, True
        part = np.repeat(np.arange(len(a_stop)), np.diff(a_stop, prepend=0))
        owner = np.array(self.owner)
        links, groups = np.bincount(part[a], minlength=len(owner)), np.bincount(part[cuts[0]], minlength=len(owner))
        text, upto = group_texts(a_ids, b_ids, a_last, b_last, self.digits)
        stops = upto[a_stop + b_stop]
        for n, k in enumerate(self.owner):
            own = (len(self.a[n]), len(self.b[n]), int(groups[n]), int(links[n]))
            self.counts[k] = [x + y for x, y in zip(self.counts[k], own)]
            self._write(k, text[stops[n - 1] if n else 0:stops[n] - 1].tobytes())
        pairs, which = np.unique(a_ids[a] << 32 | b_ids[b], return_inverse=True)
        once, times = np.unique(owner[part[a]] * len(pairs) + which, return_counts=True)
        self.found.append(np.stack([once // len(pairs), pairs[once % len(pairs)], times]))
        self._begin()

    def _write(self, k: int, text: bytes) -> None:
        if self.texts[k] is None:
            self.texts[k] = hashlib.sha256(text) if self.digest else [text]
        elif self.digest:
            self.texts[k].update(b";" + text)
        else:
            self.texts[k].append(text)

    def row(self, doc_ids: pa.Array) -> pa.RecordBatch:
        """The block as one row: lists over its documents, over its distinct pairs,
        and over each document's own pairs in turn."""
        self._merge()
        owner, pair, times = np.concatenate(self.found, axis=1) if self.found else np.zeros((3, 0), dtype=np.int64)
        order = np.argsort(owner, kind="stable")
        pairs, place = np.unique(pair[order], return_inverse=True)
        links = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(links, place, times[order])
        shown = ["" if x is None else x.hexdigest() if self.digest else b";".join(x).decode() for x in self.texts]
        lists = [doc_ids, *(pa.array(x, pa.int64()) for x in zip(*self.counts)), pa.array(shown, pa.string()),
                 pa.array(np.bincount(owner, minlength=len(shown)), pa.int64()), pa.array(pairs), pa.array(links),
                 pa.array(place, pa.int32()), pa.array(times[order])]
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().hex]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists)],
            names=["block", "doc_id", *COUNTS, "groups", "own", "pair", "links", "place", "times"])


def _blocks(first: str, second: str, digest: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first, second) not in _TOKENS:
            _TOKENS[first, second] = TokenBytes(first, second)
        for batch in batches:
            block, began = _Block(_TOKENS[first, second], digest), 0
            for n, text in enumerate(batch.column(1), 1):
                block.add(text.as_py() or "")
                if block.chars >= BLOCK_CHARS or n == batch.num_rows:
                    yield block.row(batch.column(0).slice(began, n - began))
                    block, began = _Block(_TOKENS[first, second], digest), n
    return run


def _totals(blocks: pa.Table, found: pa.Table) -> pa.Table:
    """The documents of one block, with the corpus-wide counts of their links."""
    flat = lambda name: blocks.column(name).combine_chunks().flatten()
    order = np.argsort(found.column("at").to_numpy())
    count, best = (found.column(name).to_numpy()[order] for name in ("count", "best"))
    place, times = flat("place").to_numpy(), flat("times").to_numpy()
    stops = np.concatenate([[0], np.cumsum(flat("own").to_numpy())])
    per_document = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[stops])
    return pa.table([flat("doc_id"), *map(flat, COUNTS), pa.array(per_document(times * best[place])),
                     pa.array(per_document(times * count[place])), flat("groups")],
                    names=["doc_id", *COUNTS, "n_best", "count_sum", "groups"])


def link_tokens(docs: DataFrame, first: str | None = None, second: str | None = None, doc_id: str = "doc_id",
                text: str = "text", digest: bool = False) -> DataFrame:
    """Link the tokens of two tokenizers over all documents.

    ``first`` is the path of a byte-level tokenizer file, applied to a space and
    the text, ``second`` that of a SentencePiece model that adds the space itself;
    every executor reads both.  By default they are ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.

    Returns one row per row of ``docs``: ``doc_id``; the tokens ``n_a`` and ``n_b``,
    ``n_groups`` and ``n_links``; ``n_best``, the links whose pair of ids is linked
    more often in the corpus than the second id is with any other, ties included;
    ``count_sum``, the sum of these corpus-wide counts over the links; and
    ``groups``, the ids like ``a1,a2|b1;a3|b2,b3``, or with ``digest`` the SHA-256 of
    that text.  Texts that are null, empty or not given back byte by byte have no
    tokens: zeros and an empty text.  Repeated rows count as often as they come.

    Tasks write blocks of documents whose links refer to the block's own list of
    distinct pairs.  Only these lists are shuffled to be counted, not every link.
    """
    folder = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    first, second = first or folder("byte_bpe_50k.json"), second or folder("piece_bpe_32k.model")
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = plain.schema["doc_id"].dataType.simpleString()
    of_documents = ", ".join(f"{name} array<long>" for name in COUNTS)
    blocks = stage(plain.mapInArrow(
        _blocks(first, second, digest),
        f"block string, doc_id array<{kind}>, {of_documents}, groups array<string>, own array<long>, "
        "pair array<long>, links array<long>, place array<int>, times array<long>"), "token-links", **FEW_LARGE_ROWS)
    pairs = blocks.select(F.col("block").alias("of"), F.posexplode(F.arrays_zip("pair", "links")).alias("at", "x")).select(
        "of", "at", "x.pair", "x.links")
    counts = stage(pairs.groupBy("pair").agg(F.sum("links").alias("count")), "token-pairs").withColumn(
        "b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    known = counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    return blocks.groupBy("block").cogroup(pairs.join(known, "pair").groupBy("of")).applyInArrow(
        _totals, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
