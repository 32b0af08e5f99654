"""Packing: exact token round trips, gapless sequences, and how full they are."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from cellar.llm.packing import pack_documents, plan_sequences

ODD_TEXTS = ["", None, "  ", "Hello, WORLD. it's 3.5%!", "a b c\x1cd", "ΟΔΟΣ İstanbul Åse", "...,, .",
             "été naïve", "漢字 かな", "x" * 3000, "word " * 9000, "same text", "same text",
             "<|endoftext|> is text,", "don't. we'll, O'Neil's"]


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_all_tokens_without_gaps(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    rows = pack_documents(docs, tokenizer_path(), capacity=512).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for k, text in enumerate(ODD_TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        expected = [(n, at, len(ids[at:at + 512]), zlib.crc32(ids[at:at + 512].tobytes()))
                    for n, at in enumerate(range(0, len(ids), 512))]
        assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == k) == expected
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512


def test_plan_uses_every_length_once():
    rng = random.Random(1)
    for capacity, most in ((10, 10), (64, 30), (512, 512), (4096, 900)):
        counts = {rng.randint(1, most): rng.randint(1, 50) for _ in range(60)}
        used, places = {}, {}
        for length, first, n, copies, sequence, offset in plan_sequences(counts, capacity):
            assert first == used.get(length, 0) and n % copies == 0
            used[length] = first + n
            for k in range(n):
                places.setdefault(sequence + k // copies, []).append((offset + k % copies * length, length))
        assert used == counts
        total = sum(length * n for length, n in counts.items())
        for row in places.values():
            end = 0
            for offset, length in sorted(row):
                assert offset == end
                end += length
            assert end <= capacity
        assert len(places) <= total / capacity * 1.06 + 2


def test_two_documents_replace_one_that_leaves_a_gap():
    # 6 + 3 leaves 1 free; 2 + 2 in place of the 3 fill the sequence.
    plan = plan_sequences({6: 1, 3: 1, 2: 2}, 10)
    assert {length for length, _, _, _, sequence, _ in plan if sequence == 0} == {6, 2}


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path()).collect() == []
