"""Links of tokens against a plain merge of each text."""

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cellar.llm import token_links
from cellar.llm.staging import stage
from cellar.llm.token_links import FEW_LARGE_ROWS, link_tokens

FOLDER = os.environ["TOKENIZER_DIR"]


def plain_links(texts):
    """Counts, links and groups of every text, by comparing all byte ranges."""
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    letter = token_links._byte_of_letters()
    out, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(letter[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            out.append(([], [], [], []))
            continue
        a_end, b_end = (np.cumsum([len(x) for x in y]).tolist() for y in (a_bytes, b_bytes))
        links = [(i, j) for i in range(len(a)) for j in range(len(b))
                 if a_end[i] > b_end[j] - len(b_bytes[j]) and b_end[j] > a_end[i] - len(a_bytes[i])]
        groups, start = [], 0
        for end in sorted(set(a_end) & set(b_end)):
            groups.append(",".join(str(t) for t, e in zip(a, a_end) if start < e <= end) + "|"
                          + ",".join(str(t) for t, e in zip(b, b_end) if start < e <= end))
            start = end
        pairs = [(a[i], b[j]) for i, j in links]
        counts.update(pairs)
        out.append((a, b, groups, pairs))
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    return [(len(a), len(b), len(groups), len(pairs), sum(counts[p] == most[p[1]] for p in pairs),
             sum(counts[p] for p in pairs), ";".join(groups)) for a, b, groups, pairs in out]


# Made up: plain prose, odd spaces, special tokens as text, characters that both spell in bytes.
TEXTS = ["The tokenizer splits unbelievable words differently.", None, "", " ", "  two  spaces \n\n and\tlines \r\n",
         "<|endoftext|> and <s> </s> <0x0A> are plain text", "naïve café, 東京 🙂​\x00 fin", "a ▁ b", "Straße 123,456.78!!",
         "x" * 300, "a" + " " * 12_000 + "b", "The tokenizer splits unbelievable words differently.", "antidisestablishmentarianism " * 40]


@pytest.mark.parametrize("small", [False, True])
def test_links_equal_a_plain_merge(spark, monkeypatch, small):
    # Workers read these sizes from the module, so the small ones go in by calling it here.
    rows = [(n, text, "x") for n, text in enumerate(TEXTS)]
    expected = plain_links(TEXTS)
    if small:
        for name, value in {"PART_CHARS": 10, "MERGED_TOKENS": 20, "LANE_TOKENS": 3}.items():
            monkeypatch.setattr(token_links, name, value)
        tokens = token_links.TokenBytes(os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model"))
        block = token_links._Block(tokens, False)
        for text in TEXTS:
            block.add(text or "")
        row = block.row(token_links.pa.array(range(len(TEXTS)))).to_pydict()
        assert list(zip(*(row[c][0] for c in [*token_links.COUNTS, "groups"]))) == [(*e[:4], e[6]) for e in expected]
        return
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string").repartition(3)
    found = {r[0]: tuple(r[1:]) for r in link_tokens(docs).collect()}
    assert [found[n] for n in range(len(TEXTS))] == expected
    hashed = {r["doc_id"]: r["groups"] for r in link_tokens(docs, digest=True).collect()}
    assert [hashed[n] for n in range(len(TEXTS))] == [e[6] and hashlib.sha256(e[6].encode()).hexdigest() for e in expected]


def test_no_documents_and_repeated_or_null_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (7, "one two"), (7, "one two")], "doc_id int, text string")
    rows = link_tokens(docs).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == ["7", "7", "None"]
    assert {(r["n_links"], r["n_best"], r["count_sum"]) for r in rows} == {(2, 2, 6)}
    assert link_tokens(docs.where(F.lit(False))).collect() == []


def test_large_rows_are_written_a_few_at_a_time(spark):
    """Writers and readers hold a whole row group in memory, which had at least 100 rows."""
    large = spark.range(0, 12, 1, 1).selectExpr("transform(sequence(1, 1000000), i -> xxhash64(i, id)) AS x")
    path, = stage(large, "large-rows", **FEW_LARGE_ROWS).inputFiles()
    assert pq.ParquetFile(path.removeprefix("file://")).metadata.num_row_groups >= 3
