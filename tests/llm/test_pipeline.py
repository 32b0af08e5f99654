"""The corpus pipeline from documents to sequences."""

from pyspark.sql import functions as F

import corpus_pipeline
from cellar.llm.staging import stage


def test_stages_in_order(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    # Made up: two near copies without a common line, which only the n-gram join can find.
    words = [f"word{k}" for k in range(200)]
    near = [(10 ** 9 + n, " ".join([*words[:99 + n], "changed", *words[100 + n:]])) for n in range(2)]
    docs = docs.unionByName(spark.createDataFrame(near, "doc_id long, text string").withColumn(
        "n_chars", F.length("text").cast("long")), allowMissingColumns=True)
    columns, sizes = docs.columns, [docs.count()]
    for name, apply in corpus_pipeline.STAGES:
        docs = stage(apply(spark, docs, sf001), "test")
        sizes.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
            assert docs.where("n_chars <> length(text)").isEmpty()
    toxic, lines, copies = sizes[1:4]
    assert sizes[0] > toxic == lines > copies > 0
    full = docs.groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    assert full.max() <= 4096 and full.mean() > 0.9 * 4096


def test_near_copies_with_repeated_ids(spark):
    text = " ".join(f"word{k}" for k in range(80))
    rows = [(1, text), (1, text), (2, f"{text} more"), (2, "another text with words of its own"), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[0], *rows[3:]], key=str)


def test_no_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, apply in corpus_pipeline.STAGES:
        docs = stage(apply(spark, docs, sf001), "test")
    assert docs.isEmpty()
