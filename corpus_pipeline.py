"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the data folder, and returns a DataFrame.  ``run`` writes every result under
the session's shared folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm import line_dedup, mixing, ngram_join, packing, toxicity
from cellar.llm.queries import TOXIC_SAMPLE
from cellar.llm.staging import stage
from cellar.sources.tables import read_table


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` brought up to date."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the toxicity grammar doesn't reject."""
    labels = read_table(spark, data_dir, "labels")
    terms = toxicity.learn_terms(toxicity.training_sample(docs, labels, F.lit(True), TOXIC_SAMPLE))
    return toxicity.score_toxicity(docs, terms).where("predicted = 0").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document has already."""
    return _with_length(line_dedup.drop_repeated_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies.
    Documents that share an id are told apart by their texts."""
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash")))
    classes = ngram_join.near_duplicate_classes(keyed, "_key", words=5, percent=80)
    copies = stage(classes.where("n_shingles > 0").groupBy(F.col("doc_id").alias("_key")).agg(
        F.max(F.col("component_id") != F.col("doc_id")).alias("copy"), F.count(F.lit(1)).alias("n"))
        .where("copy or n > 1"), "copies")
    # Of identical rows that are first in their class, one stays.
    first = keyed.join(copies.where("not copy"), "_key", "left_semi").dropDuplicates(["_key"])
    return keyed.join(copies, "_key", "left_anti").unionByName(first).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until their sources have their target weights."""
    sized = docs.withColumn("_size", mixing.word_count(F.col("text")))
    return _with_length(mixing.taken_texts(mixing.mix_sources(sized, size="_size"), size="_size"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
