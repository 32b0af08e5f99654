"""The corpus operators applied to the tables of a data folder.

Each function takes a session and a folder with ``documents``, ``labels``,
``pages`` or ``embeddings``, and reads the whole table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm import (codebooks, fingerprints, html_text, licenses, line_dedup, mixing, ngram_join, packing,
                        surrogates, token_links, topk, toxicity, url_filter)
from cellar.llm.staging import stage
from cellar.sources.tables import read_table

# Toxic texts that the words of the toxicity grammar are learned from, at most.
TOXIC_SAMPLE = 3_000

# Sites that the corpus leaves out, and the parts of them that it takes.
URL_RULES = "VALUES ('net/', 'block'), ('example.net/en/', 'allow'), ('example.com/de/', 'block'), ('org/fr/', 'allow')"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return ngram_join.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how well they recognize an edited text."""
    return fingerprints.fingerprint_documents(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from each document."""
    docs = read_table(spark, data_dir, "documents")
    sized = stage(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "documents-sized")
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents.  A fifth of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    terms = toxicity.learn_terms(toxicity.training_sample(
        docs, read_table(spark, data_dir, "labels"), ~held_out, TOXIC_SAMPLE))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), terms).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_pages(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each without the runs of lines that came before."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def documents_with_surrogates(spark: SparkSession, data_dir: str, key: str = "documents") -> DataFrame:
    """All documents with stand-ins for personal data.  Keep ``key`` secret where
    the original data must not be found by trying."""
    return surrogates.replace_entities(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 4096."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth id."""
    return topk.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def linked_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer correspond in all documents."""
    linked = token_links.link_tokens(read_table(spark, data_dir, "documents"), digest=True)
    return linked.withColumnRenamed("groups", "groups_sha256")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors as codes of four bytes, with the error that this makes for them and their label."""
    codes, books = codebooks.encode_vectors(read_table(spark, data_dir, "embeddings"), keep=["label"])
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = codes.select("vec_id", "label", codebooks.code_text(F.col("code")).alias("code"),
                         F.aggregate("distance", F.lit(0).cast("long"), lambda x, y: x + y).alias("error"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the corpus takes each page, by the rules for its URL."""
    rules = spark.sql(f"SELECT * FROM {URL_RULES} AS rules(rule, verdict)")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), rules)


JUDGED_URLS_SQL = f"""
WITH parts AS (SELECT page_id, CASE WHEN contains(url, '://') THEN
    regexp_extract(substr(url, strpos(url, '://') + 3), '^[^?#]*') ELSE '' END AS plain FROM pages),
urls AS (SELECT page_id, translate(regexp_extract(plain, '^[^/]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    AS host, substr(plain, length(regexp_extract(plain, '^[^/]*')) + 1) AS path FROM parts),
fits AS (SELECT page_id, arg_max(rule, length(rule)) AS rule, arg_max(verdict, length(rule)) AS verdict
    FROM urls JOIN ({URL_RULES}) AS rules(rule, verdict)
    ON ends_with('.' || host, '.' || split_part(rule, '/', 1)) AND starts_with(path, substr(rule, strpos(rule, '/')))
    GROUP BY page_id)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM urls LEFT JOIN fits USING (page_id)"""
