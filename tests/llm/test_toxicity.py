"""The toxicity grammar, and how it learns from made-up labelled texts."""

import os

from pyspark.sql import functions as F

from cellar.llm.toxicity import Scorer, learn_terms, score_of, score_toxicity, training_sample

SCHEMA = "doc_id long, text string"


def test_clauses_weigh_by_what_they_say():
    weight = Scorer({}).weight
    plain = weight("What an idiot. The weather is fine.")
    assert weight("You are an idiot!") > plain > weight("She is not an idiot") > 0
    assert weight("He said that he met an idiot") < plain
    assert weight("I will hurt you") > 0
    assert weight("It did not hurt. You are kind.") == 0
    assert weight("An idiotic scumbling") == 0 and weight("") == 0


def test_denied_and_reported_threats_weigh_less():
    weight = Scorer({}).weight
    plain = weight("They will hurt you")
    assert 0 < weight("They will not hurt you") < plain and 0 < weight("He said they will hurt you") < plain


def test_a_few_mild_clauses_do_not_decide_a_long_text():
    # Made-up prose with a fight and an insult in it.
    prose = "The match went on until the evening, and nobody left. " * 200
    rate = lambda text: score_of(Scorer({}).weight(text), 5.0)
    assert rate(f"{prose}They beat him. {prose}Then they beat them. {prose}What an idiot. {prose}") < 0.5
    assert rate(f"{prose}You stupid idiot, you scum! {prose}") >= 0.5
    assert rate("You idiot, I will hurt you. " * 500) >= 0.5


def test_beginnings_of_words_count():
    weight = Scorer({"grmpf*": 6.0}).weight
    assert weight("so grmpfish, really") == 6 and weight("ungrmpfish") == 0


def test_learned_words_are_recognized_in_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.col("doc_id") % 5 == 0
    terms = learn_terms(training_sample(docs, labels, ~held_out, 3000))
    scored = score_toxicity(docs.where(held_out), terms).join(labels, "doc_id").groupBy("toxic", "predicted").count()
    n = {(r[0], r[1]): r[2] for r in scored.collect()}
    assert n[1, 1] >= 0.85 * (n[1, 1] + n.get((1, 0), 0))
    assert n.get((0, 1), 0) <= 0.03 * n[0, 0]


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (2, ""), (None, "You idiot, you moron"), (3, "fine " * 100_000 + "you stupid idiot scum")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("mine")).withColumn("toxic", F.lit(None))
    found = score_toxicity(docs, {}).collect()
    assert sorted((r["doc_id"] or 0, r["predicted"]) for r in found) == [(0, 1), (1, 0), (1, 0), (2, 0), (3, 1)]
    nothing = spark.createDataFrame([], "doc_id long, toxic int")
    assert learn_terms(training_sample(docs, nothing, F.lit(True), 10)) == {}
    assert score_toxicity(docs.limit(0), {}).collect() == []
