"""Queries over delivered typed records (``wine_records``, ``adult_records``).

A record is a ``seq_no``; a delivery is a distinct ``(run_id, run_pos)``.
Resent records repeat their content under a new delivery, and retried
deliveries repeat a whole row, so every query first collapses copies
with partial aggregates.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.operators import keyed, ml, profile
from cellar.schemas import ADULT_RECORD_FIELDS, WINE_FIELDS, WINE_MEASURES, WINE_TYPES
from cellar.session import scratch_path
from cellar.sources.tables import read_table

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def _wine(spark, data_dir):
    return read_table(spark, data_dir, "wine_records")


def _adult(spark, data_dir):
    return read_table(spark, data_dir, "adult_records")


def distinct_deliveries(records: DataFrame) -> DataFrame:
    """One row per (run_id, run_pos); retried copies are identical."""
    return records.dropDuplicates(["run_id", "run_pos"])


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per seq_no, with the content of its first delivery.

    Deliveries of a record should carry the same fields; taking the one
    with the smallest (run_id, run_pos) keeps the result deterministic
    when they do not.  The choice is a partial ``min`` per record, so a
    record delivered many times costs one row per task in the shuffle.
    """
    rest = [c for c in records.columns if c not in ("seq_no", "run_id", "run_pos")]
    first = F.min(F.struct("run_id", "run_pos", *rest)).alias("_f")
    return records.groupBy("seq_no").agg(first).select(
        "seq_no", *[F.col(f"_f.{c}").alias(c) for c in ["run_id", "run_pos", *rest]])


def dedup_records(records: DataFrame, fields: list[str], first_pos: bool) -> DataFrame:
    """Per seq_no: distinct deliveries, the first delivery and the fields.

    Copies collapse per delivery first, then per record; both steps are
    partial aggregates, so a record retried many times stays cheap.
    """
    per_delivery = records.groupBy("seq_no", "run_id", "run_pos").agg(
        F.min(F.struct("emitted_at", *fields)).alias("_r"))
    first = F.min(F.struct("run_id", "run_pos", "_r"))
    out = per_delivery.groupBy("seq_no").agg(F.count(F.lit(1)).alias("deliveries"),
                                             first.alias("_f"))
    cols = [F.col("seq_no"), F.col("deliveries"), F.col("_f.run_id").alias("first_run_id")]
    if first_pos:
        cols += [F.col("_f.run_pos").alias("first_run_pos"),
                 F.col("_f._r.emitted_at").alias("first_emitted_at")]
    return out.select(*cols, *[F.col(f"_f._r.{f}").alias(f) for f in fields])


def wine_records_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per wine record with its deliveries and first delivery."""
    return dedup_records(_wine(spark, data_dir), WINE_FIELDS, first_pos=True)


def _dedup_sql(table: str, fields: list[str], first_pos: bool) -> str:
    first = "f.run_id AS first_run_id" + (
        ", f.run_pos AS first_run_pos, f.emitted_at AS first_emitted_at" if first_pos else "")
    return (f"WITH d AS (SELECT DISTINCT * FROM {table}), f AS (SELECT DISTINCT ON (seq_no) * "
            "FROM d ORDER BY seq_no, run_id, run_pos), c AS (SELECT seq_no, count(*) AS "
            f"deliveries FROM d GROUP BY seq_no) SELECT seq_no, c.deliveries, {first}, "
            + ", ".join(f"f.{x}" for x in fields) + " FROM f JOIN c USING (seq_no)")


WINE_RECORDS_DEDUP_SQL = _dedup_sql("wine_records", WINE_FIELDS, True)


def adult_records_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per census record with its deliveries and first run."""
    return dedup_records(_adult(spark, data_dir), ADULT_RECORD_FIELDS, first_pos=False)


ADULT_RECORDS_DEDUP_SQL = _dedup_sql("adult_records", ADULT_RECORD_FIELDS, False)


def wine_records_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: deliveries, records, records resent from earlier runs,
    first and last emission and the greatest position."""
    d = distinct_deliveries(_wine(spark, data_dir)).select(
        "run_id", "run_pos", "seq_no", "emitted_at")
    per_run = d.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("emitted_at").alias("first_emitted"),
        F.max("emitted_at").alias("last_emitted"), F.max("run_pos").alias("max_pos"))
    run_records = d.select("run_id", "seq_no").distinct()
    first_run = run_records.groupBy("seq_no").agg(F.min("run_id").alias("_first"))
    resent = (run_records.join(first_run, "seq_no")
              .groupBy("run_id").agg(F.count(F.lit(1)).alias("records"),
                                     F.count(F.when(F.col("_first") < F.col("run_id"), 1))
                                      .alias("resent")))
    return per_run.join(resent, "run_id").select(
        "run_id", "deliveries", "records", "resent", "first_emitted", "last_emitted", "max_pos")


WINE_RECORDS_RUN_SUMMARY_SQL = (
    "WITH d AS (SELECT DISTINCT run_id, run_pos, seq_no, emitted_at FROM wine_records), "
    "f AS (SELECT seq_no, min(run_id) AS first_run FROM d GROUP BY seq_no), "
    "r AS (SELECT DISTINCT run_id, seq_no FROM d) "
    "SELECT run_id, (SELECT count(*) FROM d WHERE d.run_id = r2.run_id) AS deliveries, "
    "count(*) AS records, count(*) FILTER (WHERE first_run < run_id) AS resent, "
    "(SELECT min(emitted_at) FROM d WHERE d.run_id = r2.run_id) AS first_emitted, "
    "(SELECT max(emitted_at) FROM d WHERE d.run_id = r2.run_id) AS last_emitted, "
    "(SELECT max(run_pos) FROM d WHERE d.run_id = r2.run_id) AS max_pos "
    "FROM r r2 JOIN f USING (seq_no) GROUP BY run_id")


def wine_sequential_key(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """A dense row key per delivery in (run_id, run_pos) order."""
    d = distinct_deliveries(_wine(spark, data_dir)).select("run_id", "run_pos", "seq_no")
    indexed = keyed.dense_index(d, ["run_id", "run_pos"], start=start)
    return indexed.select("run_id", "run_pos", "seq_no",
                          F.col("idx").cast("string").alias("row_key"))


WINE_SEQUENTIAL_KEY_SQL = (
    "SELECT run_id, run_pos, seq_no, CAST(row_number() OVER (ORDER BY run_id, run_pos) - 1 "
    "AS VARCHAR) AS row_key FROM (SELECT DISTINCT run_id, run_pos, seq_no FROM wine_records)")


def wine_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """``type-region-seq_no`` per delivery; null when region is null."""
    d = distinct_deliveries(_wine(spark, data_dir))
    return d.select("run_id", "run_pos",
                    keyed.composite_key(["type", "region", "seq_no"]).alias("row_key"))


WINE_COMPOSITE_KEY_SQL = (
    "SELECT DISTINCT run_id, run_pos, CASE WHEN region IS NOT NULL THEN "
    "type || '-' || CAST(region AS VARCHAR) || '-' || CAST(seq_no AS VARCHAR) END AS row_key "
    "FROM wine_records")


def wine_alc_proline_correlation_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of alc and proline per type over distinct records.

    Built from population covariance and variances with a null-safe
    division, so a zero variance gives null instead of an error.
    """
    recs = distinct_records(_wine(spark, data_dir).where(
        F.col("alc").isNotNull() & F.col("proline").isNotNull()))
    corr = F.try_divide(F.covar_pop("alc", "proline"),
                        F.sqrt(F.var_pop("alc") * F.var_pop("proline")))
    return (recs.groupBy("type").agg(F.count(F.lit(1)).alias("n"), corr.alias("corr"))
                .where(F.col("n") >= 2))


WINE_ALC_PROLINE_CORRELATION_BY_TYPE_SQL = (
    "SELECT type, count(*) AS n, corr(alc, proline) AS corr FROM (SELECT DISTINCT ON (seq_no) * "
    "FROM wine_records WHERE alc IS NOT NULL AND proline IS NOT NULL ORDER BY seq_no, run_id, "
    "run_pos) GROUP BY type HAVING count(*) >= 2")


def weighted_median(rows: DataFrame, by: str, value: str, weight: str) -> DataFrame:
    """Per ``by``, the least value at which the weights up to it reach half of all.

    Weights are added up per distinct value first, so the windows hold one row for each
    value, however many rows there are and however much they weigh.  Null values don't
    count.  Returns ``by`` and ``value``.
    """
    weights = rows.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.sum(weight).alias("w"))
    group = Window.partitionBy(by)
    upto = F.sum("w").over(group.orderBy(value))
    return (weights.withColumns({"upto": upto, "all": F.sum("w").over(group)})
                   .where(F.col("upto") * 2 >= F.col("all")).groupBy(by).agg(F.min(value).alias(value)))


def adult_population_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each native country's people, mean hours, median age and share above the salary
    threshold, with every census record counting for the fnlwgt people it stands for."""
    weight = F.col("fnlwgt").cast("long")
    people = distinct_records(_adult(spark, data_dir)).where(
        F.col("native_country").isNotNull() & (F.col("fnlwgt") > 0)).withColumn("people", weight)
    where_known = lambda column: F.sum(F.when(F.col(column).isNotNull(), F.col("people")))
    above = F.coalesce(F.sum(F.when(F.col("salary_range") == "above_50k", F.col("people"))), F.lit(0))
    profile_rows = people.groupBy("native_country").agg(
        F.count(F.lit(1)).alias("records"), F.sum("people").alias("population"),
        (F.sum(F.col("people") * F.col("hours_per_week")) / where_known("hours_per_week")).alias("mean_hours"),
        F.when(where_known("salary_range").isNotNull(), above / where_known("salary_range")).alias("above_share"))
    ages = weighted_median(people, "native_country", "age", "people").withColumnRenamed("age", "median_age")
    return profile_rows.join(ages, "native_country", "left").select(
        "native_country", "records", "population", "mean_hours", "median_age", "above_share")


ADULT_POPULATION_PROFILE_SQL = """
WITH people AS (SELECT * FROM (SELECT DISTINCT ON (seq_no) * FROM adult_records ORDER BY seq_no, run_id, run_pos)
    WHERE native_country IS NOT NULL AND fnlwgt > 0),
ages AS (SELECT native_country, min(age) AS median_age FROM (
    SELECT native_country, age, sum(fnlwgt) OVER (PARTITION BY native_country ORDER BY age) AS upto,
        sum(fnlwgt) OVER (PARTITION BY native_country) AS every FROM people WHERE age IS NOT NULL)
    WHERE 2 * upto >= every GROUP BY native_country)
SELECT native_country, count(*) AS records, CAST(sum(fnlwgt) AS BIGINT) AS population,
    CAST(sum(fnlwgt * hours_per_week) AS DOUBLE) / sum(fnlwgt) FILTER (WHERE hours_per_week IS NOT NULL) AS mean_hours,
    any_value(median_age) AS median_age,
    CAST(coalesce(sum(fnlwgt) FILTER (WHERE salary_range = 'above_50k'), 0) AS DOUBLE)
        / sum(fnlwgt) FILTER (WHERE salary_range IS NOT NULL) AS above_share
FROM people LEFT JOIN ages USING (native_country) GROUP BY native_country"""


def adult_salary_rate_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled records above the threshold, per education."""
    recs = distinct_records(_adult(spark, data_dir).where(
        F.col("salary_range").isNotNull() & F.col("education").isNotNull()))
    return (recs.groupBy("education")
                .agg(F.count(F.lit(1)).alias("labelled"),
                     F.count(F.when(F.col("salary_range") == "above_50k", 1)).alias("above"))
                .withColumn("rate", F.col("above") / F.col("labelled")))


ADULT_SALARY_RATE_BY_EDUCATION_SQL = (
    "SELECT education, count(*) AS labelled, count(*) FILTER (WHERE salary_range = 'above_50k') "
    "AS above, count(*) FILTER (WHERE salary_range = 'above_50k') / count(*) AS rate FROM "
    "(SELECT DISTINCT ON (seq_no) seq_no, education, salary_range FROM adult_records WHERE "
    "salary_range IS NOT NULL AND education IS NOT NULL ORDER BY seq_no, run_id, run_pos) "
    "GROUP BY education")


def adult_approx_distinct_fnlwgt_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact records and estimated distinct fnlwgt per native country."""
    recs = distinct_records(_adult(spark, data_dir).where(
        F.col("native_country").isNotNull() & F.col("fnlwgt").isNotNull()))
    return recs.groupBy("native_country").agg(
        F.count(F.lit(1)).alias("records"),
        profile.approx_distinct("fnlwgt").alias("distinct_fnlwgt"))


# Learning ------------------------------------------------------------------------

def _complete_wine(spark, data_dir):
    cond = F.lit(True)
    for m in WINE_MEASURES:
        cond = cond & F.col(m).isNotNull()
    return distinct_records(_wine(spark, data_dir).where(cond)).select(
        "seq_no", "type", *WINE_MEASURES)


def wine_kmeans_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three clusters of standardized measures, started from the type means."""
    z = ml.standardize(_complete_wine(spark, data_dir), WINE_MEASURES).persist()
    try:
        starts = {r["type"]: [float(r[m]) for m in WINE_MEASURES]
                  for r in z.where(F.col("type").isin(WINE_TYPES)).groupBy("type")
                            .agg(*[F.avg(m).alias(m) for m in WINE_MEASURES]).collect()}
        initial = [starts.get(t, [0.0] * len(WINE_MEASURES)) for t in WINE_TYPES]
        centres, sizes, rounds = ml.kmeans(z, WINE_MEASURES, initial)
    finally:
        z.unpersist()
    rows = [(i + 1, sizes[i], centres[i], rounds) for i in range(len(centres))]
    return spark.createDataFrame(
        rows, "cluster int, records bigint, centre array<double>, rounds int")


def _holdout(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    held = F.pmod(F.col("seq_no"), F.lit(HOLDOUT_MODULUS)) == 0
    return df.where(~held), df.where(held)


def train_wine_type(spark: SparkSession, data_dir: str,
                    model_path: str | None = None) -> tuple[DataFrame, float]:
    """Train a random forest over the 13 measures on the non-held-out
    records, save it (under the shared folder unless a path is given) and
    return (predicted type per held-out record, held-out accuracy)."""
    train, held = _holdout(_complete_wine(spark, data_dir))
    model = ml.train_forest(train, WINE_MEASURES, "type",
                            model_path or scratch_path(spark, "wine-type-model"))
    scored = model.transform(held.select("seq_no", *WINE_MEASURES))
    out = scored.select("seq_no", "predicted")
    acc = ml.accuracy(out.join(held.select("seq_no", "type"), "seq_no"), "type", "predicted")
    return out, acc


def wine_type_classifier(spark: SparkSession, data_dir: str,
                         model_path: str | None = None) -> DataFrame:
    """Predicted wine type per held-out record (see :func:`train_wine_type`)."""
    return train_wine_type(spark, data_dir, model_path)[0]


SALARY_FIELDS = ["age", "education_num", "hours_per_week", "capital_gain", "capital_loss"]


def salary_features(records: DataFrame) -> DataFrame:
    """Numeric predictors of the salary label.

    The numeric fields enter as they are and squared, which lets an effect
    level off.  The category labels add nothing measurable and are left out,
    which also makes unseen or null labels harmless.
    """
    return records.select(
        "seq_no", "salary_range",
        *SALARY_FIELDS, *[(F.col(c).cast("double") * F.col(c)).alias(f"{c}_squared") for c in SALARY_FIELDS])


SALARY_NUMERIC = [*SALARY_FIELDS, *(f"{c}_squared" for c in SALARY_FIELDS)]


def train_salary(spark: SparkSession, data_dir: str,
                 model_path: str | None = None) -> tuple[DataFrame, float]:
    """Train a logistic regression predicting the salary range, save it and
    return (predictions for held-out records, held-out accuracy).

    Null inputs are mean-imputed with an indicator, so every held-out
    record is scored.
    """
    recs = distinct_records(_adult(spark, data_dir).where(F.col("salary_range").isNotNull()))
    train, held = _holdout(salary_features(recs))
    train_x, names = ml.impute_with_indicators(train, train, SALARY_NUMERIC)
    held_x, _ = ml.impute_with_indicators(held, train, SALARY_NUMERIC)
    model = ml.train_logistic(train_x, names, "salary_range", "above_50k",
                              model_path or scratch_path(spark, "salary-model"))
    scored = model.transform(held_x)
    out = scored.select("seq_no",
                        F.when(F.col("prediction") == 1.0, "above_50k")
                         .otherwise("at_most_50k").alias("predicted"),
                        ml.positive_probability().alias("p_above"))
    acc = ml.accuracy(out.join(held.select("seq_no", "salary_range"), "seq_no"),
                      "salary_range", "predicted")
    return out, acc


def adult_salary_classifier(spark: SparkSession, data_dir: str,
                            model_path: str | None = None) -> DataFrame:
    """Predicted salary range per held-out labelled record (see :func:`train_salary`)."""
    return train_salary(spark, data_dir, model_path)[0]
