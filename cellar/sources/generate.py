"""Reproducible synthetic wine and census records.

Rows come from ``spark.range(n)``; every field is drawn from a hash of
``(seed, row id, field name)``, so the same seed gives the same rows
whatever the number of partitions or executors, and fields of one row are
independent.  A draw is the first 15 hex digits of an MD5 digest, read as
a 60-bit integer; SQL engines with ``md5`` can reproduce every value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.schemas import WINE_MEASURES

# Wine measure ranges [min, max), drawn at steps of 1e-6, in field order.
WINE_MEASURE_RANGES = {
    "alc": (10, 15), "m_acid": (1, 5), "ash": (2, 3), "alc_ash": (15, 30),
    "mgn": (50, 150), "t_phenols": (0, 5), "flav": (0, 1), "nonflav_phenols": (1, 5),
    "proant": (0, 1), "col": (0, 5), "hue": (0, 2), "od280od315": (1, 4),
    "proline": (100, 2000),
}
# Number of regions of each wine type.
WINE_REGIONS = {"type_1": 10, "type_2": 100, "type_3": 1000}

# Census label domains, as the census generator draws them.
ADULT_WORKCLASS = ["Private", "Self-emp-not-inc", "Self-emp-inc", "Federal-gov", "Local-gov",
                   "State-gov", "Without-pay", "Never-worked"]
ADULT_EDUCATION = ["Bachelors", "Some-college", "11th", "HS-grad", "Prof-school", "Assoc-acdm",
                   "Assoc-voc", "9th", "7th-8th", "12th", "Masters", "1st-4th", "10th",
                   "Doctorate", "5th-6th", "Preschool"]
ADULT_MARITAL_STATUS = ["Married-civ-spouse", "Divorced", "Never-married", "Separated",
                        "Widowed", "Married-spouse-absent", "Married-AF-spouse"]
ADULT_RELATIONSHIP = ["Wife", "Own-child", "Husband", "Not-in-family", "Other-relative",
                      "Unmarried"]
ADULT_RACE = ["White", "Asian-Pac-Islander", "Amer-Indian-Eskimo", "Other", "Black"]
ADULT_SEX = ["Female", "Male"]
ADULT_NATIVE_COUNTRY = [
    "United-States", "Cambodia", "England", "Puerto-Rico", "Canada", "Germany",
    "Outlying-US(Guam-USVI-etc)", "India", "Japan", "Greece", "South", "China", "Cuba", "Iran",
    "Honduras", "Philippines", "Italy", "Poland", "Jamaica", "Vietnam", "Mexico", "Portugal",
    "Ireland", "France", "Dominican-Republic", "Laos", "Ecuador", "Taiwan", "Haiti", "Columbia",
    "Hungary", "Guatemala", "Nicaragua", "Scotland", "Thailand", "Yugoslavia", "El-Salvador",
    "Trinadad&Tobago", "Peru", "Hong", "Holand-Netherlands"]
# Census integer ranges, both ends included.
ADULT_INT_RANGES = {"age": (18, 100), "fnlwgt": (1, 1_000_000), "education_num": (0, 10),
                    "capital_gain": (1, 50_000), "capital_loss": (1, 50_000),
                    "hours_per_week": (20, 40)}


def draw(seed: int, field: str) -> Column:
    """A 60-bit integer drawn from (seed, id, field)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), F.lit(field)))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def pick(seed: int, field: str, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (F.pmod(draw(seed, field), F.lit(len(values))) + 1).cast("int"))


def generate_wine(spark: SparkSession, n: int, seed: int,
                  partitions: int | None = None) -> DataFrame:
    """``n`` wine records: a type, a region within the type's range and 13
    measures uniform in their ranges at steps of 1e-6."""
    base = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    typed = base.withColumn("type", pick(seed, "type", list(WINE_REGIONS)))
    regions = F.pmod(draw(seed, "region"), F.element_at(
        F.create_map(*[x for t, r in WINE_REGIONS.items() for x in (F.lit(t), F.lit(r))]),
        F.col("type"))).cast("int")
    measures = []
    for m in WINE_MEASURES:
        lo, hi = WINE_MEASURE_RANGES[m]
        steps = (hi - lo) * 1_000_000
        measures.append(((F.pmod(draw(seed, m), F.lit(steps)) + F.lit(lo * 1_000_000))
                         / F.lit(1_000_000.0)).alias(m))
    return typed.select("id", "type", regions.alias("region"), *measures)


def generate_adult(spark: SparkSession, n: int, seed: int,
                   partitions: int | None = None) -> DataFrame:
    """``n`` census records with the 13 stored fields; occupation and
    salary range are left null."""
    base = spark.range(0, n, 1, partitions) if partitions else spark.range(n)

    def number(field):
        lo, hi = ADULT_INT_RANGES[field]
        return (F.pmod(draw(seed, field), F.lit(hi - lo + 1)) + F.lit(lo)).cast("int").alias(field)

    return base.select(
        "id", number("age"), pick(seed, "workclass", ADULT_WORKCLASS).alias("workclass"),
        number("fnlwgt"), pick(seed, "education", ADULT_EDUCATION).alias("education"),
        number("education_num"),
        pick(seed, "marital_status", ADULT_MARITAL_STATUS).alias("marital_status"),
        F.lit(None).cast("string").alias("occupation"),
        pick(seed, "relationship", ADULT_RELATIONSHIP).alias("relationship"),
        pick(seed, "race", ADULT_RACE).alias("race"), pick(seed, "sex", ADULT_SEX).alias("sex"),
        number("capital_gain"), number("capital_loss"), number("hours_per_week"),
        pick(seed, "native_country", ADULT_NATIVE_COUNTRY).alias("native_country"),
        F.lit(None).cast("string").alias("salary_range"))
