"""Queries over raw wine job lines (table ``wine_lines``).

Lines are ``type,region,alc,...,proline`` without quoting.  The six batch
jobs (projection, selection, grouped sum and mean, product and equi-join)
keep the exact text semantics of the line format; the profiles work on the
valid lines only: at least 15 pieces, an integer region and 13 finite
measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.text import split_pieces, piece
from cellar.operators import profile
from cellar.operators.relational import sort_by_key
from cellar.plans import line_jobs as lj
from cellar.plans.sql_text import sql_decimal, sql_int, sql_is_integer, sql_piece, sql_split
from cellar.schemas import WINE_FIELDS, WINE_MEASURES, WINE_TYPES
from cellar.session import scratch_path
from cellar.sources import delimited
from cellar.sources.sequence_file import read_sequence_file, write_sequence_file
from cellar.sources.tables import read_table

PROJECTION_FIELDS = ["alc", "col", "hue"]
SELECTION = ("type", "type_1")
PRODUCT_SIDES = ("type", "type_1", "type_2")
JOIN_FIELD = "region"
STRICT_FIELDS = ["type", "region", "col"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wine_lines")


def _known_types(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("type").isin(WINE_TYPES))


# SQL fragments over a split wine line ``s``.
_VALID_WINE_WHERE = (
    "line IS NOT NULL AND len(s) >= 15 AND " + sql_is_integer(sql_piece(1)) + " AND "
    + " AND ".join(sql_decimal(sql_piece(i)) + " IS NOT NULL" for i in range(2, 15)))
_TYPED_WINE_COLUMNS = ", ".join(
    ["rec_key", f"{sql_piece(0)} AS type", f"{sql_int(sql_piece(1))} AS region"]
    + [f"{sql_decimal(sql_piece(i + 2))} AS {m}" for i, m in enumerate(WINE_MEASURES)])
VALID_WINE_ROWS_SQL = (f"SELECT {_TYPED_WINE_COLUMNS} FROM ({sql_split('wine_lines')}) "
                       f"WHERE {_VALID_WINE_WHERE}")


# Batch jobs ----------------------------------------------------------------

def wine_projection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record key plus the alc, col and hue fields of every non-null line."""
    return lj.project_fields(_lines(spark, data_dir), WINE_FIELDS, PROJECTION_FIELDS)


WINE_PROJECTION_SQL = (
    "SELECT rec_key, s[3] AS alc, s[12] AS col, s[13] AS hue "
    f"FROM ({sql_split('wine_lines')}) WHERE line IS NOT NULL")


def wine_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose type field is exactly ``type_1``."""
    return lj.select_field_equals(_lines(spark, data_dir), WINE_FIELDS, *SELECTION)


WINE_SELECTION_SQL = (f"SELECT rec_key, line FROM ({sql_split('wine_lines')}) "
                      "WHERE line IS NOT NULL AND s[1] = 'type_1'")


def wine_sum_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of colour intensity per exact type text."""
    return lj.sum_by(_lines(spark, data_dir), WINE_FIELDS, "type", "col")


WINE_SUM_BY_TYPE_SQL = (
    f"SELECT type, sum(col) AS total FROM (SELECT s[1] AS type, {sql_decimal('s[12]')} AS col "
    f"FROM ({sql_split('wine_lines')}) WHERE line IS NOT NULL) "
    "WHERE col IS NOT NULL AND type IS NOT NULL GROUP BY type")


def wine_avg_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """True mean of colour intensity per exact type text."""
    return lj.avg_by(_lines(spark, data_dir), WINE_FIELDS, "type", "col")


WINE_AVG_BY_TYPE_SQL = WINE_SUM_BY_TYPE_SQL.replace("sum(col) AS total", "avg(col) AS mean")


def wine_cartesian_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every type_1 line paired with every type_2 line."""
    return lj.cartesian(_lines(spark, data_dir), WINE_FIELDS, *PRODUCT_SIDES)


WINE_CARTESIAN_SQL = (
    f"WITH t AS ({sql_split('wine_lines')} WHERE line IS NOT NULL) "
    "SELECT l.rec_key AS left_key, l.line AS left_line, r.rec_key AS right_key, "
    "r.line AS right_line FROM t l, t r WHERE l.s[1] = 'type_1' AND r.s[1] = 'type_2'")


def wine_cartesian_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the product's sides and its pair count, without the pairs."""
    return lj.side_counts(_lines(spark, data_dir), WINE_FIELDS, *PRODUCT_SIDES)


WINE_CARTESIAN_PAIR_COUNT_SQL = (
    "SELECT l AS left_rows, r AS right_rows, l * r AS pairs FROM (SELECT "
    "count(*) FILTER (WHERE s[1] = 'type_1') AS l, count(*) FILTER (WHERE s[1] = 'type_2') AS r "
    f"FROM ({sql_split('wine_lines')}) WHERE line IS NOT NULL)")


def wine_join_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """type_1 lines joined with type_2 lines on equal integer region."""
    return lj.equi_join_on(_lines(spark, data_dir), WINE_FIELDS, *PRODUCT_SIDES, JOIN_FIELD)


_WINE_SIDES_SQL = (
    f"WITH t AS (SELECT rec_key, line, s[1] AS type, {sql_int('s[2]')} AS region "
    f"FROM ({sql_split('wine_lines')}) WHERE line IS NOT NULL), "
    "l AS (SELECT * FROM t WHERE type = 'type_1'), r AS (SELECT * FROM t WHERE type = 'type_2') ")
WINE_JOIN_REGION_SQL = (
    _WINE_SIDES_SQL + "SELECT l.rec_key AS left_key, l.line AS left_line, r.rec_key AS right_key, "
    "r.line AS right_line, l.region AS region FROM l JOIN r ON l.region = r.region")


def wine_join_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region on both sides: rows per side and the pairs of the join."""
    return lj.join_pair_counts(_lines(spark, data_dir), WINE_FIELDS, *PRODUCT_SIDES, JOIN_FIELD)


WINE_JOIN_PAIR_COUNTS_SQL = (
    _WINE_SIDES_SQL + ", lc AS (SELECT region, count(*) AS n FROM l WHERE region IS NOT NULL "
    "GROUP BY region), rc AS (SELECT region, count(*) AS n FROM r WHERE region IS NOT NULL "
    "GROUP BY region) SELECT lc.region, lc.n AS left_rows, rc.n AS right_rows, "
    "lc.n * rc.n AS pairs FROM lc JOIN rc USING (region)")


def wine_join_region_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """type_1 lines with at least one type_2 line in the same region."""
    return lj.semi_join_on(_lines(spark, data_dir), WINE_FIELDS, *PRODUCT_SIDES, JOIN_FIELD)


WINE_JOIN_REGION_SEMI_SQL = (
    _WINE_SIDES_SQL + "SELECT rec_key, line, region FROM l WHERE region IN "
    "(SELECT region FROM r WHERE region IS NOT NULL)")


# Parsing and validation ------------------------------------------------------

def wine_lines_parse_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line as a typed record; missing or bad fields are null."""
    return delimited.parse_permissive(_lines(spark, data_dir), delimited.WINE_SPECS)


WINE_LINES_PARSE_PERMISSIVE_SQL = (
    f"SELECT {_TYPED_WINE_COLUMNS} FROM ({sql_split('wine_lines')})")


def wine_lines_parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed type, region and col; the job fails on the first bad one."""
    specs = [s for s in delimited.WINE_SPECS if s[0] in STRICT_FIELDS]
    return delimited.parse_strict(_lines(spark, data_dir), specs)


def validate_wine_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, quarantined rows with a reason)."""
    return delimited.validate(lines, delimited.WINE_SPECS, delimited.wine_reason)


def wine_lines_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid lines as typed records (the quarantine is written by the job)."""
    return validate_wine_lines(_lines(spark, data_dir))[0]


WINE_LINES_VALIDATE_SQL = VALID_WINE_ROWS_SQL


def wine_bad_line_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct record keys per first reason of unusability."""
    reasons = delimited.line_reasons(_lines(spark, data_dir), delimited.WINE_SPECS,
                                     delimited.wine_reason)
    return (reasons.groupBy("reason")
                 .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("rec_key").alias("keys")))


WINE_BAD_LINE_REASONS_SQL = (
    "SELECT reason, count(*) AS rows, count(DISTINCT rec_key) AS keys FROM (SELECT rec_key, CASE "
    "WHEN line IS NULL THEN 'null_line' WHEN len(s) < 15 THEN 'too_few_fields' "
    f"WHEN NOT coalesce({sql_is_integer('s[2]')}, false) THEN 'bad_region' WHEN "
    + " OR ".join(sql_decimal(f"s[{i}]") + " IS NULL" for i in range(3, 16))
    + f" THEN 'bad_measure' ELSE 'ok' END AS reason FROM ({sql_split('wine_lines')})) "
    "GROUP BY reason")


# Order, copies and keys --------------------------------------------------------

def wine_lines_sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows in record-key byte order (ties split by a hash of the line)."""
    lines = _lines(spark, data_dir).select("rec_key", "line")
    return sort_by_key(lines, "rec_key", F.xxhash64("line"))


WINE_LINES_SORT_BY_KEY_SQL = "SELECT rec_key, line FROM wine_lines ORDER BY rec_key"


def wine_lines_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (rec_key, line) rows with their number of copies."""
    return profile.row_copies(_lines(spark, data_dir), ["rec_key", "line"])


WINE_LINES_DEDUP_SQL = "SELECT rec_key, line, count(*) AS copies FROM wine_lines GROUP BY ALL"


def wine_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys that carry two or more different non-null lines."""
    return (_lines(spark, data_dir).groupBy("rec_key")
            .agg(F.count_distinct("line").alias("lines"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("lines") >= 2))


WINE_KEY_CONFLICTS_SQL = (
    "SELECT rec_key, count(DISTINCT line) AS lines, count(*) AS rows FROM wine_lines "
    "GROUP BY rec_key HAVING count(DISTINCT line) >= 2")


def wine_lines_sequence_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the non-null lines as a SequenceFile of Text pairs under the
    shared folder and read them back."""
    path = scratch_path(spark, "wine-lines-seq")
    write_sequence_file(lj.non_null(_lines(spark, data_dir)), path, "rec_key", "line")
    return read_sequence_file(spark, path).select(
        F.col("key").alias("rec_key"), F.col("value").alias("line"))


WINE_LINES_SEQUENCE_FILE_ROUNDTRIP_SQL = (
    "SELECT rec_key, line FROM wine_lines WHERE line IS NOT NULL")


def wine_sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% Bernoulli sample (seed 42) of all rows."""
    lines = read_table(spark, data_dir, "wine_lines")
    return profile.bernoulli_sample(lines, 0.01, 42).select("rec_key", "line")


def wine_approx_distinct_rec_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct record keys."""
    return _lines(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"),
                                       profile.approx_distinct("rec_key").alias("distinct_keys"))


# Profiles of valid lines ----------------------------------------------------------

def _valid(spark, data_dir):
    return delimited.valid_wine(_lines(spark, data_dir))


def wine_type_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows per exact type text and integer region."""
    return _valid(spark, data_dir).groupBy("type", "region").agg(
        F.count(F.lit(1)).alias("rows"))


WINE_TYPE_REGION_COUNTS_SQL = (
    f"SELECT type, region, count(*) AS rows FROM ({VALID_WINE_ROWS_SQL}) GROUP BY type, region")


def wine_measure_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max, mean and sample deviation of each measure per type."""
    return profile.measure_stats(_known_types(_valid(spark, data_dir)), "type", WINE_MEASURES)


WINE_MEASURE_STATS_BY_TYPE_SQL = (
    f"WITH v AS ({VALID_WINE_ROWS_SQL}) "
    + " UNION ALL ".join(
        f"SELECT type, '{m}' AS measure, count(*) AS n, min({m}) AS min, max({m}) AS max, "
        f"avg({m}) AS mean, CASE WHEN count(*) > 1 THEN stddev_samp({m}) END AS stddev "
        "FROM v WHERE type IN ('type_1', 'type_2', 'type_3') GROUP BY type"
        for m in WINE_MEASURES))


def wine_top_regions_by_col(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten (type, region) groups of at least 5 rows with the highest
    mean colour intensity (a top-k report)."""
    from pyspark.sql import Window
    groups = (_known_types(_valid(spark, data_dir)).groupBy("type", "region")
              .agg(F.count(F.lit(1)).alias("rows"), F.avg("col").alias("mean_col"))
              .where(F.col("rows") >= 5))
    top = groups.orderBy(F.col("mean_col").desc(), "type", "region").limit(10)
    w = Window.orderBy(F.col("mean_col").desc(), "type", "region")
    return top.select(F.row_number().over(w).alias("rank"), "type", "region", "rows", "mean_col")


WINE_TOP_REGIONS_BY_COL_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY mean_col DESC, type, region) AS INTEGER) AS rank, "
    "type, region, rows, mean_col FROM (SELECT type, region, count(*) AS rows, avg(col) AS mean_col "
    f"FROM ({VALID_WINE_ROWS_SQL}) WHERE type IN ('type_1', 'type_2', 'type_3') "
    "GROUP BY type, region HAVING count(*) >= 5) ORDER BY mean_col DESC, type, region LIMIT 10")


def wine_approx_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of alcohol per type."""
    q = profile.approx_percentiles(_known_types(_valid(spark, data_dir)), "alc", [0.5, 0.9], "type")
    return q.select("type", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def wine_proline_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate decile cut points 1..9 of proline over valid rows."""
    probs = [d / 10 for d in range(1, 10)]
    q = profile.approx_percentiles(_valid(spark, data_dir), "proline", probs)
    return q.select(F.posexplode("_p").alias("_i", "proline")).select(
        (F.col("_i") + 1).cast("int").alias("decile"), "proline")
