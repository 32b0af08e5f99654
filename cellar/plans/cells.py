"""Queries over the wine keyed table (``wine_cells``) and its put stream
(``cell_puts``), read as batch tables.

A read returns the newest version of each cell.  Puts are valid only for
the table's families, ``q1`` and ``others`` (compared byte for byte);
replayed puts repeat a ``put_id`` with identical content.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.operators import keyed, profile
from cellar.schemas import WINE_FIELDS, WINE_TABLE_FAMILIES
from cellar.sources.tables import read_table

SCAN_RANGE = ("type_3-1-", "type_3-2-")
SCAN_PREFIX = ["type_3", "0"]
SCAN_FAMILIES = ["q1"]
AS_OF = dt.datetime(2026, 4, 1, 0, 0, 0)
MAX_VERSIONS = 2
HOT_ROWS = 20
LATE_AFTER_MICROS = 3600 * 1_000_000


def _cells(spark, data_dir):
    return read_table(spark, data_dir, "wine_cells")


def _puts(spark, data_dir):
    return read_table(spark, data_dir, "cell_puts")


def is_valid_family(column: str = "family"):
    return F.col(column).isin(list(WINE_TABLE_FAMILIES))


def distinct_puts(puts: DataFrame) -> DataFrame:
    """One row per put_id (replays are identical copies)."""
    return puts.dropDuplicates(["put_id"])


def micros_between(start: str, end: str):
    """``end - start`` in microseconds, with no time-zone conversion."""
    seconds = (F.col(end) - F.col(start)).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("long")


_NEWEST_SQL = ("(SELECT row_key, family, qualifier, arg_max(value, version) AS value, "
               "max(version) AS version FROM {src} GROUP BY ALL)")
NEWEST_CELLS_SQL = _NEWEST_SQL.format(src="wine_cells")


def _rendered_sql(where: str = "TRUE") -> str:
    return ("SELECT row_key, string_agg(qualifier || ':' || value, ',' ORDER BY family, qualifier) "
            f"AS line FROM {NEWEST_CELLS_SQL} WHERE {where} GROUP BY row_key")


# Scans -------------------------------------------------------------------------

def wine_scan_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with the newest value of every cell."""
    return keyed.render_rows(keyed.newest_cells(_cells(spark, data_dir)))


WINE_SCAN_ALL_SQL = _rendered_sql()


def wine_scan_q1_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only family q1: newest type, region and flav cells per row."""
    cells = keyed.scan_families(_cells(spark, data_dir), SCAN_FAMILIES)
    return keyed.render_rows(keyed.newest_cells(cells))


WINE_SCAN_Q1_SQL = _rendered_sql("family = 'q1'")


def wine_scan_prefix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of type_3 in region 0, found by the composite-key prefix."""
    cells = keyed.scan_key_prefix(_cells(spark, data_dir), SCAN_PREFIX)
    return keyed.render_rows(keyed.newest_cells(cells))


WINE_SCAN_PREFIX_SQL = _rendered_sql("starts_with(row_key, 'type_3-0-')")


def wine_key_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with type_3-1- <= row_key < type_3-2- in byte order."""
    cells = keyed.scan_key_range(_cells(spark, data_dir), *SCAN_RANGE)
    return keyed.render_rows(keyed.newest_cells(cells))


WINE_KEY_RANGE_SCAN_SQL = _rendered_sql(
    "row_key >= 'type_3-1-' AND row_key < 'type_3-2-'")


def export_rows(cells: DataFrame) -> DataFrame:
    """The newest state of a wine keyed table as ``rec_key, line`` job input:
    the 15 wine fields in line order, empty where the row has no cell.

    One conditional aggregate per field over the row's newest cells, so a
    qualifier stored in two families cannot break the row, and every row
    key (even one holding only other qualifiers) yields a line.
    """
    newest = keyed.newest_cells(cells)
    fields = [F.max(F.when(F.col("qualifier") == f, F.col("value"))).alias(f)
              for f in WINE_FIELDS]
    line = F.concat_ws(",", *[F.coalesce(F.col(f), F.lit("")) for f in WINE_FIELDS])
    return (newest.groupBy("row_key").agg(*fields)
                  .select(F.col("row_key").alias("rec_key"), line.alias("line")))


def wine_export_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest table state as comma-separated wine job lines."""
    return export_rows(_cells(spark, data_dir))


WINE_EXPORT_LINES_SQL = (
    f"WITH n AS {NEWEST_CELLS_SQL} SELECT k.row_key AS rec_key, concat_ws(',', "
    + ", ".join(f"coalesce(max(value) FILTER (WHERE qualifier = '{f}'), '')" for f in WINE_FIELDS)
    + ") AS line FROM (SELECT DISTINCT row_key FROM wine_cells) k LEFT JOIN n USING (row_key) "
    "GROUP BY k.row_key")


# Versions -----------------------------------------------------------------------

def cell_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.version_counts(_cells(spark, data_dir))


CELL_VERSION_COUNTS_SQL = (
    "SELECT row_key, family, qualifier, count(DISTINCT version) AS versions, min(version) AS "
    "oldest, max(version) AS newest FROM wine_cells GROUP BY ALL")


def cell_snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table as of 2026-04-01 00:00:00."""
    return keyed.snapshot_as_of(_cells(spark, data_dir), AS_OF)


CELL_SNAPSHOT_AS_OF_SQL = _NEWEST_SQL.format(
    src="(SELECT * FROM wine_cells WHERE version <= TIMESTAMP '2026-04-01 00:00:00')"
).strip("()")


def cell_version_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two newest distinct versions of every cell."""
    return keyed.retain_versions(_cells(spark, data_dir), MAX_VERSIONS)


CELL_VERSION_RETENTION_SQL = (
    "SELECT row_key, family, qualifier, value, version FROM (SELECT *, row_number() OVER "
    "(PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rn FROM "
    "(SELECT DISTINCT row_key, family, qualifier, value, version FROM wine_cells)) WHERE rn <= 2")


def cell_row_payload_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code points of each row's newest values."""
    return keyed.payload_length(keyed.newest_cells(_cells(spark, data_dir)))


CELL_ROW_PAYLOAD_LENGTH_SQL = (
    f"SELECT row_key, CAST(sum(length(value)) AS BIGINT) AS length FROM {NEWEST_CELLS_SQL} "
    "GROUP BY row_key")


def cell_family_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, cells, value characters and qualifiers per family."""
    newest = keyed.newest_cells(_cells(spark, data_dir))
    return newest.groupBy("family").agg(
        F.count_distinct("row_key").alias("rows"), F.count(F.lit(1)).alias("cells"),
        F.sum(F.char_length("value")).cast("long").alias("chars"),
        F.count_distinct("qualifier").alias("qualifiers"))


CELL_FAMILY_SIZES_SQL = (
    "SELECT family, count(DISTINCT row_key) AS rows, count(*) AS cells, "
    "CAST(sum(length(value)) AS BIGINT) AS chars, count(DISTINCT qualifier) AS qualifiers "
    f"FROM {NEWEST_CELLS_SQL} GROUP BY family")


# Puts -------------------------------------------------------------------------------

def split_puts(puts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid puts, puts naming an unknown family)."""
    return puts.where(is_valid_family()), puts.where(~is_valid_family())


def cell_invalid_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct puts to a family the table does not have."""
    invalid = split_puts(_puts(spark, data_dir))[1]
    return distinct_puts(invalid).select("put_id", "row_key", "family", "qualifier", "received_at")


CELL_INVALID_PUTS_SQL = (
    "SELECT DISTINCT put_id, row_key, family, qualifier, received_at FROM cell_puts "
    "WHERE family NOT IN ('q1', 'others')")


def merged_table(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Base cells merged with the valid puts (greatest version wins; a put
    beats a base cell of equal version; a greater put_id wins a tie)."""
    return keyed.upsert_latest(cells, split_puts(puts)[0])


def cell_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_table(_cells(spark, data_dir), _puts(spark, data_dir))


CELL_UPSERT_SQL = (
    "SELECT row_key, family, qualifier, arg_max(value, (version, src, pid)) AS value, "
    "max(version) AS version FROM (SELECT row_key, family, qualifier, value, version, 0 AS src, "
    "-1 AS pid FROM wine_cells UNION ALL SELECT row_key, family, qualifier, value, version, 1, "
    "put_id FROM cell_puts WHERE family IN ('q1', 'others')) GROUP BY ALL")


def cell_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose newest content the puts change, with changed and new cells."""
    stored = _cells(spark, data_dir).select(*keyed.CELL_KEY, "version", F.lit(0).alias("_src"),
                                            F.lit(None).cast("long").alias("put_id"), "value")
    puts = split_puts(_puts(spark, data_dir))[0].select(*keyed.CELL_KEY, "version", F.lit(1).alias("_src"),
                                                        "put_id", "value")
    latest = F.max(F.struct("version", "_src", "put_id", "value"))["value"]
    before = F.max(F.when(F.col("_src") == 0, F.struct("version", "value")))["value"]
    changed = (stored.unionByName(puts).groupBy(*keyed.CELL_KEY)
                     .agg(latest.alias("value"), before.alias("_before"))
                     .where(F.col("_before").isNull() | (F.col("_before") != F.col("value"))))
    return changed.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("changed_cells"),
        F.count(F.when(F.col("_before").isNull(), 1)).alias("new_cells"))


CELL_CHANGED_ROWS_SQL = (
    f"WITH b AS {NEWEST_CELLS_SQL}, a AS ({CELL_UPSERT_SQL}) SELECT a.row_key, count(*) AS "
    "changed_cells, count(*) FILTER (WHERE b.value IS NULL) AS new_cells FROM a LEFT JOIN b "
    "USING (row_key, family, qualifier) WHERE b.value IS NULL OR b.value <> a.value "
    "GROUP BY a.row_key")


def cell_stale_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid puts older than the newest stored version of their cell."""
    stored = _cells(spark, data_dir).groupBy(*keyed.CELL_KEY).agg(
        F.max("version").alias("stored_version"))
    puts = distinct_puts(split_puts(_puts(spark, data_dir))[0])
    stale = puts.join(stored, keyed.CELL_KEY).where(F.col("stored_version") > F.col("version"))
    lag = F.floor(micros_between("version", "stored_version") / F.lit(1_000_000)).cast("long")
    return stale.select("put_id", "row_key", "family", "qualifier", "version",
                        "stored_version", lag.alias("lag_seconds"))


CELL_STALE_PUTS_SQL = (
    "WITH s AS (SELECT row_key, family, qualifier, max(version) AS stored_version FROM wine_cells "
    "GROUP BY ALL), p AS (SELECT DISTINCT put_id, row_key, family, qualifier, version FROM "
    "cell_puts WHERE family IN ('q1', 'others')) SELECT put_id, row_key, family, qualifier, "
    "version, stored_version, CAST(floor(date_diff('microsecond', version, stored_version) "
    "/ 1000000) AS BIGINT) AS lag_seconds FROM p JOIN s USING (row_key, family, qualifier) "
    "WHERE stored_version > version")


def cell_hot_rows_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 row keys with the most distinct puts (a top-k report)."""
    counts = distinct_puts(_puts(spark, data_dir)).groupBy("row_key").agg(
        F.count(F.lit(1)).alias("puts"))
    top = counts.orderBy(F.col("puts").desc(), "row_key").limit(HOT_ROWS)
    w = Window.orderBy(F.col("puts").desc(), "row_key")
    return top.select(F.row_number().over(w).alias("rank"), "row_key", "puts")


CELL_HOT_ROWS_TOP20_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY puts DESC, row_key) AS INTEGER) AS rank, row_key, "
    "puts FROM (SELECT row_key, count(DISTINCT put_id) AS puts FROM cell_puts GROUP BY row_key) "
    "ORDER BY puts DESC, row_key LIMIT 20")


def cell_put_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: distinct puts, puts later than an hour, largest delay."""
    puts = distinct_puts(_puts(spark, data_dir)).select(
        F.to_date("received_at").alias("day"), micros_between("version", "received_at").alias("_d"))
    return puts.groupBy("day").agg(
        F.count(F.lit(1)).alias("puts"),
        F.count(F.when(F.col("_d") > LATE_AFTER_MICROS, 1)).alias("late_puts"),
        F.floor(F.max("_d") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"))


CELL_PUT_DELAY_BY_DAY_SQL = (
    "SELECT CAST(received_at AS DATE) AS day, count(*) AS puts, count(*) FILTER (WHERE d > "
    "3600000000) AS late_puts, CAST(floor(max(d) / 1000000) AS BIGINT) AS max_delay_seconds FROM "
    "(SELECT DISTINCT put_id, received_at, date_diff('microsecond', version, received_at) AS d "
    "FROM cell_puts) GROUP BY day")


def cell_puts_approx_distinct_rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, an estimate of the distinct rows receiving puts."""
    return (_puts(spark, data_dir).groupBy(F.to_date("received_at").alias("day"))
            .agg(profile.approx_distinct("row_key").alias("rows")))
