"""Jobs that derive new tables from the wine keyed table and its puts: its history,
its split into key ranges, and a copy under keys that match its current content."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.text import parse_int, piece, split_pieces
from cellar.operators import history, keyed
from cellar.plans.cells import CELL_UPSERT_SQL, distinct_puts, merged_table, split_puts
from cellar.plans.sql_text import sql_decimal, sql_int
from cellar.schemas import WINE_FIELDS, WINE_VERTICAL_FAMILIES
from cellar.session import scratch_path, staged
from cellar.sources import delimited
from cellar.sources.tables import read_table

KEY_RANGES = 16
# New cells that a task sorts, about: some 150 MB.
SORTED_CELLS = 1_000_000
REKEYED = [*keyed.CELL_KEY, "value", "version", "old_row_key"]


# History ---------------------------------------------------------------------------

def write_history(cells: DataFrame, puts: DataFrame, out: str) -> None:
    """Write the validity periods of all cell versions to ``out/periods``, partitioned
    by family and sorted by row key, and puts to unknown families to ``out/quarantine``."""
    valid, unknown = split_puts(puts)
    (history.version_periods(cells, valid).repartitionByRange("row_key")
            .sortWithinPartitions("family", "row_key", "qualifier", "valid_from")
            .write.mode("error").partitionBy("family").parquet(f"{out}/periods"))
    distinct_puts(unknown).write.mode("error").parquet(f"{out}/quarantine")


def table_as_of(periods: DataFrame, time) -> DataFrame:
    """The cells of a history table as they stood at ``time``."""
    at = F.lit(time)
    return periods.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def cell_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that a cell of the wine table had, and from when to when it was the newest."""
    out = scratch_path(spark, "cell-history")
    write_history(read_table(spark, data_dir, "wine_cells"), read_table(spark, data_dir, "cell_puts"), out)
    return spark.read.parquet(f"{out}/periods").select(*keyed.CELL_KEY, "value", "valid_from", "valid_to")


CELL_HISTORY_SQL = (
    "SELECT row_key, family, qualifier, value, version AS valid_from, lead(version) OVER (PARTITION BY row_key, "
    f"family, qualifier ORDER BY version) AS valid_to FROM ({CELL_UPSERT_SQL.replace('max(version) AS version', 'version')})")


# Key ranges ------------------------------------------------------------------------

def wine_table_split_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys that split the wine table into 16 ranges of about equally many cell versions."""
    return history.split_keys(read_table(spark, data_dir, "wine_cells"), KEY_RANGES)


# New keys --------------------------------------------------------------------------

def row_parts(cells: DataFrame, parts: list[str], family: str = "q1") -> DataFrame:
    """One row per ``row_key`` with the newest value of each qualifier in ``parts``, or
    the piece of the old key in the same place where that is absent or empty."""
    given = lambda text: F.when(text != "", text)
    old = F.split("row_key", "-")
    value = lambda part: F.max(F.when((F.col("family") == family) & (F.col("qualifier") == part), F.col("value")))
    return cells.groupBy("row_key").agg(*[value(part).alias(part) for part in parts]).select(
        "row_key", *[F.coalesce(given(F.col(part)), given(F.get(old, F.lit(n)))).alias(part) for n, part in enumerate(parts)])


def rekey(cells: DataFrame, parts: list[str]) -> tuple[DataFrame, DataFrame]:
    """Give the rows of a table keys made of their current content.

    ``cells`` holds one version per cell.  The new key joins the values of ``parts``
    and a number, which counts the rows in the order of their old keys, so no two
    rows share a key.  Returns the cells with ``row_key`` and ``old_row_key``, and those
    of rows that have no value for a part, or one with the separator in it.
    """
    rows = row_parts(cells, parts)
    usable = F.lit(True)
    for part in parts:
        usable = usable & F.coalesce(~F.col(part).contains("-"), F.lit(False))
    numbered = keyed.dense_index(rows.where(usable), ["row_key"], name="number").select(
        F.col("row_key").alias("old_row_key"), keyed.composite_key([*parts, "number"]).alias("new_key"))
    moved = cells.withColumnRenamed("row_key", "old_row_key").join(numbered, "old_row_key").withColumnRenamed("new_key", "row_key")
    return moved.select(*REKEYED), cells.join(rows.where(~usable), "row_key", "left_semi")


def write_rekeyed(cells: DataFrame, parts: list[str], out: str) -> None:
    """Write a table under new keys to ``out/table`` and the rows without one to ``out/quarantine``."""
    moved, left = rekey(cells, parts)
    keyed.write_keyed_table(moved, f"{out}/table")
    left.write.mode("error").parquet(f"{out}/quarantine")


def wine_table_rekey_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wine table after all puts, under keys of each row's current type and region."""
    out = scratch_path(spark, "wine-rekeyed")
    current = merged_table(read_table(spark, data_dir, "wine_cells"), read_table(spark, data_dir, "cell_puts"))
    write_rekeyed(staged(current, "wine-current"), ["type", "region"], out)
    return spark.read.parquet(f"{out}/table").select("row_key", "old_row_key", "family", "qualifier", "value", "version")


WINE_TABLE_REKEY_SQL = f"""
WITH cells AS ({CELL_UPSERT_SQL}),
parts AS (SELECT row_key,
    coalesce(nullif(max(value) FILTER (WHERE family = 'q1' AND qualifier = 'type'), ''), nullif(split_part(row_key, '-', 1), '')) AS type,
    coalesce(nullif(max(value) FILTER (WHERE family = 'q1' AND qualifier = 'region'), ''), nullif(split_part(row_key, '-', 2), '')) AS region
    FROM cells GROUP BY row_key),
numbered AS (SELECT row_key AS old_row_key, type || '-' || region || '-' || (row_number() OVER (ORDER BY row_key) - 1) AS new_key
    FROM parts WHERE NOT contains(type, '-') AND NOT contains(region, '-'))
SELECT new_key AS row_key, old_row_key, family, qualifier, value, version
FROM cells JOIN numbered ON cells.row_key = old_row_key"""


# Appending -------------------------------------------------------------------------

def field_texts(region) -> list:
    """The text of every field of a ``line`` as its cell holds it."""
    pieces = split_pieces("line")
    text = {name: piece(pieces, n) if name == "type" else F.trim(piece(pieces, n)) for n, name in enumerate(WINE_FIELDS)}
    text["region"] = region.cast("string")
    return [value.alias(name) for name, value in text.items()]


def loadable_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Wine lines whose fields can become cells under a composite key, as ``rec_key, line``
    and the text of every field, and the others with a reason."""
    tagged = delimited.tag_lines(lines, delimited.WINE_SPECS, delimited.wine_reason)
    usable_key = (F.col("type") != "") & ~F.col("type").contains("-") & (F.coalesce("region", F.lit(-1)) >= 0)
    reason = F.when((F.col("reason") == "ok") & ~usable_key, "bad_key").otherwise(F.col("reason"))
    tagged = tagged.select("rec_key", "line", "region", reason.alias("reason"))
    good = tagged.where(F.col("reason") == "ok").select("rec_key", "line", *field_texts(F.col("region")))
    return good, tagged.where(F.col("reason") != "ok").select("rec_key", "line", "reason")


def next_counter(cells: DataFrame) -> int:
    """One above the greatest number at the end of a row key, or 0."""
    last = F.regexp_extract("row_key", "-([0-9]+)$", 1).try_cast("long")
    greatest = cells.agg(F.max(last)).first()[0]
    return 0 if greatest is None else greatest + 1


def append_lines(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Load wine lines into the keyed table at ``table`` and return their cells.

    Rows are numbered on after the last one of the table, by record key and line, so a
    load never writes to a stored row.  New files are added to the family folders and no
    other file is touched.  Lines that cannot be loaded go to ``quarantine``.
    """
    good, bad = loadable_lines(lines)
    bad.write.mode("error").parquet(quarantine)
    # Equal lines are counted, then numbered one by one.  Their fields are cut out last.
    counted = good.groupBy("rec_key", "line").agg(F.count(F.lit(1)).alias("copies"))
    each = staged(counted.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies"), "new-lines")
    start = next_counter(keyed.read_keyed_table(lines.sparkSession, table))
    numbered = keyed.dense_index(each, ["rec_key", "line", "copy"], start, "counter")
    fields = numbered.select("counter", *field_texts(parse_int(piece(split_pieces("line"), 1))))
    keys = staged(fields.withColumn("key", keyed.composite_key(["type", "region", "counter"])).drop("counter"), "new-rows")
    # Whole rows move to their key range and become cells there.  These take many times the
    # bytes that were moved, so the cells, not the bytes, tell how many ranges are needed.
    ranges = math.ceil(keys.count() * len(WINE_VERTICAL_FAMILIES) / SORTED_CELLS) or 1
    (keyed.to_cells(keys.repartitionByRange(ranges, "key"), "key", WINE_VERTICAL_FAMILIES).withColumn("version", F.localtimestamp())
          .sortWithinPartitions("family", "row_key", "qualifier").write.mode("append").partitionBy("family").parquet(table))
    return keyed.to_cells(keys, "key", WINE_VERTICAL_FAMILIES)


def wine_lines_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the raw wine lines to a copy of the wine keyed table; returns the new cells."""
    out = scratch_path(spark, "wine-appended")
    keyed.write_keyed_table(read_table(spark, data_dir, "wine_cells"), f"{out}/table")
    return append_lines(read_table(spark, data_dir, "wine_lines"), f"{out}/table", f"{out}/quarantine")


_FIELD_TEXT = {"type": "s[1]", "region": "CAST(region AS VARCHAR)"}
WINE_LINES_APPEND_SQL = f"""
WITH loaded AS (SELECT *, row_number() OVER (ORDER BY rec_key, line) + (
        SELECT coalesce(max(try_cast(regexp_extract(row_key, '-([0-9]+)$', 1) AS BIGINT)), -1) FROM wine_cells) AS counter
    FROM (SELECT rec_key, line, string_split(line, ',') AS s, {sql_int("string_split(line, ',')[2]")} AS region FROM wine_lines)
    WHERE len(s) >= 15 AND s[1] <> '' AND NOT contains(s[1], '-') AND region >= 0
        AND {" AND ".join(f"{sql_decimal(f's[{n}]')} IS NOT NULL" for n in range(3, 16))})
""" + " UNION ALL ".join(
    f"SELECT s[1] || '-' || region || '-' || counter AS row_key, '{WINE_VERTICAL_FAMILIES[name]}' AS family, "
    f"'{name}' AS qualifier, {_FIELD_TEXT.get(name, f"trim(s[{n}], ' ')")} AS value FROM loaded"
    for n, name in enumerate(WINE_FIELDS, 1))
