"""Folding arrived puts into a keyed table, again and again.

Every compaction writes a new folder and leaves its input as it is:

* ``cells``: one row per cell, partitioned by family and sorted by row key, with the
  ``put_id`` of the put that wrote it (null for a stored cell) and the number of the
  ``compaction`` that folded it in (0 for a stored cell);
* ``quarantine``: the puts of this compaction that name an unknown family;
* ``manifest``: the number of the compaction and the time before which every put is
  in the table.  It is written last, so a folder without it is not complete.

The next compaction reads the table and only the puts received since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators import keyed
from cellar.plans.cells import CELL_UPSERT_SQL, distinct_puts, split_puts
from cellar.session import scratch_path
from cellar.sources.tables import read_table

MANIFEST = "compaction int, received_before timestamp_ntz"
FIRST_COMPACTION = dt.datetime(2026, 5, 15)


def _newest(rows: DataFrame) -> DataFrame:
    """The winner of each cell: the greatest version, then a put, then the greatest put_id."""
    order = F.struct("version", F.col("put_id").isNotNull().alias("is_put"), "put_id", "value", "compaction")
    return rows.groupBy(*keyed.CELL_KEY).agg(F.max(order).alias("w")).select(
        *keyed.CELL_KEY, "w.value", "w.version", "w.put_id", "w.compaction")


def read_compacted(spark: SparkSession, table: str) -> DataFrame:
    """The cells of a compacted table."""
    return spark.read.parquet(f"{table}/cells").select(*keyed.CELL_KEY, "value", "version", "put_id", "compaction")


def read_manifest(spark: SparkSession, table: str) -> tuple[int, dt.datetime | None]:
    """The number of a table's compaction, and the time before which it holds all puts.
    Fails if the table was not written to its end."""
    row = spark.read.schema(MANIFEST).parquet(f"{table}/manifest").first()
    return row["compaction"], row["received_before"]


def compact_puts(spark: SparkSession, table: DataFrame | str, puts: DataFrame, out: str,
                 received_before: dt.datetime | None = None) -> None:
    """Fold the puts received since the last compaction into a new table at ``out``.

    ``table`` is the folder of the last compaction or, for the first one, a table of
    stored cells.  Puts received at ``received_before`` or later stay for the next
    compaction; without it, all that have arrived are folded in.  An existing ``out``
    is refused.

    A compacted table has one row per cell.  It is dealt by ranges of its row keys
    once, for merging and for writing, and joined there by one row per changed cell.
    """
    number, since = read_manifest(spark, table) if isinstance(table, str) else (0, None)
    if since is not None:
        puts = puts.where(F.col("received_at") >= F.lit(since))
    if received_before is None:
        last = puts.agg(F.expr("max(received_at) + INTERVAL '0.000001' SECOND")).first()[0]
        received_before = last or since
    else:
        puts = puts.where(F.col("received_at") < F.lit(received_before))
    valid, unknown = split_puts(puts)
    fresh = _newest(valid.withColumn("compaction", F.lit(number + 1)))
    if isinstance(table, str):
        stored = read_compacted(spark, table)
    else:
        stored = _newest(table.withColumns({"put_id": F.lit(None).cast("long"), "compaction": F.lit(0)}))
    merged = _newest(stored.unionByName(fresh).repartitionByRange("row_key"))
    (merged.sortWithinPartitions("family", "row_key", "qualifier")
           .write.mode("error").partitionBy("family").parquet(f"{out}/cells"))
    distinct_puts(unknown).write.mode("error").parquet(f"{out}/quarantine")
    spark.createDataFrame([(number + 1, received_before)], MANIFEST).coalesce(1).write.mode("error").parquet(f"{out}/manifest")


def cell_repeated_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the wine keyed table with the puts received before 2026-05-15, then the
    result with those received since; each cell names the compaction that changed it last."""
    puts = read_table(spark, data_dir, "cell_puts")
    first, second = (scratch_path(spark, f"compaction-{n}") for n in (1, 2))
    compact_puts(spark, read_table(spark, data_dir, "wine_cells"), puts, first, FIRST_COMPACTION)
    compact_puts(spark, first, puts, second)
    return read_compacted(spark, second).drop("put_id")


CELL_REPEATED_COMPACTION_SQL = CELL_UPSERT_SQL.replace(
    "max(version) AS version FROM",
    "max(version) AS version, arg_max(compaction, (version, src, pid)) AS compaction FROM", 1).replace(
    "-1 AS pid", "-1 AS pid, 0 AS compaction").replace(
    "1, put_id FROM", "1, put_id, CASE WHEN received_at < TIMESTAMP '2026-05-15 00:00:00' THEN 1 ELSE 2 END FROM")
