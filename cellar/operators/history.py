"""Validity periods of cell versions, and even splits of a table's key range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.operators.keyed import CELL_KEY
from cellar.session import staged

# Versions of one cell that a single task orders, and the pieces of a cell with more.
CELL_VERSIONS, PIECES = 1_000_000, 256


def version_periods(cells: DataFrame, puts: DataFrame, cell_versions: int = CELL_VERSIONS,
                    pieces: int = PIECES) -> DataFrame:
    """Every version that a cell ever had, with the period in which it was the newest.

    Among equal versions of a cell a put beats a stored value and a greater ``put_id``
    a smaller one.  Returns the cell, ``value``, ``valid_from`` and ``valid_to``, the
    cell's next version or null.

    A cell with over ``cell_versions`` versions is cut into ``pieces`` even pieces of
    time.  A window only spans one piece, and the last version of a piece takes its
    end from the short table of the pieces' first versions.
    """
    columns = [*CELL_KEY, "version", "value"]
    written = cells.select(*columns, F.lit(None).cast("long").alias("put_id")).unionByName(
        puts.select(*columns, F.col("put_id").cast("long")))
    many = written.groupBy(*CELL_KEY).count().where(F.col("count") > cell_versions).drop("count")
    cuts = F.percentile_approx("version", [n / pieces for n in range(1, pieces)], 10 * pieces)
    large = staged(written.join(many, CELL_KEY, "left_semi").groupBy(*CELL_KEY).agg(cuts.alias("cuts")), "large-cells")
    piece = F.size(F.filter("cuts", lambda at: at <= F.col("version")))

    winner = F.max(F.struct(F.col("put_id").isNotNull(), "put_id", "value"))["value"]
    versions = (written.groupBy(*CELL_KEY, "version").agg(winner.alias("value"))
                       .join(large, CELL_KEY, "left").withColumn("piece", F.when(F.col("cuts").isNull(), 0).otherwise(piece))
                       .drop("cuts"))
    following = F.lead("version").over(Window.partitionBy(*CELL_KEY, "piece").orderBy("version"))
    firsts = written.join(large, CELL_KEY).groupBy(*CELL_KEY, piece.alias("piece")).agg(F.min("version").alias("first"))
    starts = firsts.select(*CELL_KEY, "piece", F.lead("first").over(
        Window.partitionBy(*CELL_KEY).orderBy("piece")).alias("next_piece"))
    return versions.withColumn("following", following).join(starts, [*CELL_KEY, "piece"], "left").select(
        *CELL_KEY, "value", F.col("version").alias("valid_from"), F.coalesce("following", "next_piece").alias("valid_to"))


def split_keys(cells: DataFrame, ranges: int) -> DataFrame:
    """Cut the row keys, in byte order, into ``ranges`` ranges of about equally many
    cell versions.

    Returns ``range_no`` from 1, ``start_key`` (included, null for the first range),
    ``stop_key`` (excluded, null for the last) and the exact ``rows`` and ``cells`` of
    each range.  Copies of a version count once.  A range differs from an even share
    by the largest row at most; a row that is larger than a share leaves fewer ranges.

    Rows are sorted over many tasks.  The sums of these tell in which of them a
    boundary lies, and only there the rows are added up one by one.
    """
    rows = (cells.select(*CELL_KEY, "version").distinct().groupBy("row_key").agg(F.count(F.lit(1)).alias("cells"))
                 .repartitionByRange("row_key").withColumn("part", F.spark_partition_id()))
    rows = staged(rows, "row-sizes")
    before = F.sum("here").over(Window.orderBy("part")) - F.col("here")
    parts = rows.groupBy("part").agg(F.sum("cells").alias("here")).withColumns(
        {"before": before, "all": F.sum("here").over(Window.partitionBy())})
    # Boundary k lies in the row that holds position k * all / ranges.
    places = parts.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(ranges)))).where(
        (F.col("k") * F.col("all") >= F.col("before") * ranges)
        & (F.col("k") * F.col("all") < (F.col("before") + F.col("here")) * ranges))
    upto = F.col("before") + F.sum("cells").over(Window.partitionBy("k").orderBy("row_key"))
    found = (rows.join(F.broadcast(places), "part").withColumn("upto", upto)
                 .where(F.col("upto") * ranges > F.col("k") * F.col("all")).groupBy("k").agg(F.min("row_key").alias("key")))
    keys = sorted({r["key"] for r in found.collect()})
    starts = F.array(*map(F.lit, keys)).cast("array<string>")
    ranged = rows.groupBy(F.size(F.filter(starts, lambda key: key <= F.col("row_key"))).alias("n")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("cells").alias("cells"))
    # The first range is empty if a boundary lies in the first row.
    skipped = F.min("n").over(Window.partitionBy())
    start = F.when(F.col("n") > skipped, F.get(starts, F.col("n") - 1))
    return ranged.select((F.col("n") - skipped + 1).alias("range_no"), start.alias("start_key"),
                         F.get(starts, F.col("n")).alias("stop_key"), "rows", "cells")
