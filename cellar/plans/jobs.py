"""Running the jobs by name with input and output paths.

Text jobs read a Parquet table of ``rec_key, line`` rows (or a SequenceFile
of Text pairs with ``input_format="sequence"``) and write text lines in the
job's output format.  Load jobs write keyed tables; scan jobs render them.
Every job refuses an output path that already exists.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators import keyed
from cellar.plans import cells as cell_queries
from cellar.plans import line_jobs as lj
from cellar.plans.adult_lines import PROJECTION_FIELDS as ADULT_PROJECTION
from cellar.plans.loads import WINE_LOAD_KEY_DESIGN_SQL as L_SQL
from cellar.plans.loads import IncrementalKeyDesignLoad, adult_cells, read_loaded_table, run_wine_load, runs_per_batch
from cellar.plans.wine_lines import PROJECTION_FIELDS as WINE_PROJECTION
from cellar.schemas import ADULT_FIELDS, WINE_FIELDS
from cellar.session import scratch_path
from cellar.sources import delimited, sinks
from cellar.sources.sequence_file import read_sequence_file
from cellar.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def read_lines(spark: SparkSession, path: str, input_format: str = "parquet") -> DataFrame:
    """Job input as ``rec_key, line``."""
    if input_format == "sequence":
        return read_sequence_file(spark, path).select(
            F.col("key").alias("rec_key"), F.col("value").alias("line"))
    return spark.read.parquet(path).select("rec_key", "line")


def _keyed(key: str, columns: list[str]):
    return lambda df, out: sinks.write_keyed_text(df, out, key, columns)


def _pairs(df: DataFrame, out: str) -> None:
    sinks.write_pair_text(df, out)


# name -> (builder over rec_key/line rows, writer of the result)
TEXT_JOBS: dict[str, tuple[Callable[[DataFrame], DataFrame], Callable[[DataFrame, str], None]]] = {
    "wine_projection_job": (lambda l: lj.project_fields(l, WINE_FIELDS, WINE_PROJECTION),
                            _keyed("rec_key", WINE_PROJECTION)),
    "wine_selection_job": (lambda l: lj.select_field_equals(l, WINE_FIELDS, "type", "type_1"),
                           _keyed("rec_key", ["line"])),
    "wine_sum_by_type_job": (lambda l: lj.sum_by(l, WINE_FIELDS, "type", "col"),
                             _keyed("type", ["total"])),
    "wine_avg_by_type_job": (lambda l: lj.avg_by(l, WINE_FIELDS, "type", "col"),
                             _keyed("type", ["mean"])),
    "wine_cartesian_job": (lambda l: lj.cartesian(l, WINE_FIELDS, "type", "type_1", "type_2"),
                           _pairs),
    "wine_join_region_job": (lambda l: lj.equi_join_on(l, WINE_FIELDS, "type", "type_1",
                                                       "type_2", "region"), _pairs),
    "adult_projection_job": (lambda l: lj.project_fields(l, ADULT_FIELDS, ADULT_PROJECTION),
                             _keyed("rec_key", ADULT_PROJECTION)),
    "adult_selection_job": (lambda l: lj.select_field_equals(l, ADULT_FIELDS, "native_country",
                                                             "Italy"),
                            _keyed("rec_key", ["line"])),
    "adult_sum_gain_by_country_job": (
        lambda l: lj.sum_by(l, ADULT_FIELDS, "native_country", "capital_gain"),
        _keyed("native_country", ["total"])),
    "adult_avg_gain_by_country_job": (
        lambda l: lj.avg_by(l, ADULT_FIELDS, "native_country", "capital_gain"),
        _keyed("native_country", ["mean"])),
    "adult_cartesian_job": (lambda l: lj.cartesian(l, ADULT_FIELDS, "native_country", "Italy",
                                                   "Ecuador"), _pairs),
}

VALIDATE_JOBS = {"wine_lines_validate_job": (delimited.WINE_SPECS, delimited.wine_reason),
                 "adult_lines_validate_job": (delimited.ADULT_SPECS, delimited.adult_reason)}


def run_job(spark: SparkSession, name: str, input_path: str, output_path: str,
            input_format: str = "parquet") -> dict:
    """Run a line job by name; returns counts of what it wrote."""
    lines = read_lines(spark, input_path, input_format)
    if name in TEXT_JOBS:
        build, write = TEXT_JOBS[name]
        write(build(lines), output_path)
        return {"lines": spark.read.text(output_path).count()}
    if name in VALIDATE_JOBS:
        specs, reason = VALIDATE_JOBS[name]
        # Both outputs come from one parse of each line.
        tagged = delimited.tag_lines(lines, specs, reason).persist()
        try:
            valid, quarantine = delimited.split_tagged(tagged, specs)
            valid.write.mode("error").parquet(f"{output_path}/valid")
            quarantine.write.mode("error").parquet(f"{output_path}/quarantine")
        finally:
            tagged.unpersist()
        report = {"valid": spark.read.parquet(f"{output_path}/valid").count(),
                  "quarantined": spark.read.parquet(f"{output_path}/quarantine").count()}
        log.info("%s: %d valid, %d quarantined", name, report["valid"], report["quarantined"])
        return report
    if name == "adult_projection_csv_job":
        staged = f"{output_path}/input_csv"
        delimited.write_csv_lines(lines, staged)
        projected = delimited.project_csv(spark, staged, ADULT_PROJECTION)
        (projected.select(F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                                            for c in ADULT_PROJECTION]).alias("value"))
                  .write.mode("error").text(f"{output_path}/projection"))
        return {"lines": spark.read.text(f"{output_path}/projection").count()}
    raise ValueError(f"unknown job {name!r}")


# Keyed tables ---------------------------------------------------------------------

def run_load(spark: SparkSession, layout: str, source: str, table: str,
             records: str = "wine") -> dict:
    """Load delivered records (Parquet) into a new keyed table."""
    if records == "adult":
        if layout != "plain":
            raise ValueError("census records load in the plain layout only")
        cells = adult_cells(spark.read.parquet(source)).withColumn("version", F.localtimestamp())
        keyed.write_keyed_table(cells, table)
        return {"cells": keyed.read_keyed_table(spark, table).count(), "left_out": 0}
    report = run_wine_load(spark, layout, source, table)
    return {"cells": report.cells, "left_out": report.left_out}


SCAN_LAYOUTS = ("all", "q1", "prefix", "range")


def scan_table(spark: SparkSession, layout: str, table: str, output: str | None = None,
               start: str | None = None, stop: str | None = None,
               families: list[str] | None = None, prefix: list[str] | None = None) -> DataFrame:
    """Render the newest rows of a keyed table; with ``output`` also write
    ``row_key<TAB>line`` text in row-key byte order.

    ``families``, ``prefix`` (leading key parts) and the key bounds narrow any
    layout, all together if given.  The layouts ``q1`` and ``prefix`` fill in
    the family ``q1`` and the prefix of type_3 in region 0 where none is given.
    """
    if layout not in SCAN_LAYOUTS:
        raise ValueError(f"unknown scan layout {layout!r}; use one of {SCAN_LAYOUTS}")
    if layout == "q1":
        families = families or cell_queries.SCAN_FAMILIES
    elif layout == "prefix":
        prefix = prefix or cell_queries.SCAN_PREFIX
    cells = keyed.scan_key_range(read_loaded_table(spark, table), start, stop)
    if families:
        cells = keyed.scan_families(cells, families)
    if prefix:
        cells = keyed.scan_key_prefix(cells, prefix)
    rows = keyed.render_rows(keyed.newest_cells(cells))
    if output:
        sinks.write_keyed_text(rows, output, "row_key", ["line"], in_key_order=True)
    return rows


def run_upsert(spark: SparkSession, table: str, puts: str, output: str) -> dict:
    """Merge puts into a keyed table, writing the merged table to a new path
    (sorted by row key) and the puts to unknown families to a quarantine."""
    base = keyed.read_keyed_table(spark, table)
    put_rows = spark.read.parquet(puts)
    valid, invalid = cell_queries.split_puts(put_rows)
    keyed.write_keyed_table(keyed.upsert_latest(base, valid), f"{output}/table")
    cell_queries.distinct_puts(invalid).write.mode("error").parquet(f"{output}/quarantine")
    return {"cells": spark.read.parquet(f"{output}/table").count(),
            "quarantined": spark.read.parquet(f"{output}/quarantine").count()}


def run_compaction(spark: SparkSession, table: str, output: str, max_versions: int = 2) -> dict:
    """Keep the newest ``max_versions`` versions of every cell, in a new table."""
    kept = keyed.retain_versions(keyed.read_keyed_table(spark, table), max_versions)
    keyed.write_keyed_table(kept, output)
    return {"cells": keyed.read_keyed_table(spark, output).count()}


def export_lines(spark: SparkSession, table: str, output: str) -> dict:
    """Write the newest table state as ``rec_key<TAB>line`` job input."""
    cells = keyed.read_keyed_table(spark, table)
    rows = cell_queries.export_rows(cells)
    sinks.write_keyed_text(rows, output, "rec_key", ["line"])
    return {"lines": spark.read.text(output).count()}


def wine_key_design_roundtrip_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered wine records under composite keys into a new
    keyed table (family folders, row-key order) under the shared folder,
    then scan type_3 in region 0 from that table by key prefix."""
    table = scratch_path(spark, "wine-key-design")
    run_load(spark, "key_design", table_path(data_dir, "wine_records"), table)
    return scan_table(spark, "prefix", table)


WINE_KEY_DESIGN_ROUNDTRIP_SCAN_SQL = (
    "SELECT row_key, string_agg(qualifier || ':' || value, ',' ORDER BY family, qualifier) AS line "
    f"FROM ({L_SQL}) WHERE starts_with(row_key, 'type_3-0-') GROUP BY row_key")


def wine_load_scan_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered wine records under composite keys into a new keyed table,
    then print every row of that table."""
    table = scratch_path(spark, "wine-key-design")
    run_load(spark, "key_design", table_path(data_dir, "wine_records"), table)
    return scan_table(spark, "all", table)


WINE_LOAD_SCAN_ALL_SQL = (
    "SELECT row_key, string_agg(qualifier || ':' || value, ',' ORDER BY family, qualifier) AS line "
    f"FROM ({L_SQL}) GROUP BY row_key")


def wine_incremental_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wine records a few runs at a time, stop after two batches and load on, then print the
    type, region and flav of the type_3 rows of region 0 with a counter from 1 up to 5 as text."""
    table, records = scratch_path(spark, "wine-incremental"), read_table(spark, data_dir, "wine_records")
    runs = runs_per_batch(records)
    IncrementalKeyDesignLoad(spark, records, table, runs).run(max_batches=2)
    IncrementalKeyDesignLoad(spark, records, table, runs).run()
    return scan_table(spark, "range", table, start="type_3-0-1", stop="type_3-0-5", families=["q1"], prefix=["type_3", "0"])


WINE_INCREMENTAL_SCAN_SQL = (
    "SELECT row_key, string_agg(qualifier || ':' || value, ',' ORDER BY family, qualifier) AS line "
    f"FROM ({L_SQL}) WHERE family = 'q1' AND starts_with(row_key, 'type_3-0-') AND row_key >= 'type_3-0-1' "
    "AND row_key < 'type_3-0-5' GROUP BY row_key")
