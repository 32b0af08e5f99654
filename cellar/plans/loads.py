"""Loading delivered records into keyed tables, in three layouts.

* ``plain``: row key = the record's rank by seq_no (``"0"``, ``"1"``, ...),
  every field in family ``all``;
* ``vertical``: the same keys, ``type, region, flav`` in family ``q1`` and
  the other measures in ``others``;
* ``key_design``: composite keys ``type-region-counter`` with the vertical
  families, so rows of one type and region are adjacent and a prefix scan
  reads one key range.

Each distinct seq_no loads once.  The counter is a dense rank computed
without a global sort into one task (:func:`cellar.operators.keyed.dense_index`).
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators import keyed
from cellar.plans.records import distinct_records
from cellar.plans.sql_text import sql_java_double_text
from cellar.schemas import (ADULT_FIELDS, ADULT_QUALIFIERS, WINE_FIELDS, WINE_MEASURES,
                            WINE_PLAIN_FAMILIES, WINE_VERTICAL_FAMILIES)
from cellar.session import scratch_path
from cellar.sources.tables import read_table

log = logging.getLogger(__name__)

LAYOUTS = ("plain", "vertical", "key_design")
ADULT_PLAIN_FAMILIES = {f: "all" for f in ADULT_FIELDS}
# Batches of a whole incremental load.
LOAD_BATCHES = 8


def ranked_records(records: DataFrame, fields: list[str]) -> DataFrame:
    """Distinct records with ``counter``, their rank by seq_no from 0."""
    recs = distinct_records(records).select("seq_no", *fields)
    return keyed.dense_index(recs, ["seq_no"], name="counter")


def wine_cells(records: DataFrame, layout: str) -> tuple[DataFrame, DataFrame]:
    """(cells, records left out for a null key part) of a wine load."""
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}; use one of {LAYOUTS}")
    ranked = ranked_records(records, WINE_FIELDS)
    if layout == "key_design":
        ranked = ranked.withColumn("_key", keyed.composite_key(["type", "region", "counter"]))
        families = WINE_VERTICAL_FAMILIES
    else:
        ranked = ranked.withColumn("_key", F.col("counter").cast("string"))
        families = WINE_VERTICAL_FAMILIES if layout == "vertical" else WINE_PLAIN_FAMILIES
    left_out = ranked.where(F.col("_key").isNull()).select("seq_no", "counter", "type", "region")
    cells = keyed.to_cells(ranked.where(F.col("_key").isNotNull()), "_key", families)
    return cells, left_out


def adult_cells(records: DataFrame) -> DataFrame:
    """Cells of the census plain layout, with renamed qualifiers."""
    ranked = ranked_records(records, ADULT_FIELDS)
    ranked = ranked.withColumn("_key", F.col("counter").cast("string"))
    return keyed.to_cells(ranked, "_key", ADULT_PLAIN_FAMILIES, ADULT_QUALIFIERS)


def wine_load_plain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wine_cells(read_table(spark, data_dir, "wine_records"), "plain")[0]


def wine_load_vertical_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wine_cells(read_table(spark, data_dir, "wine_records"), "vertical")[0]


def wine_load_key_design_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wine_cells(read_table(spark, data_dir, "wine_records"), "key_design")[0]


def adult_load_plain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return adult_cells(read_table(spark, data_dir, "adult_records"))


def adult_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the census table loaded from the delivered records."""
    return keyed.render_rows(adult_load_plain_job(spark, data_dir))


_WINE_DISTINCT_SQL = ("(SELECT *, row_number() OVER (ORDER BY seq_no) - 1 AS counter FROM "
                      "(SELECT DISTINCT ON (seq_no) * FROM wine_records ORDER BY seq_no, run_id, run_pos))")


def _cells_sql(key_expr: str, families: dict[str, str], source: str,
               qualifiers: dict[str, str] | None = None) -> str:
    qualifiers = qualifiers or {}
    text = lambda f: sql_java_double_text(f) if f in WINE_MEASURES else f"CAST({f} AS VARCHAR)"
    return " UNION ALL ".join(
        f"SELECT {key_expr} AS row_key, '{fam}' AS family, '{qualifiers.get(f, f)}' AS qualifier, "
        f"{text(f)} AS value FROM {source} WHERE {f} IS NOT NULL AND {key_expr} IS NOT NULL"
        for f, fam in families.items())


WINE_LOAD_PLAIN_SQL = _cells_sql("CAST(counter AS VARCHAR)", WINE_PLAIN_FAMILIES,
                                 _WINE_DISTINCT_SQL)
WINE_LOAD_VERTICAL_SQL = _cells_sql("CAST(counter AS VARCHAR)", WINE_VERTICAL_FAMILIES,
                                    _WINE_DISTINCT_SQL)
WINE_LOAD_KEY_DESIGN_SQL = _cells_sql(
    "(type || '-' || CAST(region AS VARCHAR) || '-' || CAST(counter AS VARCHAR))",
    WINE_VERTICAL_FAMILIES, _WINE_DISTINCT_SQL)
ADULT_LOAD_PLAIN_SQL = _cells_sql(
    "CAST(counter AS VARCHAR)", ADULT_PLAIN_FAMILIES,
    "(SELECT *, row_number() OVER (ORDER BY seq_no) - 1 AS counter FROM "
    "(SELECT DISTINCT ON (seq_no) * FROM adult_records ORDER BY seq_no, run_id, run_pos))", ADULT_QUALIFIERS)
ADULT_SCAN_SQL = (
    f"SELECT row_key, string_agg(qualifier || ':' || value, ',' ORDER BY family, qualifier) "
    f"AS line FROM ({ADULT_LOAD_PLAIN_SQL}) GROUP BY row_key")


# The load job ------------------------------------------------------------------

@dataclass
class LoadReport:
    cells: int
    left_out: int


def run_wine_load(spark: SparkSession, layout: str, source: str, table: str,
                  version=None) -> LoadReport:
    """Load a wine record table (Parquet at ``source``) into a new keyed
    table at ``table``; an existing table path is refused.  Cells carry
    ``version`` (the load time by default)."""
    records = spark.read.parquet(source)
    cells, left_out = wine_cells(records, layout)
    stamp = F.lit(version) if version is not None else F.localtimestamp()
    keyed.write_keyed_table(cells.withColumn("version", stamp), table)
    report = LoadReport(cells=keyed.read_keyed_table(spark, table).count(),
                        left_out=left_out.count())
    if report.left_out:
        log.warning("%d records left out for a null key part", report.left_out)
    return report


# Incremental load with restarts ---------------------------------------------------

class IncrementalKeyDesignLoad:
    """Composite-key wine load that consumes deliveries in (run_id, run_pos)
    order, a batch of runs at a time, and can stop and resume.

    Folder layout under ``table`` (``A`` is a fresh id per attempt):

    * ``cells/batch=N/attempt=A``: the cells first loaded by batch N, a folder for each family;
    * ``keys/batch=N/attempt=A``: seq_no and counter of those records, the
      durable record of what is loaded;
    * ``progress/batch=N/attempt=A``: the commit record of batch N, written
      last.

    Every attempt writes new folders and nothing is overwritten.  After a
    stop, the batch is loaded again from the last commit under a new
    attempt; readers only use committed attempts, so an attempt cut short
    is never seen and no cell is doubled.  Records are numbered by their
    rank by seq_no over all records, which requires first deliveries to
    arrive in seq_no order; a record that would renumber earlier keys
    stops the load with an error.
    """

    PROGRESS_SCHEMA = "state string, batch long, attempt string"
    CELL_SCHEMA = ("row_key string, family string, qualifier string, value string, "
                   "version timestamp_ntz, batch long, attempt string")
    KEY_SCHEMA = "seq_no long, counter long, row_key string, batch long, attempt string"

    def __init__(self, spark: SparkSession, records: DataFrame | None, table: str,
                 runs_per_batch: int = 1):
        self.spark = spark
        self.records = records
        self.table = table.rstrip("/")
        self.runs_per_batch = runs_per_batch

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(self.PROGRESS_SCHEMA).json(f"{self.table}/progress")
        except AnalysisException:  # no batch committed yet
            return None

    def has_commits(self) -> bool:
        return self._commits() is not None

    def _progress(self) -> dict | None:
        commits = self._commits()
        row = commits.orderBy(F.col("batch").desc()).first() if commits is not None else None
        return json.loads(row["state"]) if row else None

    def _committed(self, kind: str, schema: str) -> DataFrame:
        """Rows of ``kind`` written by committed attempts only."""
        commits = self._commits()
        if commits is None:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(f"{self.table}/{kind}")
        return df.join(commits.select("batch", "attempt"), ["batch", "attempt"], "left_semi")

    def step(self) -> bool:
        """Load the next batch; returns False when nothing is left."""
        state = self._progress() or {"batch": -1, "run_id": None, "run_pos": None,
                                     "loaded": 0, "max_seq": None, "left_out": 0}
        recs = self.records
        if state["run_id"] is not None:
            recs = recs.where(
                (F.col("run_id") > state["run_id"])
                | ((F.col("run_id") == state["run_id"]) & (F.col("run_pos") > state["run_pos"])))
        runs = [r["run_id"] for r in recs.select("run_id").distinct()
                .orderBy("run_id").limit(self.runs_per_batch).collect()]
        if not runs:
            return False
        batch = recs.where(F.col("run_id") <= runs[-1])
        last = batch.agg(F.max(F.struct("run_id", "run_pos")).alias("m")).first()["m"]
        fresh = distinct_records(batch).select("seq_no", *WINE_FIELDS)
        if state["batch"] >= 0:
            # Merged, since all loaded keys would pass through the driver to be broadcast.
            loaded = self._committed("keys", self.KEY_SCHEMA).select("seq_no").hint("merge")
            fresh = fresh.join(loaded, "seq_no", "left_anti")
        n_batch = state["batch"] + 1
        attempt = uuid.uuid4().hex
        where = f"batch={n_batch}/attempt={attempt}"
        bounds = fresh.agg(F.count(F.lit(1)).alias("n"), F.min("seq_no").alias("lo"),
                           F.max("seq_no").alias("hi")).first()
        if bounds["n"] and state["max_seq"] is not None and bounds["lo"] <= state["max_seq"]:
            raise RuntimeError(
                f"record {bounds['lo']} arrives after record {state['max_seq']}; "
                "numbering it would renumber loaded keys")
        left_out = 0
        if bounds["n"]:
            ranked = keyed.dense_index(fresh, ["seq_no"], start=state["loaded"], name="counter")
            ranked = ranked.withColumn(
                "_key", keyed.composite_key(["type", "region", "counter"])).checkpoint()
            cells = keyed.to_cells(ranked.where(F.col("_key").isNotNull()), "_key",
                                   WINE_VERTICAL_FAMILIES)
            keyed.write_keyed_table(cells.withColumn("version", F.localtimestamp()),
                                    f"{self.table}/cells/{where}")
            (ranked.select("seq_no", "counter", F.col("_key").alias("row_key"))
                   .write.mode("error").parquet(f"{self.table}/keys/{where}"))
            left_out = ranked.where(F.col("_key").isNull()).count()
        new_state = {"batch": n_batch, "run_id": last["run_id"], "run_pos": last["run_pos"],
                     "loaded": state["loaded"] + bounds["n"],
                     "max_seq": bounds["hi"] if bounds["n"] else state["max_seq"],
                     "left_out": state["left_out"] + left_out}
        self.spark.createDataFrame([(json.dumps(new_state),)], "state string") \
            .write.mode("error").json(f"{self.table}/progress/{where}")
        return True

    def run(self, max_batches: int | None = None) -> int:
        done = 0
        while (max_batches is None or done < max_batches) and self.step():
            done += 1
        return done

    def cells(self) -> DataFrame:
        """Cells of the committed batches (an attempt cut short is invisible)."""
        return self._committed("cells", self.CELL_SCHEMA).drop("batch", "attempt")


def runs_per_batch(records: DataFrame, batches: int = LOAD_BATCHES) -> int:
    """Runs to load at a time, so that all of them take at most ``batches`` batches.

    Each batch looks at the keys of those before it, so a number of batches that
    grows with the runs would make the work grow with its square.
    """
    return max(1, math.ceil(records.select("run_id").distinct().count() / batches))


def read_loaded_table(spark: SparkSession, table: str) -> DataFrame:
    """Cells of a keyed table, whether it was loaded at once or in batches.
    Filters on families and keys reach the files of both."""
    load = IncrementalKeyDesignLoad(spark, None, table)
    return load.cells() if load.has_commits() else keyed.read_keyed_table(spark, table)


def wine_load_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental composite-key load to the end, a few runs per batch,
    into a new table under the shared folder, and return its cells."""
    records = read_table(spark, data_dir, "wine_records")
    load = IncrementalKeyDesignLoad(spark, records, scratch_path(spark, "wine-incremental"), runs_per_batch(records))
    load.run()
    return load.cells().select("row_key", "family", "qualifier", "value")
