"""Keyed-table loads: layouts, refusal of existing tables, incremental
loading with stops and restarts."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cellar.operators import keyed
from cellar.plans import jobs, loads


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def records(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "wine_records.parquet"))


def test_layouts(records):
    plain = loads.wine_cells(records, "plain")[0]
    vertical = loads.wine_cells(records, "vertical")[0]
    key_design, left_out = loads.wine_cells(records, "key_design")
    assert {r[0] for r in plain.select("family").distinct().collect()} == {"all"}
    fam = {(r.qualifier, r.family) for r in vertical.select("qualifier", "family").distinct().collect()}
    assert ("flav", "q1") in fam and ("alc", "others") in fam and ("type", "q1") in fam
    n_records = records.select("seq_no").distinct().count()
    assert plain.select("row_key").distinct().count() == n_records
    keys = [int(r[0]) for r in plain.select("row_key").distinct().collect()]
    assert sorted(keys) == list(range(n_records))
    null_region = records.where(F.col("region").isNull()).select("seq_no").distinct().count()
    assert left_out.count() <= null_region
    assert key_design.select("row_key").distinct().count() == n_records - left_out.count()
    # values read back to the same numbers
    first = records.groupBy("seq_no").agg(F.min(F.struct("run_id", "run_pos", "alc")).alias("f"))
    alcs = sorted(r[0] for r in first.select("f.alc").collect() if r[0] is not None)
    loaded = sorted(float(r[0]) for r in plain.where(F.col("qualifier") == "alc").select("value").collect())
    assert loaded == alcs


def test_load_job_writes_sorted_families_and_refuses_existing(spark, data_root, tmp_out):
    src = os.path.join(data_root, "odd", "wine_records.parquet")
    table = f"{tmp_out}/table"
    report = loads.run_wine_load(spark, "key_design", src, table)
    assert report.cells > 0 and report.left_out > 0
    assert sorted(f for f in os.listdir(table) if f.startswith("family=")) == [
        "family=others", "family=q1"]
    with pytest.raises(Exception):
        loads.run_wine_load(spark, "key_design", src, table)
    part_keys = []
    folder = f"{table}/family=q1"
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            ks = [r[0] for r in spark.read.parquet(f"{folder}/{f}").select("row_key").collect()]
            assert ks == sorted(ks)
            part_keys.append((ks[0], ks[-1]))
    for (lo1, hi1), (lo2, hi2) in zip(part_keys, part_keys[1:]):
        assert hi1 <= lo2


def test_incremental_load_with_stops_equals_full_load(spark, records, tmp_out):
    full = loads.wine_cells(records, "key_design")[0]
    table = f"{tmp_out}/inc"
    first = loads.IncrementalKeyDesignLoad(spark, records, table)
    assert first.run(max_batches=1) == 1
    # A stop after a batch's cells were written but before its commit:
    # the batch is loaded again on restart without doubling its cells.
    second = loads.IncrementalKeyDesignLoad(spark, records, table)
    assert second.run(max_batches=1) == 1
    # Dropping the commit record of batch 1 leaves its cells uncommitted.
    progress = f"{table}/progress/batch=1"
    shutil.rmtree(progress)
    resumed = loads.IncrementalKeyDesignLoad(spark, records, table)
    resumed.run()
    assert not resumed.step()
    got = resumed.cells().select("row_key", "family", "qualifier", "value")
    assert got.count() == full.count()
    assert rows(got) == rows(full)


def test_scans_of_a_table_loaded_in_batches(spark, records, data_root, tmp_out):
    whole, parts = f"{tmp_out}/whole", f"{tmp_out}/parts"
    loads.run_wine_load(spark, "key_design", os.path.join(data_root, "odd", "wine_records.parquet"), whole)
    loads.IncrementalKeyDesignLoad(spark, records, parts).run(max_batches=1)
    loads.IncrementalKeyDesignLoad(spark, records, parts).run()
    for choice in ({"layout": "all"}, {"layout": "q1"}, {"layout": "prefix"},
                   {"layout": "all", "families": ["others"], "prefix": ["type_1"], "start": "type_1-1", "stop": "type_1-3"}):
        found = jobs.scan_table(spark, table=parts, **choice)
        assert found.count() > 0
        assert rows(found) == rows(jobs.scan_table(spark, table=whole, **choice))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(row_key,type_1-1)" in plan
    assert "PartitionFilters: [family" in plan or "(family#" in plan.split("PartitionFilters:")[1][:200]


def test_out_of_order_record_is_refused(spark, records, tmp_out):
    # Made-up delivery order: the highest seq_no arrives in the first run.
    top = records.agg(F.max("seq_no")).first()[0]
    first_run = records.agg(F.min("run_id")).first()[0]
    shuffled = records.withColumn(
        "run_id", F.when(F.col("seq_no") == top, F.lit(first_run)).otherwise(F.col("run_id")))
    load = loads.IncrementalKeyDesignLoad(spark, shuffled, f"{tmp_out}/bad")
    with pytest.raises(RuntimeError, match="renumber"):
        load.run()


def test_many_runs_load_in_few_batches(spark):
    """A batch for each run would read the keys of all batches before it, run after run."""
    for runs, per_batch in [(0, 1), (5, 1), (8, 1), (9, 2), (4_000, 500)]:
        assert loads.runs_per_batch(spark.range(2 * runs).selectExpr("id div 2 AS run_id")) == per_batch
