"""Keys, cells, scans and merges of keyed tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellar.operators import keyed
from cellar.schemas import WINE_VERTICAL_FAMILIES
from cellar.sources import delimited


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def small_records(small_wine):
    return delimited.parse_permissive(small_wine, delimited.WINE_SPECS)


@pytest.fixture()
def small_table(small_records):
    """Composite keys over the small table, ordered by record key."""
    indexed = keyed.dense_index(small_records, ["rec_key"], name="counter")
    keyed_rows = indexed.withColumn("key", keyed.composite_key(["type", "region", "counter"]))
    return keyed.to_cells(keyed_rows, "key", WINE_VERTICAL_FAMILIES)


def test_dense_index_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7919 % 5000).alias("v"))
    got = sorted((r.idx, r.v) for r in keyed.dense_index(df, ["v"], start=10).collect())
    assert got == [(i + 10, i) for i in range(5000)]


def test_composite_keys_of_small_table(small_table):
    keys = sorted({r[0] for r in small_table.select("row_key").collect()})
    assert {"type_3-0-5", "type_3-1-6", "type_3-10-7"} <= set(keys)
    assert len(keys) == 8


def test_null_key_part_makes_no_key(spark):
    df = spark.createDataFrame([("type_1", None, 3), ("type_2", 4, 5)], "t string, r int, c int")
    assert [r[0] for r in df.select(keyed.composite_key(["t", "r", "c"])).collect()] == [
        None, "type_2-4-5"]


def test_cells_and_families(small_table):
    assert small_table.count() == 120
    assert small_table.where(F.col("family") == "q1").count() == 24


def test_render_and_payload(small_table):
    q1 = keyed.render_rows(keyed.scan_families(small_table, ["q1"]))
    lines = dict(q1.collect())
    assert lines["type_3-0-5"] == "flav:0.4,region:0,type:type_3"
    lengths = dict(keyed.payload_length(small_table).collect())
    assert lengths["type_1-0-0"] == 52


def test_key_range_and_prefix_scans(small_table):
    def keys(df):
        return sorted({r[0] for r in df.select("row_key").collect()})
    assert keys(keyed.scan_key_range(small_table, "type_3-0-", "type_3-1-")) == ["type_3-0-5"]
    assert keys(keyed.scan_key_range(small_table, "type_3-1-", "type_3-2-")) == [
        "type_3-1-6", "type_3-10-7"]
    assert keys(keyed.scan_key_prefix(small_table, ["type_3", "1"])) == ["type_3-1-6"]
    assert keys(keyed.scan_key_range(small_table, None, "type_1-1")) == ["type_1-0-0", "type_1-0-1"]


def test_prefix_helpers():
    assert keyed.prefix_upper_bound("type_3-0-") == "type_3-0."
    assert keyed.prefix_upper_bound("aÿ") == "aĀ"
    with pytest.raises(ValueError, match="separator"):
        keyed.composite_prefix(["United-States", "1"])


def test_upsert_changes_only_the_put_cell(spark, small_table):
    base = small_table.withColumn("version", F.lit(dt.datetime(2026, 1, 1)))
    puts = spark.createDataFrame(
        [(1, "type_3-0-5", "q1", "flav", "0.9", dt.datetime(2026, 2, 1)),
         (2, "type_3-0-5", "q1", "type", "stale", dt.datetime(2025, 1, 1)),
         (3, "type_1-0-0", "q1", "flav", "tie-a", dt.datetime(2026, 1, 1)),
         (4, "type_1-0-0", "q1", "flav", "tie-b", dt.datetime(2026, 1, 1))],
        "put_id long, row_key string, family string, qualifier string, value string, "
        "version timestamp_ntz")
    merged = keyed.upsert_latest(base, puts)
    assert merged.count() == 120
    got = {(r.row_key, r.qualifier): r.value for r in merged.collect()}
    assert got[("type_3-0-5", "flav")] == "0.9"
    assert got[("type_3-0-5", "type")] == "type_3"
    assert got[("type_1-0-0", "flav")] == "tie-b"
    again = keyed.upsert_latest(merged, puts)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def versions_table(spark):
    rows = []
    for v in range(1, 6):
        rows.append(("r1", "q1", "flav", f"v{v}", dt.datetime(2026, 1, v)))
    rows.append(("r1", "q1", "flav", "v5", dt.datetime(2026, 1, 5)))  # a repeated copy
    rows.append(("r2", "q1", "type", "only", dt.datetime(2026, 1, 2)))
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, "
                                 "value string, version timestamp_ntz")


def test_versions_snapshot_and_retention(spark):
    cells = versions_table(spark)
    counts = {r.row_key: r.versions for r in keyed.version_counts(cells).collect()}
    assert counts == {"r1": 5, "r2": 1}
    snap = {r.row_key: r.value for r in keyed.snapshot_as_of(cells, dt.datetime(2026, 1, 3)).collect()}
    assert snap == {"r1": "v3", "r2": "only"}
    assert keyed.snapshot_as_of(cells, dt.datetime(2025, 1, 1)).count() == 0
    kept = keyed.retain_versions(cells, 2)
    assert sorted(r.value for r in kept.collect()) == ["only", "v4", "v5"]
    assert "WindowGroupLimit" in plan(kept)
    newest = lambda df: sorted(map(tuple, keyed.newest_cells(df).collect()))
    assert newest(kept) == newest(cells)


def test_keyed_table_write_and_pruned_scans(spark, small_table, tmp_out):
    path = f"{tmp_out}/table"
    keyed.write_keyed_table(small_table.withColumn("version", F.lit(dt.datetime(2026, 1, 1))), path)
    with pytest.raises(Exception):
        keyed.write_keyed_table(small_table, path)
    table = keyed.read_keyed_table(spark, path)
    assert sorted(map(tuple, table.drop("version").collect())) == sorted(
        map(tuple, small_table.collect()))
    q1 = keyed.scan_families(table, ["q1"])
    assert "PartitionFilters: [isnotnull(family" in plan(q1) and "q1" in plan(q1)
    ranged = keyed.scan_key_prefix(table, ["type_3", "0"])
    assert "PushedFilters: [IsNotNull(row_key), GreaterThanOrEqual(row_key,type_3-0-)" in plan(ranged)
    assert "LessThan(row_key,type_3-0.)" in plan(ranged)


def test_split_families_row_form(small_records):
    rows = keyed.split_families(small_records, "rec_key", {"type": "q1", "region": "q1",
                                                           "flav": "q1"}, default="others")
    assert rows.columns == ["row_key", "q1", "others"]
    assert rows.schema["q1"].dataType.fieldNames() == ["type", "region", "flav"]
    assert len(rows.schema["others"].dataType.fieldNames()) == 12
    k6 = rows.where("row_key = 'k6'").first()
    assert (k6.q1.type, k6.q1.region, k6.q1.flav) == ("type_3", 0, 0.4)


def test_dense_index_keeps_positions_off_the_driver(spark):
    found = keyed.dense_index(spark.range(100).withColumn("half", F.expr("id div 2")), ["id"])
    assert [tuple(r) for r in found.orderBy("id").collect()] == [(k, k // 2, k) for k in range(100)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [id" in plan
