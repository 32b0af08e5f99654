"""Jobs that derive tables from keyed tables and puts, against plain versions in Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cellar.operators import history, keyed
from cellar.plans import compaction, line_settings, records, table_jobs

CELLS = "row_key string, family string, qualifier string, value string, version timestamp_ntz"
PUTS = "put_id long, " + CELLS + ", received_at timestamp_ntz"
HOUR = [dt.datetime(2026, 1, 1) + dt.timedelta(hours=h) for h in range(400)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def made_up_table(seed, versions=40):
    """Cells and puts made up for the tests; one cell gets half of all versions."""
    draw = random.Random(seed)
    cell = lambda: ("r0", "q1", "type") if draw.random() < .5 else (f"r{draw.randrange(6)}", draw.choice(["q1", "others"]), "type")
    stored = {}
    for n in range(300):
        stored[(*cell(), HOUR[draw.randrange(versions)])] = f"s{n}"
    cells = [(*key[:3], value, key[3]) for key, value in stored.items()]
    puts = [(n, *cell(), f"p{n}", HOUR[draw.randrange(versions)], HOUR[n]) for n in range(300)]
    puts += [(300, "r0", "meta", "type", "x", HOUR[0], HOUR[300])]
    return cells + cells[:20], puts + puts[5:30]


def test_periods_of_a_hot_cell(spark):
    cells, puts = made_up_table(1)
    valid = [p for p in puts if p[2] != "meta"]
    winner = {}
    for at, number, row in [(c[4], -1, c) for c in cells] + [(p[5], p[0], p[1:5]) for p in valid]:
        key = (*row[:3], at)
        winner[key] = max(winner.get(key, (-1, "")), (number, row[3]))
    times = defaultdict(list)
    for key in sorted(winner):
        times[key[:3]].append(key[3])
    expected = sorted([(*key[:3], value, key[3], next((t for t in times[key[:3]] if t > key[3]), None))
                       for key, (_, value) in winner.items()], key=repr)
    table, log = spark.createDataFrame(cells, CELLS), spark.createDataFrame(valid, PUTS)
    for limit, pieces in [(1_000_000, 256), (10, 4), (1, 50)]:
        assert rows(history.version_periods(table, log, limit, pieces)) == expected
    at = HOUR[20]
    whole = table.unionByName(log.select(table.columns).join(table, [*keyed.CELL_KEY, "version"], "left_anti"))
    as_of = table_jobs.table_as_of(history.version_periods(table, log), at).select(*keyed.CELL_KEY, "valid_from")
    assert rows(as_of) == rows(keyed.snapshot_as_of(whole, at).select(*keyed.CELL_KEY, "version"))


def test_history_keeps_unknown_families_apart(spark, tmp_out):
    cells, puts = made_up_table(2)
    table_jobs.write_history(spark.createDataFrame(cells, CELLS), spark.createDataFrame(puts, PUTS), f"{tmp_out}/h")
    assert {r["family"] for r in spark.read.parquet(f"{tmp_out}/h/periods").select("family").distinct().collect()} == {"q1", "others"}
    assert [r["put_id"] for r in spark.read.parquet(f"{tmp_out}/h/quarantine").collect()] == [300]


def test_each_compaction_reads_only_new_puts(spark, tmp_out):
    cells, puts = made_up_table(3)
    table, log = spark.createDataFrame(cells, CELLS), spark.createDataFrame(puts, PUTS)
    first, second, third = (f"{tmp_out}/{n}" for n in (1, 2, 3))
    compaction.compact_puts(spark, table, log, first, HOUR[150])
    # The log has lost and altered old puts since; the table already holds them.
    later = log.where(F.col("put_id") > 100).withColumn("value", F.when(F.col("put_id") < 150, "lost").otherwise(F.col("value")))
    compaction.compact_puts(spark, first, later, second)
    expected = keyed.upsert_latest(table, log.where("family <> 'meta'"))
    found = compaction.read_compacted(spark, second)
    assert rows(found.select(expected.columns)) == rows(expected)
    assert {r["compaction"] for r in found.where("put_id < 150").collect()} <= {1}
    assert {r["compaction"] for r in found.where("put_id >= 150").collect()} <= {2}
    assert found.where("put_id is null and compaction <> 0").count() == 0
    assert [r["put_id"] for r in spark.read.parquet(f"{second}/quarantine").collect()] == [300]
    compaction.compact_puts(spark, second, log, third)
    assert rows(compaction.read_compacted(spark, third)) == rows(found)
    assert compaction.read_manifest(spark, third) == (3, HOUR[300] + dt.timedelta(microseconds=1))


def test_equal_versions_across_compactions(spark, tmp_out):
    table = spark.createDataFrame([("r", "q1", "a", "stored", HOUR[5]), ("r", "q1", "b", "stored", HOUR[5])], CELLS)
    puts = spark.createDataFrame([(7, "r", "q1", "a", "late number", HOUR[5], HOUR[8]),
                                  (3, "r", "q1", "a", "early number", HOUR[5], HOUR[9])], PUTS)
    compaction.compact_puts(spark, table, puts, f"{tmp_out}/1", HOUR[9])
    compaction.compact_puts(spark, f"{tmp_out}/1", puts, f"{tmp_out}/2")
    assert {(r["qualifier"], r["value"], r["compaction"]) for r in compaction.read_compacted(spark, f"{tmp_out}/2").collect()} == {
        ("a", "late number", 1), ("b", "stored", 0)}


def test_unfinished_compactions_are_refused(spark, tmp_out):
    table = spark.createDataFrame([("r", "q1", "a", "v", HOUR[5])], CELLS)
    puts = spark.createDataFrame([], PUTS)
    table.write.parquet(f"{tmp_out}/half/cells")
    with pytest.raises(AnalysisException):
        compaction.compact_puts(spark, f"{tmp_out}/half", puts, f"{tmp_out}/next")
    compaction.compact_puts(spark, table, puts, f"{tmp_out}/1")
    assert compaction.read_manifest(spark, f"{tmp_out}/1") == (1, None)
    with pytest.raises(AnalysisException):
        compaction.compact_puts(spark, table, puts, f"{tmp_out}/1")


@pytest.mark.parametrize("large, ranges", [(0, 16), (3_000, 16), (0, 1), (50, 7)])
def test_key_ranges(spark, large, ranges):
    draw = random.Random(large)
    sizes = {f"k{n:03}é"[draw.randrange(2):]: draw.randint(1, 12) for n in range(200)}
    sizes[draw.choice(["a", "k1", "z"])] = max(1, large)
    cells = [(key, "q1", f"c{n % 5}", "v", HOUR[0] + dt.timedelta(seconds=n)) for key, size in sizes.items() for n in range(size)]
    table = spark.createDataFrame(cells + cells[:100], CELLS)
    found = history.split_keys(table, ranges).orderBy("range_no").collect()
    keys = sorted(sizes, key=str.encode)
    total, most = len(cells), max(sizes.values())
    assert [r["range_no"] for r in found] == list(range(1, len(found) + 1)) and len(found) <= ranges
    assert found[0]["start_key"] is None and found[-1]["stop_key"] is None
    assert [r["stop_key"] for r in found[:-1]] == [r["start_key"] for r in found[1:]]
    for r in found:
        own = [k for k in keys if (r["start_key"] is None or k >= r["start_key"]) and (r["stop_key"] is None or k < r["stop_key"])]
        assert (r["rows"], r["cells"]) == (len(own), sum(sizes[k] for k in own))
        assert abs(r["cells"] - total / ranges) <= most
    assert history.split_keys(table.limit(0), ranges).collect() == []


def test_rows_move_to_keys_of_their_content(spark):
    # Made up: a changed row, one without a region, one with the separator in its type.
    cells = [("a-1-0", "q1", "type", "b"), ("a-1-0", "q1", "region", "2"), ("a-1-0", "others", "note", "x"), ("a-1-1", "q1", "region", ""),
             ("a", "q1", "flav", "0.1"), ("c-3-9", "q1", "type", "c-d"), ("c-3-9", "others", "type", "c"), ("a--2", "q1", "type", "a")]
    table = spark.createDataFrame([(*c, HOUR[0]) for c in cells], CELLS)
    moved, left = table_jobs.rekey(table, ["type", "region"])
    assert sorted((r["old_row_key"], r["qualifier"], r["row_key"]) for r in moved.collect()) == [
        ("a-1-0", "note", "b-2-0"), ("a-1-0", "region", "b-2-0"), ("a-1-0", "type", "b-2-0"), ("a-1-1", "region", "a-1-1")]
    assert Counter(r["row_key"] for r in left.collect()) == {"a": 1, "c-3-9": 2, "a--2": 1}


def test_weighted_median_equals_repeated_rows(spark):
    draw = random.Random(4)
    people = [(draw.choice("ab"), draw.choice([None, *range(18, 30)]), draw.randint(1, 40)) for _ in range(60)] + [("c", None, 5)]
    repeated = defaultdict(list)
    for country, age, weight in people:
        repeated[country] += [age] * weight if age else []
    found = records.weighted_median(spark.createDataFrame(people, "country string, age int, weight long"), "country", "age", "weight")
    assert dict(map(tuple, found.collect())) == {c: sorted(ages)[(len(ages) - 1) // 2] for c, ages in repeated.items() if ages}


def test_line_jobs_take_settings(spark, small_wine, tmp_out):
    build = lambda job, **settings: line_settings.build_line_job(small_wine, job, "wine", settings)
    assert {r["rec_key"] for r in build("select", field="region", value="0").collect()} == {"k1", "k2", "k4", "k6"}
    assert build("join", tag="type", left="type_1", right="type_2", on="region").count() == 2
    for job, settings in [("select", {"field": "colour", "value": "0"}), ("select", {"field": "type"}), ("sort", {}),
                          ("project", {"fields": ["type"], "value": "x"})]:
        with pytest.raises(ValueError):
            build(job, **settings)
    settings = {"by": "type", "measure": "proline"}
    line_settings.write_line_job(build("sum", **settings), "sum", settings, f"{tmp_out}/sum")
    assert sorted(r["value"] for r in spark.read.text(f"{tmp_out}/sum").collect()) == [
        "type_1\t1600.0", "type_2\t1500.0", "type_3\t2840.0"]


def test_appended_lines_get_new_numbers(spark, odd_wine, tmp_out):
    stored = spark.createDataFrame([("type_1-0-41", "q1", "type", "type_1", HOUR[0]), ("odd-key", "q1", "type", "x", HOUR[0])], CELLS)
    keyed.write_keyed_table(stored, f"{tmp_out}/table")
    for n, start in [(1, 42), (2, 42 + 10)]:
        added = table_jobs.append_lines(odd_wine.unionByName(odd_wine.where("rec_key = 'k3'")), f"{tmp_out}/table", f"{tmp_out}/bad{n}")
        keys = {r["row_key"] for r in added.select("row_key").distinct().collect()}
        assert sorted(int(k.rsplit("-", 1)[1]) for k in keys) == list(range(start, start + 10))
        # Written once as cells, in the table; besides, one row for each line.
        assert spark.read.parquet(*added.inputFiles()).count() == 10
    table = keyed.read_keyed_table(spark, f"{tmp_out}/table")
    assert rows(table.where("version < '2026-01-02'")) == rows(stored)
    assert table.select("row_key").distinct().count() == 22
    reasons = {r["rec_key"]: r["reason"] for r in spark.read.parquet(f"{tmp_out}/bad1").collect()}
    assert reasons == {"o1": "null_line", "o2": "too_few_fields", "o3": "too_few_fields", "o5": "bad_measure",
                       "o6": "bad_measure", "o7": "bad_region", "o8": "bad_measure"}


def test_new_cells_are_sorted_in_tasks_of_bounded_size(spark, small_wine, tmp_out, monkeypatch):
    """Lines are small when they move and many times larger as cells, so their bytes would put too many in a task."""
    keyed.write_keyed_table(spark.createDataFrame([("type_1-0-0", "q1", "type", "type_1", HOUR[0])], CELLS), f"{tmp_out}/table")
    monkeypatch.setattr(table_jobs, "SORTED_CELLS", 3 * 15)
    added = table_jobs.append_lines(small_wine, f"{tmp_out}/table", f"{tmp_out}/bad")
    written = keyed.read_keyed_table(spark, f"{tmp_out}/table").where("family = 'others'")
    assert len(spark.read.parquet(f"{tmp_out}/table/family=others").inputFiles()) == 3
    assert rows(written.drop("version")) == rows(added.where("family = 'others'"))
    none = table_jobs.append_lines(small_wine.limit(0), f"{tmp_out}/table", f"{tmp_out}/bad-none")
    assert none.count() == 0 and keyed.read_keyed_table(spark, f"{tmp_out}/table").count() == 1 + 8 * 15
