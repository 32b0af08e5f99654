"""The batch jobs on the small wine table, and join properties."""

from pyspark.sql import functions as F
from cellar.plans import line_jobs as lj
from cellar.schemas import WINE_FIELDS
import pytest


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_projection_keeps_duplicates(small_wine):
    got = rows(lj.project_fields(small_wine, WINE_FIELDS, ["alc", "col", "hue"]))
    assert len(got) == 8
    assert ("k1", "12.5", "1.0", "1.0") in got and ("k2", "12.5", "1.0", "1.0") in got


def test_unknown_field_fails_while_planning(small_wine):
    with pytest.raises(ValueError, match="unknown field"):
        lj.project_fields(small_wine, WINE_FIELDS, ["alcohol"])


def test_selection(small_wine, odd_wine):
    assert [r[0] for r in rows(lj.select_field_equals(small_wine, WINE_FIELDS, "type", "type_1"))] \
        == ["k1", "k2", "k3"]
    # ' type_1' and 'TYPE_1' are other values; a short line is still selected.
    got = [r[0] for r in rows(lj.select_field_equals(odd_wine, WINE_FIELDS, "type", "type_1"))]
    assert got == ["k1", "k2", "k3", "o3", "o4"]


def test_grouped_sum_and_true_mean(small_wine, odd_wine):
    assert rows(lj.sum_by(small_wine, WINE_FIELDS, "type", "col")) == [
        ("type_1", 6.0), ("type_2", 7.0), ("type_3", 4.5)]
    assert rows(lj.avg_by(small_wine, WINE_FIELDS, "type", "col")) == [
        ("type_1", 2.0), ("type_2", 3.5), ("type_3", 1.5)]
    # o4 counts (col 1.0); o5 (n/a), o6 (1e400), o7 (NaN) do not; o8 has +.5.
    sums = dict(rows(lj.sum_by(odd_wine, WINE_FIELDS, "type", "col")))
    assert sums["type_1"] == 7.0 and sums["type_2"] == 7.5 and "TYPE_1" not in sums


def test_empty_input_gives_no_groups(spark):
    empty = spark.createDataFrame([], "rec_key string, line string")
    assert lj.sum_by(empty, WINE_FIELDS, "type", "col").count() == 0


def test_cartesian_product(small_wine):
    pairs = lj.cartesian(small_wine, WINE_FIELDS, "type", "type_1", "type_2")
    assert pairs.count() == 6
    assert lj.cartesian(small_wine, WINE_FIELDS, "type", "type_1", "type_1").count() == 0
    counts = lj.side_counts(small_wine, WINE_FIELDS, "type", "type_1", "type_2").first()
    assert tuple(counts) == (3, 2, 6)


def test_equi_join_on_region(small_wine, odd_wine):
    got = rows(lj.equi_join_on(small_wine, WINE_FIELDS, "type", "type_1", "type_2", "region")
               .select("left_key", "right_key", "region"))
    assert got == [("k1", "k4", 0), ("k2", "k4", 0)]
    # '01' (o4) matches region 1 (o5); ' 7 ' (o8) matches 7 (k3).
    got = rows(lj.equi_join_on(odd_wine, WINE_FIELDS, "type", "type_1", "type_2", "region")
               .select("left_key", "right_key"))
    assert ("o4", "o5") in got and ("k3", "o8") in got


def test_semi_join_keeps_left_rows_once(small_wine):
    got = rows(lj.semi_join_on(small_wine, WINE_FIELDS, "type", "type_1", "type_2", "region")
               .select("rec_key"))
    assert got == [("k1",), ("k2",)]


def test_join_equals_filtered_product(small_wine, odd_wine):
    for lines in (small_wine, odd_wine):
        joined = lj.equi_join_on(lines, WINE_FIELDS, "type", "type_1", "type_2", "region")
        product = lj.cartesian(lines, WINE_FIELDS, "type", "type_1", "type_2")
        region = lambda c: F.expr(f"try_cast(trim(split({c}, ',', -1)[1]) as int)")
        filtered = product.where(region("left_line") == region("right_line"))
        assert rows(joined.drop("region")) == rows(filtered)


def test_result_independent_of_partitioning(small_wine):
    a = rows(lj.sum_by(small_wine.repartition(1), WINE_FIELDS, "type", "col"))
    b = rows(lj.sum_by(small_wine.repartition(7), WINE_FIELDS, "type", "col"))
    assert a == b


def test_selection_and_projection_do_not_shuffle(small_wine):
    for df in (lj.select_field_equals(small_wine, WINE_FIELDS, "type", "type_1"),
               lj.project_fields(small_wine, WINE_FIELDS, ["alc"])):
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_empty_side_gives_no_pairs(small_wine):
    # No type_9 rows: the right side is empty.
    assert lj.cartesian(small_wine, WINE_FIELDS, "type", "type_1", "type_9").count() == 0
    assert lj.equi_join_on(small_wine, WINE_FIELDS, "type", "type_1", "type_9",
                           "region").count() == 0
    assert lj.semi_join_on(small_wine, WINE_FIELDS, "type", "type_1", "type_9",
                           "region").count() == 0
    assert tuple(lj.side_counts(small_wine, WINE_FIELDS, "type", "type_1", "type_9").first()) == (
        3, 0, 0)
