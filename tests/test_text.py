"""Line splitting and the ASCII number rules."""

import pytest
from pyspark.sql import functions as F

from cellar.functions.text import parse_decimal, parse_int, piece, split_pieces
from cellar.sources import delimited


def values(spark, texts, expr):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_split_keeps_trailing_empty_pieces(spark):
    assert values(spark, ["a,b,,", "", None], lambda c: F.size(split_pieces(c))) == [4, 1, None]
    assert values(spark, ["a,b"], lambda c: piece(split_pieces(c), 5)) == [None]


def test_integer_rule(spark):
    texts = ["7", " 7 ", "+7", "-7", "07", "７", "\t7", "7.0", "", "99999999999", None]
    assert values(spark, texts, parse_int) == [7, 7, 7, -7, 7, None, None, None, None, None, None]


def test_decimal_rule(spark):
    texts = ["12.5", "1.0E-4", " 2 ", "+.5", "1.", "NaN", "1e400", "n/a", "-", "?",
             "1.2.3", "１.0", "", "Infinity", "1d"]
    assert values(spark, texts, parse_decimal) == [
        12.5, 1e-4, 2.0, 0.5, 1.0, None, None, None, None, None, None, None, None, None, None]


def test_reasons_in_order(spark, odd_wine):
    reasons = {r.rec_key: r.reason for r in delimited.line_reasons(
        odd_wine, delimited.WINE_SPECS, delimited.wine_reason).collect()}
    assert reasons["k1"] == "ok"
    assert reasons["o1"] == "null_line"
    assert reasons["o2"] == "too_few_fields"
    assert reasons["o3"] == "too_few_fields"
    assert reasons["o4"] == "ok"            # extra pieces ignored, '01' is an integer
    assert reasons["o5"] == "bad_measure"   # n/a and a trailing empty piece
    assert reasons["o6"] == "bad_measure"   # 1e400 is not finite
    assert reasons["o7"] == "bad_region"    # full-width digit
    assert reasons["o8"] == "bad_measure"   # 1.2.3


def test_a_region_too_large_for_its_type_is_still_an_integer(spark):
    line = ",".join(["type_1", " +99999999999 "] + ["1.0"] * 13)
    df = spark.createDataFrame([("k", line)], "rec_key string, line string")
    valid, quarantine = delimited.validate(df, delimited.WINE_SPECS, delimited.wine_reason)
    assert quarantine.count() == 0 and valid.first()["region"] is None


def test_permissive_parse_keeps_every_row(spark, odd_wine):
    rows = {r.rec_key: r for r in delimited.parse_permissive(odd_wine, delimited.WINE_SPECS).collect()}
    assert len(rows) == 16
    assert rows["o1"].type is None
    assert rows["o4"].region == 1 and rows["o4"].proline == 500.0
    assert rows["o5"].col is None and rows["o5"].proline is None and rows["o5"].hue == 1.0
    assert rows["o6"].type == "TYPE_1" and rows["o6"].alc == 12.5
    assert rows["o7"].type == " type_1" and rows["o7"].region is None
    assert rows["o8"].region == 7 and rows["o8"].alc == 1e-4 and rows["o8"].col == 0.5


def test_strict_parse_fails_naming_the_record(spark, odd_wine, small_wine):
    specs = [s for s in delimited.WINE_SPECS if s[0] in ("type", "region", "col")]
    assert delimited.parse_strict(small_wine, specs).count() == 8
    with pytest.raises(Exception, match="bad record o"):
        delimited.parse_strict(odd_wine, specs).count()


def test_strict_parse_ignores_fields_not_chosen(spark):
    # Made-up line with a bad alc (position 2) but good type, region and col.
    df = spark.createDataFrame([("x", "type_1,3,bad,2,2,20,100,2,0.5,2,0.5,1.0")],
                               "rec_key string, line string")
    specs = [s for s in delimited.WINE_SPECS if s[0] in ("type", "region", "col")]
    assert [tuple(r) for r in delimited.parse_strict(df, specs).collect()] == [
        ("x", "type_1", 3, 1.0)]


def test_csv_reader_keeps_text_and_types_age(spark, tmp_out):
    # Made-up census lines: padded age, empty field, short row, extra field.
    lines = spark.createDataFrame(
        [("a", " 39 ,x,1,y,2,z, Lodger ,r,s,1,2,3,São-Tomé"), ("b", "１２,,1,y,2,z,,r,s,1,2,3,"),
         ("c", "40,x,1"), ("d", None), ("e", ""), ("f", "41,a,1,b,2,c,d,e,f,1,2,3,Italy,extra")],
        "rec_key string, line string")
    path = f"{tmp_out}/csv"
    delimited.write_csv_lines(lines, path)
    got = delimited.project_csv(spark, path, ["age", "relationship", "native_country"]).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(39, " Lodger ", "São-Tomé"), (None, "", ""), (40, None, None), (41, "d", "Italy")],
        key=repr)
