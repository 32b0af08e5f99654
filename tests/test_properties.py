"""Property tests: parsing against a plain-Python statement of the rules,
and a prefix scan against the equivalent column filter."""

import math
import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellar.operators import keyed
from cellar.schemas import WINE_MEASURES
from cellar.sources import delimited

INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

# Pieces made up for the test, chosen to hit every rule.
PIECES = ["7", " 7 ", "07", "+7", "-3", "２", "\t7", "12.5", "1.0E-4", "+.5", "1.", "NaN", "1e400",
          "1.2.3", "-", "?", "", "n/a", "type_1", " type_1", "TYPE_2", "99999999999", "0x10", "1d"]


def py_int(s):
    t = s.strip(" ") if s is not None else None
    if t is None or not INT_RE.fullmatch(t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def py_decimal(s):
    t = s.strip(" ") if s is not None else None
    if t is None or not DEC_RE.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def py_parse(line):
    parts = line.split(",") if line is not None else []
    get = lambda i: parts[i] if i < len(parts) else None
    region = py_int(get(1))
    measures = [py_decimal(get(i + 2)) for i in range(len(WINE_MEASURES))]
    if line is None:
        reason = "null_line"
    elif len(parts) < 15:
        reason = "too_few_fields"
    elif not INT_RE.fullmatch(parts[1].strip(" ")):
        reason = "bad_region"
    elif any(m is None for m in measures):
        reason = "bad_measure"
    else:
        reason = "ok"
    return (get(0), region, *measures), reason


lines = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), min_size=0, max_size=18).map(",".join))


@settings(max_examples=4, deadline=None)
@given(st.lists(lines, min_size=50, max_size=200))
def test_parsing_matches_plain_python(spark, batch):
    df = spark.createDataFrame([(f"r{i}", l) for i, l in enumerate(batch)],
                               "rec_key string, line string")
    parsed = {r[0]: tuple(r[1:]) for r in
              delimited.parse_permissive(df, delimited.WINE_SPECS).collect()}
    reasons = {r.rec_key: r.reason for r in
               delimited.line_reasons(df, delimited.WINE_SPECS, delimited.wine_reason).collect()}
    for i, line in enumerate(batch):
        want_fields, want_reason = py_parse(line)
        assert parsed[f"r{i}"] == want_fields, line
        assert reasons[f"r{i}"] == want_reason, line


def test_prefix_scan_equals_column_filter(spark, data_root):
    cells = spark.read.parquet(os.path.join(data_root, "sf0.01", "wine_cells.parquet"))
    scanned = {r[0] for r in keyed.scan_key_prefix(cells, ["type_3", "0"])
               .select("row_key").distinct().collect()}
    newest = keyed.newest_cells(cells)
    typed = newest.groupBy("row_key").agg(
        F.max(F.when(F.col("qualifier") == "type", F.col("value"))).alias("type"),
        F.max(F.when(F.col("qualifier") == "region", F.col("value"))).alias("region"))
    parts = F.split("row_key", "-")
    by_key_parts = {r[0] for r in typed.where(
        (F.get(parts, 0) == "type_3") & (F.get(parts, 1) == "0")).select("row_key").collect()}
    assert scanned == by_key_parts and scanned
    # The stored type and region cells agree with the key parts wherever present.
    agree = typed.where(F.col("row_key").isin(list(scanned)))
    assert agree.where((F.col("type") != "type_3") | (F.col("region") != "0")).count() == 0
