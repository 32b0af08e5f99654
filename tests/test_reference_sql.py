"""Each query against its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest
from cellar.plans import table_jobs as T
from cellar.plans import wine_lines as W

TABLES = ["wine_lines", "adult_lines", "wine_records", "adult_records", "wine_cells", "cell_puts"]

# Queries whose text values are compared as numbers (none: the reference SQL
# spells doubles the way Spark prints them).
NUMERIC_TEXT: set[str] = set()


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_number(v):
    try:
        return float(v) if isinstance(v, str) and not v.startswith("type") else v
    except ValueError:
        return v


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf01}/{t}.parquet')")
    return con


def test_sorted_lines_arrive_in_key_byte_order(spark, sf01):
    keys = [r.rec_key for r in W.wine_lines_sort_by_key(spark, sf01).collect()]
    encoded = [k.encode("utf-8") for k in keys]
    assert encoded == sorted(encoded)
