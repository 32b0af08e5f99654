"""Typed records from unquoted comma-separated lines.

A field spec is ``(name, position, kind)`` with kind ``text``, ``int`` or
``double``.  Three modes share the same expressions:

* permissive: every row is kept, and a missing or unparsable field is null;
* strict: the job fails on the first row whose chosen field is missing or
  unparsable, naming its record key;
* validate: rows are split into a typed table and a quarantine with the
  first reason that makes each row unusable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.text import is_integer, parse_decimal, parse_int, piece, split_pieces
from cellar.schemas import ADULT_FIELDS, ADULT_INT_FIELDS, WINE_FIELDS, WINE_MEASURES

FieldSpec = tuple[str, int, str]

WINE_SPECS: list[FieldSpec] = (
    [("type", 0, "text"), ("region", 1, "int")]
    + [(m, i + 2, "double") for i, m in enumerate(WINE_MEASURES)]
)
ADULT_SPECS: list[FieldSpec] = [
    (name, i, "int" if name in ADULT_INT_FIELDS else "text")
    for i, name in enumerate(ADULT_FIELDS)
]


def field_value(pieces: Column, spec: FieldSpec) -> Column:
    name, position, kind = spec
    raw = piece(pieces, position)
    if kind == "int":
        return parse_int(raw)
    if kind == "double":
        return parse_decimal(raw)
    return raw


def typed_columns(pieces: Column, specs: list[FieldSpec]) -> list[Column]:
    return [field_value(pieces, s).alias(s[0]) for s in specs]


def parsed_lines(df: DataFrame, specs: list[FieldSpec], line: str = "line",
                 keep: tuple[str, ...] = ("rec_key",)) -> DataFrame:
    """``keep`` columns, the line, every typed field and ``_n`` (the piece
    count), with each line split and parsed exactly once.

    The split is its own projection; the fields are parsed from it in a
    second projection (where repeated trims and casts of one piece are
    shared), and emitted through a one-row ``inline`` so that filters on
    the parsed fields stay above it instead of being pushed down into a
    second parse of the line.
    """
    split = df.select(*keep, line, split_pieces(line).alias("_p"))
    parsed = split.select(*keep, line, *typed_columns(F.col("_p"), specs),
                          F.size("_p").alias("_n"))
    fields = [s[0] for s in specs] + ["_n"]
    return parsed.select(*keep, line, F.inline(F.array(F.struct(*fields))))


def parse_permissive(df: DataFrame, specs: list[FieldSpec], line: str = "line",
                     keep: tuple[str, ...] = ("rec_key",)) -> DataFrame:
    """One typed row per input row; nulls for missing or bad fields."""
    return parsed_lines(df, specs, line, keep).select(*keep, *[s[0] for s in specs])


def parse_strict(df: DataFrame, specs: list[FieldSpec], line: str = "line",
                 key: str = "rec_key") -> DataFrame:
    """Typed rows for the chosen fields; fails the job on a bad chosen field.

    Rows with a null line are skipped.  A text field is bad when its piece
    is missing, a number when it is missing or does not parse.  The check
    is a filter, so it runs even when later steps prune the parsed columns.
    """
    rows = parsed_lines(df.where(F.col(line).isNotNull()), specs, line, (key,))
    problem = F.coalesce(*[F.when(F.col(name).isNull(), F.lit(f"{name} (position {pos})"))
                           for name, pos, _ in specs])
    message = F.concat(F.lit("bad record "), F.col(key).cast("string"),
                       F.lit(": missing or unparsable field "), problem)
    guard = F.when(problem.isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
    return rows.where(guard).select(key, *[s[0] for s in specs])


def wine_reason(line: str = "line") -> Column:
    """First reason that makes a parsed wine line unusable, or ``ok``; over
    the columns of :func:`parsed_lines` with :data:`WINE_SPECS`.  A region that is
    an integer but too large for its type is usable, and null in typed rows."""
    bad_measure = F.lit(False)
    for name, _, _ in WINE_SPECS[2:]:
        bad_measure = bad_measure | F.col(name).isNull()
    return (F.when(F.col(line).isNull(), "null_line")
             .when(F.col("_n") < len(WINE_FIELDS), "too_few_fields")
             .when(F.col("region").isNull() & ~is_integer(F.split_part(line, F.lit(","), F.lit(2))), "bad_region")
             .when(bad_measure, "bad_measure")
             .otherwise("ok"))


def adult_reason(line: str = "line") -> Column:
    """First reason that makes a parsed census line unusable, or ``ok``."""
    bad_integer = F.lit(False)
    for name, _, kind in ADULT_SPECS:
        if kind == "int":
            bad_integer = bad_integer | F.col(name).isNull()
    return (F.when(F.col(line).isNull(), "null_line")
             .when(F.col("_n") < len(ADULT_FIELDS), "too_few_fields")
             .when(bad_integer, "bad_integer")
             .otherwise("ok"))


def line_reasons(df: DataFrame, specs: list[FieldSpec], reason, line: str = "line",
                 key: str = "rec_key") -> DataFrame:
    """``key, line, reason`` for every input row."""
    return parsed_lines(df, specs, line, (key,)).select(key, line, reason(line).alias("reason"))


def tag_lines(df: DataFrame, specs: list[FieldSpec], reason, line: str = "line",
              key: str = "rec_key") -> DataFrame:
    """Parsed lines with the ``reason`` column (``ok`` for valid rows)."""
    return parsed_lines(df, specs, line, (key,)).withColumn("reason", reason(line))


def split_tagged(tagged: DataFrame, specs: list[FieldSpec], line: str = "line",
                 key: str = "rec_key") -> tuple[DataFrame, DataFrame]:
    """(typed valid rows, quarantine of key, line, reason) of tagged lines."""
    valid = tagged.where(F.col("reason") == "ok").select(key, *[s[0] for s in specs])
    quarantine = tagged.where(F.col("reason") != "ok").select(key, line, "reason")
    return valid, quarantine


def validate(df: DataFrame, specs: list[FieldSpec], reason,
             line: str = "line", key: str = "rec_key") -> tuple[DataFrame, DataFrame]:
    """Split lines into (typed valid rows, quarantine of key, line, reason).

    ``reason`` is :func:`wine_reason` or :func:`adult_reason`.
    """
    return split_tagged(tag_lines(df, specs, reason, line, key), specs, line, key)


def valid_wine(df: DataFrame) -> DataFrame:
    return validate(df, WINE_SPECS, wine_reason)[0]


def valid_adult(df: DataFrame) -> DataFrame:
    return validate(df, ADULT_SPECS, adult_reason)[0]


# CSV stand-in files -------------------------------------------------------

# A null marker that cannot occur in a line, so that empty fields stay empty.
_NO_NULL_MARKER = "\u0000"


def write_csv_lines(df: DataFrame, path: str, line: str = "line") -> None:
    """Write the non-null, non-empty lines as a header-less text file."""
    (df.where(F.col(line).isNotNull() & (F.col(line) != ""))
       .select(F.col(line).alias("value"))
       .write.mode("error").text(path))


def read_csv(spark: SparkSession, path: str, field_names: list[str]) -> DataFrame:
    """Read a header-less CSV file with an explicit all-text schema.

    Each line is parsed with ``from_csv`` against the schema.  Fields are
    kept exactly as written (no trimming or case change).  The CSV parser
    reads an unquoted empty field as null; because the raw line is still at
    hand, a null inside the line's field count is restored to the empty
    text it was, and only a missing trailing field stays null.
    """
    schema = ", ".join(f"`{n}` string" for n in field_names)
    options = {"mode": "PERMISSIVE", "nullValue": _NO_NULL_MARKER, "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "quote": _NO_NULL_MARKER, "escape": _NO_NULL_MARKER}
    text = spark.read.text(path)
    parsed = text.select(F.size(F.split("value", ",", -1)).alias("_n"),
                         F.from_csv("value", schema, options).alias("_r"))
    return parsed.select(*[
        F.when(F.col(f"_r.{n}").isNull() & (F.col("_n") > i), F.lit(""))
         .otherwise(F.col(f"_r.{n}")).alias(n)
        for i, n in enumerate(field_names)])


def project_csv(spark: SparkSession, path: str, columns: list[str],
                field_names: list[str] = ADULT_FIELDS,
                int_fields: list[str] = ADULT_INT_FIELDS) -> DataFrame:
    """Read a CSV file of records and keep ``columns``, typing integers."""
    df = read_csv(spark, path, field_names)
    return df.select(*[parse_int(c).alias(c) if c in int_fields else F.col(c)
                       for c in columns])


__all__ = [
    "WINE_SPECS", "ADULT_SPECS", "parse_permissive", "parse_strict", "validate",
    "wine_reason", "adult_reason", "line_reasons", "parsed_lines", "valid_wine", "valid_adult", "write_csv_lines",
    "read_csv", "project_csv", "WINE_FIELDS",
]
