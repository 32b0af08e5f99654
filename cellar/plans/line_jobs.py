"""The batch jobs over raw record lines, for any fixed positional schema.

Each builder takes a frame of ``rec_key, line`` rows and the schema's
field list, and returns the job's result as a DataFrame.  Fields are found
by position in the field list; an unknown field name fails while the plan
is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.text import parse_decimal, parse_int, piece, split_pieces
from cellar.operators import relational as rel


def position(fields: list[str], name: str) -> int:
    if name not in fields:
        raise ValueError(f"unknown field {name!r}; known fields: {', '.join(fields)}")
    return fields.index(name)


def field(fields: list[str], name: str) -> Column:
    """Text of a named field: the piece at its position, null when absent."""
    return piece(split_pieces("line"), position(fields, name))


def non_null(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line").isNotNull())


def project_fields(lines: DataFrame, fields: list[str], names: list[str]) -> DataFrame:
    """Record key and the named fields as text, for every non-null line."""
    cols = [field(fields, n).alias(n) for n in names]
    return rel.project(non_null(lines).select("rec_key", *cols), names, key="rec_key")


def select_field_equals(lines: DataFrame, fields: list[str], name: str, value: str) -> DataFrame:
    """Lines whose named field equals ``value`` exactly."""
    return rel.select_equals(non_null(lines), field(fields, name), value).select("rec_key", "line")


def _grouped_values(lines: DataFrame, fields: list[str], by: str, value: str) -> DataFrame:
    return (non_null(lines)
            .select(field(fields, by).alias(by),
                    parse_decimal(field(fields, value)).alias(value))
            .where(F.col(by).isNotNull()))


def sum_by(lines: DataFrame, fields: list[str], by: str, value: str) -> DataFrame:
    """Sum of a numeric field as double per exact group text."""
    return rel.group_sum(_grouped_values(lines, fields, by, value), by, value, "total")


def avg_by(lines: DataFrame, fields: list[str], by: str, value: str) -> DataFrame:
    """True mean of a numeric field per exact group text."""
    return rel.group_avg(_grouped_values(lines, fields, by, value), by, value, "mean")


def tagged_sides(lines: DataFrame, fields: list[str], tag: str, left_value: str,
                 right_value: str) -> tuple[DataFrame, DataFrame]:
    """Left and right rows of a binary job over one tagged input.

    A row goes left when its tag equals ``left_value``; the right side
    excludes rows tagged left, so equal values give an empty right side.
    """
    t = field(fields, tag)
    rows = non_null(lines)
    left = rows.where(t == F.lit(left_value))
    right = rows.where((t == F.lit(right_value)) & (t != F.lit(left_value)))
    return left, right


def cartesian(lines: DataFrame, fields: list[str], tag: str, left_value: str,
              right_value: str) -> DataFrame:
    """Every left row with every right row, as ``left_key, left_line,
    right_key, right_line``."""
    left, right = tagged_sides(lines, fields, tag, left_value, right_value)
    l = left.select(F.col("rec_key").alias("left_key"), F.col("line").alias("left_line"))
    r = right.select(F.col("rec_key").alias("right_key"), F.col("line").alias("right_line"))
    return rel.cartesian_product(l, r)


def side_counts(lines: DataFrame, fields: list[str], tag: str, left_value: str,
                right_value: str) -> DataFrame:
    """Rows on each side of the product and the pairs it would emit, in one
    pass over the input."""
    t = field(fields, tag)
    rows = non_null(lines).select(t.alias("_t"))
    is_left = F.col("_t") == F.lit(left_value)
    is_right = (F.col("_t") == F.lit(right_value)) & (F.col("_t") != F.lit(left_value))
    counts = rows.agg(F.count(F.when(is_left, 1)).alias("left_rows"),
                      F.count(F.when(is_right, 1)).alias("right_rows"))
    return counts.select("left_rows", "right_rows",
                         (F.col("left_rows") * F.col("right_rows")).alias("pairs"))


def _keyed_sides(lines, fields, tag, left_value, right_value, on):
    left, right = tagged_sides(lines, fields, tag, left_value, right_value)
    key = parse_int(field(fields, on))
    l = left.select(F.col("rec_key").alias("left_key"), F.col("line").alias("left_line"),
                    key.alias(on))
    r = right.select(F.col("rec_key").alias("right_key"), F.col("line").alias("right_line"),
                     key.alias(on))
    return l, r


def equi_join_on(lines: DataFrame, fields: list[str], tag: str, left_value: str,
                 right_value: str, on: str) -> DataFrame:
    """Inner many-to-many join of the two sides on an integer field."""
    l, r = _keyed_sides(lines, fields, tag, left_value, right_value, on)
    return (rel.equi_join(l, r, on)
               .select("left_key", "left_line", "right_key", "right_line", on))


def text_join_on(lines: DataFrame, fields: list[str], tag: str, left_value: str,
                 right_value: str, on: str) -> DataFrame:
    """Inner many-to-many join of the two sides on a field as exact text, which
    comes back as ``join_value``.  Rows without the field join nothing."""
    left, right = tagged_sides(lines, fields, tag, left_value, right_value)
    l = left.select(F.col("rec_key").alias("left_key"), F.col("line").alias("left_line"), field(fields, on).alias("join_value"))
    r = right.select(F.col("rec_key").alias("right_key"), F.col("line").alias("right_line"), field(fields, on).alias("join_value"))
    return rel.equi_join(l, r, "join_value").select("left_key", "left_line", "right_key", "right_line", "join_value")


def join_pair_counts(lines: DataFrame, fields: list[str], tag: str, left_value: str,
                     right_value: str, on: str) -> DataFrame:
    l, r = _keyed_sides(lines, fields, tag, left_value, right_value, on)
    return rel.pair_counts(l, r, on)


def semi_join_on(lines: DataFrame, fields: list[str], tag: str, left_value: str,
                 right_value: str, on: str) -> DataFrame:
    """Left rows with at least one right row of equal key, each once."""
    l, r = _keyed_sides(lines, fields, tag, left_value, right_value, on)
    return (rel.semi_join(l, r, on)
               .select(F.col("left_key").alias("rec_key"), F.col("left_line").alias("line"), on))
