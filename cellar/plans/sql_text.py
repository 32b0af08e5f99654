"""SQL text for the same line rules, used by reference queries in DuckDB.

The helpers build DuckDB expressions that mirror
:mod:`cellar.functions.text`: split at every comma (1-based pieces),
trim ASCII spaces, ASCII integer and decimal patterns, finite values.
"""

from __future__ import annotations

INTEGER_RE = r"[+-]?[0-9]+"
DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def sql_piece(position: int, parts: str = "s") -> str:
    """Piece at a 0-based position of a split list called ``parts``."""
    return f"{parts}[{position + 1}]"


def sql_is_integer(expr: str) -> str:
    return f"regexp_full_match(trim({expr}, ' '), '{INTEGER_RE}')"


def sql_int(expr: str) -> str:
    return (f"(CASE WHEN {sql_is_integer(expr)} "
            f"THEN try_cast(trim({expr}, ' ') AS INTEGER) END)")


def sql_decimal(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({expr}, ' '), '{DECIMAL_RE}') "
            f"AND isfinite(try_cast(trim({expr}, ' ') AS DOUBLE)) "
            f"THEN try_cast(trim({expr}, ' ') AS DOUBLE) END)")


def sql_split(table: str, extra: str = "") -> str:
    """``rec_key, line, s`` rows of a line table, with ``s`` the pieces."""
    return f"SELECT rec_key, line, string_split(line, ',') AS s{extra} FROM {table}"


def sql_java_double_text(expr: str) -> str:
    """A double as text the way Spark (and Java) print it: plain decimal for
    magnitudes in [1e-3, 1e7), otherwise ``<mantissa>E<exponent>``."""
    sci = f"printf('%.15e', {expr})"
    mantissa = (f"regexp_replace(regexp_replace(split_part({sci}, 'e', 1), '0+$', ''), "
                f"'\\.$', '.0')")
    exponent = f"CAST(CAST(split_part({sci}, 'e', 2) AS INTEGER) AS VARCHAR)"
    return (f"(CASE WHEN {expr} IS NULL THEN NULL WHEN {expr} = 0 THEN '0.0' "
            f"WHEN abs({expr}) >= 0.001 AND abs({expr}) < 10000000 THEN CAST({expr} AS VARCHAR) "
            f"ELSE {mantissa} || 'E' || {exponent} END)")
