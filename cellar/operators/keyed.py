"""Keyed tables of versioned cells on Parquet.

A keyed table is stored in *cell form*: one row per
``(row_key, family, qualifier, value, version)``.  On disk it is
partitioned by family (each family is its own folder, readable alone) and
range-partitioned and sorted by row key, so Parquet min/max statistics let
a key-range or key-prefix scan skip everything outside the range.

A read returns the newest version of each cell.  Rows are rendered as
``qualifier:value`` lists ordered by family and qualifier in byte order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.session import shared_dir

CELL_KEY = ["row_key", "family", "qualifier"]
_LOW_BITS = (1 << 33) - 1


# Reading ---------------------------------------------------------------------

def newest_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every cell.

    Copies of one version are identical, so ties cannot matter.  The
    maximum is an ordinary partial aggregate: a hot cell with many
    versions costs one row per map task in the shuffle.
    """
    newest = F.max(F.struct("version", "value"))
    return (cells.groupBy(*CELL_KEY).agg(newest.alias("_n"))
                 .select(*CELL_KEY, F.col("_n.value").alias("value"),
                         F.col("_n.version").alias("version")))


def scan_key_range(cells: DataFrame, start: str | None = None,
                   stop: str | None = None) -> DataFrame:
    """Cells with ``start <= row_key < stop`` in byte order; a missing bound
    is open.  Both bounds reach the Parquet scan as pushed filters."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return cells.where(cond)


def prefix_upper_bound(prefix: str) -> str | None:
    """Smallest string greater than every string that starts with ``prefix``.

    UTF-8 byte order equals code-point order, so the bound is the prefix
    with its last code point incremented (dropping trailing maximal code
    points).  Returns None when there is no such bound.
    """
    chars = list(prefix)
    while chars:
        nxt = ord(chars[-1]) + 1
        if 0xD800 <= nxt <= 0xDFFF:
            nxt = 0xE000
        if nxt <= 0x10FFFF:
            chars[-1] = chr(nxt)
            return "".join(chars)
        chars.pop()
    return None


def composite_prefix(parts: list[str], sep: str = "-") -> str:
    """The row-key prefix shared by all keys with these leading parts.

    A part that contains the separator would make the prefix ambiguous, so
    it is rejected.
    """
    for p in parts:
        if sep in str(p):
            raise ValueError(f"key part {p!r} contains the separator {sep!r}")
    return sep.join(str(p) for p in parts) + sep


def scan_key_prefix(cells: DataFrame, parts: list[str], sep: str = "-") -> DataFrame:
    """Cells whose row key starts with the given leading parts plus ``sep``.

    The prefix becomes a key range (pushed to the scan) plus an exact
    ``startswith`` test, so ``type_3-0-`` never matches ``type_3-00-`` or
    ``type_3-01-``.
    """
    prefix = composite_prefix(parts, sep)
    ranged = scan_key_range(cells, prefix, prefix_upper_bound(prefix))
    return ranged.where(F.col("row_key").startswith(prefix))


def scan_families(cells: DataFrame, families: list[str]) -> DataFrame:
    """Only the cells of the named families (a partition filter on disk)."""
    return cells.where(F.col("family").isin(list(families)))


def render_rows(cells: DataFrame) -> DataFrame:
    """One ``row_key, line`` per row: ``qualifier:value`` joined by commas,
    ordered by family then qualifier in byte order.  Family names are not
    printed, and every value is printed, the first one included.

    A row's cells are gathered in one group; a row holds one cell per
    qualifier, so the group is bounded by the schema width.
    """
    entries = F.array_sort(F.collect_list(F.struct("family", "qualifier", "value")))
    line = F.array_join(F.transform(
        entries, lambda e: F.concat(e["qualifier"], F.lit(":"), e["value"])), ",")
    return cells.groupBy("row_key").agg(line.alias("line"))


def payload_length(cells: DataFrame) -> DataFrame:
    """Per row, the total number of Unicode code points of its values."""
    return cells.groupBy("row_key").agg(
        F.sum(F.char_length("value")).cast("long").alias("length"))


# Writing ---------------------------------------------------------------------

def dense_index(df: DataFrame, order_by: list[str], start: int = 0,
                name: str = "idx") -> DataFrame:
    """Add a dense 0-based position (plus ``start``) in ``order_by`` order.

    ``order_by`` must be unique and hold no nulls.  A global ``row_number`` would pull
    every row into one task; instead the keys alone are range-partitioned and sorted,
    and checkpointed so that partition ids stay fixed.  A key's position inside its
    partition is read from ``monotonically_increasing_id`` (partition id in the high
    bits, position in the low 33 bits), and the per-partition counts (one row per
    partition) are turned into offsets and broadcast.  The positions are then joined
    to the rows, which stay where they are if they are already grouped by their keys.
    """
    shared_dir(df.sparkSession)  # makes sure that there is a checkpoint folder
    keys = (df.select(*order_by).repartitionByRange(*order_by)
              .sortWithinPartitions(*order_by).checkpoint(eager=True))
    with_id = keys.withColumn("_mid", F.monotonically_increasing_id()) \
                  .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
    sizes = with_id.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_off"))
    position = F.coalesce(F.col("_off"), F.lit(0)) + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(start)
    numbered = with_id.join(F.broadcast(offsets), "_pid").select(*order_by, position.alias(name))
    # Merged, since all positions would pass through the driver to be broadcast.
    return df.join(numbered.hint("merge"), order_by).select(*df.columns, name)


def composite_key(parts: list[str], sep: str = "-") -> Column:
    """``part1-part2-...``, with numbers as plain decimal digits; null when
    any part is null (a null key part makes no key)."""
    cols = [F.col(p).cast("string") for p in parts]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.concat_ws(sep, *cols))


def to_cells(df: DataFrame, key: str, families: dict[str, str],
             qualifiers: dict[str, str] | None = None) -> DataFrame:
    """Turn records into one string cell per non-null field.

    ``families`` maps each stored field to its family, ``qualifiers``
    optionally renames fields.  Numbers become text that reads back to the
    same value.  A null field makes no cell.
    """
    qualifiers = qualifiers or {}
    entries = [F.struct(F.lit(fam).alias("family"),
                        F.lit(qualifiers.get(field, field)).alias("qualifier"),
                        F.col(field).cast("string").alias("value"))
               for field, fam in families.items()]
    return (df.select(F.col(key).alias("row_key"), F.inline(F.array(*entries)))
              .where(F.col("value").isNotNull()))


def split_families(df: DataFrame, key: str, families: dict[str, str],
                   default: str = "all") -> DataFrame:
    """Row form of a vertically partitioned record: ``row_key`` plus one
    struct column per family holding that family's fields.

    ``families`` maps fields to families; every other non-key field goes
    to ``default``.  Each field lands in exactly one family, and a scan of
    one family prunes the others' fields down to the Parquet reader.
    """
    groups: dict[str, list[str]] = {}
    for c in df.columns:
        if c != key:
            groups.setdefault(families.get(c, default), []).append(c)
    return df.select(F.col(key).alias("row_key"),
                     *[F.struct(*cols).alias(fam) for fam, cols in groups.items()])


def write_keyed_table(cells: DataFrame, path: str) -> None:
    """Write cells as a new keyed table: one folder per family, each file
    sorted by row key, key ranges disjoint across files.  An existing path
    is refused."""
    (cells.repartitionByRange("row_key")
          .sortWithinPartitions("family", "row_key", "qualifier")
          .write.mode("error").partitionBy("family").parquet(path))


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """A keyed table written by :func:`write_keyed_table`, in cell form."""
    df = spark.read.parquet(path)
    return df.select(*[c for c in ["row_key", "family", "qualifier", "value", "version"]
                       if c in df.columns])


# Versions and merges --------------------------------------------------------

def upsert_latest(base: DataFrame, puts: DataFrame) -> DataFrame:
    """Merge puts into cells; each cell keeps its winning candidate.

    Candidates are the base versions and the puts.  The greatest version
    wins; on equal versions a put beats a base cell, and between puts the
    greater ``put_id`` wins.  Replayed puts are identical, so merging the
    same puts again changes nothing.  The winner is one partial ``max`` of
    a struct per cell, so a hot cell never gathers its candidates.
    """
    b = base.select(*CELL_KEY, "value", "version",
                    F.lit(0).alias("_src"), F.lit(None).cast("long").alias("put_id"))
    p = puts.select(*CELL_KEY, "value", "version",
                    F.lit(1).alias("_src"), F.col("put_id").cast("long"))
    order = F.struct("version", "_src", F.coalesce("put_id", F.lit(-(1 << 62))).alias("_p"),
                     "value")
    return (b.unionByName(p).groupBy(*CELL_KEY).agg(F.max(order).alias("_w"))
             .select(*CELL_KEY, F.col("_w.value").alias("value"),
                     F.col("_w.version").alias("version")))


def snapshot_as_of(cells: DataFrame, as_of) -> DataFrame:
    """The table as it stood at ``as_of``: per cell, the newest version not
    after that time.  Cells with only later versions are absent."""
    return newest_cells(cells.where(F.col("version") <= F.lit(str(as_of)).cast("timestamp_ntz")))


def version_counts(cells: DataFrame) -> DataFrame:
    """Per cell: distinct versions, oldest and newest version."""
    return cells.groupBy(*CELL_KEY).agg(
        F.count_distinct("version").alias("versions"),
        F.min("version").alias("oldest"),
        F.max("version").alias("newest"))


def retain_versions(cells: DataFrame, max_versions: int) -> DataFrame:
    """Keep each cell's ``max_versions`` newest distinct versions.

    Copies are collapsed first (a partial aggregate).  The ``row_number``
    filter lets Spark insert a partial window group limit before the
    shuffle, so each map task forwards at most ``max_versions`` rows per
    cell and a hot cell cannot overload one task.
    """
    distinct = (cells.groupBy(*CELL_KEY, "version")
                     .agg(F.max("value").alias("value")))
    w = Window.partitionBy(*CELL_KEY).orderBy(F.col("version").desc())
    return (distinct.withColumn("_rn", F.row_number().over(w))
                    .where(F.col("_rn") <= max_versions)
                    .select(*CELL_KEY, "value", "version"))
