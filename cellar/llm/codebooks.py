"""Codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The codebooks are learned by Lloyd's rounds on whole numbers, so every result is
exact.  A round keeps each part's squared distance to its entry.  Where that entry
didn't move since, no other unmoved entry can have become nearer, so the part is
compared with the moved entries only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.staging import stage
from cellar.llm.topk import scaled

# Rows that a task compares at once.
ROWS = 8_192
# Components up to this size have squared distances that doubles hold exactly.
SMALL = 1 << 22


def squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number rows and entries.

    Doubles multiply fastest and are exact for small components; others are
    reckoned with Python's unbounded numbers.
    """
    top = max(np.abs(rows).max(initial=0), np.abs(entries).max(initial=0))
    number = np.float64 if top < SMALL and 4 * rows.shape[1] * int(top) ** 2 < 2 ** 53 else object
    rows, entries = rows.astype(number), entries.astype(number)
    return (rows * rows).sum(axis=1)[:, None] - 2 * (rows @ entries.T) + (entries * entries).sum(axis=1)


def reassign(rows: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray,
             distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row, and its squared distance.

    ``code`` and ``distance`` hold those of the round before, and ``moved`` tells
    which entries have changed since.  Ties go to the lower index.
    """
    code, distance = code.copy(), distance.copy()
    stale = moved[code]
    if stale.any():
        found = squared_distances(rows[stale], entries)
        code[stale] = found.argmin(axis=1)
        distance[stale] = found[np.arange(len(found)), code[stale]]
    active, kept = np.flatnonzero(moved), np.flatnonzero(~stale)
    if len(active) and len(kept):
        found = squared_distances(rows[kept], entries[active])
        best = found.argmin(axis=1)
        near, entry = found[np.arange(len(found)), best], active[best]
        better = (near < distance[kept]) | (near == distance[kept]) & (entry < code[kept])
        code[kept[better]], distance[kept[better]] = entry[better], near[better]
    return code, distance


def _lists(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _as_lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel(), pa.int64()))


def _assigned(books: np.ndarray, moved: np.ndarray):
    """Give every vector the codes and distances that ``books`` makes."""
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                rows = _lists(batch.column("v"), parts * width)
                code, distance = (_lists(batch.column(c), parts) for c in ("code", "distance"))
                found = [reassign(rows[:, p * width:(p + 1) * width], books[p], moved[p], code[:, p], distance[:, p])
                         for p in range(parts)]
                code, distance = (np.stack(x, axis=1).astype(np.int64) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], _as_lists(code), _as_lists(distance)],
                                                 schema=batch.schema)
    return run


def _sums(parts: int, entries: int):
    """For each part and entry that a task meets: its vectors, and the sum of their components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = count = None
        for batch in batches:
            code = _lists(batch.column("code"), parts)
            if not len(code):
                continue
            rows = _lists(batch.column("v"), len(batch.column("v")[0])).reshape(len(code), parts, -1)
            if total is None:
                total = np.zeros((parts, entries, rows.shape[2]), dtype=np.int64)
                count = np.zeros((parts, entries), dtype=np.int64)
            for p in range(parts):
                order = np.argsort(code[:, p], kind="stable")
                own, first = np.unique(code[order, p], return_index=True)
                total[p, own] += np.add.reduceat(rows[order, p], first, axis=0)
                count[p] += np.bincount(code[:, p], minlength=entries)
        if total is not None:
            part, entry = np.nonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(count[part, entry]), _as_lists(total[part, entry])],
                names=["part", "entry", "n", "total"])
    return run


def _moved_books(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every used entry at the mean of its parts, rounded down.  One row for each
    entry comes to the driver, however many vectors there are."""
    parts, entries, width = books.shape
    sums = vectors.select("v", "code").mapInArrow(_sums(parts, entries), "part int, entry int, n long, total array<long>")
    total = F.array(*[F.sum(F.col("total")[k].cast("decimal(38,0)")) for k in range(width)])
    books = books.copy()
    for part, entry, n, at in sums.groupBy("part", "entry").agg(F.sum("n"), total).collect():
        books[part, entry] = [int(x) // n for x in at]
    return books


def encode_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, factor: int = 1024,
                   vec_id: str = "vec_id", vector: str = "embedding",
                   keep: list[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """Learn a codebook for each part of the vectors, and encode all of them.

    Components are scaled by ``factor`` and rounded down.  The first entries are
    the parts of the ``entries`` smallest ids.  Returns the table ``vec_id``, the
    columns ``keep``, ``code`` (an entry for each part) and ``distance`` (the squared
    distance of each part to its entry), and the codebooks as an array by part,
    entry and component.

    Vectors take no part if they are null, hold null or non-finite components, or
    components beyond 2**28 once scaled, whose distances no 64-bit number holds.
    Of several lengths, only the vectors of the most common one that ``parts``
    divides are encoded, the longer on a tie.  Repeated ids count as often as they
    come, in the order of their components; null ids come last.  Without vectors
    the table and the codebooks are empty.
    """
    in_range = lambda v: F.forall(v, lambda x: F.abs(x) <= F.lit(1 << 28))
    plain = vectors.select(F.col(vec_id).alias("vec_id"), *[F.col(c) for c in keep or []],
                           scaled(F.col(vector), factor).alias("v"))
    usable = plain.where(F.col("v").isNotNull() & (F.size("v") > 0) & (F.size("v") % parts == 0) & in_range(F.col("v")))
    none = F.array_repeat(F.lit(0).cast("long"), parts)
    state = stage(usable.withColumns({"code": none, "distance": none}), "vectors")
    length = state.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return state.drop("v"), np.zeros((parts, 0, 0), dtype=np.int64)
    state = state.where(F.size("v") == length["length"])
    first = state.orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(entries).select("v").collect()
    books = np.array([r["v"] for r in first], dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    moved = np.ones(books.shape[:2], dtype=bool)
    for turn in range(rounds + 1):
        state = stage(state.mapInArrow(_assigned(books, moved), state.schema), "vector-codes")
        if turn < rounds:
            before, books = books, _moved_books(state, books)
            moved = (before != books).any(axis=2)
    return state.drop("v"), books


def code_text(code: Column) -> Column:
    """A code's entries as two hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(code, lambda x: F.lpad(F.hex(x), 2, "0")), ""))
