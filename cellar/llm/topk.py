"""Exact top-k search by inner product, one block of vectors at a time.

Vectors lie in blocks by ranges of their ids.  A block's largest and smallest
component in every dimension bound the score of all its vectors, so a query
takes the blocks in order of their bounds and stops when the next bound is
below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.staging import stage

BLOCK = 256


def scaled(vector: Column, factor: int = 256) -> Column:
    """Components times ``factor``, rounded down; null if the vector or a
    component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("vec_id").to_numpy()
    flat = table.column("v").combine_chunks()
    rows = flat.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    return ids[order], rows[order]


def _exact(queries: np.ndarray, rows: np.ndarray) -> type:
    """Doubles multiply faster and are exact below 2**53."""
    top = [int(np.abs(x).max(initial=0)) for x in (queries, rows)]
    return np.float64 if top[0] * top[1] * max(1, rows.shape[1]) < 2 ** 53 else np.int64


def best_in_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                   k: int) -> list[tuple[int, int, int]]:
    """The k best ``(query, id, score)`` of each query among ``rows``, which are
    sorted by id; ties go to the smaller id, and a query skips its own id."""
    number = _exact(queries, rows)
    queries, rows = queries.astype(number), rows.astype(number)
    starts = np.arange(0, len(ids), BLOCK)
    top, bottom = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ top.T + np.minimum(queries, 0) @ bottom.T
    out = []
    for own, query, bound in zip(query_ids, queries, bounds):
        best_ids, best = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=number)
        for b in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[b] < best[-1]:
                break
            here = slice(starts[b], starts[b] + BLOCK)
            score, there = rows[here] @ query, ids[here]
            good = there != own
            if len(best) == k:
                good &= score >= best[-1]
            best_ids, best = np.concatenate([best_ids, there[good]]), np.concatenate([best, score[good]])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
        out += [(int(own), int(i), int(s)) for i, s in zip(best_ids, best)]
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id",
          vector: str = "embedding", factor: int = 256, rows_per_cell: int = 16_384,
          queries_per_cell: int = 2_048) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row.

    Components are scaled by ``factor`` and rounded down, so scores are whole
    numbers.  Queries are the rows where ``is_query`` holds, compared with every
    row but their own id; ties go to the smaller id.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; with fewer candidates, all of them.
    Vectors that are null or hold null or non-finite components, and null ids,
    take no part, and vectors only meet those of their own dimension.  Of
    repeated ids, the one with the smallest vector is kept.

    Rows and queries are dealt into cells of bounded size, and each pair of
    cells is searched on its own; only k rows of a query leave it.
    """
    plain = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), scaled(F.col(vector), factor).alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("q"))
    plain = stage(plain.where("vec_id is not null and v is not null and size(v) > 0")
                       .groupBy("vec_id").agg(F.min("v").alias("v"), F.max("q").alias("q")), "vectors")
    rows, asked = plain.agg(F.count(F.lit(1)), F.count_if("q")).first()
    row_cells, query_cells = 1 + rows // rows_per_cell, 1 + asked // queries_per_cell
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    dealt = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n))
    held = plain.select("vec_id", "v", F.size("v").alias("d"), dealt(row_cells, 1).alias("row_cell"),
                        every(query_cells).alias("query_cell"))
    queries = plain.where("q").select(
        "vec_id", "v", F.size("v").alias("d"), dealt(query_cells, 2).alias("query_cell"),
        every(row_cells).alias("row_cell"))

    def search(asked: pa.Table, among: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and among.num_rows:
            found = best_in_blocks(*_matrix(asked), *_matrix(among), k)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    cell = ["d", "row_cell", "query_cell"]
    found = queries.groupBy(*cell).cogroup(held.groupBy(*cell)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
