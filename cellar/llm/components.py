"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.staging import stage
from cellar.llm.words import mix

# Links that a task looks at together.
GROUP_LINKS = 1 << 19


def _first_reached(u: np.ndarray, v: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node of these links, and the first node that they lead to, with its
    place in the order of the turn."""
    nodes, at = np.unique(np.concatenate([u, v]), return_inverse=True)
    places = mix(nodes.view(np.uint64) + np.uint64(turn)).view(np.int64)
    order = np.argsort(places)
    place = np.empty(len(nodes), dtype=np.int64)
    place[order] = np.arange(len(nodes))
    a, b = place[at[:len(u)]], place[at[len(u):]]
    first = np.arange(len(nodes))
    while len(a):
        np.minimum.at(first, np.maximum(a, b), np.minimum(a, b))
        while (first[first] != first).any():
            first = first[first]
        a, b = first[a], first[b]
        a, b = a[a != b], b[a != b]
    reached = order[first[place]]
    return nodes, places[reached], nodes[reached]


def _reached(turn: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush() -> pa.RecordBatch:
            u, v = (np.concatenate([b.column(k).to_numpy() for b in held]) for k in (0, 1))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in _first_reached(u, v, turn)],
                                              names=["u", "place", "v"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= GROUP_LINKS:
                yield flush()
        if held:
            yield flush()
    return run


def connected_components(links: DataFrame) -> DataFrame:
    """Label every end of ``links(a, b)``, 64-bit integers, with one node of its component.

    In each round every node joins the node that comes first, in an order drawn
    anew for the round, among those that it reaches by the links of one group
    that a task reads, and links inside the merged sets vanish.  As each node
    goes at least as far as its first neighbour, a chain of n nodes is gone
    after about log n rounds.  Returns ``node``, ``root``; the work of a round is
    joins and partial aggregates on the links that are left.
    """
    def distinct_links(pairs: DataFrame) -> DataFrame:
        return stage(pairs.where("u <> v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
                          .distinct(), "links")

    edges = distinct_links(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    labels, turn = None, 0
    while not edges.isEmpty():
        turn += 1
        parents = stage(
            edges.mapInArrow(_reached(turn), "u long, place long, v long")
                 .groupBy("u").agg(F.min(F.struct("place", "v")).alias("m"))
                 .select("u", F.col("m.v").alias("p")), "parents")
        if labels is None:
            labels = parents.select(F.col("u").alias("node"), F.col("p").alias("root"))
        else:
            moved = parents.select(F.col("u").alias("root"), "p")
            labels = labels.join(moved, "root", "left").select(
                "node", F.coalesce("p", "root").alias("root"))
        to = parents.select(F.col("u").alias("v"), F.col("p").alias("q"))
        edges = distinct_links(edges.join(parents, "u").join(to, "v")
                                    .select(F.col("p").alias("u"), F.col("q").alias("v")))
    if labels is None:
        return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stage(labels, "components")
