"""Connected components against a plain union of sets."""

import random

import numpy as np
import pytest

from cellar.llm import components


def _plain(links):
    groups = {}
    for a, b in links:
        one, two = groups.get(a, {a}), groups.get(b, {b})
        if one is not two:
            one |= two
        for node in one:
            groups[node] = one
    return {frozenset(g) for g in groups.values() if len(g) > 1}


def _shapes():
    draw = random.Random(3)
    chain = [(k, k + 1) for k in range(-40, 60)]
    star = [(1000, 1000 + k) for k in range(50)]
    loose = [(draw.randrange(2000, 2200), draw.randrange(2000, 2200)) for _ in range(90)]
    return chain + star + loose + loose[:5]


@pytest.mark.parametrize("partitions", [1, 7])
def test_components_match_plain_union(spark, partitions):
    links = _shapes()
    found = components.connected_components(
        spark.createDataFrame(links, "a long, b long").repartition(partitions)).collect()
    groups = {}
    for node, root in found:
        groups.setdefault(root, set()).add(node)
    assert len({node for node, _ in found}) == len(found)
    assert {frozenset(g) for g in groups.values()} == _plain(links)
    assert all(root in members for root, members in groups.items())


def test_no_links(spark):
    empty = spark.createDataFrame([(4, 4)], "a long, b long")
    assert components.connected_components(empty).collect() == []


def test_one_group_reaches_the_first_node_of_each_component():
    links = np.array(_shapes(), dtype=np.int64)
    nodes, places, reached = components._first_reached(links[:, 0], links[:, 1], 2)
    own = dict(zip(nodes.tolist(), components.mix(nodes.view(np.uint64) + np.uint64(2)).view(np.int64).tolist()))
    for group in _plain(links.tolist()):
        first = min(group, key=own.get)
        assert {int(r) for n, r in zip(nodes, reached) if int(n) in group} == {first}
    assert [own[int(r)] for r in reached] == places.tolist()
