"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from radlens.operators import graph


def plain_components(memberships):
    """Smallest node of every node's component, from (node, key) rows."""
    label = {n: n for n, _ in memberships}
    changed = True
    while changed:
        changed = False
        for key in {k for _, k in memberships if k is not None}:
            nodes = [n for n, k in memberships if k == key]
            least = min(label[n] for n in nodes)
            for n in nodes:
                if label[n] != least:
                    label[n], changed = least, True
    return label


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_plain_union(spark, seed):
    draw = random.Random(seed)
    rows = [(draw.randrange(60), draw.choice([None, *range(45)])) for _ in range(75)]
    found = graph.connected_components(None, spark.createDataFrame(rows, "node long, key long")).collect()
    assert len(found) == len({n for n, _ in rows})
    assert {r.node: r.component for r in found} == plain_components(rows)


def test_long_chain_takes_few_turns(spark, monkeypatch):
    order = random.Random(3).sample(range(400), 400)
    rows = [(n, k) for i, n in enumerate(order) for k in (i, i + 1)]
    turns, contracted = [], graph._contracted
    monkeypatch.setattr(graph, "_contracted", lambda ties: turns.append(1) or contracted(ties))
    found = graph.connected_components(None, spark.createDataFrame(rows, "node long, key long")).collect()
    assert {r.component for r in found} == {0} and len(found) == 400
    assert len(turns) <= 10


def test_nodes_without_keys_stand_alone(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "node long")
    rows = spark.createDataFrame([(1, "a"), (3, "a"), (2, None)], "node long, key string")
    assert {tuple(r) for r in graph.connected_components(nodes, rows).collect()} == {(1, 1), (2, 2), (3, 1)}
    assert graph.connected_components(None, rows.where("false")).collect() == []
