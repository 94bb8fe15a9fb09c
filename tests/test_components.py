"""Connected components against a search from every node."""

import random

import pytest

from settlewatch.functions.components import connected_components


def reachable(edges):
    near = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [start] if start not in out else []
        while todo:
            if (n := todo.pop()) not in out:
                out[n] = start
                todo += near[n]
    return out


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(1, 1), (None, 2), (3, None)],
        [(i, i + 1) for i in range(60)],
        [(0, i) for i in range(1, 200)] + [(500, 501)],
        [(random.Random(i).randrange(300), random.Random(-i - 1).randrange(300)) for i in range(170)] * 2,
    ],
    ids=["empty", "no links", "chain", "star", "random"],
)
def test_components(spark, edges):
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == reachable(edges) and len(got) == len(reachable(edges))
