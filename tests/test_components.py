"""Connected components against a plain search."""

from __future__ import annotations

import random

from logsmith.operators.components import components


def test_components_hang_on_their_smallest_node(spark):
    rng = random.Random(8)
    chain = [(i + 1, i) for i in range(100, 140)]
    hub = [(200, i) for i in range(201, 260)] + [(259, 150)]
    edges = chain + hub + [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)] + [(7, 7), (3, 5), (3, 5)]
    rng.shuffle(edges)
    root = {n: n for edge in edges for n in edge}
    while any(root[a] != root[b] for a, b in edges):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((n, r) for n, r in root.items() if n != r)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
