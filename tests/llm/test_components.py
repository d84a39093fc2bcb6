"""Connected components against a plain walk."""

from __future__ import annotations

import random

from checkpost.llm.components import connected_components


def test_same_as_a_plain_walk(spark):
    draw = random.Random(4)
    hub = [(500, i) for i in range(501, 900)]
    chain = [(i, i + 1) for i in range(1000, 1040)]
    edges = hub + chain + [(draw.randrange(200), draw.randrange(200)) for _ in range(120)] + [(-5, 899), (3, 3)]
    label = {n: n for e in edges for n in e if e[0] != e[1]}
    for a, b in edges:
        if a != b:
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(tuple(r) for r in got) == sorted(label.items())


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
