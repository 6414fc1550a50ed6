"""Connected components against a plain search, over links in many small tasks."""

from __future__ import annotations

import random

import pytest

from carespark.llm import components


def _reachable(links):
    neighbours = {}
    for a, b in links:
        if a != b:
            neighbours.setdefault(a, set()).add(b)
            neighbours.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(neighbours):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += neighbours[node]
    return found


def _random_links():
    rng = random.Random(5)
    return [(rng.randrange(600), rng.randrange(600)) for _ in range(330)]


@pytest.mark.parametrize("links", [
    [], [(4, 4)], [(1, 2), (2, 1), (1, 2)],
    [(n, n + 1) for n in range(80)],
    [(999, n) for n in range(200)] + [(n, -5) for n in range(150, 160)],
    _random_links(),
], ids=["none", "self", "repeated", "chain", "stars", "random"])
@pytest.mark.parametrize("held", [1 << 21, 16])
def test_components_equal_a_plain_search(spark, monkeypatch, links, held):
    monkeypatch.setattr(components, "HELD_LINKS", held)
    random.Random(1).shuffle(links)
    table = spark.createDataFrame(links, "a long, b long").repartition(7)
    rows = components.connected_components(table).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == _reachable(links)
