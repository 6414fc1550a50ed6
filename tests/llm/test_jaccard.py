"""The similarity join against all pairs of small made-up documents."""

import random
import re

import pytest

from carespark.llm import jaccard
from carespark.llm.components import connected_components

SCHEMA = "doc_id long, text string, size int"


def brute_force(rows, width, percent):
    sets = {}
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = ({tuple(words[i:i + width]) for i in range(len(words) - width + 1)}
                        if len(words) >= width else {tuple(words)} if words else set())
    component = {d: d for d in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(component[a], component[b])
            if (component[a], component[b]) != (low, low):
                component[a] = component[b] = low
                changed = True
    return {d: (len(s), component[d]) for d, s in sets.items()}


def made_up_rows(seed):
    rng = random.Random(seed)
    words = [a + b for a in ("The", "on", "er", "é") for b in ("in", "at", "re", "x y", "z")]
    rows = []
    for base in range(24):
        text = [rng.choice(words) for _ in range(rng.choice([1, 2, 3, 5, 8, 11, 13, 21, 22, 24, 33, 60, 150, 400]))]
        for _ in range(rng.randint(1, 9)):
            copy = list(text)
            for _ in range(rng.randint(0, 1 + len(copy) // 40)):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randint(0, 1)] = [rng.choice(words)] * rng.randint(0, 2)
            rows.append((len(rows) * 7, rng.choice([" ", "\n", " \t"]).join(copy), base))
    rows += [(5001, None, 1), (5002, "", 1), (5003, " \n ", 1), (5004, "one", 1), (5005, "ONE", None)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 1 << 21), (5, 80, 1 << 21), (3, 80, 500)])
def test_matches_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
    rows = made_up_rows(width * percent + block)
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_components(df, width, percent).collect()}
    assert got == brute_force(rows, width, percent)


def test_boundary_follows_cost():
    assert jaccard.size_boundary(90) == 19
    assert jaccard.size_boundary(80) == 9


def test_empty_table_and_kept_columns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert jaccard.similar_components(empty).collect() == []
    df = spark.createDataFrame([(2, "a b c d e f", 1), (1, "A b c d e f", None), (3, None, 3)], SCHEMA)
    assert sorted(map(tuple, jaccard.drop_similar(df).collect())) == [(1, "A b c d e f", None), (3, None, 3)]


def test_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (99, 99)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 99: 99, 100: 99}
