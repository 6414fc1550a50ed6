"""Spelling variants against a plain comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

import numpy as np

from carespark.llm import queries, spelling


def plain_counts(documents, misprint):
    counts = Counter()
    for doc_id, text in documents:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            code = zlib.crc32(f"{doc_id}:{word}".encode())
            if code % misprint == 0:
                word = word[:code % len(word)] + word[code % len(word) + 1:]
            counts[word] += 1
    return {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts, ratio=5):
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in counts if one_apart(word, w)]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return rows


def made_up_texts():
    """Random words from few letters, so that many are one letter apart; odd rows follow."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abÀß", k=rng.randint(5, 8))) for _ in range(400)]
    weights = [rng.paretovariate(0.6) for _ in words]
    rows = [(n, " ".join(rng.choices(words, weights, k=300)) + ", ABABAB") for n in range(60)]
    return rows + [(100, None), (101, ""), (102, "日本 12"), (103, "x" * 3000 + " " + "x" * 2999), rows[0]]


def test_variants_match_plain_comparison(spark):
    rows = made_up_texts()
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, word string").repartition(4)
    vocabulary = spelling.count_words(documents, misprint=7)
    counts = plain_counts(rows, 7)
    assert {r.word: r.n for r in vocabulary.collect()} == counts
    expected = plain_variants(counts)
    assert any(form and root != form for _, form, root, *_ in expected)
    assert {tuple(r) for r in spelling.group_variants(vocabulary).collect()} == expected
    # A filter that is far too small only lets more false neighbours through to the join.
    assert {tuple(r) for r in spelling.group_variants(vocabulary, most_bytes=1).collect()} == expected


def test_long_chains_repeated_letters_and_empty_vocabularies(spark):
    chain = [("aaaaaa", 5), ("aaaaab", 25), ("aaaabb", 125), ("aaabbb", 625), ("aabbbb", 3125), ("abbbbb", 15625), ("bbbbbb", 78125)]
    vocabulary = spark.createDataFrame([*chain, ("zzzzzz", 5), ("zzzzzzz", 5), ("é" * 700, 9), ("é" * 699, 90)], "word string, n long")
    got = {r.word: tuple(r)[1:] for r in spelling.group_variants(vocabulary).collect()}
    assert {got[w][1] for w, _ in chain} == {"bbbbbb"} and got["aaaaaa"] == ("aaaaab", "bbbbbb", 5, 1, 25)
    assert got["zzzzzz"] == (None, "zzzzzz", 5, 1, None)
    assert got["é" * 700][:2] == ("é" * 699, "é" * 699)
    assert spelling.group_variants(vocabulary.limit(0)).collect() == []


def test_filters_are_selective():
    """Most absent words are turned away at the default size."""
    words = np.random.default_rng(1).integers(97, 123, (20_000, 9), np.uint8)
    names = spelling._names(words)
    table = np.zeros(10_000 * 16 // 512 * 8, np.uint64)
    block, places = spelling._blocks_and_places(names[:10_000], len(table) // 8)
    for k in range(spelling._BITS):
        np.bitwise_or.at(table, *spelling._bit(block, places, k))
    assert len(spelling._present(table, names[:10_000])) == 10_000
    assert len(spelling._present(table, names[10_000:])) < 100


def test_variants_of_the_corpus(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    assert {tuple(r) for r in queries.spelling_variants(spark, sf0001).collect()} == plain_variants(plain_counts(rows, 199))
