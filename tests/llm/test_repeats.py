"""Repeated-string removal against a brute-force scan over small made-up texts."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from carespark.llm.repeats import _rank_runs, removal_report, remove_repeats, repeated_spans

SCHEMA = "doc_id long, text string, lang string"


def brute_force(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted((r[0], (r[1] or "").encode()) for r in rows):
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            piece = text[at:at + length]
            if piece in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(piece)
        left = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc_id] = (len(text), sum(gone), runs, hashlib.sha256(left).hexdigest())
    return out


def made_up_rows(seed):
    rng = random.Random(seed)
    words = ["ab", "née", "the", "or", "ion", "x", "ünd", "lo"]
    text = lambda n: " ".join(rng.choice(words) + rng.choice(words) for _ in range(n))
    passages = [text(30) for _ in range(4)]
    rows = [(i * 3, text(rng.randint(0, 60)) + rng.choice(passages)[rng.randint(0, 40):] + text(rng.randint(0, 40)), "en")
            for i in range(40)]
    rows += [(200 + i, rows[i % 7][1], None) for i in range(15)]
    for i in range(10):
        changed = list(rows[3][1])
        changed[rng.randrange(len(changed))] = "#"
        rows.append((300 + i, "".join(changed), "en"))
    rows += [(400, None, None), (401, "", "en"), (402, "a" * 700, "en"), (403, "ab" * 300, "en"), (404, "a" * 99, "de"), (405, "short", "en")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("length", [20, 100])
def test_matches_brute_force(spark, length):
    rows = made_up_rows(length)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in removal_report(df, length).collect()}
    assert got == brute_force(rows, length)


def test_cut_texts_keep_other_columns(spark):
    passage = "one passage that two of these made-up documents share, long enough to be cut from the later document. "
    df = spark.createDataFrame([(2, "Début. " + passage + "End.", "fr"), (1, passage, None), (3, None, "en")], SCHEMA)
    got = {r.doc_id: (r.text, r.lang) for r in remove_repeats(df).collect()}
    assert got == {1: (passage, None), 2: ("Début. End.", "fr"), 3: (None, "en")}


def test_empty_table(spark):
    assert removal_report(spark.createDataFrame([], SCHEMA)).collect() == []


def removed_bytes(rows, length):
    return {r.doc_id: {s.start + step for s in r.spans or () for step in range(s.extra + length)} for r in rows}


def test_a_common_string_is_ranked_in_blocks(spark):
    """Made-up notices that share a phrase, with different names around it."""
    rng = random.Random(2)
    names = ["".join(rng.choice("abcdefgh") for _ in range(12)) for _ in range(12)]
    rows = [(i, f"{rng.choice(names)} {rng.choice(names)} signed the common notice of today for {rng.choice(names)} {rng.choice(names)}", "en")
            for i in range(150)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = removed_bytes(repeated_spans(df, 60, block=3).collect(), 60)
    assert got == removed_bytes(repeated_spans(df, 60).collect(), 60)
    assert {i: len(gone) for i, gone in got.items()} == {i: counts[1] for i, counts in brute_force(rows, 60).items()}

    count = 50
    runs = pa.RecordBatch.from_arrays(
        [pa.array([7] * count), pa.array(range(count)), pa.array(range(count)), pa.array([0] * count, pa.int32()),
         pa.array([5] * count, pa.int32()), pa.array([False] * count)], names=["key", "whole", "doc_id", "start", "extra", "repeated"])
    dealt = [key for batch in _rank_runs(3)(iter([runs.slice(0, 1), runs.slice(1, 20), runs.slice(21)])) for key in batch.column("key").to_pylist()]
    assert len(dealt) == count and max(Counter(dealt).values()) == 4
