"""Sharding along a Hilbert curve: the curve's own laws, exact round trips and file pruning."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from carespark.llm import curve, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, place date"


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes, indexing="ij"), axis=-1).reshape(-1, axes)
    index = curve.hilbert_index(cells, bits)
    assert sorted(index.tolist()) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def made_up_documents(count=900):
    rng = random.Random(4)
    rows = []
    for n in range(count):
        text = "é" * rng.randint(0, 400)
        source = "hot" if n % 3 == 0 else f"s{rng.randint(0, 30):02}"
        rows.append((n, text, rng.choice(["de", "en", "fr", None]), source, len(text), "old", None))
    return rows + [(5000, None, None, None, None, None, None), (5001, "x" * 200_000, "en", "hot", 200_000, None, None)]


def stored(spark, documents, path, **options):
    curve.write_shards(documents, path, **options)
    return curve.read_shards(spark, path, documents.schema)


def test_shards_hold_every_document_once_in_equal_numbers(spark, workdir):
    rows = made_up_documents()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = stored(spark, documents, f"{workdir}/a", shards=7, file_bytes=20_000).collect()
    assert sorted((r.doc_id, r.text, r.lang, r.source, r.n_chars, r.place) for r in got) == sorted(r[:5] + r[6:] for r in rows)
    counts = Counter(r.shard for r in got)
    assert set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, count in counts.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(count))
    again = stored(spark, documents.repartition(3), f"{workdir}/b", shards=7, file_bytes=10 ** 9).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in got}


def test_filters_on_each_column_skip_most_shards(spark, workdir):
    got = stored(spark, spark.createDataFrame(made_up_documents(3000), SCHEMA), f"{workdir}/a", shards=64).collect()
    shards = [[r for r in got if r.shard == n] for n in range(64)]
    for column, value in (("source", "s07"), ("lang", "fr"), ("n_chars", 123)):
        spans = [sorted(getattr(r, column) for r in rows if getattr(r, column) is not None) for rows in shards]
        assert sum(bool(s) and s[0] <= value <= s[-1] for s in spans) < 32


def test_repeated_and_missing_rows(spark, workdir):
    """Repeated ids stay together; a table without rows or with NULL only is no error."""
    rows = [(1, "same", "en", "a", 4, None, None)] * 5 + [(None, None, None, None, None, None, None), (2, "b", "en", "a", 1, None, None)]
    got = stored(spark, spark.createDataFrame(rows, SCHEMA), f"{workdir}/a", shards=3).collect()
    assert len(got) == 7 and len({r.shard for r in got if r.doc_id == 1}) == 1
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert stored(spark, spark.createDataFrame([], SCHEMA), f"{workdir}/b").collect() == []


def test_sharded_corpus(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    rows = queries.curve_shards(spark, sf0001).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {(i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    assert len(rows) == len(texts) and {r.shard for r in rows} == set(range(16))
