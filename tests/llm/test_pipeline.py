"""The corpus pipeline from start to end on small made-up corpora."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def run(spark, folder, rows, items=((1, "which of these made up words comes first in the list of words"),)):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder)


def test_each_stage_removes_its_documents(spark, workdir):
    rng = random.Random(6)
    words = ["river", "stone", "sea", "runs", "over", "under", "and", "the", "of", "near", "cold", "old", "hill", "tree", "bird", "sings"]
    text = lambda: " ".join(rng.choice(words) for _ in range(120))
    texts = [text() for _ in range(12)]
    rows = [(n, t, "en", "a", len(t), "x") for n, t in enumerate(texts)]
    item = "which of these made up words comes first in the list of words"
    rows += [(20, texts[0], "en", "b", 1, None), (21, texts[1] + " end", None, None, None, None), (22, f"{text()} {item} {text()}", "en", "a", 1, None),
             (23, None, None, None, None, None), (24, "", "en", "a", 0, None), (25, "".join(chr(rng.randint(97, 122)) for _ in range(300)), None, "a", 300, None)]
    packed = run(spark, workdir, rows).collect()
    assert {r.doc_id for r in packed} >= set(range(2, 12)) and not {r.doc_id for r in packed} & {22, 23, 24, 25}
    # One of each pair of near copies stays.
    assert len({r.doc_id for r in packed} & {0, 20}) == 1 and len({r.doc_id for r in packed} & {1, 21}) == 1


def test_empty_corpus(spark, workdir):
    assert run(spark, workdir, []).collect() == []
