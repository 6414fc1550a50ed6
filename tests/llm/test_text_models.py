"""Language, quality and rule operators: held-out accuracy and brute-force counts."""

import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from carespark.llm import language, quality, queries, rules

SCHEMA = "doc_id long, text string, lang string, source string"

#: Made-up texts with odd white space, symbols, repeated lines and characters of several bytes.
ODD = [None, "", " \n ", "one", "a b c a b c", "x\nx\n x\nx\n\n\n", "née # née\r\n$% née # née", "same line here\nother\nsame line here\n",
       "\n lead\n lead\ntrail", "日本 語 | <b>", "a a a a a a a", "tab\tsep\x0bvt\x0cff\xa0nbsp"]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), len(lines))


def test_counts_match_plain_python(spark):
    df = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(ODD)], SCHEMA).coalesce(1)
    got = {r.doc_id: tuple(r)[1:] for r in rules.text_counts(df).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(ODD)}


def test_rules_follow_their_source(spark):
    """A symbol rate that is normal for one made-up source is an outlier in the other."""
    plain = " ".join(f"word{i}" for i in range(80))
    marked = " ".join(f"word{i}#" if i % 2 else f"word{i}" for i in range(80))
    rows = [(i, plain, "en", "news") for i in range(30)] + [(100 + i, marked, "en", "tags") for i in range(30)]
    rows += [(200, marked, "en", "news"), (201, None, None, None), (202, plain, None, None)]
    got = {r.doc_id: (r.base_failed, r.kept) for r in rules.judge_documents(spark.createDataFrame(rows, SCHEMA), language_weight=10).collect()}
    assert got.pop(200) == (False, False)
    assert got.pop(201) == (True, False)
    assert set(got.values()) == {(False, True)}
    assert rules.judge_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_repeated_lines_are_outliers(spark):
    """Made-up prose in lines of twelve words; one document repeats a fourth of its lines.

    Repeated phrases are common in its source, so only the lines give it away.
    """
    line = lambda doc, n: " ".join(f"w{doc}x{n}x{k}" for k in range(12))
    plain = lambda doc: [line(doc, n) for n in range(12)]
    phrases = lambda doc: " ".join(f"p{doc}x{k % 30}" for k in range(60)) + "\n" + "\n".join(line(doc, n) for n in range(6))
    rows = [(i, phrases(i) if i % 2 else "\n".join(plain(i)), "en", "news") for i in range(40)]
    rows.append((100, "\n".join(plain(100)[:9] + plain(100)[:3]), "en", "news"))
    got = {r.doc_id: (r.base_failed, r.kept) for r in rules.judge_documents(spark.createDataFrame(rows, SCHEMA), language_weight=10).collect()}
    assert got.pop(100) == (False, False)
    assert set(got.values()) == {(False, True)}


def test_limits_are_quartiles_and_repeat(spark):
    """Word lengths in two made-up sources; limits do not depend on how the rows are dealt."""
    chars = {"a": [100 + 7 * n for n in range(300)], "b": [900] * 20}
    rows = [("en", source, 100, c, 0, 0, 0, 10, False) for source, values in chars.items() for c in values]
    counts = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{c} long" for c in rules.COUNTED) + ", base_failed boolean")
    limits = {r.limit_source: r for r in rules.adaptive_limits(counts, language_weight=0).collect()}
    low, high = np.quantile(np.array(chars["a"]) / 100, [0.25, 0.75])
    assert abs(limits["a"].most_word_length - (high + 4 * (high - low))) < 0.02 * 9 * high
    assert 12.0 <= limits["b"].most_word_length <= 12.0 + 0.02 * 9
    assert limits["a"].most_symbol_share == 0.05
    weighed = [sorted(rules.adaptive_limits(counts.repartition(n)).collect()) for n in (1, 7)]
    assert weighed[0] == weighed[1]
    # The larger source shapes the smaller one's limit through their language.
    assert weighed[0][1].most_word_length > limits["b"].most_word_length


def longest_phrases(sample, text):
    """Greedy parse into phrases of a sample, cut at segment borders; an unknown letter ends a phrase."""
    phrases = 0
    for begin in range(0, len(text), language.SEGMENT):
        phrase = ""
        phrases += 1
        for letter in text[begin:begin + language.SEGMENT]:
            if phrase + letter in sample:
                phrase += letter
            else:
                phrases += 1
                phrase = letter if letter in sample else ""
    return phrases


def test_phrase_counts_match_plain_search():
    samples = {"a": "the river and the stone and the sea " * 3, "b": "der fluss und das meer und der stein"}
    model = language.fit_languages(samples)
    texts = [b"the sea and the river", b"und das ist der stein", b"the sun", (b"stone and sea und fluss " * 30)]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    got = language.count_phrases(model, np.frombuffer(b"".join(texts), np.uint8), offsets)
    for row, text in zip(got.tolist(), texts, strict=True):
        assert row == [longest_phrases(samples[n], text.decode()) for n in model.languages]


def test_language_accuracy_and_odd_texts(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = queries.document_languages(spark, sf001).join(documents.select("doc_id", "lang"), "doc_id").collect()
    held_out = [r for r in rows if r.held_out]
    assert {r.doc_id for r in held_out} == {r.doc_id for r in rows if zlib.crc32(str(r.doc_id).encode()) % 5 == 0}
    assert sum(r.lang == r.lang_pred for r in held_out) > 0.97 * len(held_out) > 0
    model = language.fit_languages({"en": "the river and the sea", "de": "der fluss und das meer"})
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 #!"), (4, "and THE sea"), (5, "日本"), (6, "…")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify(odd, model).collect()}
    assert [got[i] for i in (1, 2, 3, 4, 6)] == ["und", "und", "und", "en", "und"] and got[5] != "und"
    assert {r.lang_pred for r in language.identify(odd, language.fit_languages({})).collect()} == {"und"}


def test_every_labelled_language_is_sampled_from_distinct_texts(spark):
    """Made-up texts: one language has only long texts, one only short ones, one mostly copies."""
    rows = [(i, f"{i} das meer und der stein " * 200, "de") for i in range(3)] + [(10 + i, f"la mer {i}", "fr") for i in range(3)]
    rows += [(100 + i, "the same notice again and again " * 5, "en") for i in range(200)]
    rows += [(400 + i, f"the river number {i} runs to the sea " * 4, "en") for i in range(5)] + [(500, "12", "xx"), (501, None, "xx"), (502, "no label", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language.sample_languages(documents)
    assert set(samples) == {"de", "en", "fr"}
    assert samples["en"].count("the same notice") == 5 and all(f"number {i} " in samples["en"] for i in range(5))
    got = {r.doc_id: r.lang_pred for r in language.identify(documents, language.fit_languages(samples)).collect()}
    assert (got[0], got[10], got[400], got[500]) == ("de", "fr", "en", "und")


def test_quality_accuracy_on_held_out_rows(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = [r for r in queries.document_quality(spark, sf001).join(labels, "doc_id").collect() if r.held_out]
    assert all(0 <= r.score <= 1 for r in rows)
    for label in (0, 1):
        mine = [r for r in rows if r.quality == label]
        assert sum(r.predicted == label for r in mine) >= 0.9 * len(mine) > 0


def test_quality_of_empty_texts_and_tables(spark):
    described = quality.describe(spark.createDataFrame([(1, None), (2, ""), (3, "some words here.")], "doc_id long, text string"))
    model = quality.fit_discriminant(described.withColumn("label", F.lit(1)))
    assert all(0 <= r.score <= 1 for r in quality.score_quality(described, model).collect())
    empty = quality.describe(spark.createDataFrame([], "doc_id long, text string"))
    assert quality.score_quality(empty, model).collect() == []


def test_documents_in_no_known_language_are_dropped(spark):
    """Made-up texts in two languages, random letters, another script, and rows without text."""
    model = language.fit_languages({"en": "the river runs to the sea and the stone is in the river " * 3, "de": "der fluss und das meer und der stein im fluss " * 3})
    rng = np.random.default_rng(2)
    noise = "".join(map(chr, rng.integers(97, 123, 400)))
    texts = ["the stone and the sea", "und das meer im stein", noise, "これは別の言語で書かれた文章です。" * 5, None, "", "12 !", "Ab"]
    rows = [(n, "x", text, [n]) for n, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, lang_pred string, text string, more array<long>")
    kept = language.keep_languages(documents, model)
    assert kept.schema == documents.schema and [tuple(r) for r in kept.orderBy("doc_id").collect()] == [rows[0], rows[1], rows[7]]
    assert [r.doc_id for r in language.keep_languages(documents, model, wanted=["de"]).where("doc_id < 3").collect()] == [1]
    assert language.keep_languages(documents, language.fit_languages({})).count() == 5
    assert language.keep_languages(documents.limit(0), model).collect() == []
