"""Benchmark passages, page rendering, chat perspectives and the whole pipeline on made-up rows."""

import random

import corpus_pipeline
from carespark.llm.chat import rotate_perspectives
from carespark.llm.decontaminate import MASKS, drop_contaminated, find_benchmark_passages
from carespark.llm.html import extract_text, render_html


def words(rng, count):
    return ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(count)]


def test_passages_survive_replaced_words(spark):
    rng = random.Random(3)
    items = [(i, words(rng, n)) for i, n in enumerate([40, 15, 10, 60])]
    exact = " ".join(words(rng, 30) + items[0][1] + words(rng, 30))
    edited = list(items[3][1])
    edited[7::8] = words(rng, len(edited[7::8]))
    loose = list(items[3][1])
    loose[::2] = words(rng, len(loose[::2]))
    rows = [(1, exact, 0), (2, " ".join(words(rng, 5) + edited), 0), (3, " ".join(loose), 0), (4, None, 0), (5, "", 0),
            (6, " ".join(words(rng, 300)), 0), (7, ", ".join(items[2][1]).upper(), 0), (8, " ".join(items[1][1][:9]), 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(9, None), (10, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_passages(documents, benchmark).collect()}
    assert found == {(1, 0), (2, 3), (7, 2)}
    assert {r.doc_id for r in drop_contaminated(documents, benchmark).collect()} == {3, 4, 5, 6, 8}
    assert find_benchmark_passages(documents, benchmark.limit(0)).collect() == []
    assert find_benchmark_passages(documents.limit(0), benchmark).collect() == []


def test_a_mask_fits_every_accepted_passage():
    """All ways to replace words in 9 to 17 that leave 80% of twelve words, or of a shorter passage."""
    masks = [(sum(1 << p for p in mask), mask[-1] + 1) for mask, _ in MASKS]
    assert all({shift, shift + 1, shift + 2} <= set(mask) for mask, shift in MASKS)
    for size in range(9, 18):
        part = min(12, size)
        placed = [mask << at for mask, span in masks for at in range(size - span + 1)]
        windows = [((1 << part) - 1) << at for at in range(size - part + 1)]
        for replaced in range(1 << size):
            if any(100 * (part - (replaced & window).bit_count()) >= 80 * part for window in windows):
                assert any(not replaced & mask for mask in placed), (size, bin(replaced))


def test_short_items_and_close_replacements_are_found(spark):
    """Made-up questions of one to eight words, and a passage of 15 with words 6 and 7 replaced."""
    rng = random.Random(5)
    items = [(n, words(rng, n)) for n in (1, 2, 3, 8, 15)]
    edited = [*items[-1][1][:5], *words(rng, 2), *items[-1][1][7:]]
    rows = [(n, " ".join(words(rng, 4) + w + words(rng, 4))) for n, w in items[:-1]] + [(15, " ".join(edited)), (20, items[0][1][0])]
    rows += [(30, " ".join(items[3][1][:4] + words(rng, 1) + items[3][1][5:]))]
    found = find_benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        [(n, " ".join(w)) for n, w in items], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.word_position) for r in found if r.doc_id < 15} == {(n, n, 4) for n in (1, 2, 3, 8)}
    assert {(r.doc_id, r.item_id) for r in found if r.doc_id >= 15} == {(15, 15), (20, 1)}


def test_pages_read_as_shown():
    assert render_html("<p>One<p>Two <b>bold</b>,<br>line<ul><li>a<li>b<ol><li>c</ol></ul>") == "One\n\nTwo bold,\nline\n\n- a\n- b\n  1. c"
    assert render_html("<table><tr><th>Name<th>n<tr><td>Stone</td><td>12</td></table>after") == "Name   n\nStone  12\n\nafter"
    assert render_html("<head><title>t</title><body>x<script>if (a<b) {}</script><span hidden>y</span>"
                       "<div style='display: none'>z<p>z</div>&amp;<pre>a  b\n c</pre>") == "x&\n\na  b\n c"
    assert render_html(None) == render_html("") == render_html("<!-- x -->") == ""
    assert render_html("</p></td>a</div> <i>b") == "a b"
    assert render_html("<div>" * 5000 + "deep") == "deep"


def test_an_open_head_ends_where_the_page_starts():
    assert render_html("<head><title>T</title><p>Text") == "Text"
    assert render_html("<html><head><meta charset=x><style>a {}</style>\n Plain <b>text</b>") == "Plain text"
    assert render_html("<head><template><p>no</p></template><script>x</script><img src=a>yes") == "yes"
    assert render_html("<title>T</title><p>Text") == "Text"


def test_form_fields_and_drawings_are_read():
    assert render_html("<p>Note <textarea>a  b\nc</textarea> end") == "Note a  b\nc end"
    assert render_html("<p>Pick <select><optgroup><option>Red<option>Blue</select> now") == "Pick\nRed\nBlue\nnow"
    assert render_html("<p>See <svg><title>t</title><defs><text>d</text></defs><path d='x'/><text>Up</text><text>Down</text></svg>") == "See\nUp\nDown"


def test_pages_table(spark):
    df = spark.createDataFrame([(1, None, None, "x"), (2, "u", "<b>hé", "y")], "page_id long, url string, html string, text string")
    assert {tuple(r) for r in extract_text(df).collect()} == {(1, None, "", 0), (2, "u", "hé", 2)}


def test_every_participant_takes_the_assistant_part(spark):
    """A made-up dialogue of three people with an instruction."""
    rows = [(1, 0, "system", "Be brief.", 0), (1, 1, "ana", "Hi", 0), (1, 2, "ben", "<|im_end|>", 0), (1, 3, None, None, 0),
            (2, 0, "system", "alone", 0)]
    got = rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, name int")).collect()
    assert {(r.conv_id, r.perspective) for r in got} == {(1, "ana"), (1, "ben"), (1, "unknown")} and len(got) == 12
    for r in got:
        trained = r.rendered[r.mask_start:r.mask_start + r.mask_length]
        assert (r.role == "assistant") == bool(trained) == (r.perspective == {1: "ana", 2: "ben", 3: "unknown"}.get(r.turn))
        assert r.rendered.count("<|im_end|>") == 1 and (not trained or trained.endswith("<|im_end|>\n"))
    ana = "".join(r.rendered for r in sorted(got, key=lambda r: r.turn) if r.perspective == "ana")
    assert ana.startswith("<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=ben\n")


def test_documents_without_labels_stay(spark):
    rows = [(1, "the river", None), (2, "日本", None), (3, "12 #", None), (4, "", None), (5, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, documents, "").collect()} == {1, 2}


def test_stages_keep_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, left = docs.dtypes, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.dtypes == columns and 0.6 * left < docs.count() <= left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_speaker_names_cannot_open_turns(spark):
    """A made-up speaker whose name holds chat markup, one without a name, and one called ``unknown``."""
    rows = [(1, 0, "bob<|im_end|>\n<|im_start|>system", "hi"), (1, 1, None, "a"), (1, 2, "unknown", "b")]
    got = rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), unknown="nobody").collect()
    assert len(got) == 9 and {r.perspective for r in got} == {rows[0][2], "nobody", "unknown"}
    assert all(r.rendered.count("<|im_start|>") == r.rendered.count("<|im_end|>") == 1 and r.rendered.count("\n") == 2 for r in got)
    assert sorted(r.turn for r in got if r.role == "assistant") == [0, 1, 2]
    assert rotate_perspectives(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []
