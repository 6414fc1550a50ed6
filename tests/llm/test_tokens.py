"""Token encoding, coded files and packing: exact round trips over made-up texts."""

import os
import random
import zlib
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from carespark.llm import codes, packing, tokens
from carespark.llm.tokens import TextEncoder

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ODD = ["", " ", "\n\n  a\t\tb \n", "It's  the end  x", "a\x1cb c", "a\x00\x01b", "ends\x00", "\x01starts", "see <|endoftext|> here", "a.<|endoftext|>b<|startoftext|>", "<|endof", "it.'s Mr.Smith,the A.B.C.! x\n.y", "É́ é ÇA\r\nİ", "trailing  ",
       "  leading", "x" * 3000, "1234 56.78!? ...", "日本 語 text", "tab\t\n word", "don't we'll\n\n\nstop"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts(count, seed=5):
    rng = random.Random(seed)
    words = ["stone", "River", "née", "of", "12", "and,", "x.", "Übung", "-"]
    return [rng.choice(["", " "]) + "".join(rng.choice(words) + rng.choice([" ", " ", "\n", "  "]) for _ in range(rng.randint(0, 900)))
            for _ in range(count)]


@lru_cache
def tokenizer(name):
    return Tokenizer.from_file(vocabulary(name))


def plain_ids(name, text, end_id):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_remembered_pieces_give_the_same_ids(name):
    encoder = TextEncoder(vocabulary(name), remembered=20)
    texts = ODD + made_up_texts(20)
    for _ in range(2):
        ids, ends = encoder.encode(np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *(len(t.encode()) for t in texts)]))
        for n, text in enumerate(texts):
            assert [*ids[ends[n]:ends[n + 1]].tolist(), 7] == plain_ids(name, text, 7), repr(text[:40])


@pytest.mark.parametrize("top", [1, 255, 256, 50_000, 2**32 - 1])
def test_codes_round_trip_and_random_access(top):
    rng = np.random.default_rng(top)
    ids = rng.integers(0, top + 1, 2777, dtype=np.uint32)
    coded = codes.encode_ids(ids)
    assert np.array_equal(coded.decode(), ids)
    assert [coded[i] for i in range(len(ids))] == ids.tolist()
    with pytest.raises(IndexError):
        coded[len(ids)]


def test_files_hold_every_document_in_order(spark, workdir):
    rows = [(i * 5 - 20, text, "x") for i, text in enumerate(ODD + made_up_texts(30))] + [(900, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    codes.write_codes(df, workdir + "/codes", vocabulary("word_bpe_49k.json"), 2)
    got = {r.doc_id: tuple(r)[1:] for r in codes.read_documents(spark, workdir + "/codes").collect()}
    start = 0
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = plain_ids("word_bpe_49k.json", text, 2)
        assert got.pop(doc_id) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not got


def test_empty_tables(spark, workdir):
    df = spark.createDataFrame([], "doc_id long, text string")
    codes.write_codes(df, workdir + "/codes", vocabulary("word_bpe_49k.json"), 2)
    assert codes.read_documents(spark, workdir + "/codes").collect() == []
    assert packing.pack_documents(df, vocabulary("byte_bpe_50k.json")).collect() == []


def test_packing_places_every_id_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 25)
    rows = [(i, text, 1) for i, text in enumerate(ODD + made_up_texts(60))] + [(900, None, 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    pieces = packing.pack_documents(df, vocabulary("byte_bpe_50k.json"), window=256).collect()
    sequences, documents = {}, {}
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(p.ids) and len(p.ids) == 4 * p.length > 0
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        documents.setdefault(p.doc_id, []).append((p.start, bytes(p.ids), p.doc_tokens))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    for doc_id, text, _ in rows:
        joined = b"".join(ids for _, ids, _ in sorted(documents[doc_id]))
        expected = plain_ids("byte_bpe_50k.json", text, 0)
        assert np.frombuffer(joined, "<u4").tolist() == expected
        assert {n for _, _, n in documents[doc_id]} == {len(expected)}
    total = sum(p.length for p in pieces)
    assert total > 0.9 * 256 * len(sequences)


def test_neighbours_share_the_subject():
    """Two made-up subjects: a seed's window is filled from its own."""
    rng = np.random.default_rng(1)
    rests = [rng.integers(0, 50, 60).astype(np.uint32) + 100 * (i % 2) for i in range(40)]
    for parts in packing._fill(rests, np.ones(200), 240):
        assert len({at % 2 for at, _, _ in parts}) == 1 or len(parts) < 4


def test_windows_keep_to_a_subject_across_shards(spark, monkeypatch):
    """Forty made-up subjects of ten documents each, far more documents than a shard holds."""
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 25)
    rng = random.Random(4)
    known = sorted(w[1:] for w in Tokenizer.from_file(vocabulary("byte_bpe_50k.json")).get_vocab() if w[0] == "Ġ" and w[1:].isascii() and w[1:].isalpha())
    rng.shuffle(known)
    rows = [(i, "".join(" " + known[30 * (i % 40) + rng.randrange(30)] for _ in range(60))) for i in range(400)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary("byte_bpe_50k.json"), window=244).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p.doc_id % 40)
    same = sum(max(map(subjects.count, subjects)) for subjects in sequences.values())
    assert same > 0.7 * len(pieces), same / len(pieces)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_pieces_with_equal_names_keep_their_own_ids(name, monkeypatch):
    """With names of a few bits many pieces collide; the comparison of their bytes finds out."""
    names = tokens.span_names
    monkeypatch.setattr(tokens, "span_names", lambda *args: names(*args) % np.uint64(50))
    texts = made_up_texts(5) + ["stone", " river of", ""]
    ids, ends = TextEncoder(vocabulary(name)).encode(np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *(len(t.encode()) for t in texts)]))
    for n, text in enumerate(texts):
        assert [*ids[ends[n]:ends[n + 1]].tolist(), 7] == plain_ids(name, text, 7)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_random_strings_of_odd_characters(name):
    rng = random.Random(8)
    letters = "aB é́.,;:!?'’\n\t  \x1c\xa0  日½_-(19)sdll"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(1500)]
    ids, ends = TextEncoder(vocabulary(name)).encode(np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *(len(t.encode()) for t in texts)]))
    for n, text in enumerate(texts):
        assert [*ids[ends[n]:ends[n + 1]].tolist(), 7] == plain_ids(name, text, 7), repr(text)
