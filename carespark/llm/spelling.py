"""Group spelling variants: words of a corpus that differ by one letter from a much more common word.

Comparing all words with each other would be quadratic. Instead every word generates its neighbours
(one letter deleted or replaced), and each is looked up in a Bloom filter of the words of that length,
which all tasks hold. Only the few neighbours that seem to exist are joined with the exact vocabulary,
which removes the false ones. An inserted letter is the same pair seen from the longer word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.config import shared_dir
from carespark.llm.textbytes import U64, mix

#: What a word consists of; every letter is one Latin-1 byte.
LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A block of a filter has 8 words of 64 bits; a key sets this many of its bits.
_BLOCK, _BITS = 8, 6

#: Neighbours that a task looks up at a time.
_LOOKED_UP = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_LETTER_NAMES = mix(np.arange(1, 257, dtype=np.uint64))


def count_words(documents: DataFrame, least_length: int = 6, least_count: int = 5, misprint: int | None = None) -> DataFrame:
    """The vocabulary of all texts: ``word, n``.

    Words are runs of Latin letters with A-Z in lower case. NULL texts have none. With ``misprint``, one
    in that many pairs of document and word is written with a letter left out, chosen by a checksum of
    both; this plants misspellings whose right form is known.
    """
    word = F.translate("run", _UPPER, _LOWER)
    words = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    words = words.select("doc_id", word.alias("word"))
    if misprint:
        # The pairs are few compared with the words, so the checksum is taken once for each.
        words = words.withColumn("code", F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), F.col("word")).cast("binary")))
        cut = F.pmod("code", F.length("word")).cast("int")
        shorter = F.concat(F.substring("word", F.lit(1), cut), F.substring("word", cut + 2, F.length("word")))
        words = words.select(F.when(F.col("code") % misprint == 0, shorter).otherwise(F.col("word")).alias("word"))
    return (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def _letters(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of each length: their places in the list and their letters, a row per word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield rows, np.frombuffer("".join(words[r] for r in rows).encode("latin-1"), np.uint8).reshape(-1, length)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, _BASE, np.uint64), dtype=np.uint64)


def _names(letters: np.ndarray) -> np.ndarray:
    """Names of the words in the rows: a sum over letters, so that one letter is replaced in one step."""
    return (_LETTER_NAMES[letters] * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)


def _blocks_and_places(names: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the block of each name starts in a filter, and its bits there (9 bits of the number each)."""
    spread = mix(names)
    return ((spread >> U64(32)) % U64(blocks)).astype(np.int64) * _BLOCK, mix(spread ^ U64(_BASE))


def _bit(block: np.ndarray, places: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit word of a filter that holds the ``k``-th bit of names, and the bit in it."""
    place = places >> U64(9 * k)
    return block + ((place >> U64(6)) & U64(_BLOCK - 1)).astype(np.int64), U64(1) << (place & U64(63))


def build_filters(vocabulary: DataFrame, bits_per_word: int = 16, most_bytes: int = 1 << 26) -> dict[int, np.ndarray]:
    """A blocked Bloom filter of the words of each length.

    Together they take ``bits_per_word`` for each word, but never more than about ``most_bytes``. A
    vocabulary beyond that fills them more, which sends more false neighbours to the join and loses none.
    """
    counts = dict(vocabulary.groupBy(F.length("word")).count().collect())
    bits = min(bits_per_word, 8 * most_bytes / max(sum(counts.values()), 1))
    blocks = {length: int(count * bits) // (64 * _BLOCK) + 1 for length, count in counts.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _letters(batch.column("word").to_pylist()):
                length = letters.shape[1]
                block, places = _blocks_and_places(_names(letters), blocks[length])
                for slots, masks in (_bit(block, places, k) for k in range(_BITS)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(slots), length)), pa.array(slots), pa.array(masks.view(np.int64))],
                        names=["length", "slot", "mask"])
    filled = (vocabulary.select("word").mapInArrow(run, "length long, slot long, mask long")
              .groupBy("length", "slot").agg(F.bit_or("mask").alias("mask")).toArrow())
    filters = {length: np.zeros(n * _BLOCK, np.uint64) for length, n in blocks.items()}
    lengths, slots, masks = (filled.column(c).to_numpy() for c in ("length", "slot", "mask"))
    for length, table in filters.items():
        mine = lengths == length
        table[slots[mine]] = masks[mine].view(np.uint64)
    return filters


def _present(table: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which names may be in a filter; each bit is only looked up for names that had all before."""
    left = np.arange(len(names))
    block, places = _blocks_and_places(names, len(table) // _BLOCK)
    for k in range(_BITS):
        slot, bit = _bit(block, places, k)
        hit = table[slot] & bit != 0
        left, block, places = left[hit], block[hit], places[hit]
    return left


def probable_neighbours(letters: np.ndarray, filters: dict[int, np.ndarray], alphabet: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Neighbours of words of one length that may exist, as (row of the word, neighbour).

    Replaced letters only grow, so that each pair is met from one side. Deleting any letter of a run of
    equal ones gives the same word and counts once.
    """
    count, length = letters.shape
    names, powers = _names(letters), _powers(length)
    rows, found = [], []
    if length in filters:
        for place in range(length):
            row, option = np.nonzero(alphabet > letters[:, place, None])
            change = (_LETTER_NAMES[alphabet[option]] - _LETTER_NAMES[letters[row, place]]) * powers[place]
            hit = _present(filters[length], names[row] + change)
            words = letters[row[hit]]
            words[:, place] = alphabet[option[hit]]
            rows.append(row[hit])
            found += [w.tobytes().decode("latin-1") for w in words]
    if length - 1 in filters:
        for place in range(length):
            words = np.delete(letters, place, axis=1)
            row = np.arange(count) if place == 0 else np.flatnonzero(letters[:, place] != letters[:, place - 1])
            hit = row[_present(filters[length - 1], _names(words[row]))]
            rows.append(hit)
            found += [w.tobytes().decode("latin-1") for w in words[hit]]
    return (np.concatenate(rows) if rows else np.zeros(0, np.int64)), found


def near_words(vocabulary: DataFrame, **limits: int) -> DataFrame:
    """All pairs of words that differ by one letter, in both directions: ``word, n, near, near_n``."""
    filters = build_filters(vocabulary, **limits)
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''").distinct().collect()
    alphabet = np.array(sorted(ord(r.letter) for r in letters), np.uint8)
    shared = vocabulary.sparkSession.sparkContext.broadcast((filters, alphabet))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters, alphabet = shared.value
        for batch in batches:
            for rows, letters in _letters(batch.column("word").to_pylist()):
                step = max(1, _LOOKED_UP // (len(alphabet) + letters.shape[1]))
                for at in range(0, len(rows), step):
                    row, found = probable_neighbours(letters[at:at + step], filters, alphabet)
                    which = pa.array(rows[at + row])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("word").take(which), batch.column("n").take(which), pa.array(found, pa.string())],
                        names=["word", "n", "near"])
    found = vocabulary.select("word", "n").mapInArrow(run, "word string, n long, near string")
    exact = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    sides = F.array(F.struct("word", "n", "near", "near_n"),
                    F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return found.join(exact, "near").select(F.inline(sides))


def group_variants(vocabulary: DataFrame, ratio: int = 5, **limits: int) -> DataFrame:
    """The more common form of every word: ``word, form, root, n, n_near, form_n``.

    ``vocabulary`` has distinct Latin words and their counts ``n``. The form is the most common word one
    letter away (of equal ones the first in code-point order) if it is at least ``ratio`` times as common;
    else it is NULL. ``root`` is where following forms ends, the word itself without a form. An empty
    vocabulary gives no rows.
    """
    shared_dir(vocabulary.sparkSession)
    words = vocabulary.select("word", "n").checkpoint()
    best = F.struct((-F.col("near_n")).alias("less"), "near")
    near = near_words(words, **limits).groupBy("word").agg(F.count("*").alias("n_near"), F.min(best).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    forms = (words.join(near, "word", "left")
             .select("word", F.when(common, F.col("best.near")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, -F.col("best.less")).alias("form_n"))
             .checkpoint())
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # Each round doubles the distance. Counts grow with every step, so paths are short and never closed.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(further, "root", "left").checkpoint()
        roots = longer.select("word", F.coalesce("next", "root").alias("root"))
        if longer.where("next is not null").isEmpty():
            break
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
