"""Find benchmark passages in a corpus, tolerant of replaced words, with DataFrame functions only.

Seeds are hashes of words at fixed positions of a short span; the positions between are ignored, so
a replaced word breaks only some of the masks. In any ten words of which two are replaced, one mask
still fits. Documents and benchmark are seeded alike and joined. Items too short for that are found
by the hash of all their words.

Around each hit the words are compared in place, and a passage counts when a stretch of
``stretch`` words agrees in at least ``percent`` of them.

Every mask reads three words in a row somewhere, so it is tried only next to three words that the
benchmark has as well. A fixed-size bit table of the benchmark's seeds drops nearly all other seeds
inside the scan. It only saves work: a crowded table lets more seeds through to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word positions that each mask reads, and the first of three in a row among them.
MASKS = (((0, 1, 2, 3, 5, 7), 0), ((0, 1, 2, 4, 7, 8), 0), ((0, 2, 3, 4, 6, 7), 2), ((0, 1, 3, 4, 5, 6), 3),
         ((0, 1, 5, 6, 7, 8), 5))
#: Shortest item that may have replaced words.
SPAN = 9

#: Words compared on either side of a hit.
REACH = 24

TABLE_WORDS = 1 << 14


def _word_hashes(text: str) -> Column:
    """Hashes of the lower-cased runs of letters and digits."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(words: Column, starts: Column, positions: tuple[int, ...], label: int, shift: int = 0) -> Column:
    """Start and hash of the words at ``positions`` from every start less ``shift``; NULL hash beyond the text."""
    def seed(start: Column) -> Column:
        at = start - shift
        inside = (at >= 0) & (at + positions[-1] < F.size(words))
        return F.struct(at.alias("at"), F.when(inside, F.xxhash64(*(F.get(words, at + p) for p in positions), F.lit(label))).alias("seed"))
    return F.transform(starts, seed)


def _everywhere(words: Column) -> Column:
    return F.transform(words, lambda _, i: i)


def _triples(words: Column) -> Column:
    """Hashes of three words in a row."""
    return F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))


def _masked(words: Column, starts: Column) -> list[Column]:
    return [_seeds(words, starts, mask, label, shift) for label, (mask, shift) in enumerate(MASKS)]


def _whole(words: Column, starts: Column, size: int) -> Column:
    """Seeds of ``size`` words in a row, for items of that size."""
    return _seeds(words, starts, tuple(range(size)), -size)


def _probe(seed: Column, turn: int) -> tuple[Column, Column]:
    """Table word and bit that a seed sets on each of three turns."""
    part = F.shiftrightunsigned(seed, 20 * turn)
    return F.shiftrightunsigned(part, 6).bitwiseAND(TABLE_WORDS - 1).cast("int"), part.bitwiseAND(63).cast("int")


def _bit_table(seeds: DataFrame) -> Column:
    """The bit table of all seeds as a constant array of ``TABLE_WORDS`` longs."""
    bits = None
    for turn in range(3):
        word, bit = _probe(F.col("seed"), turn)
        rows = seeds.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"))
        bits = rows if bits is None else bits.union(rows)
    table = [0] * TABLE_WORDS
    for row in bits.groupBy("word").agg(F.bit_or("bits").alias("bits")).collect():
        table[row.word] = row.bits
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>")


def _in_table(seed: Column, table: Column) -> Column:
    found = None
    for turn in range(3):
        word, bit = _probe(seed, turn)
        test = F.getbit(F.get(table, word), bit) == 1
        found = test if found is None else found & test
    return found


def _around(words: Column, at: Column) -> Column:
    """The words from ``REACH`` before a position to ``REACH`` after it; NULL beyond the text."""
    return F.transform(F.sequence(F.lit(-REACH), F.lit(REACH + SPAN)),
                       lambda step: F.when(at + step >= 0, F.get(words, at + step)))


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, stretch: int = 12, percent: int = 80) -> DataFrame:
    """Documents that hold passages of benchmark items: ``doc_id, item_id, n_matched, word_position``.

    One row per document and item with the most words that agree around one hit, and where the first
    such hit starts. Items shorter than ``stretch`` words must agree over their whole length, and items of
    fewer than nine words must occur without a change. NULL or empty texts match nothing.
    """
    items = benchmark.select("item_id", _word_hashes("text").alias("item_words")).withColumn("item_size", F.size("item_words"))
    short = sorted(row.item_size for row in items.where(F.col("item_size").between(1, SPAN - 1)).select("item_size").distinct().collect())
    item_words = F.col("item_words")
    seeds = F.when(F.col("item_size") >= SPAN, F.concat(*_masked(item_words, _everywhere(item_words))))
    for size in short:
        seeds = seeds.when(F.col("item_size") == size, _whole(item_words, F.array(F.lit(0)), size))
    listed = (items.select("item_id", "item_words", "item_size", F.explode(seeds).alias("hit")).where("hit.seed is not null")
              .select("item_id", F.col("hit.seed").alias("seed"), "item_size", _around(item_words, F.col("hit.at")).alias("item_around")))
    table = _bit_table(listed.select("seed").union(items.select(F.explode(_triples(item_words)))))

    words = F.col("words")
    texts = documents.select("doc_id", _word_hashes("text").alias("words"))
    texts = texts.select("doc_id", "words", _triples(words).alias("triples"))
    near = F.filter(F.transform("triples", lambda seed, i: F.when(_in_table(seed, table), i)), lambda i: i.isNotNull())
    texts = texts.select("doc_id", "words", near.alias("near"))
    tried = F.concat(*_masked(words, F.col("near")), *(
        _whole(words, F.col("near") if size >= 3 else _everywhere(words), size) for size in short))
    found = texts.select("doc_id", "words", F.explode(F.filter(tried, lambda hit: _in_table(hit["seed"], table))).alias("hit"))
    found = found.select("doc_id", F.col("hit.at").alias("at"), F.col("hit.seed").alias("seed"),
                         _around(words, F.col("hit.at")).alias("around"))

    agree = F.zip_with("around", "item_around", lambda a, b: F.when(a == b, 1).otherwise(0))
    needed = F.least(F.lit(stretch), F.col("item_size"))
    total = lambda part: F.aggregate(part, F.lit(0), lambda sum_, x: sum_ + x)
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("agree") - F.col("needed") + 1),
                                   lambda i: total(F.slice("agree", i, F.col("needed")))))
    return (found.join(listed, "seed").withColumn("agree", agree).withColumn("needed", needed)
            .where(100 * best >= percent * F.col("needed"))
            .groupBy("doc_id", "item_id").agg(F.max(total(F.col("agree"))).alias("n_matched"), F.min("at").alias("word_position")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage was found."""
    return documents.join(find_benchmark_passages(documents, benchmark).select("doc_id"), "doc_id", "left_anti")
