"""Language identification by cross-parsing against sample text of each language.

A suffix automaton of a language's sample recognizes exactly the strings that occur in it. A text is
parsed greedily into the longest phrases found there; in its own language the phrases are longest,
so the language that needs the fewest phrases per character wins.

The automata become one transition table. Texts are cut into short segments that all advance one
byte per step, so the work per byte is a table look-up, and whole texts are read.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carespark.llm.textbytes import text_slices

SEGMENT = 256
UNKNOWN = "und"

#: Phrases per byte above which a text is in no known language.
MOST_PHRASES = 0.4


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the class of each byte, each automaton's root, and the shared table.

    An entry holds the next state times two, plus one where a phrase ends before the byte.
    """
    languages: list[str]
    byte_classes: np.ndarray
    roots: np.ndarray
    table: np.ndarray


def _suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                split = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = split
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = split
                    at = link[at]
        last = new
    return moves


def _classes(samples: list[bytes]) -> np.ndarray:
    """Lower-case letters and the sampled non-ASCII bytes get a class each; all else is class 0."""
    classes = np.zeros(256, np.int64)
    letters = [b for b in sorted(set(b"".join(samples).lower())) if 97 <= b <= 122 or b > 127]
    classes[letters] = np.arange(1, len(letters) + 1)
    classes[65:91] = classes[97:123]
    return classes


def fit_languages(samples: dict[str, str]) -> LanguageModel:
    """Build the model from sample text per language."""
    names = sorted(samples)
    texts = [samples[n].encode() for n in names]
    classes = _classes(texts)
    width = int(classes.max()) + 1
    tables, roots, base = [], [], 0
    for text in texts:
        moves = _suffix_automaton(classes[np.frombuffer(text, np.uint8)].tolist())
        table = np.full((len(moves), width), -1, np.int64)
        for state, out in enumerate(moves):
            table[state, list(out)] = list(out.values())
        restart = np.where(table[0] >= 0, table[0], 0)
        tables.append(np.where(table >= 0, (table + base) * 2, (restart + base) * 2 + 1).astype(np.int32))
        roots.append(base)
        base += len(moves)
    table = np.concatenate(tables) if tables else np.zeros((1, width), np.int32)
    return LanguageModel(names, classes, np.array(roots, np.int64), table)


def count_phrases(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Phrases that each row needs in each language, as (row, language)."""
    sizes = np.diff(offsets)
    pieces = -(-sizes // SEGMENT)
    row = np.repeat(np.arange(len(sizes)), pieces)
    begin = offsets[row] + SEGMENT * (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    left = np.minimum(offsets[row + 1] - begin, SEGMENT)
    order = np.argsort(-left, kind="stable")
    row, begin, left = row[order], begin[order], left[order]
    symbols = model.byte_classes[data]
    flat, width = model.table.ravel(), model.table.shape[1]
    phrases = np.zeros((len(row), len(model.languages)), np.int64)
    active = np.searchsorted(-left, -np.arange(SEGMENT), side="left")
    for language, root in enumerate(model.roots):
        state = np.full(len(row), root, np.int64)
        count = np.ones(len(row), np.int64)
        for step in range(SEGMENT):
            n = active[step]
            if not n:
                break
            found = flat[state[:n] * width + symbols[begin[:n] + step]]
            count[:n] += found & 1
            state[:n] = found >> 1
        phrases[:, language] = count
    out = np.zeros((len(sizes), len(model.languages)), np.int64)
    for language in range(len(model.languages)):
        out[:, language] = np.bincount(row, phrases[:, language], minlength=len(sizes))
    return out


def sample_languages(documents: DataFrame, sample_chars: int = 20_000, sample_rows: int = 1000,
                     excerpt_chars: int = 400) -> dict[str, str]:
    """Labelled text per language: excerpts of distinct texts, about ``sample_chars`` characters in all.

    An excerpt starts at a text's first letter and has at most ``excerpt_chars`` characters, so texts of
    any length count and a long one does not fill the sample. Equal excerpts count once. They are taken in
    the order of their hash, so the sample does not depend on how rows are stored. Rows without a language
    or letters are skipped.
    """
    excerpts = (documents.where(F.col("lang").isNotNull())
                .select("lang", F.regexp_extract("text", rf"(?s)\p{{L}}.{{0,{excerpt_chars - 1}}}", 0).alias("excerpt"))
                .where("excerpt != ''").withColumn("name", F.xxhash64("excerpt")))
    order = Window.partitionBy("lang").orderBy("name")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1))
    chosen = (excerpts.groupBy("lang", "name").agg(F.max(F.length("excerpt")).alias("size"))
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_rows)
              .withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < sample_chars)
              .select("lang", "name"))
    # The chosen names are few per language; only their texts are fetched, once each.
    rows = (excerpts.join(F.broadcast(chosen), ["lang", "name"])
            .groupBy("lang", "name").agg(F.min("excerpt").alias("excerpt")).collect())
    samples: dict[str, str] = {}
    for row in sorted(rows):
        samples[row.lang] = samples.get(row.lang, "") + row.excerpt + "\n"
    return samples


def _has_letters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which rows have a letter of any script; only rows without ASCII letters are read as text."""
    is_letter = np.zeros(256, bool)
    is_letter[65:91] = is_letter[97:123] = True
    letters = np.concatenate([[0], np.cumsum(is_letter[data])])
    known = letters[offsets[1:]] > letters[offsets[:-1]]
    for r in np.flatnonzero(~known & (np.diff(offsets) > 0)):
        known[r] = any(c.isalpha() for c in data[offsets[r]:offsets[r + 1]].tobytes().decode("utf-8", "ignore"))
    return known


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predicted language of every text: ``doc_id, lang_pred, score``.

    The score (0 to 1) weighs the winner's code length against the others'. A text that is NULL or has
    no letters gets ``und`` and score 0. Ties go to the language that sorts first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch, data, offsets in text_slices(batches, max_bytes=1 << 21):
            known = _has_letters(data, offsets) if model.languages else np.zeros(len(batch), bool)
            if model.languages:
                phrases = count_phrases(model, data, offsets)
                best = phrases.argmin(axis=1)
                behind = phrases - phrases.min(axis=1, keepdims=True)
                score = 1 / np.exp(-np.minimum(behind, 500.0)).sum(axis=1)
            else:
                best, score = np.zeros(len(batch), int), np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                 pa.array(np.where(known, score, 0.0))], names=["doc_id", "lang_pred", "score"])
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_languages(documents: DataFrame, model: LanguageModel, wanted: Collection[str] | None = None,
                   most_phrases: float = MOST_PHRASES) -> DataFrame:
    """Documents whose text is in one of the ``wanted`` languages (by default any that the model knows).

    A text that needs more than ``most_phrases`` phrases per byte even in its best language is in none of
    them; bytes of scripts that no sample has count as phrases. A few more are allowed for short texts. NULL texts and those without letters are dropped. With an empty model every text with letters
    stays. Rows are dropped in the pass that reads them, with all their columns kept and nothing shuffled.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        is_wanted = np.array([wanted is None or name in wanted for name in model.languages], bool)
        for batch, data, offsets in text_slices(batches, max_bytes=1 << 20):
            kept = _has_letters(data, offsets)
            if model.languages:
                phrases = count_phrases(model, data, offsets)
                strange = np.concatenate([[0], np.cumsum((data > 127) & (model.byte_classes[data] == 0))])
                least = phrases.min(axis=1) + strange[offsets[1:]] - strange[offsets[:-1]]
                kept &= is_wanted[phrases.argmin(axis=1)] & (least <= most_phrases * np.diff(offsets) + 3)
            yield batch.filter(pa.array(kept))
    return documents.mapInArrow(run, documents.schema)
