"""Quality rules whose thresholds follow each language and source.

Fixed limits misjudge sources that write differently. Here every measure is summarized by a
mergeable quantile sketch per language and source, and a document is rejected only when it lies far
outside what its own group shows. The sketch counts values in bins of equal ratio: sketches merge by
adding counts, and the same documents always give the same limits. Each group is merged with a
fixed weight of its language's sketch, which decides in small groups and fades in large ones. The
thresholds are then joined back to the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.config import shared_dir
from carespark.llm.textbytes import (IS_SPACE, combine, mix, rows_of, span_names, text_slices, window_names,
                                     word_bounds)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: The counts and the number of lines with a word.
COUNTED = (*COUNTS, "n_lines")

#: Measures over the counts: (name, expression, least slack). A value may exceed the upper quartile
#: by ``spread`` times the distance between the quartiles, or by the slack if that is more.
MEASURES = (
    ("symbol_share", "n_symbols / greatest(word_chars, 1)", 0.05),
    ("duplicate_lines", "n_dup_lines / greatest(n_lines, 1)", 0.2),
    ("repeated_words", "n_repeat_words / greatest(n_words, 1)", 0.3),
    ("word_length", "word_chars / greatest(n_words, 1)", 3.0),
)

#: Bins of the sketch reach to powers of this ratio, so quantiles are at most 2 % too high.
BIN_RATIO = 1.02
QUARTILES = (0.25, 0.75)

#: The characters counted as symbols.
SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    totals = np.concatenate([[0], np.cumsum(flags)])
    return totals[offsets[1:]] - totals[offsets[:-1]]


def _later_copies(rows: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Marks entries equal to an earlier entry of the same row."""
    order = np.lexsort((names, rows))
    again = np.zeros(len(rows), bool)
    same = (rows[order][1:] == rows[order][:-1]) & (names[order][1:] == names[order][:-1])
    again[order[1:][same]] = True
    return again


def count_text(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The base counts of every row of a slice of texts."""
    rows = len(offsets) - 1
    starts, ends = word_bounds(data, offsets)
    row = rows_of(starts, offsets)
    in_word = ~IS_SPACE[data]
    # Lines: between row starts and line feeds; only those with a word count.
    feeds = np.flatnonzero(data == 10)
    line_starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], feeds + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))[:len(line_starts)]
    line_ends = line_ends - (data[line_ends - 1] == 10)
    line_ends = np.maximum(line_ends, line_starts)
    words_before = np.concatenate([[0], np.cumsum(in_word)])
    full = words_before[line_ends] > words_before[line_starts]
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_rows = rows_of(line_starts, offsets)
    again = _later_copies(line_rows, span_names(data, line_starts, line_ends))
    # Words covered by a three-word window that occurs at least twice in its row.
    names = window_names(span_names(data, starts, ends), 3)
    whole = row[:len(names)] == row[2:2 + len(names)]
    at = np.flatnonzero(whole)
    keyed = combine(names[at], mix(row[at].astype(np.uint64)))
    _, which, counts = np.unique(keyed, return_inverse=True, return_counts=True)
    at = at[counts[which] > 1]
    covered = np.zeros(len(starts), bool)
    for step in range(3):
        covered[at + step] = True
    return {
        "n_words": np.bincount(row, minlength=rows),
        "word_chars": _sums(in_word & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _sums(_IS_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_rows[again], minlength=rows),
        "n_repeat_words": np.bincount(row[covered], minlength=rows),
        "n_lines": np.bincount(line_rows, minlength=rows),
    }


def text_counts(documents: DataFrame, *keep: str) -> DataFrame:
    """Base counts per document, with ``doc_id`` and the columns named in ``keep``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches):
            counts = count_text(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", *keep)), *(pa.array(counts[c], pa.int64()) for c in COUNTED)],
                names=["doc_id", *keep, *COUNTED])
    kinds = dict(documents.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in ("doc_id", *keep)), *(f"{c} long" for c in COUNTED)])
    return documents.select("doc_id", *keep, "text").mapInArrow(run, schema)


def bin_top(value: Column) -> Column:
    """The upper end of the bin that holds a value; 0 has a bin of its own."""
    step = math.log(BIN_RATIO)
    return F.when(value > 0, F.exp(F.ceil(F.log(value) / step) * step)).otherwise(0.0)


def quantile(bins: Column, share: float) -> Column:
    """The smallest value that ``share`` of the weight does not exceed; ``bins`` is sorted by value."""
    least = share * F.aggregate(bins, F.lit(0.0), lambda total, b: total + b["weight"])
    start = F.struct(F.lit(0.0).alias("below"), F.lit(None).cast("double").alias("value"))

    def step(state: Column, b: Column) -> Column:
        below = state["below"] + b["weight"]
        return F.struct(below.alias("below"), F.when(state["value"].isNull() & (below >= least), b["value"]).otherwise(state["value"]).alias("value"))
    return F.aggregate(bins, start, step, lambda state: state["value"])


def adaptive_limits(counts: DataFrame, spread: float = 4.0, language_weight: int = 200) -> DataFrame:
    """Upper limits of every measure per language and source (``limit_lang, limit_source, most_...``).

    Documents that fail the base rules do not shape the limits. The language's own distribution counts as
    ``language_weight`` further documents of each group.
    """
    values = F.array(*(F.struct(F.lit(name).alias("measure"), bin_top(F.expr(e)).alias("value")) for name, e, _ in MEASURES))
    bins = (counts.where("not base_failed").select("lang", "source", F.inline(values))
            .groupBy("lang", "source", "measure", "value").agg(F.count("*").cast("double").alias("weight")))
    sketch = F.collect_list(F.struct("value", "weight"))
    groups = bins.groupBy("lang", "source", "measure").agg(sketch.alias("own"))
    languages = (bins.groupBy(F.col("lang").alias("all_lang"), F.col("measure").alias("all_measure"), "value").agg(F.sum("weight").alias("weight"))
                 .groupBy("all_lang", "all_measure").agg(F.sum("weight").alias("size"), sketch.alias("all")))
    joined = groups.join(languages, F.col("lang").eqNullSafe(F.col("all_lang")) & (F.col("measure") == F.col("all_measure")))
    shared = F.transform("all", lambda b: F.struct(b["value"].alias("value"), (b["weight"] * language_weight / F.col("size")).alias("weight")))
    quartiles = joined.withColumn("bins", F.sort_array(F.concat("own", shared))).select(
        "lang", "source", "measure", *(quantile(F.col("bins"), q).alias(side) for side, q in zip(("low", "high"), QUARTILES)))
    limits = [F.max(F.when(F.col("measure") == name, F.col("high") + F.greatest(spread * (F.col("high") - F.col("low")), F.lit(slack)))).alias(f"most_{name}")
              for name, _, slack in MEASURES]
    return quartiles.groupBy(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source")).agg(*limits)


def judge_documents(documents: DataFrame, spread: float = 4.0, language_weight: int = 200) -> DataFrame:
    """Base counts of each document, whether the base rules fail it, and whether it is kept.

    ``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``. The base rules reject fewer than 50
    words and texts of which over half the words repeat. NULL text counts as no words; a NULL
    language or source forms a group of its own.
    """
    shared_dir(documents.sparkSession)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = text_counts(documents, "lang", "source").withColumn("base_failed", failed).checkpoint()
    limits = adaptive_limits(counts, spread, language_weight)
    fits = F.lit(True)
    for name, measure, _ in MEASURES:
        fits = fits & (F.expr(measure) <= F.col(f"most_{name}"))
    same = F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    return (counts.join(limits, same, "left")
            .select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(fits, F.lit(False))).alias("kept")))
