"""A quality classifier: regularized quadratic discriminant analysis over text statistics.

Each document becomes a short vector of transformed statistics that do not depend on its language.
Per class the mean and covariance are summed over all labelled documents, the covariance is shrunk
towards the pooled one, and its Cholesky factor is kept. A score is the logistic of the difference
between the two classes' log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.llm.rules import _sums, count_text
from carespark.llm.textbytes import text_slices

STATISTICS = ("log_words", "word_length", "symbols", "duplicate_lines", "repeated_words", "capitals", "digits",
              "punctuation", "exclamations", "line_length", "sentence_ends")


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, 1): mean, inverse Cholesky factor, log determinant and log prior."""
    means: np.ndarray
    whiteners: np.ndarray
    log_dets: np.ndarray
    log_priors: np.ndarray


def _flags(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


_CAPITALS, _DIGITS = _flags(bytes(range(65, 91))), _flags(b"0123456789")
_PUNCTUATION, _EXCLAMATIONS, _STOPS = _flags(b",;:()\"'-"), _flags(b"!?"), _flags(b".")


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed statistics per text; an empty text gives finite values too."""
    counts = count_text(data, offsets)
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    lines = _sums(data == 10, offsets) + 1
    share = lambda part, whole: np.log(part / whole + 0.002)
    return np.stack([
        np.log1p(counts["n_words"]), np.log(chars / words), share(counts["n_symbols"], chars),
        share(counts["n_dup_lines"], lines), share(counts["n_repeat_words"], words),
        share(_sums(_CAPITALS[data], offsets), chars), share(_sums(_DIGITS[data], offsets), chars),
        share(_sums(_PUNCTUATION[data], offsets), chars), share(_sums(_EXCLAMATIONS[data], offsets), chars),
        np.log1p(counts["n_words"] / lines), share(_sums(_STOPS[data], offsets), words)], axis=1)


def describe(documents: DataFrame) -> DataFrame:
    """``doc_id`` and its vector of statistics; NULL text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches):
            values = statistics(data, offsets)
            ends = np.arange(len(batch) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))],
                names=["doc_id", "statistics"])
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, statistics array<double>")


def fit_discriminant(examples: DataFrame, shrinkage: float = 0.1, ridge: float = 1e-3) -> Discriminant:
    """Fit on ``statistics`` and a 0/1 ``label``; other labels are ignored.

    Every task sends one sum per class and matrix cell, so what reaches the driver has a fixed size.
    Without examples of a class the other's covariance is used and the prior decides.
    """
    width = len(STATISTICS) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, width, width))
        for batch in batches:
            if len(batch):
                values = batch.column("statistics").flatten().to_numpy().reshape(len(batch), -1)
                values = np.hstack([np.ones((len(batch), 1)), values])
                for label in (0, 1):
                    mine = values[batch.column("label").to_numpy() == label]
                    totals[label] += mine.T @ mine
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], names=["cell", "total"])
    rows = (examples.where("label in (0, 1)").select(F.col("label").cast("long").alias("label"), "statistics")
            .mapInArrow(run, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect())
    totals = np.zeros(2 * width * width)
    for row in rows:
        totals[row.cell] = row.total
    totals = totals.reshape(2, width, width)
    counts = np.maximum(totals[:, 0, 0], 1)
    means = totals[:, 0, 1:] / counts[:, None]
    covariances = totals[:, 1:, 1:] / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = (covariances * counts[:, None, None]).sum(axis=0) / counts.sum()
    shrunk = (1 - shrinkage) * covariances + shrinkage * pooled + ridge * np.eye(width - 1)
    factors = np.linalg.cholesky(shrunk)
    return Discriminant(means, np.linalg.inv(factors), 2 * np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1),
                        np.log((totals[:, 0, 0] + 1) / (totals[:, 0, 0] + 1).sum()))


def score_statistics(model: Discriminant, values: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of statistics."""
    density = np.stack([
        model.log_priors[k] - 0.5 * (model.log_dets[k] + (((values - model.means[k]) @ model.whiteners[k].T) ** 2).sum(axis=1))
        for k in (0, 1)], axis=1)
    return 1 / (1 + np.exp(np.clip(density[:, 0] - density[:, 1], -700, 700)))


def score_quality(described: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for described documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = batch.column("statistics").flatten().to_numpy().reshape(len(batch), -1)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score_statistics(model, values))],
                                                 names=["doc_id", "score"])
    return described.select("doc_id", "statistics").mapInArrow(run, "doc_id long, score double")
