"""Whiten embeddings: uncorrelated components of unit variance, strongest first.

Entries are rounded down to steps of 1/256, so sums and products are whole numbers and the scatter of
the whole table is exact, in whatever order tasks finish. Copies of a vector count once. The centred
scatter gets a pivoted Cholesky factor, whose columns are rotated in pairs until they are orthogonal
(one-sided Jacobi): their squared lengths are the variances and their directions the components.

Vectors that are NULL, empty, or hold NULL or non-finite entries are left out. All others must have one
width: where widths are mixed, the one with the most distinct vectors counts (the wider one if equal).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.config import shared_dir

#: Steps per unit that entries are rounded down to.
STEPS = 256

#: Exact totals travel as two parts of this many bits, so no sum over tasks overflows.
_PART = 62


@dataclass(frozen=True)
class Whitening:
    """``components`` has a unit vector per column; ``variances`` belong to them, in squared steps."""
    count: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened values of rounded vectors, one column per component."""
        mean = np.array([s / self.count for s in self.sums])
        return (vectors - mean) @ self.components / np.sqrt(self.variances)


def round_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Usable vectors of each width: their rows in the column and their rounded entries."""
    widths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    entries = pc.fill_null(column.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    starts = np.cumsum(widths) - widths
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        values = entries[starts[rows][:, None] + np.arange(width)]
        finite = np.isfinite(values).all(axis=1)
        with np.errstate(over="ignore"):
            steps = np.floor(STEPS * values[finite])
        yield rows[finite], np.clip(steps, -2.0 ** 63, np.nextafter(2.0 ** 63, 0)).astype(np.int64)


def _distinct_vectors(embeddings: DataFrame, column: str) -> DataFrame:
    """Every different rounded vector once, packed into the fewest bytes per entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, vectors in round_vectors(batch.column(0)):
                size = np.ones(len(vectors), np.int64)
                for bits in (7, 15, 31):
                    size[((vectors < -2 ** bits) | (vectors >= 2 ** bits)).any(axis=1)] = (bits + 1) // 4
                packed = [v.astype(f"<i{s}").tobytes() for v, s in zip(vectors, size.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(packed), vectors.shape[1])), pa.array(packed, pa.binary())], names=["width", "packed"])
    return embeddings.select(column).mapInArrow(run, "width long, packed binary").distinct()


def _unpack(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    sizes = pc.binary_length(batch.column("packed")).to_numpy() // width
    for size in np.unique(sizes).tolist():
        packed = batch.column("packed").filter(pa.array(sizes == size))
        yield np.frombuffer(b"".join(packed.to_pylist()), f"<i{size}").reshape(-1, width).astype(np.int64)


def _exact_total(fit: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Sum the whole numbers that ``measure`` gives for portions of the vectors; one row per number and task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for vectors in _unpack(batch, width):
                numbers = measure(vectors).astype(object)
                total = numbers if total is None else total + numbers
        if total is not None:
            parts = [pa.array(p.tolist(), pa.decimal128(38, 0)) for p in (total >> _PART, total & ((1 << _PART) - 1))]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *parts], names=["cell", "high", "low"])
    cells = (fit.mapInArrow(run, "cell long, high decimal(38,0), low decimal(38,0)")
             .groupBy("cell").agg(F.sum("high"), F.sum("low")).collect())
    return [(int(high) << _PART) + int(low) for _, high, low in sorted(cells)]


def _column_sums(vectors: np.ndarray) -> np.ndarray:
    small = np.abs(vectors.astype(float)).max() * len(vectors) < 2 ** 62
    return (vectors if small else vectors.astype(object)).sum(axis=0)


def _products(vectors: np.ndarray, shift: list[int]) -> np.ndarray:
    """Exact sums of products of all pairs of dimensions after subtracting ``shift`` (upper triangle)."""
    upper = np.triu_indices(vectors.shape[1])
    if np.abs(vectors.astype(float)).max() < 2 ** 61:
        near = vectors - np.array(shift, np.int64)
        if len(near) * float(np.abs(near).max()) ** 2 < 2 ** 53:
            return (near.astype(float).T @ near.astype(float))[upper].astype(np.int64)
    near = vectors.astype(object) - np.array(shift, object)
    return (near.T @ near)[upper]


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix``, as many columns as the matrix has rank.

    Each step takes the dimension with the most variance left, so the rows are triangular in that order.
    """
    rest, columns = matrix.copy(), []
    least = rest.diagonal().max(initial=0.0) * len(rest) * np.finfo(float).eps
    while len(columns) < len(rest):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        columns.append(rest[:, pivot] / np.sqrt(rest[pivot, pivot]))
        rest -= np.outer(columns[-1], columns[-1])
        rest[pivot] = rest[:, pivot] = 0
    return np.stack(columns, axis=1) if columns else np.zeros((len(rest), 0))


def rotate_columns(factor: np.ndarray, tolerance: float = 2.0 ** -50, most_sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; a sweep meets every pair once, half the columns at a time."""
    odd = factor.shape[1] % 2
    columns = np.hstack([factor, np.zeros((len(factor), odd))])
    count = columns.shape[1]
    order = np.arange(count)
    for _ in range(most_sweeps):
        turned = False
        for _ in range(count - 1):
            left, right = order[:count // 2], order[:count // 2 - 1:-1]
            u, v = columns[:, left], columns[:, right]
            uu, vv, uv = (u * u).sum(axis=0), (v * v).sum(axis=0), (u * v).sum(axis=0)
            turn = np.abs(uv) > tolerance * np.sqrt(uu * vv)
            if turn.any():
                turned = True
                slope = (vv - uu) / np.where(turn, 2 * uv, 1)
                tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
                cosine = 1 / np.hypot(1, tangent)
                columns[:, left], columns[:, right] = cosine * (u - tangent * v), cosine * (tangent * u + v)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not turned:
            break
    return columns


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit components (columns) and their variances, largest first; the largest entry of each is positive."""
    columns = rotate_columns(pivoted_cholesky(covariance))
    lengths = np.sqrt((columns ** 2).sum(axis=0))
    order = np.argsort(-lengths, kind="stable")[:int((lengths > 0).sum())]
    units = columns[:, order] / lengths[order]
    units = units * np.where(np.take_along_axis(units, np.abs(units).argmax(axis=0)[None], 0)[0] < 0, -1, 1)
    return units, lengths[order] ** 2


def _identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, measured on all of them."""
    width, k = model.components.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            for vectors in _unpack(batch, width):
                values = model.project(vectors)
                total += np.vstack([values.sum(axis=0), values.T @ values])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "total"])
    cells = fit.mapInArrow(run, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect()
    total = np.array([t for _, t in sorted(cells)]).reshape(k + 1, k) / model.count
    return float(np.abs(total[1:] - np.outer(total[0], total[0]) - np.eye(k)).max())


def fit_whitening(embeddings: DataFrame, column: str = "embedding", components: int | None = None) -> Whitening | None:
    """Fit on every distinct vector; None if there is none or they do not vary.

    Keeps the ``components`` strongest components (all by default), never one without variance. Only
    totals per pair of dimensions reach the driver.
    """
    shared_dir(embeddings.sparkSession)
    distinct = _distinct_vectors(embeddings, column).checkpoint()
    common = distinct.groupBy("width").count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return None
    width, count = common
    fit = distinct.where(F.col("width") == width)
    sums = _exact_total(fit, width, _column_sums)
    shift = [(2 * s + count) // (2 * count) for s in sums]
    products = _exact_total(fit, width, lambda vectors: _products(vectors, shift))
    covariance = np.zeros((width, width))
    for i, j, product in zip(*np.triu_indices(width), products, strict=True):
        rest = (sums[i] - count * shift[i]) * (sums[j] - count * shift[j])
        covariance[i, j] = covariance[j, i] = (count * product - rest) / count ** 2
    units, variances = principal_components(covariance)
    if not len(variances):
        return None
    model = Whitening(count, tuple(sums), units[:, :components], variances[:components], float(np.trace(covariance)), 0.0)
    return Whitening(**vars(model) | {"identity_error": _identity_error(fit, model)})


def _deviations(vectors: np.ndarray, model: Whitening) -> list[int | None]:
    """Squared distance of each vector from the mean, times the squared count; None where a long cannot hold it."""
    most = model.count * float(np.abs(vectors.astype(float)).max(initial=0)) + max(map(abs, model.sums))
    kind = np.int64 if vectors.shape[1] * most ** 2 < 2 ** 62 else object
    apart = model.count * vectors.astype(kind) - np.array(model.sums, kind)
    return [d if d < 2 ** 63 else None for d in (apart * apart).sum(axis=1).tolist()]


def whiten(embeddings: DataFrame, model: Whitening | None, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``key``, ``whitened`` (a value per component) and ``deviation`` of every usable vector of the model's width.

    ``deviation`` is the exact squared distance from the mean in steps, times the squared number of
    fitted vectors; NULL where that exceeds a long. Repeated rows stay. Without a model there are no rows.
    """
    shared = embeddings.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for rows, vectors in round_vectors(batch.column(1)):
                if model is not None and vectors.shape[1] == len(model.sums):
                    values = model.project(vectors)
                    ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.ListArray.from_arrays(ends, pa.array(values.ravel())),
                         pa.array(_deviations(vectors, model), pa.int64())], names=[key, "whitened", "deviation"])
    kind = dict(embeddings.dtypes)[key]
    return embeddings.select(key, column).mapInArrow(run, f"`{key}` {kind}, whitened array<double>, deviation long")
