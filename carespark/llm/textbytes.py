"""Vectorized helpers over the UTF-8 bytes of Arrow string columns.

They run inside Spark tasks. Texts are processed in slices of a few hundred kilobytes, so memory follows
the longest single text and not the size of a batch or partition. Names of strings are 64-bit
hashes; jobs that compare texts across documents pair two of them.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 17

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = values ^ (values >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A name for ordered pairs of names."""
    return mix(left * U64(0xBF58476D1CE4E5B9) + (right ^ (right >> U64(29))) * U64(0x94D049BB133111EB))


#: A random-looking 64-bit value for each byte, and the same with A-Z read as a-z.
BYTE_NAMES = mix(np.arange(1, 257, dtype=np.uint64) * U64(_BASE))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
LOWER_BYTE_NAMES = BYTE_NAMES[_LOWER]

#: Space and the control characters 9 to 13 separate words.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: list[np.ndarray] = []


def _power_tables(length: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < length:
        size = max(length, 2 * SLICE_BYTES)
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers[:] = tables
    return _powers


def release_memory() -> None:
    """Give back to the system what a task has freed: Python workers live on and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into slices of whole rows with at most ``max_bytes`` of text (one row at least).

    Yields the rows, their text as one byte array and the row offsets in it. NULL reads as empty.
    """
    yield from _slices(batches, column, max_bytes)
    release_memory()


def _slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        content = texts.buffers()[2]
        data = np.frombuffer(content, dtype=np.uint8) if content is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words never cross rows."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~IS_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = offsets[(offsets < len(data))]
    opens[cuts] = inside[cuts]
    closes = np.zeros(len(data) + 1, dtype=bool)
    closes[1:] = inside[:-1] & ~inside[1:]
    later = cuts[cuts > 0]
    closes[later] |= inside[later - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes)


def span_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A name for the bytes of each span; equal bytes have equal names."""
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((LOWER_BYTE_NAMES if lower else BYTE_NAMES)[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def rolling_names(data: np.ndarray, width: int) -> np.ndarray:
    """Names of the ``width``-byte strings at every start that leaves room."""
    count = len(data) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_NAMES[data] * powers[:len(data)], out=sums[1:])
    names = sums[width:] - sums[:count]
    names *= inverse[:count]
    names ^= names >> U64(32)
    names *= U64(0xD6E8FEB86659FD93)
    return names


def window_names(names: np.ndarray, width: int) -> np.ndarray:
    """Names of runs of ``width`` neighbouring names, for every start that leaves room."""
    count = max(0, len(names) - width + 1)
    out = names[:count]
    for step in range(1, width):
        out = combine(out, names[step:step + count])
    return out


def rows_of(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The row that each byte position lies in."""
    return np.searchsorted(offsets, positions, side="right") - 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of every row, ASCII case ignored, as (row, name), sorted.

    A row with fewer words than ``width`` has its whole word sequence as its one shingle; a row
    without words has none.
    """
    starts, ends = word_bounds(data, offsets)
    words = span_names(data, starts, ends, lower=True)
    row = rows_of(starts, offsets)
    names = window_names(words, width)
    whole = row[:len(names)] == row[width - 1:width - 1 + len(names)]
    names, rows = names[whole], row[:len(names)][whole]
    counts = np.bincount(row, minlength=len(offsets) - 1)
    short_names, short_rows = [], np.flatnonzero((counts > 0) & (counts < width))
    first = np.searchsorted(row, short_rows)
    for at, r in zip(first, short_rows, strict=True):
        name = np.array([counts[r]], dtype=np.uint64)
        for word in words[at:at + counts[r]]:
            name = combine(name, np.array([word], dtype=np.uint64))
        short_names.append(name[0])
    names = np.concatenate([names, np.array(short_names, dtype=np.uint64)])
    rows = np.concatenate([rows, short_rows])
    order = np.lexsort((names, rows))
    names, rows = names[order], rows[order]
    keep = np.ones(len(names), dtype=bool)
    keep[1:] = (names[1:] != names[:-1]) | (rows[1:] != rows[:-1])
    return rows[keep], names[keep]
