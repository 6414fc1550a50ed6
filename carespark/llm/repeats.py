"""Exact removal of repeated byte strings across a corpus, by grouping hashes of sampled strings.

A byte goes when a string of ``length`` bytes around it also starts earlier: in a document with a
smaller id, or earlier in the same one. Ranking every suffix of a corpus would move many times its
size, so only suffixes at sampled positions are ranked. Sampling looks at content alone: each
``length``-byte window picks the smallest of its short strings, hence equal windows pick the same
one. Neighbouring windows mostly agree and form a run. The rounds, each over longer strings:

1. Runs are sorted by their rank pair: the short string, then the whole text the run covers. Runs
   whose short string is unique drop out. A run equal to an earlier one is repeated as a whole.
2. Runs left over share the short string but not all their text. Only these are ranked again,
   window by window at the full length. Many runs under one string are dealt into blocks.
3. The first of equal windows in each such block are ranked across blocks, so no task holds all runs
   of a common string.

Everything is decided on the input text. Work and traffic grow with the corpus, and copies of a
run are reduced to one per portion of text before they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.llm.textbytes import U64, combine, mix, release_memory, rolling_names, text_slices

_RUNS = "key long, whole long, doc_id long, start int, extra int, repeated boolean"
_FOUND = "key long, doc_id long, start int, extra int, repeated boolean"
_PIECES = "key long, doc_id long, start int, extra int, content binary"
_SPANS = "doc_id long, start int, extra int"
_WINDOWS = "name long, doc_id long, start int"

#: Runs of one short string whose windows a task ranks at a time.
BLOCK = 1 << 14
#: Text that a task works on at a time; what it derives from a text takes several times its size.
PORTION_BYTES = 1 << 22


def _smallest(names: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest name (the leftmost of ties) in every window of ``width`` names."""
    best = (names & U64(0xFFFFFFFF00000000)) | np.arange(len(names), dtype=np.uint64)
    have = 1
    while have * 2 <= width:
        best = np.minimum(best[:-have], best[have:])
        have *= 2
    if have < width:
        best = np.minimum(best[:len(best) - (width - have)], best[width - have:])
    return (best & U64(0xFFFFFFFF)).astype(np.int64)


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that pick the same short string: its name, the covered text's, first, last."""
    short = length // 4
    if len(data) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    names = rolling_names(data, short)
    chosen = _smallest(names, length - short + 1)
    inside = np.ones(len(chosen) + 1, dtype=bool)
    inside[-1] = False
    for edge in offsets[1:-1]:
        inside[max(0, edge - length + 1):edge] = False
    change = np.ones(len(chosen) + 1, dtype=bool)
    change[1:-1] = chosen[1:] != chosen[:-1]
    first = np.flatnonzero(inside[:-1] & (change[:-1] | np.r_[True, ~inside[:-2]]))
    last = np.flatnonzero(inside[:-1] & (change[1:] | ~inside[1:]))
    full = _names_at(data, np.concatenate([first, last]), length)
    whole = combine(combine(full[:len(first)], full[len(first):]), (last - first).astype(np.uint64))
    return names[chosen[first]], whole, first, last


def _names_at(data: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    return rolling_names(data, length)[positions]


def _frame(schema: str, *columns) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [part.split() for part in schema.split(", ")]
    arrays = [c if isinstance(c, pa.Array) else pa.array(
        c.view(np.int64) if c.dtype == np.uint64 else c, type=kinds[kind])
        for c, (_, kind) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])


def _new(*columns: np.ndarray) -> np.ndarray:
    """Marks rows that differ from the row before in any column."""
    out = np.zeros(len(columns[0]), dtype=bool)
    out[:1] = True
    for column in columns:
        out[1:] |= column[1:] != column[:-1]
    return out


def _sample(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion, _, _ in text_slices(batches, max_bytes=PORTION_BYTES):
            parts = []
            for rows, data, offsets in text_slices(iter([portion])):
                key, whole, first, last = _runs(data, offsets, length)
                row = np.searchsorted(offsets, first, side="right") - 1
                ids = rows.column("doc_id").to_numpy()[row]
                parts.append((key, whole, ids, first - offsets[row], last - first))
            if not parts:
                continue
            key, whole, ids, start, extra = (np.concatenate(c) for c in zip(*parts, strict=True))
            order = np.lexsort((start, ids, whole, key))
            key, whole, ids, start, extra = (c[order] for c in (key, whole, ids, start, extra))
            repeated = ~_new(key, whole)
            # Copies inside the portion are settled; they travel under scattered keys.
            key = np.where(repeated, mix(ids.astype(np.uint64) * U64(1 << 32) + start.astype(np.uint64)), key)
            yield _frame(_RUNS, key, whole, ids, start, extra, repeated)
    return run


def _rank_runs(block: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Read runs sorted by rank pair; pass on the repeated ones and those that need another round.

    The first run of a short string waits until a different text under the same string shows up,
    so one row is held however many runs share a string. Its first ``block`` + 1 texts keep an even
    key; each further block gets an odd key of its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = last_text = waiting = None
        texts_so_far = 0
        for batch in batches:
            key, text, ids, start, extra, settled = (
                batch.column(i).to_numpy(zero_copy_only=False) for i in range(6))
            if not len(key):
                continue
            new_key, new_text = _new(key), _new(key, text)
            new_key[0] = key[0] != last_key
            new_text[0] = new_key[0] or text[0] != last_text
            group = np.cumsum(new_key)
            texts = np.bincount(group, new_text)
            texts[0] += texts_so_far
            if waiting is not None and texts[0] > 1:
                yield waiting
                waiting = None
            seen = np.cumsum(new_text)
            before = np.append(-texts_so_far, seen[new_key] - 1)
            part = np.maximum(seen - before[group] - 2, 0) // block
            dealt = np.where(part > 0, mix(key.view(np.uint64) + part.astype(np.uint64)) | U64(1),
                             key.view(np.uint64) & ~U64(1)).view(np.int64)
            repeated = settled | ~new_text
            emit = repeated | (texts[group] > 1)
            yield _frame(_FOUND, dealt[emit], ids[emit], start[emit], extra[emit], repeated[emit])
            last_key, last_text, texts_so_far = key[-1], text[-1], int(texts[-1])
            if group[-1]:
                head = np.flatnonzero(new_key)[-1:]
                alone = texts_so_far == 1 and not settled[head[0]]
                waiting = _frame(_FOUND, dealt[head], ids[head], start[head], extra[head], repeated[head]) if alone else None
    return run


def _cut_pieces(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, max_bytes=1 << 22):
            runs = rows.column("runs")
            sizes = pc.fill_null(pc.list_value_length(runs), 0).to_numpy()
            flat = runs.flatten()
            if not len(flat):
                continue
            key, start, extra, repeated = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(4))
            row = np.repeat(np.arange(len(sizes)), sizes)
            begin = offsets[row] + start
            content = data.tobytes()
            pieces = pa.array([None if r else content[b:b + x + length] for r, b, x in
                               zip(repeated.tolist(), begin.tolist(), extra.tolist(), strict=True)], pa.binary())
            yield _frame(_PIECES, key, rows.column("doc_id").to_numpy()[row], start, extra, pieces)
    return run


def _rank_windows(length: int, block: int, firsts: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rank the windows of runs that share a short string; the first of equal windows stays.

    With ``firsts``, these first windows are returned instead, where the string has further blocks.
    """
    def settle(table: pa.Table) -> pa.RecordBatch:
        if firsts:
            key = table.column("key").to_numpy()
            _, which, runs = np.unique(key, return_inverse=True, return_counts=True)
            table = table.filter(pa.array((key & 1 == 1) | (runs[which] > block)))
            if not len(table):
                return _frame(_WINDOWS, *[np.zeros(0, np.int64)] * 3)
        table = table.combine_chunks()
        pieces = table.column("content").combine_chunks()
        offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:pieces.offset + len(pieces) + 1].astype(np.int64)
        data = np.frombuffer(pieces.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        key, ids, start, extra = (table.column(i).to_numpy() for i in range(4))
        row = np.repeat(np.arange(len(key)), extra + 1)
        shift = np.arange(len(row)) - np.repeat(np.cumsum(extra + 1) - extra - 1, extra + 1)
        names = _window_names(data, offsets[row] + shift, length)
        at = start[row] + shift
        order = np.lexsort((at, ids[row], names, key[row]))
        again = ~_new(key[row][order], names[order])
        if firsts:
            order = order[~again]
            return _frame(_WINDOWS, names[order], ids[row][order], at[order])
        doc, at = ids[row][order][again], at[order][again]
        order = np.lexsort((at, doc))
        doc, at = doc[order], at[order]
        opens = _new(doc, at - np.arange(len(at)))
        first = np.flatnonzero(opens)
        return _frame(_SPANS, doc[first], at[first], np.diff(np.append(first, len(at))) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            whole = batch.filter(batch.column("content").is_null())
            if len(whole) and not firsts:
                yield whole.select(["doc_id", "start", "extra"])
            batch = batch.filter(batch.column("content").is_valid())
            if not len(batch):
                continue
            key = batch.column("key").to_numpy()
            cut = int(np.flatnonzero(_new(key))[-1])
            if cut or (held and held[-1].column("key")[-1] != batch.column("key")[0]):
                ready = [*held, batch.slice(0, cut)]
                held = []
                yield settle(pa.Table.from_batches(ready))
            held.append(batch.slice(cut))
        if held:
            yield settle(pa.Table.from_batches(held))
            held.clear()
        release_memory()
    return run


def _later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read windows sorted by name and place; pass on all but the first of each name."""
    last = None
    for batch in batches:
        name, ids, start = (batch.column(i).to_numpy() for i in range(3))
        if len(name):
            again = ~_new(name)
            again[0] = name[0] == last
            last = name[-1]
            yield _frame(_SPANS, ids[again], start[again], np.zeros(again.sum(), np.int32))


def _window_names(data: np.ndarray, positions: np.ndarray, length: int, block: int = 1 << 17) -> np.ndarray:
    """Names at ascending positions, computed block by block to keep arrays small.

    A name depends on the string alone, not on the block it was read in.
    """
    out = np.empty(len(positions), np.uint64)
    for low in range(0, len(data), block):
        a, b = np.searchsorted(positions, [low, low + block])
        if a < b:
            out[a:b] = rolling_names(data[low:low + block + length - 1], length)[positions[a:b] - low]
    return out


def find_spans(documents: DataFrame, length: int, block: int = BLOCK) -> DataFrame:
    """The windows to remove of each document that has any: ``doc_id, spans``; see ``repeated_spans``."""
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    texts = documents.select("doc_id", "text")
    found = (texts.mapInArrow(_sample(length), _RUNS)
             .repartition("key").sortWithinPartitions("key", "whole", "doc_id", "start")
             .mapInArrow(_rank_runs(block), _FOUND)
             .groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "extra", "repeated")).alias("runs")))
    # With all their columns, as the caller joins the documents once more: Spark then shuffles them only once.
    pieces = (documents.join(found, "doc_id", "left").mapInArrow(_cut_pieces(length), _PIECES)
              .repartition("key").sortWithinPartitions("key", "doc_id", "start"))
    across = (pieces.mapInArrow(_rank_windows(length, block, firsts=True), _WINDOWS)
              .repartition("name").sortWithinPartitions("name", "doc_id", "start").mapInArrow(_later_windows, _SPANS))
    return (pieces.mapInArrow(_rank_windows(length, block, firsts=False), _SPANS).union(across)
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "extra")).alias("spans")))


def repeated_spans(documents: DataFrame, length: int = 100, block: int = BLOCK) -> DataFrame:
    """Documents with the windows to remove: ``doc_id, text, spans``.

    ``spans`` is an array of (start, extra): the ``length`` bytes at ``start`` and at each of the
    next ``extra`` positions occur earlier in the corpus. NULL when there are none. ``doc_id`` must
    be unique and not NULL; a NULL text counts as empty. An empty table gives an empty result. ``block``
    bounds the runs that a task holds; it does not change the result.
    """
    texts = documents.select("doc_id", "text")
    return texts.join(find_spans(texts, length, block), "doc_id", "left")


def _kept_parts(text: bytes, spans: list[dict] | None, length: int) -> tuple[list[bytes], int]:
    """What remains of a text, and the number of separate runs removed."""
    kept, at, runs = [], 0, 0
    end = -1
    for start, extra in sorted((s["start"], s["extra"]) for s in spans or ()):
        if start > end:
            runs += 1
            if start > at:
                kept.append(text[at:start])
        end = max(end, start + extra + length)
        at = end
    kept.append(text[at:])
    return kept, runs


def removal_report(documents: DataFrame, length: int = 100) -> DataFrame:
    """What removing repeated strings does to each document.

    One row per document: its size in bytes, the bytes removed, the number of separate removed
    runs, and the SHA-256 of the bytes that remain.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in text_slices(batches, max_bytes=PORTION_BYTES):
            rows = []
            for doc_id, text, spans in zip(*(c.to_pylist() for c in (
                    batch.column("doc_id"), batch.column("text").cast(pa.binary()), batch.column("spans"))), strict=True):
                text = text or b""
                kept, runs = _kept_parts(text, spans, length)
                left = b"".join(kept)
                rows.append((doc_id, len(text), len(text) - len(left), runs, hashlib.sha256(left).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.string()], strict=True)],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return repeated_spans(documents, length).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """The documents with repeated strings cut from their texts; other columns are unchanged.

    A character that a cut splits is dropped. A NULL text stays NULL.
    """
    columns = documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in text_slices(batches, max_bytes=PORTION_BYTES):
            texts = [None if text is None else b"".join(_kept_parts(text, spans, length)[0]).decode("utf-8", "ignore")
                     for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                            batch.column("spans").to_pylist(), strict=True)]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).select(columns)
    documents = documents.where("doc_id IS NOT NULL")
    return documents.join(find_spans(documents, length), "doc_id", "left").mapInArrow(run, documents.schema)
