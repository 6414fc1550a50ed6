"""Pack documents into training windows next to documents on the same subject.

Whole windows of a long document stand alone. What is left of each document is filed under rare terms
that it shares with others, and documents filed next to each other form a shard. Every shard builds a
BM25 inverted index over token ids. The longest unused rest seeds a window; its
best-scoring unused neighbours fill it greedily, and the last one is cut where the window ends, its
remainder going back to the index. Term weights come from all documents.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.config import shared_dir
from carespark.llm.textbytes import mix, text_slices
from carespark.llm.tokens import forget_encoders, text_encoder

#: Documents of one shard, or up to twice as many in a task's last one; a task holds no more at a time.
SHARD_DOCUMENTS = 1000
#: Terms that a document is filed under, and the documents that must share a term for that.
FILED_TERMS, FILED_DOCUMENTS = 4, 4
#: Neighbours tried whole before one is cut.
TRIED = 32
K1, B = 1.2, 0.75

_PIECE = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long, ids binary"
_PACKED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


def cut_windows(documents: DataFrame, vocabulary: str, end_id: int, window: int) -> DataFrame:
    """Tokenize documents and cut off their whole windows.

    Rows with ``ids`` are the rests, shorter than a window. Whole windows carry their ids as well.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        for rows, data, offsets in text_slices(batches, max_bytes=1 << 20):
            ids, ends = encoder.encode(data, offsets)
            ids = np.insert(ids, ends[1:], end_id).astype(np.uint32)
            ends = ends + np.arange(len(ends))
            out = []
            for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                for at in range(a, b, window):
                    piece = ids[at:min(at + window, b)].tobytes()
                    out.append((doc_id, at - a, len(piece) // 4, b - a, zlib.crc32(piece), piece))
            columns = list(zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids"])
    return documents.select("doc_id", "text").mapInArrow(run, _PIECE)


def term_weights(rests: DataFrame) -> tuple[np.ndarray, int]:
    """Inverse document frequency of every token id over all rests, and the number of rests.

    One count per token id reaches the driver, so the vocabulary bounds its size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        counts = np.zeros(1, np.int64)
        total = 0
        for batch in batches:
            for ids in batch.column("ids").to_pylist():
                seen = np.unique(np.frombuffer(ids, np.uint32))
                if seen[-1] >= len(counts):
                    counts = np.concatenate([counts, np.zeros(int(seen[-1]) + 1 - len(counts), np.int64)])
                counts[seen] += 1
                total += 1
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(counts[used], total))], names=["token", "n"])
    rows = rests.select("ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()
    found = {row.token: row.n for row in rows}
    total = found.pop(-1, 0)
    weights = np.zeros(max(found, default=0) + 1)
    for token, n in found.items():
        weights[token] = _weight(n, total)
    return weights, total


def _weight(n: int, total: int) -> float:
    return np.log(1 + (total - n + 0.5) / (n + 0.5))


def filing_order(weights: np.ndarray, total: int) -> np.ndarray:
    """Place of every token id in one shuffled order in which heavy terms tend to come first.

    Documents are filed under the first of their terms in it, so the more weight two documents share,
    the likelier they are filed together. Terms of too few documents come last, all at one place.
    """
    draws = (mix(np.arange(1, len(weights) + 1, dtype=np.uint64)) >> np.uint64(11)).astype(float) + 1
    arrival = -np.log(draws / 2.0**53) / np.maximum(weights, 1e-9) ** 2
    places = np.empty(len(weights), np.uint32)
    places[np.argsort(arrival, kind="stable")] = np.arange(len(weights))
    places[weights > _weight(FILED_DOCUMENTS, total) + 1e-9] = len(weights)
    return places


def file_documents(rests: DataFrame, places: np.ndarray) -> DataFrame:
    """The rests with the column ``filed``: the places of their first terms, as bytes that sort alike."""
    shared = rests.sparkSession.sparkContext.broadcast(places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for batch in batches:
            filed = [np.unique(shared.value[np.frombuffer(ids, np.uint32)])[:FILED_TERMS].astype(">u4").tobytes()
                     for ids in batch.column("ids").to_pylist()]
            yield batch.append_column("filed", pa.array(filed, pa.binary()))
    return rests.mapInArrow(run, _PIECE + ", filed binary")


class _Index:
    """BM25 postings of one shard."""

    def __init__(self, rests: list[np.ndarray], weights: np.ndarray) -> None:
        self.count = len(rests)
        sizes = np.array([len(r) for r in rests])
        owner = np.repeat(np.arange(self.count), sizes)
        keys, tf = np.unique(np.concatenate(rests).astype(np.int64) * self.count + owner, return_counts=True)
        term, self.holder = keys // self.count, keys % self.count
        self.score = weights[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * sizes[self.holder] / sizes.mean()))
        opens = np.flatnonzero(np.r_[True, term[1:] != term[:-1]])
        self.terms, self.begin, self.size = term[opens], opens, np.diff(np.append(opens, len(term)))

    def scores(self, ids: np.ndarray) -> np.ndarray:
        """BM25 score of every document for a query of token ids."""
        at = np.searchsorted(self.terms, np.unique(ids))
        at = at[self.size[at] > 1]
        spans = self.size[at]
        index = np.arange(spans.sum()) + np.repeat(self.begin[at] - np.cumsum(spans) + spans, spans)
        return np.bincount(self.holder[index], self.score[index], minlength=self.count)


def _fill(rests: list[np.ndarray], weights: np.ndarray, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (document, first id, end) over one shard's rests."""
    index = _Index(rests, weights)
    begin = np.zeros(len(rests), np.int64)
    end = np.array([len(r) for r in rests])
    for seed in np.argsort(-end, kind="stable"):
        if begin[seed] == end[seed]:
            continue
        window_parts = [(int(seed), int(begin[seed]), int(end[seed]))]
        room = window - int(end[seed] - begin[seed])
        scores = index.scores(rests[seed][begin[seed]:end[seed]])
        begin[seed] = end[seed]
        while room:
            left = end - begin
            unused = np.flatnonzero(left)
            if not len(unused):
                break
            ranked = unused
            if len(unused) > TRIED:
                ranked = unused[np.argpartition(-scores[unused], TRIED)[:TRIED]]
            ranked = ranked[np.argsort(-scores[ranked], kind="stable")]
            for at in ranked:
                if left[at] <= room:
                    window_parts.append((int(at), int(begin[at]), int(end[at])))
                    room -= int(left[at])
                    begin[at] = end[at]
            if len(ranked) and room and left[ranked[0]] > 0:
                cut = next((at for at in ranked if begin[at] < end[at]), None)
                if cut is not None:
                    window_parts.append((int(cut), int(begin[cut]), int(begin[cut]) + room))
                    begin[cut] += room
                    room = 0
        yield window_parts


def pack_documents(documents: DataFrame, vocabulary: str, end_id: int = 0, window: int = 1024) -> DataFrame:
    """Pack whole documents into sequences of at most ``window`` tokens.

    Every document is its token ids and ``end_id``; a NULL or empty text is that id alone. Returns a row
    per piece: ``doc_id, start`` (ids of the document before it), ``length, ids_crc32, doc_tokens,
    sequence_id, offset`` (place in its sequence) and the piece's ``ids`` as little-endian 32-bit numbers.
    Each id lies in exactly one piece. Only the last sequence of a shard can be shorter than a window.
    """
    spark = documents.sparkSession
    path = f"{shared_dir(spark)}/windows-{uuid.uuid4().hex}"
    cut_windows(documents, vocabulary, end_id, window).write.parquet(path)
    pieces = spark.read.schema(_PIECE).parquet(path)
    rests = pieces.where(F.col("length") < window)
    term_weight, total = term_weights(rests)
    weights = spark.sparkContext.broadcast(term_weight)
    # A task packs one shard after the other, so large corpora need no more tasks than other shuffles.
    tasks = max(1, min(total // SHARD_DOCUMENTS, int(spark.conf.get("spark.sql.shuffle.partitions"))))

    def pack(held: list[pa.RecordBatch], base: int) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        doc_ids, starts, sizes = (table.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens"))
        ids = [np.frombuffer(b, np.uint32) for b in table.column("ids").to_pylist()]
        out = []
        for number, parts in enumerate(_fill(ids, weights.value, window)):
            offset = 0
            for at, a, b in parts:
                piece = ids[at][a:b].tobytes()
                out.append((doc_ids[at], starts[at] + a, b - a, zlib.crc32(piece), sizes[at], base + number, offset, piece))
                offset += b - a
        columns = list(zip(*out, strict=True))
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:7]), pa.array(columns[7], pa.binary())],
                                          names=[part.split()[0] for part in _PACKED.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        held: list[pa.RecordBatch] = []
        count, base = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            while len(batch):
                part = batch.slice(0, 2 * SHARD_DOCUMENTS - count)
                batch = batch.slice(len(part))
                held.append(part)
                count += len(part)
                if count == 2 * SHARD_DOCUMENTS:
                    table = pa.Table.from_batches(held)
                    yield pack(table.slice(0, SHARD_DOCUMENTS).to_batches(), base)
                    held = table.slice(SHARD_DOCUMENTS).to_batches()
                    count -= SHARD_DOCUMENTS
                    base += SHARD_DOCUMENTS
        if held:
            yield pack(held, base)

    packed = (file_documents(rests, filing_order(term_weight, total)).repartitionByRange(tasks, "filed", "doc_id")
              .sortWithinPartitions("filed", "doc_id").mapInArrow(run, _PACKED))
    # A whole window is a sequence of its own. Negative numbers keep it apart from the packed ones.
    whole = pieces.where(F.col("length") == window).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "ids")
    return packed.union(whole)
