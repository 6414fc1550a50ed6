"""Token-id files with random access: directly addressable codes.

Ids are cut into chunks of ``CHUNK_BITS`` bits. Level 0 holds the lowest chunk of every id; a bitmap
says which ids go on, and only those have a chunk on the next level. A rank directory counts the
bitmap's ones before each block, so the place of any id on every level is found by adding one count
and a few bits, and a single token is read without decoding its neighbours.

A file set is a Parquet folder of shards. Each shard holds the codes of some neighbouring documents in
``doc_id`` order as binary columns, with the number of ids of each document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carespark.llm.textbytes import text_slices
from carespark.llm.tokens import text_encoder

CHUNK_BITS = 8
RANK_BLOCK = 512

_SHARD = ("part int, shard int, doc_ids binary, doc_sizes binary, n_ids long, "
          "chunks array<binary>, bitmaps array<binary>, ranks array<binary>")


@dataclass(frozen=True)
class Codes:
    """The levels of one coded sequence; the last level has no bitmap."""
    chunks: list[np.ndarray]
    bitmaps: list[np.ndarray]
    ranks: list[np.ndarray]

    def __len__(self) -> int:
        return len(self.chunks[0])

    def __getitem__(self, at: int) -> int:
        """The id at a position, from one chunk per level."""
        if not 0 <= at < len(self):
            raise IndexError(at)
        value = 0
        for level, chunks in enumerate(self.chunks):
            value |= int(chunks[at]) << (CHUNK_BITS * level)
            if level == len(self.bitmaps) or not self.bitmaps[level][at >> 3] >> (at & 7) & 1:
                break
            block = at // RANK_BLOCK
            bits = np.unpackbits(self.bitmaps[level][block * RANK_BLOCK // 8:(at + 7) // 8], bitorder="little")
            at = int(self.ranks[level][block]) + int(bits[:at - block * RANK_BLOCK].sum())
        return value

    def decode(self) -> np.ndarray:
        """All ids, level by level from the last."""
        values = self.chunks[-1].astype(np.uint32)
        for level in range(len(self.bitmaps) - 1, -1, -1):
            here = self.chunks[level].astype(np.uint32)
            more = np.unpackbits(self.bitmaps[level], count=len(here), bitorder="little").astype(bool)
            here[more] |= values << np.uint32(CHUNK_BITS)
            values = here
        return values


def encode_ids(ids: np.ndarray) -> Codes:
    """Code a sequence of unsigned 32-bit ids."""
    chunks, bitmaps, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        chunks.append((rest & np.uint32((1 << CHUNK_BITS) - 1)).astype(np.uint8))
        rest = rest >> np.uint32(CHUNK_BITS)
        more = rest > 0
        if not more.any():
            return Codes(chunks, bitmaps, ranks)
        bitmaps.append(np.packbits(more, bitorder="little"))
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_BLOCK), dtype=np.int64)
        ranks.append((np.cumsum(counts) - counts).astype(np.uint32))
        rest = rest[more]


def write_codes(documents: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Tokenize whole texts and write them as coded shards in ascending ``doc_id`` order.

    Every document ends with ``end_id``; a NULL or empty text is that id alone. Each task writes the
    shards of one range of ids, a few megabytes of text at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        for shard, (rows, data, offsets) in enumerate(text_slices(batches, max_bytes=1 << 21)):
            ids, ends = encoder.encode(data, offsets)
            ids = np.insert(ids, ends[1:], end_id)
            codes = encode_ids(ids)
            binary = lambda arrays: pa.array([[a.tobytes() for a in arrays]], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([rows.column("doc_id").to_numpy().astype(np.int64).tobytes()], pa.binary()),
                 pa.array([(np.diff(ends) + 1).astype(np.int64).tobytes()], pa.binary()), pa.array([len(ids)], pa.int64()),
                 binary(codes.chunks), binary(codes.bitmaps), binary(codes.ranks)],
                names=["shard", "doc_ids", "doc_sizes", "n_ids", "chunks", "bitmaps", "ranks"])
    schema = _SHARD.removeprefix("part int, ")
    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, schema).select(F.spark_partition_id().alias("part"), "*").write.parquet(path))


def read_codes(row: dict) -> Codes:
    """The codes of one shard, from its columns."""
    return Codes([np.frombuffer(c, np.uint8) for c in row["chunks"]], [np.frombuffer(b, np.uint8) for b in row["bitmaps"]],
                 [np.frombuffer(r, np.uint32) for r in row["ranks"]])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold per document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all earlier documents and the checksum covers the ids as little-endian
    32-bit numbers. Only the totals of the written parts, one number per part, pass through the driver.
    """
    shards = spark.read.schema(_SHARD).parquet(path)
    totals = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    starts, before = {}, 0
    for row in totals:
        starts[row.part] = before
        before += row.n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                ids = read_codes(row).decode()
                sizes = np.frombuffer(row["doc_sizes"], np.int64)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["doc_ids"], np.int64)), pa.array(row["before"] + ends[:-1]), pa.array(sizes),
                     pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])
    if not totals:
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    parts = spark.createDataFrame(list(starts.items()), "start_part int, part_start long")
    earlier = (shards.select("part", "shard", "n_ids").withColumn("before", F.sum("n_ids").over(
        Window.partitionBy("part").orderBy("shard")) - F.col("n_ids")).select("part", "shard", "before"))
    placed = (shards.drop("n_ids", "ranks").join(earlier, ["part", "shard"])
              .join(parts, F.col("part") == F.col("start_part")).withColumn("before", F.col("before") + F.col("part_start")))
    return placed.select("doc_ids", "doc_sizes", "chunks", "bitmaps", F.array().cast("array<binary>").alias("ranks"), "before").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")
