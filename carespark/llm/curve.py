"""Store a corpus in shards along a Hilbert curve, so that filters on several columns skip most files.

Each chosen column is cut into cells that hold equally many rows. A Hilbert curve visits all
combinations of cells so that neighbours on the curve are alike in every column. Documents are stored in
that order and cut into shards and files, whose least and greatest values then span little of each column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carespark.config import shared_dir
from carespark.operators.ordering import running_sums

#: Stands for a NULL id, which sorts first.
_LEAST = -2 ** 63


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell numbers below ``2 ** bits``.

    Follows J. Skilling, "Programming the Hilbert curve" (2004): undo the turns of the curve from the
    coarsest level down, Gray-encode, and interleave the bits.
    """
    axes = cells.astype(np.int64).copy()
    count = axes.shape[1]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k in range(count):
            turned = (axes[:, k] >> level) & 1 == 1
            swap = np.where(turned, 0, (axes[:, 0] ^ axes[:, k]) & low)
            axes[:, 0] ^= np.where(turned, low, swap)
            axes[:, k] ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=1)
    flips = np.zeros(len(axes), np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[:, -1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= flips[:, None]
    index = np.zeros(len(axes), np.int64)
    for level in range(bits - 1, -1, -1):
        for k in range(count):
            index = (index << 1) | ((axes[:, k] >> level) & 1)
    return index


def _is_text(documents: DataFrame, column: str) -> bool:
    return dict(documents.dtypes)[column] == "string"


def _value(documents: DataFrame, column: str) -> Column:
    """A column as text or as a number; dates and times count in seconds."""
    kind = dict(documents.dtypes)[column]
    value = F.col(column).cast("timestamp") if kind == "date" else F.col(column)
    return value if kind == "string" else value.cast("double")


def cell_borders(documents: DataFrame, columns: Sequence[str], bits: int) -> list[dict]:
    """For each column the values at which a new cell begins and its number, below ``2 ** bits``.

    Numbers follow the share of rows before the value, so a column with few values spans the whole range
    too. NULL comes before all values.
    """
    empty = {True: F.lit(None).cast("string"), False: F.lit(None).cast("double")}
    entries = [F.struct(F.lit(n).alias("axis"), (empty[False] if _is_text(documents, c) else _value(documents, c)).alias("number"),
                        (_value(documents, c) if _is_text(documents, c) else empty[True]).alias("text")) for n, c in enumerate(columns)]
    counts = documents.select(F.inline(F.array(*entries))).groupBy("axis", "number", "text").agg(F.count("*").alias("n"))
    order = [F.col("axis"), F.col("number"), F.col("text")]
    summed = running_sums(counts, order, ["n"])
    rows = summed.agg(F.max("cum_n")).first()[0]
    if rows is None:
        return [{} for _ in columns]
    each = rows // len(columns)
    cell = F.floor((F.col("cum_n") - F.col("n") - F.col("axis") * each) * (1 << bits) / each)
    starts = summed.groupBy("axis", cell.alias("cell")).agg(F.min(F.struct("number", "text")).alias("first")).orderBy("axis", "cell").collect()
    borders: list[dict] = [{} for _ in columns]
    for row in starts:
        value = row["first"].number if row["first"].text is None else row["first"].text
        if value is not None and row.cell > 0:
            borders[row.axis][value] = row.cell
    return borders


def _cells(values: pa.Array, borders: dict) -> np.ndarray:
    """The cell of every value; NULL lies in the first."""
    known = pc.is_valid(values).to_numpy(zero_copy_only=False)
    cells = np.zeros(len(values), np.int64)
    kind = object if pa.types.is_string(values.type) else float
    after = np.searchsorted(np.array(list(borders), kind), values.drop_null().to_numpy(zero_copy_only=False), side="right")
    cells[known] = np.array([0, *borders.values()])[after]
    return cells


def _place(documents: DataFrame, columns: Sequence[str], borders: list[dict], bits: int) -> Column:
    """Place on the curve of every document."""
    @F.arrow_udf("long")
    def place(*values: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(np.stack([_cells(v, b) for v, b in zip(values, borders, strict=True)], axis=1), bits))
    return place(*(_value(documents, c) for c in columns))


def _file_starts(placed: DataFrame, shards: int, file_bytes: int) -> list[Row]:
    """First document of every file in curve order: ``shard, slot, place, doc_id``.

    ``placed`` has ``place, doc_id, size``. Shards differ by one document at most; repeated ids stay together.
    """
    documents = placed.groupBy("place", "doc_id").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    summed = running_sums(documents, [F.col("place"), F.col("doc_id")], ["rows", "bytes"])
    total = summed.agg(F.max("cum_rows")).first()[0]
    first = F.col("cum_rows") - F.col("rows")
    starts = (summed.select(F.floor(first * shards / F.lit(total)).alias("shard"), first.alias("row"), "place", "doc_id",
                            F.floor((F.col("cum_bytes") - F.col("bytes")) / file_bytes).alias("file"))
              .groupBy("shard", "file").agg(F.min(F.struct("row", "place", "doc_id")).alias("first")))
    begin = F.min("first.row").over(Window.partitionBy("shard"))
    return starts.select("shard", (F.col("first.row") - begin).alias("slot"), "first.place", "first.doc_id").orderBy("shard", "slot").collect()


def _file_of(starts: list[Row]) -> Callable[..., Column]:
    """Finds the file that a document belongs to, from its place and id."""
    firsts = [np.array([row[c] if row[c] is not None else _LEAST for row in starts], np.int64) for c in ("place", "doc_id")]
    shards, slots = (np.array([row[c] for row in starts], np.int64) for c in ("shard", "slot"))

    @F.arrow_udf("shard int, first long")
    def find(place: pa.Array, doc_id: pa.Array) -> pa.Array:
        places = np.concatenate([firsts[0], place.to_numpy()])
        ids = np.concatenate([firsts[1], doc_id.fill_null(_LEAST).to_numpy()])
        # Sort the first documents of files among the others; each row belongs to the last start before it.
        order = np.lexsort((np.arange(len(ids)) >= len(shards), ids, places))
        file = np.empty(len(ids), np.int64)
        file[order] = np.cumsum(order < len(shards)) - 1
        file = file[len(shards):]
        return pa.StructArray.from_arrays([pa.array(shards[file], pa.int32()), pa.array(slots[file])], names=["shard", "first"])
    return find


def write_shards(documents: DataFrame, path: str, columns: Sequence[str] = ("source", "lang", "n_chars"), shards: int = 16,
                 bits: int = 7, file_bytes: int = 1 << 27) -> None:
    """Store whole documents under ``path``, a folder ``shard=N`` each, in curve order over ``columns``.

    The columns hold text, numbers, dates or times; each is cut into ``2 ** bits`` cells. ``slot`` numbers
    the documents of a shard from 0. Shards differ by one document at most, and a file holds about
    ``file_bytes`` of text, so no task sorts more. Ties on the curve go by ``doc_id``. NULL sorts first and
    counts as no text. Columns named ``shard`` or ``slot`` are replaced. An empty table writes no documents.
    """
    documents = documents.drop("shard", "slot")
    shared_dir(documents.sparkSession)
    place = _place(documents, columns, cell_borders(documents, columns, bits), bits)
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    starts = _file_starts(documents.select(place.alias("place"), "doc_id", size.alias("size")), shards, file_bytes)
    kept = [F.col(c) for c in documents.columns]
    spot = documents.select(F.struct(*kept).alias("document"), place.alias("place"))
    spot = spot.withColumn("file", _file_of(starts)("place", "document.doc_id")).select("document", "place", "file.*")
    order = Window.partitionBy("shard", "first").orderBy("place", "document.doc_id")
    (spot.withColumn("slot", F.col("first") + F.row_number().over(order) - 1).select("document.*", "slot", "shard")
     .write.partitionBy("shard").parquet(path))


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored documents with ``slot`` and ``shard``; ``schema`` is that of the documents."""
    kept = StructType([f for f in schema if f.name not in ("shard", "slot")])
    return spark.read.schema(kept.add("slot", "long").add("shard", "integer")).parquet(path)
