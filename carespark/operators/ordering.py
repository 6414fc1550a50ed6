"""Exact ranks and running totals over a global order without a single-task window.

``Window.orderBy`` with no partition moves every row into one task. These helpers instead
range-partition on the order, sort inside each partition, and add per-partition offsets taken
from a table with one row per partition (broadcast; its size is the partition count). Every
task handles one key range, so the work spreads over the cluster at any size.

Range bounds come from sampling the input, and shuffle reads arrive in no fixed order, so two
evaluations of the same range partitioning can cut at different keys. The partitioned rows are
therefore checkpointed once (to the shared checkpoint folder) and both the offsets and the
per-row positions are read from that one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.config import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order: Sequence[Column], num_partitions: int | None) -> DataFrame:
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    positioned = ranged.withColumn("_mid", mid).withColumns({
        "_pid": F.shiftright(F.col("_mid"), _LOCAL_BITS),
        "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    }).drop("_mid")
    shared_dir(df.sparkSession)
    return positioned.checkpoint(eager=True)


def _offsets(ranged: DataFrame, sums: dict[str, Column]) -> DataFrame:
    per = ranged.groupBy("_pid").agg(*[agg.alias(name) for name, agg in sums.items()])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(per.select("_pid", *[
        F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_off_{name}") for name in sums]))


def global_row_number(df: DataFrame, order: Sequence[Column], out: str = "row_number",
                      num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number over ``order`` (which should be a total order)."""
    ranged = _ranged(df, order, num_partitions)
    offsets = _offsets(ranged, {"n": F.count(F.lit(1))})
    return (ranged.join(offsets, "_pid")
            .withColumn(out, (F.col("_off_n") + F.col("_local") + 1).cast("long"))
            .drop("_pid", "_local", "_off_n"))


def running_sums(df: DataFrame, order: Sequence[Column], columns: Sequence[str],
                 num_partitions: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Add inclusive running sums of ``columns`` over ``order`` (a total order)."""
    ranged = _ranged(df, order, num_partitions)
    offsets = _offsets(ranged, {c: F.sum(c) for c in columns})
    within = Window.partitionBy("_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(offsets, "_pid")
    return out.withColumns({
        f"{prefix}{c}": F.col(f"_off_{c}") + F.sum(c).over(within) for c in columns
    }).drop("_pid", "_local", *[f"_off_{c}" for c in columns])
