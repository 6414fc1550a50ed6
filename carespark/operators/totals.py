"""Totals that exist even when there is nothing to sum up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_blank_group(groups: DataFrame) -> DataFrame:
    """``groups`` and one group without rows: counts are 0, everything else is NULL.

    A rollup or cube over no rows has no total row. Over this table it has one; the blank group
    itself is told apart by its count of 0.
    """
    blank = [F.lit(0 if kind == "bigint" else None).cast(kind).alias(name)
             for name, kind in groups.dtypes]
    return groups.union(groups.sparkSession.range(1).select(*blank))
