"""Current-version selection over change feeds.

A feed holds several versions per key; the current one has the greatest version time. Rows
equal in key and version time are identical, so any one of them may stand for the group.

``latest_version`` ranks with ``row_number() = 1`` over a window on the key. Spark plans this
as a per-partition group limit before the shuffle (``WindowGroupLimit``), so each map task
forwards at most one row per key: even a key holding a large share of the rows collapses
map-side before the exchange.

``version_counts`` counts distinct version times per key with two hash aggregations, both
combined map-side, so no task ever holds a key's full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``; NULL versions rank last."""
    w = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def version_counts(df: DataFrame, key: str, version: str, out: str = "versions") -> DataFrame:
    """Distinct non-NULL ``version`` values per ``key``."""
    return (df.select(key, version).where(F.col(version).isNotNull()).distinct()
            .groupBy(key).agg(F.count(F.lit(1)).alias(out)))


def latest_with_counts(df: DataFrame, key: str, version: str, out: str = "versions") -> DataFrame:
    """``latest_version`` plus the count of distinct versions of each key."""
    counts = version_counts(df, key, version, out)
    return (latest_version(df, key, version).join(counts, key, "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("long")))
