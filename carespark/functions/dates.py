"""Calendar helpers: gap-free month and quarter spines, and business-day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.functions.metrics import as_date


def _step(months: int) -> Column:
    return F.expr(f"INTERVAL {months} MONTH")


def month_spine(spark: SparkSession, start, end, name: str = "month") -> DataFrame:
    """Every month start from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.trunc(as_date(start), "month"), F.trunc(as_date(end), "month"),
                             _step(1))).alias(name))


def month_spine_from(bounds: DataFrame, start_col: str, end: Column, name: str = "month") -> DataFrame:
    """Month starts from the value of ``start_col`` in the one-row ``bounds`` to ``end``."""
    return period_spine_from(bounds, start_col, end, name, 1)


def period_spine_from(bounds: DataFrame, start_col: str, end: Column, name: str,
                      months: int) -> DataFrame:
    """Period starts every ``months`` months from ``start_col`` of one-row ``bounds`` to ``end``.

    An empty input (NULL start) or a start after ``end`` gives no rows.
    """
    start = F.col(start_col)
    seq = F.when(start <= end, F.sequence(start, end, _step(months)))
    return bounds.select(F.explode(seq).alias(name))


def add_business_days(day: Column, n: int) -> Column:
    """The ``n``-th Monday-to-Friday date after ``day`` (no holiday calendar)."""
    window = F.sequence(F.date_add(day, 1), F.date_add(day, 2 * n + 3))
    weekdays = F.filter(window, lambda d: F.dayofweek(d).between(2, 6))
    return F.element_at(weekdays, n)
