"""Display formats for report tables: month names, percentages, millions and whole days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_decimal(value: Column) -> Column:
    """The nearest one-decimal number as text, ties to even, without thousands separators.

    ``format_number`` rounds the exact binary value half-to-even; its grouping commas are removed.
    """
    return F.regexp_replace(F.format_number(value.cast("double"), 1), ",", "")


def percent_text(value: Column) -> Column:
    return F.concat(one_decimal(value), F.lit("%"))


def millions_text(value: Column) -> Column:
    return F.concat(F.lit("$"), one_decimal(value.cast("double") / F.lit(1_000_000.0)), F.lit("M"))


def days_text(value: Column) -> Column:
    """Whole days, truncated toward zero."""
    return F.concat(value.cast("double").cast("long").cast("string"), F.lit(" days"))


def month_label(value: Column) -> Column:
    return F.date_format(value, "MMM yyyy")


def format_trend_report(recent: DataFrame) -> DataFrame:
    """Render trend rows as display text; NULL values give NULL text."""
    return recent.select(
        "month", month_label(F.col("month")).alias("month_label"),
        percent_text(F.col("collection_rate")).alias("collection_rate"),
        millions_text(F.col("amount_collected")).alias("amount_collected"),
        percent_text(F.col("denial_rate")).alias("denial_rate"),
        days_text(F.col("avg_days_in_ar")).alias("days_in_ar")).orderBy("month")
