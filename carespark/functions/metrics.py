"""Revenue-cycle metric formulas as Spark column expressions.

Each metric is defined once here and shared by every report. Rates are percentages from 0 to
100, always a ratio of sums, and NULL when the denominator is 0. Money is summed as decimals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PAID, DENIED, PENDING = "Paid", "Denied", "Pending"
OPEN_STATUSES = (DENIED, PENDING)

# Denial reasons worked at the front desk before submission, in normalized spelling.
PREVENTABLE_REASONS = ("incomplete documentation", "missing pre-authorization", "timely filing")


def as_date(value) -> Column:
    """A date literal from a ``date`` or an ISO string."""
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(str(value)))


def pct(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    den = denominator.cast("double")
    return F.when(den != 0, F.lit(100.0) * numerator.cast("double") / den)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") / den)


def is_status(status: str) -> Column:
    return F.col("status") == F.lit(status)


def count_status(status: str) -> Column:
    return F.count_if(is_status(status))


def is_open() -> Column:
    return F.col("status").isin(*OPEN_STATUSES)


def open_amount() -> Column:
    """Dollars still owed on a claim: billed minus paid."""
    return F.col("billed_amount") - F.col("paid_amount")


def days_in_ar(as_of) -> Column:
    """Days from service to resolution, or to ``as_of`` while unresolved; negatives kept."""
    return F.datediff(F.coalesce(F.col("resolved_date"), as_date(as_of)), F.col("service_date"))


def age_days(as_of) -> Column:
    """Days from service to ``as_of``."""
    return F.datediff(as_date(as_of), F.col("service_date"))


def is_underpaid() -> Column:
    """Paid claims with an allowed amount that were paid less than allowed."""
    return (is_status(PAID) & F.col("allowed_amount").isNotNull()
            & (F.col("paid_amount") < F.col("allowed_amount")))


def underpaid_amount() -> Column:
    return F.when(is_underpaid(), F.col("allowed_amount") - F.col("paid_amount"))


def normalized_reason(column: str = "denial_reason") -> Column:
    """Trimmed, single-spaced, lower-case denial reason; NULL or blank becomes NULL."""
    text = F.lower(F.trim(F.regexp_replace(F.col(column), r"\s+", " ")))
    return F.when(text != "", text)


def collection_rate(paid: str = "paid_amount", billed: str = "billed_amount") -> Column:
    return pct(F.sum(paid), F.sum(billed))


def denial_rate() -> Column:
    return pct(count_status(DENIED), F.count(F.lit(1)))
