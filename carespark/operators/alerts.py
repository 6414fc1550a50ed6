"""Alerts on open claims that near an age limit, with the day on which each one closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carespark.functions.dates import add_business_days
from carespark.functions.metrics import as_date, is_open, open_amount
from carespark.operators.claims import version_spans
from carespark.operators.receivables import utc_date

#: The columns of a claim version that alerts follow from.
VERSION_COLUMNS = ("claim_id", "updated_at", "status", "department", "payer_type", "service_date", "billed_amount", "paid_amount")
DETAILS = ("status", "department", "payer_type", "service_date", "open_amount", "decision_due")


def threshold_alerts(claims: DataFrame, as_of="2025-12-31", age: int = 90, lead: int = 15, business_days: int = 10) -> DataFrame:
    """One row per claim that was open and within ``lead`` days of ``age`` days old on any day up to ``as_of``.

    ``alert_on`` is the first such day and the details are those of that day; ``closed_on`` is the first later day
    without the condition. A day's state is the last version of that day (UTC). The result follows from the
    versions alone: one that arrives late corrects the alert or withdraws it.
    """
    last = as_date(as_of)
    # Each version is due over at most one span of days, and the spans of a claim's versions do not overlap.
    due = (version_spans(claims.select(*VERSION_COLUMNS)).where(is_open())
           .withColumn("begin", F.greatest(utc_date("updated_at"), F.date_add("service_date", age - lead)))
           .withColumn("stop", F.coalesce(utc_date("valid_to"), F.date_add(last, 1)))
           .where(F.col("service_date").isNotNull() & (F.col("begin") < F.col("stop")) & (F.col("begin") <= last)))
    in_order = Window.partitionBy("claim_id").orderBy("begin")
    reopened = F.coalesce(F.col("begin") > F.lag("stop").over(in_order), F.lit(False))
    first_stretch = due.withColumn("reopened", reopened).withColumn("stretch", F.count_if("reopened").over(in_order)).where("stretch = 0")
    details = first_stretch.withColumns({"open_amount": open_amount(), "decision_due": add_business_days(F.date_add("service_date", age), business_days)})
    alerts = details.groupBy("claim_id").agg(F.min("begin").alias("alert_on"), F.min_by(F.struct(*DETAILS), "begin").alias("details"),
                                             F.max("stop").alias("closed_on"))
    return alerts.select("claim_id", "alert_on", "details.*", F.when(F.col("closed_on") <= last, F.col("closed_on")).alias("closed_on"))
