"""Alerts on ageing claims: hand-worked spans, late versions, restarts and equality with SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carespark.operators.alerts import threshold_alerts
from carespark.plans import stream_jobs
from carespark.schemas import CLAIM_COLUMNS, CLAIMS
from carespark.streaming import feeds
from frames import spark_vs_sql

SERVICE = dt.date(2025, 1, 1)  # 75 days later it is 17 March


def feed(spark, *versions):
    """Versions (claim, month, day, status) made up for the test."""
    rows = []
    for claim, month, day, status in versions:
        at = dt.datetime(2025, month, day, 12)
        row = {"claim_id": claim, "encounter_id": 1, "patient_key": "k", "service_line": "S", "updated_at": at, "submitted_at": at, "loaded_at": at,
               "status": status, "service_date": SERVICE, "billed_amount": Decimal(100), "paid_amount": Decimal(day)}
        rows.append(tuple(row.get(c) for c in CLAIM_COLUMNS))
    return spark.createDataFrame(rows, CLAIMS)


def days(alerts):
    short = lambda d: d and (d.month, d.day)
    return {r.claim_id: (short(r.alert_on), r.status, int(r.open_amount), short(r.closed_on)) for r in alerts.collect()}


def test_alert_and_close_days(spark):
    claims = feed(
        spark, (1, 1, 5, "Pending"), (1, 4, 1, "Denied"), (1, 5, 2, "Paid"),  # open through two versions
        (2, 1, 5, "Pending"), (2, 3, 1, "Paid"),  # settled in time
        (3, 1, 5, "Pending"), (3, 4, 1, "Paid"), (3, 6, 1, "Denied"),  # opened again later
        (4, 2, 5, "Paid"), (4, 6, 9, "Denied"))  # old when it was denied
    assert days(threshold_alerts(claims.union(claims))) == {
        1: ((3, 17), "Pending", 95, (5, 2)), 3: ((3, 17), "Pending", 95, (4, 1)), 4: ((6, 9), "Denied", 91, None)}
    assert days(threshold_alerts(claims, as_of="2025-03-20")) == {n: ((3, 17), "Pending", 95, None) for n in (1, 3)}


def test_late_version_withdraws_an_alert(spark, workdir):
    source, target, checkpoint = (f"{workdir}/{name}" for name in ("source", "target", "checkpoint"))
    feed(spark, (1, 1, 5, "Pending"), (2, 1, 5, "Pending")).coalesce(1).write.parquet(source)
    assert set(days(feeds.stream_threshold_alerts(spark, source, target, checkpoint))) == {1, 2}
    feed(spark, (1, 2, 1, "Paid")).coalesce(1).write.mode("append").parquet(source)
    for _ in range(2):  # the second run finds nothing new
        assert days(feeds.stream_threshold_alerts(spark, source, target, checkpoint)) == {2: ((3, 17), "Pending", 95, None)}


def test_stream_matches_sql(spark, sf001, duck001):
    assert spark_vs_sql(stream_jobs.ar_threshold_alerts_stream(spark, sf001), duck001, stream_jobs.AR_THRESHOLD_ALERTS_STREAM_SQL) == []
