"""Approximate distinct counts and quantiles checked against exact values and their bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from carespark.plans import revenue_reports as rev
from carespark.plans import trial_reports as T


def test_distinct_estimates_within_bound(spark, sf001):
    est = rev.approx_distinct_patients(spark, sf001)
    rs = rev.reporting(spark, sf001).withColumn("service_month", F.trunc("service_date", "month"))
    exact = rs.groupBy("payer_type", "service_month").agg(
        F.count_distinct("patient_key").alias("xp"), F.count_distinct("encounter_id").alias("xe"))
    rows = est.join(exact, [est.payer_type.eqNullSafe(exact.payer_type),
                            est.service_month == exact.service_month]).collect()
    assert len(rows) == est.count()
    for r in rows:
        for got, want in ((r["patients"], r["xp"]), (r["encounters"], r["xe"])):
            assert abs(got - want) <= (2 if want < 40 else 0.05 * want)


def _rank_ok(values, q, got):
    """The positions a returned value occupies in sorted order meet the +-1% rank window.

    With tied values a small group may have no value whose count of values <= it falls in the
    window, so the whole run of positions held by the value is compared."""
    n = len(values)
    first = sum(v < got for v in values) + 1
    last = sum(v <= got for v in values)
    lo, hi = math.floor(n * (q - 0.01)), math.ceil(n * (q + 0.01))
    return got in values and first <= hi and last >= lo


def test_quantiles_within_rank_error(spark, sf001):
    rs = rev.reporting(spark, sf001)
    billed = {}
    for r in rs.select("department", "billed_amount").collect():
        billed.setdefault(r["department"], []).append(r["billed_amount"])
    for r in rev.approx_billed_quantiles_by_department(spark, sf001).collect():
        values = billed[r["department"]]
        assert r["claims"] == len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            assert _rank_ok(values, q, r[name]), (r["department"], name)
    days = {}
    for r in rs.where(F.col("resolved_date").isNotNull()).select(
            "payer_type", F.datediff("resolved_date", "service_date").alias("d")).collect():
        days.setdefault(r["payer_type"], []).append(r["d"])
    for r in rev.approx_days_to_resolve_quantiles(spark, sf001).collect():
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(days[r["payer_type"]], q, r[name])


def test_probability_deciles_within_rank_error(spark, sf001):
    enrolled = T._enrolled(spark, sf001)
    probs = {}
    for r in enrolled.select("trial_id", "probability").collect():
        probs.setdefault(r["trial_id"], []).append(r["probability"])
    for r in T.approx_probability_deciles(spark, sf001).collect():
        assert r["participants"] == len(probs[r["trial_id"]])
        assert list(r["deciles"]) == sorted(r["deciles"])
        for k, got in enumerate(r["deciles"], start=1):
            assert _rank_ok(probs[r["trial_id"]], k / 10, got)
