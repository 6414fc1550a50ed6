"""Revenue reports against their reference SQL on the sf0.01 tables, plus edge cases on small
tables built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carespark import schemas
from carespark.operators import claims as C
from carespark.operators import revenue as R
from carespark.plans import claims_jobs as jobs
from carespark.plans import revenue_reports as rev
from frames import spark_vs_sql

CASES = [
    ("kpi_summary", rev.kpi_summary, rev.KPI_SUMMARY_SQL),
    ("revenue_funnel", rev.revenue_funnel, rev.REVENUE_FUNNEL_SQL),
    ("department_denials", rev.department_denials, rev.DEPARTMENT_DENIALS_SQL),
    ("department_performance", rev.department_performance, rev.DEPARTMENT_PERFORMANCE_SQL),
    ("denial_reasons", rev.denial_reasons, rev.DENIAL_REASONS_SQL),
    ("denial_reason_concentration", rev.denial_reason_concentration, rev.DENIAL_REASON_CONCENTRATION_SQL),
    ("payer_denials", rev.payer_denials, rev.PAYER_DENIALS_SQL),
    ("denials_by_reason_and_payer", rev.denials_by_reason_and_payer, rev.DENIALS_BY_REASON_AND_PAYER_SQL),
    ("denial_summary", rev.denial_summary, rev.DENIAL_SUMMARY_SQL),
    ("appeal_outcomes_by_reason", rev.appeal_outcomes_by_reason, rev.APPEAL_OUTCOMES_BY_REASON_SQL),
    ("payer_mix", rev.payer_mix, rev.PAYER_MIX_SQL),
    ("payer_revenue", rev.payer_revenue, rev.PAYER_REVENUE_SQL),
    ("payer_scorecard", rev.payer_scorecard, rev.PAYER_SCORECARD_SQL),
    ("payer_plan_scorecard", rev.payer_plan_scorecard, rev.PAYER_PLAN_SCORECARD_SQL),
    ("rank_payers_by_collection_rate", rev.rank_payers_by_collection_rate, rev.RANK_PAYERS_BY_COLLECTION_RATE_SQL),
    ("rank_departments_by_denial_rate", rev.rank_departments_by_denial_rate, rev.RANK_DEPARTMENTS_BY_DENIAL_RATE_SQL),
    ("collection_opportunity", rev.collection_opportunity, rev.COLLECTION_OPPORTUNITY_SQL),
    ("denial_reduction_value", rev.denial_reduction_value, rev.DENIAL_REDUCTION_VALUE_SQL),
    ("preventable_denials_by_department", rev.preventable_denials_by_department, rev.PREVENTABLE_DENIALS_BY_DEPARTMENT_SQL),
    ("ar_aging", rev.ar_aging, rev.AR_AGING_SQL),
    ("ar_summary", rev.ar_summary, rev.AR_SUMMARY_SQL),
    ("ar_aging_by_payer", rev.ar_aging_by_payer, rev.AR_AGING_BY_PAYER_SQL),
    ("aged_claims_by_status", rev.aged_claims_by_status, rev.AGED_CLAIMS_BY_STATUS_SQL),
    ("claims_decision_worklist", rev.claims_decision_worklist, rev.CLAIMS_DECISION_WORKLIST_SQL),
    ("underpayment_by_department", rev.underpayment_by_department, rev.UNDERPAYMENT_BY_DEPARTMENT_SQL),
    ("underpayment_concentration", rev.underpayment_concentration, rev.UNDERPAYMENT_CONCENTRATION_SQL),
    ("underpayment_by_month", rev.underpayment_by_month, rev.UNDERPAYMENT_BY_MONTH_SQL),
    ("underpayment_worklist", rev.underpayment_worklist, rev.UNDERPAYMENT_WORKLIST_SQL),
    ("monthly_trend", rev.monthly_trend, rev.MONTHLY_TREND_SQL),
    ("period_delta", rev.period_delta, rev.PERIOD_DELTA_SQL),
    ("trend_change", rev.trend_change, rev.TREND_CHANGE_SQL),
    ("flag_immature_months", rev.flag_immature_months, rev.FLAG_IMMATURE_MONTHS_SQL),
    ("claim_resolution_cohorts", rev.claim_resolution_cohorts, rev.CLAIM_RESOLUTION_COHORTS_SQL),
    ("claims_per_encounter", rev.claims_per_encounter, rev.CLAIMS_PER_ENCOUNTER_SQL),
    ("claims_data_quality", rev.claims_data_quality, rev.CLAIMS_DATA_QUALITY_SQL),
    ("ingest_claims", jobs.ingest_claims, jobs.INGEST_CLAIMS_SQL),
    ("claims_current_upsert", jobs.claims_current_upsert, jobs.CLAIMS_CURRENT_UPSERT_SQL),
    ("claims_for_period", jobs.claims_for_period, rev.CLAIMS_FOR_PERIOD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, name, job, sql):
    assert spark_vs_sql(job(spark, sf001), duck001, sql) == []


def test_recent_months_ordered(spark, sf001, duck001):
    assert spark_vs_sql(rev.recent_months(spark, sf001), duck001, rev.RECENT_MONTHS_SQL, ordered=True) == []


def _claims(spark, rows):
    """Claim rows made up for the test; unspecified columns are NULL."""
    base = {c: None for c in schemas.CLAIM_COLUMNS}
    full = []
    for r in rows:
        row = dict(base)
        row.update(r)
        full.append(tuple(row[c] for c in schemas.CLAIM_COLUMNS))
    return spark.createDataFrame(full, schemas.CLAIMS)


def _claim(cid, status, service, billed, paid, allowed=None, **kw):
    row = dict(claim_id=cid, encounter_id=kw.pop("enc", cid), updated_at=kw.pop("at", dt.datetime(2026, 1, 1)),
               status=status, service_date=service, billed_amount=Decimal(billed),
               paid_amount=Decimal(paid), allowed_amount=None if allowed is None else Decimal(allowed),
               patient_key="p", service_line="SL")
    row.update(kw)
    return row


def test_empty_input_kpis(spark):
    empty = _claims(spark, [])
    row = R.kpi_summary(empty).first()
    assert row["claims"] == 0 and row["encounters"] == 0
    assert row["billed"] is None and row["collection_rate"] is None and row["denial_rate"] is None
    aging = R.ar_aging(empty).collect()
    assert [r["band_order"] for r in aging] == [1, 2, 3, 4, 5]
    assert all(r["claims"] == 0 and r["open_amount"] == 0 for r in aging)
    assert R.aged_claims_by_status(empty).count() == 2


def test_band_edges_and_latest_version(spark):
    as_of = dt.date(2025, 12, 31)
    rows = [
        _claim(1, "Pending", as_of - dt.timedelta(days=30), "100.00", "0"),
        _claim(2, "Pending", as_of - dt.timedelta(days=31), "100.00", "0"),
        _claim(3, "Denied", as_of - dt.timedelta(days=120), "100.00", "0"),
        _claim(4, "Denied", as_of - dt.timedelta(days=121), "100.00", "0"),
        # An older version loaded later must not replace the newer Paid version.
        _claim(5, "Paid", as_of - dt.timedelta(days=10), "50.00", "50.00", at=dt.datetime(2026, 1, 5)),
        _claim(5, "Pending", as_of - dt.timedelta(days=10), "50.00", "0", at=dt.datetime(2026, 1, 1)),
        # Exact duplicate rows collapse.
        _claim(6, "Pending", as_of - dt.timedelta(days=200), "0.00", "0"),
        _claim(6, "Pending", as_of - dt.timedelta(days=200), "0.00", "0"),
        # Service after as_of and NULL service dates are outside the reporting set.
        _claim(7, "Pending", as_of + dt.timedelta(days=3), "10.00", "0"),
        _claim(8, "Pending", None, "10.00", "0"),
    ]
    rs = C.reporting_claims(_claims(spark, rows), as_of)
    assert rs.count() == 6
    bands = {r["band_order"]: r["claims"] for r in R.ar_aging(rs, as_of).collect()}
    assert bands == {1: 1, 2: 1, 3: 0, 4: 1, 5: 2}
    kpi = R.kpi_summary(rs, as_of).first()
    assert kpi["collection_rate"] == pytest.approx(100 * 50 / 450)


def test_null_dimension_is_a_group_and_shares_sum(spark, sf001):
    mix = rev.payer_mix(spark, sf001).collect()
    assert any(r["payer_type"] is None for r in mix)
    assert sum(r["share_pct"] for r in mix) == pytest.approx(100.0)
    ar = rev.ar_summary(spark, sf001).collect()
    assert sum(r["share_pct"] for r in ar) == pytest.approx(100.0)


def test_reason_normalization_ignores_case_and_spacing(spark):
    d = dt.date(2025, 6, 1)
    rows = [_claim(i, "Denied", d, "10.00", "0", denial_reason=r) for i, r in enumerate(
        ["Timely Filing", "  timely   filing ", "TIMELY FILING", " ", None], start=1)]
    reasons = {r["reason"]: r["denials"] for r in R.denial_reasons(_claims(spark, rows)).collect()}
    assert reasons == {"timely filing": 3, None: 2}


def test_business_day_due_date(spark):
    # 2025-01-03 is a Friday: the tenth weekday after it is Friday 2025-01-17.
    df = spark.range(1).select(F.lit(dt.date(2025, 1, 3)).alias("d"))
    from carespark.functions.dates import add_business_days
    assert df.select(add_business_days(F.col("d"), 10)).first()[0] == dt.date(2025, 1, 17)


def test_partition_pruning_on_current_table(spark, sf001, workdir, capsys):
    target = f"{workdir}/current"
    raw = spark.read.schema(schemas.CLAIMS).parquet(f"{sf001}/claims.parquet")
    jobs.add_claim_versions(raw, f"{workdir}/history")
    jobs.publish_current_claims(spark, f"{workdir}/history", target)
    df = jobs.claims_for_period(spark, sf001, "2025-01-01", "2025-03-31", current=target)
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters" in plan and "service_month" in plan.split("PartitionFilters")[1][:300]
    assert df.count() == df.where(F.col("service_date").between("2025-01-01", "2025-03-31")).count()
