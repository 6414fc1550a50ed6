"""Receivables over time, KPI changes and appeal triage: reference SQL and small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from carespark.operators import receivables, revenue
from carespark.operators.rate_change import collection_rate_change
from carespark.plans import receivables_reports as reports
from frames import spark_vs_sql

SCHEMA = ("claim_id long, updated_at timestamp, payer_type string, department string, status string, service_date date, "
          "billed_amount decimal(18,2), paid_amount decimal(18,2)")


def version(claim, day, status, billed, paid, service=dt.date(2025, 1, 10), payer="Medicare"):
    return (claim, dt.datetime.combine(day, dt.time(23, 30)), payer, "ICU", status, service, Decimal(billed), Decimal(paid))


#: One claim billed in January, paid in part in March and corrected in May; one without a service date.
FEED = [version(1, dt.date(2025, 1, 31), "Pending", 100, 0), version(1, dt.date(2025, 3, 5), "Denied", 100, 20),
        version(1, dt.date(2025, 5, 2), "Paid", 100, 70), version(2, dt.date(2025, 1, 1), "Pending", 999, 0, None)]


@pytest.mark.parametrize("name", ["payer_aging_trend", "ar_rollforward", "kpi_change_by_group", "denied_claim_triage",
                                  "forecast_collections", "explain_collection_rate_change"])
def test_reports_match_sql(spark, sf001, duck001, name):
    assert spark_vs_sql(getattr(reports, name)(spark, sf001), duck001, getattr(reports, f"{name.upper()}_SQL")) == []


def open_rows(df):
    return {(r.month_end.month, r.age_band): (r.claims, int(r.open_amount), r.share_pct) for r in df.collect() if r.claims}


def test_claim_moves_through_the_bands(spark):
    feed = spark.createDataFrame([*FEED, FEED[0], FEED[1]], SCHEMA)
    trend = receivables.aging_trend(feed, "2025-01-01", "2025-06-01")
    assert trend.count() == 6 * 5
    assert open_rows(trend) == {(1, "0-30 days"): (1, 100, 100.0), (2, "31-60 days"): (1, 100, 100.0), (3, "61-90 days"): (1, 80, 100.0),
                                (4, "91-120 days"): (1, 80, 100.0)}
    # Later versions, also of claims that are new, change no earlier month.
    later = spark.createDataFrame([version(1, dt.date(2025, 4, 1), "Paid", 100, 100), version(3, dt.date(2025, 4, 1), "Pending", 50, 0)], SCHEMA)
    changed = open_rows(receivables.aging_trend(feed.union(later), "2025-01-01", "2025-06-01"))
    assert {k: v for k, v in changed.items() if k[0] < 4} == {k: v for k, v in open_rows(trend).items() if k[0] < 4}
    assert changed[4, "91-120 days"] == (1, 50, 100.0)
    assert receivables.aging_trend(feed.limit(0)).collect() == []


def test_rollforward_reconciles(spark):
    feed = spark.createDataFrame(FEED, SCHEMA)
    rows = receivables.rollforward(feed, "2025-02-01", "2025-06-01").orderBy("month").collect()
    assert [tuple(map(int, r[2:])) for r in rows] == [(100, 0, 0, 0, 100), (100, 0, 20, 0, 80), (80, 0, 0, 0, 80), (80, 0, 50, 30, 0), (0, 0, 0, 0, 0)]
    for row, following in zip(rows, rows[1:]):
        assert row.opening + row.charges - row.payments - row.write_downs == row.closing == following.opening


@pytest.mark.parametrize("by", ["department", "service_line", "payer_type"])
def test_kpis_of_longer_periods_add_up(spark, sf001, by):
    """Dollars of a quarter and year are the sums of their months; each period is compared by calendar distance."""
    claims = reports.reporting(spark, sf001).cache()
    billed = {p: {(r.group_value, r.period_start): r for r in revenue.kpi_change_by_group(claims, by=by, period=p).where("kpi = 'billed'").collect()}
              for p in ("month", "quarter", "year")}
    for period, months in (("quarter", 3), ("year", 12)):
        sums = {}
        for (group, start), row in billed["month"].items():
            first = start.replace(month=(start.month - 1) // months * months + 1)
            sums[group, first] = sums.get((group, first), 0) + row.value
        assert {k: round(v, 2) for k, v in sums.items()} == {k: round(r.value, 2) for k, r in billed[period].items()}
        for (group, start), row in billed[period].items():
            number = start.year * 12 + start.month - 1 - months
            earlier = billed[period].get((group, dt.date(number // 12, number % 12 + 1, 1)))
            assert row.previous_value == (earlier.value if earlier else None)
    claims.unpersist()


def test_a_gap_is_not_the_previous_period(spark):
    schema = "encounter_id long, department string, service_date date, resolved_date date, status string, billed_amount decimal(18,2), allowed_amount decimal(18,2), paid_amount decimal(18,2)"
    rows = [(n, None, dt.date(2025, month, 3), None, "Denied", Decimal(100), None, Decimal(month)) for n, month in enumerate([1, 2, 2, 4])]
    got = {(r.period_start.month, r.kpi): r for r in revenue.kpi_change_by_group(spark.createDataFrame(rows, schema)).collect()}
    assert got[2, "claims"].change == 100.0 and got[2, "collection_rate"].change == 1.0
    assert got[4, "claims"].previous_value is None and got[4, "claims"].change is None
    assert got[4, "allowed"].value == 0.0 and got[2, "allowed"].change is None


def test_every_action_of_the_triage(spark):
    schema = ("claim_id long, payer_type string, denial_reason string, service_date date, status string, billed_amount decimal(18,2), "
              "paid_amount decimal(18,2), appealed boolean, appeal_won boolean")
    day = dt.date(2025, 12, 1)
    rows = [(1, None, "Coding  error ", day, "Paid", 100, 60, True, True), (2, None, "coding error", day, "Denied", 100, 0, True, False),
            (3, None, "CODING ERROR", day, "Denied", 50, 0, None, None), (4, None, "coding error", day, "Denied", 10, 0, False, None),
            (5, None, "coding error", day, "Denied", 50, 0, True, None), (6, "Medicare", "coding error", day, "Denied", 50, 0, False, None)]
    df = spark.createDataFrame([(*r[:5], Decimal(r[5]), Decimal(r[6]), *r[7:]) for r in rows], schema)
    got = {r.claim_id: (r.action, r.past_appeals, r.recovery_rate, r.age_days) for r in revenue.denied_claim_triage(df, appeal_cost=5).collect()}
    assert got == {2: ("write off", 2, 0.3, 30), 3: ("appeal", 2, 0.3, 30), 4: ("write off", 2, 0.3, 30),
                   5: ("await appeal", 2, 0.3, 30), 6: ("appeal", 0, None, 30)}


def test_a_young_month_develops_as_the_old_one_did(spark):
    """January is billed 100, 200 a month later, and paid 80 two months after its own end; March is one month old."""
    jan, mar = dt.date(2025, 1, 10), dt.date(2025, 3, 1)
    feed = [version(1, dt.date(2025, 1, 20), "Pending", 100, 0, jan), version(1, dt.date(2025, 2, 3), "Pending", 200, 0, jan),
            version(1, dt.date(2025, 3, 31), "Paid", 200, 80, jan), version(2, mar, "Pending", 50, 0, mar), version(3, mar, "Pending", 9, 0, None)]
    got = {r.month.month: r for r in receivables.forecast_collections(spark.createDataFrame(feed, SCHEMA), "2025-01-01", "2025-03-01").collect()}
    assert (int(got[1].billed), int(got[1].paid), got[1].expected_billed, got[1].expected_rate) == (200, 80, 200.0, 40.0)
    assert (got[2].collection_rate, got[2].expected_billed, got[2].expected_rate) == (None, 0.0, None)
    assert (int(got[3].billed), got[3].expected_billed, got[3].expected_paid) == (50, 100.0, 40.0)


def test_effects_sum_to_the_change_of_the_rate(spark):
    old, new = dt.date(2024, 2, 1), dt.date(2025, 2, 1)
    feed = [version(1, old, "Paid", 100, 50, old, "A"), version(2, old, "Paid", 100, 90, old, None), version(3, new, "Paid", 300, 120, new, "A"),
            version(4, new, "Paid", 100, 100, new, "New"), version(5, new, "Denied", 0, 0, new, "Free")]
    changed = collection_rate_change(spark.createDataFrame(feed, SCHEMA), ("2024-01-01", "2024-06-30"), ("2025-01-01", "2025-06-30"))
    got = {r.group_value: r for r in changed.collect()}
    assert sum(r.rate_effect + r.mix_effect for r in got.values()) == pytest.approx(100 * 220 / 400 - 100 * 140 / 200)
    assert got["A"].rate_effect == pytest.approx(-10 * (50 + 75) / 200)
    assert (got["New"].base_share, got["New"].base_rate, got["New"].rate_effect) == (0.0, None, 0.0)
    assert (got["Free"].rate, got["Free"].rate_effect, got["Free"].mix_effect) == (None, 0.0, 0.0)
    idle = collection_rate_change(spark.createDataFrame(feed[:2], SCHEMA), ("2024-01-01", "2024-06-30"), ("2025-01-01", "2025-06-30")).first()
    assert idle.share is None and idle.mix_effect is None and idle.base_share == 50.0
