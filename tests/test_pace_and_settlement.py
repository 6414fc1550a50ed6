"""Enrollment pace and settlement curves on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt

from carespark.operators.cohort import site_enrollment_pace
from carespark.operators.revenue import claim_resolution_cohorts


def test_pace_lists_idle_months_and_marks_slow_sites(spark):
    enrollments = spark.createDataFrame(
        [(1, 7, "A", dt.date(2025, 1, 5)), (2, 7, "A", dt.date(2025, 3, 9)), (3, 7, "B", dt.date(2025, 3, 1)),
         (4, 7, "A", dt.date(2025, 4, 1)), (5, 99, "A", dt.date(2025, 1, 1))],
        "participant_id long, trial_id long, site_code string, enrolled_on date")
    trials = spark.createDataFrame([(7, 8)], "trial_id long, target_enrollment int")
    rows = site_enrollment_pace(enrollments, trials, "2025-03-31", plan_months=4).orderBy("site_code", "month").collect()
    # Each of the two sites should enroll 4 participants in 4 months: one a month.
    assert [(r.site_code, r.month.month, r.enrolled, r.enrolled_to_date, r.expected_to_date, r.slow) for r in rows] == [
        ("A", 1, 1, 1, 1.0, False), ("A", 2, 0, 1, 2.0, True), ("A", 3, 1, 2, 3.0, True), ("B", 3, 1, 1, 1.0, False)]
    assert rows[2].target_pct == 50.0


def test_settlement_curve_counts_open_claims_and_late_resolutions(spark):
    day = dt.date(2025, 1, 1)
    claims = spark.createDataFrame(
        [(day, day + dt.timedelta(30)), (day, day + dt.timedelta(31)), (day, day - dt.timedelta(2)), (day, None),
         (day, dt.date(2025, 3, 20))], "service_date date, resolved_date date")
    rows = claim_resolution_cohorts(claims, "2025-03-10").orderBy("days").collect()
    assert [(r.days, r.claims, r.resolved, r.resolved_pct, r.complete) for r in rows] == [
        (30, 5, 2, 40.0, True), (60, 5, 3, 60.0, False), (90, 5, 3, 60.0, False)]
    assert claim_resolution_cohorts(claims.limit(0), "2025-03-10").count() == 0
