"""Scoring of records a caller holds, drift between submissions, and retention by arm."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from carespark.operators.cohort import retention_curve_by_arm
from carespark.operators.drift import drift
from carespark.plans import record_scoring, trial_reports
from carespark.sources.tables import read_participant_records
from frames import spark_vs_sql


def by_key(df):
    return {(r.participant_id, r.submitted_at): r for r in df.collect()}


def test_records_are_scored_on_their_own(spark, sf0001):
    records = read_participant_records(spark, sf0001)
    scored = record_scoring.score_and_explain_records(spark, sf0001)
    assert scored.count() == records.count()
    everything = by_key(scored)
    # The same rows get the same results alone, in another order, repeated, and beside columns with clashing names.
    few = records.where("participant_id % 7 = 0").select(*reversed(records.columns), F.lit(0.5).alias("margin"), F.lit("x").alias("features"))
    alone = record_scoring.score_and_explain_records(spark, sf0001, few.union(few).repartition(5))
    assert alone.count() == 2 * few.count()
    assert all(everything[key] == row for key, row in by_key(alone).items())


def test_contributions_add_up_and_latest_records_match_the_cohort(spark, sf0001):
    rows = by_key(record_scoring.score_and_explain_records(spark, sf0001, k=1000))
    assert all(abs(r.base_value + sum(d.shap_value for d in r.drivers) - r.margin) < 1e-9 for r in rows.values())
    top = record_scoring.score_and_explain_records(spark, sf0001)
    latest = top.groupBy("participant_id").agg(F.max_by(F.struct(*top.columns), "submitted_at").alias("r")).select("r.*").drop("submitted_at")
    cohort = trial_reports.score_and_explain(spark, sf0001)
    assert latest.select(cohort.columns).exceptAll(cohort).count() == cohort.exceptAll(latest.select(cohort.columns)).count() == 0


def test_absent_fields_count_as_missing(spark, sf0001):
    bare = spark.createDataFrame([(1, "61")], "participant_id long, age string")
    full = spark.createDataFrame([(1, 61, None, float("nan"))], "participant_id long, age int, sex string, BMI double")
    (one,), (other,) = (record_scoring.score_and_explain_records(spark, sf0001, r).collect() for r in (bare, full))
    assert one == other and one.submitted_at is None and one.probability is not None


def plain_shift(current, baseline, named):
    current, baseline = ([v for v in side if v is not None] for side in (current, baseline))
    if not current or not baseline:
        return None
    values = set(current) | set(baseline)
    if named:
        return sum(abs(current.count(v) / len(current) - baseline.count(v) / len(baseline)) for v in values) / 2
    return max(abs(np.mean([c <= v for c in current]) - np.mean([b <= v for b in baseline])) for v in values)


@pytest.mark.parametrize("seed", [1, 2])
def test_drift_matches_plain_distributions(spark, seed):
    rng = np.random.default_rng(seed)
    pick = lambda options: options[rng.integers(len(options))]
    rows = [(pick(["web", "api"]), pick(["v1", "v2"]), bool(rng.random() < 0.5), pick([None, *rng.normal(size=3).round(1).tolist()]), pick(["a", "b", "c", None]))
            for _ in range(300)] + [("late", "v1", True, None, None)]
    df = spark.createDataFrame(rows, "source string, form_version string, now boolean, x double, kind string")
    got = {(r.source, r.form_version, r.measure): r for r in drift(df, F.col("now"), ["x"], ["kind"]).collect()}
    assert {k[:2] for k in got} == {r[:2] for r in rows if r[2]}
    for (source, version, measure), row in got.items():
        at = 3 if measure == "x" else 4
        current = [r[at] for r in rows if r[:3] == (source, version, True)]
        baseline = [r[at] for r in rows if not r[2]]
        expected = plain_shift(current, baseline, measure == "kind")
        assert row.shift == (None if expected is None else pytest.approx(expected, abs=1e-12))
        assert row.submissions == len(current) and row.missing_pct == pytest.approx(100 * current.count(None) / len(current))
        assert row.baseline_missing_pct == pytest.approx(100 * baseline.count(None) / len(baseline))
        known = [v for v in current if v is not None]
        assert row["mean"] == (pytest.approx(np.mean(known)) if known and measure == "x" else None)


def test_drift_without_a_baseline(spark):
    df = spark.createDataFrame([("web", "v1", 1.0, "a")], "source string, form_version string, x double, kind string")
    rows = drift(df, F.lit(True), ["x"], ["kind"]).collect()
    assert len(rows) == 2 and all((r.shift, r.baseline_mean, r.baseline_missing_pct) == (None, None, None) for r in rows)
    assert drift(df.limit(0), F.lit(True), ["x"], ["kind"]).collect() == []


def test_drift_of_submissions(spark, sf0001):
    rows = record_scoring.model_drift_by_source(spark, sf0001).collect()
    assert len({r.measure for r in rows}) == 16 and all(r.shift is None or 0 <= r.shift <= 1 for r in rows)


def test_retention_by_hand(spark, sf001, duck001):
    day = dt.date(2025, 1, 1)
    after = lambda n: day + dt.timedelta(n)
    rows = [(1, "treatment", day, 0, None), (1, "treatment", day, 1, after(30)), (1, "treatment", day, 1, None), (1, "treatment", day, None, None),
            (1, "control", day, 1, after(31)), (1, "control", day, 0, None), (1, "other", day, 0, None), (2, "control", day, 0, None), (3, "control", day, None, None)]
    df = spark.createDataFrame(rows, "trial_id long, arm string, enrolled_on date, dropout int, dropout_on date")
    got = {(r.trial_id, r.days): tuple(r)[2:] for r in retention_curve_by_arm(df, [30, 60]).collect()}
    assert got == {(1, 30): (2, 50.0, 2, 100.0, -50.0, pytest.approx(1250 ** 0.5)), (1, 60): (2, 50.0, 2, 50.0, 0.0, 50.0),
                   (2, 30): (0, None, 1, 100.0, None, None), (2, 60): (0, None, 1, 100.0, None, None)}
    assert spark_vs_sql(trial_reports.retention_curve_by_arm(spark, sf001), duck001, trial_reports.RETENTION_CURVE_BY_ARM_SQL) == []
