"""Changes of risk between two forms, and calibration of probabilities by observed outcomes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from carespark.operators import calibration, cohort
from carespark.plans import record_scoring, trial_reports
from carespark.sources.tables import read_enrollments, read_participant_records


def test_changes_explain_the_new_score(spark, sf0001):
    rows = record_scoring.explain_risk_changes(spark, sf0001).collect()
    forms = read_participant_records(spark, sf0001).select("participant_id", "submitted_at").distinct()
    assert len(rows) == forms.groupBy("participant_id").count().where("count > 1").count() > 0
    latest = {r.participant_id: r for r in trial_reports.scored(spark, sf0001).collect()}
    for row in rows:
        assert row.previous_at < row.submitted_at
        assert row.probability == latest[row.participant_id].probability
        assert sum(c.change for c in row.changes) == pytest.approx(row.margin_change, abs=1e-7)
        assert [(-abs(c.change), c.feature) for c in row.changes] == sorted((-abs(c.change), c.feature) for c in row.changes)
        assert all(c.change for c in row.changes)
        assert row.escalated == (row.risk_bucket == "High" and row.previous_bucket != "High")


def rising_means(points):
    """Pool neighbours until the means rise: the least-squares rising curve, value per probability."""
    pools = []
    for p, y in sorted(points):
        if pools and pools[-1][0][-1] == p:
            pools[-1][1].append(y)
        else:
            pools.append([[p], [y]])
        while len(pools) > 1 and sum(pools[-2][1]) / len(pools[-2][1]) >= sum(pools[-1][1]) / len(pools[-1][1]):
            last = pools.pop()
            pools[-1][0] += last[0]
            pools[-1][1] += last[1]
    return {p: sum(ys) / len(ys) for ps, ys in pools for p in ps}


def test_curve_is_the_rising_fit(spark, sf0001, workdir):
    rows = record_scoring.recalibrate_risk_scores(spark, sf0001, home=f"{workdir}/curve").collect()
    dropout = {r.participant_id: r.dropout for r in read_enrollments(spark, sf0001).where("dropout is not null").collect()}
    known = [(r.probability, dropout[r.participant_id]) for r in rows if r.participant_id in dropout]
    expected = rising_means(known)
    got = {r.probability: r.calibrated_probability for r in rows}
    assert {p: got[p] for p in expected} == pytest.approx(expected, abs=1e-9)
    assert sum(got[p] for p, _ in known) == pytest.approx(sum(y for _, y in known))
    order = [got[p] for p in sorted(got)]
    assert order == sorted(order)
    again = calibration.calibrate(spark.createDataFrame([(0.0,), (1.0,)], "probability double"), IsotonicRegressionModel.load(f"{workdir}/curve"))
    assert [r.calibrated_probability for r in again.orderBy("probability").collect()] == pytest.approx([min(expected.values()), max(expected.values())])


def test_values_lie_on_lines_between_points(spark):
    outcomes = spark.createDataFrame([(0.2, 0), (0.4, 1), (0.4, 0), (0.6, 1)], "probability double, dropout int")
    scores = spark.createDataFrame([(0.1,), (0.3,), (0.5,), (0.9,)], "probability double")
    got = calibration.calibrate(scores, calibration.fit_curve(outcomes)).orderBy("probability")
    assert [r.calibrated_probability for r in got.collect()] == pytest.approx([0.0, 0.25, 0.75, 1.0])
    assert calibration.fit_curve(outcomes.limit(0)) is None
    assert calibration.calibrate(scores, None).where(F.col("calibrated_probability").isNotNull()).count() == 0


def test_importance_shift_by_hand(spark):
    """Quarters one, two and four of a year; the gap leaves no change in the last."""
    explained = spark.createDataFrame([(1, [0.5, -1.0]), (2, [-0.25, 0.0]), (3, [1.0, 0.0]), (4, [0.0, 3.0]), (5, [9.0, 9.0])],
                                      "participant_id long, shap array<double>")
    days = {1: dt.date(2024, 2, 1), 2: dt.date(2024, 3, 31), 3: dt.date(2024, 4, 1), 4: dt.date(2024, 12, 31)}
    enrollments = spark.createDataFrame(list(days.items()), "participant_id long, enrolled_on date")
    got = {(r.period, r.feature): tuple(r[2:]) for r in cohort.importance_shift(explained, ["age", "BMI"], enrollments).collect()}
    assert got == {("2024-Q1", "age"): (2, 0.375, None), ("2024-Q1", "BMI"): (2, 0.5, None), ("2024-Q2", "age"): (1, 1.0, 0.625),
                   ("2024-Q2", "BMI"): (1, 0.0, -0.5), ("2024-Q4", "age"): (1, 0.0, None), ("2024-Q4", "BMI"): (1, 3.0, None)}


def test_worklist_names_the_strongest_driver(spark, sf0001):
    high = {r.participant_id for r in trial_reports.scored(spark, sf0001).collect() if r.probability >= 0.3}
    raised = {}
    for r in trial_reports.explain_shap(spark, sf0001).where("shap_value > 0").collect():
        raised.setdefault(r.participant_id, []).append((-round(r.shap_value, 9), r.feature))
    site = {r.participant_id: r.site_code for r in read_enrollments(spark, sf0001).collect()}
    rows = trial_reports.high_risk_worklist(spark, sf0001).collect()
    assert len(rows) == len(high) > 0
    assert {r.participant_id: (r.site_code, r.main_driver) for r in rows} == {p: (site.get(p), min(raised[p])[1]) for p in high}
