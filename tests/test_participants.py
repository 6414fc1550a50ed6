"""Cleaning rules, thresholds and participant reports."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from carespark import schemas
from carespark.operators import participants as P
from carespark.operators import trees
from carespark.plans import trial_reports as T
from frames import spark_vs_sql

CASES = [
    ("ingest_participant_records", T.ingest_participant_records, T.INGEST_PARTICIPANT_RECORDS_SQL),
    ("participant_current_upsert", T.participant_current_upsert, T.PARTICIPANT_CURRENT_UPSERT_SQL),
    ("clean_participants", T.clean_participants, T.CLEAN_PARTICIPANTS_SQL),
    ("fill_form_defaults", T.fill_form_defaults, T.FILL_FORM_DEFAULTS_SQL),
    ("participant_data_quality", T.participant_data_quality, T.PARTICIPANT_DATA_QUALITY_SQL),
    ("visit_completeness", T.visit_completeness, T.VISIT_COMPLETENESS_SQL),
    ("score_cohort_batch", T.score_cohort_batch, T.SCORE_COHORT_BATCH_SQL),
    ("cohort_summary", T.cohort_summary, T.COHORT_SUMMARY_SQL),
    ("confusion_metrics", T.confusion_metrics, T.CONFUSION_METRICS_SQL),
    ("threshold_sweep", T.threshold_sweep, T.THRESHOLD_SWEEP_SQL),
    ("calibration_by_decile", T.calibration_by_decile, T.CALIBRATION_BY_DECILE_SQL),
    ("dropout_forecast", T.dropout_forecast, T.DROPOUT_FORECAST_SQL),
    ("cohort_risk_distribution", T.cohort_risk_distribution, T.COHORT_RISK_DISTRIBUTION_SQL),
    ("site_enrollment_pace", T.site_enrollment_pace, T.SITE_ENROLLMENT_PACE_SQL),
    ("site_risk_summary", T.site_risk_summary, T.SITE_RISK_SUMMARY_SQL),
    ("balance_class_weights", T.balance_class_weights, T.BALANCE_CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, name, job, sql):
    assert spark_vs_sql(job(spark, sf001), duck001, sql) == []


DEFAULT_ROW = dict(participant_id=1, age=55, sex="Male", race="White", BMI=27.0,
                   baseline_lab_score=110.0, disease_severity=5.0, prior_treatments=1,
                   visit1_symptom_score=50.0, visit1_adherence_rate=80.0, visit1_AE_count=0,
                   visit2_symptom_score=45.0, visit2_adherence_rate=75.0, visit2_AE_count=0,
                   missed_appointments=0, communication_score=3.0)


def _form(spark, *changes):
    """Entry-form rows made up for the test: the form defaults with the given changes."""
    fields = [f for f in schemas.PARTICIPANT_RECORDS.fields if f.name in DEFAULT_ROW]
    schema = schemas.T.StructType(fields)
    rows = []
    for i, change in enumerate(changes):
        row = dict(DEFAULT_ROW, participant_id=i + 1)
        row.update(change)
        rows.append(tuple(row[f.name] for f in fields))
    return spark.createDataFrame(rows, schema)


def test_age_clamp_keeps_rows_and_missing(spark):
    df = P.clean(P.normalize_records(_form(spark, {"age": 17}, {"age": 18}, {"age": 90}, {"age": 91},
                                           {"age": None})))
    ages = [r["age"] for r in df.orderBy("participant_id").collect()]
    assert ages == [18, 18, 90, 90, None]


def test_visit_dependency_and_flags(spark):
    df = P.clean(P.normalize_records(_form(
        spark,
        {"visit1_symptom_score": None, "visit1_adherence_rate": None, "visit1_AE_count": None},
        {"visit1_symptom_score": None, "visit1_adherence_rate": None},
        {"visit1_AE_count": 0},
        {"BMI": float("nan")})))
    rows = df.orderBy("participant_id").collect()
    assert rows[0]["visit2_symptom_score"] is None and rows[0]["visit2_AE_count"] is None
    assert all(rows[0][f"{c}_missing"] == 1 for c in P.VISIT1 + P.VISIT2)
    assert rows[1]["visit2_symptom_score"] == 45.0
    assert rows[2]["visit1_AE_count_missing"] == 0
    assert rows[3]["BMI"] is None
    assert rows[1]["visit1_adherence_rate"] is None and rows[2]["visit2_adherence_rate"] == 0.75


def test_cleaning_is_idempotent(spark, sf001):
    cleaned = T.cleaned(spark, sf001)
    again = P.add_missing_flags(P.enforce_visit_dependency(P.clamp_range(cleaned)))
    assert cleaned.exceptAll(again.select(*cleaned.columns)).count() == 0
    assert cleaned.count() == cleaned.select("participant_id").distinct().count()


def test_absent_columns_are_left_alone(spark):
    df = _form(spark, {}).drop("age", "visit1_symptom_score", "visit1_adherence_rate", "visit1_AE_count")
    out = P.add_missing_flags(P.enforce_visit_dependency(P.clamp_range(df)), ["age", "BMI"])
    assert "age_missing" not in out.columns and "BMI_missing" in out.columns
    assert out.first()["visit2_symptom_score"] == 45.0


def test_category_spelling_and_violations(spark):
    # Spellings made up to exercise the normalization.
    df = P.with_violations(P.normalize_records(_form(
        spark, {"sex": " male ", "race": "ASIAN"}, {"sex": "U", "race": None, "age": 10})))
    rows = df.orderBy("participant_id").collect()
    assert (rows[0]["sex"], rows[0]["race"], rows[0]["violations"]) == ("Male", "Asian", [])
    assert rows[1]["violations"] == ["age", "sex"]


@pytest.mark.parametrize("p,bucket,cls", [(0.0, "Low", 0), (0.1499, "Low", 0), (0.15, "Moderate", 0),
                                          (0.2999, "Moderate", 0), (0.30, "High", 1), (1.0, "High", 1),
                                          (None, None, None), (math.nan, None, None)])
def test_threshold_cases(spark, p, bucket, cls):
    df = spark.createDataFrame([(p,)], "p double")
    row = df.select(trees.risk_bucket_expr(F.col("p")).alias("b"),
                    trees.prediction_expr(F.when(~F.isnan("p"), F.col("p"))).alias("c")).first()
    assert (row["b"], row["c"]) == (bucket, cls)


def test_fill_defaults_leaves_no_nulls(spark, sf001):
    df = T.fill_form_defaults(spark, sf001)
    nulls = df.select([F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    assert all(v == 0 for v in nulls)


def test_split_is_exact_and_repeatable(spark, sf001):
    a = T.split_train_test(spark, sf001)
    counts = {(r["dropout"], r["split"]): r["count"] for r in a.groupBy("dropout", "split").count().collect()}
    for label in (0, 1):
        n = counts[(label, "test")] + counts[(label, "train")]
        assert counts[(label, "test")] == math.floor(0.2 * n + 0.5)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = T.split_train_test(spark, sf001)
        assert a.exceptAll(b).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
