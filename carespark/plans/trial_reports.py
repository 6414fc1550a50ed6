"""Clinical-trial jobs: ingestion, cleaning, node-table scoring, explanation and evaluation.

Each job reads ``participant_records`` (and ``enrollments``, ``trials`` or ``risk_model_nodes``
where named). Participants are scored on their current record, cleaned by the consistency rules.
Jobs that write a table take an output folder; by default they use a fresh folder under the
session's shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.config import scratch_path
from carespark.operators import cohort as K
from carespark.operators import evaluation as E
from carespark.operators import participants as P
from carespark.operators import trees
from carespark.operators.model_checks import validate_node_table
from carespark.operators.versions import latest_with_counts
from carespark.sources.history import add_versions, stored_versions
from carespark.sources.sinks import write_table
from carespark.sources.tables import (
    read_enrollments, read_participant_records, read_risk_model_nodes, read_trials,
)

THRESHOLD = 0.30


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or scratch_path(spark, name)


def model(spark: SparkSession, root: str) -> trees.TreeModel:
    return trees.load_tree_model(read_risk_model_nodes(spark, root))


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    return P.cleaned_participants(read_participant_records(spark, root))


SCORE_COLUMNS = ["participant_id", "margin", "probability", "prediction", "risk_bucket"]


def scored(spark: SparkSession, root: str, tree_model: trees.TreeModel | None = None,
           threshold: float = THRESHOLD) -> DataFrame:
    tree_model = tree_model or model(spark, root)
    return trees.score(cleaned(spark, root), tree_model, threshold)


# -- ingestion and cleaning -------------------------------------------------------------------

def ingest_participant_records(spark, root, out=None):
    """Normalize raw submissions, attach domain violations, write and return the table."""
    rows = P.with_violations(P.normalize_records(read_participant_records(spark, root)))
    path = write_table(rows, _out(spark, out, "participant_records_normalized"))
    return spark.read.parquet(path)


def participant_current_upsert(spark, root, target=None):
    """Merge submissions into the submission history at ``target``; returns each participant's latest one."""
    target = _out(spark, target, "participant_submissions")
    rows = P.normalize_records(read_participant_records(spark, root))
    add_versions(rows, target, "participant_id", "submitted_at")
    return latest_with_counts(stored_versions(spark, target, rows.schema), "participant_id", "submitted_at", "n_submissions")


def clean_participants(spark, root, out=None):
    """Write the cleaned, flagged current records and return them."""
    path = write_table(cleaned(spark, root), _out(spark, out, "participants_clean"))
    return spark.read.parquet(path)


def fill_form_defaults(spark, root):
    current = P.current_records(read_participant_records(spark, root))
    filled = P.fill_defaults(current)
    return filled.select("participant_id", *P.FORM_DEFAULTS.keys(), "filled_fields")


def participant_data_quality(spark, root):
    return P.field_quality(P.current_records(read_participant_records(spark, root)))


def visit_completeness(spark, root):
    current = P.current_records(read_participant_records(spark, root))
    return P.visit_completeness(current, read_enrollments(spark, root))


def validate_risk_model(spark, root):
    return validate_node_table(read_risk_model_nodes(spark, root))


# -- scoring and explanation ------------------------------------------------------------------

def score_cohort_batch(spark, root, out=None, threshold=THRESHOLD):
    """Score every current record with the node-table model; write and return the scores."""
    rows = scored(spark, root, threshold=threshold).select(*SCORE_COLUMNS)
    path = write_table(rows, _out(spark, out, "scores"))
    return spark.read.parquet(path)


def explained(spark, root, tree_model=None, threshold=THRESHOLD) -> tuple[DataFrame, list[str]]:
    tree_model = tree_model or model(spark, root)
    rows = trees.explain(cleaned(spark, root), tree_model, keep=["participant_id"])
    return trees.with_scores(rows, threshold), tree_model.features


def score_and_explain(spark, root, explain=True, k=10, threshold=THRESHOLD) -> DataFrame:
    """Scores with base value and top ``k`` drivers; with ``explain=False`` scores only."""
    if not explain:
        return scored(spark, root, threshold=threshold).select(
            *SCORE_COLUMNS, F.lit(None).cast("double").alias("base_value"),
            F.lit(None).cast("array<struct<feature:string,shap_value:double,raises_risk:boolean>>")
            .alias("drivers"))
    rows, features = explained(spark, root, threshold=threshold)
    return rows.select(*SCORE_COLUMNS, "base_value", trees.drivers_expr(features, k).alias("drivers"))


def score_and_explain_cohort(spark, root, out=None, explain=True):
    """Write the scored and explained table and return it."""
    path = write_table(score_and_explain(spark, root, explain), _out(spark, out, "explained"))
    return spark.read.parquet(path)


def explain_shap(spark, root):
    rows, features = explained(spark, root)
    return trees.shap_long(rows, features)


def feature_importance_global(spark, root):
    return K.feature_importance(explain_shap(spark, root))


def high_risk_worklist(spark, root):
    rows, features = explained(spark, root)
    high = rows.where(F.col("risk_bucket") == "High").withColumn(
        "_main", trees.main_driver_expr(features))
    enr = read_enrollments(spark, root).select("participant_id", "trial_id", "site_code")
    return high.join(enr, "participant_id", "left").select(
        "participant_id", "trial_id", "site_code", "probability",
        F.col("_main.feature").alias("main_driver"), F.col("_main.shap_value").alias("main_driver_shap"))


def importance_shift(spark, root):
    rows, features = explained(spark, root)
    return K.importance_shift(rows, features, read_enrollments(spark, root))


# -- cohort and evaluation --------------------------------------------------------------------

def _enrolled(spark, root):
    return K.enrolled_scores(scored(spark, root), read_enrollments(spark, root))


def _labelled(spark, root):
    return K.labelled_scores(scored(spark, root), read_enrollments(spark, root))


def cohort_summary(spark, root):
    return K.cohort_summary(read_enrollments(spark, root), read_trials(spark, root))


def confusion_metrics(spark, root, threshold=THRESHOLD):
    labelled = K.with_trial_phase(_labelled(spark, root), read_trials(spark, root))
    return E.confusion_metrics(labelled, threshold)


def threshold_sweep(spark, root, min_recall=0.90):
    return E.threshold_sweep(_labelled(spark, root), E.DEFAULT_GRID, min_recall)


def ranking_metrics(spark, root):
    return E.ranking_metrics(_labelled(spark, root))


def calibration_by_decile(spark, root):
    return E.calibration_by_decile(_labelled(spark, root))


def dropout_forecast(spark, root):
    return K.dropout_forecast(_enrolled(spark, root))


def cohort_risk_distribution(spark, root):
    return K.cohort_risk_distribution(_enrolled(spark, root))


def retention_curve_by_arm(spark, root, horizons=(30, 60, 90, 120, 150, 180)):
    return K.retention_curve_by_arm(read_enrollments(spark, root), horizons)


def site_enrollment_pace(spark, root, as_of="2025-12-31", plan_months=24):
    return K.site_enrollment_pace(read_enrollments(spark, root), read_trials(spark, root), as_of, plan_months)


def site_risk_summary(spark, root):
    return K.site_risk_summary(scored(spark, root), read_enrollments(spark, root))


def approx_probability_deciles(spark, root):
    return K.approx_probability_deciles(_enrolled(spark, root))


def labelled_participants(spark, root):
    return K.labelled_participants(read_enrollments(spark, root), read_participant_records(spark, root))


def split_train_test(spark, root):
    return K.stratified_split(labelled_participants(spark, root))


def balance_class_weights(spark, root):
    return K.class_weights(labelled_participants(spark, root))


# -- reference SQL (DuckDB) -------------------------------------------------------------------

def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


NORMALIZED_RECORDS_SQL = """
WITH recs AS (
  SELECT participant_id, submitted_at, received_at, source, form_version, age,
    CASE lower(trim(sex)) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' ELSE trim(sex) END AS sex,
    CASE lower(trim(race)) WHEN 'white' THEN 'White' WHEN 'black' THEN 'Black' WHEN 'asian' THEN 'Asian'
      WHEN 'other' THEN 'Other' ELSE trim(race) END AS race,
    """ + ", ".join(_nan_null(c) for c in ("BMI", "baseline_lab_score", "disease_severity")) + """,
    prior_treatments, """ + _nan_null("visit1_symptom_score") + ", " + _nan_null("visit1_adherence_rate") + """,
    visit1_AE_count, """ + _nan_null("visit2_symptom_score") + ", " + _nan_null("visit2_adherence_rate") + """,
    visit2_AE_count, missed_appointments, """ + _nan_null("communication_score") + """, coordinator_note
  FROM participant_records)
"""

_CURRENT_SQL = NORMALIZED_RECORDS_SQL + """
, cur AS (SELECT * FROM recs QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC) = 1)
"""

_NO_VISIT1 = "(visit1_symptom_score IS NULL AND visit1_adherence_rate IS NULL AND visit1_AE_count IS NULL)"

CLEANED_SQL = _CURRENT_SQL + """
, c1 AS (SELECT participant_id, CASE WHEN age < 18 THEN 18 WHEN age > 90 THEN 90 ELSE age END AS age, sex, race,
    BMI, baseline_lab_score, disease_severity, prior_treatments, visit1_symptom_score,
    visit1_adherence_rate / 100.0 AS visit1_adherence_rate, visit1_AE_count,
    CASE WHEN """ + _NO_VISIT1 + """ THEN NULL ELSE visit2_symptom_score END AS visit2_symptom_score,
    CASE WHEN """ + _NO_VISIT1 + """ THEN NULL ELSE visit2_adherence_rate / 100.0 END AS visit2_adherence_rate,
    CASE WHEN """ + _NO_VISIT1 + """ THEN NULL ELSE visit2_AE_count END AS visit2_AE_count,
    missed_appointments, communication_score FROM cur),
cleaned AS (SELECT *, (age IS NULL)::INT AS age_missing, (baseline_lab_score IS NULL)::INT AS baseline_lab_score_missing,
    (visit1_symptom_score IS NULL)::INT AS visit1_symptom_score_missing,
    (visit1_adherence_rate IS NULL)::INT AS visit1_adherence_rate_missing,
    (visit1_AE_count IS NULL)::INT AS visit1_AE_count_missing,
    (visit2_symptom_score IS NULL)::INT AS visit2_symptom_score_missing,
    (visit2_adherence_rate IS NULL)::INT AS visit2_adherence_rate_missing,
    (visit2_AE_count IS NULL)::INT AS visit2_AE_count_missing FROM c1)
"""

CLEAN_PARTICIPANTS_SQL = CLEANED_SQL + "SELECT * FROM cleaned"

_MODEL_INPUTS = ("age", "BMI", "baseline_lab_score", "disease_severity", "prior_treatments",
                 "visit1_symptom_score", "visit1_adherence_rate", "visit1_AE_count",
                 "visit2_symptom_score", "visit2_adherence_rate", "visit2_AE_count",
                 "missed_appointments", "communication_score", "age_missing",
                 "baseline_lab_score_missing", "visit1_symptom_score_missing",
                 "visit1_adherence_rate_missing", "visit1_AE_count_missing",
                 "visit2_symptom_score_missing", "visit2_adherence_rate_missing",
                 "visit2_AE_count_missing")

SCORES_CTE_SQL = CLEANED_SQL + """
, nodes AS (SELECT DISTINCT * FROM risk_model_nodes),
wide AS (SELECT participant_id, """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in _MODEL_INPUTS) + """ FROM cleaned),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (v FOR feature IN (""" + ", ".join(_MODEL_INPUTS) + """))),
walk AS (
  SELECT c.participant_id, t.tree, 0 AS node FROM cleaned c, (SELECT DISTINCT tree FROM nodes) t
  UNION ALL
  SELECT w.participant_id, w.tree,
    CASE WHEN l.v IS NULL OR l.v <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w JOIN nodes n ON n.tree = w.tree AND n.node = w.node AND n.feature IS NOT NULL
  JOIN long l ON l.participant_id = w.participant_id AND l.feature = n.feature),
margins AS (SELECT w.participant_id, sum(n.value) AS margin FROM walk w
  JOIN nodes n ON n.tree = w.tree AND n.node = w.node AND n.feature IS NULL GROUP BY w.participant_id),
scores AS (SELECT participant_id, margin, 1.0 / (1.0 + exp(-margin)) AS probability,
  (1.0 / (1.0 + exp(-margin)) >= 0.30)::INT AS prediction,
  CASE WHEN 1.0 / (1.0 + exp(-margin)) < 0.15 THEN 'Low' WHEN 1.0 / (1.0 + exp(-margin)) < 0.30 THEN 'Moderate'
    ELSE 'High' END AS risk_bucket FROM margins)
"""
SCORES_CTE_SQL = SCORES_CTE_SQL.replace("WITH recs AS", "WITH RECURSIVE recs AS", 1)

SCORE_COHORT_BATCH_SQL = SCORES_CTE_SQL + "SELECT * FROM scores"

_LABELLED_SQL = """
, labelled AS (SELECT s.*, e.trial_id, e.dropout FROM scores s JOIN enrollments e USING (participant_id)
  WHERE e.dropout IS NOT NULL)
"""

CONFUSION_METRICS_SQL = SCORES_CTE_SQL + _LABELLED_SQL + """
, g AS (SELECT CASE WHEN grouping(t.trial_phase) = 1 THEN 'ALL' ELSE t.trial_phase END AS trial_phase,
  count(*) AS labelled,
  count(*) FILTER (WHERE dropout = 1 AND probability >= 0.3) AS tp,
  count(*) FILTER (WHERE dropout = 0 AND probability >= 0.3) AS fp,
  count(*) FILTER (WHERE dropout = 0 AND probability < 0.3) AS tn,
  count(*) FILTER (WHERE dropout = 1 AND probability < 0.3) AS fn
  FROM labelled l LEFT JOIN trials t USING (trial_id) GROUP BY ROLLUP (t.trial_phase))
SELECT *, tp / nullif(tp + fn, 0) AS recall, tp / nullif(tp + fp, 0) AS precision,
  (tp + tn) / nullif(labelled, 0) AS accuracy,
  2 * (tp / nullif(tp + fp, 0)) * (tp / nullif(tp + fn, 0)) / nullif(tp / nullif(tp + fp, 0) + tp / nullif(tp + fn, 0), 0) AS f1
FROM g
"""

THRESHOLD_SWEEP_SQL = SCORES_CTE_SQL + _LABELLED_SQL + """
, grid AS (SELECT (k / 20.0)::DOUBLE AS threshold FROM range(1, 20) r(k)),
g AS (SELECT threshold,
  count(*) FILTER (WHERE dropout = 1 AND probability >= threshold) AS tp,
  count(*) FILTER (WHERE dropout = 0 AND probability >= threshold) AS fp,
  count(*) FILTER (WHERE dropout = 0 AND probability < threshold) AS tn,
  count(*) FILTER (WHERE dropout = 1 AND probability < threshold) AS fn
  FROM grid, labelled GROUP BY threshold),
m AS (SELECT *, tp / nullif(tp + fn, 0) AS recall, tp / nullif(tp + fp, 0) AS precision,
  (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy,
  2 * (tp / nullif(tp + fp, 0)) * (tp / nullif(tp + fn, 0)) / nullif(tp / nullif(tp + fp, 0) + tp / nullif(tp + fn, 0), 0) AS f1,
  coalesce(tp / nullif(tp + fn, 0) >= 0.9, false) AS meets_min_recall FROM g)
SELECT *, coalesce(threshold = max(CASE WHEN meets_min_recall THEN threshold END) OVER (), false) AS chosen FROM m
"""

CALIBRATION_BY_DECILE_SQL = SCORES_CTE_SQL + _LABELLED_SQL + """
, r AS (SELECT *, row_number() OVER (ORDER BY probability, participant_id) AS rn, count(*) OVER () AS n FROM labelled)
SELECT (floor(10 * (rn - 1) / n) + 1)::INT AS decile, count(*) AS participants, avg(probability) AS mean_probability,
  avg(dropout) AS observed_rate, min(probability) AS min_probability, max(probability) AS max_probability
FROM r GROUP BY 1
"""

_ENROLLED_SQL = """
, enrolled AS (SELECT s.*, e.trial_id, e.site_code, e.arm, e.enrolled_on, e.dropout
  FROM scores s JOIN enrollments e USING (participant_id))
"""

DROPOUT_FORECAST_SQL = SCORES_CTE_SQL + _ENROLLED_SQL + """
SELECT trial_id, count(*) AS participants, sum(probability) AS expected_dropouts, avg(probability) AS mean_probability,
  CASE WHEN avg(probability) <> 1 THEN ceil(count(*) / (1 - avg(probability))) - count(*) END AS extra_recruits
FROM enrolled GROUP BY trial_id
"""

COHORT_RISK_DISTRIBUTION_SQL = SCORES_CTE_SQL + _ENROLLED_SQL + """
, ta AS (SELECT DISTINCT trial_id, arm FROM enrolled),
b AS (SELECT * FROM (VALUES ('Low'), ('Moderate'), ('High')) v(risk_bucket)),
g AS (SELECT trial_id, arm, risk_bucket, count(*) AS n, avg(probability) AS mp FROM enrolled GROUP BY ALL)
SELECT ta.trial_id, ta.arm, b.risk_bucket, coalesce(g.n, 0) AS participants,
  100.0 * coalesce(g.n, 0) / sum(coalesce(g.n, 0)) OVER (PARTITION BY ta.trial_id, ta.arm) AS share_pct,
  g.mp AS mean_probability
FROM ta CROSS JOIN b LEFT JOIN g ON g.trial_id = ta.trial_id AND g.arm IS NOT DISTINCT FROM ta.arm AND g.risk_bucket = b.risk_bucket
"""

SITE_RISK_SUMMARY_SQL = SCORES_CTE_SQL + """
SELECT e.site_code, count(*) AS enrolled, count(s.probability) AS scored, avg(s.probability) AS mean_probability,
  count(*) FILTER (WHERE s.risk_bucket = 'High') AS high_risk,
  100.0 * count(*) FILTER (WHERE s.risk_bucket = 'High') / nullif(count(s.probability), 0) AS high_risk_pct,
  count(e.dropout) AS known_outcomes, count(*) FILTER (WHERE e.dropout = 1) AS dropouts,
  100.0 * count(*) FILTER (WHERE e.dropout = 1) / nullif(count(e.dropout), 0) AS observed_dropout_pct
FROM enrollments e LEFT JOIN scores s USING (participant_id) GROUP BY e.site_code
"""

COHORT_SUMMARY_SQL = """
SELECT t.trial_phase, e.arm, count(*) AS participants, count(e.dropout) AS known_outcomes,
  count(*) FILTER (WHERE e.dropout = 1) AS dropouts,
  100.0 * count(*) FILTER (WHERE e.dropout = 1) / nullif(count(e.dropout), 0) AS dropout_rate,
  100.0 - 100.0 * count(*) FILTER (WHERE e.dropout = 1) / nullif(count(e.dropout), 0) AS retention_rate
FROM enrollments e LEFT JOIN trials t USING (trial_id) GROUP BY t.trial_phase, e.arm
"""

VISIT_COMPLETENESS_SQL = _CURRENT_SQL + """
SELECT e.trial_id, count(*) AS participants,
  count(*) FILTER (WHERE visit1_symptom_score IS NULL AND visit1_adherence_rate IS NULL AND visit1_AE_count IS NULL) AS visit1_all_missing,
  count(*) FILTER (WHERE visit2_symptom_score IS NULL AND visit2_adherence_rate IS NULL AND visit2_AE_count IS NULL) AS visit2_all_missing,
  count(*) FILTER (WHERE visit1_symptom_score IS NULL AND visit1_adherence_rate IS NULL AND visit1_AE_count IS NULL
    AND NOT (visit2_symptom_score IS NULL AND visit2_adherence_rate IS NULL AND visit2_AE_count IS NULL)) AS changed_by_rule,
  count(*) FILTER (WHERE visit1_symptom_score IS NOT NULL AND visit1_adherence_rate IS NOT NULL AND visit1_AE_count IS NOT NULL
    AND visit2_symptom_score IS NOT NULL AND visit2_adherence_rate IS NOT NULL AND visit2_AE_count IS NOT NULL) AS complete
FROM cur JOIN enrollments e USING (participant_id) GROUP BY e.trial_id
"""

_FORM_FIELDS = ("age", "sex", "race", "BMI", "baseline_lab_score", "disease_severity",
                "prior_treatments", "visit1_symptom_score", "visit1_adherence_rate",
                "visit1_AE_count", "visit2_symptom_score", "visit2_adherence_rate",
                "visit2_AE_count", "missed_appointments", "communication_score")
_DEFAULTS_SQL = ("55", "'Male'", "'White'", "27.0", "110.0", "5.0", "1", "50.0", "80.0", "0",
                 "45.0", "75.0", "0", "0", "3.0")

FILL_FORM_DEFAULTS_SQL = _CURRENT_SQL + """
SELECT participant_id, """ + ", ".join(f"coalesce({f}, {d}) AS {f}" for f, d in zip(_FORM_FIELDS, _DEFAULTS_SQL)) + """,
  (""" + " + ".join(f"({f} IS NULL)::INT" for f in _FORM_FIELDS) + """) AS filled_fields
FROM cur
"""

_DOMAIN_SQL = {
    "age": "age NOT BETWEEN 18 AND 90", "sex": "sex NOT IN ('Male', 'Female')",
    "race": "race NOT IN ('White', 'Black', 'Asian', 'Other')", "BMI": "BMI NOT BETWEEN 15 AND 45",
    "baseline_lab_score": "baseline_lab_score NOT BETWEEN 0 AND 200",
    "disease_severity": "disease_severity NOT BETWEEN 1 AND 10",
    "prior_treatments": "prior_treatments NOT BETWEEN 0 AND 20",
    "visit1_symptom_score": "visit1_symptom_score NOT BETWEEN 0 AND 100",
    "visit1_adherence_rate": "visit1_adherence_rate NOT BETWEEN 0 AND 100",
    "visit1_AE_count": "visit1_AE_count NOT BETWEEN 0 AND 20",
    "visit2_symptom_score": "visit2_symptom_score NOT BETWEEN 0 AND 100",
    "visit2_adherence_rate": "visit2_adherence_rate NOT BETWEEN 0 AND 100",
    "visit2_AE_count": "visit2_AE_count NOT BETWEEN 0 AND 20",
    "missed_appointments": "missed_appointments NOT BETWEEN 0 AND 20",
    "communication_score": "communication_score NOT BETWEEN 1 AND 5",
}

PARTICIPANT_DATA_QUALITY_SQL = _CURRENT_SQL + " UNION ALL ".join(
    f"""SELECT '{f}' AS field, {i + 1} AS field_order, count(*) AS records,
      count(*) FILTER (WHERE {f} IS NULL) AS missing,
      count(*) FILTER (WHERE {f} IS NOT NULL AND {_DOMAIN_SQL[f]}) AS out_of_domain,
      100.0 * count(*) FILTER (WHERE {f} IS NULL) / nullif(count(*), 0) AS missing_pct FROM cur"""
    for i, f in enumerate(_FORM_FIELDS))

INGEST_PARTICIPANT_RECORDS_SQL = NORMALIZED_RECORDS_SQL + """
SELECT *, list_filter([""" + ", ".join(
    f"CASE WHEN {f} IS NOT NULL AND {_DOMAIN_SQL[f]} THEN '{f}' END" for f in _FORM_FIELDS) + """],
  lambda x: x IS NOT NULL) AS violations FROM recs
"""

PARTICIPANT_CURRENT_UPSERT_SQL = _CURRENT_SQL + """
SELECT cur.*, n.n_submissions FROM cur
JOIN (SELECT participant_id, count(DISTINCT submitted_at) AS n_submissions FROM participant_records GROUP BY 1) n
USING (participant_id)
"""

BALANCE_CLASS_WEIGHTS_SQL = """
WITH l AS (SELECT dropout FROM enrollments WHERE dropout IS NOT NULL
  AND participant_id IN (SELECT participant_id FROM participant_records))
SELECT dropout, count(*) AS participants, sum(count(*)) OVER () / (2.0 * count(*)) AS weight FROM l GROUP BY dropout
"""

SITE_ENROLLMENT_PACE_SQL = """
WITH e AS (
  SELECT trial_id, site_code, CAST(date_trunc('month', enrolled_on) AS DATE) AS month, target_enrollment
  FROM enrollments JOIN trials USING (trial_id) WHERE enrolled_on <= DATE '2025-12-31'),
s AS (
  SELECT trial_id, site_code, min(month) AS first, any_value(target_enrollment) AS target,
         count(*) OVER (PARTITION BY trial_id) AS sites
  FROM e GROUP BY trial_id, site_code),
m AS (
  SELECT *, CAST(unnest(generate_series(first, DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
n AS (
  SELECT m.*, (SELECT count(*) FROM e WHERE (e.trial_id, e.site_code, e.month) = (m.trial_id, m.site_code, m.month)) AS enrolled,
         (SELECT count(*) FROM e WHERE (e.trial_id, e.site_code) = (m.trial_id, m.site_code) AND e.month <= m.month) AS to_date
  FROM m)
SELECT trial_id, site_code, month, enrolled, to_date AS enrolled_to_date, target / sites AS site_target,
       100.0 * to_date / nullif(target / sites, 0) AS target_pct,
       target / sites * least(date_diff('month', first, month) + 1, 24) / 24 AS expected_to_date,
       to_date * sites * 24 < target * least(date_diff('month', first, month) + 1, 24) AS slow
FROM n
"""

RETENTION_CURVE_BY_ARM_SQL = """
WITH e AS (SELECT trial_id, arm, CASE WHEN dropout = 1 THEN dropout_on - enrolled_on END AS stayed FROM enrollments
  WHERE arm IN ('treatment', 'control') AND (dropout = 0 OR (dropout = 1 AND dropout_on IS NOT NULL))),
c AS (SELECT trial_id, days, count(*) FILTER (WHERE arm = 'treatment') AS t, count(*) FILTER (WHERE arm = 'control') AS c,
    100.0 * count(*) FILTER (WHERE arm = 'treatment' AND coalesce(stayed > days, true)) / nullif(t, 0) AS tp,
    100.0 * count(*) FILTER (WHERE arm = 'control' AND coalesce(stayed > days, true)) / nullif(c, 0) AS cp
  FROM e, (VALUES (30), (60), (90), (120), (150), (180)) h(days) GROUP BY ALL)
SELECT trial_id, days, t AS treatment_participants, tp AS treatment_retained_pct, c AS control_participants, cp AS control_retained_pct,
  tp - cp AS difference, sqrt(tp * (100 - tp) / t + cp * (100 - cp) / c) AS std_error
FROM c
"""
