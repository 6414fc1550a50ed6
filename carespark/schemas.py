"""Declared schemas of the input tables. Sources read with these and never infer."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CLAIMS = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("encounter_id", T.LongType()),
    T.StructField("patient_key", T.StringType()),
    T.StructField("payer_id", T.LongType()),
    T.StructField("payer_type", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("service_line", T.StringType()),
    T.StructField("service_date", T.DateType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("resolved_date", T.DateType()),
    T.StructField("billed_amount", MONEY),
    T.StructField("allowed_amount", MONEY),
    T.StructField("paid_amount", MONEY),
    T.StructField("denial_reason", T.StringType()),
    T.StructField("appealed", T.BooleanType()),
    T.StructField("appeal_won", T.BooleanType()),
    T.StructField("remit_note", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CLAIM_COLUMNS = [f.name for f in CLAIMS.fields]

# The 15 fields of the participant entry form, in form order, with their types.
FORM_FIELDS = [
    ("age", T.IntegerType()),
    ("sex", T.StringType()),
    ("race", T.StringType()),
    ("BMI", T.DoubleType()),
    ("baseline_lab_score", T.DoubleType()),
    ("disease_severity", T.DoubleType()),
    ("prior_treatments", T.IntegerType()),
    ("visit1_symptom_score", T.DoubleType()),
    ("visit1_adherence_rate", T.DoubleType()),
    ("visit1_AE_count", T.IntegerType()),
    ("visit2_symptom_score", T.DoubleType()),
    ("visit2_adherence_rate", T.DoubleType()),
    ("visit2_AE_count", T.IntegerType()),
    ("missed_appointments", T.IntegerType()),
    ("communication_score", T.DoubleType()),
]
FORM_FIELD_NAMES = [name for name, _ in FORM_FIELDS]
NUMERIC_FIELDS = [name for name in FORM_FIELD_NAMES if name not in ("sex", "race")]
DOUBLE_FIELDS = [name for name, kind in FORM_FIELDS if isinstance(kind, T.DoubleType)]

PARTICIPANT_RECORDS = T.StructType(
    [T.StructField("participant_id", T.LongType()),
     T.StructField("submitted_at", T.TimestampType()),
     T.StructField("received_at", T.TimestampType()),
     T.StructField("source", T.StringType()),
     T.StructField("form_version", T.StringType())]
    + [T.StructField(name, kind) for name, kind in FORM_FIELDS]
    + [T.StructField("coordinator_note", T.StringType())])

PARTICIPANT_RECORD_COLUMNS = [f.name for f in PARTICIPANT_RECORDS.fields]

ENROLLMENTS = T.StructType([
    T.StructField("participant_id", T.LongType()),
    T.StructField("trial_id", T.LongType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("arm", T.StringType()),
    T.StructField("enrolled_on", T.DateType()),
    T.StructField("dropout", T.IntegerType()),
    T.StructField("dropout_on", T.DateType()),
])

TRIALS = T.StructType([
    T.StructField("trial_id", T.LongType()),
    T.StructField("trial_code", T.StringType()),
    T.StructField("trial_phase", T.StringType()),
    T.StructField("therapeutic_area", T.StringType()),
    T.StructField("sponsor_region", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("target_enrollment", T.IntegerType()),
])

PAYERS = T.StructType([
    T.StructField("payer_id", T.LongType()),
    T.StructField("payer_name", T.StringType()),
    T.StructField("payer_type", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

RISK_MODEL_NODES = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left_child", T.IntegerType()),
    T.StructField("right_child", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("cover", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "claims": CLAIMS,
    "participant_records": PARTICIPANT_RECORDS,
    "enrollments": ENROLLMENTS,
    "trials": TRIALS,
    "payers": PAYERS,
    "risk_model_nodes": RISK_MODEL_NODES,
}
