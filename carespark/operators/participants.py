"""Participant form submissions: normalization, domain checks, current records and cleaning.

Submissions arrive several per participant (a visit-1 form, a full form after visit 2, then
corrections). Rows are normalized on entry (NaN to NULL, category spelling), the current record
is the latest ``submitted_at``, and cleaning applies the clinical consistency rules:

1. adherence rates from percent to proportion,
2. age clamped to 18..90 with missing ages kept missing,
3. visit-2 fields blanked when every visit-1 field is missing,
4. 0/1 missingness flags, added after blanking so blanked values are flagged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.schemas import DOUBLE_FIELDS, FORM_FIELD_NAMES, PARTICIPANT_RECORDS
from carespark.sources.tables import nan_to_null
from carespark.operators.versions import latest_version, latest_with_counts

# Allowed category values of the entry form.
SEX_VALUES = ("Male", "Female")
RACE_VALUES = ("White", "Black", "Asian", "Other")

# Inclusive numeric domains of the entry form.
DOMAINS = {
    "age": (18, 90),
    "BMI": (15, 45),
    "baseline_lab_score": (0, 200),
    "disease_severity": (1, 10),
    "prior_treatments": (0, 20),
    "visit1_symptom_score": (0, 100),
    "visit1_adherence_rate": (0, 100),
    "visit1_AE_count": (0, 20),
    "visit2_symptom_score": (0, 100),
    "visit2_adherence_rate": (0, 100),
    "visit2_AE_count": (0, 20),
    "missed_appointments": (0, 20),
    "communication_score": (1, 5),
}
CATEGORIES = {"sex": SEX_VALUES, "race": RACE_VALUES}

# Entry-form defaults, used only by the opt-in ``fill_defaults`` step.
FORM_DEFAULTS = {
    "age": 55, "sex": "Male", "race": "White", "BMI": 27.0, "baseline_lab_score": 110.0,
    "disease_severity": 5.0, "prior_treatments": 1, "visit1_symptom_score": 50.0,
    "visit1_adherence_rate": 80.0, "visit1_AE_count": 0, "visit2_symptom_score": 45.0,
    "visit2_adherence_rate": 75.0, "visit2_AE_count": 0, "missed_appointments": 0,
    "communication_score": 3.0,
}

VISIT1 = ("visit1_symptom_score", "visit1_adherence_rate", "visit1_AE_count")
VISIT2 = ("visit2_symptom_score", "visit2_adherence_rate", "visit2_AE_count")
ADHERENCE = ("visit1_adherence_rate", "visit2_adherence_rate")
# Columns that get a ``<column>_missing`` flag, in flag order.
FLAGGED = ("age", "baseline_lab_score") + VISIT1 + VISIT2
FLAG_COLUMNS = tuple(f"{c}_missing" for c in FLAGGED)


def canonical_category(column: Column, allowed: Sequence[str]) -> Column:
    """Trimmed value in its allowed spelling when it matches case-insensitively, else trimmed."""
    trimmed = F.trim(column)
    expr = trimmed
    for value in allowed:
        expr = F.when(F.lower(trimmed) == value.lower(), F.lit(value)).otherwise(expr)
    return expr


def normalize_records(df: DataFrame) -> DataFrame:
    """NaN to NULL in double fields, and canonical sex and race spelling."""
    df = nan_to_null(df, DOUBLE_FIELDS)
    return df.withColumns({c: canonical_category(F.col(c), vals)
                           for c, vals in CATEGORIES.items() if c in df.columns})


def out_of_domain(field: str, domains: dict | None = None, categories: dict | None = None) -> Column:
    """True when a non-NULL value lies outside the field's domain; NULL is never a violation."""
    domains, categories = domains or DOMAINS, categories or CATEGORIES
    c = F.col(field)
    if field in categories:
        bad = ~c.isin(*categories[field])
    else:
        lo, hi = domains[field]
        bad = (c < lo) | (c > hi) | F.isnan(c.cast("double"))
    return F.coalesce(c.isNotNull() & bad, F.lit(False))


def with_violations(df: DataFrame, domains: dict | None = None,
                    categories: dict | None = None) -> DataFrame:
    """Add ``violations``: names of fields out of domain, in form order; drops nothing."""
    domains, categories = domains or DOMAINS, categories or CATEGORIES
    present = [f for f in FORM_FIELD_NAMES if f in df.columns and (f in domains or f in categories)]
    names = F.array(*[F.when(out_of_domain(f, domains, categories), F.lit(f)) for f in present])
    return df.withColumn("violations", F.filter(names, lambda x: x.isNotNull()))


def form_records(records: DataFrame) -> DataFrame:
    """Key, time and form fields in their declared types; fields that ``records`` lacks are NULL."""
    kinds = {f.name: f.dataType for f in PARTICIPANT_RECORDS if f.name in ("participant_id", "submitted_at", *FORM_FIELD_NAMES)}
    return records.select(*[(F.col(c) if c in records.columns else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()])


def current_records(records: DataFrame) -> DataFrame:
    """Each participant's latest submission, normalized."""
    return latest_version(normalize_records(records), "participant_id", "submitted_at")


def current_records_with_counts(records: DataFrame) -> DataFrame:
    """Latest submission plus ``n_submissions``, the distinct ``submitted_at`` values."""
    return latest_with_counts(normalize_records(records), "participant_id", "submitted_at",
                              "n_submissions")


def percent_to_proportion(df: DataFrame, columns: Sequence[str] = ADHERENCE) -> DataFrame:
    return df.withColumns({c: F.col(c) / 100.0 for c in columns if c in df.columns})


def clamp_range(df: DataFrame, column: str = "age", lo: int = 18, hi: int = 90) -> DataFrame:
    """Clamp into ``[lo, hi]``; NULL stays NULL; an absent column is left alone."""
    if column not in df.columns:
        return df
    c = F.col(column)
    return df.withColumn(column, F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)
                         .cast(df.schema[column].dataType))


def enforce_visit_dependency(df: DataFrame, visit1: Sequence[str] | None = None,
                             visit2: Sequence[str] | None = None) -> DataFrame:
    """Blank visit-2 fields when every present visit-1 field is missing."""
    v1 = [c for c in (visit1 or VISIT1) if c in df.columns]
    v2 = [c for c in (visit2 or VISIT2) if c in df.columns]
    if not v1 or not v2:
        return df
    no_visit1 = F.lit(True)
    for c in v1:
        no_visit1 = no_visit1 & F.col(c).isNull()
    return df.withColumns({c: F.when(~no_visit1, F.col(c)) for c in v2})


def add_missing_flags(df: DataFrame, columns: Sequence[str] = FLAGGED) -> DataFrame:
    """``<column>_missing`` = 1 when the column is NULL, else 0, for each present column."""
    return df.withColumns({f"{c}_missing": F.col(c).isNull().cast("int")
                           for c in columns if c in df.columns})


def clean(df: DataFrame) -> DataFrame:
    """The consistency rules and flags, in order; expects normalized rows."""
    df = percent_to_proportion(df)
    df = clamp_range(df)
    df = enforce_visit_dependency(df)
    return add_missing_flags(df)


def clean_columns() -> list[str]:
    return ["participant_id"] + FORM_FIELD_NAMES + list(FLAG_COLUMNS)


def cleaned_participants(records: DataFrame) -> DataFrame:
    """Current records cleaned and flagged, one row per participant."""
    return clean(current_records(records)).select(*clean_columns())


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Give NULL fields their entry-form defaults and count the filled fields per row."""
    defaults = defaults or FORM_DEFAULTS
    present = [f for f in defaults if f in df.columns]
    filled = sum((F.col(f).isNull().cast("int") for f in present), F.lit(0))
    return df.withColumn("filled_fields", filled.cast("int")).withColumns(
        {f: F.coalesce(F.col(f), F.lit(defaults[f]).cast(df.schema[f].dataType)) for f in present})


def field_quality(current: DataFrame) -> DataFrame:
    """Missing and out-of-domain counts per form field, one row per field in form order."""
    long = current.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("field_order"), F.lit(f).alias("field"),
                 F.col(f).isNull().alias("missing"), out_of_domain(f).alias("bad"))
        for i, f in enumerate(FORM_FIELD_NAMES)])).alias("s")).select("s.*")
    per = long.groupBy("field_order", "field").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("missing").alias("missing"),
        F.count_if("bad").alias("out_of_domain"))
    spine = current.sparkSession.range(1).select(F.posexplode(
        F.array(*[F.lit(f) for f in FORM_FIELD_NAMES])).alias("pos", "field"))
    out = spine.join(per.drop("field_order"), "field", "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("long")
    return out.select(
        "field", (F.col("pos") + 1).cast("int").alias("field_order"), records.alias("records"),
        F.coalesce(F.col("missing"), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(F.col("out_of_domain"), F.lit(0)).cast("long").alias("out_of_domain"),
        F.when(records > 0, F.lit(100.0) * F.col("missing") / records).alias("missing_pct")
    ).orderBy("field_order")


def visit_completeness(current: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Per trial: participants lacking visit-1 or visit-2 data, and records the rule changes."""
    def all_null(cols):
        expr = F.lit(True)
        for c in cols:
            expr = expr & F.col(c).isNull()
        return expr

    def any_present(cols):
        expr = F.lit(False)
        for c in cols:
            expr = expr | F.col(c).isNotNull()
        return expr

    def all_present(cols):
        expr = F.lit(True)
        for c in cols:
            expr = expr & F.col(c).isNotNull()
        return expr

    rows = current.join(enrollments.select("participant_id", "trial_id"), "participant_id")
    per = rows.groupBy("trial_id").agg(
        F.count(F.lit(1)).alias("participants"),
        F.count_if(all_null(VISIT1)).alias("visit1_all_missing"),
        F.count_if(all_null(VISIT2)).alias("visit2_all_missing"),
        F.count_if(all_null(VISIT1) & any_present(VISIT2)).alias("changed_by_rule"),
        F.count_if(all_present(VISIT1 + VISIT2)).alias("complete"))
    return per.select("trial_id", *[F.col(c).cast("long") for c in per.columns[1:]])
