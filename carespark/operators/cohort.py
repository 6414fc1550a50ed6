"""Cohort reports: enrollment outcomes, risk distributions, forecasts, splits and SHAP summaries.

Participant-level joins (scores with enrollments) are equi-joins on ``participant_id``, a key
held once per side, so no key is hot; the fixed ``trials`` list is broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.functions.metrics import as_date, pct
from carespark.operators.ordering import global_row_number
from carespark.operators.trees import shap_long

BUCKETS = ("Low", "Moderate", "High")


def with_trial_phase(df: DataFrame, trials: DataFrame) -> DataFrame:
    """Add ``trial_phase`` by ``trial_id``; unknown trials get NULL."""
    phases = trials.select("trial_id", "trial_phase")
    return df.join(phases, "trial_id", "left")


def cohort_summary(enrollments: DataFrame, trials: DataFrame) -> DataFrame:
    """Participants, known outcomes, dropouts, dropout and retention rates per phase and arm."""
    rows = with_trial_phase(enrollments, trials)
    per = rows.groupBy("trial_phase", "arm").agg(
        F.count(F.lit(1)).alias("participants"),
        F.count(F.col("dropout")).alias("known_outcomes"),
        F.count_if(F.col("dropout") == 1).alias("dropouts"))
    rate = pct(F.col("dropouts"), F.col("known_outcomes"))
    return per.select("trial_phase", "arm", *[F.col(c).cast("long") for c in
                                               ("participants", "known_outcomes", "dropouts")],
                      rate.alias("dropout_rate"), (F.lit(100.0) - rate).alias("retention_rate"))


def labelled_scores(scored: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Scored participants with a known outcome, with their trial and label."""
    return scored.join(enrollments.where(F.col("dropout").isNotNull())
                       .select("participant_id", "trial_id", "dropout"), "participant_id")


def enrolled_scores(scored: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Scored participants present in enrollments, whatever their outcome."""
    return scored.join(enrollments.select("participant_id", "trial_id", "site_code", "arm",
                                          "enrolled_on", "dropout"), "participant_id")


def dropout_forecast(enrolled: DataFrame) -> DataFrame:
    """Expected dropouts per trial and the recruits needed to keep each cohort's size."""
    per = enrolled.groupBy("trial_id").agg(
        F.count(F.lit(1)).alias("participants"), F.sum("probability").alias("expected_dropouts"),
        F.avg("probability").alias("mean_probability"))
    extra = F.when(F.col("mean_probability") != 1,
                   F.ceil(F.col("participants") / (F.lit(1.0) - F.col("mean_probability")))
                   - F.col("participants"))
    return per.select("trial_id", F.col("participants").cast("long"), "expected_dropouts",
                      "mean_probability", extra.cast("long").alias("extra_recruits"))


def cohort_risk_distribution(enrolled: DataFrame) -> DataFrame:
    """Participants per trial, arm and risk bucket, every bucket listed, with arm shares."""
    per = enrolled.groupBy("trial_id", "arm", "risk_bucket").agg(
        F.count(F.lit(1)).alias("participants"), F.avg("probability").alias("mean_probability"))
    spine = (per.select("trial_id", "arm").distinct()
             .withColumn("risk_bucket", F.explode(F.array(*[F.lit(b) for b in BUCKETS]))))
    keys = ["trial_id", "arm", "risk_bucket"]
    joined = spine.alias("s").join(per.alias("p"), [
        F.col(f"s.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys], "left")
    n = F.coalesce(F.col("p.participants"), F.lit(0)).cast("long")
    arm_total = F.sum(n).over(Window.partitionBy(F.col("s.trial_id"), F.col("s.arm")))
    return joined.select(*[F.col(f"s.{k}").alias(k) for k in keys], n.alias("participants"),
                         pct(n, arm_total).alias("share_pct"),
                         F.col("p.mean_probability").alias("mean_probability"))


def site_risk_summary(scored: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Per site: enrolled, scored, mean risk, high-risk share and observed dropout."""
    rows = enrollments.join(scored.select("participant_id", "probability", "risk_bucket"),
                            "participant_id", "left")
    per = rows.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("enrolled"), F.count("probability").alias("scored"),
        F.avg("probability").alias("mean_probability"),
        F.count_if(F.col("risk_bucket") == "High").alias("high_risk"),
        F.count("dropout").alias("known_outcomes"), F.count_if(F.col("dropout") == 1).alias("dropouts"))
    return per.select(
        "site_code", F.col("enrolled").cast("long"), F.col("scored").cast("long"), "mean_probability",
        F.col("high_risk").cast("long"), pct(F.col("high_risk"), F.col("scored")).alias("high_risk_pct"),
        F.col("known_outcomes").cast("long"), F.col("dropouts").cast("long"),
        pct(F.col("dropouts"), F.col("known_outcomes")).alias("observed_dropout_pct"))


def approx_probability_deciles(enrolled: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact participants and approximate probability deciles per trial."""
    qs = [round(0.1 * k, 1) for k in range(1, 10)]
    per = enrolled.groupBy("trial_id").agg(
        F.count(F.lit(1)).alias("participants"),
        F.percentile_approx("probability", qs, accuracy).alias("deciles"))
    return per.select("trial_id", F.col("participants").cast("long"),
                      F.array_sort(F.col("deciles")).alias("deciles"))


# -- labels, split and weights ----------------------------------------------------------------

def labelled_participants(enrollments: DataFrame, records: DataFrame) -> DataFrame:
    """Enrollments with a known outcome whose participant has at least one form submission."""
    has_record = records.select("participant_id").distinct()
    return (enrollments.where(F.col("dropout").isNotNull())
            .join(has_record, "participant_id", "left_semi")
            .select("participant_id", F.col("dropout").cast("int")))


def split_key(column: str = "participant_id"):
    """Repeatable pseudo-random order of participants, independent of partitioning."""
    return F.xxhash64(F.col(column))


def stratified_split(labelled: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Exactly ``round(test_fraction x n)`` (halves up) of each label in 'test', the rest 'train'.

    Rows are ranked within their label by a hash of ``participant_id`` using an exact global
    row number (range partitioned), never a single-task window.
    """
    keyed = labelled.withColumn("_h", split_key())
    ranked = global_row_number(keyed, [F.col("dropout"), F.col("_h"), F.col("participant_id")], "_r")
    sizes = labelled.groupBy("dropout").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("dropout").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))) \
        .withColumn("_k", F.floor(F.col("_n") * F.lit(test_fraction) + F.lit(0.5)))
    joined = ranked.join(F.broadcast(sizes), "dropout")
    within = F.col("_r") - F.col("_start")
    return joined.select("participant_id", "dropout",
                         F.when(within <= F.col("_k"), "test").otherwise("train").alias("split"))


def class_weights(labelled: DataFrame, label: str = "dropout") -> DataFrame:
    """Weight n / (2 x class size) per class."""
    per = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("participants"))
    total = F.sum("participants").over(Window.partitionBy())
    return per.select(F.col(label).cast("int").alias(label), F.col("participants").cast("long"),
                      (total / (F.lit(2.0) * F.col("participants"))).alias("weight"))


# -- SHAP summaries ---------------------------------------------------------------------------

def feature_importance(long: DataFrame) -> DataFrame:
    """Mean absolute and mean SHAP per feature, ranked by mean absolute contribution."""
    per = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("participants"), F.avg(F.abs("shap_value")).alias("mean_abs_shap"),
        F.avg("shap_value").alias("mean_shap"), F.count_if(F.col("shap_value") > 0).alias("raising"))
    order = Window.orderBy(F.round("mean_abs_shap", 9).desc(), F.col("feature").asc())
    return per.select("feature", F.col("participants").cast("long"), "mean_abs_shap", "mean_shap",
                      F.col("raising").cast("long"), F.row_number().over(order).cast("int").alias("rank"))


def quarter_label(day: Column) -> Column:
    return F.concat(F.year(day).cast("string"), F.lit("-Q"), F.quarter(day).cast("string"))


def importance_shift(explained: DataFrame, features: list[str], enrollments: DataFrame) -> DataFrame:
    """Mean |SHAP| per enrollment quarter and feature, and its change from the quarter before.

    After a quarter without enrollments there is no change to state.
    """
    dated = explained.join(enrollments.select("participant_id", F.trunc("enrolled_on", "quarter").alias("q")), "participant_id")
    per = shap_long(dated, features, keep="q").groupBy("q", "feature").agg(
        F.count(F.lit(1)).alias("participants"), F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    in_order = Window.partitionBy("feature").orderBy("q")
    follows = F.add_months(F.lag("q").over(in_order), 3) == F.col("q")
    return per.select(quarter_label(F.col("q")).alias("period"), "feature", F.col("participants").cast("long"), "mean_abs_shap",
                      F.when(follows, F.col("mean_abs_shap") - F.lag("mean_abs_shap").over(in_order)).alias("change"))


def site_enrollment_pace(enrollments: DataFrame, trials: DataFrame, as_of="2025-12-31",
                         plan_months: int = 24) -> DataFrame:
    """Monthly enrollment of every trial site against its equal part of the trial's target.

    A site is expected to reach its part evenly over ``plan_months`` from its first month;
    ``slow`` marks months in which it is behind. Months without enrollments are listed too.
    """
    site = Window.partitionBy("trial_id", "site_code").orderBy("month")
    per_month = (enrollments.where(F.col("enrolled_on") <= as_date(as_of))
                 .groupBy("trial_id", "site_code", F.trunc("enrolled_on", "month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("enrolled")))
    sites = (per_month.groupBy("trial_id", "site_code")
             .agg(F.min("month").alias("first"),
                  F.map_from_entries(F.collect_list(F.struct("month", "enrolled"))).alias("counts"))
             .withColumn("sites", F.count(F.lit(1)).over(Window.partitionBy("trial_id"))))
    months = F.sequence("first", F.trunc(as_date(as_of), "month"), F.expr("INTERVAL 1 MONTH"))
    paced = (sites.join(trials.select("trial_id", "target_enrollment"), "trial_id")
             .select("*", F.explode(months).alias("month"))
             .withColumn("enrolled", F.coalesce(F.try_element_at("counts", F.col("month")), F.lit(0)))
             .withColumn("enrolled_to_date", F.sum("enrolled").over(site))
             .withColumn("planned", F.least(F.row_number().over(site), F.lit(plan_months)).cast("long")))
    target = F.col("target_enrollment") / F.col("sites")
    return paced.select(
        "trial_id", "site_code", "month", "enrolled", "enrolled_to_date", target.alias("site_target"),
        pct(F.col("enrolled_to_date"), target).alias("target_pct"),
        (target * F.col("planned") / plan_months).alias("expected_to_date"),
        (F.col("enrolled_to_date") * F.col("sites") * plan_months
         < F.col("target_enrollment") * F.col("planned")).alias("slow"))


def retention_curve_by_arm(enrollments: DataFrame, horizons: Sequence[int] = (30, 60, 90, 120, 150, 180)) -> DataFrame:
    """Share of participants still enrolled after so many days, treatment against control, per trial.

    Counts known outcomes only, and no dropout whose day is unknown. The standard error is that of the
    difference between two independent shares. Without participants in an arm it has no share.
    """
    usable = F.col("arm").isin("treatment", "control") & (
        (F.col("dropout") == 0) | ((F.col("dropout") == 1) & F.col("dropout_on").isNotNull()))
    stayed = F.when(F.col("dropout") == 1, F.datediff("dropout_on", "enrolled_on"))
    arms = {arm: F.col("arm") == arm for arm in ("treatment", "control")}
    per_trial = enrollments.where(usable).groupBy("trial_id").agg(
        *[F.count_if(mine).alias(f"{arm}_participants") for arm, mine in arms.items()],
        *[F.count_if(mine & (F.coalesce(stayed > days, F.lit(True)))).alias(f"{arm}_{days}") for arm, mine in arms.items() for days in horizons])
    rows = per_trial.select("trial_id", *[f"{arm}_participants" for arm in arms], F.inline(F.array(*[
        F.struct(F.lit(days).alias("days"), *[pct(F.col(f"{arm}_{days}"), F.col(f"{arm}_participants")).alias(f"{arm}_retained_pct") for arm in arms])
        for days in horizons])))
    variance = sum(F.col(f"{arm}_retained_pct") * (100 - F.col(f"{arm}_retained_pct")) / F.col(f"{arm}_participants") for arm in arms)
    return rows.select("trial_id", "days", *[f"{arm}_{c}" for arm in arms for c in ("participants", "retained_pct")],
                       (F.col("treatment_retained_pct") - F.col("control_retained_pct")).alias("difference"), F.sqrt(variance).alias("std_error"))
