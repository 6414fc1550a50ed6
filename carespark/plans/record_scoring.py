"""Jobs that score single form submissions: records a caller holds, and drift between submissions."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carespark.config import scratch_path
from carespark.operators import calibration
from carespark.operators import features as FT
from carespark.operators import modeling as M
from carespark.operators import participants as P
from carespark.operators import trees
from carespark.operators.drift import drift
from carespark.plans import model_jobs, trial_reports
from carespark.schemas import NUMERIC_FIELDS
from carespark.sources.tables import read_enrollments, read_participant_records

KEYS = ("participant_id", "submitted_at")


def _encoded(spark: SparkSession, home: str, records: DataFrame) -> tuple[DataFrame, trees.TreeModel]:
    """Form records as inputs of the model saved in ``home``, and its trees."""
    pipeline = model_jobs.load_saved_model(spark, f"{home}/model")
    for step in ("ClinicalRules", "FeatureEncoder"):
        records = M.stage(pipeline, step).transform(records)
    values = vector_to_array("features")
    inputs = records.select(*KEYS, *[values[n].alias(name) for n, name in enumerate(FT.feature_names())])
    return inputs, trees.load_tree_model(M.export_trees(spark, f"{home}/model"))


def score_and_explain_records(spark: SparkSession, root: str, records: DataFrame | None = None, home: str | None = None,
                              k: int = 10, threshold: float = trial_reports.THRESHOLD) -> DataFrame:
    """Score and explain form records, one result per record with repeats kept.

    ``records`` is any table with the form's fields, by default all submissions; fields it lacks count as
    missing and other columns are ignored. Each record is scored on its own values by the node table of
    ``root``, or by the trained model saved in ``home``. Nothing is shuffled.
    """
    records = P.form_records(read_participant_records(spark, root) if records is None else records)
    if home:
        inputs, model = _encoded(spark, home, records)
    else:
        inputs, model = P.clean(P.normalize_records(records)), trial_reports.model(spark, root)
    explained = trees.with_scores(trees.explain(inputs, model, keep=list(KEYS)), threshold)
    return explained.select(*KEYS, "margin", "probability", "prediction", "risk_bucket", "base_value",
                            trees.drivers_expr(model.features, k).alias("drivers"))


def model_drift_by_source(spark: SparkSession, root: str, baseline_end: str = "2025-01-01 00:00:00+00:00") -> DataFrame:
    """How far scores and inputs of each source and form version moved from all submissions before ``baseline_end``."""
    submissions = read_participant_records(spark, root).dropDuplicates(list(KEYS))
    scored = trees.score(P.clean(P.normalize_records(submissions)), trial_reports.model(spark, root))
    return drift(scored.withColumn("probability", F.round("probability", 9)), F.col("submitted_at") >= F.to_timestamp(F.lit(baseline_end)),
                 ("probability", *NUMERIC_FIELDS), tuple(P.CATEGORIES))


def explain_risk_changes(spark: SparkSession, root: str) -> DataFrame:
    """Whose dropout risk changed since their previous form, and which answers moved it.

    Participants with one form only are left out. ``changes`` lists the features whose contribution changed,
    the largest first, rounded to 9 decimals; two forms with equal answers give none.
    """
    newest = Window.partitionBy("participant_id").orderBy(F.desc("submitted_at"))
    recent = read_participant_records(spark, root).dropDuplicates(list(KEYS)).withColumn("recency", F.row_number().over(newest)).where("recency <= 2")
    model = trial_reports.model(spark, root)
    explained = trees.with_scores(trees.explain(P.clean(P.normalize_records(recent.drop("recency"))), model, keep=list(KEYS)), trial_reports.THRESHOLD)
    return trees.score_changes(explained, model.features)


def recalibrate_risk_scores(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Predicted dropout probabilities corrected by the outcomes observed so far, so that forecasts add up.

    The curve is saved in ``home``; load it as an ``IsotonicRegressionModel`` and pass it to ``calibration.calibrate``
    to correct later scores.
    """
    scores = trial_reports.score_cohort_batch(spark, root).select("participant_id", F.round("probability", 9).alias("probability"))
    known = read_enrollments(spark, root).where(F.col("dropout").isin(0, 1)).select("participant_id", "dropout")
    curve = calibration.fit_curve(scores.join(known, "participant_id"))
    if curve is not None:
        curve.write().overwrite().save(home or scratch_path(spark, "calibration_curve"))
    return calibration.calibrate(scores, curve)
