"""Predict at submission how likely a claim is to be denied.

A claim is judged by its first decision; appeals change the outcome later but not the label. Inputs come
from the claim's first version only, and of that only from what the hospital itself fills in, so a
prediction for a new claim knows no more than one for an old claim did.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.functions.metrics import DENIED, PAID

CATEGORIES = ("payer_type", "payer", "department", "service_line")
NUMBERS = ("log_billed", "days_to_submit")


def first_submissions(claims: DataFrame) -> DataFrame:
    """One row per claim: what was known when it was submitted, and its first decision (``denied``, ``decided_at``).

    Both are NULL while no version is Paid or Denied.
    """
    known = F.struct("payer_type", "payer_id", "department", "service_line", "service_date", "submitted_at", "billed_amount")
    decided = F.col("status").isin(PAID, DENIED)
    decision = F.struct((F.col("status") == DENIED).cast("int").alias("denied"), F.col("updated_at").alias("decided_at"))
    return claims.groupBy("claim_id").agg(
        F.min_by(known, F.col("updated_at")).alias("known"),
        F.min_by(decision, F.when(decided, F.col("updated_at"))).alias("decision")).select("claim_id", "known.*", "decision.*")


def with_inputs(first: DataFrame) -> DataFrame:
    """Add the model's inputs; missing dates and amounts count as 0."""
    days = F.datediff("submitted_at", "service_date")
    return first.withColumns({
        "payer": F.col("payer_id").cast("string"),
        "log_billed": F.log1p(F.greatest(F.coalesce(F.col("billed_amount").cast("double"), F.lit(0.0)), F.lit(0.0))),
        "days_to_submit": F.coalesce(F.greatest(F.least(days, F.lit(365)), F.lit(0)), F.lit(0)).cast("double")})


def fit_denial_model(decided: DataFrame, shrinkage: float = 1e-4) -> PipelineModel:
    """Logistic regression on decided claims; an indicator per category keeps each payer type calibrated.

    Categories that only occur later, and NULL, share one indicator.
    """
    indexed, encoded = [f"{c}_index" for c in CATEGORIES], [f"{c}_vector" for c in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORIES), outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=False),
        VectorAssembler(inputCols=[*encoded, *NUMBERS], outputCol="features"),
        LogisticRegression(labelCol="denied", regParam=shrinkage)]).fit(with_inputs(decided))


def predict_denials(first: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``probability`` of denial and ``expected_denied`` dollars; both are NULL without a model."""
    if model is None:
        scored = first.withColumn("probability", F.lit(None).cast("double"))
    else:
        scored = model.transform(with_inputs(first)).withColumn("probability", vector_to_array("probability")[1])
    return scored.withColumn("expected_denied", F.col("probability") * F.col("billed_amount").cast("double"))
