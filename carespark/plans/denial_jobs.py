"""Job that ranks undecided claims by their risk of denial."""

from __future__ import annotations

from pyspark.sql import functions as F

from carespark.config import scratch_path, shared_dir
from carespark.operators.denial_model import first_submissions, fit_denial_model, predict_denials
from carespark.sources.tables import read_claims


def predict_claim_denials(spark, root, home=None, split="2025-07-01 00:00:00+00:00"):
    """Denial risk of every undecided claim, and of decided ones submitted from ``split`` on to check it against.

    The model learns only from claims decided before ``split`` and is saved in ``home``. Without any such
    claim there is none, and probabilities are NULL.
    """
    shared_dir(spark)
    moment = F.to_timestamp(F.lit(split))
    first = first_submissions(read_claims(spark, root)).checkpoint()
    decided = first.where(F.col("decided_at") < moment)
    model = None if decided.isEmpty() else fit_denial_model(decided)
    if model is not None:
        model.write().overwrite().save(f"{home or scratch_path(spark, 'denial_model')}/model")
    part = F.when(F.col("decided_at").isNull(), "pending").when(F.col("submitted_at") >= moment, "holdout")
    return predict_denials(first.withColumn("part", part).where("part is not null"), model).select(
        "claim_id", "part", "payer_type", "billed_amount", "denied", "probability", "expected_denied")
