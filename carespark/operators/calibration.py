"""Correct predicted probabilities by observed outcomes, with a curve that never falls."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALIBRATED = "calibrated_probability"


def fit_curve(outcomes: DataFrame) -> IsotonicRegressionModel | None:
    """The rising curve closest to the outcomes (``dropout`` 0 or 1) by ``probability``, or None without any.

    Equal probabilities become one weighted point first, so that the fit sorts values and not participants.
    """
    points = outcomes.groupBy("probability").agg(F.avg("dropout").alias("dropout"), F.count("dropout").cast("double").alias("weight"))
    if points.isEmpty():
        return None
    return IsotonicRegression(featuresCol="probability", labelCol="dropout", weightCol="weight", predictionCol=CALIBRATED).fit(points)


def calibrate(scores: DataFrame, curve: IsotonicRegressionModel | None) -> DataFrame:
    """Add ``calibrated_probability``: the curve's value, on straight lines between its points; NULL without a curve."""
    return scores.withColumn(CALIBRATED, F.lit(None).cast("double")) if curve is None else curve.transform(scores)
