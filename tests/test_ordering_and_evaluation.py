"""Distributed ranks and running totals, and ranking metrics against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carespark.operators import evaluation as E
from carespark.operators.ordering import global_row_number, running_sums
from carespark.plans import trial_reports as T


def test_global_row_number_matches_sort(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") * 7919 % 1013).alias("k"))
    out = global_row_number(df, [F.col("k"), F.col("id")], "r", num_partitions=7).toPandas()
    expected = out.sort_values(["k", "id"]).reset_index(drop=True)
    assert list(expected["r"]) == list(range(1, 5001))


def test_running_sums_match_cumsum(spark):
    df = spark.range(0, 3000).select(F.col("id"), (F.col("id") % 17).alias("v"))
    out = running_sums(df, [F.col("id").desc()], ["v"], num_partitions=5).toPandas()
    out = out.sort_values("id", ascending=False)
    assert list(out["cum_v"]) == list(np.cumsum(out["v"]))


def test_ranking_metrics_match_brute_force(spark, sf001):
    labelled = T._labelled(spark, sf001)
    pdf = labelled.select("probability", "dropout").toPandas()
    p, y = pdf.probability.to_numpy(), pdf.dropout.to_numpy()
    pos, neg = p[y == 1], p[y == 0]
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    ap, prev = 0.0, 0.0
    for s in np.unique(p)[::-1]:
        sel = p >= s
        recall = (y[sel] == 1).sum() / len(pos)
        ap += (recall - prev) * (y[sel] == 1).sum() / sel.sum()
        prev = recall
    row = E.ranking_metrics(labelled).first()
    assert row["roc_auc"] == pytest.approx(auc, abs=1e-12)
    assert row["average_precision"] == pytest.approx(ap, abs=1e-12)
    assert row["labelled"] == len(p) and row["positives"] == len(pos)


def test_threshold_sweep_laws(spark, sf001):
    rows = T.threshold_sweep(spark, sf001).orderBy("threshold").collect()
    tps = [r["tp"] for r in rows]
    assert tps == sorted(tps, reverse=True)
    assert sum(r["chosen"] for r in rows) <= 1


def test_shares_and_weights(spark, sf001):
    dist = T.cohort_risk_distribution(spark, sf001)
    sums = dist.groupBy("trial_id", "arm").agg(F.sum("share_pct").alias("s")).collect()
    assert all(r["s"] == pytest.approx(100.0) for r in sums)
    w = T.balance_class_weights(spark, sf001).collect()
    assert sum(r["participants"] * r["weight"] for r in w) == pytest.approx(sum(r["participants"] for r in w))


def test_exact_medians_match_percentile_on_shuffled_input(spark, sf001):
    from carespark.operators.features import exact_medians
    from carespark.schemas import NUMERIC_FIELDS
    cleaned = T.cleaned(spark, sf001).repartition(5).cache()
    got = {r["field"]: r["median"] for r in exact_medians(cleaned, list(NUMERIC_FIELDS)).collect()}
    ref = cleaned.agg(*[F.percentile(F.col(c).cast("double"), 0.5).alias(c)
                        for c in NUMERIC_FIELDS]).first().asDict()
    for c in NUMERIC_FIELDS:
        assert got[c] == pytest.approx(ref[c], abs=1e-12), c
