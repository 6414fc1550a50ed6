"""Inputs that the shared tables do not contain: part-file folders, missing models, one-sided drivers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carespark.operators import revenue
from carespark.operators.model_checks import reachable_nodes
from carespark.operators.trees import main_driver_expr
from carespark.plans import claims_jobs, model_jobs, stream_jobs


def test_no_main_driver_when_nothing_raises_risk(spark):
    rows = spark.createDataFrame([(1, [-0.2, -0.1]), (2, [0.1, 0.4])], "participant_id long, shap array<double>")
    got = {r.participant_id: r.d and r.d.feature for r in
           rows.select("participant_id", main_driver_expr(["age", "BMI"]).alias("d")).collect()}
    assert got == {1: None, 2: "BMI"}


def test_scoring_with_a_missing_model_fails(spark, sf0001, workdir):
    with pytest.raises(FileNotFoundError):
        model_jobs.score_with_saved_model(spark, sf0001, home=f"{workdir}/nowhere")


def test_nodes_below_any_depth_are_reachable(spark):
    """A made-up chain of splits that ends in a cycle."""
    rows = [(0, i, i + 1, None) for i in range(600)] + [(0, 600, 3, None), (0, 900, None, None)]
    nodes = spark.createDataFrame(rows, "tree int, node int, left_child int, right_child int")
    assert {r.node for r in reachable_nodes(nodes).collect()} == set(range(601))


def test_days_quantile_is_the_nearest_day(spark):
    days = [1] * 50 + [2] * 39 + [3] * 2 + [9] * 9
    rows = spark.createDataFrame([("A", d) for d in days] + [(None, 4)], "payer_type string, d int").select(
        "payer_type", F.lit("2025-01-01").cast("date").alias("service_date"),
        F.date_add(F.lit("2025-01-01").cast("date"), F.col("d")).alias("resolved_date"))
    got = {r.payer_type: tuple(r)[1:] for r in revenue.approx_days_to_resolve_quantiles(rows).collect()}
    assert got == {"A": (100, 1, 2, 9), None: (1, 4, 4, 4)}


def test_stream_reads_a_table_of_part_files(spark, sf0001, workdir):
    spark.read.parquet(f"{sf0001}/claims.parquet").repartition(3).write.parquet(f"{workdir}/claims.parquet")
    for root in (sf0001, workdir):
        streamed = stream_jobs.claims_stream_upsert(spark, root).select("claim_id", "updated_at")
        current = claims_jobs.claims_current_upsert(spark, root).select("claim_id", "updated_at")
        assert streamed.count() == current.count() > 0 and streamed.exceptAll(current).isEmpty()


def test_totals_stay_when_nothing_is_left(spark, sf0001):
    from carespark.operators import evaluation, revenue
    from carespark.plans import revenue_reports
    none = revenue_reports.reporting(spark, sf0001).where("false")
    assert [(r.level, r.claims) for r in revenue.department_performance(none).collect()] == [("total", 0)]
    assert [(r.payer_type, r.billed) for r in revenue.collection_opportunity(none).collect()] == [("ALL", None)]
    total = revenue.denials_by_reason_and_payer(none).collect()
    assert [(r.all_reasons, r.all_payers, r.denials) for r in total] == [(True, True, 0)]
    scored = spark.createDataFrame([], "trial_phase string, probability double, dropout int")
    assert [(r.trial_phase, r.labelled, r.recall) for r in evaluation.confusion_metrics(scored).collect()] == [("ALL", 0, None)]
    sweep = evaluation.threshold_sweep(scored).collect()
    assert len(sweep) == 19 and {(r.tp, r.fp, r.tn, r.fn, r.chosen) for r in sweep} == {(0, 0, 0, 0, False)}


def test_deep_tree_scores(spark):
    from carespark import schemas
    from carespark.operators import trees
    # A made-up chain of 600 splits: a row leaves it at the first threshold that its age reaches.
    rows = [(0, 2 * n, "age", float(n), 2 * n + 1, 2 * n + 2, None, 1200.0 - n) for n in range(600)]
    rows += [(0, 2 * n + 1, None, None, None, None, float(n), 1.0) for n in range(600)]
    rows += [(0, 1200, None, None, None, None, -1.0, 600.0)]
    model = trees.load_tree_model(spark.createDataFrame(rows, schemas.RISK_MODEL_NODES))
    people = spark.createDataFrame([(1, 597.5), (2, None), (3, 9999.0)], "participant_id long, age double")
    assert {r.participant_id: r.margin for r in trees.score(people, model).collect()} == {1: 598.0, 2: 0.0, 3: -1.0}
