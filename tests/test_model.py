"""Trained model: save and load give equal scores, exported trees explain the saved model."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from carespark.operators import modeling as M
from carespark.operators.denial_model import first_submissions
from carespark.operators.evaluation import quality_by, ranking_metrics
from carespark.plans import denial_jobs, record_scoring
from carespark.plans import model_jobs as ml
from carespark.sources.tables import read_claims


def scores(model, rows):
    return M.probability_of_dropout(model, rows).select("participant_id", "probability")


@pytest.fixture(scope="module")
def home(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    ml.train(spark, sf001, path, M.GbtParams(3, 20, 0.1))
    return path


def test_quality_rows(spark, home):
    q = {r["split"]: r for r in spark.read.parquet(f"{home}/quality").collect()}
    assert set(q) == {"train", "test"}
    assert q["test"]["roc_auc"] > 0.6


def test_saved_model_scores_equal_fitted(spark, sf001, workdir):
    rows = ml.current_records(spark, sf001)
    fitted = M.fit_model(ml.training_rows(spark, sf001), M.GbtParams(2, 3, 0.1))
    fitted.write().save(f"{workdir}/model")
    a, b = scores(fitted, rows), scores(ml.load_saved_model(spark, f"{workdir}/model"), rows.repartition(3))
    assert a.exceptAll(b).count() == 0
    assert a.where(F.col("probability").isNull()).count() == 0


def test_reshuffled_rows_train_the_same_model(spark, sf001):
    # Above 10,000 rows split points come from a sample.
    rows = ml.training_rows(spark, os.path.join(os.path.dirname(sf001), "sf0.1")).cache()
    assert rows.count() > 10_000
    first, second = (
        M.probability_of_dropout(M.fit_model(rows.repartition(n), M.GbtParams(3, 3, 0.1)), rows)
        .select("participant_id", F.col("probability").alias(f"p{n}")) for n in (3, 7))
    worst = first.join(second, "participant_id").select(F.max(F.abs(F.col("p3") - F.col("p7")))).first()[0]
    rows.unpersist()
    assert worst < 1e-9


def test_missing_model_path_is_a_clear_error(spark, home):
    with pytest.raises(FileNotFoundError):
        ml.load_saved_model(spark, f"{home}/no_such_model")


def test_trained_tree_shap_is_additive(spark, sf001, home):
    ex = ml.explain_trained_model(spark, sf001, home)
    per = ex.groupBy("participant_id").agg(
        F.first("base_value").alias("b"), F.sum("shap_value").alias("s"), F.first("margin").alias("m"))
    worst = per.select(F.max(F.abs(F.col("b") + F.col("s") - F.col("m")))).first()[0]
    assert worst < 1e-6
    assert ex.select("feature").distinct().count() == 27


def test_stages_fetched_by_name(spark, home):
    model = ml.load_saved_model(spark, f"{home}/model")
    assert type(M.stage(model, "ClinicalRules")).__name__ == "ClinicalRules"
    assert M.stage(model, "GBTClassificationModel").getNumTrees == 20


def test_feature_stats_are_kept_and_reusable(spark, sf001, workdir):
    from carespark.operators import features as FT
    from carespark.operators import participants as P
    path = f"{workdir}/stats"
    table = ml.build_feature_table(spark, sf001, stats_out=path)
    stats = ml.load_feature_stats(spark, path)
    cleaned = P.cleaned_participants(ml.read_participant_records(spark, sf001))
    again = FT.with_features(cleaned, stats).select("participant_id", "features")
    assert table.exceptAll(again).count() == 0
    assert len(table.first()["features"]) == 27


def test_records_are_explained_by_a_saved_model(spark, sf001, home):
    """The same probabilities as the pipeline itself, and contributions that add up."""
    current = ml.current_records(spark, sf001)
    rows = {r.participant_id: r for r in record_scoring.score_and_explain_records(spark, sf001, current, home=home, k=27).collect()}
    whole = M.probability_of_dropout(ml.load_saved_model(spark, f"{home}/model"), current).select("participant_id", "probability").collect()
    assert len(rows) == len(whole) and all(abs(rows[r.participant_id].probability - r.probability) < 1e-9 for r in whole)
    assert all(abs(r.base_value + sum(d.shap_value for d in r.drivers) - r.margin) < 1e-9 for r in rows.values())


def test_quality_of_groups_matches_that_of_each(spark):
    rows = [(g, (n * 7 % 11) / 10, int((n * n + g) % 3 == 0)) for g in range(3) for n in range(30)] + [(9, 0.5, 1)]
    df = spark.createDataFrame(rows, "g int, probability double, dropout int")
    for row in quality_by(df, ["g"]).collect():
        alone = ranking_metrics(df.where(F.col("g") == row.g)).first()
        assert (row.rows, row.positives) == (alone.labelled, alone.positives)
        assert row.roc_auc == (None if row.g == 9 else pytest.approx(alone.roc_auc))


def test_shared_fits_equal_separate_ones(spark, sf001, workdir):
    """Four trees taken from a fit of eight score as a fit of four does, and the best candidate is saved."""
    train = ml.training_rows(spark, sf001).where("split = 'train'").checkpoint()
    grid = [M.GbtParams(2, 4, 0.1), M.GbtParams(2, 8, 0.1), M.ForestParams(3, 5)]
    together = M.cross_validate(train, f"{workdir}/a", grid, folds=2)
    alone = M.cross_validate(train, f"{workdir}/b", grid[:1], folds=2)
    assert together[0]["mean_roc_auc"] == pytest.approx(alone[0]["mean_roc_auc"], abs=1e-12)
    assert all(r["mean_roc_auc"] > 0.5 for r in together)
    rows = ml.tune_dropout_model(spark, sf001, home=f"{workdir}/tuned", grid=grid[:2]).collect()
    assert [r.num_trees for r in rows] == [4, 8] and sum(r.best for r in rows) == 1
    best = next(r for r in rows if r.best)
    assert M.stage(ml.load_saved_model(spark, f"{workdir}/tuned/model"), "GBTClassificationModel").getNumTrees == best.num_trees


def test_better_classifier_is_saved(spark, sf001, workdir):
    rows = ml.compare_dropout_classifiers(spark, sf001, home=workdir, boosted=M.GbtParams(2, 3, 0.1), forest=M.ForestParams(4, 20)).collect()
    chosen = [r for r in rows if r.selected]
    assert {r.algorithm for r in rows} == {"boosted_trees", "random_forest"} and len(chosen) == 1
    assert chosen[0].cv_roc_auc == max(r.cv_roc_auc for r in rows) and all(r.roc_auc > 0.55 for r in rows)
    kind = {"boosted_trees": "GBTClassificationModel", "random_forest": "RandomForestClassificationModel"}[chosen[0].algorithm]
    assert M.stage(ml.load_saved_model(spark, f"{workdir}/model"), kind)


def test_backtest_knows_no_later_participants(spark, sf001, workdir):
    """Rewriting everyone enrolled from April 2025 on changes no result of the quarters before."""
    records, enrollments = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("participant_records", "enrollments"))
    late = F.col("enrolled_on") >= "2025-04-01"
    changed = records.join(enrollments.select("participant_id", "enrolled_on"), "participant_id", "left")
    (changed.withColumn("age", F.when(late, 20).otherwise(F.col("age"))).withColumn("sex", F.when(late, "Female").otherwise(F.col("sex")))
     .select(records.columns).write.parquet(f"{workdir}/participant_records.parquet"))
    enrollments.withColumn("dropout", F.when(late, 1 - F.col("dropout")).otherwise(F.col("dropout"))).write.parquet(f"{workdir}/enrollments.parquet")
    spark.read.parquet(f"{sf001}/risk_model_nodes.parquet").write.parquet(f"{workdir}/risk_model_nodes.parquet")
    before, after = ({r.quarter_start: r for r in ml.quarterly_retraining_backtest(spark, root, f"{workdir}/{n}", params=M.GbtParams(2, 3, 0.1)).collect()}
                     for n, root in enumerate((sf001, workdir)))
    early = [q for q in before if str(q) < "2025-04-01"]
    assert len(early) == 5 and any(before[q].roc_auc for q in early)
    assert all(before[q] == after[q] for q in early) and before != after
    assert ml.load_saved_model(spark, f"{workdir}/0/model")


def test_denial_risk_uses_the_first_version_only(spark, sf001, workdir):
    rows = denial_jobs.predict_claim_denials(spark, sf001, home=workdir)
    first = first_submissions(read_claims(spark, sf001)).select("claim_id", F.col("billed_amount").alias("b"), F.col("decided_at").alias("d"), "submitted_at")
    joined = rows.join(first, "claim_id").collect()
    assert len(joined) == rows.count() and {r.part for r in joined} == {"pending", "holdout"}
    assert all((r.part == "pending") == (r.d is None) == (r.denied is None) and r.billed_amount == r.b for r in joined)
    assert all(0 < r.probability < 1 and r.expected_denied == pytest.approx(r.probability * float(r.billed_amount)) for r in joined)
    assert ml.load_saved_model(spark, f"{workdir}/model")


def test_denials_without_history(spark, sf001, workdir):
    rows = denial_jobs.predict_claim_denials(spark, sf001, home=workdir, split="2000-01-01 00:00:00+00:00").collect()
    assert rows and all(r.probability is None and r.expected_denied is None for r in rows)


def test_changed_tables_get_another_default_model(spark, workdir, sf0001):
    for name in ("participant_records", "enrollments"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{workdir}/{name}.parquet")
    first = ml.default_home(spark, workdir)
    assert first == ml.default_home(spark, workdir)
    spark.read.parquet(f"{sf0001}/enrollments.parquet").limit(1).write.mode("append").parquet(f"{workdir}/enrollments.parquet")
    assert first != ml.default_home(spark, workdir)


def test_large_training_sets_get_larger_partitions():
    assert [M.partitions_for(rows) for rows in (0, 60_000, 1_000_000, 9_000_000, 100_000_000)] == [1, 2, 21, 24, 100]


def test_large_fits_run_few_at_once():
    assert [M.fits_at_once(rows) for rows in (0, 100_000, 500_000, 7_000_000)] == [12, 12, 10, 3]


def test_parallel_boosted_fits_run_in_few_tasks(spark, monkeypatch):
    """Rows in twelve small partitions are fitted in as many tasks as their number asks for, and none is lost."""
    rows = spark.range(1_200).repartition(12)
    assert M.in_few_tasks(rows).rdd.getNumPartitions() == 1
    monkeypatch.setattr(M, "ROWS_PER_TASK", 500)
    few = M.in_few_tasks(rows)
    assert few.rdd.getNumPartitions() == 3 and few.agg(F.count_distinct("id")).first()[0] == 1_200
