"""Dropout-model jobs: feature statistics, training, tuning, saved-model scoring and export.

A trained model lives in a home folder with three parts: ``model`` (the saved pipeline),
``split`` (the train/test assignment it was trained with) and ``quality`` (train and hold-out
metrics). Jobs that need the model load it once; when no home is given they use one under the
shared checkpoint folder keyed by the input location, training it first if it is not there.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.config import scratch_path, shared_dir
from carespark.operators import features as FT
from carespark.operators import modeling as M
from carespark.operators import participants as P
from carespark.operators import trees
from carespark.operators.cohort import labelled_participants, stratified_split
from carespark.operators.evaluation import quality_by
from carespark.sources.sinks import write_table
from carespark.sources.tables import read_enrollments, read_participant_records, read_risk_model_nodes


# Saved-model layout; a new layout gets a new default folder instead of reading old models.
MODEL_LAYOUT = "v2"


def default_home(spark: SparkSession, root: str) -> str:
    """Where models of these tables go by default; changed files get another folder, so no old model is reused."""
    digest = hashlib.sha1(root.encode())
    for table in (read_participant_records(spark, root), read_enrollments(spark, root)):
        files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        digest.update(str(files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()).encode())
    digest = digest.hexdigest()[:12]
    return f"{shared_dir(spark)}/carespark/dropout_model_{MODEL_LAYOUT}/{digest}"


def current_records(spark, root) -> DataFrame:
    return P.current_records(read_participant_records(spark, root))


def training_rows(spark, root) -> DataFrame:
    """Current records of labelled participants with their split."""
    labelled = labelled_participants(read_enrollments(spark, root), read_participant_records(spark, root))
    split = stratified_split(labelled)
    return current_records(spark, root).join(split, "participant_id")


def impute_missing(spark, root):
    stats = FT.fit_feature_stats(P.cleaned_participants(read_participant_records(spark, root)))
    return FT.imputation_table(stats, spark)


def build_feature_table(spark, root, stats_out=None):
    """Feature vector per participant. The fitted statistics are written to ``stats_out`` (a
    fresh shared folder by default) so later rows can be encoded the same way with
    ``load_feature_stats``."""
    cleaned = P.cleaned_participants(read_participant_records(spark, root))
    stats = FT.fit_feature_stats(cleaned)
    stats_out = stats_out or scratch_path(spark, "feature_stats")
    spark.createDataFrame([(stats.to_json(),)], "stats string").coalesce(1) \
        .write.mode("overwrite").json(stats_out)
    return FT.with_features(cleaned, stats).select("participant_id", "features")


def load_feature_stats(spark: SparkSession, path: str) -> FT.FeatureStats:
    """Statistics written by ``build_feature_table``."""
    return FT.FeatureStats.from_json(spark.read.schema("stats string").json(path).first()["stats"])


def load_saved_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline; a missing path and an unreadable model fail differently."""
    try:
        spark.read.text(f"{path}/metadata").limit(1).collect()
    except AnalysisException as err:
        raise FileNotFoundError(f"no saved dropout model at {path}") from err
    try:
        return PipelineModel.load(path)
    except Exception as err:
        raise RuntimeError(f"the model at {path} cannot be read: {err}") from err


def train(spark: SparkSession, root: str, home: str, params: M.GbtParams | None = None) -> DataFrame:
    """Train on the train part, save model, split and quality under ``home``."""
    rows = training_rows(spark, root).cache()
    write_table(rows.select("participant_id", "dropout", "split"), f"{home}/split")
    model = M.fit_model(rows.where(F.col("split") == "train"), params or M.GbtParams())
    model.write().overwrite().save(f"{home}/model")
    scored = M.probability_of_dropout(model, rows)
    parts = [M.quality(scored.where(F.col("split") == s)).withColumn("split", F.lit(s))
             for s in ("train", "test")]
    result = parts[0].unionByName(parts[1]).select(
        "split", F.col("rows").cast("long"), F.col("positives").cast("long"), "roc_auc",
        "recall", "precision", "accuracy")
    write_table(result, f"{home}/quality")
    rows.unpersist()
    return spark.read.parquet(f"{home}/quality")


def ensure_model(spark: SparkSession, root: str, home: str | None = None) -> str:
    """The folder of a trained model. A named folder must hold one; the default one is filled if empty."""
    named, home = home is not None, home or default_home(spark, root)
    try:
        spark.read.parquet(f"{home}/quality").limit(1).collect()
    except AnalysisException as err:
        if named:
            raise FileNotFoundError(f"no trained dropout model in {home}") from err
        train(spark, root, home)
    return home


def train_dropout_model(spark, root, home=None):
    return train(spark, root, home or default_home(spark, root))


def tune_dropout_model(spark, root, home=None, grid=None):
    """Cross-validate candidates on the train part, refit the best on it and save it.

    Equal candidates are decided by fewer trees, then smaller depth, then smaller step.
    """
    home = home or default_home(spark, root) + "_tuned"
    train_rows = training_rows(spark, root).where(F.col("split") == "train").checkpoint()
    results = M.cross_validate(train_rows, f"{home}/cv", grid or M.DEFAULT_GRID)
    best = min(results, key=lambda r: (-round(r["mean_roc_auc"] or 0.0, 12), r["params"].num_trees, r["params"].max_depth, r["params"].step_size))
    M.fit_model(train_rows, best["params"]).write().overwrite().save(f"{home}/model")
    return spark.createDataFrame(
        [(p.max_depth, p.num_trees, float(p.step_size), r["folds"], r["mean_roc_auc"], r["std_roc_auc"], r["mean_recall"], r is best)
         for r in results for p in (r["params"],)],
        "max_depth int, num_trees int, step_size double, folds int, mean_roc_auc double, std_roc_auc double, mean_recall double, best boolean")


def compare_dropout_classifiers(spark, root, home=None, boosted=None, forest=None):
    """Cross-validate boosted trees and a random forest on the train part, test both, and save the better one.

    Only the folds of the train part decide; equal values go to the boosted trees.
    """
    home = home or default_home(spark, root) + "_compared"
    rows = training_rows(spark, root).checkpoint()
    train_rows, test_rows = (rows.where(F.col("split") == part) for part in ("train", "test"))
    learners = {"boosted_trees": boosted or M.GbtParams(), "random_forest": forest or M.ForestParams()}
    checked = dict(zip(learners, M.cross_validate(train_rows, f"{home}/cv", list(learners.values())), strict=True))
    selected = max(learners, key=lambda name: round(checked[name]["mean_roc_auc"] or 0.0, 12))
    scored = []
    for name, params in learners.items():
        model = M.fit_model(train_rows, params)
        if name == selected:
            model.write().overwrite().save(f"{home}/model")
        scored.append(M.probability_of_dropout(model, test_rows).select(F.lit(name).alias("algorithm"), "dropout", "probability"))
    tested = quality_by(scored[0].union(scored[1]), ["algorithm"], M.THRESHOLD)
    folds = spark.createDataFrame([(name, r["mean_roc_auc"], name == selected) for name, r in checked.items()],
                                  "algorithm string, cv_roc_auc double, selected boolean")
    return folds.join(tested, "algorithm", "left").select(
        "algorithm", F.lit(train_rows.count()).cast("long").alias("train_rows"), F.coalesce("rows", F.lit(0)).cast("long").alias("test_rows"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("test_positives"), "cv_roc_auc", "roc_auc", "recall", "precision", "accuracy", "selected")


def quarterly_retraining_backtest(spark, root, home=None, lag=180, params=None, parallelism=8):
    """Replay quarterly retraining: each quarter's participants are scored by a model that knew only earlier ones.

    A quarter's model learns from participants enrolled at least ``lag`` days before it begins, since
    later outcomes were not known yet; so do all its fill values, scales and class weights. The model of
    the latest quarter that has one is saved. ``given_roc_auc`` ranks the same participants by the node table of ``root``.
    """
    home = home or default_home(spark, root) + "_backtest"
    enrollments = read_enrollments(spark, root)
    rows = (current_records(spark, root).join(enrollments.where(F.col("dropout").isNotNull()).select("participant_id", "dropout", "enrolled_on"), "participant_id")
            .withColumn("quarter_start", F.trunc("enrolled_on", "quarter")).checkpoint())
    # A count per enrollment day tells the size of every training set.
    per_day = rows.groupBy("enrolled_on", "quarter_start").agg(F.count("*").alias("n"), F.sum("dropout").alias("dropouts")).collect()
    quarters = sorted({r.quarter_start for r in per_day})
    known = {q: [r for r in per_day if r.enrolled_on <= q - timedelta(lag)] for q in quarters}
    sizes = {q: sum(r.n for r in days) for q, days in known.items()}
    trained = [q for q in quarters if 0 < sum(r.dropouts for r in known[q]) < sizes[q]]

    def replay(quarter: date) -> DataFrame:
        model = M.fit_model(rows.where(F.col("enrolled_on") <= F.lit(quarter - timedelta(lag))), params or M.GbtParams())
        if quarter == trained[-1]:
            model.write().overwrite().save(f"{home}/model")
        path = f"{home}/scores/{quarter}"
        write_table(M.probability_of_dropout(model, rows.where(F.col("quarter_start") == F.lit(quarter)))
                    .select(F.lit("new").alias("model"), "quarter_start", "dropout", "probability"), path)
        return spark.read.parquet(path)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = list(pool.map(replay, trained))
    given = trees.score(P.clean(rows), trees.load_tree_model(read_risk_model_nodes(spark, root))).select(
        F.lit("given").alias("model"), "quarter_start", "dropout", F.round("probability", 9).alias("probability"))
    quality = quality_by(reduce(DataFrame.union, scores, given), ["model", "quarter_start"], M.THRESHOLD)
    mine = lambda name, column: F.max(F.when(F.col("model") == name, F.col(column)))
    learned = spark.createDataFrame([(q, sizes[q]) for q in quarters], "quarter_start date, train_rows long")
    return (quality.groupBy("quarter_start").agg(
        mine("given", "rows").alias("scored_rows"), mine("given", "positives").alias("positives"),
        *[mine("new", c).alias(c) for c in ("roc_auc", "recall", "precision")], mine("given", "roc_auc").alias("given_roc_auc"))
        .join(learned, "quarter_start").select("quarter_start", "train_rows", "scored_rows", "positives", "roc_auc", "recall", "precision", "given_roc_auc"))


def score_with_saved_model(spark, root, home=None, out=None):
    """Score every current record with the saved model; write and return the scores."""
    home = ensure_model(spark, root, home)
    model = load_saved_model(spark, f"{home}/model")
    scored = M.probability_of_dropout(model, current_records(spark, root)).select(
        "participant_id", "probability", "prediction", "risk_bucket")
    path = write_table(scored, out or f"{home}/scores")
    return spark.read.parquet(path)


def export_trained_trees(spark, root, home=None):
    home = ensure_model(spark, root, home)
    return M.export_trees(spark, f"{home}/model")


def explain_trained_model(spark, root, home=None):
    """Exact path-dependent TreeSHAP of the saved model's trees, per participant and feature."""
    home = ensure_model(spark, root, home)
    model = load_saved_model(spark, f"{home}/model")
    tree_model = trees.load_tree_model(M.export_trees(spark, f"{home}/model"))
    names = FT.feature_names()
    scored = M.probability_of_dropout(model, current_records(spark, root))
    arr = vector_to_array(F.col("features"))
    inputs = scored.select("participant_id", "probability",
                           *[arr[i].alias(n) for i, n in enumerate(names)])
    explained = trees.explain(inputs, tree_model, keep=["participant_id", "probability"])
    lookup = F.map_from_arrays(F.array(*[F.lit(f) for f in tree_model.features]), F.col("shap"))
    p = F.col("probability")
    return explained.select(
        "participant_id", F.explode(F.array(*[F.lit(n) for n in names])).alias("feature"),
        "base_value", "probability", lookup.alias("_m")).select(
        "participant_id", "feature",
        F.coalesce(F.element_at("_m", F.col("feature")), F.lit(0.0)).alias("shap_value"),
        "base_value", F.log(p / (F.lit(1.0) - p)).alias("margin"), "probability")


# -- reference SQL (DuckDB) -------------------------------------------------------------------

def _impute_sql() -> str:
    from carespark.plans.trial_reports import CLEANED_SQL, _FORM_FIELDS
    parts = []
    for f in _FORM_FIELDS:
        if f in ("sex", "race"):
            parts.append(
                f"SELECT '{f}' AS field, 'mode' AS statistic, NULL::DOUBLE AS numeric_value, "
                f"(SELECT {f} FROM cleaned WHERE {f} IS NOT NULL GROUP BY {f} ORDER BY count(*) DESC, {f} LIMIT 1) "
                f"AS text_value, (SELECT count({f}) FROM cleaned) AS non_null")
        else:
            parts.append(
                f"SELECT '{f}' AS field, 'median' AS statistic, "
                f"(SELECT median({f}::DOUBLE) FROM cleaned) AS numeric_value, NULL::VARCHAR AS text_value, "
                f"(SELECT count({f}) FROM cleaned) AS non_null")
    return CLEANED_SQL + " UNION ALL ".join(parts)


IMPUTE_MISSING_SQL = _impute_sql()
