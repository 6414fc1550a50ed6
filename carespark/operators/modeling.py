"""Training, saving and exporting the boosted-tree dropout model with MLlib.

The saved ``PipelineModel`` has three named stages: ``ClinicalRules`` (normalization, clamping,
visit dependency and missingness flags), ``FeatureEncoder`` (the fitted imputation, scaling and
encoding statistics, kept as a JSON parameter) and MLlib's ``GBTClassificationModel``. Loading
it reproduces the whole path from current form records to probabilities, and each step can be
fetched by name with ``stage``. Classes are balanced with weights ``n / (2 x class size)``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carespark.operators import participants as P
from carespark.operators.cohort import class_weights, split_key
from carespark.operators.evaluation import quality_by, ranking_metrics
from carespark.operators.features import FeatureStats, feature_names, fit_feature_stats, with_features
from carespark.operators.ordering import global_row_number
from carespark.operators.trees import (TreeModel, load_tree_model, margin_column, prediction_expr, probability_expr,
                                       risk_bucket_expr)

THRESHOLD = 0.30
SEED = 42
#: Training rows per partition. Every tree takes several short jobs, which many small tasks would slow down.
ROWS_PER_PARTITION = 50_000
#: From this many partitions on they grow instead, up to ``MOST_ROWS`` each: every task of every job reports to the driver.
ENOUGH_PARTITIONS, MOST_ROWS = 24, 1_000_000
#: Rows that parallel fits hold together. Each keeps its own rows in memory for every tree and reads them from disk where they don't fit.
ROWS_AT_ONCE = 5_000_000
#: Rows per task of a boosted fit that runs beside others: the fits fill the cluster together, and every level of every tree is a job.
ROWS_PER_TASK = 200_000


class ClinicalRules(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Normalize form records and apply the clinical consistency rules and missingness flags.

    It fits nothing and leaves its input unchanged; absent columns are skipped.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return P.clean(P.normalize_records(dataset))


class FeatureEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Add the ``features`` vector (imputed, scaled, one-hot) from fitted statistics."""

    stats = Param(Params._dummy(), "stats", "fitted feature statistics as JSON",
                  typeConverter=TypeConverters.toString)

    def __init__(self, stats: str = "{}"):
        super().__init__()
        self._setDefault(stats="{}")
        self._set(stats=stats)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stats = FeatureStats.from_json(self.getOrDefault(self.stats))
        return with_features(dataset, stats, "_feature_array") \
            .withColumn("features", array_to_vector("_feature_array")).drop("_feature_array")


def build_pipeline(stages: list) -> Pipeline:
    """Compose steps that offer ``fit``/``transform`` into one pipeline."""
    return Pipeline(stages=list(stages))


def stage(model: PipelineModel, name: str):
    """Fetch a fitted step by its class name, e.g. ``ClinicalRules`` or ``GBTClassificationModel``."""
    for step in model.stages:
        if type(step).__name__ == name:
            return step
    raise KeyError(f"no stage named {name}")


@dataclass
class GbtParams:
    max_depth: int = 3
    num_trees: int = 50
    step_size: float = 0.1


@dataclass
class ForestParams:
    max_depth: int = 7
    num_trees: int = 100


def classifier(params: GbtParams | ForestParams):
    """The MLlib estimator for weighted rows with ``features``, ``label`` and ``weight``."""
    columns = {"featuresCol": "features", "labelCol": "label", "weightCol": "weight", "seed": SEED, "maxBins": 64}
    if isinstance(params, ForestParams):
        return RandomForestClassifier(maxDepth=params.max_depth, numTrees=params.num_trees, **columns)
    return GBTClassifier(maxDepth=params.max_depth, maxIter=params.num_trees, stepSize=params.step_size, **columns)


def weighted(train: DataFrame, label: str = "dropout") -> DataFrame:
    """Add ``weight``: n / (2 x class size) over the given rows."""
    weights = class_weights(train.select(label), label).select(label, "weight")
    return train.join(F.broadcast(weights), label)


def partitions_for(rows: int) -> int:
    """Partitions for a number of training rows; it depends on nothing else, so a model can be repeated anywhere."""
    return max(min(rows // ROWS_PER_PARTITION + 1, ENOUGH_PARTITIONS), -(-rows // MOST_ROWS))


def fits_at_once(rows: int) -> int:
    """Fits to run in parallel on ``rows`` rows each: many small ones, since a tree is mostly waiting then, but few large ones."""
    return max(3, min(12, ROWS_AT_ONCE // max(rows, 1)))


def in_few_tasks(rows: DataFrame) -> DataFrame:
    """The same rows in partitions of about ``ROWS_PER_TASK``, however many files they are read from."""
    return rows.coalesce(rows.count() // ROWS_PER_TASK + 1)


def dealt(rows: DataFrame) -> DataFrame:
    """Rows dealt and sorted by participant.

    Split points come from a seeded sample that depends on where rows lie, so the same rows give the
    same model.
    """
    return rows.repartition(partitions_for(rows.count()), "participant_id").sortWithinPartitions("participant_id")


def fit_model(train: DataFrame, params: GbtParams | ForestParams, stats: FeatureStats | None = None) -> PipelineModel:
    """Fit statistics (on ``train`` only, unless given) and the weighted classifier."""
    rules = ClinicalRules()
    stats = stats or fit_feature_stats(rules.transform(train))
    features = FeatureEncoder(stats.to_json())
    rows = dealt(weighted(train).withColumn("label", F.col("dropout").cast("double")))
    return build_pipeline([rules, features, classifier(params)]).fit(rows)


def probability_of_dropout(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply a saved or fitted pipeline: class-1 probability, class at 0.30 and risk bucket."""
    scored = model.transform(rows)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.withColumn("probability", prob).withColumns({
        "prediction": prediction_expr(F.col("probability"), THRESHOLD),
        "risk_bucket": risk_bucket_expr(F.col("probability")),
    })


def quality(scored: DataFrame) -> DataFrame:
    """rows, positives, exact ROC-AUC, and recall/precision/accuracy at 0.30."""
    pred = F.col("probability") >= THRESHOLD
    counts = scored.agg(
        F.count_if((F.col("dropout") == 1) & pred).alias("tp"),
        F.count_if((F.col("dropout") == 0) & pred).alias("fp"),
        F.count_if((F.col("dropout") == 0) & ~pred).alias("tn"),
        F.count_if((F.col("dropout") == 1) & ~pred).alias("fn")).withColumn("_k", F.lit(1))
    auc = ranking_metrics(scored.select("probability", "dropout")).withColumn("_k", F.lit(1))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return auc.join(F.broadcast(counts), "_k").select(
        F.col("labelled").alias("rows"), "positives", "roc_auc",
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fp + tn + fn > 0, (tp + tn) / (tp + fp + tn + fn)).alias("accuracy"))


def assign_folds(train: DataFrame, folds: int = 3) -> DataFrame:
    """Label-stratified fold number 0..folds-1 by a repeatable hash order of participant_id."""
    keyed = train.withColumn("_h", split_key())
    ranked = global_row_number(keyed, [F.col("dropout"), F.col("_h"), F.col("participant_id")], "_r")
    sizes = train.groupBy("dropout").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("dropout").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ranked.join(F.broadcast(sizes), "dropout")
    return joined.withColumn("fold", ((F.col("_r") - F.col("_start") - 1) % folds).cast("int")) \
        .drop("_h", "_r", "_n", "_start")


DEFAULT_GRID = [GbtParams(d, t, s) for d in (3, 5) for t in (50, 100) for s in (0.05, 0.1)]


def encode_folds(train: DataFrame, path: str, folds: int = 3) -> DataFrame:
    """Model inputs for every fold, written to ``path``: ``held`` rows are scored, the others fitted on.

    Statistics and class weights of a fold come from the rows that its models are fitted on.
    """
    cleaned = ClinicalRules().transform(assign_folds(train, folds)).select(
        *P.clean_columns(), "dropout", F.col("dropout").cast("double").alias("label"), "fold").checkpoint()

    def encode(fold: int) -> None:
        held = F.col("fold") == fold
        stats = fit_feature_stats(cleaned.where(~held))
        weights = class_weights(cleaned.where(~held).select("dropout")).select("dropout", "weight")
        encoded = with_features(cleaned, stats).withColumn("held", held)
        (dealt(encoded.join(F.broadcast(weights), "dropout", "left").select("participant_id", "dropout", "label", "weight", "features", "held"))
         .write.mode("overwrite").parquet(f"{path}/fold={fold}"))
    with ThreadPoolExecutor(max_workers=folds) as pool:
        list(pool.map(encode, range(folds)))
    return train.sparkSession.read.parquet(path)


def _held_out_scores(encoded: DataFrame, fold: int, params: GbtParams | ForestParams, sizes: list[int], path: str) -> DataFrame:
    """Fit one model on a fold and score its held rows, also by only the first trees: ``num_trees, dropout, probability``.

    Boosting adds trees one by one, so the first 50 of 100 trees are the model of 50 trees.
    """
    rows = encoded.where(F.col("fold") == fold).withColumn("vector", array_to_vector("features"))
    fitted, held = rows.where("not held"), rows.where("held")
    model = classifier(params).setFeaturesCol("vector").fit(fitted if isinstance(params, ForestParams) else in_few_tasks(fitted))
    if isinstance(params, ForestParams):
        scores = model.transform(held).select(F.lit(params.num_trees).alias("num_trees"), "dropout", vector_to_array("probability")[1].alias("probability"))
    else:
        model.write().overwrite().save(f"{path}/model")
        whole = load_tree_model(tree_nodes(encoded.sparkSession, f"{path}/model"))
        inputs = held.select("dropout", *[F.col("features")[n].alias(name) for n, name in enumerate(feature_names())])
        first = {size: TreeModel({t: nodes for t, nodes in whole.trees.items() if t < size}, whole.features) for size in sizes}
        scores = inputs.select("dropout", *[margin_column(inputs, trees).alias(f"margin{size}") for size, trees in first.items()]).select(
            "dropout", F.inline(F.array(*[F.struct(F.lit(size).alias("num_trees"), probability_expr(F.col(f"margin{size}")).alias("probability"))
                                          for size in sizes]))).select("num_trees", "dropout", "probability")
    scores.write.mode("overwrite").parquet(f"{path}/scores")
    return encoded.sparkSession.read.parquet(f"{path}/scores")


def cross_validate(train: DataFrame, work_dir: str, grid: list[GbtParams | ForestParams] = DEFAULT_GRID,
                   folds: int = 3, parallelism: int | None = None) -> list[dict]:
    """Mean and deviation of ROC-AUC and mean recall over the folds, one entry per candidate of ``grid``.

    Candidates that differ only in their number of boosted trees share one fit per fold. Fits run in
    parallel threads over one written table, as many as ``fits_at_once`` says unless ``parallelism`` is given.
    """
    encoded = encode_folds(train, f"{work_dir}/folds", folds)
    fits: dict[tuple, list[int]] = {}
    for p in grid:
        fits.setdefault((type(p).__name__, p.max_depth, getattr(p, "step_size", None)), []).append(p.num_trees)

    def run(task: tuple[int, tuple, int]) -> DataFrame:
        number, (kind, depth, step), fold = task
        sizes = fits[kind, depth, step]
        params = ForestParams(depth, max(sizes)) if step is None else GbtParams(depth, max(sizes), step)
        scores = _held_out_scores(encoded, fold, params, sizes, f"{work_dir}/fits/{number}-{fold}")
        return scores.select("*", F.lit(number).alias("fit"), F.lit(fold).alias("fold"))
    # Deep trees take longest, so they start first.
    tasks = sorted(((number, key, fold) for number, key in enumerate(fits) for fold in range(folds)), key=lambda task: -task[1][1])
    with ThreadPoolExecutor(max_workers=parallelism or fits_at_once(encoded.where("not held").count() // folds)) as pool:
        scores = reduce(DataFrame.union, pool.map(run, tasks))
    measured: dict[tuple, list] = {}
    for row in quality_by(scores, ["fit", "num_trees", "fold"], THRESHOLD).collect():
        measured.setdefault((row.fit, row.num_trees), []).append(row)
    results = []
    for p in grid:
        number = list(fits).index((type(p).__name__, p.max_depth, getattr(p, "step_size", None)))
        rows = measured.get((number, p.num_trees), [])
        aucs = [r.roc_auc for r in rows if r.roc_auc is not None]
        mean = sum(aucs) / len(aucs) if aucs else None
        results.append({
            "params": p, "folds": folds, "mean_roc_auc": mean,
            "std_roc_auc": (sum((a - mean) ** 2 for a in aucs) / len(aucs)) ** 0.5 if aucs else None,
            "mean_recall": sum(r.recall or 0.0 for r in rows) / len(rows) if rows else None})
    return results


def export_trees(spark: SparkSession, model_path: str) -> DataFrame:
    """Node table (risk_model_nodes layout) of a saved pipeline's boosted trees.

    See ``tree_nodes``.
    """
    meta = spark.read.json(f"{model_path}/metadata").select("paramMap.stageUids").first()[0]
    index, uid = next((i, u) for i, u in enumerate(meta) if u.startswith("GBTClassifier"))
    return tree_nodes(spark, f"{model_path}/stages/{index}_{uid}")


def tree_nodes(spark: SparkSession, gbt_dir: str) -> DataFrame:
    """Node table of a saved boosted-tree classifier.

    Leaves are scaled to log-odds: MLlib's probability is ``sigmoid(2 x sum(weight x leaf))``.
    Covers are the weighted training counts kept with each node.
    """
    names = F.array(*[F.lit(n) for n in feature_names()])
    data = spark.read.parquet(f"{gbt_dir}/data")
    # Tree metadata rows are (tree id, tree metadata JSON, tree weight).
    weights = spark.read.parquet(f"{gbt_dir}/treesMetadata").toDF("treeID", "metadata", "w") \
        .select("treeID", "w")
    nodes = data.join(F.broadcast(weights), "treeID").select(
        F.col("treeID").cast("int").alias("tree"), F.col("w"), "nodeData.*")
    is_split = F.col("leftChild") >= 0
    return nodes.select(
        "tree", F.col("id").cast("int").alias("node"),
        F.when(is_split, F.element_at(names, F.col("split.featureIndex") + 1)).alias("feature"),
        F.when(is_split, F.col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.when(is_split, F.col("leftChild")).cast("int").alias("left_child"),
        F.when(is_split, F.col("rightChild")).cast("int").alias("right_child"),
        F.when(~is_split, F.lit(2.0) * F.col("w") * F.col("prediction")).alias("value"),
        F.col("impurityStats")[0].alias("cover"))
