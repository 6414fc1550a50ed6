"""Boosted-tree models held as node tables: scoring and exact path-dependent TreeSHAP.

A node table has one row per node: ``tree, node, feature, threshold, left_child, right_child,
value, cover``. A row goes to ``left_child`` when its feature value is ``<= threshold`` or NULL.
The margin is the sum of the reached leaves; the probability is ``1 / (1 + exp(-margin))``.

Scoring and explanation run per Arrow batch with NumPy. The model is broadcast, while the rows
stream through partitions, so the work grows only with the rows and needs no shuffle.

TreeSHAP here uses the closed form of the path-dependent game. For a leaf with value ``v`` whose
path tests the distinct features ``F``, let ``o_j`` be 1 when the row follows every split on
``j`` along the path, and ``z_j`` the product of the cover fractions of those splits. The leaf
adds ``v * prod_{j in S} o_j * prod_{j not in S} z_j`` to ``v(S)``, a product game whose Shapley
value for ``i`` is ``v * (o_i - z_i) * sum_k w(k) * e_k`` with ``w(k) = k! (d-1-k)! / d!`` and
``e_k`` the coefficients of ``prod_{j != i} (z_j + o_j t)``. Summing over leaves and trees gives
the exact values of Lundberg, Erion and Lee (2018); the base value is ``v`` of the empty set.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_THRESHOLD = 0.30
LOW_CUT = 0.15


@dataclass
class LeafPath:
    tree: int
    value: float
    features: list[int] = field(default_factory=list)      # distinct feature indices on the path
    zero: list[float] = field(default_factory=list)        # product of cover fractions per feature
    tests: list[list[tuple[float, bool]]] = field(default_factory=list)  # (threshold, goes_left)


@dataclass
class TreeModel:
    """A tree ensemble in driver memory: node dictionaries per tree and sorted feature names."""

    trees: dict[int, dict[int, dict]]
    features: list[str]

    @property
    def node_count(self) -> int:
        return sum(len(t) for t in self.trees.values())


def load_tree_model(nodes: DataFrame) -> TreeModel:
    """Collect a node table; duplicate (tree, node) rows collapse. A model has to fit in memory to score."""
    trees: dict[int, dict[int, dict]] = {}
    for row in nodes.dropDuplicates(["tree", "node"]).collect():
        trees.setdefault(int(row["tree"]), {})[int(row["node"])] = row.asDict()
    problems = structure_problems(trees)
    if problems:
        raise ValueError(f"node table is not a sound tree model ({len(problems)} problems, first: "
                         f"{'; '.join(problems[:3])}); validate_risk_model lists them all")
    features = sorted({n["feature"] for t in trees.values() for n in t.values() if n["feature"]})
    return TreeModel(trees, features)


def structure_problems(trees: dict[int, dict[int, dict]]) -> list[str]:
    """Problems that make a collected model unusable for scoring: a missing root, a split
    without threshold or children, a child that does not exist, a leaf without a value."""
    out = []
    for t, tree in sorted(trees.items()):
        if 0 not in tree:
            out.append(f"tree {t} has no root")
        for n, node in sorted(tree.items()):
            if _is_split(node):
                if node["threshold"] is None:
                    out.append(f"tree {t} node {n} has no threshold")
                for side in ("left_child", "right_child"):
                    if node[side] is None or node[side] not in tree:
                        out.append(f"tree {t} node {n} has no {side}")
            elif node["value"] is None:
                out.append(f"tree {t} node {n} is a leaf without value")
    return out or [f"tree {t} reaches node {n} twice" for t, tree in sorted(trees.items()) for n in _reached_again(tree)]


def _reached_again(tree: dict[int, dict]) -> list[int]:
    """Nodes with more than one way from the root, as in a cycle."""
    seen, again, waiting = set(), set(), [0]
    while waiting:
        node_id = waiting.pop()
        if node_id in seen:
            again.add(node_id)
            continue
        seen.add(node_id)
        if _is_split(tree[node_id]):
            waiting += [tree[node_id]["left_child"], tree[node_id]["right_child"]]
    return sorted(again)


def _is_split(node: dict) -> bool:
    return node.get("feature") is not None


def node_arrays(model: TreeModel) -> list[tuple[np.ndarray, ...]]:
    """Per tree, in order: feature index (-1 at leaves), threshold, children and value by position; the root is first."""
    index = {f: i for i, f in enumerate(model.features)}
    out = []
    for _, tree in sorted(model.trees.items()):
        place = {n: i for i, n in enumerate(sorted(tree, key=lambda n: (n != 0, n)))}
        rows = [(index[n["feature"]], n["threshold"], place[n["left_child"]], place[n["right_child"]], 0.0)
                if _is_split(n) else (-1, 0.0, 0, 0, n["value"]) for n in map(tree.get, place)]
        feature, threshold, left, right, value = zip(*rows)
        out.append((np.array(feature), np.array(threshold, float), np.array(left), np.array(right), np.array(value, float)))
    return out


def margins(x: np.ndarray, trees: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    """Sum of the reached leaves for a batch ``x`` (rows x features, NaN = NULL), tree by tree."""
    total = np.zeros(len(x))
    for feature, threshold, left, right, value in trees:
        at = np.zeros(len(x), dtype=np.int64)
        moving = np.flatnonzero(feature[at] >= 0)
        while len(moving):
            node = at[moving]
            tested = x[moving, feature[node]]
            at[moving] = np.where(np.isnan(tested) | (tested <= threshold[node]), left[node], right[node])
            moving = moving[feature[at[moving]] >= 0]
        total = total + value[at]
    return total


def margin_column(df: DataFrame, model: TreeModel) -> Column:
    """The margin as a column of ``df``; only the model's features are sent to Python."""
    shared = df.sparkSession.sparkContext.broadcast(node_arrays(model))

    @F.pandas_udf("double")
    def margin(first: pd.Series, *features: pd.Series) -> pd.Series:
        x = np.zeros((len(first), len(features)))
        for i, values in enumerate(features):
            x[:, i] = values.to_numpy(dtype=float, na_value=np.nan)
        return pd.Series(margins(x, shared.value))

    return margin(F.lit(0), *[F.col(f).cast("double") for f in model.features])


def probability_expr(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def prediction_expr(probability: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """1 when ``probability >= threshold``; NULL stays NULL."""
    return (probability >= F.lit(threshold)).cast("int")


def risk_bucket_expr(probability: Column, low: float = LOW_CUT,
                     high: float = DEFAULT_THRESHOLD) -> Column:
    """Low below ``low``, Moderate below ``high``, else High; NULL or NaN gives NULL."""
    p = F.when(~F.isnan(probability), probability)
    return (F.when(p < low, "Low").when(p < high, "Moderate").when(p.isNotNull(), "High"))


def classify_at_threshold(df: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                          probability: str = "probability") -> DataFrame:
    """Add ``prediction`` (1 when probability >= threshold) and its label text."""
    pred = prediction_expr(F.col(probability), threshold)
    return df.withColumn("prediction", pred).withColumn(
        "prediction_label", F.when(pred == 1, "Dropout (1)").when(pred == 0, "Completer (0)"))


def risk_bucket(df: DataFrame, low: float = LOW_CUT, high: float = DEFAULT_THRESHOLD,
                probability: str = "probability") -> DataFrame:
    return df.withColumn("risk_bucket", risk_bucket_expr(F.col(probability), low, high))


def score(df: DataFrame, model: TreeModel, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``margin``, ``probability``, ``prediction`` and ``risk_bucket``."""
    missing = [f for f in model.features if f not in df.columns]
    if missing:
        raise ValueError(f"model features not in the input: {missing}")
    return with_scores(df.withColumn("margin", margin_column(df, model)), threshold)


# -- TreeSHAP ---------------------------------------------------------------------------------

def leaf_paths(model: TreeModel) -> tuple[list[LeafPath], float]:
    """Every root-to-leaf path with per-feature tests and cover fractions, and the base value."""
    index = {f: i for i, f in enumerate(model.features)}
    paths: list[LeafPath] = []
    base = 0.0
    for t in sorted(model.trees):
        tree = model.trees[t]
        stack = [(0, {}, 1.0)]
        while stack:
            node_id, tests, weight = stack.pop()
            node = tree[node_id]
            if not _is_split(node):
                value = float(node["value"])
                base += weight * value
                leaf = LeafPath(t, value)
                for feat, (zero, conds) in tests.items():
                    leaf.features.append(feat)
                    leaf.zero.append(zero)
                    leaf.tests.append(conds)
                paths.append(leaf)
                continue
            feat = index[node["feature"]]
            cover = float(node["cover"] or 0.0)
            for child_id, left in ((node["left_child"], True), (node["right_child"], False)):
                child_cover = float(tree[child_id]["cover"] or 0.0)
                frac = child_cover / cover if cover > 0 else 0.5
                zero, conds = tests.get(feat, (1.0, []))
                new_tests = dict(tests)
                new_tests[feat] = (zero * frac, conds + [(float(node["threshold"]), left)])
                stack.append((child_id, new_tests, weight * frac))
    return paths, base


def _shapley_weights(d: int) -> np.ndarray:
    return np.array([math.factorial(k) * math.factorial(d - 1 - k) / math.factorial(d)
                     for k in range(d)])


def shap_values(x: np.ndarray, paths: list[LeafPath], n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact path-dependent TreeSHAP and the margin for a batch ``x`` (rows x features, NaN = NULL).

    The margin adds one reached leaf per tree in tree order, as ``margins`` does.
    """
    n = x.shape[0]
    phi = np.zeros((n, n_features))
    margin = np.zeros(n)
    tree_sum = np.zeros(n)
    current_tree = None
    weights: dict[int, np.ndarray] = {}
    for leaf in paths:
        if leaf.tree != current_tree:
            if current_tree is not None:
                margin = margin + tree_sum
            tree_sum = np.zeros(n)
            current_tree = leaf.tree
        d = len(leaf.features)
        if d == 0:
            tree_sum = tree_sum + leaf.value
            continue
        w = weights.setdefault(d, _shapley_weights(d))
        ones = np.empty((n, d))
        for j, (feat, conds) in enumerate(zip(leaf.features, leaf.tests)):
            col = x[:, feat]
            follow = np.ones(n, dtype=bool)
            for threshold, left in conds:
                go_left = np.isnan(col) | (col <= threshold)
                follow &= go_left if left else ~go_left
            ones[:, j] = follow
        tree_sum = np.where(ones.all(axis=1), tree_sum + leaf.value, tree_sum)
        zero = np.asarray(leaf.zero)
        for i in range(d):
            poly = np.ones((n, 1))
            for j in range(d):
                if j == i:
                    continue
                nxt = np.zeros((n, poly.shape[1] + 1))
                nxt[:, :-1] += poly * zero[j]
                nxt[:, 1:] += poly * ones[:, j:j + 1]
                poly = nxt
            phi[:, leaf.features[i]] += leaf.value * (ones[:, i] - zero[i]) * (poly @ w)
    if current_tree is not None:
        margin = margin + tree_sum
    return phi, margin


def explain(df: DataFrame, model: TreeModel, keep: list[str]) -> DataFrame:
    """Append ``margin``, ``base_value`` and ``shap`` (in ``model.features`` order) to ``keep``.

    Runs per Arrow batch with NumPy on the model's input columns only; rows stay in their
    partitions. Scores derived from ``margin`` equal those of ``score``.
    """
    missing = [f for f in model.features if f not in df.columns]
    if missing:
        raise ValueError(f"model features not in the input: {missing}")
    paths, base = leaf_paths(model)
    features = list(model.features)
    bc = df.sparkSession.sparkContext.broadcast((paths, base))
    inputs = df.select(*keep, *[F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)])
    schema = T.StructType([f for f in inputs.schema.fields if f.name in keep] + [
        T.StructField("margin", T.DoubleType()),
        T.StructField("base_value", T.DoubleType()),
        T.StructField("shap", T.ArrayType(T.DoubleType()))])
    n_features = len(features)

    def run(batches):
        paths_, base_ = bc.value
        for pdf in batches:
            x = pdf[[f"_x{i}" for i in range(n_features)]].to_numpy(dtype=float, na_value=np.nan)
            phi, margin = shap_values(x, paths_, n_features)
            out = pdf[keep].copy()
            out["margin"] = margin
            out["base_value"] = base_
            out["shap"] = list(phi)
            yield out

    return inputs.mapInPandas(run, schema)


def with_scores(df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``probability``, ``prediction`` and ``risk_bucket`` from a ``margin`` column."""
    scored = df.withColumn("probability", probability_expr(F.col("margin")))
    return scored.withColumns({
        "prediction": prediction_expr(F.col("probability"), threshold),
        "risk_bucket": risk_bucket_expr(F.col("probability"), LOW_CUT, threshold),
    })


def _rounded_abs_desc(x: Column) -> Column:
    return -F.round(F.abs(x), 9)


def drivers_expr(features: list[str], k: int = 10) -> Column:
    """Top ``k`` contributions by absolute value (rounded to 9 decimals), ties by name."""
    names = F.array(*[F.lit(f) for f in features])
    pairs = F.arrays_zip(names.alias("feature"), F.col("shap").alias("shap_value"))
    keyed = F.transform(pairs, lambda p: F.struct(
        _rounded_abs_desc(p["shap_value"]).alias("k"), p["feature"].alias("feature"),
        p["shap_value"].alias("shap_value")))
    top = F.slice(F.sort_array(keyed), 1, k)
    return F.transform(top, lambda s: F.struct(
        s["feature"].alias("feature"), s["shap_value"].alias("shap_value"),
        (s["shap_value"] > 0).alias("raises_risk")))


def top_drivers(explained: DataFrame, features: list[str], k: int = 10) -> DataFrame:
    """Per participant, the ``k`` strongest contributions, one row each, rank from 1."""
    return explained.select("participant_id", F.posexplode(drivers_expr(features, k)).alias("pos", "d")) \
        .select("participant_id", (F.col("pos") + 1).alias("rank"), "d.feature", "d.shap_value",
                "d.raises_risk")


def score_changes(explained: DataFrame, features: list[str]) -> DataFrame:
    """Compare the two scored and explained forms of each participant; those with one form are left out."""
    forms = F.sort_array(F.collect_list(F.struct("submitted_at", "margin", "probability", "risk_bucket", "shap")), asc=False)
    pairs = explained.groupBy("participant_id").agg(forms.alias("forms")).where(F.size("forms") == 2) \
        .select("participant_id", F.col("forms")[0].alias("new"), F.col("forms")[1].alias("old"))
    moved = F.zip_with("new.shap", "old.shap", lambda new, old: F.round(new - old, 9))
    named = F.zip_with(F.array(*[F.lit(f) for f in features]), moved, lambda name, change: F.struct(
        (-F.abs(change)).alias("k"), name.alias("feature"), change.alias("change")))
    return pairs.select(
        "participant_id", "new.submitted_at", F.col("old.submitted_at").alias("previous_at"), F.col("old.probability").alias("previous_probability"),
        "new.probability", F.col("old.risk_bucket").alias("previous_bucket"), "new.risk_bucket",
        ((F.col("new.risk_bucket") == "High") & (F.col("old.risk_bucket") != "High")).alias("escalated"),
        F.round(F.col("new.margin") - F.col("old.margin"), 9).alias("margin_change"),
        F.transform(F.sort_array(F.filter(named, lambda c: c["change"] != 0)), lambda c: F.struct(c["feature"].alias("feature"), c["change"].alias("change")))
        .alias("changes"))


def main_driver_expr(features: list[str]) -> Column:
    """The largest positive contribution (rounded to 9 decimals, ties by name), or NULL."""
    names = F.array(*[F.lit(f) for f in features])
    pairs = F.arrays_zip(names.alias("feature"), F.col("shap").alias("shap_value"))
    positive = F.filter(pairs, lambda p: p["shap_value"] > 0)
    keyed = F.transform(positive, lambda p: F.struct(
        (-F.round(p["shap_value"], 9)).alias("k"), p["feature"].alias("feature"),
        p["shap_value"].alias("shap_value")))
    return F.get(F.sort_array(keyed), 0)


def shap_long(explained: DataFrame, features: list[str], keep: str = "participant_id") -> DataFrame:
    """One row per explained row and feature with ``shap_value``, ``raises_risk`` and the column ``keep``."""
    names = F.array(*[F.lit(f) for f in features])
    exploded = explained.select(keep, F.posexplode("shap").alias("pos", "shap_value"))
    return exploded.select(
        keep, F.element_at(names, F.col("pos") + 1).alias("feature"), "shap_value",
        (F.col("shap_value") > 0).alias("raises_risk"))
