"""Node-table scoring and TreeSHAP against a hand-worked two-tree model and brute force."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carespark import schemas
from carespark.operators import trees
from carespark.plans import trial_reports as T

# Two-tree model worked out by hand; base value -0.85.
SMALL_MODEL = [
    (0, 0, "missed_appointments", 2.0, 1, 2, None, 100.0),
    (0, 1, None, None, None, None, -1.5, 60.0),
    (0, 2, "visit2_adherence_rate", 0.7, 3, 4, None, 40.0),
    (0, 3, None, None, None, None, 1.0, 30.0),
    (0, 4, None, None, None, None, -0.5, 10.0),
    (1, 0, "communication_score", 2.5, 1, 2, None, 100.0),
    (1, 1, None, None, None, None, 0.4, 40.0),
    (1, 2, None, None, None, None, -0.6, 60.0),
]
EXPECTED = [  # missed, adherence, communication -> margin, probability, bucket, shap (m, a, c)
    ((0, 0.75, 3.0), -2.1, 0.109097, "Low", (-0.625, -0.225, -0.4)),
    ((4, 0.90, 3.0), -1.1, 0.249740, "Moderate", (0.9375, -0.7875, -0.4)),
    ((4, 0.50, 2.0), 1.4, 0.802184, "High", (1.3875, 0.2625, 0.6)),
]


def _model(spark, rows=SMALL_MODEL):
    return trees.load_tree_model(spark.createDataFrame(rows, schemas.RISK_MODEL_NODES))


def _inputs(spark):
    return spark.createDataFrame(
        [(i, float(m), float(a), float(c)) for i, ((m, a, c), *_rest) in enumerate(EXPECTED)],
        "participant_id long, missed_appointments double, visit2_adherence_rate double, "
        "communication_score double")


def test_hand_worked_model(spark):
    model = _model(spark)
    scored = trees.score(_inputs(spark), model).orderBy("participant_id").collect()
    explained = trees.explain(_inputs(spark), model, ["participant_id"]).orderBy("participant_id").collect()
    order = {f: i for i, f in enumerate(model.features)}
    for (_, margin, prob, bucket, shap), s, e in zip(EXPECTED, scored, explained):
        assert s["margin"] == pytest.approx(margin) and s["probability"] == pytest.approx(prob, abs=1e-6)
        assert s["risk_bucket"] == bucket and e["margin"] == s["margin"]
        assert e["base_value"] == pytest.approx(-0.85)
        got = [e["shap"][order[f]] for f in ("missed_appointments", "visit2_adherence_rate",
                                             "communication_score")]
        assert got == pytest.approx(list(shap))


def _brute_force(model, x):
    """Shapley values of the path-dependent game by enumerating every coalition."""
    feats = model.features

    def value(tree, node_id, subset):
        node = tree[node_id]
        if node["feature"] is None:
            return node["value"]
        f = node["feature"]
        left, right = tree[node["left_child"]], tree[node["right_child"]]
        if f in subset:
            xv = x[f]
            go_left = xv is None or xv <= node["threshold"]
            return value(tree, node["left_child"] if go_left else node["right_child"], subset)
        return (left["cover"] * value(tree, node["left_child"], subset)
                + right["cover"] * value(tree, node["right_child"], subset)) / node["cover"]

    def v(subset):
        return sum(value(model.trees[t], 0, subset) for t in model.trees)

    n = len(feats)
    phi = []
    for i, f in enumerate(feats):
        others = [g for g in feats if g != f]
        total = 0.0
        for k in range(n):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                total += w * (v(set(s) | {f}) - v(set(s)))
        phi.append(total)
    return phi, v(set())


def test_matches_brute_force_with_repeated_feature(spark):
    # A made-up tree that splits twice on one feature along a path, plus NULL routing.
    rows = [
        (0, 0, "age", 40.0, 1, 2, None, 100.0),
        (0, 1, "BMI", 25.0, 3, 4, None, 55.0),
        (0, 2, "age", 60.0, 5, 6, None, 45.0),
        (0, 3, None, None, None, None, 0.3, 20.0),
        (0, 4, "age", 30.0, 7, 8, None, 35.0),
        (0, 5, None, None, None, None, -0.2, 25.0),
        (0, 6, "BMI", 30.0, 9, 10, None, 20.0),
        (0, 7, None, None, None, None, 0.1, 15.0),
        (0, 8, None, None, None, None, 0.7, 20.0),
        (0, 9, None, None, None, None, -0.4, 12.0),
        (0, 10, None, None, None, None, 0.9, 8.0),
        (1, 0, "communication_score", 3.0, 1, 2, None, 100.0),
        (1, 1, "age", 50.0, 3, 4, None, 30.0),
        (1, 2, None, None, None, None, 0.05, 70.0),
        (1, 3, None, None, None, None, -0.3, 10.0),
        (1, 4, None, None, None, None, 0.2, 20.0),
    ]
    model = _model(spark, rows)
    rng = np.random.default_rng(7)
    samples = [{"age": float(a), "BMI": None if b < 18 else float(b), "communication_score": float(c)}
               for a, b, c in zip(rng.integers(18, 90, 12), rng.integers(15, 45, 12), rng.uniform(1, 5, 12))]
    df = spark.createDataFrame([(i, s["age"], s["BMI"], s["communication_score"]) for i, s in enumerate(samples)],
                               "participant_id long, age double, BMI double, communication_score double")
    out = {r["participant_id"]: r for r in trees.explain(df, model, ["participant_id"]).collect()}
    scored = {r["participant_id"]: r["margin"] for r in trees.score(df, model).collect()}
    for i, s in enumerate(samples):
        phi, base = _brute_force(model, s)
        assert list(out[i]["shap"]) == pytest.approx(phi, abs=1e-12)
        assert out[i]["base_value"] == pytest.approx(base, abs=1e-12)
        assert out[i]["margin"] == scored[i]
        assert base + sum(phi) == pytest.approx(scored[i], abs=1e-12)


def test_cohort_additivity_and_drivers(spark, sf001):
    explained = T.score_and_explain(spark, sf001).collect()
    scored = {r["participant_id"]: r for r in T.scored(spark, sf001).collect()}
    long = T.explain_shap(spark, sf001)
    sums = {r["participant_id"]: r["s"] for r in long.groupBy("participant_id").agg(F.sum("shap_value").alias("s")).collect()}
    for r in explained:
        assert r["margin"] == scored[r["participant_id"]]["margin"]
        assert r["base_value"] + sums[r["participant_id"]] == pytest.approx(r["margin"], abs=1e-9)
        mags = [round(abs(d["shap_value"]), 9) for d in r["drivers"]]
        assert len(r["drivers"]) == 10 and mags == sorted(mags, reverse=True)


def test_explain_switch_keeps_scores(spark, sf001):
    off = T.score_and_explain(spark, sf001, explain=False)
    assert off.where(F.col("probability").isNull()).count() == 0
    assert off.where(F.col("drivers").isNotNull()).count() == 0


def test_validate_flags_broken_tables(spark):
    broken = SMALL_MODEL[:4] + [
        (0, 4, None, None, None, None, None, 10.0),         # leaf without value
        (1, 1, None, None, None, None, 0.4, 40.0),          # tree 1 has no root
        (2, 0, "shoe_size", 1.0, 1, 7, None, 10.0),         # unknown feature, missing child
        (2, 1, None, None, None, None, 0.1, 4.0),
        (2, 9, None, None, None, None, 0.1, 4.0),           # unreachable
        (3, 0, "age", 50.0, 1, 2, None, 10.0),              # covers 4 + 4 differ from 10
        (3, 1, None, None, None, None, 0.1, 4.0),
        (3, 2, None, None, None, None, 0.2, 4.0),
    ]
    from carespark.operators.model_checks import validate_node_table
    got = {(r["tree"], r["node"], r["problem"]) for r in
           validate_node_table(spark.createDataFrame(broken, schemas.RISK_MODEL_NODES)).collect()}
    assert {(0, 4, "leaf_without_value"), (1, 0, "no_root"), (2, 0, "unknown_feature"),
            (2, 0, "missing_child"), (2, 9, "unreachable"), (3, 0, "cover_mismatch")} <= got


def test_given_model_is_sound(spark, sf001):
    assert T.validate_risk_model(spark, sf001).count() == 0


def test_broken_model_fails_with_clear_message(spark):
    broken = SMALL_MODEL[:2] + [(0, 2, "visit2_adherence_rate", 0.7, 3, None, None, 40.0)] + SMALL_MODEL[3:]
    with pytest.raises(ValueError, match="tree 0 node 2 has no right_child"):
        _model(spark, broken)
