"""Structural checks of a tree-model node table before it is used for scoring or explanation."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.operators.participants import FLAG_COLUMNS
from carespark.schemas import NUMERIC_FIELDS

# Features a node may split on: the numeric form fields and the missingness flags.
KNOWN_FEATURES = tuple(NUMERIC_FIELDS) + FLAG_COLUMNS


def _problem(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.col("tree").cast("int"), F.col("node").cast("int"),
                     F.lit(name).alias("problem"))


def reachable_nodes(nodes: DataFrame) -> DataFrame:
    """(tree, node) pairs reachable from node 0 by following child links; each tree is walked once."""
    def walk(tree: pd.DataFrame) -> pd.DataFrame:
        links: dict[int, list[int]] = {}
        for node, *children in tree[["node", "left_child", "right_child"]].itertuples(index=False):
            links.setdefault(int(node), []).extend(int(c) for c in children if pd.notna(c))
        seen, waiting = set(), [0]
        while waiting:
            node = waiting.pop()
            if node in links and node not in seen:
                seen.add(node)
                waiting += links[node]
        return pd.DataFrame({"tree": tree["tree"].iloc[0], "node": sorted(seen)})
    return (nodes.select("tree", "node", "left_child", "right_child")
            .groupBy("tree").applyInPandas(walk, "tree int, node int"))


def validate_node_table(nodes: DataFrame) -> DataFrame:
    """One row per (tree, node, problem); empty when the table is sound."""
    n = nodes.alias("n")
    pairs = nodes.select("tree", "node").distinct()
    trees = nodes.select("tree").distinct()

    no_root = trees.join(pairs.where(F.col("node") == 0), "tree", "left_anti") \
        .withColumn("node", F.lit(0))
    duplicate = nodes.groupBy("tree", "node").count().where(F.col("count") > 1)
    split = F.col("feature").isNotNull()
    incomplete = nodes.where(split & (F.col("threshold").isNull() | F.col("left_child").isNull()
                                      | F.col("right_child").isNull()))
    leaf_no_value = nodes.where(~split & F.col("value").isNull())

    child_refs = nodes.select("tree", "node", F.explode(F.array("left_child", "right_child")).alias("child")) \
        .where(F.col("child").isNotNull())
    missing_child = child_refs.join(
        pairs.withColumnRenamed("node", "child"), ["tree", "child"], "left_anti").select("tree", "node")
    unreachable = pairs.join(reachable_nodes(nodes), ["tree", "node"], "left_anti")

    covers = nodes.groupBy("tree", "node").agg(F.first("cover").alias("cover"))
    left = covers.select("tree", F.col("node").alias("left_child"), F.col("cover").alias("_lc"))
    right = covers.select("tree", F.col("node").alias("right_child"), F.col("cover").alias("_rc"))
    sums = n.where(split).join(left, ["tree", "left_child"]).join(right, ["tree", "right_child"])
    mismatch = sums.where(F.abs(F.col("cover") - (F.col("_lc") + F.col("_rc")))
                          > F.lit(1e-9) * F.abs(F.col("cover")))
    unknown = nodes.where(split & ~F.col("feature").isin(*KNOWN_FEATURES))

    parts = [
        _problem(no_root, "no_root"), _problem(duplicate, "duplicate_node"),
        _problem(incomplete, "incomplete_split"), _problem(leaf_no_value, "leaf_without_value"),
        _problem(missing_child, "missing_child"), _problem(unreachable, "unreachable"),
        _problem(mismatch, "cover_mismatch"), _problem(unknown, "unknown_feature"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
