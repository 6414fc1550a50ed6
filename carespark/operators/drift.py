"""How far the inputs and scores of recent form submissions have moved from an earlier baseline.

Every measure is first counted per value, which combines map-side. The largest distance between two
distributions then comes from running counts over those values, spread over tasks by value range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.functions.metrics import pct
from carespark.operators.ordering import running_sums

GROUP = ("source", "form_version")


def _value_counts(rows: DataFrame, is_current: Column, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """Per measure and value: rows of the baseline, and of each group of current rows."""
    entries = [F.struct(F.lit(c).alias("measure"), F.lit(c in categories).alias("named"),
                        (F.lit(None) if c in categories else F.col(c)).cast("double").alias("number"),
                        (F.col(c) if c in categories else F.lit(None)).cast("string").alias("name")) for c in (*numbers, *categories)]
    group = F.when(is_current, F.struct(*GROUP))
    return (rows.select(group.alias("group"), F.inline(F.array(*entries)))
            .groupBy("measure", "named", "number", "name", "group").agg(F.count(F.lit(1)).alias("n")))


def drift(rows: DataFrame, is_current: Column, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """Per group of current rows (source and form version) and measure: missing values, means and ``shift``.

    ``shift`` (0 to 1) is the largest difference in the share of values up to any number, and for
    ``categories`` half the summed difference in the share of each value. Rows with ``is_current`` false
    form one baseline for all groups. What needs an empty side is NULL.
    """
    counts = _value_counts(rows, is_current, numbers, categories)
    known = F.coalesce(F.col("number").isNotNull() | F.col("name").isNotNull(), F.lit(False))
    baseline = F.coalesce(F.sum(F.when(F.col("group").isNull(), F.col("n"))), F.lit(0))
    groups = F.filter(F.collect_list(F.struct("group", "n")), lambda e: e["group"].isNotNull())
    values = (counts.groupBy("measure", "named", "number", "name").agg(baseline.alias("base"), groups.alias("groups"))
              .withColumn("known", known.cast("long")).withColumn("known_base", F.col("base") * F.col("known")))
    summed = running_sums(values, [F.col("measure"), F.col("number"), F.col("name")], ["known_base"])

    # Totals have a row per measure, and per measure and group.
    base = summed.groupBy("measure").agg(
        F.sum("base").alias("base_rows"), F.sum("known_base").alias("base_known"), F.min(F.col("cum_known_base") - F.col("known_base")).alias("base_start"),
        F.sum(F.col("number") * F.col("base")).alias("base_sum"))
    current = summed.select("*", F.inline("groups")).drop("groups").withColumn("mine", F.col("n") * F.col("known"))
    order = [F.col("measure"), F.col("group"), F.col("number"), F.col("name")]
    placed = running_sums(current, order, ["mine"])
    totals = placed.groupBy("measure", "group").agg(
        F.sum("n").alias("submissions"), F.sum("mine").alias("mine_known"), F.min(F.col("cum_mine") - F.col("mine")).alias("mine_start"),
        F.sum(F.col("number") * F.col("n")).alias("mine_sum"))
    both = placed.join(totals.join(base, "measure"), ["measure", "group"])

    # Between two values of the group only the baseline's share grows, so the ends of each gap suffice.
    upto = (F.col("cum_mine") - F.col("mine_start")) / F.col("mine_known")
    base_upto = (F.col("cum_known_base") - F.col("base_start")) / F.col("base_known")
    share, base_share = F.col("mine") / F.col("mine_known"), F.col("known_base") / F.col("base_known")
    apart = F.greatest(F.abs(upto - base_upto), F.abs(upto - share - (base_upto - base_share)))
    sides = F.when((F.col("known") == 1) & (F.col("base_known") > 0), F.struct(
        apart.alias("apart"), F.abs(share - base_share).alias("differs"), base_share.alias("shared")))
    keys = ["measure", "group", "named", "submissions", "mine_known", "mine_sum", "base_rows", "base_known", "base_sum"]
    found = both.withColumn("sides", sides).groupBy(*keys).agg(
        F.max("sides.apart").alias("apart"), F.sum("sides.differs").alias("differs"), F.sum("sides.shared").alias("shared"))
    # Values that only the baseline has differ by their whole share.
    shift = F.when(F.col("named"), (F.col("differs") + 1 - F.col("shared")) / 2).otherwise(F.col("apart"))
    mean = {n: F.when(~F.col("named") & (F.col(f"{n}_known") > 0), F.col(f"{n}_sum") / F.col(f"{n}_known")) for n in ("mine", "base")}
    return found.select(
        "group.*", "measure", "submissions", pct(F.col("submissions") - F.col("mine_known"), F.col("submissions")).alias("missing_pct"),
        pct(F.col("base_rows") - F.col("base_known"), F.col("base_rows")).alias("baseline_missing_pct"),
        mean["mine"].alias("mean"), mean["base"].alias("baseline_mean"), F.when(shift > 1, 1.0).otherwise(shift).alias("shift"))
