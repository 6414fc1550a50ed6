"""Feature statistics and the fixed-order feature vector of cleaned participants.

Numeric fields: NULL becomes the exact median, then a z-score with the population standard
deviation (a constant column maps to 0). sex and race: NULL becomes the most frequent value
(ties alphabetical), then one indicator per allowed value in alphabetical order; any other value
encodes as all zeros. The eight missingness flags pass through as 0/1.

Exact medians come from a per-value histogram of every field at once (one hash aggregation)
followed by exact running counts over (field, value) order, so no task holds a whole column.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.operators.ordering import running_sums
from carespark.operators.participants import CATEGORIES, FLAG_COLUMNS
from carespark.schemas import FORM_FIELD_NAMES, NUMERIC_FIELDS

CATEGORICAL = ("race", "sex")


def feature_names() -> list[str]:
    """The 27 model inputs: numeric fields, missingness flags, then one-hot indicators."""
    one_hot = [f"{c}_{v}" for c in CATEGORICAL for v in sorted(CATEGORIES[c])]
    return list(NUMERIC_FIELDS) + list(FLAG_COLUMNS) + one_hot


@dataclass
class FeatureStats:
    medians: dict[str, float | None]
    means: dict[str, float | None]
    stds: dict[str, float | None]
    modes: dict[str, str | None]
    non_null: dict[str, int]

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "FeatureStats":
        return FeatureStats(**json.loads(text))


def exact_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: exact median of non-NULL values (mean of the two middle ones) and count."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("s")).select("s.*").where(F.col("v").isNotNull() & ~F.isnan("v"))
    hist = long.groupBy("field", "v").agg(F.count(F.lit(1)).alias("n"))
    cum = running_sums(hist, [F.col("field"), F.col("v")], ["n"])
    totals = hist.groupBy("field").agg(F.sum("n").alias("total"))
    field_cum = cum.join(F.broadcast(totals), "field")
    # Cumulative counts restart per field: subtract the counts of earlier fields.
    before = Window.orderBy("field").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("field", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))
    field_cum = field_cum.join(F.broadcast(starts), "field") \
        .withColumn("hi", F.col("cum_n") - F.col("start")) \
        .withColumn("lo", F.col("hi") - F.col("n"))
    lower_rank = F.floor((F.col("total") + 1) / 2)
    upper_rank = F.floor(F.col("total") / 2) + 1
    picks = field_cum.select(
        "field", "total",
        F.when((F.col("lo") < lower_rank) & (lower_rank <= F.col("hi")), F.col("v")).alias("a"),
        F.when((F.col("lo") < upper_rank) & (upper_rank <= F.col("hi")), F.col("v")).alias("b"))
    return picks.groupBy("field").agg(
        ((F.max("a") + F.max("b")) / 2).alias("median"), F.first("total").alias("non_null"))


def modes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: the most frequent non-NULL value, ties to the alphabetically first."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("v")) for c in columns
    ])).alias("s")).select("s.*").where(F.col("v").isNotNull())
    counts = long.groupBy("field", "v").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("field").agg(
        F.min_by("v", F.struct((-F.col("n")).alias("k"), F.col("v").alias("v"))).alias("mode"),
        F.sum("n").alias("non_null"))


def fit_feature_stats(cleaned: DataFrame) -> FeatureStats:
    """Fit medians, means, deviations and modes; only these small statistics reach the driver."""
    med = {r["field"]: (r["median"], int(r["non_null"]))
           for r in exact_medians(cleaned, list(NUMERIC_FIELDS)).collect()}
    medians = {c: med.get(c, (None, 0))[0] for c in NUMERIC_FIELDS}
    imputed = [F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) if medians[c] is not None
               else F.col(c).cast("double") for c in NUMERIC_FIELDS]
    moments = cleaned.agg(*[F.avg(e).alias(f"m{i}") for i, e in enumerate(imputed)],
                          *[F.stddev_pop(e).alias(f"s{i}") for i, e in enumerate(imputed)]).first()
    mode_rows = {r["field"]: (r["mode"], int(r["non_null"]))
                 for r in modes(cleaned, list(CATEGORICAL)).collect()}
    non_null = {c: med.get(c, (None, 0))[1] for c in NUMERIC_FIELDS}
    non_null.update({c: mode_rows.get(c, (None, 0))[1] for c in CATEGORICAL})
    return FeatureStats(
        medians=medians,
        means={c: moments[f"m{i}"] for i, c in enumerate(NUMERIC_FIELDS)},
        stds={c: moments[f"s{i}"] for i, c in enumerate(NUMERIC_FIELDS)},
        modes={c: mode_rows.get(c, (None, 0))[0] for c in CATEGORICAL},
        non_null=non_null)


def feature_columns(stats: FeatureStats) -> list[Column]:
    """The 27 feature expressions in ``feature_names()`` order."""
    cols: list[Column] = []
    for c in NUMERIC_FIELDS:
        x = F.col(c).cast("double")
        if stats.medians.get(c) is not None:
            x = F.coalesce(x, F.lit(float(stats.medians[c])))
        mean, std = stats.means.get(c), stats.stds.get(c)
        if mean is None or not std:
            cols.append(F.lit(0.0))
        else:
            cols.append((x - F.lit(float(mean))) / F.lit(float(std)))
    cols += [F.col(f).cast("double") for f in FLAG_COLUMNS]
    for c in CATEGORICAL:
        value = F.col(c)
        if stats.modes.get(c) is not None:
            value = F.coalesce(value, F.lit(stats.modes[c]))
        cols += [(value == F.lit(v)).cast("double") for v in sorted(CATEGORIES[c])]
    return [F.coalesce(e, F.lit(0.0)) if i >= len(NUMERIC_FIELDS) else e for i, e in enumerate(cols)]


def with_features(cleaned: DataFrame, stats: FeatureStats, out: str = "features") -> DataFrame:
    return cleaned.withColumn(out, F.array(*feature_columns(stats)))


def imputation_table(stats: FeatureStats, spark) -> DataFrame:
    """One row per form field with its fill statistic."""
    rows = []
    for f in FORM_FIELD_NAMES:
        if f in CATEGORICAL:
            rows.append((f, "mode", None, stats.modes.get(f), int(stats.non_null.get(f, 0))))
        else:
            med = stats.medians.get(f)
            rows.append((f, "median", None if med is None else float(med), None,
                         int(stats.non_null.get(f, 0))))
    return spark.createDataFrame(
        rows, "field string, statistic string, numeric_value double, text_value string, non_null long")
