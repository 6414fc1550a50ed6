"""Model evaluation over scored, labelled participants.

Inputs carry ``probability`` and the observed label ``dropout`` (1 = dropped out). Counts are
conditional aggregates, combined map-side; curve metrics use exact running totals over the
distinct scores (``ordering.running_sums``) rather than a single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.operators.ordering import global_row_number, running_sums
from carespark.operators.totals import with_blank_group

DEFAULT_GRID = tuple(round(k / 20, 2) for k in range(1, 20))


def _counts(actual: Column, predicted: Column) -> list[Column]:
    return [
        F.count_if((actual == 1) & predicted).alias("tp"),
        F.count_if((actual == 0) & predicted).alias("fp"),
        F.count_if((actual == 0) & ~predicted).alias("tn"),
        F.count_if((actual == 1) & ~predicted).alias("fn"),
    ]


def _safe(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def rates(df: DataFrame) -> list[Column]:
    """Recall, precision, accuracy and F1 from tp/fp/tn/fn columns; NULL on zero denominators."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    recall = _safe(tp, tp + fn)
    precision = _safe(tp, tp + fp)
    return [
        recall.alias("recall"), precision.alias("precision"),
        _safe(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        F.when((precision + recall) != 0, 2 * precision * recall / (precision + recall)).alias("f1"),
    ]


def confusion_metrics(labelled: DataFrame, threshold: float = 0.30,
                      by: str = "trial_phase", overall: str = "ALL") -> DataFrame:
    """Confusion counts and rates per ``by`` group plus one overall row."""
    predicted = F.col("probability") >= F.lit(threshold)
    counts = ("labelled", "tp", "fp", "tn", "fn")
    groups = labelled.groupBy(by).agg(F.count(F.lit(1)).alias("labelled"), *_counts(F.col("dropout"), predicted))
    agg = (with_blank_group(groups).rollup(by).agg(F.grouping_id().alias("_gid"), *[F.sum(c).alias(c) for c in counts])
           .where("_gid = 1 or labelled > 0"))
    out = agg.select(F.when(F.col("_gid") == 1, F.lit(overall)).otherwise(F.col(by)).alias(by),
                     *[F.col(c).cast("long") for c in counts])
    return out.select("*", *rates(out))


def threshold_sweep(labelled: DataFrame, thresholds: Sequence[float] = DEFAULT_GRID,
                    min_recall: float = 0.90) -> DataFrame:
    """Confusion counts at each cut-off, marking the highest cut-off meeting ``min_recall``.

    Rows are counted once, by how many cut-offs they reach; every cut-off then adds up those counts.
    """
    cuts = sorted({float(t) for t in thresholds})
    reached = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda t: t <= F.col("probability")))
    levels = labelled.where(F.col("probability").isNotNull()).groupBy(reached.alias("reached")).agg(
        F.count_if(F.col("dropout") == 1).alias("pos"), F.count_if(F.col("dropout") == 0).alias("neg"))

    def at(level: int) -> Column:
        above = F.col("reached") > level
        total = lambda count, rows: F.coalesce(F.sum(F.when(rows, F.col(count))), F.lit(0))
        return F.struct(F.lit(cuts[level]).alias("threshold"), total("pos", above).alias("tp"), total("neg", above).alias("fp"),
                        total("neg", ~above).alias("tn"), total("pos", ~above).alias("fn"))

    out = levels.agg(F.array(*map(at, range(len(cuts)))).alias("rows")).select(F.inline("rows"))
    out = out.select("*", *rates(out))
    out = out.withColumn("meets_min_recall",
                         F.coalesce(F.col("recall") >= F.lit(min_recall), F.lit(False)))
    best = F.max(F.when(F.col("meets_min_recall"), F.col("threshold"))).over(Window.partitionBy())
    return out.withColumn("chosen", F.coalesce(F.col("threshold") == best, F.lit(False))) \
        .orderBy("threshold")


def ranking_metrics(labelled: DataFrame) -> DataFrame:
    """Exact ROC-AUC (ties count one half) and average precision over distinct scores.

    With ``cum_pos``/``cum_neg`` the labels at scores >= s, a positive at s outranks
    ``N - cum_neg`` negatives and ties ``neg`` of them, so
    ``AUC = (N P - sum(pos (cum_neg - neg / 2))) / (P N)`` and
    ``AP = sum(pos cum_pos / (cum_pos + cum_neg)) / P``.
    """
    per_score = labelled.groupBy(F.col("probability").alias("score")).agg(
        F.count_if(F.col("dropout") == 1).alias("pos"), F.count_if(F.col("dropout") == 0).alias("neg"))
    cum = running_sums(per_score, [F.col("score").desc()], ["pos", "neg"])
    parts = cum.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("p"), F.coalesce(F.sum("neg"), F.lit(0)).alias("n"),
        F.sum(F.col("pos") * (F.col("cum_neg") - 0.5 * F.col("neg"))).alias("a"),
        F.sum(F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("ap"))
    p, n = F.col("p").cast("double"), F.col("n").cast("double")
    return parts.select(
        (F.col("p") + F.col("n")).cast("long").alias("labelled"), F.col("p").cast("long").alias("positives"),
        F.when((p > 0) & (n > 0), (n * p - F.col("a")) / (p * n)).alias("roc_auc"),
        F.when(p > 0, F.col("ap") / p).alias("average_precision"))


def quality_by(labelled: DataFrame, by: Sequence[str], threshold: float = 0.30) -> DataFrame:
    """Rows, positives, exact ROC-AUC (ties count one half) and recall, precision and accuracy per group.

    All groups are ranked in one pass over their distinct scores. What a group cannot show is NULL.
    """
    hit = F.col("probability") >= threshold
    per_score = labelled.groupBy(*by, F.col("probability").alias("score")).agg(
        F.count_if(F.col("dropout") == 1).alias("pos"), F.count_if(F.col("dropout") == 0).alias("neg"),
        F.count_if(hit & (F.col("dropout") == 1)).alias("tp"), F.count_if(hit & (F.col("dropout") == 0)).alias("fp"))
    ranked = running_sums(per_score, [*map(F.col, by), F.col("score").desc()], ["neg"])
    sums = ranked.groupBy(*by).agg(
        *[F.sum(c).cast("double").alias(c) for c in ("pos", "neg", "tp", "fp")],
        F.min(F.col("cum_neg") - F.col("neg")).alias("before"), F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2)).alias("above"))
    p, n, tp, fp = (F.col(c) for c in ("pos", "neg", "tp", "fp"))
    return sums.select(
        *by, (p + n).cast("long").alias("rows"), p.cast("long").alias("positives"),
        F.when((p > 0) & (n > 0), 1 - (F.col("above") - F.col("before") * p) / (p * n)).alias("roc_auc"),
        F.when(p > 0, tp / p).alias("recall"), F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(p + n > 0, (tp + n - fp) / (p + n)).alias("accuracy"))


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast, keyed on a constant)."""
    key = "_scalar_key"
    return df.withColumn(key, F.lit(1)).join(
        F.broadcast(one_row.withColumn(key, F.lit(1))), key).drop(key)


def calibration_by_decile(labelled: DataFrame) -> DataFrame:
    """Predicted versus observed dropout in ten equal-count deciles of probability."""
    ranked = global_row_number(labelled.select("participant_id", "probability", "dropout"),
                               [F.col("probability").asc(), F.col("participant_id").asc()], "r")
    with_n = with_scalars(ranked, labelled.agg(F.count(F.lit(1)).alias("n")))
    decile = (F.floor(F.lit(10) * (F.col("r") - 1) / F.col("n")) + 1).cast("int")
    per = with_n.withColumn("decile", decile).groupBy("decile").agg(
        F.count(F.lit(1)).alias("participants"), F.avg("probability").alias("mean_probability"),
        (F.sum("dropout") / F.count(F.lit(1))).alias("observed_rate"),
        F.min("probability").alias("min_probability"), F.max("probability").alias("max_probability"))
    return per.select("decile", F.col("participants").cast("long"), "mean_probability",
                      F.col("observed_rate").cast("double"), "min_probability",
                      "max_probability").orderBy("decile")
