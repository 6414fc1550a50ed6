"""What moved the collection rate between two periods: who was billed, or how well each group paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carespark.functions.metrics import as_date, pct

PERIODS = ("base", "now")


def collection_rate_change(current: DataFrame, base: tuple[str, str], period: tuple[str, str], by: str = "payer_type") -> DataFrame:
    """Shares of billed dollars and collection rates per group in two periods, with the effects of both on the overall rate.

    ``rate_effect`` is the group's own change at its mean share; ``mix_effect`` its change in share, counted by how
    far the group's mean rate lies from the overall one. Together they sum to the change in the overall rate,
    unless a group was paid without being billed. A group that was billed in one period only has no rate effect.
    """
    inside = {name: F.col("service_date").between(*map(as_date, span)) for name, span in zip(PERIODS, (base, period))}
    groups = current.where(inside["base"] | inside["now"]).groupBy(F.col(by).alias("group_value")).agg(*[
        F.coalesce(F.sum(F.when(inside[name], F.col(f"{amount}_amount"))), F.lit(0)).alias(f"{amount}_{name}")
        for name in PERIODS for amount in ("billed", "paid")])
    everyone = Window.partitionBy()
    rows = groups.select("group_value", *[column for name in PERIODS for column in (
        pct(F.col(f"billed_{name}"), F.sum(f"billed_{name}").over(everyone)).alias(f"share_{name}"),
        pct(F.col(f"paid_{name}"), F.col(f"billed_{name}")).alias(f"rate_{name}"),
        pct(F.sum(f"paid_{name}").over(everyone), F.sum(f"billed_{name}").over(everyone)).alias(f"overall_{name}"))])
    before, after = F.coalesce("rate_base", "rate_now"), F.coalesce("rate_now", "rate_base")
    share, past_share = F.col("share_now"), F.col("share_base")
    from_overall = (before + after - F.col("overall_base") - F.col("overall_now")) / 2
    comparable = share.isNotNull() & past_share.isNotNull()
    return rows.select(
        "group_value", past_share.alias("base_share"), share.alias("share"), F.col("rate_base").alias("base_rate"), F.col("rate_now").alias("rate"),
        F.when(comparable, F.coalesce((after - before) * (past_share + share) / 200, F.lit(0.0))).alias("rate_effect"),
        F.when(comparable, F.coalesce((share - past_share) / 100 * from_overall, F.lit(0.0))).alias("mix_effect"))
