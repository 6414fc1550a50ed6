"""Revenue-cycle reports over the reporting set of current claims.

Every report is one hash aggregation (partial, then final) over the claim rows, so a hot payer
or department is combined map-side and never lands whole in one task. Windows and spines only
run over the already aggregated tables, which hold one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.functions import dates
from carespark.functions.metrics import (
    DENIED, PAID, PENDING, PREVENTABLE_REASONS, age_days, as_date, count_status,
    days_in_ar, is_open, is_status, is_underpaid, normalized_reason, open_amount, pct, ratio,
    underpaid_amount,
)
from carespark.operators.totals import with_blank_group

AR_EDGES = (30, 60, 90, 120)


def _all_rows():
    """A window over the whole (already aggregated) table."""
    return Window.partitionBy()


def _dec(column: Column, precision: int = 28) -> Column:
    return column.cast(f"decimal({precision},2)")


def _zero_if_null(column: Column, precision: int = 28) -> Column:
    return F.coalesce(_dec(column, precision), _dec(F.lit(0), precision))


# -- headline ---------------------------------------------------------------------------------

def kpi_summary(rs: DataFrame, as_of="2025-12-31") -> DataFrame:
    """Encounters, claims, dollars, collection/approval/denial rates, underpayment, days in AR."""
    agg = rs.agg(
        F.count_distinct("encounter_id").alias("encounters"),
        F.count(F.lit(1)).alias("claims"),
        F.sum("billed_amount").alias("billed"),
        F.sum("allowed_amount").alias("allowed"),
        F.sum("paid_amount").alias("paid"),
        count_status(DENIED).alias("denied"),
        F.sum(underpaid_amount()).alias("underpayment"),
        F.avg(days_in_ar(as_of)).alias("avg_days_in_ar"),
    )
    return agg.select(
        F.col("encounters").cast("long"), F.col("claims").cast("long"),
        _dec(F.col("billed")).alias("billed"), _dec(F.col("allowed")).alias("allowed"),
        _dec(F.col("paid")).alias("paid"), _dec(F.col("paid")).alias("net_revenue"),
        pct(F.col("paid"), F.col("billed")).alias("collection_rate"),
        pct(F.col("allowed"), F.col("billed")).alias("approval_rate"),
        pct(F.col("denied"), F.col("claims")).alias("denial_rate"),
        _dec(F.col("underpayment")).alias("underpayment"),
        F.col("avg_days_in_ar").cast("double"),
    )


def revenue_funnel(rs: DataFrame) -> DataFrame:
    """Billed, Approved (allowed) and Collected (paid) dollars with shares and stage losses."""
    totals = rs.agg(F.sum("billed_amount").alias("b"), F.sum("allowed_amount").alias("a"),
                    F.sum("paid_amount").alias("p"))
    stages = totals.select("b", F.explode(F.array(
        F.struct(F.lit(1).alias("stage_order"), F.lit("Billed").alias("stage"),
                 F.col("b").alias("amount"), F.lit(None).cast("decimal(28,2)").alias("prev")),
        F.struct(F.lit(2).alias("stage_order"), F.lit("Approved").alias("stage"),
                 F.col("a").alias("amount"), F.col("b").alias("prev")),
        F.struct(F.lit(3).alias("stage_order"), F.lit("Collected").alias("stage"),
                 F.col("p").alias("amount"), F.col("a").alias("prev")),
    )).alias("s"))
    return stages.select(
        F.col("s.stage_order").cast("int").alias("stage_order"),
        F.col("s.stage").alias("stage"),
        _dec(F.col("s.amount")).alias("amount"),
        pct(F.col("s.amount"), F.col("b")).alias("pct_of_billed"),
        _dec(F.col("s.prev") - F.col("s.amount")).alias("loss_from_previous"),
    ).orderBy("stage_order")


def denial_summary(rs: DataFrame, amount_column: str = "billed_amount") -> DataFrame:
    """Denied claims and dollars, average denial, and appeal success."""
    agg = rs.agg(
        count_status(DENIED).alias("denied_claims"),
        F.sum(F.when(is_status(DENIED), F.col(amount_column))).alias("denied_dollars"),
        F.count_if(F.col("appealed")).alias("appeals"),
        F.count_if(F.col("appeal_won")).alias("appeals_won"),
    )
    return agg.select(
        F.col("denied_claims").cast("long"),
        _dec(F.col("denied_dollars")).alias("denied_dollars"),
        ratio(F.col("denied_dollars"), F.col("denied_claims")).alias("average_denial"),
        F.col("appeals").cast("long"), F.col("appeals_won").cast("long"),
        pct(F.col("appeals_won"), F.col("appeals")).alias("appeal_success_rate"),
    )


# -- departments ------------------------------------------------------------------------------

def department_denials(rs: DataFrame) -> DataFrame:
    """Claims and denial rate per department, and points above the overall denial rate."""
    per = rs.groupBy("department").agg(F.count(F.lit(1)).alias("claims"),
                                       count_status(DENIED).alias("denied"))
    overall = pct(F.sum("denied").over(_all_rows()), F.sum("claims").over(_all_rows()))
    rate = pct(F.col("denied"), F.col("claims"))
    return per.select(
        "department", F.col("claims").cast("long"), F.col("denied").cast("long"),
        rate.alias("denial_rate"), (rate - overall).alias("points_above_overall"))


def department_performance(rs: DataFrame) -> DataFrame:
    """Collection and denial rates per department and service line, with subtotals."""
    lines = rs.groupBy("department", "service_line").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("billed_amount").alias("billed"), F.sum("paid_amount").alias("paid"),
        count_status(DENIED).alias("denied"))
    agg = (with_blank_group(lines).rollup("department", "service_line")
           .agg(F.grouping_id().alias("_gid"), *[F.sum(c).alias(c) for c in ("claims", "billed", "paid", "denied")])
           .where("_gid = 3 or claims > 0"))
    level = (F.when(F.col("_gid") == 0, "line").when(F.col("_gid") == 1, "department")
             .otherwise("total"))
    return agg.select(
        level.alias("level"), "department", "service_line", F.col("claims").cast("long"),
        _dec(F.col("billed")).alias("billed"), _dec(F.col("paid")).alias("paid"),
        pct(F.col("paid"), F.col("billed")).alias("collection_rate"),
        pct(F.col("denied"), F.col("claims")).alias("denial_rate"))


def denial_reduction_value(rs: DataFrame, target: float = 8.0) -> DataFrame:
    """Dollars gained per department by cutting its denial rate to ``target`` percent."""
    per = rs.groupBy("department").agg(
        F.count(F.lit(1)).alias("claims"), count_status(DENIED).alias("denied"),
        F.avg(F.when(is_status(PAID), F.col("paid_amount"))).cast("double").alias("mean_payment"))
    excess = F.greatest(F.lit(0.0), F.col("denied") - F.lit(target / 100.0) * F.col("claims"))
    return per.select(
        "department", F.col("claims").cast("long"), F.col("denied").cast("long"),
        pct(F.col("denied"), F.col("claims")).alias("denial_rate"),
        excess.cast("double").alias("excess_denials"), "mean_payment",
        (excess * F.col("mean_payment")).cast("double").alias("value"))


def preventable_denials_by_department(rs: DataFrame,
                                      preventable: Sequence[str] = PREVENTABLE_REASONS) -> DataFrame:
    """Per department with denials: denials from preventable front-end reasons."""
    denied = is_status(DENIED)
    prevent = denied & F.coalesce(normalized_reason().isin(*preventable), F.lit(False))
    per = rs.groupBy("department").agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(denied).alias("denials"),
        F.count_if(prevent).alias("preventable_denials"),
        F.sum(F.when(prevent, F.col("billed_amount"))).alias("preventable_billed"))
    return per.where(F.col("denials") > 0).select(
        "department", F.col("claims").cast("long"), F.col("denials").cast("long"),
        F.col("preventable_denials").cast("long"),
        pct(F.col("preventable_denials"), F.col("denials")).alias("preventable_share_pct"),
        pct(F.col("preventable_denials"), F.col("claims")).alias("preventable_rate"),
        _zero_if_null(F.col("preventable_billed")).alias("preventable_billed"))


# -- denial reasons ---------------------------------------------------------------------------

def denial_reasons(rs: DataFrame, preventable: Sequence[str] = PREVENTABLE_REASONS) -> DataFrame:
    """Denials per normalized reason, largest first, with dollars, share and preventable flag."""
    per = (rs.where(is_status(DENIED)).withColumn("reason", normalized_reason())
           .groupBy("reason").agg(F.count(F.lit(1)).alias("denials"),
                                  F.sum("billed_amount").alias("denied_billed")))
    order = Window.orderBy(F.col("denials").desc(), F.col("reason").asc_nulls_last())
    return per.select(
        "reason", F.col("denials").cast("long"), _dec(F.col("denied_billed")).alias("denied_billed"),
        pct(F.col("denials"), F.sum("denials").over(_all_rows())).alias("share_pct"),
        F.coalesce(F.col("reason").isin(*preventable), F.lit(False)).alias("preventable"),
        F.row_number().over(order).cast("int").alias("rank"))


def denials_by_reason_and_payer(rs: DataFrame) -> DataFrame:
    """Denials by every grouping set of (reason, payer_type), subtotal rows marked."""
    pairs = (rs.where(is_status(DENIED)).withColumn("reason", normalized_reason())
             .groupBy("reason", "payer_type")
             .agg(F.count(F.lit(1)).alias("denials"), F.sum("billed_amount").alias("denied_billed")))
    agg = (with_blank_group(pairs).cube("reason", "payer_type")
           .agg(F.grouping("reason").alias("_gr"), F.grouping("payer_type").alias("_gp"),
                F.sum("denials").alias("denials"), F.sum("denied_billed").alias("denied_billed"))
           .where("(_gr = 1 and _gp = 1) or denials > 0"))
    return agg.select(
        "reason", "payer_type", (F.col("_gr") == 1).alias("all_reasons"),
        (F.col("_gp") == 1).alias("all_payers"), F.col("denials").cast("long"),
        _dec(F.col("denied_billed")).alias("denied_billed"))


def appeal_outcomes_by_reason(rs: DataFrame) -> DataFrame:
    """Per normalized reason of denied or overturned claims: appeals made and won."""
    per = (rs.withColumn("reason", normalized_reason()).where(F.col("reason").isNotNull())
           .groupBy("reason").agg(
               F.count(F.lit(1)).alias("denied_or_overturned"),
               F.count_if(F.col("appealed")).alias("appeals"),
               F.count_if(F.col("appeal_won")).alias("won")))
    return per.select(
        "reason", F.col("denied_or_overturned").cast("long"), F.col("appeals").cast("long"),
        F.col("won").cast("long"), pct(F.col("won"), F.col("appeals")).alias("success_rate"))


def top_n_concentration(ranked: DataFrame, rank_col: str, measure: str, n: int,
                        cumulative: str, share: str, decimal_measure: bool = False) -> DataFrame:
    """Rows with rank <= n, running total of ``measure`` by rank and its share of the total."""
    running = Window.orderBy(rank_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = F.sum(measure).over(running)
    out = ranked.select(
        "*",
        (_dec(cum, 29) if decimal_measure else cum.cast("long")).alias(cumulative),
        pct(cum, F.sum(measure).over(_all_rows())).alias(share))
    return out.where(F.col(rank_col) <= n)


def denial_reason_concentration(reasons: DataFrame, n: int = 3) -> DataFrame:
    """Share of all denials held by the top ``n`` reasons, with running share by rank."""
    out = top_n_concentration(reasons, "rank", "denials", n, "cumulative_denials",
                              "cumulative_share_pct")
    return out.select("rank", "reason", "denials", "cumulative_denials", "cumulative_share_pct")


# -- payers -----------------------------------------------------------------------------------

def payer_scorecard(rs: DataFrame, as_of="2025-12-31", by: str = "payer_type") -> DataFrame:
    """Claims, billed, paid, collection and denial rates and days in AR per payer group."""
    per = rs.groupBy(by).agg(
        F.count(F.lit(1)).alias("claims"), F.sum("billed_amount").alias("billed"),
        F.sum("paid_amount").alias("paid"), count_status(DENIED).alias("denied"),
        F.avg(days_in_ar(as_of)).alias("avg_days_in_ar"))
    return per.select(
        by, F.col("claims").cast("long"), _dec(F.col("billed")).alias("billed"),
        _dec(F.col("paid")).alias("paid"), pct(F.col("paid"), F.col("billed")).alias("collection_rate"),
        pct(F.col("denied"), F.col("claims")).alias("denial_rate"),
        F.col("avg_days_in_ar").cast("double"))


def payer_plan_scorecard(rs: DataFrame, payers: DataFrame, as_of="2025-12-31") -> DataFrame:
    """The scorecard per payer plan, named from the payer list after aggregation."""
    per = payer_scorecard(rs, as_of, by="payer_id")
    names = payers.select("payer_id", "payer_name", F.col("payer_type").alias("plan_type"))
    return per.join(names, "payer_id", "left").select(
        "payer_id", "payer_name", "plan_type", "claims", "billed", "paid", "collection_rate",
        "denial_rate", "avg_days_in_ar")


def payer_denials(rs: DataFrame, baseline: str = "Medicare") -> DataFrame:
    """Denial rate per payer type as a multiple of the ``baseline`` payer type's rate."""
    per = rs.groupBy("payer_type").agg(F.count(F.lit(1)).alias("claims"),
                                       count_status(DENIED).alias("denied"))
    rate = pct(F.col("denied"), F.col("claims"))
    base = F.max(F.when(F.col("payer_type") == baseline, rate)).over(_all_rows())
    return per.select(
        "payer_type", F.col("claims").cast("long"), F.col("denied").cast("long"),
        rate.alias("denial_rate"), F.when(base != 0, rate / base).alias("multiple_of_baseline"))


def payer_mix(rs: DataFrame) -> DataFrame:
    per = rs.groupBy("payer_type").agg(F.count(F.lit(1)).alias("claims"))
    return per.select("payer_type", F.col("claims").cast("long"),
                      pct(F.col("claims"), F.sum("claims").over(_all_rows())).alias("share_pct"))


def payer_revenue(rs: DataFrame) -> DataFrame:
    per = rs.groupBy("payer_type").agg(F.sum("paid_amount").alias("paid"))
    return per.select("payer_type", _dec(F.col("paid")).alias("paid"),
                      pct(F.col("paid"), F.sum("paid").over(_all_rows())).alias("revenue_share_pct"))


def collection_opportunity(rs: DataFrame, target: float = 65.0) -> DataFrame:
    """Dollars gained by lifting collection to ``target`` percent, per payer type and overall."""
    types = rs.groupBy("payer_type").agg(F.count(F.lit(1)).alias("claims"), F.sum("billed_amount").alias("billed"),
                                         F.sum("paid_amount").alias("paid"))
    agg = (with_blank_group(types).rollup("payer_type")
           .agg(F.grouping_id().alias("_gid"), *[F.sum(c).alias(c) for c in ("claims", "billed", "paid")])
           .where("_gid = 1 or claims > 0"))
    gap = F.lit(target / 100.0) * F.col("billed").cast("double") - F.col("paid").cast("double")
    return agg.select(
        F.when(F.col("_gid") == 1, F.lit("ALL")).otherwise(F.col("payer_type")).alias("payer_type"),
        _dec(F.col("billed")).alias("billed"), _dec(F.col("paid")).alias("paid"),
        pct(F.col("paid"), F.col("billed")).alias("collection_rate"),
        F.greatest(F.lit(0.0), gap).alias("opportunity"))


def rank_payers_by_collection_rate(scorecard: DataFrame) -> DataFrame:
    """Best-first and worst-first competition ranks of payer types by collection rate."""
    rows = scorecard.where(F.col("payer_type").isNotNull() & F.col("collection_rate").isNotNull())
    return rows.select(
        "payer_type", "collection_rate",
        F.rank().over(Window.orderBy(F.col("collection_rate").desc())).cast("int").alias("rank"),
        F.rank().over(Window.orderBy(F.col("collection_rate").asc())).cast("int").alias("worst_rank"))


def rank_groups(df: DataFrame, key: str, measure: str, n: int | None = None,
                ascending: bool = False) -> DataFrame:
    """Competition rank of groups by ``measure`` (best first unless ``ascending``); NULL keys
    and measures are left out; keep ranks <= ``n`` when given."""
    order = F.col(measure).asc() if ascending else F.col(measure).desc()
    rows = df.where(F.col(key).isNotNull() & F.col(measure).isNotNull())
    ranked = rows.withColumn("rank", F.rank().over(Window.orderBy(order)).cast("int"))
    return ranked if n is None else ranked.where(F.col("rank") <= n)


def rank_departments_by_denial_rate(dept: DataFrame, n: int = 3, min_claims: int = 1) -> DataFrame:
    """Worst-first competition rank of departments by denial rate, top ``n`` kept."""
    rows = dept.where(F.col("department").isNotNull() & F.col("denial_rate").isNotNull()
                      & (F.col("claims") >= min_claims))
    ranked = rows.select("department", "claims", "denial_rate",
                         F.rank().over(Window.orderBy(F.col("denial_rate").desc()))
                         .cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= n)


# -- receivables ------------------------------------------------------------------------------

def band_labels(edges: Sequence[int]) -> list[str]:
    """Age band labels for ascending day edges: '0-30 days', ..., '120+ days'."""
    edges = list(edges)
    labels, low = [], 0
    for edge in edges:
        labels.append(f"{low}-{edge} days")
        low = edge + 1
    labels.append(f"{edges[-1]}+ days")
    return labels


def band_order(age: Column, edges: Sequence[int]) -> Column:
    """1-based band of an age in days: first band holds ages up to the first edge."""
    expr = F.lit(len(edges) + 1)
    for i, edge in reversed(list(enumerate(edges))):
        expr = F.when(age <= edge, F.lit(i + 1)).otherwise(expr)
    return expr.cast("int")


def _band_spine(spark, edges: Sequence[int]) -> DataFrame:
    labels = F.array(*[F.lit(x) for x in band_labels(edges)])
    return (spark.range(1, len(edges) + 2).select(F.col("id").cast("int").alias("band_order"))
            .withColumn("age_band", F.element_at(labels, F.col("band_order"))))


def open_claims(rs: DataFrame, as_of="2025-12-31", edges: Sequence[int] = AR_EDGES) -> DataFrame:
    return (rs.where(is_open())
            .withColumn("age_days", age_days(as_of))
            .withColumn("band_order", band_order(F.col("age_days"), edges)))


def ar_aging(rs: DataFrame, as_of="2025-12-31", edges: Sequence[int] = AR_EDGES) -> DataFrame:
    """Open dollars and claims per age band; every band listed, empty ones with zeros."""
    per = open_claims(rs, as_of, edges).groupBy("band_order").agg(
        F.count(F.lit(1)).alias("claims"), F.sum(open_amount()).alias("open_amount"))
    spine = _band_spine(rs.sparkSession, edges)
    return spine.join(per, "band_order", "left").select(
        "band_order", "age_band", F.coalesce(F.col("claims"), F.lit(0)).cast("long").alias("claims"),
        _zero_if_null(F.col("open_amount"), 29).alias("open_amount")).orderBy("band_order")


def ar_summary(aging: DataFrame) -> DataFrame:
    """Total open AR on every band row and each band's share of it."""
    total = F.sum("open_amount").over(_all_rows())
    return aging.select(
        "band_order", "age_band", "open_amount", "claims", _dec(total, 29).alias("total_open"),
        pct(F.col("open_amount"), total).alias("share_pct")).orderBy("band_order")


def ar_aging_by_payer(rs: DataFrame, as_of="2025-12-31",
                      edges: Sequence[int] = AR_EDGES) -> DataFrame:
    """Open AR per payer type and band; all bands for each payer type with open claims."""
    per = open_claims(rs, as_of, edges).groupBy("payer_type", "band_order").agg(
        F.count(F.lit(1)).alias("claims"), F.sum(open_amount()).alias("open_amount"))
    labels = F.array(*[F.lit(x) for x in band_labels(edges)])
    spine = (per.select("payer_type").distinct()
             .withColumn("band_order", F.explode(F.sequence(F.lit(1), F.lit(len(edges) + 1))))
             .withColumn("age_band", F.element_at(labels, F.col("band_order"))))
    joined = spine.alias("s").join(
        per.alias("p"),
        F.col("s.payer_type").eqNullSafe(F.col("p.payer_type"))
        & (F.col("s.band_order") == F.col("p.band_order")), "left")
    amount = _zero_if_null(F.col("p.open_amount"), 29)
    payer_total = F.sum(amount).over(Window.partitionBy(F.col("s.payer_type")))
    return joined.select(
        F.col("s.payer_type").alias("payer_type"), F.col("s.band_order").cast("int").alias("band_order"),
        F.col("s.age_band").alias("age_band"),
        F.coalesce(F.col("p.claims"), F.lit(0)).cast("long").alias("claims"),
        amount.alias("open_amount"), pct(amount, payer_total).alias("share_pct"))


def aged_claims_by_status(rs: DataFrame, as_of="2025-12-31", over: int = 120) -> DataFrame:
    """Open claims older than ``over`` days: one Denied and one Pending row, zeros when empty."""
    per = (rs.where(is_open() & (age_days(as_of) > over)).groupBy("status")
           .agg(F.count(F.lit(1)).alias("claims"), F.sum(open_amount()).alias("open_amount"),
                F.sum("paid_amount").alias("collected")))
    spine = rs.sparkSession.range(1).select(
        F.explode(F.array(F.lit(DENIED), F.lit(PENDING))).alias("status"))
    return spine.join(per, "status", "left").select(
        "status", F.coalesce(F.col("claims"), F.lit(0)).cast("long").alias("claims"),
        _zero_if_null(F.col("open_amount"), 29).alias("open_amount"),
        _zero_if_null(F.col("collected"), 28).alias("collected"))


def claims_decision_worklist(rs: DataFrame, as_of="2025-12-31", age: int = 90, lead: int = 15,
                             business_days: int = 10) -> DataFrame:
    """Open claims at or nearing ``age`` days, due a decision ``business_days`` weekdays later."""
    day_n = F.date_add(F.col("service_date"), age)
    due = dates.add_business_days(day_n, business_days)
    rows = rs.where(is_open()).withColumn("age_days", age_days(as_of)) \
        .where(F.col("age_days") >= age - lead)
    return rows.select(
        "claim_id", "status", "department", "payer_type", "service_date",
        F.col("age_days").cast("int"), open_amount().alias("open_amount"),
        due.alias("decision_due"), (due < as_date(as_of)).alias("overdue"))


# -- underpayment -----------------------------------------------------------------------------

def underpayment_by_department(rs: DataFrame) -> DataFrame:
    """Approved-but-uncollected dollars and underpaid claims per department."""
    per = rs.groupBy("department").agg(F.count_if(is_underpaid()).alias("underpaid_claims"),
                                       F.sum(underpaid_amount()).alias("underpaid_amount"))
    amount = _zero_if_null(F.col("underpaid_amount"), 29)
    return per.select(
        "department", F.col("underpaid_claims").cast("long"), amount.alias("underpaid_amount"),
        pct(amount, F.sum(amount).over(_all_rows())).alias("share_pct"))


def underpayment_concentration(by_department: DataFrame, n: int = 3) -> DataFrame:
    """Share of underpaid dollars held by the top ``n`` departments, running totals by rank."""
    order = Window.orderBy(F.col("underpaid_amount").desc(), F.col("department").asc_nulls_last())
    ranked = by_department.withColumn("rank", F.row_number().over(order).cast("int"))
    out = top_n_concentration(ranked, "rank", "underpaid_amount", n, "cumulative_amount",
                              "cumulative_share_pct", decimal_measure=True)
    return out.select("rank", "department", "underpaid_amount", "cumulative_amount",
                      "cumulative_share_pct")


def underpayment_by_month(rs: DataFrame, as_of="2025-12-31") -> DataFrame:
    """Paid and underpaid claims per service month, from the first month to ``as_of``'s."""
    monthly = rs.withColumn("month", F.trunc("service_date", "month"))
    per = monthly.groupBy("month").agg(
        count_status(PAID).alias("paid_claims"), F.count_if(is_underpaid()).alias("underpaid_claims"),
        F.sum(underpaid_amount()).alias("underpaid_amount"))
    spine = dates.month_spine_from(per.agg(F.min("month").alias("start")), "start",
                                   F.trunc(as_date(as_of), "month"))
    out = spine.join(per, "month", "left")
    return out.select(
        "month", F.coalesce(F.col("paid_claims"), F.lit(0)).cast("long").alias("paid_claims"),
        F.coalesce(F.col("underpaid_claims"), F.lit(0)).cast("long").alias("underpaid_claims"),
        _zero_if_null(F.col("underpaid_amount"), 29).alias("underpaid_amount"),
        pct(F.col("underpaid_claims"), F.col("paid_claims")).alias("underpaid_pct")).orderBy("month")


def underpayment_worklist(rs: DataFrame, k: int = 100) -> DataFrame:
    """Per department the ``k`` claims with the largest underpayment.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per department in each map task
    before the shuffle, so a department holding most claims still sends little data.
    """
    rows = rs.where(is_underpaid()).withColumn("underpaid", F.col("allowed_amount") - F.col("paid_amount"))
    order = Window.partitionBy("department").orderBy(F.col("underpaid").desc(), F.col("claim_id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "department", F.col("rank").cast("int"), "claim_id", "payer_id", "payer_type", "service_date",
        F.col("allowed_amount").alias("allowed"), F.col("paid_amount").alias("paid"), "underpaid")


# -- trends -----------------------------------------------------------------------------------

def _period_metrics(df: DataFrame, period_col: str, as_of) -> DataFrame:
    return df.groupBy(period_col).agg(
        F.count(F.lit(1)).alias("claims"), F.sum("billed_amount").alias("billed"),
        F.sum("paid_amount").alias("paid"), count_status(DENIED).alias("denied"),
        F.avg(days_in_ar(as_of)).alias("avg_days_in_ar"))


def monthly_trend(rs: DataFrame, as_of="2025-12-31", start="2024-01-01",
                  end="2025-12-01") -> DataFrame:
    """Collection rate, amount collected, denial rate and days in AR per service month."""
    per = _period_metrics(rs.withColumn("month", F.trunc("service_date", "month")), "month", as_of)
    spine = dates.month_spine(rs.sparkSession, start, end)
    out = spine.join(per, "month", "left")
    return out.select(
        "month", F.coalesce(F.col("claims"), F.lit(0)).cast("long").alias("claims"),
        pct(F.col("paid"), F.col("billed")).alias("collection_rate"),
        _zero_if_null(F.col("paid")).alias("amount_collected"),
        pct(F.col("denied"), F.col("claims")).alias("denial_rate"),
        F.col("avg_days_in_ar").cast("double")).orderBy("month")


def period_delta(rs: DataFrame, as_of="2025-12-31") -> DataFrame:
    """Quarterly KPIs with change from the previous quarter on a gap-free quarter spine."""
    per = _period_metrics(rs.withColumn("quarter_start", F.trunc("service_date", "quarter")),
                          "quarter_start", as_of)
    spine = dates.period_spine_from(per.agg(F.min("quarter_start").alias("start")), "start",
                                    F.trunc(as_date(as_of), "quarter"), "quarter_start", 3)
    q = spine.join(per, "quarter_start", "left").select(
        "quarter_start", F.coalesce(F.col("claims"), F.lit(0)).cast("long").alias("claims"),
        pct(F.col("paid"), F.col("billed")).alias("collection_rate"),
        pct(F.col("denied"), F.col("claims")).alias("denial_rate"),
        F.col("avg_days_in_ar").cast("double"))
    prev = Window.orderBy("quarter_start")

    def change(c):
        return F.col(c) - F.lag(c).over(prev)

    return q.select(
        "*", pct(F.col("claims") - F.lag("claims").over(prev), F.lag("claims").over(prev))
        .alias("claims_change_pct"),
        change("collection_rate").alias("collection_rate_change"),
        change("denial_rate").alias("denial_rate_change"),
        change("avg_days_in_ar").alias("days_in_ar_change")).orderBy("quarter_start")


TREND_MEASURES = ("collection_rate", "amount_collected", "denial_rate", "avg_days_in_ar")


def trend_change(trend: DataFrame) -> DataFrame:
    """First and last non-NULL value and their change, per monthly measure."""
    long = trend.select("month", F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(m).alias("measure"), F.col(m).cast("double").alias("v"))
        for i, m in enumerate(TREND_MEASURES)])).alias("s")).select("month", "s.*")
    present = long.where(F.col("v").isNotNull())
    per = present.groupBy("measure").agg(
        F.min("month").alias("first_month"), F.min_by("v", "month").alias("first_value"),
        F.max("month").alias("last_month"), F.max_by("v", "month").alias("last_value"))
    names = trend.sparkSession.range(1).select(F.posexplode(
        F.array(*[F.lit(m) for m in TREND_MEASURES])).alias("i", "measure"))
    return names.join(per, "measure", "left").select(
        "measure", "first_month", "first_value", "last_month", "last_value",
        (F.col("last_value") - F.col("first_value")).alias("change"), "i").orderBy("i").drop("i")


def recent_months(trend: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` latest months, oldest first."""
    return trend.orderBy(F.col("month").desc()).limit(n).orderBy("month")


def flag_immature_months(trend: DataFrame, as_of="2025-12-31", days: int = 90) -> DataFrame:
    """Months that ended fewer than ``days`` days before ``as_of``."""
    since = F.datediff(as_date(as_of), F.last_day("month"))
    return trend.select("month", "claims", "collection_rate",
                        since.cast("int").alias("days_since_month_end"),
                        (since < days).alias("immature"))


# -- distribution sketches --------------------------------------------------------------------

def claim_resolution_cohorts(rs: DataFrame, as_of="2025-12-31",
                             horizons: Sequence[int] = (30, 60, 90)) -> DataFrame:
    """Share of each service month's claims resolved within so many days of service.

    ``complete`` tells whether every claim of the month has had that many days by ``as_of``.
    """
    month = F.trunc("service_date", "month")
    days = F.datediff("resolved_date", "service_date")
    seen = F.col("resolved_date") <= as_date(as_of)
    per_month = rs.groupBy(month.alias("service_month")).agg(
        F.count(F.lit(1)).alias("claims"),
        *[F.count_if(seen & (days <= h)).alias(f"within_{h}") for h in horizons])
    curve = F.explode(F.array(*[
        F.struct(F.lit(h).alias("days"), F.col(f"within_{h}").alias("resolved")) for h in horizons]))
    return per_month.select("service_month", "claims", curve.alias("h")).select(
        "service_month", "h.days", "claims", "h.resolved",
        pct(F.col("h.resolved"), F.col("claims")).alias("resolved_pct"),
        (F.date_add(F.last_day("service_month"), F.col("h.days")) <= as_date(as_of)).alias("complete"))


def claims_per_encounter(rs: DataFrame) -> DataFrame:
    """How many encounters carry exactly n claims."""
    per_enc = rs.groupBy("encounter_id").agg(F.count_distinct("claim_id").alias("n"))
    out = per_enc.groupBy("n").agg(F.count(F.lit(1)).alias("encounters"))
    return out.select(F.col("n").cast("long").alias("claims_per_encounter"),
                      F.col("encounters").cast("long"),
                      (F.col("n") * F.col("encounters")).cast("long").alias("claims"))


def approx_distinct_patients(rs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact claims and HyperLogLog++ estimates of distinct patients and encounters."""
    per = rs.withColumn("service_month", F.trunc("service_date", "month")) \
        .groupBy("payer_type", "service_month").agg(
            F.count(F.lit(1)).alias("claims"),
            F.approx_count_distinct("patient_key", rsd).alias("patients"),
            F.approx_count_distinct("encounter_id", rsd).alias("encounters"))
    return per.select("payer_type", "service_month", F.col("claims").cast("long"),
                      F.col("patients").cast("long"), F.col("encounters").cast("long"))


def approx_days_to_resolve_quantiles(rs: DataFrame) -> DataFrame:
    """Median, p90 and p99 of days from service to resolution per payer type.

    Rows are counted per day first; each quantile is the day whose running count is nearest to its
    share of the rows, within 1% of them. Where ties leave no such day, it is the day that holds that rank.
    """
    per_day = (rs.where(F.col("resolved_date").isNotNull())
               .groupBy("payer_type", F.datediff("resolved_date", "service_date").alias("days"))
               .agg(F.count(F.lit(1)).alias("n")).where(F.col("days").isNotNull()))
    group = Window.partitionBy("payer_type")
    ranked = per_day.withColumn("upto", F.sum("n").over(group.orderBy("days"))) \
        .withColumn("total", F.sum("n").over(group))

    def quantile(q: float) -> Column:
        off = F.abs(F.col("upto") - q * F.col("total"))
        close = off <= 0.01 * F.col("total")
        return F.min_by("days", F.struct(
            F.when(close, 0).when(F.col("upto") >= q * F.col("total"), 1).otherwise(2),
            F.when(close, off).otherwise(F.col("upto")), F.col("days"))).cast("int")
    quantiles = [quantile(q).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))]
    return ranked.groupBy("payer_type").agg(F.sum("n").cast("long").alias("resolved"), *quantiles)


def approx_billed_quantiles_by_department(rs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and p95 of billed dollars per department, with the exact mean."""
    per = rs.groupBy("department").agg(
        F.count(F.lit(1)).alias("claims"),
        F.percentile_approx("billed_amount", [0.25, 0.5, 0.75, 0.95], accuracy).alias("q"),
        (F.sum("billed_amount").cast("double") / F.count("billed_amount")).alias("mean_billed"))
    names = ("p25", "p50", "p75", "p95")
    return per.select("department", F.col("claims").cast("long"),
                      *[F.col("q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(names)],
                      "mean_billed")


# -- comparison over time and triage ----------------------------------------------------------

#: KPIs that change in points or days; the others change in percent.
POINT_KPIS = ("collection_rate", "approval_rate", "denial_rate", "avg_days_in_ar")
PERIOD_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def kpi_change_by_group(rs: DataFrame, as_of="2025-12-31", by: str = "department", period: str = "month") -> DataFrame:
    """Ten KPIs per value of ``by`` and ``period``, with their change from the period before and a year earlier.

    Earlier periods are found by calendar distance, so a group without claims in a period has no
    previous value after it. NULL is a group of its own.
    """
    months = PERIOD_MONTHS[period]
    start = F.trunc("service_date", period)
    sums = rs.groupBy(F.col(by).alias("group_value"), start.alias("period_start")).agg(
        F.count_distinct("encounter_id").alias("encounters"), F.count(F.lit(1)).alias("claims"),
        *[F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(n)
          for n, c in (("billed", "billed_amount"), ("allowed", "allowed_amount"), ("paid", "paid_amount"))],
        count_status(DENIED).alias("denied"), F.coalesce(F.sum(underpaid_amount()).cast("double"), F.lit(0.0)).alias("underpayment"),
        F.avg(days_in_ar(as_of)).alias("avg_days_in_ar"))
    kpis = sums.withColumns({"collection_rate": pct(F.col("paid"), F.col("billed")), "approval_rate": pct(F.col("allowed"), F.col("billed")),
                             "denial_rate": pct(F.col("denied"), F.col("claims"))})
    names = ("encounters", "claims", "billed", "allowed", "paid", "collection_rate", "approval_rate", "denial_rate", "underpayment", "avg_days_in_ar")
    values = kpis.select("group_value", "period_start", F.inline(F.array(*[
        F.struct(F.lit(n).alias("kpi"), F.col(n).cast("double").alias("value")) for n in names])))
    number = F.year("period_start") * 12 + F.month("period_start")
    order = Window.partitionBy("group_value", "kpi").orderBy(number)

    def change(earlier: str) -> Column:
        difference = F.col("value") - F.col(earlier)
        return F.when(F.col("kpi").isin(*POINT_KPIS), difference).otherwise(pct(difference, F.col(earlier)))
    return (values.withColumns({n: F.max("value").over(order.rangeBetween(-back, -back))
                                for n, back in (("previous_value", months), ("year_ago_value", 12))})
            .select("group_value", "period_start", "kpi", "value", "previous_value", change("previous_value").alias("change"),
                    "year_ago_value", change("year_ago_value").alias("year_ago_change")))


def denied_claim_triage(rs: DataFrame, as_of="2025-12-31", appeal_cost: float = 0.0) -> DataFrame:
    """What to do with each denied claim, by what past appeals for the same reason and payer type recovered.

    A claim whose appeal was lost is written off and one under appeal waits. Of the others those are
    appealed whose expected recovery exceeds ``appeal_cost``, or is unknown for lack of past appeals.
    """
    claims = rs.withColumn("reason", normalized_reason())
    decided = F.col("appealed") & F.col("appeal_won").isNotNull()
    won = F.coalesce(F.sum(F.when(F.col("appeal_won"), F.col("paid_amount"))), F.lit(0))
    past = claims.where(decided).groupBy(F.col("reason").alias("past_reason"), F.col("payer_type").alias("past_payer")).agg(
        F.count(F.lit(1)).alias("past_appeals"), ratio(won, F.sum("billed_amount")).alias("recovery_rate"))
    alike = F.col("reason").eqNullSafe(F.col("past_reason")) & F.col("payer_type").eqNullSafe(F.col("past_payer"))
    expected = F.col("recovery_rate") * F.col("billed_amount").cast("double")
    action = (F.when(F.col("appealed") & ~F.col("appeal_won"), "write off").when(F.col("appealed"), "await appeal")
              .when(expected <= appeal_cost, "write off").otherwise("appeal"))
    return claims.where(is_status(DENIED)).join(past, alike, "left").select(
        "claim_id", "payer_type", "reason", age_days(as_of).alias("age_days"), "billed_amount",
        F.coalesce("past_appeals", F.lit(0)).cast("long").alias("past_appeals"), "recovery_rate", expected.alias("expected_recovery"),
        action.alias("action"))
