"""Claims feed: current versions, the reporting set, row checks and feed quality.

The raw ``claims`` table is a change feed. A claim is submitted (Pending), adjudicated (Paid or
Denied) and sometimes appealed; each step adds a version row with a later ``updated_at``. Rows
load out of order and some arrive twice. Every report reads the *reporting set*: the current
version of each claim whose service date is known and not after ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from carespark.functions.metrics import DENIED, PAID, PENDING, as_date
from carespark.operators.versions import latest_version, latest_with_counts

# Row-level problem codes, in the order they are listed on a row.
PROBLEM_CODES = [
    "status_invalid",
    "service_date_missing",
    "billed_not_positive",
    "paid_over_allowed",
    "resolved_before_service",
    "payer_unknown",
    "reason_missing",
]
FEED_CODES = PROBLEM_CODES + ["duplicate_row", "late_load"]


def current_claims(claims: DataFrame) -> DataFrame:
    """The current version of each claim: its row with the greatest ``updated_at``."""
    return latest_version(claims, "claim_id", "updated_at")


def current_claims_with_versions(claims: DataFrame) -> DataFrame:
    """Current versions plus ``versions``, the count of distinct ``updated_at`` per claim."""
    return latest_with_counts(claims, "claim_id", "updated_at", "versions")


def _by_time() -> WindowSpec:
    return Window.partitionBy("claim_id").orderBy("updated_at")


def version_spans(claims: DataFrame) -> DataFrame:
    """Every version of every claim once, with ``valid_to``: when the next one replaces it, or NULL."""
    following = F.lead("updated_at").over(_by_time())
    spans = claims.withColumn("valid_to", following)
    # Copies of a version follow each other; only the last of them has a later successor.
    return spans.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("updated_at")))


def numbered_versions(claims: DataFrame) -> DataFrame:
    """``version_spans`` with each claim's versions numbered from 1 by time."""
    return version_spans(claims).withColumn("version", F.row_number().over(_by_time()).cast("long"))


def claims_as_of(claims: DataFrame, moment: str) -> DataFrame:
    """All claims as they stood at ``moment``, from a feed or history of their versions."""
    return current_claims(claims.where(F.col("updated_at") <= F.to_timestamp(F.lit(moment))))


def reporting_set(current: DataFrame, as_of="2025-12-31") -> DataFrame:
    """Current claims with a known service date on or before ``as_of``."""
    return current.where(F.col("service_date").isNotNull()
                         & (F.col("service_date") <= as_date(as_of)))


def reporting_claims(claims: DataFrame, as_of="2025-12-31") -> DataFrame:
    """Raw feed to reporting set in one plan."""
    return reporting_set(current_claims(claims), as_of)


def claims_for_period(current: DataFrame, start="2024-01-01", end="2025-12-31") -> DataFrame:
    """Current claims whose service date lies in ``[start, end]``.

    On a current-claims table partitioned by ``service_month`` the month bounds prune whole
    partitions, and the exact date bounds reach the Parquet reader as pushed filters.
    """
    cond = (F.col("service_date") >= as_date(start)) & (F.col("service_date") <= as_date(end))
    if "service_month" in current.columns:
        cond = (F.col("service_month") >= F.trunc(as_date(start), "month")) \
            & (F.col("service_month") <= F.trunc(as_date(end), "month")) & cond
    return current.where(cond)


def with_service_month(df: DataFrame) -> DataFrame:
    return df.withColumn("service_month", F.trunc(F.col("service_date"), "month"))


def problem_flags(claims: DataFrame, payers: DataFrame) -> DataFrame:
    """Add one boolean column ``_p_<code>`` per problem code.

    ``payer_unknown`` needs the payer list; it is joined after reducing it to its distinct ids.
    """
    known = payers.select(F.col("payer_id").alias("_known_payer")).distinct()
    df = claims.join(known, claims["payer_id"] == known["_known_payer"], "left")
    flags = {
        "status_invalid": F.col("status").isNull() | ~F.col("status").isin(PAID, DENIED, PENDING),
        "service_date_missing": F.col("service_date").isNull(),
        "billed_not_positive": F.coalesce(F.col("billed_amount") <= 0, F.lit(False)),
        "paid_over_allowed": F.coalesce(
            F.col("allowed_amount").isNotNull() & (F.col("paid_amount") > F.col("allowed_amount")),
            F.lit(False)),
        "resolved_before_service": F.coalesce(
            F.col("resolved_date") < F.col("service_date"), F.lit(False)),
        "payer_unknown": F.col("payer_id").isNull() | F.col("_known_payer").isNull(),
        "reason_missing": F.coalesce(
            (F.col("status") == DENIED)
            & (F.col("denial_reason").isNull() | (F.trim(F.col("denial_reason")) == "")),
            F.lit(False)),
    }
    return df.withColumns({f"_p_{code}": expr for code, expr in flags.items()}).drop("_known_payer")


def check_claims(claims: DataFrame, payers: DataFrame) -> DataFrame:
    """Every raw row with ``problems``: the codes that apply, in code order; empty when valid."""
    flagged = problem_flags(claims, payers)
    problems = F.filter(F.array(*[F.when(F.col(f"_p_{c}"), F.lit(c)) for c in PROBLEM_CODES]),
                        lambda x: x.isNotNull())
    return flagged.select(*claims.columns, problems.alias("problems"))


def feed_quality(claims: DataFrame, payers: DataFrame) -> DataFrame:
    """Rows and claims per problem code, plus duplicate and late-loaded rows.

    Rows are first combined per ``(claim_id, updated_at)`` (such rows are copies), so the
    per-code counts come from hash aggregations that combine map-side.
    """
    spark = claims.sparkSession
    flagged = problem_flags(claims, payers).withColumn(
        "_p_late_load", F.col("loaded_at") > F.col("updated_at") + F.expr("INTERVAL 24 HOURS"))
    flag_cols = [f"_p_{c}" for c in PROBLEM_CODES] + ["_p_late_load"]
    groups = (flagged.groupBy("claim_id", "updated_at")
              .agg(F.count(F.lit(1)).alias("n"),
                   *[F.max(F.col(c)).alias(c) for c in flag_cols]))
    stacked = groups.select(
        "claim_id", "n",
        F.explode(F.array(
            *[F.struct(F.lit(c).alias("code"), F.col(f"_p_{c}").alias("hit"), F.col("n").alias("rows"))
              for c in PROBLEM_CODES + ["late_load"]],
            F.struct(F.lit("duplicate_row").alias("code"), (F.col("n") > 1).alias("hit"),
                     (F.col("n") - 1).alias("rows")),
            F.struct(F.lit(None).cast("string").alias("code"), F.lit(True).alias("hit"),
                     F.col("n").alias("rows")),
        )).alias("s"))
    per_code = (stacked.where(F.col("s.hit"))
                .groupBy(F.col("s.code").alias("code"))
                .agg(F.sum("s.rows").alias("rows"), F.count_distinct("claim_id").alias("claims")))
    # The row with a NULL code carries the total row count; the table has ten rows at most.
    everything = Window.partitionBy()
    per_code = per_code.withColumn(
        "all_rows", F.max(F.when(F.col("code").isNull(), F.col("rows"))).over(everything))
    order = F.array(*[F.lit(c) for c in FEED_CODES])
    codes = spark.range(1).select(F.explode(order).alias("code"))
    out = codes.join(per_code.where(F.col("code").isNotNull()), "code", "left") \
        .withColumn("all_rows", F.max("all_rows").over(everything))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return (out.select(
        "code", rows.alias("rows"),
        F.coalesce(F.col("claims"), F.lit(0)).cast("long").alias("claims"),
        F.when(F.col("all_rows") > 0, F.lit(100.0) * rows / F.col("all_rows")).alias("pct_rows"),
        F.array_position(order, F.col("code")).alias("_order"))
        .orderBy("_order").drop("_order"))
