"""Claims feed jobs that write tables: ingestion with quarantine, the claim history and
current claims, period extracts and the full dashboard refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.config import scratch_path
from carespark.operators import claims as C
from carespark.operators import revenue as R
from carespark.schemas import CLAIM_COLUMNS, CLAIMS
from carespark.sources import history
from carespark.sources.sinks import read_report, remove_table, write_report
from carespark.sources.tables import read_claims, read_payers

AS_OF = "2025-12-31"


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or scratch_path(spark, name)


def ingest_claims(spark, root, out=None):
    """Check raw claim rows; valid rows go to ``<out>/route=valid``, the rest with their
    problems to ``<out>/route=quarantine``, in one pass. Returns every row with ``problems``."""
    out = _out(spark, out, "claims_ingest")
    checked = C.check_claims(read_claims(spark, root), read_payers(spark, root))
    routed = checked.withColumn("route", F.when(F.size("problems") == 0, "valid").otherwise("quarantine"))
    write_report(routed, out, partition_by=["route"])
    return spark.read.parquet(out).select(*CLAIM_COLUMNS, "problems")


def add_claim_versions(claims: DataFrame, target: str) -> None:
    """Append the claim versions that the history at ``target`` does not hold yet."""
    history.add_versions(claims.select(*CLAIM_COLUMNS), target, "claim_id", "updated_at")


def read_claim_versions(spark: SparkSession, target: str) -> DataFrame:
    return history.stored_versions(spark, target, CLAIMS)


def read_current_claims(spark: SparkSession, target: str) -> DataFrame:
    """Each claim's latest version in the history at ``target``, with its number of ``versions``."""
    return C.current_claims_with_versions(read_claim_versions(spark, target)).select(*CLAIM_COLUMNS, "versions")


def claims_current_upsert(spark, root, target=None):
    """Merge the feed into the claim history at ``target``; returns the current claims."""
    target = _out(spark, target, "claims_history")
    add_claim_versions(read_claims(spark, root), target)
    return read_current_claims(spark, target)


def claims_history(spark, root, target=None):
    """Merge the feed into the claim history at ``target``; returns every version with the time it was valid."""
    target = _out(spark, target, "claims_history")
    add_claim_versions(read_claims(spark, root), target)
    return C.numbered_versions(read_claim_versions(spark, target)).select(*CLAIM_COLUMNS, "version", "valid_to")


def publish_current_claims(spark: SparkSession, target: str, out: str) -> str:
    """Write the current claims of the history at ``target`` as a table with a folder per service month."""
    return write_report(C.with_service_month(read_current_claims(spark, target)), out, partition_by=["service_month"])


def claims_for_period(spark, root, start="2024-01-01", end="2025-12-31", current=None):
    """Current claims with a service date from ``start`` to ``end``.

    They come from the feed, or from a table of current claims (``publish_current_claims``), of which only
    the months of the period are read.
    """
    claims = spark.read.parquet(current) if current else C.current_claims(read_claims(spark, root))
    return C.claims_for_period(claims, start, end).select(*CLAIM_COLUMNS)


DASHBOARD_REPORTS = (
    "kpi_summary", "revenue_funnel", "department_denials", "denial_reasons", "payer_denials",
    "denial_summary", "payer_mix", "payer_revenue", "payer_scorecard", "ar_aging", "ar_summary",
    "aged_claims_by_status", "underpayment_by_department", "monthly_trend", "recent_months",
)


def dashboard_tables(rs: DataFrame, as_of=AS_OF) -> dict[str, DataFrame]:
    """Every dashboard report over one reporting set."""
    aging = R.ar_aging(rs, as_of)
    trend = R.monthly_trend(rs, as_of)
    return {
        "kpi_summary": R.kpi_summary(rs, as_of),
        "revenue_funnel": R.revenue_funnel(rs),
        "department_denials": R.department_denials(rs),
        "denial_reasons": R.denial_reasons(rs),
        "payer_denials": R.payer_denials(rs),
        "denial_summary": R.denial_summary(rs),
        "payer_mix": R.payer_mix(rs),
        "payer_revenue": R.payer_revenue(rs),
        "payer_scorecard": R.payer_scorecard(rs, as_of),
        "ar_aging": aging,
        "ar_summary": R.ar_summary(aging),
        "aged_claims_by_status": R.aged_claims_by_status(rs, as_of),
        "underpayment_by_department": R.underpayment_by_department(rs),
        "monthly_trend": trend,
        "recent_months": R.recent_months(trend),
    }


def refresh_dashboard(spark: SparkSession, claims: DataFrame, out: str, as_of=AS_OF,
                      fmt: str = "parquet") -> DataFrame:
    """Recompute and write every dashboard report for ``as_of`` under ``out/as_of=<date>/``.

    The reporting set is written once as a table and every report reads it back, so the
    change feed is deduplicated once per run and report lineage stays short. That table holds
    patient rows: it lies in the session's shared folder and is removed at the end. Reruns for the
    same ``as_of`` overwrite that folder's reports.
    """
    base = f"{out.rstrip('/')}/as_of={as_of}"
    rs_path = scratch_path(spark, "reporting_set")
    counts = []
    try:
        write_report(C.reporting_claims(claims, as_of), rs_path)
        for name, df in dashboard_tables(spark.read.parquet(rs_path), as_of).items():
            path = f"{base}/{name}"
            write_report(df, path, fmt)
            counts.append((name, read_report(spark, path, fmt, df.schema if fmt != "parquet" else None).count()))
    finally:
        remove_table(spark, rs_path)
    return spark.createDataFrame(counts, "report string, rows long")


def revenue_dashboard_refresh(spark, root, as_of=AS_OF, out=None, fmt="parquet"):
    return refresh_dashboard(spark, read_claims(spark, root), _out(spark, out, "dashboard"), as_of, fmt)


# -- reference SQL (DuckDB) -------------------------------------------------------------------

INGEST_CLAIMS_SQL = """
SELECT c.*, list_filter([
    CASE WHEN c.status IS NULL OR c.status NOT IN ('Paid', 'Denied', 'Pending') THEN 'status_invalid' END,
    CASE WHEN c.service_date IS NULL THEN 'service_date_missing' END,
    CASE WHEN c.billed_amount <= 0 THEN 'billed_not_positive' END,
    CASE WHEN c.allowed_amount IS NOT NULL AND c.paid_amount > c.allowed_amount THEN 'paid_over_allowed' END,
    CASE WHEN c.resolved_date < c.service_date THEN 'resolved_before_service' END,
    CASE WHEN c.payer_id IS NULL OR c.payer_id NOT IN (SELECT payer_id FROM payers) THEN 'payer_unknown' END,
    CASE WHEN c.status = 'Denied' AND (c.denial_reason IS NULL OR trim(c.denial_reason) = '') THEN 'reason_missing' END
  ], lambda x: x IS NOT NULL) AS problems
FROM claims c
"""

CLAIMS_CURRENT_UPSERT_SQL = """
SELECT c.*, v.versions FROM (
  SELECT * FROM claims QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC) = 1) c
JOIN (SELECT claim_id, count(DISTINCT updated_at) AS versions FROM claims GROUP BY claim_id) v USING (claim_id)
"""

CLAIMS_HISTORY_SQL = """
SELECT *, row_number() OVER v AS version, lead(updated_at) OVER v AS valid_to FROM (
  SELECT * FROM claims QUALIFY row_number() OVER (PARTITION BY claim_id, updated_at ORDER BY loaded_at) = 1)
WINDOW v AS (PARTITION BY claim_id ORDER BY updated_at)
"""
