"""Streaming jobs run to completion over the files present (``availableNow``).

Each job streams the ``<name>.parquet`` table of the input folder, a single file or a folder of part
files, in arrival order.
"""

from __future__ import annotations

from carespark.config import scratch_path
from carespark.plans.trial_reports import model
from carespark.streaming import feeds


def _source(root: str, name: str) -> str:
    """The one table of that name, as a pattern: a stream would take a plain path for a folder only."""
    return f"{root}/{name}.parque[t]"


def _dirs(spark, work, name):
    base = work or scratch_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def claims_stream_upsert(spark, root, work=None):
    target, checkpoint = _dirs(spark, work, "claims_stream")
    return feeds.stream_current_claims(spark, _source(root, "claims"), target, checkpoint)


def claims_kpi_stream(spark, root, work=None):
    target, checkpoint = _dirs(spark, work, "claims_kpi_stream")
    return feeds.stream_claim_kpis(spark, _source(root, "claims"), target, checkpoint)


def ar_threshold_alerts_stream(spark, root, work=None, as_of="2025-12-31", age=90, lead=15, business_days=10):
    """Alert on each open claim nearing ``age`` days in receivables while the feed arrives, and note when it closes."""
    target, checkpoint = _dirs(spark, work, "claim_alerts")
    return feeds.stream_threshold_alerts(spark, _source(root, "claims"), target, checkpoint, as_of, age=age, lead=lead, business_days=business_days)


def score_submission_stream(spark, root, work=None):
    sink, checkpoint = _dirs(spark, work, "submission_scores")
    return feeds.stream_submission_scores(spark, _source(root, "participant_records"),
                                          model(spark, root), sink, checkpoint)


# -- reference SQL (DuckDB) -------------------------------------------------------------------

CLAIMS_KPI_STREAM_SQL = """
WITH cur AS (SELECT * FROM claims QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC) = 1)
SELECT date_trunc('month', service_date)::DATE AS service_month, count(*) AS claims,
  count(*) FILTER (WHERE status = 'Paid') AS paid_claims, count(*) FILTER (WHERE status = 'Denied') AS denied_claims,
  count(*) FILTER (WHERE status = 'Pending') AS pending_claims, sum(billed_amount) AS billed, sum(paid_amount) AS paid
FROM cur GROUP BY 1
"""

# What is due can change only on the day of a version or when a version's claim comes of age.
AR_THRESHOLD_ALERTS_STREAM_SQL = """
WITH v AS (SELECT DISTINCT claim_id, updated_at, status, department, payer_type, service_date, billed_amount, paid_amount FROM claims),
days AS (SELECT claim_id, updated_at::DATE AS day FROM v UNION SELECT claim_id, service_date + 75 FROM v WHERE service_date IS NOT NULL),
states AS (SELECT day, v.*, coalesce(status IN ('Denied', 'Pending') AND service_date <= day - 75, false) AS due
  FROM days JOIN v USING (claim_id) WHERE day <= DATE '2025-12-31' AND updated_at < day + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY claim_id, day ORDER BY updated_at DESC) = 1),
firsts AS (SELECT * FROM states WHERE due QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY day) = 1),
closed AS (SELECT f.claim_id, min(s.day) AS closed_on FROM firsts f JOIN states s ON s.claim_id = f.claim_id AND s.day > f.day AND NOT s.due GROUP BY ALL)
SELECT claim_id, day AS alert_on, status, department, payer_type, service_date, billed_amount - paid_amount AS open_amount,
  list_filter(generate_series(service_date + 91, service_date + 113, INTERVAL 1 DAY), lambda d: isodow(d) <= 5)[10]::DATE AS decision_due, closed_on
FROM firsts LEFT JOIN closed USING (claim_id)
"""
