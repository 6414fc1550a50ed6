"""Revenue-cycle jobs over the claims change feed.

Each job reads ``claims`` (and ``payers`` where named), reduces the feed to current claims,
keeps the reporting set for ``as_of`` and runs one report. ``*_SQL`` constants state the same
results in DuckDB SQL for the default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carespark.functions.formatting import format_trend_report
from carespark.operators import claims as C
from carespark.operators import revenue as R
from carespark.sources.tables import read_claims, read_payers

AS_OF = "2025-12-31"


def reporting(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return C.reporting_claims(read_claims(spark, root), as_of)


def kpi_summary(spark, root, as_of=AS_OF):
    return R.kpi_summary(reporting(spark, root, as_of), as_of)


def revenue_funnel(spark, root, as_of=AS_OF):
    return R.revenue_funnel(reporting(spark, root, as_of))


def department_denials(spark, root, as_of=AS_OF):
    return R.department_denials(reporting(spark, root, as_of))


def department_performance(spark, root, as_of=AS_OF):
    return R.department_performance(reporting(spark, root, as_of))


def denial_reasons(spark, root, as_of=AS_OF):
    return R.denial_reasons(reporting(spark, root, as_of))


def denial_reason_concentration(spark, root, as_of=AS_OF, n=3):
    return R.denial_reason_concentration(R.denial_reasons(reporting(spark, root, as_of)), n)


def payer_denials(spark, root, as_of=AS_OF, baseline="Medicare"):
    return R.payer_denials(reporting(spark, root, as_of), baseline)


def denials_by_reason_and_payer(spark, root, as_of=AS_OF):
    return R.denials_by_reason_and_payer(reporting(spark, root, as_of))


def denial_summary(spark, root, as_of=AS_OF, amount_column="billed_amount"):
    return R.denial_summary(reporting(spark, root, as_of), amount_column)


def appeal_outcomes_by_reason(spark, root, as_of=AS_OF):
    return R.appeal_outcomes_by_reason(reporting(spark, root, as_of))


def payer_mix(spark, root, as_of=AS_OF):
    return R.payer_mix(reporting(spark, root, as_of))


def payer_revenue(spark, root, as_of=AS_OF):
    return R.payer_revenue(reporting(spark, root, as_of))


def payer_scorecard(spark, root, as_of=AS_OF):
    return R.payer_scorecard(reporting(spark, root, as_of), as_of)


def payer_plan_scorecard(spark, root, as_of=AS_OF):
    return R.payer_plan_scorecard(reporting(spark, root, as_of), read_payers(spark, root), as_of)


def rank_payers_by_collection_rate(spark, root, as_of=AS_OF):
    return R.rank_payers_by_collection_rate(R.payer_scorecard(reporting(spark, root, as_of), as_of))


def rank_departments_by_denial_rate(spark, root, as_of=AS_OF, n=3, min_claims=1):
    return R.rank_departments_by_denial_rate(
        R.department_denials(reporting(spark, root, as_of)), n, min_claims)


def collection_opportunity(spark, root, as_of=AS_OF, target=65.0):
    return R.collection_opportunity(reporting(spark, root, as_of), target)


def denial_reduction_value(spark, root, as_of=AS_OF, target=8.0):
    return R.denial_reduction_value(reporting(spark, root, as_of), target)


def preventable_denials_by_department(spark, root, as_of=AS_OF):
    return R.preventable_denials_by_department(reporting(spark, root, as_of))


def ar_aging(spark, root, as_of=AS_OF, edges=R.AR_EDGES):
    return R.ar_aging(reporting(spark, root, as_of), as_of, edges)


def ar_summary(spark, root, as_of=AS_OF, edges=R.AR_EDGES):
    return R.ar_summary(R.ar_aging(reporting(spark, root, as_of), as_of, edges))


def ar_aging_by_payer(spark, root, as_of=AS_OF, edges=R.AR_EDGES):
    return R.ar_aging_by_payer(reporting(spark, root, as_of), as_of, edges)


def aged_claims_by_status(spark, root, as_of=AS_OF, over=120):
    return R.aged_claims_by_status(reporting(spark, root, as_of), as_of, over)


def claims_decision_worklist(spark, root, as_of=AS_OF, age=90, lead=15, business_days=10):
    return R.claims_decision_worklist(reporting(spark, root, as_of), as_of, age, lead, business_days)


def underpayment_by_department(spark, root, as_of=AS_OF):
    return R.underpayment_by_department(reporting(spark, root, as_of))


def underpayment_concentration(spark, root, as_of=AS_OF, n=3):
    return R.underpayment_concentration(R.underpayment_by_department(reporting(spark, root, as_of)), n)


def underpayment_by_month(spark, root, as_of=AS_OF):
    return R.underpayment_by_month(reporting(spark, root, as_of), as_of)


def underpayment_worklist(spark, root, as_of=AS_OF, k=100):
    return R.underpayment_worklist(reporting(spark, root, as_of), k)


def monthly_trend(spark, root, as_of=AS_OF, start="2024-01-01", end="2025-12-01"):
    return R.monthly_trend(reporting(spark, root, as_of), as_of, start, end)


def period_delta(spark, root, as_of=AS_OF):
    return R.period_delta(reporting(spark, root, as_of), as_of)


def trend_change(spark, root, as_of=AS_OF):
    return R.trend_change(monthly_trend(spark, root, as_of))


def recent_months(spark, root, as_of=AS_OF, n=6):
    return R.recent_months(monthly_trend(spark, root, as_of), n)


def format_trend_report_job(spark, root, as_of=AS_OF, n=6):
    return format_trend_report(recent_months(spark, root, as_of, n))


def flag_immature_months(spark, root, as_of=AS_OF, days=90):
    return R.flag_immature_months(monthly_trend(spark, root, as_of), as_of, days)


def claim_resolution_cohorts(spark, root, as_of=AS_OF, horizons=(30, 60, 90)):
    return R.claim_resolution_cohorts(reporting(spark, root, as_of), as_of, horizons)


def claims_per_encounter(spark, root, as_of=AS_OF):
    return R.claims_per_encounter(reporting(spark, root, as_of))


def approx_distinct_patients(spark, root, as_of=AS_OF):
    return R.approx_distinct_patients(reporting(spark, root, as_of))


def approx_days_to_resolve_quantiles(spark, root, as_of=AS_OF):
    return R.approx_days_to_resolve_quantiles(reporting(spark, root, as_of))


def approx_billed_quantiles_by_department(spark, root, as_of=AS_OF):
    return R.approx_billed_quantiles_by_department(reporting(spark, root, as_of))


def claims_data_quality(spark, root):
    return C.feed_quality(read_claims(spark, root), read_payers(spark, root))


# -- reference SQL (DuckDB) -------------------------------------------------------------------

REPORTING_SET_SQL = """
WITH cur AS (
  SELECT * FROM claims
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC) = 1
), rs AS (
  SELECT * FROM cur WHERE service_date IS NOT NULL AND service_date <= DATE '2025-12-31'
)
"""

KPI_SUMMARY_SQL = REPORTING_SET_SQL + """
SELECT count(DISTINCT encounter_id) AS encounters, count(*) AS claims,
  sum(billed_amount) AS billed, sum(allowed_amount) AS allowed, sum(paid_amount) AS paid,
  sum(paid_amount) AS net_revenue,
  CASE WHEN sum(billed_amount) <> 0 THEN 100.0 * sum(paid_amount)::DOUBLE / sum(billed_amount)::DOUBLE END AS collection_rate,
  CASE WHEN sum(billed_amount) <> 0 THEN 100.0 * sum(allowed_amount)::DOUBLE / sum(billed_amount)::DOUBLE END AS approval_rate,
  CASE WHEN count(*) <> 0 THEN 100.0 * count(*) FILTER (WHERE status = 'Denied') / count(*) END AS denial_rate,
  sum(CASE WHEN status = 'Paid' AND allowed_amount IS NOT NULL AND paid_amount < allowed_amount
      THEN allowed_amount - paid_amount END) AS underpayment,
  avg(date_diff('day', service_date, coalesce(resolved_date, DATE '2025-12-31'))) AS avg_days_in_ar
FROM rs
"""

REVENUE_FUNNEL_SQL = REPORTING_SET_SQL + """
, t AS (SELECT sum(billed_amount) b, sum(allowed_amount) a, sum(paid_amount) p FROM rs)
SELECT 1 AS stage_order, 'Billed' AS stage, b AS amount,
       CASE WHEN b <> 0 THEN 100.0 * b::DOUBLE / b::DOUBLE END AS pct_of_billed, NULL AS loss_from_previous FROM t
UNION ALL SELECT 2, 'Approved', a, CASE WHEN b <> 0 THEN 100.0 * a::DOUBLE / b::DOUBLE END, b - a FROM t
UNION ALL SELECT 3, 'Collected', p, CASE WHEN b <> 0 THEN 100.0 * p::DOUBLE / b::DOUBLE END, a - p FROM t
"""

DEPARTMENT_DENIALS_SQL = REPORTING_SET_SQL + """
, d AS (SELECT department, count(*) AS claims, count(*) FILTER (WHERE status = 'Denied') AS denied FROM rs GROUP BY department)
SELECT department, claims, denied, 100.0 * denied / claims AS denial_rate,
  100.0 * denied / claims - 100.0 * (SELECT sum(denied) FROM d) / (SELECT sum(claims) FROM d) AS points_above_overall
FROM d
"""

DEPARTMENT_PERFORMANCE_SQL = REPORTING_SET_SQL + """
SELECT CASE grouping(department, service_line) WHEN 0 THEN 'line' WHEN 1 THEN 'department' ELSE 'total' END AS level,
  department, service_line, count(*) AS claims, sum(billed_amount) AS billed, sum(paid_amount) AS paid,
  CASE WHEN sum(billed_amount) <> 0 THEN 100.0 * sum(paid_amount)::DOUBLE / sum(billed_amount)::DOUBLE END AS collection_rate,
  100.0 * count(*) FILTER (WHERE status = 'Denied') / count(*) AS denial_rate
FROM rs GROUP BY ROLLUP (department, service_line)
"""

NORMALIZED_REASON_SQL = "nullif(lower(trim(regexp_replace(denial_reason, '\\s+', ' ', 'g'))), '')"

DENIAL_REASONS_SQL = REPORTING_SET_SQL + """
, d AS (SELECT """ + NORMALIZED_REASON_SQL + """ AS reason, count(*) AS denials, sum(billed_amount) AS denied_billed
        FROM rs WHERE status = 'Denied' GROUP BY 1)
SELECT reason, denials, denied_billed, 100.0 * denials / sum(denials) OVER () AS share_pct,
  coalesce(reason IN ('incomplete documentation', 'missing pre-authorization', 'timely filing'), false) AS preventable,
  row_number() OVER (ORDER BY denials DESC, reason ASC NULLS LAST) AS rank
FROM d
"""

DENIAL_REASON_CONCENTRATION_SQL = REPORTING_SET_SQL + """
, d AS (SELECT """ + NORMALIZED_REASON_SQL + """ AS reason, count(*) AS denials
        FROM rs WHERE status = 'Denied' GROUP BY 1),
r AS (SELECT reason, denials, row_number() OVER (ORDER BY denials DESC, reason ASC NULLS LAST) AS rank,
        sum(denials) OVER () AS total FROM d)
SELECT rank, reason, denials,
  sum(denials) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_denials,
  100.0 * sum(denials) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / total AS cumulative_share_pct
FROM r QUALIFY rank <= 3
"""

PAYER_DENIALS_SQL = REPORTING_SET_SQL + """
, d AS (SELECT payer_type, count(*) AS claims, count(*) FILTER (WHERE status = 'Denied') AS denied,
        100.0 * count(*) FILTER (WHERE status = 'Denied') / count(*) AS denial_rate FROM rs GROUP BY payer_type)
SELECT payer_type, claims, denied, denial_rate,
  denial_rate / nullif((SELECT max(denial_rate) FROM d WHERE payer_type = 'Medicare'), 0) AS multiple_of_baseline
FROM d
"""

DENIALS_BY_REASON_AND_PAYER_SQL = REPORTING_SET_SQL + """
SELECT """ + NORMALIZED_REASON_SQL + """ AS reason, payer_type,
  grouping(""" + NORMALIZED_REASON_SQL + """) = 1 AS all_reasons, grouping(payer_type) = 1 AS all_payers,
  count(*) AS denials, sum(billed_amount) AS denied_billed
FROM rs WHERE status = 'Denied' GROUP BY CUBE (""" + NORMALIZED_REASON_SQL + """, payer_type)
"""

DENIAL_SUMMARY_SQL = REPORTING_SET_SQL + """
SELECT count(*) FILTER (WHERE status = 'Denied') AS denied_claims,
  sum(CASE WHEN status = 'Denied' THEN billed_amount END) AS denied_dollars,
  sum(CASE WHEN status = 'Denied' THEN billed_amount END)::DOUBLE / nullif(count(*) FILTER (WHERE status = 'Denied'), 0) AS average_denial,
  count(*) FILTER (WHERE appealed) AS appeals, count(*) FILTER (WHERE appeal_won) AS appeals_won,
  100.0 * count(*) FILTER (WHERE appeal_won) / nullif(count(*) FILTER (WHERE appealed), 0) AS appeal_success_rate
FROM rs
"""

APPEAL_OUTCOMES_BY_REASON_SQL = REPORTING_SET_SQL + """
SELECT """ + NORMALIZED_REASON_SQL + """ AS reason, count(*) AS denied_or_overturned,
  count(*) FILTER (WHERE appealed) AS appeals, count(*) FILTER (WHERE appeal_won) AS won,
  100.0 * count(*) FILTER (WHERE appeal_won) / nullif(count(*) FILTER (WHERE appealed), 0) AS success_rate
FROM rs WHERE """ + NORMALIZED_REASON_SQL + """ IS NOT NULL GROUP BY 1
"""

PAYER_MIX_SQL = REPORTING_SET_SQL + """
SELECT payer_type, count(*) AS claims, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM rs GROUP BY payer_type
"""

PAYER_REVENUE_SQL = REPORTING_SET_SQL + """
SELECT payer_type, sum(paid_amount) AS paid,
  100.0 * sum(paid_amount)::DOUBLE / nullif(sum(sum(paid_amount)) OVER (), 0)::DOUBLE AS revenue_share_pct
FROM rs GROUP BY payer_type
"""

PAYER_SCORECARD_SQL = REPORTING_SET_SQL + """
SELECT payer_type, count(*) AS claims, sum(billed_amount) AS billed, sum(paid_amount) AS paid,
  CASE WHEN sum(billed_amount) <> 0 THEN 100.0 * sum(paid_amount)::DOUBLE / sum(billed_amount)::DOUBLE END AS collection_rate,
  100.0 * count(*) FILTER (WHERE status = 'Denied') / count(*) AS denial_rate,
  avg(date_diff('day', service_date, coalesce(resolved_date, DATE '2025-12-31'))) AS avg_days_in_ar
FROM rs GROUP BY payer_type
"""

PAYER_PLAN_SCORECARD_SQL = REPORTING_SET_SQL + """
, s AS (SELECT payer_id, count(*) AS claims, sum(billed_amount) AS billed, sum(paid_amount) AS paid,
  CASE WHEN sum(billed_amount) <> 0 THEN 100.0 * sum(paid_amount)::DOUBLE / sum(billed_amount)::DOUBLE END AS collection_rate,
  100.0 * count(*) FILTER (WHERE status = 'Denied') / count(*) AS denial_rate,
  avg(date_diff('day', service_date, coalesce(resolved_date, DATE '2025-12-31'))) AS avg_days_in_ar
FROM rs GROUP BY payer_id)
SELECT s.payer_id, p.payer_name, p.payer_type AS plan_type, claims, billed, paid, collection_rate,
  denial_rate, avg_days_in_ar
FROM s LEFT JOIN payers p ON s.payer_id = p.payer_id
"""

RANK_PAYERS_BY_COLLECTION_RATE_SQL = REPORTING_SET_SQL + """
, s AS (SELECT payer_type,
  CASE WHEN sum(billed_amount) <> 0 THEN 100.0 * sum(paid_amount)::DOUBLE / sum(billed_amount)::DOUBLE END AS collection_rate
  FROM rs GROUP BY payer_type)
SELECT payer_type, collection_rate, rank() OVER (ORDER BY collection_rate DESC) AS rank,
  rank() OVER (ORDER BY collection_rate ASC) AS worst_rank
FROM s WHERE payer_type IS NOT NULL AND collection_rate IS NOT NULL
"""

RANK_DEPARTMENTS_BY_DENIAL_RATE_SQL = REPORTING_SET_SQL + """
, d AS (SELECT department, count(*) AS claims, 100.0 * count(*) FILTER (WHERE status = 'Denied') / count(*) AS denial_rate
  FROM rs GROUP BY department)
SELECT * FROM (SELECT department, claims, denial_rate, rank() OVER (ORDER BY denial_rate DESC) AS rank
  FROM d WHERE department IS NOT NULL AND denial_rate IS NOT NULL AND claims >= 1) WHERE rank <= 3
"""

COLLECTION_OPPORTUNITY_SQL = REPORTING_SET_SQL + """
SELECT CASE WHEN grouping(payer_type) = 1 THEN 'ALL' ELSE payer_type END AS payer_type,
  sum(billed_amount) AS billed, sum(paid_amount) AS paid,
  CASE WHEN sum(billed_amount) <> 0 THEN 100.0 * sum(paid_amount)::DOUBLE / sum(billed_amount)::DOUBLE END AS collection_rate,
  greatest(0.0, 0.65 * sum(billed_amount)::DOUBLE - sum(paid_amount)::DOUBLE) AS opportunity
FROM rs GROUP BY ROLLUP (payer_type)
"""

DENIAL_REDUCTION_VALUE_SQL = REPORTING_SET_SQL + """
, d AS (SELECT department, count(*) AS claims, count(*) FILTER (WHERE status = 'Denied') AS denied,
  avg(CASE WHEN status = 'Paid' THEN paid_amount END)::DOUBLE AS mean_payment FROM rs GROUP BY department)
SELECT department, claims, denied, 100.0 * denied / claims AS denial_rate,
  greatest(0.0, denied - 0.08 * claims) AS excess_denials, mean_payment,
  greatest(0.0, denied - 0.08 * claims) * mean_payment AS value
FROM d
"""

PREVENTABLE_DENIALS_BY_DEPARTMENT_SQL = REPORTING_SET_SQL + """
, x AS (SELECT *, status = 'Denied' AND coalesce(""" + NORMALIZED_REASON_SQL + """ IN
  ('incomplete documentation', 'missing pre-authorization', 'timely filing'), false) AS prevent FROM rs)
SELECT department, count(*) AS claims, count(*) FILTER (WHERE status = 'Denied') AS denials,
  count(*) FILTER (WHERE prevent) AS preventable_denials,
  100.0 * count(*) FILTER (WHERE prevent) / count(*) FILTER (WHERE status = 'Denied') AS preventable_share_pct,
  100.0 * count(*) FILTER (WHERE prevent) / count(*) AS preventable_rate,
  coalesce(sum(CASE WHEN prevent THEN billed_amount END), 0) AS preventable_billed
FROM x GROUP BY department HAVING count(*) FILTER (WHERE status = 'Denied') > 0
"""

_OPEN_BANDS_SQL = REPORTING_SET_SQL + """
, o AS (SELECT *, billed_amount - paid_amount AS open_dollars,
  CASE WHEN date_diff('day', service_date, DATE '2025-12-31') <= 30 THEN 1
       WHEN date_diff('day', service_date, DATE '2025-12-31') <= 60 THEN 2
       WHEN date_diff('day', service_date, DATE '2025-12-31') <= 90 THEN 3
       WHEN date_diff('day', service_date, DATE '2025-12-31') <= 120 THEN 4 ELSE 5 END AS band_order
  FROM rs WHERE status IN ('Denied', 'Pending')),
bands AS (SELECT * FROM (VALUES (1, '0-30 days'), (2, '31-60 days'), (3, '61-90 days'),
  (4, '91-120 days'), (5, '120+ days')) AS b(band_order, age_band))
"""

AR_AGING_SQL = _OPEN_BANDS_SQL + """
SELECT b.band_order, b.age_band, count(o.claim_id) AS claims, coalesce(sum(o.open_dollars), 0) AS open_amount
FROM bands b LEFT JOIN o ON o.band_order = b.band_order GROUP BY b.band_order, b.age_band
"""

AR_SUMMARY_SQL = _OPEN_BANDS_SQL + """
, a AS (SELECT b.band_order, b.age_band, count(o.claim_id) AS claims, coalesce(sum(o.open_dollars), 0) AS open_amount
  FROM bands b LEFT JOIN o ON o.band_order = b.band_order GROUP BY b.band_order, b.age_band)
SELECT band_order, age_band, open_amount, claims, sum(open_amount) OVER () AS total_open,
  100.0 * open_amount::DOUBLE / nullif(sum(open_amount) OVER (), 0)::DOUBLE AS share_pct
FROM a
"""

AR_AGING_BY_PAYER_SQL = _OPEN_BANDS_SQL + """
, p AS (SELECT DISTINCT payer_type FROM o),
g AS (SELECT payer_type, band_order, count(*) AS claims, sum(open_dollars) AS open_amount FROM o GROUP BY ALL),
x AS (SELECT p.payer_type, b.band_order, b.age_band, coalesce(g.claims, 0) AS claims,
  coalesce(g.open_amount, 0) AS open_amount
  FROM p CROSS JOIN bands b LEFT JOIN g ON g.payer_type IS NOT DISTINCT FROM p.payer_type AND g.band_order = b.band_order)
SELECT *, 100.0 * open_amount::DOUBLE / nullif(sum(open_amount) OVER (PARTITION BY payer_type), 0)::DOUBLE AS share_pct FROM x
"""

AGED_CLAIMS_BY_STATUS_SQL = REPORTING_SET_SQL + """
, s AS (SELECT * FROM (VALUES ('Denied'), ('Pending')) AS v(status)),
o AS (SELECT * FROM rs WHERE status IN ('Denied', 'Pending') AND date_diff('day', service_date, DATE '2025-12-31') > 120)
SELECT s.status, count(o.claim_id) AS claims, coalesce(sum(o.billed_amount - o.paid_amount), 0) AS open_amount,
  coalesce(sum(o.paid_amount), 0) AS collected
FROM s LEFT JOIN o ON o.status = s.status GROUP BY s.status
"""

CLAIMS_DECISION_WORKLIST_SQL = REPORTING_SET_SQL + """
, o AS (SELECT *, date_diff('day', service_date, DATE '2025-12-31') AS age_days, service_date + 90 AS day_90
  FROM rs WHERE status IN ('Denied', 'Pending')),
due AS (SELECT claim_id, max(d) AS decision_due FROM (
  SELECT claim_id, d, row_number() OVER (PARTITION BY claim_id ORDER BY d) AS k FROM (
    SELECT claim_id, unnest(generate_series(day_90 + 1, day_90 + 23, INTERVAL 1 DAY))::DATE AS d FROM o WHERE age_days >= 75)
  WHERE isodow(d) <= 5) WHERE k = 10 GROUP BY claim_id)
SELECT o.claim_id, status, department, payer_type, service_date, age_days,
  billed_amount - paid_amount AS open_amount, due.decision_due, due.decision_due < DATE '2025-12-31' AS overdue
FROM o JOIN due USING (claim_id) WHERE age_days >= 75
"""

UNDERPAID_SQL = "(status = 'Paid' AND allowed_amount IS NOT NULL AND paid_amount < allowed_amount)"

UNDERPAYMENT_BY_DEPARTMENT_SQL = REPORTING_SET_SQL + """
, d AS (SELECT department, count(*) FILTER (WHERE """ + UNDERPAID_SQL + """) AS underpaid_claims,
  coalesce(sum(CASE WHEN """ + UNDERPAID_SQL + """ THEN allowed_amount - paid_amount END), 0) AS underpaid_amount
  FROM rs GROUP BY department)
SELECT *, 100.0 * underpaid_amount::DOUBLE / nullif(sum(underpaid_amount) OVER (), 0)::DOUBLE AS share_pct FROM d
"""

UNDERPAYMENT_CONCENTRATION_SQL = REPORTING_SET_SQL + """
, d AS (SELECT department,
  coalesce(sum(CASE WHEN """ + UNDERPAID_SQL + """ THEN allowed_amount - paid_amount END), 0) AS underpaid_amount
  FROM rs GROUP BY department),
r AS (SELECT *, row_number() OVER (ORDER BY underpaid_amount DESC, department ASC NULLS LAST) AS rank,
  sum(underpaid_amount) OVER () AS total FROM d)
SELECT rank, department, underpaid_amount,
  sum(underpaid_amount) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_amount,
  100.0 * (sum(underpaid_amount) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE
    / nullif(total, 0)::DOUBLE AS cumulative_share_pct
FROM r QUALIFY rank <= 3
"""

UNDERPAYMENT_BY_MONTH_SQL = REPORTING_SET_SQL + """
, m AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(service_date)) FROM rs),
  DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month),
g AS (SELECT date_trunc('month', service_date)::DATE AS month, count(*) FILTER (WHERE status = 'Paid') AS paid_claims,
  count(*) FILTER (WHERE """ + UNDERPAID_SQL + """) AS underpaid_claims,
  sum(CASE WHEN """ + UNDERPAID_SQL + """ THEN allowed_amount - paid_amount END) AS underpaid_amount FROM rs GROUP BY 1)
SELECT m.month, coalesce(paid_claims, 0) AS paid_claims, coalesce(underpaid_claims, 0) AS underpaid_claims,
  coalesce(underpaid_amount, 0) AS underpaid_amount,
  100.0 * underpaid_claims / nullif(paid_claims, 0) AS underpaid_pct
FROM m LEFT JOIN g USING (month)
"""

UNDERPAYMENT_WORKLIST_SQL = REPORTING_SET_SQL + """
SELECT department, rank, claim_id, payer_id, payer_type, service_date, allowed, paid, underpaid FROM (
  SELECT department, row_number() OVER (PARTITION BY department ORDER BY allowed_amount - paid_amount DESC, claim_id) AS rank,
    claim_id, payer_id, payer_type, service_date, allowed_amount AS allowed, paid_amount AS paid,
    allowed_amount - paid_amount AS underpaid
  FROM rs WHERE """ + UNDERPAID_SQL + """) WHERE rank <= 100
"""

_MONTHLY_TREND_CTE = REPORTING_SET_SQL + """
, m AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month),
g AS (SELECT date_trunc('month', service_date)::DATE AS month, count(*) AS claims,
  sum(billed_amount) AS billed, sum(paid_amount) AS paid, count(*) FILTER (WHERE status = 'Denied') AS denied,
  avg(date_diff('day', service_date, coalesce(resolved_date, DATE '2025-12-31'))) AS avg_days_in_ar
  FROM rs GROUP BY 1),
trend AS (SELECT m.month, coalesce(claims, 0) AS claims,
  100.0 * paid::DOUBLE / nullif(billed, 0)::DOUBLE AS collection_rate, coalesce(paid, 0) AS amount_collected,
  100.0 * denied / nullif(claims, 0) AS denial_rate, avg_days_in_ar
  FROM m LEFT JOIN g USING (month))
"""

MONTHLY_TREND_SQL = _MONTHLY_TREND_CTE + "SELECT * FROM trend"

RECENT_MONTHS_SQL = _MONTHLY_TREND_CTE + "SELECT * FROM (SELECT * FROM trend ORDER BY month DESC LIMIT 6) ORDER BY month"

FLAG_IMMATURE_MONTHS_SQL = _MONTHLY_TREND_CTE + """
SELECT month, claims, collection_rate, date_diff('day', last_day(month), DATE '2025-12-31') AS days_since_month_end,
  date_diff('day', last_day(month), DATE '2025-12-31') < 90 AS immature FROM trend
"""

TREND_CHANGE_SQL = _MONTHLY_TREND_CTE + """
, l AS (SELECT month, 'collection_rate' AS measure, collection_rate AS v FROM trend
  UNION ALL SELECT month, 'amount_collected', amount_collected::DOUBLE FROM trend
  UNION ALL SELECT month, 'denial_rate', denial_rate FROM trend
  UNION ALL SELECT month, 'avg_days_in_ar', avg_days_in_ar FROM trend),
names AS (SELECT * FROM (VALUES ('collection_rate'), ('amount_collected'), ('denial_rate'), ('avg_days_in_ar')) v(measure)),
ends AS (SELECT measure, min(month) AS first_month, arg_min(v, month) AS first_value, max(month) AS last_month,
  arg_max(v, month) AS last_value FROM l WHERE v IS NOT NULL GROUP BY measure)
SELECT names.measure, first_month, first_value, last_month, last_value, last_value - first_value AS change
FROM names LEFT JOIN ends USING (measure)
"""

PERIOD_DELTA_SQL = REPORTING_SET_SQL + """
, q AS (SELECT unnest(generate_series((SELECT date_trunc('quarter', min(service_date)) FROM rs),
  DATE '2025-10-01', INTERVAL 3 MONTH))::DATE AS quarter_start),
g AS (SELECT date_trunc('quarter', service_date)::DATE AS quarter_start, count(*) AS claims,
  100.0 * sum(paid_amount)::DOUBLE / nullif(sum(billed_amount), 0)::DOUBLE AS collection_rate,
  100.0 * count(*) FILTER (WHERE status = 'Denied') / count(*) AS denial_rate,
  avg(date_diff('day', service_date, coalesce(resolved_date, DATE '2025-12-31'))) AS avg_days_in_ar
  FROM rs GROUP BY 1),
x AS (SELECT q.quarter_start, coalesce(claims, 0) AS claims, collection_rate, denial_rate, avg_days_in_ar
  FROM q LEFT JOIN g USING (quarter_start))
SELECT *, 100.0 * (claims - lag(claims) OVER w) / nullif(lag(claims) OVER w, 0) AS claims_change_pct,
  collection_rate - lag(collection_rate) OVER w AS collection_rate_change,
  denial_rate - lag(denial_rate) OVER w AS denial_rate_change,
  avg_days_in_ar - lag(avg_days_in_ar) OVER w AS days_in_ar_change
FROM x WINDOW w AS (ORDER BY quarter_start)
"""

CLAIMS_PER_ENCOUNTER_SQL = REPORTING_SET_SQL + """
SELECT n AS claims_per_encounter, count(*) AS encounters, n * count(*) AS claims
FROM (SELECT encounter_id, count(DISTINCT claim_id) AS n FROM rs GROUP BY encounter_id) GROUP BY n
"""

CLAIMS_FOR_PERIOD_SQL = """
SELECT * FROM claims
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC) = 1
  AND service_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
"""

CLAIMS_DATA_QUALITY_SQL = """
WITH f AS (
  SELECT c.claim_id, c.updated_at,
    (c.status IS NULL OR c.status NOT IN ('Paid', 'Denied', 'Pending')) AS status_invalid,
    c.service_date IS NULL AS service_date_missing,
    coalesce(c.billed_amount <= 0, false) AS billed_not_positive,
    coalesce(c.allowed_amount IS NOT NULL AND c.paid_amount > c.allowed_amount, false) AS paid_over_allowed,
    coalesce(c.resolved_date < c.service_date, false) AS resolved_before_service,
    (c.payer_id IS NULL OR c.payer_id NOT IN (SELECT payer_id FROM payers)) AS payer_unknown,
    coalesce(c.status = 'Denied' AND (c.denial_reason IS NULL OR trim(c.denial_reason) = ''), false) AS reason_missing,
    c.loaded_at > c.updated_at + INTERVAL 24 HOUR AS late_load
  FROM claims c),
g AS (SELECT claim_id, updated_at, count(*) AS n, bool_or(status_invalid) AS status_invalid,
  bool_or(service_date_missing) AS service_date_missing, bool_or(billed_not_positive) AS billed_not_positive,
  bool_or(paid_over_allowed) AS paid_over_allowed, bool_or(resolved_before_service) AS resolved_before_service,
  bool_or(payer_unknown) AS payer_unknown, bool_or(reason_missing) AS reason_missing, bool_or(late_load) AS late_load
  FROM f GROUP BY claim_id, updated_at),
l AS (
  SELECT 'status_invalid' AS code, claim_id, n AS rows FROM g WHERE status_invalid
  UNION ALL SELECT 'service_date_missing', claim_id, n FROM g WHERE service_date_missing
  UNION ALL SELECT 'billed_not_positive', claim_id, n FROM g WHERE billed_not_positive
  UNION ALL SELECT 'paid_over_allowed', claim_id, n FROM g WHERE paid_over_allowed
  UNION ALL SELECT 'resolved_before_service', claim_id, n FROM g WHERE resolved_before_service
  UNION ALL SELECT 'payer_unknown', claim_id, n FROM g WHERE payer_unknown
  UNION ALL SELECT 'reason_missing', claim_id, n FROM g WHERE reason_missing
  UNION ALL SELECT 'duplicate_row', claim_id, n - 1 FROM g WHERE n > 1
  UNION ALL SELECT 'late_load', claim_id, n FROM g WHERE late_load),
codes AS (SELECT * FROM (VALUES ('status_invalid'), ('service_date_missing'), ('billed_not_positive'),
  ('paid_over_allowed'), ('resolved_before_service'), ('payer_unknown'), ('reason_missing'),
  ('duplicate_row'), ('late_load')) v(code))
SELECT codes.code, coalesce(sum(l.rows), 0) AS rows, count(DISTINCT l.claim_id) AS claims,
  100.0 * coalesce(sum(l.rows), 0) / nullif((SELECT count(*) FROM claims), 0) AS pct_rows
FROM codes LEFT JOIN l USING (code) GROUP BY codes.code
"""

FORMAT_TREND_REPORT_SQL = _MONTHLY_TREND_CTE + """
, recent AS (SELECT * FROM (SELECT * FROM trend ORDER BY month DESC LIMIT 6))
SELECT month, strftime(month, '%b %Y') AS month_label,
  printf('%.1f%%', collection_rate) AS collection_rate,
  '$' || printf('%.1f', amount_collected::DOUBLE / 1000000.0) || 'M' AS amount_collected,
  printf('%.1f%%', denial_rate) AS denial_rate,
  trunc(avg_days_in_ar)::BIGINT::VARCHAR || ' days' AS days_in_ar
FROM recent ORDER BY month
"""

CLAIM_RESOLUTION_COHORTS_SQL = """
WITH current AS (
  SELECT * FROM claims QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC) = 1)
SELECT CAST(date_trunc('month', service_date) AS DATE) AS service_month, days, count(*) AS claims,
       count(*) FILTER (resolved_date <= DATE '2025-12-31' AND resolved_date - service_date <= days) AS resolved,
       100.0 * count(*) FILTER (resolved_date <= DATE '2025-12-31' AND resolved_date - service_date <= days)
         / count(*) AS resolved_pct,
       last_day(min(service_date)) + any_value(days) <= DATE '2025-12-31' AS complete
FROM current, (VALUES (30), (60), (90)) horizons(days)
WHERE service_date <= DATE '2025-12-31'
GROUP BY ALL
"""
