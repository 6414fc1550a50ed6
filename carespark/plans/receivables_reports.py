"""Jobs on receivables over time and on single claims, each with the same result as DuckDB SQL."""

from __future__ import annotations

from carespark.operators import receivables
from carespark.operators import revenue as R
from carespark.operators.claims import current_claims
from carespark.operators.rate_change import collection_rate_change
from carespark.plans.revenue_reports import AS_OF, NORMALIZED_REASON_SQL, REPORTING_SET_SQL, reporting
from carespark.sources.tables import read_claims


def payer_aging_trend(spark, root, start="2024-01-01", end="2025-12-01"):
    """Which payers' receivables are ageing: open dollars per month end, payer type and age band."""
    return receivables.aging_trend(read_claims(spark, root), start, end)


def ar_rollforward(spark, root, start="2024-01-01", end="2025-12-01"):
    """Reconcile each department's open receivables from month to month."""
    return receivables.rollforward(read_claims(spark, root), start, end)


def kpi_change_by_group(spark, root, as_of=AS_OF, by="department", period="month"):
    """Headline figures per group and period, against the previous period and a year earlier."""
    return R.kpi_change_by_group(reporting(spark, root, as_of), as_of, by, period)


def denied_claim_triage(spark, root, as_of=AS_OF, appeal_cost=0.0):
    """Whether each denied claim is worth an appeal."""
    return R.denied_claim_triage(reporting(spark, root, as_of), as_of, appeal_cost)


def forecast_collections(spark, root, start="2024-01-01", end="2025-12-01"):
    """What each service month will finally collect, so that recent months are not misread as a dip."""
    return receivables.forecast_collections(read_claims(spark, root), start, end)


def explain_collection_rate_change(spark, root, base=("2024-01-01", "2024-06-30"), period=("2025-01-01", "2025-06-30"), by="payer_type"):
    """Whether the collection rate moved by payer mix or by payer performance, to prepare contract negotiations."""
    return collection_rate_change(current_claims(read_claims(spark, root)), base, period, by)


# -- reference SQL (DuckDB) -------------------------------------------------------------------

_STATES_SQL = """
WITH versions AS (SELECT DISTINCT claim_id, updated_at, payer_type, department, status, service_date, billed_amount, paid_amount FROM claims),
ends AS (SELECT last_day(m::DATE) AS month_end FROM range({first}, DATE '2025-12-02', INTERVAL 1 MONTH) r(m)),
states AS (
  SELECT * FROM ends JOIN versions ON updated_at < month_end + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY month_end, claim_id ORDER BY updated_at DESC) = 1)
"""

PAYER_AGING_TREND_SQL = _STATES_SQL.format(first="DATE '2024-01-01'") + """
, aged AS (SELECT month_end, payer_type, billed_amount - paid_amount AS owed, month_end - service_date AS age
  FROM states WHERE status IN ('Denied', 'Pending') AND service_date <= month_end),
bands(band_order, age_band, low, high) AS (VALUES (1, '0-30 days', 0, 30), (2, '31-60 days', 31, 60), (3, '61-90 days', 61, 90),
  (4, '91-120 days', 91, 120), (5, '120+ days', 121, 99999)),
spine AS (SELECT month_end, payer_type, bands.* FROM ends, (SELECT DISTINCT payer_type FROM aged), bands),
filled AS (SELECT s.month_end, s.payer_type, s.band_order, s.age_band, count(a.age) AS claims, coalesce(sum(a.owed), 0) AS open_amount
  FROM spine s LEFT JOIN aged a ON a.month_end = s.month_end AND a.payer_type IS NOT DISTINCT FROM s.payer_type AND a.age BETWEEN s.low AND s.high
  GROUP BY ALL)
SELECT *, 100.0 * open_amount::DOUBLE / nullif(sum(open_amount) OVER (PARTITION BY month_end, payer_type)::DOUBLE, 0) AS share_pct FROM filled
"""

AR_ROLLFORWARD_SQL = _STATES_SQL.format(first="DATE '2023-12-01'") + """
, sums AS (SELECT month_end, department, sum(billed_amount) AS b, sum(paid_amount) AS p,
    sum(CASE WHEN coalesce(status IN ('Denied', 'Pending'), false) THEN 0 ELSE billed_amount - paid_amount END) AS w
  FROM states WHERE service_date <= month_end GROUP BY ALL),
spine AS (SELECT month_end, department FROM ends, (SELECT DISTINCT department FROM sums WHERE month_end > DATE '2023-12-31')),
filled AS (SELECT s.month_end, s.department, coalesce(b, 0) AS b, coalesce(p, 0) AS p, coalesce(w, 0) AS w
  FROM spine s LEFT JOIN sums x ON x.month_end = s.month_end AND x.department IS NOT DISTINCT FROM s.department),
moved AS (SELECT *, lag(b) OVER d AS b0, lag(p) OVER d AS p0, lag(w) OVER d AS w0 FROM filled WINDOW d AS (PARTITION BY department ORDER BY month_end))
SELECT date_trunc('month', month_end)::DATE AS month, department, b0 - p0 - w0 AS opening, b - b0 AS charges, p - p0 AS payments,
  w - w0 AS write_downs, b - p - w AS closing
FROM moved WHERE month_end > DATE '2023-12-31'
"""

KPI_CHANGE_BY_GROUP_SQL = REPORTING_SET_SQL + """
, g AS (SELECT department AS group_value, date_trunc('month', service_date)::DATE AS period_start,
    count(DISTINCT encounter_id)::DOUBLE AS encounters, count(*)::DOUBLE AS claims, coalesce(sum(billed_amount), 0)::DOUBLE AS billed,
    coalesce(sum(allowed_amount), 0)::DOUBLE AS allowed, coalesce(sum(paid_amount), 0)::DOUBLE AS paid,
    100.0 * paid / nullif(billed, 0) AS collection_rate, 100.0 * allowed / nullif(billed, 0) AS approval_rate,
    100.0 * count(*) FILTER (WHERE status = 'Denied') / count(*) AS denial_rate,
    coalesce(sum(allowed_amount - paid_amount) FILTER (WHERE status = 'Paid' AND paid_amount < allowed_amount), 0)::DOUBLE AS underpayment,
    avg(coalesce(resolved_date, DATE '2025-12-31') - service_date) AS avg_days_in_ar FROM rs GROUP BY ALL),
v AS (SELECT * FROM g UNPIVOT INCLUDE NULLS (value FOR kpi IN (encounters, claims, billed, allowed, paid, collection_rate, approval_rate,
  denial_rate, underpayment, avg_days_in_ar))),
c AS (SELECT v.*, p.value AS previous_value, y.value AS year_ago_value, v.kpi IN ('collection_rate', 'approval_rate', 'denial_rate', 'avg_days_in_ar') AS points
  FROM v LEFT JOIN v p ON p.kpi = v.kpi AND p.group_value IS NOT DISTINCT FROM v.group_value AND p.period_start = v.period_start - INTERVAL 1 MONTH
  LEFT JOIN v y ON y.kpi = v.kpi AND y.group_value IS NOT DISTINCT FROM v.group_value AND y.period_start = v.period_start - INTERVAL 1 YEAR)
SELECT group_value, period_start, kpi, value, previous_value,
  CASE WHEN points THEN value - previous_value ELSE 100 * (value - previous_value) / nullif(previous_value, 0) END AS change, year_ago_value,
  CASE WHEN points THEN value - year_ago_value ELSE 100 * (value - year_ago_value) / nullif(year_ago_value, 0) END AS year_ago_change
FROM c
"""

DENIED_CLAIM_TRIAGE_SQL = REPORTING_SET_SQL + """
, k AS (SELECT *, """ + NORMALIZED_REASON_SQL + """ AS reason FROM rs),
past AS (SELECT reason, payer_type, count(*) AS past_appeals,
    coalesce(sum(paid_amount) FILTER (WHERE appeal_won), 0)::DOUBLE / nullif(sum(billed_amount), 0)::DOUBLE AS recovery_rate
  FROM k WHERE appealed AND appeal_won IS NOT NULL GROUP BY ALL),
d AS (SELECT claim_id, k.payer_type, k.reason, DATE '2025-12-31' - service_date AS age_days, billed_amount,
    coalesce(past_appeals, 0) AS past_appeals, recovery_rate, recovery_rate * billed_amount::DOUBLE AS expected_recovery, appealed, appeal_won
  FROM k LEFT JOIN past p ON p.reason IS NOT DISTINCT FROM k.reason AND p.payer_type IS NOT DISTINCT FROM k.payer_type WHERE status = 'Denied')
SELECT * EXCLUDE (appealed, appeal_won), CASE WHEN appealed AND NOT appeal_won THEN 'write off' WHEN appealed THEN 'await appeal'
  WHEN expected_recovery <= 0 THEN 'write off' ELSE 'appeal' END AS action FROM d
"""

FORECAST_COLLECTIONS_SQL = _STATES_SQL.format(first="DATE '2024-01-01'") + """
, cells AS (SELECT date_trunc('month', m.month_end)::DATE AS month, datediff('month', m.month_end, e.month_end) AS age,
    coalesce(sum(billed_amount), 0)::DOUBLE AS b, coalesce(sum(paid_amount), 0)::DOUBLE AS p
  FROM ends m JOIN ends e ON e.month_end >= m.month_end
  LEFT JOIN states s ON s.month_end = e.month_end AND last_day(s.service_date) = m.month_end GROUP BY ALL),
steps AS (SELECT *, lag(b) OVER k AS b0, lag(p) OVER k AS p0, max(age) OVER (PARTITION BY month) AS reached
  FROM cells WINDOW k AS (PARTITION BY month ORDER BY age)),
growth AS (SELECT age, coalesce(sum(b) / nullif(sum(b0), 0), 1) AS factor FROM steps WHERE age > 0 GROUP BY age),
final AS (SELECT month, reached, b, p, b * coalesce((SELECT product(factor) FROM growth g WHERE g.age > s.reached), 1) AS expected_billed
  FROM steps s WHERE age = reached),
gains AS (SELECT age, coalesce((sum(s.p) - sum(s.p0)) / nullif(sum(expected_billed), 0), 0) AS gain
  FROM steps s JOIN final f USING (month) WHERE age > 0 GROUP BY age),
paid AS (SELECT *, p + expected_billed * coalesce((SELECT sum(gain) FROM gains g WHERE g.age > f.reached), 0) AS expected_paid FROM final f)
SELECT month, b::DECIMAL(28,2) AS billed, p::DECIMAL(28,2) AS paid, 100 * p / nullif(b, 0) AS collection_rate, expected_billed, expected_paid,
  100 * expected_paid / nullif(expected_billed, 0) AS expected_rate FROM paid
"""

EXPLAIN_COLLECTION_RATE_CHANGE_SQL = """
WITH cur AS (SELECT *, service_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' AS was, service_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' AS now
  FROM claims QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC) = 1),
g AS (SELECT payer_type AS group_value, coalesce(sum(billed_amount) FILTER (WHERE was), 0)::DOUBLE AS b0, coalesce(sum(paid_amount) FILTER (WHERE was), 0)::DOUBLE AS p0,
    coalesce(sum(billed_amount) FILTER (WHERE now), 0)::DOUBLE AS b1, coalesce(sum(paid_amount) FILTER (WHERE now), 0)::DOUBLE AS p1
  FROM cur WHERE was OR now GROUP BY ALL),
t AS (SELECT sum(b0) AS tb0, sum(b1) AS tb1, 100 * sum(p0) / sum(b0) AS r0, 100 * sum(p1) / sum(b1) AS r1 FROM g),
s AS (SELECT group_value, 100 * b0 / tb0 AS base_share, 100 * b1 / tb1 AS share, 100 * p0 / nullif(b0, 0) AS base_rate, 100 * p1 / nullif(b1, 0) AS rate, r0, r1 FROM g, t)
SELECT group_value, base_share, share, base_rate, rate,
  coalesce((coalesce(rate, base_rate) - coalesce(base_rate, rate)) * (base_share + share) / 200, 0) AS rate_effect,
  coalesce((share - base_share) / 100 * ((coalesce(rate, base_rate) + coalesce(base_rate, rate)) / 2 - (r0 + r1) / 2), 0) AS mix_effect FROM s
"""
