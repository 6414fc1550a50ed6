"""The claim history: spans of validity, late versions, repeated loads and states of past days."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carespark.operators import claims as C
from carespark.plans import claims_jobs as jobs
from carespark.schemas import CLAIM_COLUMNS, CLAIMS
from frames import spark_vs_sql


def versions(spark, *days):
    """Versions of one claim, made up for the test; the status names the day."""
    rows = []
    for day in days:
        at = dt.datetime(2025, 1, day)
        row = {"claim_id": 1, "encounter_id": 1, "patient_key": "k", "service_line": "S", "updated_at": at, "submitted_at": at, "loaded_at": at,
               "status": f"day {day}", "billed_amount": Decimal(1), "paid_amount": Decimal(0)}
        rows.append(tuple(row.get(c) for c in CLAIM_COLUMNS))
    return spark.createDataFrame(rows, CLAIMS)


def spans(spark, target):
    rows = C.numbered_versions(jobs.read_claim_versions(spark, target)).orderBy("updated_at").collect()
    return [(r.version, r.updated_at.day, r.valid_to and r.valid_to.day) for r in rows]


def test_late_version_divides_its_span(spark, workdir):
    target = f"{workdir}/history"
    jobs.add_claim_versions(versions(spark, 20, 5, 5), target)
    assert spans(spark, target) == [(1, 5, 20), (2, 20, None)]
    jobs.add_claim_versions(versions(spark, 9), target)
    jobs.add_claim_versions(versions(spark, 9, 5), target)
    assert spans(spark, target) == [(1, 5, 9), (2, 9, 20), (3, 20, None)]
    history = jobs.read_claim_versions(spark, target)
    assert history.count() == 3
    # A load that stopped half-way leaves rows that the next load may add once more.
    versions(spark, 9).write.mode("append").parquet(target)
    assert spans(spark, target) == [(1, 5, 9), (2, 9, 20), (3, 20, None)]
    state = [C.claims_as_of(history, f"2025-01-{day:02d}").collect() for day in (4, 5, 19, 20)]
    assert [[r.status for r in rows] for rows in state] == [[], ["day 5"], ["day 9"], ["day 20"]]


def test_history_matches_sql(spark, sf001, duck001):
    assert spark_vs_sql(jobs.claims_history(spark, sf001), duck001, jobs.CLAIMS_HISTORY_SQL) == []
