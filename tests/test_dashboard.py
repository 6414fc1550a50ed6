"""The dashboard refresh writes exactly the rows of each report, and reruns overwrite."""

from __future__ import annotations

from pathlib import Path

from carespark.plans import claims_jobs as jobs
from carespark.plans import revenue_reports as rev
from carespark.sources.sinks import read_report


def test_refresh_writes_each_report(spark, sf0001, workdir):
    out = f"{workdir}/dash"
    counts = {r["report"]: r["rows"] for r in jobs.revenue_dashboard_refresh(spark, sf0001, out=out).collect()}
    assert set(counts) == set(jobs.DASHBOARD_REPORTS)
    again = {r["report"]: r["rows"] for r in jobs.revenue_dashboard_refresh(spark, sf0001, out=out).collect()}
    assert again == counts
    assert {p.name for p in Path(f"{out}/as_of=2025-12-31").iterdir()} == set(jobs.DASHBOARD_REPORTS)
    for name in jobs.DASHBOARD_REPORTS:
        written = spark.read.parquet(f"{out}/as_of=2025-12-31/{name}")
        direct = getattr(rev, name)(spark, sf0001)
        assert written.count() == counts[name] == direct.count()
        assert written.exceptAll(direct.select(*written.columns)).count() == 0, name


def test_refresh_as_csv(spark, sf0001, workdir):
    out = f"{workdir}/dash_csv"
    jobs.revenue_dashboard_refresh(spark, sf0001, out=out, fmt="csv")
    direct = rev.payer_mix(spark, sf0001)
    written = read_report(spark, f"{out}/as_of=2025-12-31/payer_mix", "csv", direct.schema)
    assert written.count() == direct.count()
