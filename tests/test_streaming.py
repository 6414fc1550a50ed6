"""Streaming jobs: restart from a checkpoint, late versions, re-sent rows, equality with batch."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carespark import schemas
from carespark.operators import claims as C
from carespark.operators import participants as P
from carespark.operators import trees
from carespark.plans import claims_jobs as jobs
from carespark.plans import stream_jobs
from carespark.plans import trial_reports as T
from carespark.streaming import feeds


def _split_files(src: str, out_dir: str, order_col: str, parts: int, prefix: str) -> list[str]:
    """Cut a table into ``parts`` files in arrival order, the way a landing folder fills up."""
    table = pq.read_table(src).sort_by(order_col)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"{prefix}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _stage(paths, landing, upto):
    for p in paths[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def test_claims_upsert_survives_restart(spark, sf0001, workdir):
    staged, landing = os.path.join(workdir, "staged"), os.path.join(workdir, "landing")
    os.makedirs(staged)
    os.makedirs(landing)
    paths = _split_files(f"{sf0001}/claims.parquet", staged, "loaded_at", 4, "claims")
    target, ckpt = f"{workdir}/current", f"{workdir}/ckpt"
    _stage(paths, landing, 2)
    feeds.stream_current_claims(spark, landing, target, ckpt, "claims-*.parquet")
    _stage(paths, landing, 4)
    streamed = feeds.stream_current_claims(spark, landing, target, ckpt, "claims-*.parquet")
    raw = spark.read.schema(schemas.CLAIMS).parquet(f"{sf0001}/claims.parquet")
    batch = C.current_claims_with_versions(raw).select(*schemas.CLAIM_COLUMNS, "versions")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_kpi_stream_matches_batch(spark, sf0001, workdir):
    staged, landing = os.path.join(workdir, "staged"), os.path.join(workdir, "landing")
    os.makedirs(staged)
    os.makedirs(landing)
    paths = _split_files(f"{sf0001}/claims.parquet", staged, "loaded_at", 3, "claims")
    target, ckpt = f"{workdir}/kpi", f"{workdir}/ckpt"
    _stage(paths, landing, 1)
    feeds.stream_claim_kpis(spark, landing, target, ckpt, "claims-*.parquet")
    _stage(paths, landing, 3)
    streamed = feeds.stream_claim_kpis(spark, landing, target, ckpt, "claims-*.parquet")
    from pyspark.sql import functions as F
    raw = spark.read.schema(schemas.CLAIMS).parquet(f"{sf0001}/claims.parquet")
    cur = C.current_claims(raw).withColumn("service_month", F.trunc("service_date", "month"))
    batch = cur.groupBy("service_month").agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(F.col("status") == "Paid").alias("paid_claims"),
        F.count_if(F.col("status") == "Denied").alias("denied_claims"),
        F.count_if(F.col("status") == "Pending").alias("pending_claims"),
        F.sum("billed_amount").alias("billed"), F.sum("paid_amount").alias("paid"))
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0
    assert batch.count() == streamed.count()


def test_submission_stream_scores_each_distinct_submission_once(spark, sf0001, workdir):
    staged, landing = os.path.join(workdir, "staged"), os.path.join(workdir, "landing")
    os.makedirs(staged)
    os.makedirs(landing)
    paths = _split_files(f"{sf0001}/participant_records.parquet", staged, "received_at", 3, "forms")
    model = T.model(spark, sf0001)
    sink, ckpt = f"{workdir}/sink", f"{workdir}/ckpt"
    _stage(paths, landing, 2)
    feeds.stream_submission_scores(spark, landing, model, sink, ckpt, glob="forms-*.parquet")
    _stage(paths, landing, 3)
    streamed = feeds.stream_submission_scores(spark, landing, model, sink, ckpt, glob="forms-*.parquet")
    raw = spark.read.schema(schemas.PARTICIPANT_RECORDS).parquet(f"{sf0001}/participant_records.parquet")
    distinct = raw.dropDuplicates(["participant_id", "submitted_at"])
    batch = trees.score(P.clean(P.normalize_records(distinct)), model).select(*streamed.columns)
    assert streamed.count() == batch.count()
    assert streamed.select("participant_id", "submitted_at").distinct().count() == streamed.count()
    assert streamed.exceptAll(batch).count() == 0


def test_upsert_rerun_changes_nothing(spark, sf0001, workdir):
    raw = spark.read.schema(schemas.CLAIMS).parquet(f"{sf0001}/claims.parquet")
    target = f"{workdir}/t"
    jobs.add_claim_versions(raw, target)
    first = jobs.read_current_claims(spark, target)
    first_rows = first.collect()
    jobs.add_claim_versions(raw, target)
    again = jobs.read_current_claims(spark, target)
    assert jobs.read_claim_versions(spark, target).count() == raw.dropDuplicates(["claim_id", "updated_at"]).count()
    assert sorted(map(tuple, first_rows)) == sorted(map(tuple, again.collect()))


@pytest.mark.parametrize("n", [1])
def test_older_version_never_wins(spark, workdir, n):
    from decimal import Decimal
    base = {c: None for c in schemas.CLAIM_COLUMNS}

    def row(at, status):
        # A claim version made up for the test.
        r = dict(base, claim_id=1, encounter_id=1, patient_key="k", service_line="SL",
                 updated_at=at, status=status, service_date=dt.date(2025, 1, 1),
                 billed_amount=Decimal("10.00"), paid_amount=Decimal("0.00"),
                 submitted_at=at, loaded_at=at)
        return tuple(r[c] for c in schemas.CLAIM_COLUMNS)

    target = f"{workdir}/t"
    newer = spark.createDataFrame([row(dt.datetime(2025, 3, 1), "Paid")], schemas.CLAIMS)
    older = spark.createDataFrame([row(dt.datetime(2025, 2, 1), "Pending")], schemas.CLAIMS)
    jobs.add_claim_versions(newer, target)
    jobs.add_claim_versions(older, target)
    cur = jobs.read_current_claims(spark, target).first()
    assert cur["status"] == "Paid" and cur["versions"] == 2


def test_streams_leave_tables_of_similar_names_alone(spark, sf0001, workdir):
    claims = spark.read.parquet(f"{sf0001}/claims.parquet")
    claims.write.parquet(f"{workdir}/claims.parquet")
    claims.withColumn("claim_id", -1 - F.col("claim_id")).coalesce(1).write.parquet(f"{workdir}/claims_archive.parquet")
    assert stream_jobs.claims_stream_upsert(spark, workdir).where("claim_id < 0").count() == 0


def _many_files(spark, table, target):
    spark.read.parquet(table).repartition(12).write.parquet(target)


def _batches(checkpoint):
    return len([name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()])


def test_kpi_stream_takes_a_backlog_in_few_batches(spark, sf0001, workdir):
    _many_files(spark, f"{sf0001}/claims.parquet", f"{workdir}/claims.parquet")
    streamed = stream_jobs.claims_kpi_stream(spark, workdir, f"{workdir}/work")
    assert 1 < _batches(f"{workdir}/work/checkpoint") <= feeds.BACKLOG_BATCHES
    claims = spark.read.parquet(f"{workdir}/claims.parquet")
    assert streamed.agg(F.sum("claims")).first()[0] == claims.select("claim_id").distinct().count()


def test_newer_version_takes_the_old_one_out_of_the_sums(spark):
    # Claim versions made up for the test: (claim, day of the version, month, status, billed, paid, batch).
    rows = [(1, 5, 1, "Pending", 100, 0, 0), (2, 5, 1, "Pending", 40, 0, 0),
            (1, 9, 2, "Paid", 100, 90, 1), (2, 1, 1, "Denied", 40, 0, 1), (3, 9, 2, "Denied", 7, None, 1)]
    stored = spark.createDataFrame(
        [(c, dt.datetime(2025, 3, day), dt.date(2025, month, 1), *rest) for c, day, month, *rest in rows], f"{feeds.KPI_VERSION_SCHEMA}, batch long")
    sums = [{tuple(r)[0].month: tuple(r)[1:] for r in feeds.claim_version_deltas(stored, batch).collect()} for batch in (0, 1)]
    # The late version of claim 2 changes nothing; a second try of the first batch ignores the later one.
    assert sums == [{1: (2, 0, 0, 2, 140, 0)}, {1: (-1, 0, 0, -1, -100, 0), 2: (2, 1, 1, 0, 107, 90)}]


def test_alerts_take_a_backlog_in_few_batches(spark, sf0001, workdir):
    _many_files(spark, f"{sf0001}/claims.parquet", f"{workdir}/claims.parquet")
    stream_jobs.ar_threshold_alerts_stream(spark, workdir, f"{workdir}/work")
    assert 1 < _batches(f"{workdir}/work/checkpoint") <= feeds.BACKLOG_BATCHES


def test_scoring_takes_a_backlog_in_few_batches(spark, sf0001, workdir):
    _many_files(spark, f"{sf0001}/participant_records.parquet", f"{workdir}/participant_records.parquet")
    spark.read.parquet(f"{sf0001}/risk_model_nodes.parquet").write.parquet(f"{workdir}/risk_model_nodes.parquet")
    stream_jobs.score_submission_stream(spark, workdir, f"{workdir}/work")
    assert 1 < _batches(f"{workdir}/work/checkpoint") <= feeds.BACKLOG_BATCHES


def test_scoring_state_stays_in_few_partitions(spark, sf0001, workdir):
    name = "spark.sql.shuffle.partitions"
    before, many = spark.conf.get(name), str(feeds.STATE_PARTITIONS + 12)
    spark.conf.set(name, many)
    try:
        scored = stream_jobs.score_submission_stream(spark, sf0001, workdir)
        assert spark.conf.get(name) == many
    finally:
        spark.conf.set(name, before)
    assert len([n for n in os.listdir(f"{workdir}/checkpoint/state/0") if n.isdigit()]) == feeds.STATE_PARTITIONS
    assert scored.count() == spark.read.parquet(f"{sf0001}/participant_records.parquet").select("participant_id", "submitted_at").distinct().count()


def test_claims_upsert_takes_a_backlog_in_few_batches(spark, sf0001, workdir):
    _many_files(spark, f"{sf0001}/claims.parquet", f"{workdir}/claims.parquet")
    stream_jobs.claims_stream_upsert(spark, workdir, f"{workdir}/work")
    assert 1 < _batches(f"{workdir}/work/checkpoint") <= feeds.BACKLOG_BATCHES
    # Merging all of it again adds no version.
    stored = jobs.read_claim_versions(spark, f"{workdir}/work/table")
    before = stored.count()
    jobs.add_claim_versions(spark.read.parquet(f"{workdir}/claims.parquet"), f"{workdir}/work/table")
    assert jobs.read_claim_versions(spark, f"{workdir}/work/table").count() == before
