"""Streaming jobs: current claims, alerts on ageing claims, monthly claim KPIs and submission scoring.

Sources are file streams with declared schemas, read in arrival (file) order. Every query keeps
a checkpoint, so a restart resumes from the last committed batch:

* ``stream_current_claims`` merges each micro-batch into a table of all claim versions
  (``sources.history``). A replayed batch adds nothing, so restarts neither lose nor repeat versions.
* ``stream_claim_kpis`` stores the columns it needs of each batch. Claims with a newer version take the
  old one out of the monthly sums and add the new one; each batch writes its versions and its sums to
  partitions of its own, which a replay replaces, and the report adds the sums up.
* ``stream_submission_scores`` drops re-sent submissions with streaming deduplication on
  ``(participant_id, submitted_at)`` and appends scores to a file sink, which commits each batch
  exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark import schemas
from carespark.operators import participants as P
from carespark.operators import trees
from carespark.operators.alerts import VERSION_COLUMNS, threshold_alerts
from carespark.operators.versions import latest_version
from carespark.plans.claims_jobs import add_claim_versions, read_current_claims

ALERT_VERSION_SCHEMA = ("claim_id long, updated_at timestamp, status string, department string, payer_type string, service_date date, "
                        "billed_amount decimal(18,2), paid_amount decimal(18,2)")
ALERT_SCHEMA = ("claim_id long, alert_on date, status string, department string, payer_type string, service_date date, "
                "open_amount decimal(19,2), decision_due date, closed_on date")
#: Micro-batches that the files present are dealt into, unless the caller sets the number of files for each.
BACKLOG_BATCHES = 4
#: Partitions of a stream's state at most. Each of its tasks reports a figure for every one of them, so what reaches Spark's
#: driver grows with their square. A checkpoint keeps the number it began with.
STATE_PARTITIONS = 48
KPI_COUNTS = ("claims", "paid_claims", "denied_claims", "pending_claims")
KPI_CENTS = ("billed_cents", "paid_cents")


def file_stream(spark: SparkSession, directory: str, schema, glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over ``directory`` (files matching ``glob``) with a declared schema, in arrival order.

    A micro-batch takes ``files_per_batch`` files. By default the files present are dealt by size into at most
    ``BACKLOG_BATCHES`` batches, since each batch costs a pass over what is stored, however small it is.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    files = spark.read.format("binaryFile")
    if glob:
        reader, files = reader.option("pathGlobFilter", glob), files.option("pathGlobFilter", glob)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(directory)
    # With room for the largest file, no batch ends before it has its share.
    total, largest = files.load(directory).agg(F.coalesce(F.sum("length"), F.lit(0)), F.coalesce(F.max("length"), F.lit(0))).first()
    return reader.option("maxBytesPerTrigger", total // BACKLOG_BATCHES + largest + 1).parquet(directory)


@contextmanager
def _state_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Streams started within have ``most`` state partitions at most; they copy the session's settings as they start."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write the rows of a micro-batch to its own partition of ``path``, in place of those of an earlier try."""
    (rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))


# -- current claims ---------------------------------------------------------------------------

def stream_current_claims(spark: SparkSession, source: str, target: str, checkpoint: str,
                          glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Merge every claim version seen on the stream into ``target``; returns the current claims."""
    stream = file_stream(spark, source, schemas.CLAIMS, glob, files_per_batch)
    query = (stream.writeStream.foreachBatch(lambda batch, batch_id: add_claim_versions(batch, target))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)
    return read_current_claims(spark, target)


# -- alerts on ageing claims --------------------------------------------------------------------

def stream_threshold_alerts(spark: SparkSession, source: str, target: str, checkpoint: str, as_of="2025-12-31", glob: str | None = None,
                            files_per_batch: int | None = None, **limits: int) -> DataFrame:
    """Raise and correct alerts on open claims nearing the age limit while their versions arrive.

    Each micro-batch joins the stored versions (``<target>/versions``, only the columns that alerts follow from), and
    the claims it touched are judged anew. Their alerts, or rows without ``alert_on`` where none holds any more, go to
    ``<target>/alerts``. Both tables have a partition per batch, which a replay replaces. A claim's row of the latest batch counts.
    """
    versions, alerts = f"{target}/versions", f"{target}/alerts"

    def judge(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select(*VERSION_COLUMNS), batch_id, versions)
        stored = batch.sparkSession.read.schema(f"{ALERT_VERSION_SCHEMA}, batch long").parquet(versions).where(F.col("batch") <= batch_id)
        touched = stored.where(F.col("batch") == batch_id).select("claim_id").distinct()
        known = stored.join(touched, "claim_id", "left_semi")
        _write_batch(touched.join(threshold_alerts(known, as_of, **limits), "claim_id", "left"), batch_id, alerts)

    query = (file_stream(spark, source, schemas.CLAIMS, glob, files_per_batch).writeStream.foreachBatch(judge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)
    return current_alerts(spark, alerts)


def current_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts that hold after the last batch written to ``path``; also readable while the stream runs."""
    rows = spark.read.schema(f"{ALERT_SCHEMA}, batch long").parquet(path)
    return latest_version(rows, "claim_id", "batch").where(F.col("alert_on").isNotNull()).drop("batch")


# -- monthly KPIs -----------------------------------------------------------------------------

KPI_DELTA_SCHEMA = ("service_month date, claims long, paid_claims long, denied_claims long, "
                    "pending_claims long, billed_cents long, paid_cents long")
KPI_VERSION_SCHEMA = "claim_id long, updated_at timestamp, service_month date, status string, billed_cents long, paid_cents long"


def claim_version_deltas(versions: DataFrame, batch_id: int) -> DataFrame:
    """What a batch changes in the monthly sums: claims with a newer version lose the old one and gain the new one.

    ``versions`` holds the versions of this and all earlier batches, with their ``batch``.
    """
    version = F.struct("updated_at", "service_month", "status", "billed_cents", "paid_cents")
    claims = versions.where(F.col("batch") <= batch_id).groupBy("claim_id").agg(
        F.max(F.when(F.col("batch") < batch_id, version)).alias("old"), F.max(version).alias("new"), F.max("batch").alias("batch"))
    changes = claims.where((F.col("batch") == batch_id) & ~F.col("old").eqNullSafe(F.col("new"))).select(F.inline(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v")))))
    status = {"paid_claims": "Paid", "denied_claims": "Denied", "pending_claims": "Pending"}
    return changes.where("v IS NOT NULL").groupBy("v.service_month").agg(
        F.sum("sign").alias("claims"),
        *[F.sum(F.when(F.col("v.status") == value, F.col("sign")).otherwise(0)).alias(name) for name, value in status.items()],
        *[F.sum(F.col("sign") * F.col(f"v.{name}")).alias(name) for name in KPI_CENTS])


def stream_claim_kpis(spark: SparkSession, source: str, target: str, checkpoint: str,
                      glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Monthly claim counts and dollars over the current version of each streamed claim."""
    stream = file_stream(spark, source, schemas.CLAIMS, glob, files_per_batch).select(
        "claim_id", "updated_at", F.trunc("service_date", "month").alias("service_month"), "status",
        (F.col("billed_amount") * 100).cast("long").alias("billed_cents"),
        (F.col("paid_amount") * 100).cast("long").alias("paid_cents"))
    versions, sums = f"{target}/versions", f"{target}/sums"

    def add_sums(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, batch_id, versions)
        stored = batch.sparkSession.read.schema(f"{KPI_VERSION_SCHEMA}, batch long").parquet(versions)
        _write_batch(claim_version_deltas(stored, batch_id), batch_id, sums)

    query = (stream.writeStream.foreachBatch(add_sums).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query)
    totals = spark.read.schema(KPI_DELTA_SCHEMA).parquet(sums).groupBy("service_month").agg(
        *[F.sum(name).alias(name) for name in KPI_COUNTS + KPI_CENTS])
    return totals.where(F.col("claims") > 0).select(
        "service_month", *[F.col(c).cast("long") for c in KPI_COUNTS],
        (F.col("billed_cents").cast("decimal(28,0)") / 100).cast("decimal(28,2)").alias("billed"),
        (F.col("paid_cents").cast("decimal(28,0)") / 100).cast("decimal(28,2)").alias("paid"))


# -- submission scoring -----------------------------------------------------------------------

def stream_submission_scores(spark: SparkSession, source: str, model: trees.TreeModel, sink: str,
                             checkpoint: str, threshold: float = trees.DEFAULT_THRESHOLD,
                             glob: str | None = None, state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """Score each distinct submission once as it arrives; append to a Parquet sink."""
    stream = file_stream(spark, source, schemas.PARTICIPANT_RECORDS, glob)
    distinct = stream.dropDuplicates(["participant_id", "submitted_at"])
    cleaned = P.clean(P.normalize_records(distinct))
    scored = trees.score(cleaned, model, threshold).select(
        "participant_id", "submitted_at", "received_at", "margin", "probability", "prediction",
        "risk_bucket")
    with _state_partitions(spark, state_partitions):
        query = (scored.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", checkpoint).option("path", sink)
                 .trigger(availableNow=True).start())
    _run(query)
    return spark.read.parquet(sink)
