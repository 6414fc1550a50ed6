"""Receivables as they stood at past month ends, from the change feed of claim versions.

A claim version holds from its ``updated_at`` until the claim's next version. Instead of looking up
every claim at every month end, each version adds its amounts at the first month end it holds at and
takes them back at the first one it no longer does. A month's state is then a running sum of these
changes, so the work follows the number of versions and not of months. Versions that arrive later
change no earlier month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.functions.metrics import as_date, is_open, open_amount, pct, ratio
from carespark.operators.claims import version_spans
from carespark.operators.revenue import AR_EDGES, band_labels

_MONEY = "decimal(29,2)"


def utc_date(moment: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(moment, F.current_timezone()))


def month_number(day: Column) -> Column:
    """Months since year 0; the end of that month is the first month end on or after ``day``."""
    return F.year(day) * 12 + F.month(day) - 1


def _month_start(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def _changes(held: DataFrame, keys: Sequence[str], first: Column, last: Column, amounts: dict[str, Column]) -> DataFrame:
    """Sums of what appears and disappears per ``keys`` and month (``at``), between ``first`` and ``last``.

    Rows of ``held`` count at the month ends from ``begin`` on, until ``stop`` (NULL: for good).
    """
    spans = held.select(*keys, F.greatest(month_number(F.col("begin")), first).alias("begin"),
                        F.least(F.coalesce(month_number(F.col("stop")), last + 1), last + 1).alias("stop"),
                        *[a.cast(_MONEY).alias(n) for n, a in amounts.items()]).where("begin < stop")
    sides = [F.struct(F.col(month).alias("at"), F.lit(sign).alias("claims"), *[(F.col(n) * sign).cast(_MONEY).alias(n) for n in amounts])
             for month, sign in (("begin", 1), ("stop", -1))]
    return (spans.select(*keys, F.inline(F.array(*sides))).groupBy(*keys, "at")
            .agg(F.sum("claims").alias("claims"), *[F.sum(n).cast(_MONEY).alias(n) for n in amounts]))


def _total(changes: Column, name: str, upto: Column, kind: str = _MONEY) -> Column:
    """Running sum of one amount over a group's changes; there are a few per month."""
    return F.aggregate(F.filter(changes, lambda c: c["at"] <= upto), F.lit(0).cast(kind), lambda total, c: (total + c[name]).cast(kind))


def aging_trend(claims: DataFrame, start="2024-01-01", end="2025-12-01", edges: Sequence[int] = AR_EDGES) -> DataFrame:
    """Open claims and dollars per month end, payer type and age band, with each band's share of the payer type.

    Payer types with no open claim at any of the month ends are left out; for the others every month
    and band is listed. A claim moves through the bands without a row for each month.
    """
    first, last = month_number(as_date(start)), month_number(as_date(end))
    spans = version_spans(claims.select("claim_id", "updated_at", "payer_type", "status", "service_date", "billed_amount", "paid_amount"))
    limits = [0, *(e + 1 for e in edges), None]
    bands = [F.struct(F.lit(n).alias("band_order"), F.date_add("service_date", low).alias("enters"),
                      (F.lit(None).cast("date") if high is None else F.date_add("service_date", high)).alias("leaves"))
             for n, (low, high) in enumerate(zip(limits, limits[1:]), start=1)]
    held = (spans.where(is_open() & F.col("service_date").isNotNull())
            .select("payer_type", open_amount().alias("owed"), utc_date("updated_at").alias("known"), utc_date("valid_to").alias("replaced"),
                    F.inline(F.array(*bands)))
            .select("payer_type", "band_order", "owed", F.greatest("known", "enters").alias("begin"), F.least("replaced", "leaves").alias("stop")))
    changes = _changes(held, ["payer_type", "band_order"], first, last, {"open_amount": F.col("owed")})
    per_payer = changes.groupBy("payer_type").agg(F.collect_list(F.struct("band_order", "at", "claims", "open_amount")).alias("changes"))
    months = per_payer.select("payer_type", "changes", F.explode(F.sequence(first, last)).alias("month"))
    rows = months.select("payer_type", "month", F.posexplode(F.array(*map(F.lit, band_labels(edges)))).alias("band", "age_band"),
                         "changes", _total(F.col("changes"), "open_amount", F.col("month")).alias("payer_open"))
    mine = F.filter("changes", lambda c: c["band_order"] == F.col("band") + 1)
    return rows.select(
        F.last_day(_month_start(F.col("month"))).alias("month_end"), "payer_type", (F.col("band") + 1).cast("int").alias("band_order"), "age_band",
        _total(mine, "claims", F.col("month"), "long").alias("claims"), _total(mine, "open_amount", F.col("month")).alias("open_amount"),
        "payer_open").withColumn("share_pct", pct(F.col("open_amount"), F.col("payer_open"))).drop("payer_open")


def rollforward(claims: DataFrame, start="2024-01-01", end="2025-12-01") -> DataFrame:
    """Open receivables per department and month: opening balance, charges, payments, write-downs, closing balance.

    Charges and payments are the changes in billed and paid dollars of all claims; write-downs are the
    changes in what decided claims leave unpaid. Departments without a claim at any month end are left out.
    """
    first, last = month_number(as_date(start)), month_number(as_date(end))
    spans = version_spans(claims.select("claim_id", "updated_at", "department", "status", "service_date", "billed_amount", "paid_amount"))
    held = spans.where(F.col("service_date").isNotNull()).select(
        "department", "billed_amount", "paid_amount", F.when(~F.coalesce(is_open(), F.lit(False)), open_amount()).otherwise(0).alias("forgone"),
        F.greatest(utc_date("updated_at"), "service_date").alias("begin"), utc_date("valid_to").alias("stop"))
    amounts = {"billed": F.col("billed_amount"), "paid": F.col("paid_amount"), "forgone": F.col("forgone")}
    # The month before the first gives the opening balance.
    changes = _changes(held, ["department"], first - 1, last, amounts)
    months = (changes.groupBy("department").agg(F.collect_list(F.struct("at", "claims", *amounts)).alias("changes"))
              .select("department", "changes", F.explode(F.sequence(first, last)).alias("month")))
    sums = months.select("department", "month", *[
        _total(F.col("changes"), name, F.col("month") - back).alias(f"{name}_{back}") for name in amounts for back in (0, 1)],
        _total(F.col("changes"), "claims", F.col("month"), "long").alias("claims"))
    found = F.max("claims").over(Window.partitionBy("department")) > 0
    moved = {new: F.col(f"{name}_0") - F.col(f"{name}_1") for new, name in (("charges", "billed"), ("payments", "paid"), ("write_downs", "forgone"))}
    balance = [F.col(f"billed_{back}") - F.col(f"paid_{back}") - F.col(f"forgone_{back}") for back in (0, 1)]
    return sums.withColumn("found", found).where("found").select(
        _month_start(F.col("month")).alias("month"), "department", balance[1].cast(_MONEY).alias("opening"),
        *[m.cast(_MONEY).alias(n) for n, m in moved.items()], balance[0].cast(_MONEY).alias("closing"))


def forecast_collections(claims: DataFrame, start="2024-01-01", end="2025-12-01") -> DataFrame:
    """What each service month from ``start`` to ``end`` was billed and paid so far, and what it will reach.

    A month is expected to develop as the earlier months did at the ages that it has not reached yet: billed
    dollars grow by the same factors, payments by the same shares of what is finally billed. The first month
    counts as fully developed.
    """
    first, last = month_number(as_date(start)), month_number(as_date(end))
    spans = version_spans(claims.select("claim_id", "updated_at", "service_date", "billed_amount", "paid_amount"))
    held = spans.select(month_number(F.col("service_date")).alias("month"), "billed_amount", "paid_amount",
                        utc_date("updated_at").alias("begin"), utc_date("valid_to").alias("stop")).where(F.col("month").between(first, last))
    changes = (_changes(held, ["month"], first, last, {"billed": F.col("billed_amount"), "paid": F.col("paid_amount")})
               .groupBy("month").agg(F.collect_list(F.struct("at", "billed", "paid")).alias("changes")))
    months = claims.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("month")).join(changes, "month", "left")

    def known(name: str, upto: Column) -> Column:
        return F.coalesce(_total(F.col("changes"), name, upto), F.lit(0).cast(_MONEY))

    # From here on there is one row per month and age in months.
    reached = F.col("month") + F.col("age")
    cells = (months.select("month", "changes", known("billed", last).alias("billed"), known("paid", last).alias("paid"),
                           F.explode(F.sequence(F.lit(0), last - first)).alias("age"))
             .select("month", "age", "billed", "paid", (reached <= last).alias("seen"), *[
                 known(name, reached - back).alias(f"{name}_{back}") for name in ("billed", "paid") for back in (0, 1)]))
    same_age, same_month = Window.partitionBy("age"), Window.partitionBy("month")

    def seen_sum(amount: str) -> Column:
        return F.sum(F.when(F.col("seen"), F.col(amount))).over(same_age)

    growth = cells.withColumn("growth", F.coalesce(ratio(seen_sum("billed_0"), seen_sum("billed_1")), F.lit(1.0)))
    ahead = F.sort_array(F.collect_list(F.when(~F.col("seen"), F.col("growth"))).over(same_month))
    final = growth.withColumn("expected_billed", F.col("billed").cast("double") * F.aggregate(ahead, F.lit(1.0), lambda product, factor: product * factor))
    gains = final.withColumn("gain", F.coalesce(ratio(seen_sum("paid_0") - seen_sum("paid_1"), seen_sum("expected_billed")), F.lit(0.0)))
    later_gains = F.coalesce(F.sum(F.when(~F.col("seen"), F.col("gain"))).over(same_month), F.lit(0.0))
    rows = gains.withColumn("expected_paid", F.col("paid").cast("double") + F.col("expected_billed") * later_gains).where("age = 0")
    return rows.select(
        _month_start(F.col("month")).alias("month"), F.col("billed").cast("decimal(28,2)"), F.col("paid").cast("decimal(28,2)"),
        pct(F.col("paid"), F.col("billed")).alias("collection_rate"), "expected_billed", "expected_paid",
        pct(F.col("expected_paid"), F.col("expected_billed")).alias("expected_rate"))
