"""Supplier on-time-in-full (OTIF) performance: reported windows and rates observed in receipts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.config import SITE_IDS, AsOf
from procura.functions.columns import ratio
from procura.operators.versions import current_lines_with_headers


def _per_site(perf: DataFrame, sites: Sequence[int]) -> DataFrame:
    """Each performance row once per site it covers: its own site, or every site when NULL."""
    all_sites = F.array(*[F.lit(s) for s in sites])
    return perf.withColumn(
        "site",
        F.explode(F.when(F.col("site_id").isNull(), all_sites).otherwise(F.array(F.col("site_id")))),
    ).filter(F.col("site").isin(*sites))


def supplier_otif(perf: DataFrame, as_of: AsOf, sites: Sequence[int] = SITE_IDS) -> DataFrame:
    """OTIF per supplier and site over windows wholly inside the 365 days before as-of."""
    d = as_of.date
    inside = perf.filter((F.col("window_start") >= F.lit(d - dt.timedelta(days=365))) & (F.col("window_end") <= F.lit(d)))
    agg = (
        _per_site(inside, sites)
        .groupBy("supplier_id", "site")
        .agg(F.sum("numerator_count").alias("num"), F.sum("denominator_count").alias("den"))
        .filter(F.col("den") > 0)
    )
    return agg.select(
        "supplier_id",
        F.col("site").cast("int").alias("site_id"),
        ratio(F.col("num"), F.col("den")).alias("otif_rate"),
        F.col("den").cast("bigint").alias("observation_count"),
    )


def supplier_trend(perf: DataFrame, as_of: AsOf, sites: Sequence[int] = SITE_IDS) -> DataFrame:
    """Recent (last 90 days) and prior (days 91-365) OTIF per supplier and site.

    A window spanning both parts counts in neither.
    """
    d = as_of.date
    recent = (F.col("window_start") >= F.lit(d - dt.timedelta(days=90))) & (F.col("window_end") <= F.lit(d))
    prior = (F.col("window_start") >= F.lit(d - dt.timedelta(days=365))) & (
        F.col("window_end") <= F.lit(d - dt.timedelta(days=91))
    )
    rows = _per_site(perf.filter(recent | prior), sites).withColumn("_recent", recent).withColumn("_prior", prior)
    agg = rows.groupBy("supplier_id", "site").agg(
        F.sum(F.when(F.col("_recent"), F.col("numerator_count"))).alias("rn"),
        F.sum(F.when(F.col("_recent"), F.col("denominator_count"))).alias("rd"),
        F.sum(F.when(F.col("_prior"), F.col("numerator_count"))).alias("pn"),
        F.sum(F.when(F.col("_prior"), F.col("denominator_count"))).alias("pd"),
    )
    return agg.select(
        "supplier_id",
        F.col("site").cast("int").alias("site_id"),
        ratio(F.col("rn"), nonzero("rd")).alias("recent_otif_rate"),
        nonzero("rd").alias("recent_count"),
        ratio(F.col("pn"), nonzero("pd")).alias("prior_otif_rate"),
        nonzero("pd").alias("prior_count"),
    ).filter(F.col("recent_count").isNotNull() | F.col("prior_count").isNotNull())


def nonzero(name: str):
    """The column as bigint, NULL when it is not above 0."""
    return F.when(F.col(name) > 0, F.col(name)).cast("bigint")


def otif_snapshots(
    receipts: DataFrame, lines: DataFrame, headers: DataFrame, as_of: AsOf, prior: float = 0.85
) -> DataFrame:
    """On-time share of receipts per supplier and site over the year before as-of, smoothed toward ``prior``.

    On time: posted (UTC date) on or before the line's need date.  The smoothed rate
    weighs the observed rate by up to 80 receipts against 10 pseudo-receipts at the prior.
    """
    t = F.lit(as_of.instant)
    year_ago = F.lit(as_of.instant - dt.timedelta(days=365))
    recv = receipts.filter(
        (F.col("transaction_type") == "receipt") & (F.col("posted_at") <= t) & (F.col("posted_at") >= year_ago)
    ).select("po_line_id", "posted_at")
    line_info = current_lines_with_headers(lines, headers, columns=["site_id", "need_date"]).select(
        "po_line_id", "site_id", "supplier_id", "need_date")
    joined = recv.join(line_info, "po_line_id")
    agg = joined.groupBy("supplier_id", "site_id").agg(
        F.count(F.lit(1)).alias("receipt_count"),
        F.count_if(F.to_date("posted_at") <= F.col("need_date")).alias("on_time_count"),
    )
    rate = F.col("on_time_count") / F.col("receipt_count")
    m = F.least(F.col("receipt_count"), F.lit(80)).cast("double")
    return agg.select(
        "supplier_id",
        "site_id",
        F.col("receipt_count").cast("bigint"),
        F.col("on_time_count").cast("bigint"),
        rate.cast("double").alias("rate"),
        ((rate * m + F.lit(prior) * 10.0) / (m + 10.0)).alias("smoothed_rate"),
        (F.col("receipt_count") >= 20).alias("sufficient"),
    )


def otif_drift_check(snapshots: DataFrame, reported: DataFrame, min_receipts: int = 10,
                     max_gap: float = 0.35, max_share: float = 0.20) -> DataFrame:
    """Supplier-sites whose observed receipt rate contradicts the reported OTIF rate.

    ``snapshots`` is :func:`otif_snapshots`, ``reported`` is :func:`supplier_otif`.  The
    check as a whole fails when more than ``max_share`` of the pairs contradict.
    """
    pairs = snapshots.filter(F.col("receipt_count") >= min_receipts).join(
        reported.select("supplier_id", "site_id", "otif_rate"), ["supplier_id", "site_id"]
    )
    pairs = pairs.select(
        "supplier_id",
        "site_id",
        F.col("rate").alias("observed_rate"),
        F.col("otif_rate").cast("double").alias("reported_rate"),
    ).withColumn("contradiction", F.abs(F.col("observed_rate") - F.col("reported_rate")) > max_gap)
    share = pairs.select(F.avg(F.col("contradiction").cast("double"))).scalar()
    return pairs.withColumn("check_failed", F.coalesce(share > max_share, F.lit(False)))
