"""What each supplier puts at risk: lines, their value, cases and reliability."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.config import AsOf
from procura.functions.columns import ratio

FINISHED_STATES = ("closed", "suppressed")
HIGH_BANDS = ("high", "critical")


def reported_otif(performance: DataFrame, as_of: AsOf) -> DataFrame:
    """On-time-in-full rate per supplier over windows wholly inside the 365 days before as-of, all sites together."""
    inside = (F.col("window_start") >= F.lit(as_of.date - dt.timedelta(days=365))) & (
        F.col("window_end") <= F.lit(as_of.date))
    return performance.filter(inside).groupBy("supplier_id").agg(
        ratio(F.sum("numerator_count"), F.sum("denominator_count")).alias("otif_rate"))


def supplier_risk_report(suppliers: DataFrame, scored: DataFrame, episodes: DataFrame, line_info: DataFrame,
                         performance: DataFrame, as_of: AsOf) -> DataFrame:
    """One row per supplier, whether or not anything of it is at risk.

    ``suppliers`` has id and name, ``scored`` the candidate lines with supplier, band and value, and ``line_info``
    the supplier of every line.  ``episodes`` has each case's line, site, ``current_state`` and ``episode_sequence``,
    which is above 1 when the line's earlier case was closed before.  Every input is summed up per supplier before
    it is joined.
    """
    lines = scored.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("candidate_lines"),
        F.count_if(F.col("band").isin(*HIGH_BANDS)).alias("high_risk_lines"),
        F.sum("residual_value_aud").cast("decimal(28,2)").alias("exposure_aud"),
        F.count_if(F.col("residual_value_aud").isNull()).alias("unpriced_lines"),
    )
    per_line = episodes.groupBy("po_line_id", "site_id").agg(
        F.count_if(~F.col("current_state").isin(*FINISHED_STATES)).alias("active"),
        F.coalesce(F.max(F.col("episode_sequence") > 1), F.lit(False)).alias("recurring"),
    )
    cases = per_line.join(line_info.select("po_line_id", "supplier_id"), "po_line_id").groupBy("supplier_id").agg(
        F.sum("active").alias("active_cases"), F.count_if("recurring").alias("recurring_lines"))
    report = suppliers.select("supplier_id", "supplier_name").join(lines, "supplier_id", "left").join(
        cases, "supplier_id", "left").join(reported_otif(performance, as_of), "supplier_id", "left")
    counts = ("candidate_lines", "high_risk_lines", "unpriced_lines", "active_cases", "recurring_lines")
    return report.fillna(0, subset=list(counts)).select(
        "supplier_id", "supplier_name", "candidate_lines", "high_risk_lines", "exposure_aud", "unpriced_lines",
        "active_cases", "recurring_lines", "otif_rate")
