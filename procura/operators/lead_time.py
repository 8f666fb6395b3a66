"""Usual lead times of suppliers, and scores that count overlong ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.config import AsOf, ScoringConfig
from procura.operators.risk import RULES, points_column, risk_features, score_features, status_column
from procura.operators.supply import residual_quantity
from procura.operators.versions import current_headers, current_line_versions
from procura.sources.extracts import Extracts

LEAD_TIME_RULE = next(rule for rule in RULES if rule.column == "rule_dly_03")


def completed_lead_times(tables: Extracts, as_of: AsOf) -> DataFrame:
    """Supplier and ``lead_days``, from order date to last receipt, of every line that was fully received by as-of."""
    received = tables.receipts.filter(F.col("transaction_type") == "receipt").groupBy("po_line_id").agg(
        F.max("posted_at").alias("completed_at")).filter(F.col("completed_at") <= F.lit(as_of.instant))
    done = residual_quantity(tables.po_line_versions, tables.receipts).filter(F.col("residual_quantity") == 0)
    orders = current_headers(tables.po_versions, ["supplier_id", "order_date"]).select(
        "po_id", "supplier_id", "order_date")
    return (
        current_line_versions(tables.po_line_versions, ["po_id"]).select("po_line_id", "po_id")
        .join(done.select("po_line_id"), "po_line_id").join(received, "po_line_id").join(orders, "po_id")
        .select("po_line_id", "supplier_id", F.datediff(F.to_date("completed_at"), "order_date").alias("lead_days"))
    )


def supplier_baselines(lead_times: DataFrame) -> DataFrame:
    """Median lead time per supplier.

    The exact median keeps one count per distinct number of days, so a supplier with very many lines costs no more
    than any other.
    """
    return lead_times.groupBy("supplier_id").agg(
        F.percentile("lead_days", F.lit(0.5)).cast("decimal(10,1)").alias("baseline_days"))


def lead_time_scoring(tables: Extracts, as_of: AsOf, config: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Every candidate line scored against its supplier's usual lead time.

    Lines of a supplier without completed ones have no baseline, and their lead time stays unavailable.
    """
    baselines = supplier_baselines(completed_lead_times(tables, as_of))
    features = risk_features(tables, as_of, config).drop("lead_time_baseline_days").join(
        baselines, "supplier_id", "left").withColumn(
        "lead_time_baseline_days", F.col("baseline_days").cast("decimal(18,4)"))
    return score_features(features, config).select(
        "po_line_id", "supplier_id", "baseline_days",
        F.col(status_column(LEAD_TIME_RULE)).alias("availability_status"),
        F.col(points_column(LEAD_TIME_RULE)).alias("gross_points"), "score", "band")
