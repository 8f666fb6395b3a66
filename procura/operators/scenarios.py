"""Whether order lines show the conditions of the scenarios they are tagged with."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.config import AsOf
from procura.functions.columns import strip
from procura.operators.allocation import line_conditions
from procura.operators.inventory import inventory_asof, policy_asof, reallocation_opportunities
from procura.operators.risk import critical_item_column
from procura.operators.versions import current_line_versions
from procura.sources.extracts import Extracts

DEMAND_SHOCK = 1.2  # least ratio of a day's mean demand during the scenario to that on other days


def tagged_scenarios(tags: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per line and registered scenario it names; codes are compared without case and surrounding space."""
    def code(column):
        return F.upper(strip(F.col(column)))

    named = tags.select("po_line_id", F.explode(F.split("scenario_codes", ";")).alias("tag")).select(
        "po_line_id", code("tag").alias("code")).distinct()
    known = registry.select(code("scenario_code").alias("code"), "scenario_code", "scenario_type", "start_date", "end_date")
    return named.join(known, "code").drop("code")


def line_facts(tables: Extracts, as_of: AsOf) -> DataFrame:
    """Per current line, the flags that scenario conditions are made of."""
    at = ["product_id", "site_id"]
    places = inventory_asof(tables.inventory_snapshots, tables.inventory_policies, as_of).select(*at, "stale").join(
        policy_asof(tables.inventory_policies, as_of).select(*at, critical_item_column().alias("critical")),
        at, "left")
    short = reallocation_opportunities(tables.inventory_snapshots, as_of).select(*at, F.lit(True).alias("short"))
    corrected = tables.inventory_snapshots.filter("corrects_snapshot_id is not null").select(*at).distinct().withColumn(
        "stock_corrected", F.lit(True))
    lines = current_line_versions(tables.po_line_versions.select(
        "line_version_id", "po_line_id", "amendment_version", "effective_at", "need_date"))
    late = tables.receipts.filter("transaction_type = 'receipt'").groupBy("po_line_id").agg(
        F.max(F.to_date("posted_at")).alias("last_receipt"))
    promised = tables.delivery_schedules.filter(F.size("commitments") > 0).select("po_line_id").distinct().withColumn(
        "promised", F.lit(True))
    return (
        line_conditions(tables.po_line_versions, tables.receipts, tables.delivery_schedules)
        .join(lines.select("po_line_id", "need_date"), "po_line_id")
        .join(late, "po_line_id", "left").join(promised, "po_line_id", "left")
        .join(places, at, "left").join(short, at, "left").join(corrected, at, "left")
    )


def demand_shocks(tagged: DataFrame, demand: DataFrame) -> DataFrame:
    """Of ``tagged(po_line_id, scenario_code, product_id, site_id, start_date, end_date)``, those with raised demand."""
    at = ["product_id", "site_id"]
    days = demand.groupBy(*at, "required_date").agg(F.sum("required_quantity").cast("double").alias("quantity"))
    during = F.col("required_date").between(F.col("start_date"), F.coalesce("end_date", "required_date"))
    return tagged.join(days, at).groupBy("po_line_id", "scenario_code").agg(
        F.avg(F.when(during, F.col("quantity"))).alias("inside"), F.avg(F.when(~during, F.col("quantity"))).alias("outside")
    ).filter(F.col("inside") >= DEMAND_SHOCK * F.col("outside")).select(
        "po_line_id", "scenario_code", F.lit(True).alias("demand_raised"))


def scenario_evidence(tables: Extracts, tags: DataFrame, registry: DataFrame, as_of: AsOf) -> DataFrame:
    """Per line and registered scenario it is tagged with: the scenario's type and whether the line shows it.

    ``shown`` is false for a line without a current version, and NULL for a type without a condition.
    """
    tagged = tagged_scenarios(tags, registry).join(line_facts(tables, as_of), "po_line_id", "left")
    shocks = demand_shocks(tagged.filter("scenario_type = 'demand_shock'").select(
        "po_line_id", "scenario_code", "product_id", "site_id", "start_date", "end_date"), tables.demand)
    conditions = {
        "overdue_critical_order": F.col("critical") & (F.col("line_status") == "open") & (
            F.col("need_date") < F.to_date(F.lit(as_of.instant))) & ~F.col("is_complete"),
        "partial_receipt_remaining_exposure": F.col("is_partial"),
        "supplier_commitment_breach": F.col("is_commitment_breach"),
        "demand_shock": F.col("demand_raised"),
        "receipt_correction": F.col("has_correction"),
        "receipt_reversal": F.col("has_reversal"),
        "split_schedule": F.col("is_split"),
        "supplier_deterioration": F.col("last_receipt") > F.col("need_date"),
        "inventory_reallocation_opportunity": F.col("short"),
        "false_positive_source_data_correction": F.col("stock_corrected"),
        "missing_supplier_signal": F.col("line_status").isNotNull() & F.col("promised").isNull(),
        "missing_inventory_signal": F.col("line_status").isNotNull() & F.coalesce("stale", F.lit(True)),
    }
    shown = reduce(lambda case, kind: case.when(F.col("scenario_type") == kind, F.coalesce(conditions[kind], F.lit(False))),
                   conditions, F.when(F.lit(False), F.lit(None).cast("boolean")))
    return tagged.join(shocks, ["po_line_id", "scenario_code"], "left").select(
        "po_line_id", "scenario_code", "scenario_type", shown.alias("shown"))
