"""Stock of every product and site, day by day, from what is on order and what is required."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.config import AsOf
from procura.operators.inventory import inventory_asof, policy_asof
from procura.operators.risk import candidate_lines, scoring_lines
from procura.operators.supply import schedule_dates
from procura.sources.extracts import Extracts

KEYS = ("product_id", "site_id")


def stock_movements(inbound: DataFrame, demand: DataFrame, as_of: AsOf) -> DataFrame:
    """Quantity in and out per product, site and day, from the as-of date on.

    ``inbound`` has ``day`` and ``quantity``, where overdue days count as the as-of date; ``demand`` holds one row
    per requirement, where earlier ones no longer count.
    """
    today, none = F.lit(as_of.date), F.lit(0).cast("decimal(18,4)")
    arriving = inbound.select(*KEYS, F.greatest("day", today).alias("day"), F.col("quantity").alias("arriving"),
                              none.alias("required"))
    required = demand.filter(F.col("required_date") >= today).select(
        *KEYS, F.col("required_date").alias("day"), none.alias("arriving"), F.col("required_quantity").alias("required"))
    return arriving.unionByName(required).groupBy(*KEYS, "day").agg(
        *[F.coalesce(F.sum(c), none).cast("decimal(28,4)").alias(c) for c in ("arriving", "required")])


def project_stock(stock: DataFrame, movements: DataFrame, as_of: AsOf) -> DataFrame:
    """Lowest balance of each product and site, and when it first falls below safety stock and below zero.

    ``stock`` has one row per product and site with ``available_quantity`` and ``safety_stock_quantity``; without the
    former nothing but the totals is known.  A balance only changes on days with movements, so the running sum of a
    product and site covers those days and the first one, however many lines and requirements lie behind them.
    """
    none = F.lit(0).cast("decimal(28,4)")
    first_day = stock.select(*KEYS, F.lit(as_of.date).alias("day"), none.alias("arriving"), none.alias("required"))
    days = first_day.unionByName(movements).groupBy(*KEYS, "day").agg(
        F.sum("arriving").alias("arriving"), F.sum("required").alias("required"))
    so_far = Window.partitionBy(*KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    balances = stock.join(days, list(KEYS)).withColumn(
        "balance", (F.col("available_quantity") + F.sum(F.col("arriving") - F.col("required")).over(so_far))
        .cast("decimal(28,4)"))
    known = F.col("balance").isNotNull()
    return balances.groupBy(*KEYS).agg(
        F.sum("arriving").cast("decimal(28,4)").alias("inbound_quantity"),
        F.sum("required").cast("decimal(28,4)").alias("demand_quantity"),
        F.min("balance").alias("lowest_balance"),
        F.min_by("day", F.when(known, F.struct("balance", "day"))).alias("lowest_date"),
        F.min(F.when(F.col("balance") < F.col("safety_stock_quantity"), F.col("day"))).alias("below_safety_date"),
        F.min(F.when(F.col("balance") < 0, F.col("day"))).alias("stockout_date"),
    )


def stock_projection(tables: Extracts, as_of: AsOf) -> DataFrame:
    """:func:`project_stock` for every stocked product and site.

    Outstanding quantities of open lines arrive on their expected date, else when they are needed.
    """
    dates = schedule_dates(tables.delivery_schedules).select("po_line_id", "expected_receipt_date")
    inbound = candidate_lines(tables, scoring_lines(tables), dates).select(
        *KEYS, F.col("horizon_date").alias("day"), F.col("residual_quantity").alias("quantity"))
    policies = policy_asof(tables.inventory_policies, as_of).select(*KEYS, "safety_stock_quantity")
    stock = inventory_asof(tables.inventory_snapshots, tables.inventory_policies, as_of).select(
        *KEYS, "available_quantity").join(policies, list(KEYS), "left")
    return project_stock(stock, stock_movements(inbound, tables.demand, as_of), as_of)
