"""Stock, stocking policy and demand as seen at an evaluation instant."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.config import AsOf
from procura.functions.columns import latest_by


def latest_snapshots(snapshots: DataFrame, as_of: AsOf) -> DataFrame:
    """Newest snapshot at or before as-of per product and site (then highest version, then id)."""
    seen = snapshots.filter(F.col("snapshot_at") <= F.lit(as_of.instant))
    return latest_by(
        seen.select("product_id", "site_id", "snapshot_id", "snapshot_at", "snapshot_version", "available_quantity"),
        ["product_id", "site_id"],
        [F.col("snapshot_at"), F.col("snapshot_version"), F.col("snapshot_id")],
    )


def inventory_asof(snapshots: DataFrame, policies: DataFrame, as_of: AsOf, stale_after_hours: int = 26) -> DataFrame:
    """Latest snapshot per stocked product-site (those with a policy), with staleness.

    Stale when there is no snapshot or it is older than ``stale_after_hours`` (exactly that age is fresh).
    """
    keys = policies.select("product_id", "site_id").distinct()
    latest = latest_snapshots(snapshots, as_of)
    cutoff = F.lit(as_of.instant - dt.timedelta(hours=stale_after_hours))
    return keys.join(latest, ["product_id", "site_id"], "left").select(
        "product_id",
        "site_id",
        "snapshot_at",
        "available_quantity",
        (F.col("snapshot_at").isNull() | (F.col("snapshot_at") < cutoff)).alias("stale"),
    )


def policy_asof(policies: DataFrame, as_of: AsOf) -> DataFrame:
    """Policy in force at as-of per product-site: latest start, then highest policy id."""
    t = F.lit(as_of.instant)
    in_force = policies.filter(
        (F.col("effective_from") <= t) & (F.col("effective_to").isNull() | (F.col("effective_to") > t))
    )
    return latest_by(
        in_force.select("product_id", "site_id", "policy_id", "safety_stock_quantity", "criticality", "effective_from"),
        ["product_id", "site_id"],
        [F.col("effective_from"), F.col("policy_id")],
    ).drop("effective_from")


def demand_until_receipt(lines: DataFrame, demand: DataFrame, as_of: AsOf,
                         horizons: DataFrame | None = None) -> DataFrame:
    """Adds to each line the demand its product and site must cover from the as-of date to its horizon.

    ``lines`` carries po_line_id, product_id, site_id and horizon_date; every column
    of it is kept, and ``demand_quantity`` (inclusive of both end days, 0 when none
    falls in range) and ``demand_unavailable`` (the product-site has no demand rows at
    all) are added.  ``demand`` holds one row per requirement.

    Demand is summed per product, site and day, and a running total is read at
    each distinct horizon day of the product-site.  The ordered window therefore
    holds demand days and horizon days only, never one row per line, so a
    product-site with very many lines costs no more than any other; the lines
    then meet their total in an equi-join on (product_id, site_id, horizon_date).

    ``horizons`` may give (product_id, site_id, horizon_date) rows covering every
    horizon of ``lines``; extra days change no total.  Passing a cheaper superset
    keeps the plan from computing ``lines`` a second time just for its days.
    """
    start = F.lit(as_of.date)
    daily = (
        demand.filter(F.col("required_date") >= start)
        .groupBy("product_id", "site_id", "required_date")
        .agg(F.sum("required_quantity").cast("decimal(28,4)").alias("qty"))
        .select("product_id", "site_id", F.col("required_date").alias("at"), F.lit(0).alias("kind"), "qty")
    )
    days = horizons if horizons is not None else lines
    horizons = days.select("product_id", "site_id", F.col("horizon_date").alias("at")).distinct().select(
        "product_id", "site_id", "at", F.lit(1).alias("kind"), F.lit(0).cast("decimal(28,4)").alias("qty"))
    w = Window.partitionBy("product_id", "site_id").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    reached = (
        daily.unionByName(horizons)
        .withColumn("running", F.sum("qty").over(w))
        .filter(F.col("kind") == 1)
        .select("product_id", "site_id", F.col("at").alias("horizon_date"),
                F.col("running").cast("decimal(28,4)").alias("demand_quantity"))
    )
    has_demand = demand.select("product_id", "site_id").distinct().withColumn("_has", F.lit(True))
    keep = [c for c in lines.columns if c not in ("demand_quantity", "demand_unavailable")]
    return (
        lines.join(reached, ["product_id", "site_id", "horizon_date"], "left")
        .join(has_demand, ["product_id", "site_id"], "left")
        .select(
            *keep,
            F.coalesce("demand_quantity", F.lit(0).cast("decimal(28,4)")).alias("demand_quantity"),
            F.col("_has").isNull().alias("demand_unavailable"),
        )
    )


def reallocation_opportunities(snapshots: DataFrame, as_of: AsOf) -> DataFrame:
    """Product-sites with no available stock while another site of the product has spare stock.

    Donor totals per product are computed once; a short site subtracts nothing since
    short sites are never donors, so no site is paired with every other site.
    """
    latest = latest_snapshots(snapshots, as_of)
    donors = (
        latest.filter(F.col("available_quantity") > 0)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("donor_sites"), F.sum("available_quantity").alias("spare_quantity"))
    )
    short = latest.filter(F.col("available_quantity") <= 0).select("product_id", "site_id")
    return short.join(donors, "product_id").select(
        "product_id",
        "site_id",
        F.col("donor_sites").cast("bigint"),
        F.col("spare_quantity").cast("decimal(28,4)"),
    )
