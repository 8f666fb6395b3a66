"""Value of the goods received, by the order and product data that were valid when each receipt was posted.

Lines, orders and products change over time.  Their versions are first turned into periods within which the same
version counts, and the periods of a line, its order and its product are cut into one timeline per line.  Receipts,
by far the most rows, then meet exactly one period each in a single join.  An open end of a period is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.config import AsOf
from procura.operators.supply import residual_value
from procura.sources.extracts import Extracts


def within(at: Column, since: Column, until: Column) -> Column:
    """Whether an instant lies in [since, until), where NULL bounds are open."""
    return (since.isNull() | (since <= at)) & (until.isNull() | (at < until))


def amended_periods(versions: DataFrame, key: str, version_id: str, fields: Sequence[str]) -> DataFrame:
    """Periods of amended records: the highest amendment in effect counts, then the latest, then the lowest id.

    Returns ``key``, ``since``, ``until`` and ``fields``, which are NULL before the first version takes effect.
    """
    version = F.struct("amendment_version", "effective_at", (-F.col(version_id)).alias("id"), *fields)
    by_time = Window.partitionBy(key).orderBy("since")
    changes = versions.groupBy(key, F.col("effective_at").alias("since")).agg(F.max(version).alias("v"))
    periods = changes.select(
        key, "since", F.lead("since").over(by_time).alias("until"),
        F.max("v").over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias("v"))
    before = versions.groupBy(key).agg(F.min("effective_at").alias("until"))
    return periods.select(key, "since", "until", *[F.col("v")[f].alias(f) for f in fields]).unionByName(
        before.select(key, "until"), allowMissingColumns=True)


def product_periods(products: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Periods of product versions: of those in force the latest start counts, then the highest id.

    Returns ``product_id``, ``since``, ``until`` and ``fields``, which are NULL where no version is in force.
    """
    key = "product_id"
    bounds = products.select(key, F.explode(F.array("effective_from", "effective_to")).alias("since")).filter(
        "since is not null").distinct()
    version = F.struct("effective_from", "product_version_id", *fields)
    in_force = products.select(key, "effective_from", "effective_to", version.alias("v"))
    chosen = bounds.join(in_force, key).filter(
        within(F.col("since"), F.col("effective_from"), F.col("effective_to"))).groupBy(key, "since").agg(
        F.max("v").alias("v"))
    periods = bounds.join(chosen, [key, "since"], "left").select(
        key, "since", F.lead("since").over(Window.partitionBy(key).orderBy("since")).alias("until"),
        *[F.col("v")[f].alias(f) for f in fields])
    return periods.unionByName(bounds.groupBy(key).agg(F.min("since").alias("until")), allowMissingColumns=True)


def cut_periods(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Periods of ``left`` cut where those of ``right`` with the same key change; every part of them stays."""
    other = right.withColumnsRenamed({key: "_key", "since": "_since", "until": "_until"})
    overlap = (
        (F.col("since").isNull() | F.col("_until").isNull() | (F.col("since") < F.col("_until")))
        & (F.col("_since").isNull() | F.col("until").isNull() | (F.col("_since") < F.col("until")))
    )
    joined = left.join(other, (F.col(key) == F.col("_key")) & overlap, "left")
    return joined.withColumns({
        "since": F.greatest("since", "_since"), "until": F.least("until", "_until"),
    }).drop("_key", "_since", "_until")


def line_timeline(tables: Extracts) -> DataFrame:
    """What each order line said over time, with the supplier of its order and the category of its product."""
    basis = F.when(F.col("base_quantity") > 0, F.col("base_quantity")).otherwise(F.col("ordered_quantity"))
    lines = amended_periods(
        tables.po_line_versions.withColumn("quantity_basis", basis), "po_line_id", "line_version_id",
        ["po_id", "product_id", "quantity_basis", "line_value_aud", "unit_price_aud"])
    orders = amended_periods(tables.po_versions, "po_id", "po_version_id", ["supplier_id"])
    products = product_periods(tables.product_versions, ["category"])
    return cut_periods(cut_periods(lines, orders, "po_id"), products, "product_id").drop("po_id", "product_id")


def received_value_history(tables: Extracts, as_of: AsOf) -> DataFrame:
    """Receipts and their value per month, supplier and product category; reversals count negative.

    A receipt is priced like an outstanding quantity: its share of the line's value, else by unit price.  Versions
    that take effect later never change a month.
    """
    quantity = F.when(F.col("transaction_type") == "reversal", -F.col("base_quantity")).otherwise(F.col("base_quantity"))
    receipts = tables.receipts.filter(F.col("posted_at") <= F.lit(as_of.instant)).select(
        F.col("po_line_id").alias("received_line"), "posted_at", quantity.cast("decimal(28,4)").alias("residual_quantity"))
    valid = (F.col("received_line") == F.col("po_line_id")) & within(F.col("posted_at"), F.col("since"), F.col("until"))
    priced = residual_value(receipts.join(line_timeline(tables), valid, "left"))
    return priced.groupBy(
        F.trunc("posted_at", "month").alias("month"), "supplier_id", "category",
    ).agg(
        F.count(F.lit(1)).alias("receipt_count"),
        F.sum("residual_value_aud").cast("decimal(28,2)").alias("value_aud"),
        F.count_if(F.col("residual_value_aud").isNull()).alias("unpriced_count"),
    )
