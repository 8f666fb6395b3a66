"""Supply-side facts of each order line: allocations, residual quantity and value, delivery dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.operators.versions import current_line_versions


def allocations(receipts: DataFrame) -> DataFrame:
    """One row per allocation of each (distinct) receipt, with the receipt's own fields."""
    return receipts.select(
        "receipt_id",
        "po_line_id",
        "transaction_type",
        "base_quantity",
        "posted_at",
        F.explode("allocations").alias("a"),
    ).select(
        "receipt_id",
        "po_line_id",
        "transaction_type",
        "base_quantity",
        "posted_at",
        "a.allocation_sequence",
        "a.allocation_bucket",
        "a.delivery_schedule_id",
        "a.allocated_base_quantity",
    )


def allocated_per_line(receipts: DataFrame) -> DataFrame:
    """Unsigned total allocated to each line over all its receipts, any type and posting time."""
    per_receipt = receipts.select(
        "po_line_id",
        F.aggregate(
            "allocations",
            F.lit(0).cast("decimal(28,4)"),
            lambda acc, a: (acc + F.coalesce(a["allocated_base_quantity"], F.lit(0))).cast("decimal(28,4)"),
        ).alias("receipt_allocated"),
    )
    return per_receipt.groupBy("po_line_id").agg(F.sum("receipt_allocated").cast("decimal(28,4)").alias("allocated_quantity"))


def with_residual(lines: DataFrame, allocated: DataFrame) -> DataFrame:
    """Adds quantity_basis, allocated_quantity and residual_quantity to current line rows.

    ``allocated`` is :func:`allocated_per_line`.  The quantity basis is the base
    quantity when positive, else the ordered quantity; the residual is
    greatest(0, basis - everything allocated).
    """
    basis = F.when(F.col("base_quantity") > 0, F.col("base_quantity")).otherwise(F.col("ordered_quantity"))
    alloc = F.coalesce(F.col("_allocated"), F.lit(0).cast("decimal(28,4)")).cast("decimal(28,4)")
    keep = [c for c in lines.columns if c not in ("quantity_basis", "allocated_quantity", "residual_quantity")]
    joined = lines.join(allocated.withColumnRenamed("allocated_quantity", "_allocated"), "po_line_id", "left").select(
        *keep, basis.cast("decimal(18,4)").alias("quantity_basis"), alloc.alias("allocated_quantity"))
    return joined.withColumn(
        "residual_quantity",
        F.greatest(F.lit(0).cast("decimal(28,4)"), F.col("quantity_basis") - F.col("allocated_quantity"))
        .cast("decimal(28,4)"),
    )


def residual_quantity(lines: DataFrame, receipts: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Outstanding base quantity per line: greatest(0, quantity basis - everything allocated).

    The quantity basis is the base quantity when positive, else the ordered quantity.
    ``current`` may pass already-chosen current line versions.
    """
    cur = current if current is not None else current_line_versions(lines.select(
        "line_version_id", "po_line_id", "amendment_version", "effective_at",
        "base_quantity", "ordered_quantity", "line_value_aud", "unit_price_aud",
    ))
    return with_residual(
        cur.select("po_line_id", "base_quantity", "ordered_quantity", "line_value_aud", "unit_price_aud"),
        allocated_per_line(receipts),
    ).select("po_line_id", "quantity_basis", "allocated_quantity", "residual_quantity", "line_value_aud",
             "unit_price_aud")


def residual_value(residual: DataFrame) -> DataFrame:
    """Adds ``residual_value_aud``: AUD value of the outstanding quantity, NULL when it cannot be priced.

    Pro-rata of the line value when there is one and a positive basis, else price x residual,
    rounded half-even to cents.  NULL never becomes 0.
    """
    num = (F.col("line_value_aud") * F.col("residual_quantity")).cast("decimal(30,6)")
    pro_rata = num / F.col("quantity_basis")
    by_price = F.col("unit_price_aud") * F.col("residual_quantity")
    value = (
        F.when(F.col("line_value_aud").isNotNull() & (F.col("quantity_basis") > 0), F.bround(pro_rata, 2))
        .when(F.col("unit_price_aud").isNotNull(), F.bround(by_price, 2))
        .cast("decimal(18,2)")
    )
    return residual.withColumn("residual_value_aud", value)


def residual_exposure(lines: DataFrame, receipts: DataFrame, current: DataFrame | None = None) -> DataFrame:
    return residual_value(residual_quantity(lines, receipts, current))


def schedule_dates(schedules: DataFrame) -> DataFrame:
    """Expected (earliest scheduled) and confirmed (latest confirmed, else latest committed) date per scheduled line.

    Every schedule row counts, whatever its version or status.
    """
    per_line = schedules.groupBy("po_line_id").agg(
        F.min("expected_date").alias("expected_receipt_date"),
        F.max("confirmed_date").alias("latest_confirmed"),
        F.max(F.array_max(F.transform("commitments", lambda c: c["committed_date"]))).alias("latest_committed"),
        F.min(F.array_min(F.transform("commitments", lambda c: c["committed_date"]))).alias("earliest_committed"),
    )
    return per_line.select(
        "po_line_id",
        "expected_receipt_date",
        F.coalesce("latest_confirmed", "latest_committed").alias("confirmed_date"),
        "earliest_committed",
    )


def delivery_dates(lines: DataFrame, schedules: DataFrame) -> DataFrame:
    """:func:`schedule_dates` for every order line; lines without schedules get NULL dates."""
    line_ids = lines.select("po_line_id").distinct()
    return line_ids.join(schedule_dates(schedules), "po_line_id", "left")
