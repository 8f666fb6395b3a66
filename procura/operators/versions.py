"""Current versions of amended and type-2 records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions.columns import latest_by

ACTIVE_STATUSES = ("open", "on_hold")

# Fields that order the versions of a line and of an order header.
LINE_ORDER_FIELDS = ("amendment_version", "effective_at", "line_version_id")
HEADER_ORDER_FIELDS = ("amendment_version", "effective_at", "po_version_id")


def _narrow(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str] | None) -> DataFrame:
    """Only the key, the ordering fields and ``columns`` (all fields when None).

    The current version is picked with ``max_by`` over a struct of the row, which the
    optimizer cannot prune, so naming the fields a caller uses keeps the scan narrow.
    """
    if columns is None:
        return df
    return df.select(*dict.fromkeys([key, *order, *columns]))


def current_line_versions(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current version of each order line: highest amendment, then latest effective_at, then lowest id.

    ``columns`` names the fields wanted besides the key and ordering fields (all when None).
    """
    return latest_by(
        _narrow(lines, "po_line_id", LINE_ORDER_FIELDS, columns),
        ["po_line_id"],
        [F.col("amendment_version"), F.col("effective_at"), -F.col("line_version_id")],
    )


def current_headers(headers: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current version of each order header, chosen like the line versions."""
    return latest_by(
        _narrow(headers, "po_id", HEADER_ORDER_FIELDS, columns),
        ["po_id"],
        [F.col("amendment_version"), F.col("effective_at"), -F.col("po_version_id")],
    )


def latest_version(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Current line and header versions in one long table (entity 'line' or 'order')."""
    line_rows = current_line_versions(lines, ["line_status"]).select(
        F.lit("line").alias("entity"),
        F.col("po_line_id").alias("entity_id"),
        F.col("line_version_id").alias("version_id"),
        "amendment_version",
        F.col("line_status").alias("status"),
    )
    order_rows = current_headers(headers, ["order_status"]).select(
        F.lit("order").alias("entity"),
        F.col("po_id").alias("entity_id"),
        F.col("po_version_id").alias("version_id"),
        "amendment_version",
        F.col("order_status").alias("status"),
    )
    return line_rows.unionByName(order_rows)


def current_record(products: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current master record per product: an open-ended version if any, else the latest start."""
    return latest_by(
        _narrow(products, "product_id", ("effective_to", "effective_from", "product_version_id"), columns),
        ["product_id"],
        [F.col("effective_to").isNull(), F.col("effective_from"), F.col("product_version_id")],
    )


HEADER_FIELDS = ("supplier_id", "supplier_name", "order_status", "order_date")


def current_lines_with_headers(lines: DataFrame, headers: DataFrame, current: DataFrame | None = None,
                               columns: Sequence[str] | None = None) -> DataFrame:
    """Current line versions joined to their current header (inner: the header must exist).

    ``current`` may pass already-chosen current line versions; ``columns`` names the
    line fields wanted (all when None).
    """
    line_fields = None if columns is None else ["po_id", "line_status", *columns]
    cur_lines = current if current is not None else current_line_versions(lines, line_fields)
    cur_headers = current_headers(headers, HEADER_FIELDS).select(
        "po_id",
        "supplier_id",
        "supplier_name",
        "order_status",
        "order_date",
        F.col("po_version_id"),
    )
    return cur_lines.join(cur_headers, "po_id")


def open_lines(lines: DataFrame, headers: DataFrame, current: DataFrame | None = None,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Lines whose current line and current header versions are both open or on hold."""
    both = current_lines_with_headers(lines, headers, current, columns)
    return both.filter(F.col("line_status").isin(*ACTIVE_STATUSES) & F.col("order_status").isin(*ACTIVE_STATUSES))
