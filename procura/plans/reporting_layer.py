"""Materialising the reporting star schema for BI readers.

Each refresh writes every dimension and fact into its own folder and then appends
a refresh row to the ledger; readers take the latest completed refresh, so a
refresh never deletes or half-replaces what readers see.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.operators import lifecycle, reporting
from procura.operators.ingest import append, ledger_path, read_or_empty
from procura.plans.context import Delivery

REFRESH_SCHEMA = "refresh_id string, table_name string, row_count bigint, path string, refreshed_at timestamp"


def reporting_views(d: Delivery) -> dict[str, DataFrame]:
    """Every dimension and fact of the reporting layer."""
    r = d.replayed
    events = lifecycle.audit_event_log(r)
    supp = lifecycle.suppressions(r, d.as_of)
    approvals = lifecycle.approvals_and_resolutions(r)
    return {
        "dim_date": reporting.dim_date(d.tables),
        "dim_exception": reporting.dim_exception(d.projection, lifecycle.open_episodes(d.projection)),
        "dim_site": reporting.dim_site(d.tables.inventory_policies, d.tables.po_line_versions, d.as_of),
        "dim_supplier": reporting.dim_supplier(d.tables.po_versions),
        "dim_product": reporting.dim_product(d.tables.product_versions, d.tables.po_line_versions),
        "dim_user": reporting.dim_user(d.tables.users, d.as_of),
        "dim_state": reporting.dim_state(d.spark),
        "dim_severity": reporting.dim_severity(d.spark),
        "dim_rule_component": reporting.dim_rule_component(d.spark),
        "rpt_exception_summary": reporting.rpt_exception_summary(
            d.projection, d.exposure, approvals, events, supp, lifecycle.sla_status(r, d.projection, d.as_of)),
        "rpt_exception_events": reporting.rpt_exception_events(events),
        "rpt_risk_assessments": reporting.rpt_risk_assessments(d.decided, d.tables.commands),
        # The decided candidates carry the same components; reusing them scores the delivery once.
        "rpt_risk_components": reporting.rpt_risk_components(d.decided),
        "rpt_approvals": reporting.rpt_approvals(r),
        "rpt_suppressions": reporting.rpt_suppressions(supp, d.projection),
    }


def materialise(d: Delivery) -> DataFrame:
    """Write all views under a new refresh folder; returns (table_name, row_count) of this refresh."""
    warehouse = d.warehouse()
    refresh_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    rows = []
    for name, view in reporting_views(d).items():
        path = os.path.join(warehouse, "reporting", refresh_id, name)
        view.write.mode("errorifexists").parquet(path)
        count = d.spark.read.parquet(path).count()
        rows.append((refresh_id, name, count, path, dt.datetime.now(dt.timezone.utc)))
    append(d.spark.createDataFrame(rows, REFRESH_SCHEMA), ledger_path(warehouse, "reporting_refreshes"))
    ledger = read_or_empty(d.spark, ledger_path(warehouse, "reporting_refreshes"), REFRESH_SCHEMA)
    return ledger.filter(F.col("refresh_id") == refresh_id).select("table_name", "row_count")


def latest_view(d: Delivery, name: str) -> DataFrame:
    """A materialised view from the latest refresh that wrote it."""
    ledger = read_or_empty(d.spark, ledger_path(d.warehouse(), "reporting_refreshes"), REFRESH_SCHEMA)
    latest = ledger.filter(F.col("table_name") == name).orderBy(F.col("refresh_id").desc()).limit(1).first()
    if latest is None:
        raise LookupError(f"{name} has not been materialised")
    return d.spark.read.parquet(latest["path"])
