"""Tagged lines are judged by the condition of each scenario they name."""

from __future__ import annotations

import datetime as dt

from procura.config import AsOf
from procura.operators.scenarios import scenario_evidence
from procura.sources.extracts import SCHEMAS, Extracts

D = dt.date
NOON = dt.datetime(2026, 6, 1, 12)


def extract(spark, name, rows):
    """Rows given by the fields that matter; the others are NULL."""
    fields = spark.createDataFrame([], SCHEMAS[name]).schema
    return spark.createDataFrame([tuple(row.get(f.name) for f in fields) for row in rows], fields)


def test_each_tag_gets_its_own_verdict(spark):
    from decimal import Decimal

    ten = Decimal(10)
    line = {"amendment_version": 1, "effective_at": NOON, "line_status": "open", "ordered_quantity": ten, "base_quantity": ten,
            "site_id": 1, "need_date": D(2026, 6, 1)}
    frames = {name: extract(spark, name, []) for name in SCHEMAS}
    frames["po_line_versions"] = extract(spark, "po_line_versions", [
        line | {"line_version_id": i, "po_line_id": i, "product_id": i} for i in (1, 2)])
    frames["receipt_transactions"] = extract(spark, "receipt_transactions", [
        {"receipt_id": 1, "po_line_id": 1, "transaction_type": "receipt", "posted_at": NOON + dt.timedelta(5), "base_quantity": ten / 2,
         "allocations": [(1, "line_residual", None, ten / 2)]}])
    frames["inventory_policies"] = extract(spark, "inventory_policies", [
        {"policy_id": i, "product_id": i, "site_id": 1, "criticality": kind, "effective_from": dt.datetime(2025, 1, 1)}
        for i, kind in ((1, "Production_Critical "), (2, "standard"))])
    frames["demand_requirements"] = extract(spark, "demand_requirements", [
        {"requirement_id": i, "product_id": 2, "site_id": 1, "required_date": D(2026, 6, i), "required_quantity": Decimal(n)}
        for i, n in ((1, 10), (8, 30), (15, 10))])
    registry = spark.createDataFrame([
        ("S-1", "overdue_critical_order", D(2026, 6, 1), None), ("S-2", "partial_receipt_remaining_exposure", D(2026, 6, 1), None),
        ("S-3", "demand_shock", D(2026, 6, 5), D(2026, 6, 10)), ("S-4", "missing_inventory_signal", D(2026, 6, 1), None),
        ("S-5", "supplier_deterioration", D(2026, 6, 1), None), ("S-6", "something_else", D(2026, 6, 1), None),
    ], "scenario_code string, scenario_type string, start_date date, end_date date")
    tags = spark.createDataFrame([(1, "S-1; s-2;S-5;S-1;;S-99"), (2, "S-1;S-2;S-3;S-4;S-5;S-6"), (3, "S-2"), (4, None)],
                                 "po_line_id bigint, scenario_codes string")
    found = scenario_evidence(Extracts.from_frames(spark, frames), tags, registry, AsOf.of(None)).collect()
    assert {(r.po_line_id, r.scenario_code, r.shown) for r in found} == {
        (1, "S-1", True), (1, "S-2", True), (1, "S-5", True),
        (2, "S-1", False), (2, "S-2", False), (2, "S-3", True), (2, "S-4", True), (2, "S-5", False), (2, "S-6", None),
        (3, "S-2", False)}
    assert len(found) == 10
