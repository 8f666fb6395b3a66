"""Projected stock, lead times, received value and supplier risk on small built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from procura.config import AsOf
from procura.operators.lead_time import supplier_baselines
from procura.operators.outcomes import outcome_evaluation
from procura.operators.received_value import received_value_history
from procura.operators.stock_projection import project_stock, stock_movements
from procura.operators.supplier_risk import supplier_risk_report
from procura.sources.extracts import SCHEMAS, Extracts, schema_of

AS_OF = AsOf.of(None)
TODAY = AS_OF.date


def rows(spark, name, *records):
    """Rows of an extract from the fields that matter; the others are NULL."""
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in records], schema)


def day(n):
    return TODAY + dt.timedelta(days=n)


def test_stock_falls_below_safety_before_it_runs_out_and_recovers(spark):
    stock = spark.createDataFrame(
        [(1, 1, Decimal(10), Decimal(5)), (2, 1, None, Decimal(5)), (3, 1, Decimal(-1), None)],
        "product_id long, site_id int, available_quantity decimal(18,4), safety_stock_quantity decimal(18,4)")
    inbound = spark.createDataFrame(
        [(1, 1, day(-30), Decimal(2)), (1, 1, day(9), Decimal(50)), (2, 1, day(1), Decimal(7)), (9, 1, day(1), Decimal(1))],
        "product_id long, site_id int, day date, quantity decimal(28,4)")
    demand = spark.createDataFrame(
        [(1, 1, day(-1), Decimal(100)), (1, 1, day(2), Decimal(8)), (1, 1, day(4), Decimal(6)), (1, 1, day(6), Decimal(0))],
        "product_id long, site_id int, required_date date, required_quantity decimal(18,4)")
    found = project_stock(stock, stock_movements(inbound, demand, AS_OF), AS_OF)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 1, 52, 14, -2, day(4), day(2), day(4)),
        (2, 1, 7, 0, None, None, None, None),
        (3, 1, 0, 0, -1, day(0), None, day(0)),
    ]


def test_baseline_is_the_mean_of_the_two_middle_lead_times(spark):
    times = spark.createDataFrame([(1, 3), (1, 10), (1, 5), (1, -2), (2, 7)], "supplier_id long, lead_days int")
    assert {r[0]: r[1] for r in supplier_baselines(times).collect()} == {1: Decimal(4), 2: Decimal(7)}


def received(spark, *later_lines):
    """Value of two receipts of a line whose supplier, product data and price changed between them."""
    def at(month, d=1):
        return dt.datetime(2026, month, d, tzinfo=dt.timezone.utc)

    line = dict(po_line_id=1, po_id=1, product_id=1, ordered_quantity=Decimal(10), base_quantity=None)
    frames = {name: rows(spark, name) for name in SCHEMAS} | {
        "po_line_versions": rows(
            spark, "po_line_versions",
            line | dict(line_version_id=1, amendment_version=1, effective_at=at(2), line_value_aud=Decimal(100)),
            line | dict(line_version_id=2, amendment_version=2, effective_at=at(4), unit_price_aud=Decimal(3)),
            # An older amendment that took effect later does not count.
            line | dict(line_version_id=3, amendment_version=1, effective_at=at(5), line_value_aud=Decimal(999)),
            *later_lines),
        "po_versions": rows(
            spark, "po_versions",
            dict(po_version_id=1, po_id=1, supplier_id=7, amendment_version=1, effective_at=at(3)),
            dict(po_version_id=2, po_id=1, supplier_id=8, amendment_version=2, effective_at=at(5))),
        "product_versions": rows(
            spark, "product_versions",
            dict(product_id=1, product_version_id=1, category="Old", effective_from=at(1), effective_to=at(6, 10)),
            dict(product_id=1, product_version_id=2, category="New", effective_from=at(3), effective_to=at(5))),
        "receipt_transactions": rows(spark, "receipt_transactions", *[
            dict(receipt_id=i, po_line_id=po_line, posted_at=posted, transaction_type=kind, base_quantity=quantity)
            for i, po_line, posted, kind, quantity in [
                (1, 1, at(1), "receipt", Decimal(1)), (2, 1, at(2), "receipt", Decimal(1)),
                (3, 1, at(3), "receipt", Decimal(2)), (3, 1, at(3), "receipt", Decimal(2)),
                (4, 1, at(3, 5), "reversal", Decimal(1)), (5, 1, at(5), "receipt", Decimal(4)),
                (6, 1, at(6, 11), "receipt", None), (7, 99, at(6, 11), "receipt", Decimal(1)),
                (8, 1, at(7), "receipt", Decimal(1))]]),
    }
    found = received_value_history(Extracts.from_frames(spark, frames), AS_OF)
    return {(r.month.month, r.supplier_id, r.category): tuple(r)[3:] for r in found.collect()}


def test_goods_are_priced_by_what_was_valid_when_they_came(spark):
    want = {
        (1, None, None): (1, None, 1),  # before the line existed
        (2, None, "Old"): (1, Decimal(10), 0),  # before its order did
        (3, 7, "New"): (2, Decimal(10), 0),  # 20 received, 10 sent back
        (5, 8, "Old"): (1, Decimal(12), 0),  # the new product version has ended, the old one goes on
        (6, 8, None): (1, None, 1),
        (6, None, None): (1, None, 1),  # an unknown line
    }
    assert received(spark) == want
    later = dict(line_version_id=9, po_line_id=1, po_id=1, product_id=1, amendment_version=9, ordered_quantity=Decimal(1),
                 line_value_aud=Decimal(1), effective_at=dt.datetime(2026, 6, 20, tzinfo=dt.timezone.utc))
    assert received(spark, later) == want


def test_suppliers_without_risk_keep_a_row_and_reopened_lines_count_once(spark):
    suppliers = spark.createDataFrame([(1, "A"), (2, "B")], "supplier_id long, supplier_name string")
    scored = spark.createDataFrame(
        [(1, "high", Decimal(5)), (1, "monitor", None), (1, "critical", Decimal(2))],
        "supplier_id long, band string, residual_value_aud decimal(18,2)")
    episodes = spark.createDataFrame(
        [(10, 1, "closed", 1), (10, 1, "closed", 2), (10, 1, "open", 3), (11, 1, "suppressed", 1), (12, 1, "open", None)],
        "po_line_id long, site_id int, current_state string, episode_sequence int")
    info = spark.createDataFrame([(10, 1), (11, 1), (12, 1)], "po_line_id long, supplier_id long")
    performance = rows(
        spark, "supplier_performance",
        dict(supplier_id=1, window_start=day(-365), window_end=day(0), numerator_count=1, denominator_count=2),
        dict(supplier_id=1, window_start=day(-366), window_end=day(0), numerator_count=9, denominator_count=9),
        dict(supplier_id=2, window_start=day(-10), window_end=day(0), numerator_count=0, denominator_count=0))
    found = supplier_risk_report(suppliers, scored, episodes, info, performance, AS_OF)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "A", 3, 2, Decimal(7), 1, 2, 1, Decimal("0.5")), (2, "B", 0, 0, None, 0, 0, 0, None)]


def test_evaluation_keeps_groups_without_lines(spark):
    scored = spark.createDataFrame(
        [(1, "high", [("RPR-DLY-01", "triggered"), ("RPR-DLY-02", "unavailable")]), (2, "high", []), (3, "medium", [])],
        "po_line_id long, band string, components array<struct<component_code string, availability_status string>>")
    outcomes = rows(
        spark, "line_outcomes",
        dict(po_line_id=1, adverse_realised=True, material_late=True, attributed_stockout=False),
        dict(po_line_id=2, adverse_realised=False, material_late=False, attributed_stockout=False))
    found = {r.value: tuple(r)[2:] for r in outcome_evaluation(scored, outcomes).collect()}
    assert len(found) == 16
    assert found["high"] == (2, 1, 1, 0, 0.5, 1.0) and found["RPR-DLY-01"] == (1, 1, 1, 0, 1.0, 1.0)
    assert found["medium"] == found["RPR-DLY-02"] == (0, 0, 0, 0, None, 0.0)
