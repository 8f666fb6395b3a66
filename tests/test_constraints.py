"""Named row constraints and natural keys on hand-built rows, and the invariants of derived tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from procura.operators import constraints
from procura.plans.context import Delivery
from procura.sources.extracts import SCHEMAS, Extracts, schema_of

T0 = dt.datetime(2026, 1, 1)
T1 = dt.datetime(2026, 2, 1)


def _frame(spark, name, rows):
    fields = schema_of(name).fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schema_of(name))


def _tables(spark, **rows):
    return Extracts.from_frames(spark, {name: _frame(spark, name, rows.get(name, [])) for name in SCHEMAS})


def _alloc(seq, qty):
    return {"allocation_sequence": seq, "allocation_bucket": "line_residual", "delivery_schedule_id": None,
            "allocated_base_quantity": Decimal(qty)}


def test_constraints_flag_false_predicates_and_pass_nulls(spark):
    tables = _tables(
        spark,
        product_versions=[
            dict(product_version_id=1, product_id=1, sku="SKU-1", pack_factor=Decimal("12"), effective_from=T0),
            dict(product_version_id=2, product_id=2, sku="SKU-2", pack_factor=Decimal("2.5"), effective_from=T0),
            dict(product_version_id=3, product_id=3, sku=None, pack_factor=None, effective_from=T1, effective_to=T1),
            dict(product_version_id=4, product_id=4, sku="SKU-4", pack_factor=Decimal("0"), effective_from=T0,
                 effective_to=T1),
        ],
        receipt_transactions=[
            # The same receipt twice (a repeated copy) with a zero quantity and a negative allocation.
            dict(receipt_id=10, source_system="SAP", receipt_item_sequence=1, receipt_document="RD-10", source_quantity=Decimal("0"), base_quantity=None,
                 allocations=[_alloc(1, "5"), _alloc(2, "-1")]),
            dict(receipt_id=10, source_system="SAP", receipt_item_sequence=1, receipt_document="RD-10", source_quantity=Decimal("0"), base_quantity=None,
                 allocations=[_alloc(1, "5"), _alloc(2, "-1")]),
            dict(receipt_id=11, receipt_document=None, source_quantity=Decimal("3"), base_quantity=Decimal("0"),
                 allocations=[]),
        ],
        case_commands=[
            dict(command_id=20, command="open", candidate_score=Decimal("100.00"), effective_at=T0),
            dict(command_id=21, command="open", candidate_score=None, effective_at=T0),
            dict(command_id=22, command="suppress", expires_at=T0, effective_at=T0),
            dict(command_id=23, command="suppress", expires_at=T1, effective_at=T0),
            dict(command_id=24, command="transition", expires_at=T0, effective_at=T1),
        ],
        supplier_performance=[
            dict(snapshot_id=30, window_start=dt.date(2026, 1, 1), window_end=dt.date(2026, 1, 1),
                 denominator_count=-1),
        ],
    )
    got = {tuple(r) for r in constraints.row_constraint_check(tables).collect()}
    assert got == {
        ("product_versions", 2, "positive_integral_conversion_factor", "product_versions.id=2"),
        ("product_versions", 3, "valid_interval", "product_versions.id=3"),
        ("product_versions", 4, "positive_integral_conversion_factor", "product_versions.id=4"),
        ("receipt_transactions", 10, "nonzero_source_quantity", "source_system=SAP;receipt_document=RD-10;receipt_item_sequence=1"),
        ("receipt_transactions", 10, "nonnegative_allocated_base_quantity", "source_system=SAP;receipt_document=RD-10;receipt_item_sequence=1"),
        ("receipt_transactions", 11, "nonzero_base_quantity", "receipt_transactions.id=11"),
        ("case_commands", 22, "valid_suppression_interval", "case_commands.id=22"),
        ("supplier_performance", 30, "valid_window", "supplier_performance.id=30"),
        ("supplier_performance", 30, "nonnegative_denominator_count", "supplier_performance.id=30"),
    }


def test_natural_keys_hold_all_parts_and_tell_rows_apart(spark):
    tables = _tables(
        spark,
        po_versions=[
            dict(po_version_id=1, po_id=5, amendment_version=1, supplier_code="SUP-1"),
            dict(po_version_id=2, po_id=5, amendment_version=2, supplier_code="SUP-1"),
            dict(po_version_id=3, po_id=5, amendment_version=None),
        ],
        users=[dict(user_id=7, user_code="u.seven")],
    )
    got = {(r["table_name"], r["row_id"]): r["natural_key"] for r in constraints.natural_keys(tables).collect()}
    assert got == {
        ("po_versions", 1): "po_id=5;amendment_version=1",
        ("po_versions", 2): "po_id=5;amendment_version=2",
        ("po_versions", 3): "po_versions.id=3",
        ("users", 7): "users.id=7",
    }


def test_natural_keys_of_a_large_extract_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(constraints, "ROWS_PER_TASK", 50, raising=False)
    users = [dict(user_id=i, user_code=f"u.{i}") for i in range(400)]
    keys = constraints.natural_keys(_tables(spark, users=users + users[:100]))
    tasks = keys.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(row["count"] for row in tasks) == 400
    assert max(row["count"] for row in tasks) < 100


def test_scores_and_contributions_keep_their_stored_constraints(spark, small, odd):
    for folder in (small, odd):
        assert constraints.scoring_constraint_check(Delivery(spark, folder).scored).count() == 0


def test_episode_state_and_closing_time_agree(spark, small, odd):
    for folder in (small, odd):
        assert constraints.episode_constraint_check(Delivery(spark, folder).projection).count() == 0
