"""Rule thresholds, family caps and the opening decision on hand-built scoring inputs."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import pytest

from procura.config import ScoringConfig
from procura.operators import risk

AS_OF = dt.date(2026, 6, 30)

FEATURE_SCHEMA = (
    "po_line_id bigint, site_id int, po_id bigint, supplier_id bigint, product_id bigint, as_of_date date, "
    "order_date date, need_date date, confirmed_date date, expected_receipt_date date, horizon_date date, "
    "quantity_basis decimal(18,4), allocated_quantity decimal(28,4), residual_quantity decimal(28,4), "
    "residual_value_aud decimal(18,2), criticality string, inventory_available_quantity decimal(18,4), "
    "safety_stock_quantity decimal(18,4), demand_until_receipt decimal(28,4), inventory_stale boolean, "
    "demand_unavailable boolean, supplier_otif_rate decimal(8,4), supplier_observation_count bigint, "
    "recent_otif_rate decimal(8,4), recent_count bigint, prior_otif_rate decimal(8,4), prior_count bigint, "
    "lead_time_baseline_days decimal(18,4), mitigation_fully_approved boolean"
)

# A candidate with every signal present and nothing triggered.
QUIET = dict(
    po_line_id=1, site_id=1, po_id=1, supplier_id=1, product_id=1, as_of_date=AS_OF,
    order_date=dt.date(2026, 6, 1), need_date=dt.date(2026, 8, 30), confirmed_date=dt.date(2026, 8, 1),
    expected_receipt_date=dt.date(2026, 8, 1), horizon_date=dt.date(2026, 8, 1),
    quantity_basis=Decimal("100"), allocated_quantity=Decimal("0"), residual_quantity=Decimal("100"),
    residual_value_aud=Decimal("1000.00"), criticality="standard",
    inventory_available_quantity=Decimal("500"), safety_stock_quantity=Decimal("10"),
    demand_until_receipt=Decimal("20"), inventory_stale=False, demand_unavailable=False,
    supplier_otif_rate=Decimal("0.95"), supplier_observation_count=50, recent_otif_rate=Decimal("0.95"),
    recent_count=10, prior_otif_rate=Decimal("0.95"), prior_count=20, lead_time_baseline_days=Decimal("60"),
    mitigation_fully_approved=False,
)


def score(spark, *overrides: dict, config: ScoringConfig = ScoringConfig()):
    rows = []
    for i, o in enumerate(overrides):
        row = dict(QUIET, po_line_id=i + 1, **o)
        rows.append(tuple(row[f.split(" ")[0]] for f in FEATURE_SCHEMA.split(", ")))
    features = spark.createDataFrame(rows, FEATURE_SCHEMA)
    scored = risk.apply_score(risk.apply_caps(risk.apply_rules(features, config), config))
    return {r["po_line_id"]: r for r in risk.apply_opening(scored, None, config).collect()}


def rule(row, column):
    return row[column]["availability_status"], int(row[column]["gross_points"])


def test_quiet_candidate_scores_zero_and_complete(spark):
    row = score(spark, {})[1]
    assert row["score"] == 0
    assert row["band"] == "monitor"
    assert row["confidence"] == "complete"
    assert row["disposition"] == "below-opening-threshold"


def test_overdue_needs_a_confirmed_date_strictly_passed(spark):
    out = score(spark, {"confirmed_date": AS_OF}, {"confirmed_date": AS_OF - dt.timedelta(days=1)},
                {"confirmed_date": None})
    assert rule(out[1], "rule_dly_01") == ("available-not-triggered", 0)
    assert rule(out[2], "rule_dly_01") == ("triggered", 30)
    assert rule(out[3], "rule_dly_01") == ("unavailable", 0)


@pytest.mark.parametrize("late, points, explanation", [(0, 0, "DLY_ETA_AFTER_NEED_1_3"), (1, 10, "DLY_ETA_AFTER_NEED_1_3"),
                                                       (3, 10, "DLY_ETA_AFTER_NEED_1_3"),
                                                       (4, 20, "DLY_ETA_AFTER_NEED_4PLUS")])
def test_eta_after_need_tiers(spark, late, points, explanation):
    need = dt.date(2026, 8, 30)
    row = score(spark, {"expected_receipt_date": need + dt.timedelta(days=late)})[1]
    assert int(row["rule_dly_02"]["gross_points"]) == points
    assert row["rule_dly_02"]["explanation_code"] == explanation


def test_lead_time_boundary_is_exclusive(spark):
    # order 2026-06-01 to expected 2026-08-12 is 72 days = 1.2 x 60: not triggered; 73 days triggers.
    out = score(spark, {"expected_receipt_date": dt.date(2026, 8, 12)}, {"expected_receipt_date": dt.date(2026, 8, 13)},
                {"lead_time_baseline_days": None})
    assert rule(out[1], "rule_dly_03") == ("available-not-triggered", 0)
    assert rule(out[2], "rule_dly_03") == ("triggered", 10)
    assert rule(out[3], "rule_dly_03") == ("unavailable", 0)


def test_inventory_rules(spark):
    out = score(
        spark,
        {"inventory_available_quantity": Decimal("29")},  # pab -1, ratio 0.01
        {"inventory_available_quantity": Decimal("5")},  # pab -25, ratio 0.25
        {"inventory_stale": True},
        {"demand_unavailable": True},
    )
    assert rule(out[1], "rule_inv_01") == ("triggered", 25) and rule(out[1], "rule_inv_02")[1] == 0
    assert rule(out[2], "rule_inv_02") == ("triggered", 5)
    for i in (3, 4):
        assert rule(out[i], "rule_inv_01")[0] == "unavailable"
        assert rule(out[i], "rule_inv_02")[0] == "unavailable"
        assert rule(out[i], "rule_dat_01")[0] == "triggered"
        assert out[i]["minimum_pab"] is None


def test_otif_rules_boundaries(spark):
    out = score(
        spark,
        {"supplier_otif_rate": Decimal("0.85")},
        {"supplier_otif_rate": Decimal("0.8499")},
        {"supplier_observation_count": 19, "supplier_otif_rate": Decimal("0.1")},
        {"recent_otif_rate": Decimal("0.80"), "prior_otif_rate": Decimal("0.90")},
        {"recent_otif_rate": Decimal("0.80"), "prior_otif_rate": Decimal("0.90"), "recent_count": 7},
    )
    assert rule(out[1], "rule_sup_01") == ("available-not-triggered", 0)
    assert rule(out[2], "rule_sup_01") == ("triggered", 15)
    assert rule(out[3], "rule_sup_01") == ("unavailable", 0)
    assert rule(out[4], "rule_sup_02") == ("triggered", 5)
    assert rule(out[5], "rule_sup_02") == ("unavailable", 0)


def test_consequence_rules(spark):
    out = score(
        spark,
        {"criticality": "  Production_Critical "},
        {"criticality": None},
        {"residual_value_aud": Decimal("50000.00")},
        {"residual_value_aud": Decimal("150000.00")},
        {"residual_value_aud": None},
    )
    assert rule(out[1], "rule_con_01") == ("triggered", 5)
    assert rule(out[2], "rule_con_01") == ("invalid", 0)
    assert rule(out[3], "rule_con_02") == ("triggered", 5)
    assert rule(out[4], "rule_con_02") == ("triggered", 10)
    assert out[4]["rule_con_02"]["explanation_code"] == "CON_VALUE_VERY_HIGH"
    assert rule(out[5], "rule_con_02") == ("invalid", 0)
    assert out[5]["confidence"] == "qualified"


def test_mitigation_is_uncapped_and_score_clamps_at_zero(spark):
    row = score(spark, {"mitigation_fully_approved": True})[1]
    assert rule(row, "rule_mit_01") == ("triggered", -15)
    assert row["score"] == 0


def backward_cut(points: list[int], cap: int) -> list[int]:
    """The family cap as a cut from the last rule backwards."""
    applied = list(points)
    excess = sum(points) - cap
    for i in reversed(range(len(applied))):
        if excess <= 0:
            break
        cut = min(applied[i], excess)
        applied[i] -= cut
        excess -= cut
    return applied


def test_delivery_cap_equals_backward_cut_for_every_combination(spark):
    cases = list(itertools.product([0, 30], [0, 10, 20], [0, 10]))
    overrides = []
    for overdue, eta, lead in cases:
        o = {"confirmed_date": AS_OF - dt.timedelta(days=1) if overdue else dt.date(2026, 8, 1)}
        need = dt.date(2026, 8, 30)
        o["expected_receipt_date"] = need + dt.timedelta(days={0: 0, 10: 2, 20: 5}[eta])
        o["lead_time_baseline_days"] = Decimal("1") if lead else Decimal("500")
        overrides.append(o)
    out = score(spark, *overrides)
    for i, (overdue, eta, lead) in enumerate(cases):
        comps = out[i + 1]["components"]
        applied = [int(c["applied_points"]) for c in comps[:3]]
        assert applied == backward_cut([overdue, eta, lead], 40), (overdue, eta, lead)
        for c in comps[:3]:
            if c["cap_adjustment"] != 0:
                assert c["explanation_code"] == "CAP_DELIVERY_40"


@pytest.mark.parametrize("value, band", [(Decimal("29.99"), "monitor"), (Decimal("30"), "medium"),
                                         (Decimal("50"), "high"), (Decimal("70"), "critical")])
def test_severity_band_edges(spark, value, band):
    from pyspark.sql import functions as F

    got = spark.range(1).select(risk.severity_band(F.lit(value)).alias("b")).first()["b"]
    assert got == band


def test_opening_basis_order(spark):
    near = AS_OF + dt.timedelta(days=5)
    out = score(
        spark,
        # Critical item, need in 5 days, a missing signal (no confirmed date): critical data gap.
        {"criticality": "service-critical", "need_date": near, "confirmed_date": None},
        # Overdue, late ETA and low OTIF: 30 + 20 + 15 + 0 = 65, opens on score.
        {"confirmed_date": AS_OF - dt.timedelta(days=3), "expected_receipt_date": dt.date(2026, 9, 30),
         "supplier_otif_rate": Decimal("0.5")},
    )
    assert out[1]["opening_basis"] == "OPEN_CRITICAL_DATA_GAP"
    assert out[1]["disposition"] == "opening-eligible-no-workflow"
    assert out[2]["opening_basis"] == "OPEN_SCORE"
