"""Explainable risk scoring of open order lines.

Twelve rules each give points and an availability status; points are capped per
rule family, summed into a 0-100 score, banded, and turned into a decision on
whether a case should open.  Every rule is a column expression over one wide row
per candidate line, so scoring is a single projection with no Python in the loop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.config import AsOf, ScoringConfig
from procura.functions.columns import normalise_code
from procura.operators.inventory import demand_until_receipt, inventory_asof, policy_asof
from procura.operators.supplier import supplier_otif, supplier_trend
from procura.operators.supply import allocated_per_line, residual_value, schedule_dates, with_residual
from procura.operators.versions import current_line_versions, open_lines
from procura.sources.extracts import Extracts

RULE_VERSION = "risk-rules-v1"

TRIGGERED = "triggered"
NOT_TRIGGERED = "available-not-triggered"
UNAVAILABLE = "unavailable"
INVALID = "invalid"
MISSING_STATUSES = (UNAVAILABLE, INVALID)

BANDS = ("monitor", "medium", "high", "critical")

# Criticality codes that make an item critical, after normalising case, '_' and spaces.
CRITICAL_CODES = ("service-critical", "production-critical")


@dataclass(frozen=True)
class Rule:
    column: str
    code: str
    family: str


# Rules in evaluation order; the order decides which rule a family cap cuts first.
RULES = (
    Rule("rule_dly_01", "RPR-DLY-01", "delivery"),
    Rule("rule_dly_02", "RPR-DLY-02", "delivery"),
    Rule("rule_dly_03", "RPR-DLY-03", "delivery"),
    Rule("rule_inv_01", "RPR-INV-01", "inventory"),
    Rule("rule_inv_02", "RPR-INV-02", "inventory"),
    Rule("rule_vis_01", "RPR-VIS-01", "visibility_data"),
    Rule("rule_dat_01", "RPR-DAT-01", "visibility_data"),
    Rule("rule_sup_01", "RPR-SUP-01", "supplier"),
    Rule("rule_sup_02", "RPR-SUP-02", "supplier"),
    Rule("rule_con_01", "RPR-CON-01", "consequence"),
    Rule("rule_con_02", "RPR-CON-02", "consequence"),
    Rule("rule_mit_01", "RPR-MIT-01", "mitigation"),
)


# --------------------------------------------------------------------------- features


def scoring_lines(tables: Extracts) -> DataFrame:
    """Current line versions with only the fields that scoring reads."""
    return current_line_versions(tables.po_line_versions.select(
        "line_version_id", "po_line_id", "po_id", "product_id", "site_id", "amendment_version", "effective_at",
        "ordered_quantity", "base_quantity", "unit_price_aud", "line_value_aud", "need_date", "line_status",
    ))


def candidate_lines(tables: Extracts, current: DataFrame, dates: DataFrame) -> DataFrame:
    """Open lines with outstanding quantity: order fields, residual and its value, delivery dates and horizon.

    ``current`` is :func:`scoring_lines`, ``dates`` has each scheduled line's expected and confirmed date.  The
    horizon is the expected receipt date, else the need date.
    """
    headers = tables.po_versions.select(
        "po_version_id", "po_id", "supplier_id", "supplier_name", "amendment_version", "effective_at", "order_date",
        "order_status",
    )
    candidates = open_lines(tables.po_line_versions, headers, current).select(
        "po_line_id", "po_id", "supplier_id", "product_id", "site_id", "need_date", "order_date",
        "line_status", "order_status", "base_quantity", "ordered_quantity", "line_value_aud", "unit_price_aud",
    )
    outstanding = residual_value(with_residual(candidates, allocated_per_line(tables.receipts)))
    return (
        outstanding.filter(F.col("residual_quantity") > 0)
        .join(dates, "po_line_id", "left")
        .withColumn("horizon_date", F.coalesce("expected_receipt_date", "need_date"))
    )


def risk_features(tables: Extracts, as_of: AsOf, config: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Full scoring input row for each open line with outstanding quantity.

    Each fact table is aggregated to one row per line (or product-site, or
    supplier-site) before it is joined, so every join is one-to-one.
    """
    current = scoring_lines(tables)
    dates = schedule_dates(tables.delivery_schedules).select("po_line_id", "expected_receipt_date", "confirmed_date")
    base = candidate_lines(tables, current, dates)
    inv = inventory_asof(tables.inventory_snapshots, tables.inventory_policies, as_of, config.stale_after_hours)
    pol = policy_asof(tables.inventory_policies, as_of)
    otif = supplier_otif(tables.supplier_performance, as_of, config.sites)
    trend = supplier_trend(tables.supplier_performance, as_of, config.sites)
    # Horizon days of every current line: a superset of the candidates' days that needs no receipts.
    horizon_days = current.select("po_line_id", "product_id", "site_id", "need_date").join(
        dates.select("po_line_id", "expected_receipt_date"), "po_line_id", "left"
    ).select("product_id", "site_id", F.coalesce("expected_receipt_date", "need_date").alias("horizon_date"))
    feats = (
        demand_until_receipt(base, tables.demand, as_of, horizon_days)
        .join(inv.select("product_id", "site_id", "snapshot_at", "available_quantity", "stale"),
                  ["product_id", "site_id"], "left")
        .join(pol.select("product_id", "site_id", "safety_stock_quantity", "criticality"),
              ["product_id", "site_id"], "left")
        .join(otif.select("supplier_id", "site_id", F.col("otif_rate").alias("supplier_otif_rate"),
                          F.col("observation_count").alias("supplier_observation_count")),
              ["supplier_id", "site_id"], "left")
        .join(trend.select("supplier_id", "site_id", "recent_otif_rate", "recent_count", "prior_otif_rate",
                           "prior_count"), ["supplier_id", "site_id"], "left")
    )
    mitigated = F.col("po_line_id").isin(*config.mitigated_line_ids) if config.mitigated_line_ids else F.lit(False)
    baseline = (
        F.lit(str(config.lead_time_baseline_days)).cast("decimal(18,4)")
        if config.lead_time_baseline_days is not None
        else F.lit(None).cast("decimal(18,4)")
    )
    return feats.select(
        "po_line_id", "site_id", "po_id", "supplier_id", "product_id",
        F.lit(as_of.date).alias("as_of_date"),
        "order_date", "need_date", "confirmed_date", "expected_receipt_date", "horizon_date",
        "quantity_basis", "allocated_quantity", "residual_quantity", "residual_value_aud", "criticality",
        F.col("available_quantity").alias("inventory_available_quantity"),
        "safety_stock_quantity",
        F.coalesce("demand_quantity", F.lit(0).cast("decimal(28,4)")).alias("demand_until_receipt"),
        F.coalesce("stale", F.lit(True)).alias("inventory_stale"),
        F.coalesce("demand_unavailable", F.lit(True)).alias("demand_unavailable"),
        "supplier_otif_rate", "supplier_observation_count",
        "recent_otif_rate", "recent_count", "prior_otif_rate", "prior_count",
        baseline.alias("lead_time_baseline_days"),
        mitigated.alias("mitigation_fully_approved"),
    )


# --------------------------------------------------------------------------- rules
#
# Scoring is a chain of narrow projections: statuses, then points, then capped
# points, then the score.  Each step reads the previous step's plain columns, so
# the optimizer evaluates every rule expression once per row instead of copying
# it into each expression that reads it (which nested structs would invite).


def status_column(rule: Rule) -> str:
    return f"{rule.column}__status"


def points_column(rule: Rule) -> str:
    return f"{rule.column}__points"


def applied_column(rule: Rule) -> str:
    return f"{rule.column}__applied"


def explanation_column(rule: Rule) -> str:
    return f"{rule.column}__explanation"


def _status(triggered: Column, unavailable: Column | None = None, invalid: Column | None = None) -> Column:
    status = F.when(triggered, F.lit(TRIGGERED)).otherwise(F.lit(NOT_TRIGGERED))
    if invalid is not None:
        status = F.when(invalid, F.lit(INVALID)).otherwise(status)
    if unavailable is not None:
        status = F.when(unavailable, F.lit(UNAVAILABLE)).otherwise(status)
    return status


def rule_statuses(config: ScoringConfig = ScoringConfig()) -> dict[str, Column]:
    """Availability status of each rule over a :func:`risk_features` row, keyed by rule column."""
    c = F.col
    within_week = F.datediff(c("need_date"), c("as_of_date")).between(0, 7)
    lead_date = F.coalesce(c("expected_receipt_date"), c("confirmed_date"))
    lead = F.datediff(lead_date, c("order_date")).cast("decimal(18,4)")
    baseline = c("lead_time_baseline_days")
    inv_missing = (
        c("inventory_available_quantity").isNull()
        | c("safety_stock_quantity").isNull()
        | c("inventory_stale")
        | c("demand_unavailable")
    )
    enough_trend = (c("recent_count") >= config.decline_min_recent) & (c("prior_count") >= config.decline_min_prior)
    decline = c("prior_otif_rate") - c("recent_otif_rate")
    return {
        # DLY-01: past the confirmed date with quantity still outstanding.
        "rule_dly_01": _status((c("residual_quantity") > 0) & (c("as_of_date") > c("confirmed_date")),
                               unavailable=c("confirmed_date").isNull()),
        # DLY-02: expected receipt after the need date.
        "rule_dly_02": _status(c("days_after_need") >= 1, unavailable=c("expected_receipt_date").isNull()),
        # DLY-03: realised lead time above 1.2 x a supplied baseline.
        "rule_dly_03": _status(
            (baseline > 0) & (lead > baseline * F.lit(config.lead_time_ratio).cast("decimal(8,4)")),
            unavailable=baseline.isNull() | lead_date.isNull()),
        # INV-01 / INV-02: projected available balance at receipt.
        "rule_inv_01": _status(c("minimum_pab") < 0, unavailable=inv_missing),
        "rule_inv_02": _status(
            (c("minimum_pab") < 0) & (c("shortfall_ratio") >= F.lit(config.shortfall_ratio).cast("decimal(8,4)")),
            unavailable=inv_missing),
        # VIS-01: need within a week and no date from the supplier.
        "rule_vis_01": _status((c("residual_quantity") > 0) & within_week & c("confirmed_date").isNull()
                               & c("expected_receipt_date").isNull()),
        # DAT-01: stock or demand coverage missing; a triggered rule, never a missing signal.
        "rule_dat_01": _status(c("inventory_stale") | c("inventory_available_quantity").isNull()
                               | c("demand_unavailable")),
        # SUP-01: OTIF below threshold with enough observations.
        "rule_sup_01": _status(
            c("supplier_otif_rate") < F.lit(config.otif_threshold).cast("decimal(8,4)"),
            unavailable=c("supplier_observation_count").isNull()
            | (c("supplier_observation_count") < config.otif_min_observations)),
        # SUP-02: recent OTIF fell well below the prior rate.
        "rule_sup_02": _status(
            (decline >= F.lit(config.decline_drop).cast("decimal(8,4)"))
            & (c("recent_otif_rate") < F.lit(config.decline_recent_ceiling).cast("decimal(8,4)")),
            unavailable=~F.coalesce(enough_trend, F.lit(False))),
        # CON-01: critical item.
        "rule_con_01": _status(critical_item_column(), invalid=c("criticality").isNull()),
        # CON-02: high outstanding value.
        "rule_con_02": _status(c("residual_value_aud") >= config.high_value,
                               invalid=c("residual_value_aud").isNull()),
        # MIT-01: fully approved mitigation, uncapped negative points.
        "rule_mit_01": _status(c("mitigation_fully_approved")),
    }


def rule_points(config: ScoringConfig = ScoringConfig()) -> dict[str, tuple[Column, Column]]:
    """Gross points and explanation code of each rule, read from its status column."""
    c = F.col
    fired = {rule.column: c(status_column(rule)) == TRIGGERED for rule in RULES}
    within_week = F.datediff(c("need_date"), c("as_of_date")).between(0, 7)
    late = c("days_after_need")
    value = c("residual_value_aud")

    def flat(column: str, points: int, explanation: str) -> tuple[Column, Column]:
        return F.when(fired[column], F.lit(points)).otherwise(F.lit(0)), F.lit(explanation)

    return {
        "rule_dly_01": flat("rule_dly_01", 30, "DLY_OVERDUE"),
        "rule_dly_02": (
            F.when(fired["rule_dly_02"] & (late >= 4), 20).when(fired["rule_dly_02"], 10).otherwise(0),
            F.when(c("expected_receipt_date").isNull() | (late >= 4), F.lit("DLY_ETA_AFTER_NEED_4PLUS"))
            .otherwise(F.lit("DLY_ETA_AFTER_NEED_1_3")),
        ),
        "rule_dly_03": (
            F.when(fired["rule_dly_03"], 10).otherwise(0),
            F.when(c(status_column(RULES[2])) == UNAVAILABLE, F.lit("SIG_LT_BASELINE_UNAVAILABLE"))
            .otherwise(F.lit("DLY_LT_VARIANCE_HIGH")),
        ),
        "rule_inv_01": flat("rule_inv_01", 25, "INV_STOCKOUT_BEFORE_RECEIPT"),
        "rule_inv_02": flat("rule_inv_02", 5, "INV_SHORTFALL_MATERIAL"),
        "rule_vis_01": flat("rule_vis_01", 15, "VIS_CONFIRMATION_MISSING_NEAR_NEED"),
        "rule_dat_01": (
            F.when(fired["rule_dat_01"] & within_week, 15).when(fired["rule_dat_01"], 5).otherwise(0),
            F.lit("DAT_CORE_COVERAGE_UNAVAILABLE"),
        ),
        "rule_sup_01": flat("rule_sup_01", 15, "SUP_OTIF_BELOW_85"),
        "rule_sup_02": flat("rule_sup_02", 5, "SUP_OTIF_DETERIORATING"),
        "rule_con_01": flat("rule_con_01", 5, "CON_ITEM_CRITICAL"),
        "rule_con_02": (
            F.when(value.isNull(), 0).when(value >= config.very_high_value, 10)
            .when(value >= config.high_value, 5).otherwise(0),
            F.when(value >= config.very_high_value, F.lit("CON_VALUE_VERY_HIGH")).otherwise(F.lit("CON_VALUE_HIGH")),
        ),
        "rule_mit_01": flat("rule_mit_01", -15, "MIT_FULL_COVERAGE_APPROVED"),
    }


def pab_column() -> Column:
    """Projected available balance: available - safety stock - demand until receipt."""
    return (
        F.col("inventory_available_quantity") - F.col("safety_stock_quantity") - F.col("demand_until_receipt")
    ).cast("decimal(28,4)")


def shortfall_ratio_column() -> Column:
    """|pab| / greatest(residual, 1) when pab is negative, else 0; half-even to 4 places."""
    pab = pab_column()
    denom = F.greatest(F.col("residual_quantity"), F.lit(1).cast("decimal(28,4)"))
    return F.when(pab < 0, F.bround(F.abs(pab) / denom, 4)).otherwise(F.lit(0)).cast("decimal(18,4)")


def critical_item_column() -> Column:
    return normalise_code("criticality").isin(*CRITICAL_CODES)


def rule_struct(rule: Rule) -> Column:
    """One rule's result as a struct: code, family, status, gross points and explanation."""
    return F.struct(
        F.lit(rule.code).alias("component_code"),
        F.lit(rule.family).alias("component_family"),
        F.col(status_column(rule)).alias("availability_status"),
        F.col(points_column(rule)).alias("gross_points"),
        F.col(explanation_column(rule)).alias("explanation_code"),
    )


def apply_rules(features: DataFrame, config: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Adds each rule's status, gross points and explanation, plus the INV observations.

    ``minimum_pab`` and ``shortfall_ratio`` are NULL where the inventory rules are
    unavailable; ``days_after_need`` is expected receipt minus need date.
    """
    inv_known = ~(
        F.col("inventory_available_quantity").isNull()
        | F.col("safety_stock_quantity").isNull()
        | F.col("inventory_stale")
        | F.col("demand_unavailable")
    )
    observed = features.select(
        "*",
        F.when(inv_known, pab_column()).alias("minimum_pab"),
        F.when(inv_known, shortfall_ratio_column()).alias("shortfall_ratio"),
        F.datediff("expected_receipt_date", "need_date").alias("days_after_need"),
    )
    statuses = rule_statuses(config)
    with_status = observed.select("*", *[statuses[r.column].alias(status_column(r)) for r in RULES])
    points = rule_points(config)
    return with_status.select(
        "*",
        *[points[r.column][0].cast("decimal(8,2)").alias(points_column(r)) for r in RULES],
        *[points[r.column][1].alias(explanation_column(r)) for r in RULES],
    )


# --------------------------------------------------------------------------- caps and score


def apply_caps(scored: DataFrame, config: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Adds each rule's applied points and ``components``: the twelve rules with caps, in rule order.

    Within a capped family, a rule keeps least(gross, greatest(cap - gross of earlier
    rules of the family, 0)); the cut therefore falls on the last rules first.
    """
    caps = dict(config.family_caps)
    applied = []
    for i, rule in enumerate(RULES):
        gross = F.col(points_column(rule))
        if rule.family in caps:
            earlier = [F.col(points_column(o)) for o in RULES[:i] if o.family == rule.family]
            used = sum(earlier[1:], earlier[0]) if earlier else F.lit(0)
            value = F.least(gross, F.greatest(F.lit(caps[rule.family]) - used, F.lit(0)))
        else:
            value = gross
        applied.append(value.cast("decimal(8,2)").alias(applied_column(rule)))
    capped = scored.select("*", *applied)
    parts = []
    for i, rule in enumerate(RULES):
        gross = F.col(points_column(rule))
        value = F.col(applied_column(rule))
        adjustment = (value - gross).cast("decimal(8,2)")
        cap_code = F.lit(f"CAP_{rule.family.upper()}_{caps[rule.family]}") if rule.family in caps else None
        explanation = F.col(explanation_column(rule))
        if cap_code is not None:
            explanation = F.when(value != gross, cap_code).otherwise(explanation)
        parts.append(
            F.struct(
                F.lit(i + 1).alias("rule_order"),
                F.lit(rule.code).alias("component_code"),
                F.lit(rule.family).alias("component_family"),
                F.col(status_column(rule)).alias("availability_status"),
                gross.alias("gross_points"),
                adjustment.alias("cap_adjustment"),
                value.alias("applied_points"),
                explanation.alias("explanation_code"),
            )
        )
    return capped.select("*", F.array(*parts).alias("components"))


def apply_score(capped: DataFrame) -> DataFrame:
    """Adds score (0-100), band, missing_signal_count and confidence, and each rule as a struct."""
    total = sum((F.col(applied_column(r)) for r in RULES[1:]), F.col(applied_column(RULES[0])))
    missing = sum(
        (F.col(status_column(r)).isin(*MISSING_STATUSES).cast("int") for r in RULES), F.lit(0)
    )
    totals = capped.select(
        "*",
        F.least(F.greatest(total, F.lit(0)), F.lit(100)).cast("decimal(5,2)").alias("score"),
        missing.cast("int").alias("missing_signal_count"),
    )
    return totals.select(
        "*",
        severity_band(F.col("score")).alias("band"),
        F.when(F.col("missing_signal_count") > 0, "qualified").otherwise("complete").alias("confidence"),
        *[rule_struct(r).alias(r.column) for r in RULES],
    )


def severity_band(score: Column) -> Column:
    """Below 30 monitor, below 50 medium, below 70 high, else critical."""
    return (
        F.when(score < 30, F.lit("monitor"))
        .when(score < 50, F.lit("medium"))
        .when(score < 70, F.lit("high"))
        .otherwise(F.lit("critical"))
    )


def apply_opening(scored: DataFrame, active_links: DataFrame | None, config: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Adds opening_basis, disposition and linked_episode_id.

    ``active_links`` has one row per (po_line_id, site_id) with an unclosed episode.
    """
    days = F.datediff(F.col("need_date"), F.col("as_of_date"))
    controlled = (F.col(status_column(RULES[9])) == TRIGGERED) | (
        F.col("residual_value_aud") >= config.controlled_value
    )
    controlled = F.coalesce(controlled, F.lit(False))
    basis = (
        F.when(F.col("score") >= 50, F.lit("OPEN_SCORE"))
        .when(controlled & days.between(0, 7) & (F.col("missing_signal_count") > 0), F.lit("OPEN_CRITICAL_DATA_GAP"))
        .when(controlled & (F.col("score") >= 30) & days.between(0, 14), F.lit("OPEN_CONTROLLED_ORDER"))
    )
    out = scored.withColumn("opening_basis", basis)
    if active_links is not None:
        links = active_links.select("po_line_id", "site_id", F.col("episode_id").alias("linked_episode_id"))
        out = out.join(links, ["po_line_id", "site_id"], "left")
    else:
        out = out.withColumn("linked_episode_id", F.lit(None).cast("bigint"))
    disposition = (
        F.when(F.col("linked_episode_id").isNotNull(), F.lit("linked-existing-active-episode"))
        .when(F.col("opening_basis").isNotNull(), F.lit("opening-eligible-no-workflow"))
        .otherwise(F.lit("below-opening-threshold"))
    )
    return out.withColumn("disposition", disposition)


def input_fingerprint_column() -> Column:
    """SHA-256 of the candidate's scoring inputs and rule version as key-sorted JSON.

    NULLs are kept, decimals and dates are written as text with their declared scale.
    """
    fields = sorted(FINGERPRINT_FIELDS)
    payload = F.struct(
        *[F.col(f).cast("string").alias(f) for f in fields],
        F.lit(RULE_VERSION).alias("rule_version"),
    )
    ordered = F.struct(*[payload[f].alias(f) for f in sorted(fields + ["rule_version"])])
    return F.sha2(F.to_json(ordered, {"ignoreNullFields": "false"}), 256)


FINGERPRINT_FIELDS = [
    "po_line_id", "site_id", "supplier_id", "product_id", "as_of_date", "order_date", "need_date",
    "confirmed_date", "expected_receipt_date", "residual_quantity", "quantity_basis", "residual_value_aud",
    "criticality", "inventory_available_quantity", "safety_stock_quantity", "demand_until_receipt",
    "inventory_stale", "demand_unavailable", "supplier_otif_rate", "supplier_observation_count",
    "recent_otif_rate", "recent_count", "prior_otif_rate", "prior_count", "lead_time_baseline_days",
    "mitigation_fully_approved",
]


def score_features(features: DataFrame, config: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Rules, caps, score and band over :func:`risk_features` rows."""
    return apply_score(apply_caps(apply_rules(features, config), config))


def score_candidates(
    tables: Extracts, as_of: AsOf, config: ScoringConfig = ScoringConfig(), active_links: DataFrame | None = None
) -> DataFrame:
    """Features, rules, caps, score, band and opening decision for every candidate line."""
    scored = score_features(risk_features(tables, as_of, config), config)
    return apply_opening(scored, active_links, config).withColumn("input_fingerprint", input_fingerprint_column())
