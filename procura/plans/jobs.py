"""Jobs over a delivery folder, one per question the engine answers.

Each job takes ``(spark, folder)``, reads the extracts in ``folder`` with their
declared schemas, evaluates at the delivery's as-of instant and returns a lazy
DataFrame with a fixed set of columns.  Jobs that record runs write into a
warehouse under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.operators import (
    allocation,
    constraints,
    ingest,
    inventory,
    lifecycle,
    outcomes,
    quality,
    reporting,
    risk,
    scenarios,
    supplier,
    supply,
    versions,
)
from procura.operators.case_history import judged_commands
from procura.operators.case_opening import open_cases, opening_outcomes
from procura.operators.lead_time import lead_time_scoring as score_lead_times
from procura.operators.received_value import received_value_history as value_by_month
from procura.operators.risk_history import risk_history as score_history
from procura.operators.stock_projection import stock_projection as project_stock
from procura.operators.supplier_risk import supplier_risk_report as risk_by_supplier
from procura.plans.context import Delivery
from procura.session import session_for_rows, shared_folder
from procura.sources import csv_bundle, delivery
from procura.sources.extracts import Extracts

# Serious cases that still need work, at the first three sites, for companies ("... Co ...").
URGENT_WORK = reporting.QueueFilters(
    states=("open", "assigned", "investigating", "action_agreed", "monitoring", "resolved"),
    severities=("high", "critical"), site_ids=(1, 2, 3), search=" CO ")

# --------------------------------------------------------------------------- data-quality checks


def allocation_bucket_check(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt allocations whose bucket and schedule reference disagree."""
    return quality.allocation_bucket_check(Delivery(spark, folder).tables.receipt_transactions)


def same_line_check(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt allocations pointing at a schedule of another order line."""
    t = Delivery(spark, folder).tables
    return quality.same_line_check(t.receipt_transactions, t.delivery_schedules)


def interval_overlap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping validity intervals among versions of one product or product-site policy."""
    return quality.interval_overlap_check(Delivery(spark, folder).tables)


def single_supplier_check(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose header versions name more than one supplier."""
    return quality.single_supplier_check(Delivery(spark, folder).tables.po_versions)


def schedule_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled lines whose schedules do not total the current base quantity."""
    t = Delivery(spark, folder).tables
    return quality.schedule_reconciliation(t.delivery_schedules, t.po_line_versions)


def receipt_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts whose allocations do not total their absolute base quantity."""
    return quality.receipt_reconciliation(Delivery(spark, folder).tables.receipts)


def net_capacity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Over-allocated schedules and negative residual buckets under signed net allocations."""
    t = Delivery(spark, folder).tables
    return quality.net_capacity_check(t.receipts, t.delivery_schedules)


def sensitive_marker_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text cells holding e-mail addresses or credential markers."""
    return quality.sensitive_marker_scan(Delivery(spark, folder).tables)


def stable_id(spark: SparkSession, folder: str) -> DataFrame:
    """Name-based UUID per canonical order-line key."""
    return quality.stable_id(Delivery(spark, folder).tables.po_line_versions)


def required_field_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose mandatory fields are NULL."""
    return quality.required_field_check(Delivery(spark, folder).tables)


def code_domain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Coded values outside their allowed sets."""
    return quality.code_domain_check(Delivery(spark, folder).tables)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys held by more than one distinct row."""
    return quality.duplicate_keys(Delivery(spark, folder).tables)


def fk_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """References to ids that do not exist."""
    return quality.fk_orphans(Delivery(spark, folder).tables)


def future_leak_check(spark: SparkSession, folder: str) -> DataFrame:
    """Observed facts stamped after the as-of instant."""
    d = Delivery(spark, folder)
    return quality.future_leak_check(d.tables, d.as_of)


def as_of_split(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts split into the operational part known at as-of and the later evaluation-only part."""
    d = Delivery(spark, folder)
    return quality.as_of_split(d.tables.receipts, d.as_of)


def line_value_check(spark: SparkSession, folder: str) -> DataFrame:
    """Line versions with a negative money value or a value off quantity x price."""
    return quality.line_value_check(Delivery(spark, folder).tables.po_line_versions)


def row_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows breaking a named row constraint, each named by its natural key."""
    return constraints.row_constraint_check(Delivery(spark, folder).tables)


def natural_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The natural key naming every extract row in findings and rejections."""
    return constraints.natural_keys(Delivery(spark, folder).tables)


def row_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Durable content fingerprint of every receipt row."""
    return quality.row_fingerprint(Delivery(spark, folder).tables.receipt_transactions)


# --------------------------------------------------------------------------- ingestion


def delivery_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every data file of the delivery with its size, content SHA-256, row count and scope."""
    return delivery.delivery_manifest(spark, folder)


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missing operational extracts, skipped and undeclared files, and column-contract breaches."""
    return delivery.delivery_audit(spark, folder)


def bundle_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the delivery as a CSV bundle in the shared folder; returns the bundle's manifest."""
    d = Delivery(spark, folder)
    return csv_bundle.export_bundle(d.tables, shared_folder(spark, f"csv-bundle-{uuid.uuid4().hex}"))


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the delivery as CSV, parse it back into the declared types and reconcile every extract."""
    d = Delivery(spark, folder)
    return csv_bundle.round_trip(d.tables, shared_folder(spark, f"csv-round-trip-{uuid.uuid4().hex}"))


def bundle_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """One fingerprint of the delivery's declared files, their count and the operational row total."""
    return delivery.bundle_fingerprint(delivery.delivery_manifest(spark, folder))


def ingest_extract_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Gated load of the delivery: check, quarantine, load by id, reconcile, publish a clean run."""
    d = Delivery(spark, folder)
    written = ingest.ingest_bundle(d.tables, d.warehouse(), d.as_of)
    return written.select("table_name", "source_rows", "rejected_rows", "loaded_rows", "skipped", "balanced")


def _ensure_runs(d: Delivery) -> dict[str, DataFrame]:
    """The delivery's run ledgers, loading the delivery once if it has never been loaded."""
    warehouse = d.warehouse()
    ledgers = ingest.run_ledgers(d.spark, warehouse)
    if ledgers["runs"].limit(1).count() == 0:
        ingest.ingest_bundle(d.tables, warehouse, d.as_of)
        ledgers = ingest.run_ledgers(d.spark, warehouse)
    return ledgers


def run_history_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: duration and counts of loads, steps, blocking reconciliations, rejects and publications."""
    return ingest.run_history_report(_ensure_runs(Delivery(spark, folder)))


def kpi_run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, loads and rejects by run type and status."""
    return ingest.kpi_run_health(ingest.run_history_report(_ensure_runs(Delivery(spark, folder))))


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest run, latest publication and the latest run's reconciliation rows."""
    return ingest.run_status(_ensure_runs(Delivery(spark, folder)))


# --------------------------------------------------------------------------- lifecycle


def lifecycle_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every case command accepted, replayed or refused, with the states around it.

    Events, refusals and current cases are kept in the delivery's lasting case history; commands it holds already
    are not judged again.
    """
    d = Delivery(spark, folder)
    judged = judged_commands(spark, d.case_history())
    return judged.join(d.tables.case_commands.select("command_id").distinct(), "command_id", "left_semi").select("episode_id", "command_id", "command", "outcome", "state_before", "state_after")


def episode_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Current state, owner, opening and closing time of every episode."""
    return Delivery(spark, folder).projection


def open_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Opening disposition per episode: new episode or link to the line's unclosed one."""
    d = Delivery(spark, folder)
    d.stage_replay()
    return lifecycle.open_episodes(d.projection).select(
        "episode_id", "po_line_id", "site_id", "disposition", "linked_episode_id", "episode_sequence")


def command_idempotency(spark: SparkSession, folder: str) -> DataFrame:
    """Idempotency-key use of every command: first, replay or conflict."""
    return lifecycle.command_idempotency(Delivery(spark, folder).replayed)


def ownership_history(spark: SparkSession, folder: str) -> DataFrame:
    """Owner changes per episode with previous and new owner."""
    return lifecycle.ownership_history(Delivery(spark, folder).replayed).drop("replay_order")


def action_log(spark: SparkSession, folder: str) -> DataFrame:
    """Actions, notes and observations per episode with superseded actions marked."""
    return lifecycle.action_log(Delivery(spark, folder).replayed).select(
        "episode_id", "action_sequence", "command_id", "category", "status", "due_at", "reason_text", "payload")


def suppressions(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted suppressions with prior state, evidence and expiry status."""
    d = Delivery(spark, folder)
    return lifecycle.suppressions(d.replayed, d.as_of)


def approval_control_check(spark: SparkSession, folder: str) -> DataFrame:
    """Approval-needing commands with a missing, self, unknown, non-human or inactive approver."""
    t = Delivery(spark, folder).tables
    return lifecycle.approval_control_check(t.commands, t.users)


def recurrence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes whose named predecessor is not a different, closed episode of the same line and site."""
    d = Delivery(spark, folder)
    return lifecycle.recurrence_check(d.tables.commands, d.projection)


def approvals_and_resolutions(spark: SparkSession, folder: str) -> DataFrame:
    """Approval requests and decisions with numbered resolutions."""
    return lifecycle.approvals_and_resolutions(Delivery(spark, folder).replayed).drop(
        "command_sequence", "replay_order")


def audit_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered append-only event envelope per episode."""
    return lifecycle.audit_event_log(Delivery(spark, folder).replayed).drop("reason_text", "payload")


def available_actions(spark: SparkSession, folder: str) -> DataFrame:
    """What may be done next on each episode."""
    d = Delivery(spark, folder)
    d.stage_replay()
    return lifecycle.available_actions(d.projection, d.replayed)


def latest_action_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent accepted action agreement of each episode."""
    return lifecycle.latest_action_agreement(Delivery(spark, folder).replayed)


def lifecycle_bottlenecks(spark: SparkSession, folder: str) -> DataFrame:
    """Where cases get stuck: how long they stay in each state, and how many are still there."""
    d = Delivery(spark, folder)
    return lifecycle.lifecycle_bottlenecks(d.replayed, d.as_of)


def sla_status(spark: SparkSession, folder: str) -> DataFrame:
    """Service-level status per episode from its action due times."""
    d = Delivery(spark, folder)
    d.stage_replay()
    return lifecycle.sla_status(d.replayed, d.projection, d.as_of)


def kpi_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Mean case age, days to first resolution and to closure, and reopen rate."""
    d = Delivery(spark, folder)
    d.stage_replay()
    return lifecycle.kpi_lifecycle(d.projection, lifecycle.audit_event_log(d.replayed), d.as_of)


# --------------------------------------------------------------------------- versions and supply facts


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of each order line and order header."""
    t = Delivery(spark, folder).tables
    return versions.latest_version(t.po_line_versions, t.po_versions)


def current_record(spark: SparkSession, folder: str) -> DataFrame:
    """Current master record of each product."""
    return versions.current_record(Delivery(spark, folder).tables.product_versions,
                                   ["sku", "description", "category", "base_uom"]).select(
        "product_id", "product_version_id", "sku", "description", "category", "base_uom")


def open_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose current line and header versions are open or on hold."""
    t = Delivery(spark, folder).tables
    return versions.open_lines(t.po_line_versions, t.po_versions,
                               columns=["product_id", "site_id", "need_date"]).select(
        "po_line_id", "po_id", "line_version_id", "supplier_id", "product_id", "site_id", "line_status",
        "order_status", "need_date", "order_date")


def residual_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Outstanding base quantity of every order line."""
    return Delivery(spark, folder).exposure.select("po_line_id", "quantity_basis", "allocated_quantity",
                                                  "residual_quantity")


def residual_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """AUD value of each line's outstanding quantity, NULL when it cannot be priced."""
    return Delivery(spark, folder).exposure.select("po_line_id", "residual_quantity", "residual_value_aud")


def delivery_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Expected and confirmed delivery date of each order line."""
    t = Delivery(spark, folder).tables
    return supply.delivery_dates(t.po_line_versions, t.delivery_schedules).select(
        "po_line_id", "expected_receipt_date", "confirmed_date")


def inventory_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Latest stock snapshot at as-of per stocked product-site, with staleness."""
    d = Delivery(spark, folder)
    return inventory.inventory_asof(d.tables.inventory_snapshots, d.tables.inventory_policies, d.as_of,
                                    d.config.stale_after_hours)


def policy_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Safety stock and criticality in force at as-of."""
    d = Delivery(spark, folder)
    return inventory.policy_asof(d.tables.inventory_policies, d.as_of)


def demand_until_receipt(spark: SparkSession, folder: str) -> DataFrame:
    """Demand each open line's product-site must cover until the line's expected receipt."""
    d = Delivery(spark, folder)
    t = d.tables
    lines = versions.open_lines(t.po_line_versions, t.po_versions,
                                columns=["product_id", "site_id", "need_date"]).select(
        "po_line_id", "product_id", "site_id", "need_date")
    dates = supply.delivery_dates(t.po_line_versions, t.delivery_schedules).select(
        "po_line_id", "expected_receipt_date")
    lines = lines.join(dates, "po_line_id", "left").withColumn(
        "horizon_date", F.coalesce("expected_receipt_date", "need_date"))
    return inventory.demand_until_receipt(lines, t.demand, d.as_of).select(
        "po_line_id", "horizon_date", "demand_quantity", "demand_unavailable")


def supplier_otif(spark: SparkSession, folder: str) -> DataFrame:
    """On-time-in-full rate per supplier and site over the last year."""
    d = Delivery(spark, folder)
    return supplier.supplier_otif(d.tables.supplier_performance, d.as_of, d.config.sites)


def supplier_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Recent and prior on-time-in-full rates per supplier and site."""
    d = Delivery(spark, folder)
    return supplier.supplier_trend(d.tables.supplier_performance, d.as_of, d.config.sites)


def active_episode_link(spark: SparkSession, folder: str) -> DataFrame:
    """The unclosed episode of each order line and site."""
    return Delivery(spark, folder).active_links


# --------------------------------------------------------------------------- scoring


def risk_features(spark: SparkSession, folder: str) -> DataFrame:
    """Full scoring input row for each open line with outstanding quantity."""
    d = Delivery(spark, folder)
    return risk.risk_features(d.tables, d.as_of, d.config)


def _rule(spark: SparkSession, folder: str, column: str, extra: tuple[str, ...] = ()) -> DataFrame:
    scored = Delivery(spark, folder).scored
    return scored.select(
        "po_line_id",
        F.col(f"{column}.component_code").alias("component_code"),
        F.col(f"{column}.availability_status").alias("availability_status"),
        *extra,
        F.col(f"{column}.gross_points").alias("gross_points"),
        F.col(f"{column}.explanation_code").alias("explanation_code"),
    )


def rule_overdue(spark: SparkSession, folder: str) -> DataFrame:
    """DLY-01: 30 points when an outstanding line is past its confirmed date."""
    return _rule(spark, folder, "rule_dly_01")


def rule_eta_after_need(spark: SparkSession, folder: str) -> DataFrame:
    """DLY-02: points when the expected receipt falls after the need date."""
    return _rule(spark, folder, "rule_dly_02", ("days_after_need",))


def rule_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """DLY-03: points when the realised lead time exceeds 1.2 x a supplied baseline."""
    return _rule(spark, folder, "rule_dly_03").drop("explanation_code")


def rule_stockout(spark: SparkSession, folder: str) -> DataFrame:
    """INV-01: 25 points when stock less safety stock and demand goes below zero."""
    return _rule(spark, folder, "rule_inv_01", ("minimum_pab",))


def rule_material_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """INV-02: 5 points when the shortfall is at least a quarter of the outstanding quantity."""
    return _rule(spark, folder, "rule_inv_02", ("shortfall_ratio",))


def rule_missing_confirmation(spark: SparkSession, folder: str) -> DataFrame:
    """VIS-01: 15 points when need is within a week and the supplier gave no date."""
    return _rule(spark, folder, "rule_vis_01")


def rule_data_gap(spark: SparkSession, folder: str) -> DataFrame:
    """DAT-01: points when stock or demand coverage is missing."""
    return _rule(spark, folder, "rule_dat_01")


def rule_low_otif(spark: SparkSession, folder: str) -> DataFrame:
    """SUP-01: 15 points when the supplier's OTIF is below 0.85."""
    return _rule(spark, folder, "rule_sup_01")


def rule_otif_decline(spark: SparkSession, folder: str) -> DataFrame:
    """SUP-02: 5 points when recent OTIF fell well below the prior rate."""
    return _rule(spark, folder, "rule_sup_02")


def rule_critical_item(spark: SparkSession, folder: str) -> DataFrame:
    """CON-01: 5 points for service- or production-critical items."""
    return _rule(spark, folder, "rule_con_01")


def rule_high_value(spark: SparkSession, folder: str) -> DataFrame:
    """CON-02: points for a high outstanding value."""
    return _rule(spark, folder, "rule_con_02")


def rule_mitigation(spark: SparkSession, folder: str) -> DataFrame:
    """MIT-01: minus 15 points when mitigation is fully approved."""
    return _rule(spark, folder, "rule_mit_01")


def family_caps(spark: SparkSession, folder: str) -> DataFrame:
    """Rule points per candidate with family caps applied (twelve rows per line)."""
    return Delivery(spark, folder).scored.select("po_line_id", F.inline_outer("components")).select(
        "po_line_id", "component_code", "component_family", "gross_points", "cap_adjustment", "applied_points",
        "explanation_code")


def severity_band(spark: SparkSession, folder: str) -> DataFrame:
    """Score, band, missing-signal count and confidence per candidate."""
    return Delivery(spark, folder).scored.select("po_line_id", "score", "band", "missing_signal_count", "confidence")


def opening_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a case should open per scored line, and why, or the active case it links to."""
    return Delivery(spark, folder).decided.select(
        "po_line_id", "site_id", "score", "opening_basis", "disposition", "linked_episode_id")


def risk_history(spark: SparkSession, folder: str) -> DataFrame:
    """Risk of the open lines as it was known at each of the last six month-ends, and how it moved."""
    return score_history(Delivery(spark, folder).tables)


def lead_time_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Open lines scored against the usual lead time of their supplier, taken from its completed lines."""
    d = Delivery(spark, folder)
    return score_lead_times(d.tables, d.as_of, d.config)


def case_opening(spark: SparkSession, folder: str) -> DataFrame:
    """Open a case for every scored line that qualifies, and link those that have one already.

    The delivery's commands go into its case history first, so that their cases count.  A repeated run opens no
    further case.
    """
    d = Delivery(spark, folder)
    d.stage_replay()
    lines = opening_outcomes(d.decided, lifecycle.open_episodes(d.projection)).persist()
    open_cases(lines, d.tables.users, d.case_history(), d.as_of)
    return lines


def input_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 of each candidate's scoring input and rule version."""
    return Delivery(spark, folder).scored.select("po_line_id", "site_id", "input_fingerprint")


def score_open_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Score, band, confidence, opening decision and summary of every candidate line."""
    return Delivery(spark, folder).decided.select(
        "po_line_id", "site_id", "supplier_id", "product_id", "score", "band", "confidence",
        "missing_signal_count", "opening_basis", "disposition", "linked_episode_id", "residual_quantity",
        "residual_value_aud", "input_fingerprint",
    )


def top_risk_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 open lines most at risk, with supplier, exposure, band and opening basis."""
    return reporting.top_risk_lines(Delivery(spark, folder).decided, 50)


def scoring_run(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the scoring run of this delivery; a rerun stores nothing new."""
    from procura.plans.scoring import persist_scoring_run

    d = Delivery(spark, folder)
    return persist_scoring_run(d.decided, d.warehouse(), run_reference=f"SCORE-{d.as_of.instant:%Y%m%dT%H%M}Z")


# --------------------------------------------------------------------------- reporting


def build_reporting_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Materialise every dimension and fact as Parquet tables; returns one row per table written."""
    from procura.plans.reporting_layer import materialise

    d = Delivery(spark, folder)
    d.stage_replay()
    return materialise(d)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension over all business dates, padded 30 days before and 365 after."""
    return reporting.dim_date(Delivery(spark, folder).tables)


def dim_exception(spark: SparkSession, folder: str) -> DataFrame:
    """One row per case episode with its display reference, dates and state."""
    d = Delivery(spark, folder)
    d.stage_replay()
    return reporting.dim_exception(d.projection, lifecycle.open_episodes(d.projection))


def dim_site(spark: SparkSession, folder: str) -> DataFrame:
    """Site dimension with policy coverage and whether a policy is in force now."""
    d = Delivery(spark, folder)
    return reporting.dim_site(d.tables.inventory_policies, d.tables.po_line_versions, d.as_of)


def dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier dimension with current order counts."""
    return reporting.dim_supplier(Delivery(spark, folder).tables.po_versions)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension with the current version's attributes."""
    t = Delivery(spark, folder).tables
    return reporting.dim_product(t.product_versions, t.po_line_versions)


def dim_user(spark: SparkSession, folder: str) -> DataFrame:
    """User dimension with whether each user is active at as-of."""
    d = Delivery(spark, folder)
    return reporting.dim_user(d.tables.users, d.as_of)


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Humans active at as-of, numbered by user code."""
    d = Delivery(spark, folder)
    return reporting.active_users(d.tables.users, d.as_of)


def rpt_exception_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event fact: every episode event with transition, reopen flag and payload presence."""
    return reporting.rpt_exception_events(lifecycle.audit_event_log(Delivery(spark, folder).replayed))


def rpt_approvals(spark: SparkSession, folder: str) -> DataFrame:
    """Approval fact: every approval-needing command with decision status."""
    return reporting.rpt_approvals(Delivery(spark, folder).replayed)


def rpt_suppressions(spark: SparkSession, folder: str) -> DataFrame:
    """Suppression fact with duration and expiry flags."""
    d = Delivery(spark, folder)
    d.stage_replay()
    return reporting.rpt_suppressions(lifecycle.suppressions(d.replayed, d.as_of), d.projection)


def rpt_risk_assessments(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting fact per scored line."""
    d = Delivery(spark, folder)
    return reporting.rpt_risk_assessments(d.decided, d.tables.commands)


def rpt_risk_components(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting fact per scored line and rule."""
    return reporting.rpt_risk_components(Delivery(spark, folder).scored).select(
        "po_line_id", "component_code", "component_family", "availability_status", "gross_points",
        "applied_points", "is_missing_signal")


def rpt_exception_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting fact per episode with state, exposure, resolution, approval, suppression and SLA roll-ups."""
    d = Delivery(spark, folder)
    r = d.stage_replay()
    return reporting.rpt_exception_summary(
        d.projection, d.exposure, lifecycle.approvals_and_resolutions(r), lifecycle.audit_event_log(r),
        lifecycle.suppressions(r, d.as_of), lifecycle.sla_status(r, d.projection, d.as_of),
    )


def supplier_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier: lines at risk, their value, active and recurring cases, and on-time-in-full rate."""
    d = Delivery(spark, folder)
    cases = d.projection.checkpoint()  # the replay behind it runs once
    episodes = cases.join(lifecycle.open_episodes(cases).select("episode_id", "episode_sequence"), "episode_id")
    return risk_by_supplier(reporting.dim_supplier(d.tables.po_versions), d.scored, episodes, d.line_info,
                            d.tables.supplier_performance, d.as_of)


def exception_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Work queue of all episodes, highest score first."""
    d = Delivery(spark, folder)
    return reporting.exception_queue(d.projection, d.line_info, d.exposure, d.as_of).drop("po_line_id", "site_id")


def candidate_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible scored lines not yet linked to a case, best first."""
    return reporting.candidate_queue(Delivery(spark, folder).decided)


def queue_filter(spark: SparkSession, folder: str, filters: reporting.QueueFilters = URGENT_WORK) -> DataFrame:
    """Both work queues narrowed by ``filters``: by default urgent, unfinished cases of three sites matching a text."""
    d = Delivery(spark, folder)
    t = d.tables
    sla = lifecycle.sla_status(d.replayed, d.projection, d.as_of) if filters.sla_statuses else None
    texts = reporting.line_texts(t.po_line_versions, t.po_versions, t.product_versions)
    return reporting.filtered_queues(d.projection, d.decided, d.line_info, texts, filters, sla)


def control_tower_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline case counts with state and severity distributions."""
    d = Delivery(spark, folder)
    d.stage_replay()
    return reporting.control_tower_summary(d.projection)


def top_priority(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most urgent active episodes."""
    d = Delivery(spark, folder)
    return reporting.top_priority(reporting.exception_queue(d.projection, d.line_info, d.exposure, d.as_of))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values offered as queue filters."""
    d = Delivery(spark, folder)
    d.stage_replay()
    queue = reporting.exception_queue_rows(d.projection, d.line_info, d.exposure)
    return reporting.filter_options(queue, reporting.candidate_queue_rows(d.decided), d.projection)


def episode_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Per episode: summary and ordered owners, actions, approvals, suppressions and events."""
    d = Delivery(spark, folder)
    r = d.stage_replay()
    return reporting.episode_detail(
        d.projection, lifecycle.ownership_history(r), lifecycle.action_log(r),
        lifecycle.approvals_and_resolutions(r), lifecycle.suppressions(r, d.as_of), lifecycle.audit_event_log(r),
    )


def kpi_active_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Active case count, exposure and unknown-exposure count by severity."""
    d = Delivery(spark, folder)
    return reporting.kpi_active_workload(d.projection, d.exposure)


def kpi_unopened_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible scored lines not yet opened as cases, by band and confidence."""
    d = Delivery(spark, folder)
    return reporting.kpi_unopened_candidates(reporting.rpt_risk_assessments(d.decided, d.tables.commands))


def kpi_component_points(spark: SparkSession, folder: str) -> DataFrame:
    """Applied points and missing signals by rule family, component and status."""
    return reporting.kpi_component_points(reporting.rpt_risk_components(Delivery(spark, folder).scored))


def kpi_approval_governance(spark: SparkSession, folder: str) -> DataFrame:
    """Approval requests, decisions and self-approvals by type and status."""
    return reporting.kpi_approval_governance(reporting.rpt_approvals(Delivery(spark, folder).replayed))


# --------------------------------------------------------------------------- supply analytics and evaluation


def _tables_for_allocation(spark: SparkSession, folder: str) -> Extracts:
    """The extracts, read so that an allocation's tasks stay small however many receipts and schedules there are."""
    t = Delivery(spark, folder).tables
    rows = t.receipt_transactions.count() + t.delivery_schedules.count()
    return Delivery(session_for_rows(spark, rows), folder).tables


def fifo_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt allocations recomputed by FIFO over current schedules."""
    t = _tables_for_allocation(spark, folder)
    return allocation.fifo_allocation(t.receipts, t.delivery_schedules)


def reversal_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """FIFO allocation where reversals return capacity for later receipts."""
    t = _tables_for_allocation(spark, folder)
    return allocation.reversal_allocation(t.receipts, t.delivery_schedules)


def schedule_split(spark: SparkSession, folder: str) -> DataFrame:
    """Equal schedule shares of each scheduled line's quantity."""
    t = Delivery(spark, folder).tables
    return allocation.schedule_split(t.po_line_versions, t.delivery_schedules)


def uom_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered quantities converted to base units and audited against stored values."""
    t = Delivery(spark, folder).tables
    return allocation.uom_conversion(t.po_line_versions, t.product_versions)


def order_status_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Order status derived from current lines against the stored header status."""
    t = Delivery(spark, folder).tables
    return allocation.order_status_rollup(t.po_versions, t.po_line_versions)


def commitment_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose last receipt came after the earliest committed date."""
    t = Delivery(spark, folder).tables
    return allocation.commitment_breaches(t.delivery_schedules, t.receipts)


def reallocation_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Product-sites without stock while another site of the product has spare stock."""
    d = Delivery(spark, folder)
    return inventory.reallocation_opportunities(d.tables.inventory_snapshots, d.as_of)


def stock_projection(spark: SparkSession, folder: str) -> DataFrame:
    """When the stock of each product and site will fall below safety stock or run out, and how low it gets."""
    d = Delivery(spark, folder)
    return project_stock(d.tables, d.as_of)


def received_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Value of goods received per month, supplier and product category, by the data valid at the time."""
    d = Delivery(spark, folder)
    return value_by_month(d.tables, d.as_of)


def otif_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed on-time rates per supplier and site from receipts against need dates."""
    d = Delivery(spark, folder)
    t = d.tables
    return supplier.otif_snapshots(t.receipts, t.po_line_versions, t.po_versions, d.as_of)


def otif_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier-sites whose reported OTIF contradicts the rate observed in receipts."""
    d = Delivery(spark, folder)
    t = d.tables
    snaps = supplier.otif_snapshots(t.receipts, t.po_line_versions, t.po_versions, d.as_of)
    return supplier.otif_drift_check(snaps, supplier.supplier_otif(t.supplier_performance, d.as_of, d.config.sites))


def distribution_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines by site, category and status with split, partial, late and correction rates."""
    t = Delivery(spark, folder).tables
    return allocation.distribution_profile(t.po_line_versions, t.product_versions, t.receipts, t.delivery_schedules)


def scenario_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """For every scenario that an order line is tagged with, whether the line shows its condition."""
    d = Delivery(spark, folder)
    return scenarios.scenario_evidence(
        d.tables, spark.read.parquet(os.path.join(folder, "line_scenario_tags.parquet")),
        spark.read.parquet(os.path.join(folder, "scenario_registry.parquet")), d.as_of)


def outcome_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Observable signal against realised adverse outcome, as four class counts."""
    return outcomes.outcome_confusion(Delivery(spark, folder).tables.line_outcomes)


def score_outcome_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Opening decisions against realised adverse outcomes, as four class counts."""
    d = Delivery(spark, folder)
    return outcomes.score_outcome_confusion(d.decided, d.tables.line_outcomes)


def outcome_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """How well severity bands and rules pick out the lines that went wrong.

    Each evaluation is stored in a folder of its own, which neither loads nor scoring ever read.
    """
    d = Delivery(spark, folder)
    path = os.path.join(d.warehouse(), "evaluations", ingest.new_attempt_id("outcomes"))
    ingest.append(outcomes.outcome_evaluation(d.scored, d.tables.line_outcomes), path)
    return spark.read.parquet(path)


def outcome_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose hidden outcome label disagrees with the line and its later receipts."""
    d = Delivery(spark, folder)
    t = d.tables
    return outcomes.outcome_consistency(t.line_outcomes, t.po_line_versions, t.receipts, d.as_of)


# --------------------------------------------------------------------------- streams


def delivery_files(folder: str, name: str) -> str:
    """Glob of every delivery file of one extract in ``folder``: ``<name>.parquet`` and later ones
    such as ``<name>-0002.parquet``.  A file stream source needs a folder or a glob, not a file."""
    return os.path.join(folder, f"{name}*.parquet")


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt extracts of the folder ingested as a file stream; accepted receipts, each once."""
    from procura.streaming.receipts import ingest_receipt_stream

    d = Delivery(spark, folder)
    return ingest_receipt_stream(
        spark, delivery_files(folder, "receipt_transactions"), d.tables.po_line_versions,
        d.tables.delivery_schedules, d.warehouse(), d.as_of,
    )


def stream_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Case commands of the folder replayed as a stream with episode state kept between batches."""
    from procura.streaming.commands import run_command_stream

    d = Delivery(spark, folder)
    out = run_command_stream(spark, delivery_files(folder, "case_commands"), d.tables.users, d.warehouse())
    return out.select("episode_id", "command_id", "outcome", "state_after")


def tag_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Scenario codes on order lines that name no registered scenario."""
    return quality.tag_orphans(spark.read.parquet(f"{folder}/line_scenario_tags.parquet"),
                               spark.read.parquet(f"{folder}/scenario_registry.parquet"))
