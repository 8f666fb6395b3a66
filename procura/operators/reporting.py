"""Reporting layer: dimensions, facts, work queues and KPIs for BI readers and case workers.

Each view keeps one declared grain; child tables are aggregated to that grain
before they are joined, so no join multiplies rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.config import AsOf
from procura.functions.columns import days_between, latest_by, strip
from procura.functions.ranking import global_rank, top_k
from procura.operators.lifecycle import request_type
from procura.operators.risk import MISSING_STATUSES, RULES
from procura.operators.versions import current_headers, current_line_versions, current_record

# --------------------------------------------------------------------------- dimensions


def dim_date(tables) -> DataFrame:
    """One row per day from 30 days before the earliest to 365 days after the latest business date."""
    sources = [
        tables.po_versions.select(F.col("order_date").alias("d")),
        tables.po_line_versions.select(F.col("need_date").alias("d")),
        tables.po_line_versions.select(F.col("requested_date").alias("d")),
        tables.delivery_schedules.select(F.col("requested_date").alias("d")),
        tables.delivery_schedules.select(F.col("confirmed_date").alias("d")),
        tables.delivery_schedules.select(F.col("expected_date").alias("d")),
        tables.demand_requirements.select(F.col("required_date").alias("d")),
    ]
    dates = sources[0]
    for s in sources[1:]:
        dates = dates.unionByName(s)
    span = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).filter(F.col("lo").isNotNull())
    days = span.select(
        F.explode(F.sequence(F.date_sub("lo", 30), F.date_add("hi", 365), F.expr("INTERVAL 1 DAY"))).alias("calendar_date")
    )
    d = F.col("calendar_date")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.to_date(F.date_trunc("week", d)).alias("week_start"),
        (F.weekday(d) + 1).alias("iso_weekday"),
    )


def dim_exception(projection: DataFrame, openings: DataFrame) -> DataFrame:
    """One row per episode with display reference EX-<sequence>-<first 8 digits of id>."""
    joined = projection.join(openings.select("episode_id", "episode_sequence"), "episode_id", "left")
    ref = F.concat(
        F.lit("EX-"),
        F.coalesce(F.col("episode_sequence"), F.lit(0)).cast("string"),
        F.lit("-"),
        F.substring(F.col("episode_id").cast("string"), 1, 8),
    )
    return joined.select(
        "episode_id", ref.alias("exception_reference"), "po_line_id", "site_id", "current_state",
        F.to_date("opened_at").alias("opened_date"), F.to_date("closed_at").alias("closed_date"),
    )


def dim_site(policies: DataFrame, lines: DataFrame, as_of: AsOf) -> DataFrame:
    """Sites seen in stocking policies or order lines, with policy coverage and whether a policy is in force now."""
    t = F.lit(as_of.instant)
    in_force = (F.col("effective_from") <= t) & (F.col("effective_to").isNull() | (F.col("effective_to") > t))
    pol = policies.groupBy("site_id").agg(
        F.count_distinct("product_id").alias("stocked_product_count"),
        F.count(F.lit(1)).alias("policy_count"),
        F.max(in_force.cast("int")).alias("_active"),
    )
    line_sites = lines.groupBy("site_id").agg(F.count_distinct("po_line_id").alias("order_line_count"))
    sites = pol.join(line_sites, "site_id", "full_outer").filter(F.col("site_id").isNotNull())
    return sites.select(
        F.col("site_id").cast("int"),
        F.concat(F.lit("SITE-"), F.col("site_id").cast("string")).alias("site_code"),
        F.coalesce("stocked_product_count", F.lit(0)).cast("bigint").alias("stocked_product_count"),
        F.coalesce("policy_count", F.lit(0)).cast("bigint").alias("policy_count"),
        F.coalesce("order_line_count", F.lit(0)).cast("bigint").alias("order_line_count"),
        (F.coalesce("_active", F.lit(0)) == 1).alias("is_active_now"),
    )


def dim_supplier(headers: DataFrame) -> DataFrame:
    """One row per supplier: code and trimmed name from its latest header version, and current order count."""
    rep = latest_by(
        headers.select("supplier_id", "supplier_code", "supplier_name", "effective_at", "po_version_id"),
        ["supplier_id"],
        [F.col("effective_at"), F.col("po_version_id")],
    )
    orders = current_headers(headers, ["supplier_id"]).groupBy("supplier_id").agg(F.count_distinct("po_id").alias("order_count"))
    return rep.join(orders, "supplier_id", "left").select(
        "supplier_id", "supplier_code", strip("supplier_name").alias("supplier_name"),
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
    )


def dim_product(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Products from master data or order lines; attributes of the current record, NULL when unknown."""
    cur = current_record(products, ["sku", "description", "category", "base_uom"]).select(
        "product_id", "sku", "description", "category", "base_uom")
    has_open = products.groupBy("product_id").agg(F.max(F.col("effective_to").isNull().cast("int")).alias("_open"))
    ids = products.select("product_id").unionByName(lines.select("product_id")).filter(
        F.col("product_id").isNotNull()).distinct()
    return ids.join(cur, "product_id", "left").join(has_open, "product_id", "left").select(
        "product_id", "sku", "description", "category", "base_uom",
        (F.coalesce("_open", F.lit(0)) == 1).alias("has_current_version"),
    )


def is_active_at(as_of: AsOf):
    t = F.lit(as_of.instant)
    return (F.col("active_from") <= t) & (F.col("active_to").isNull() | (t < F.col("active_to")))


def dim_user(users: DataFrame, as_of: AsOf) -> DataFrame:
    return users.select(
        "user_id", "user_code", "display_name", "role_classification", "actor_type",
        F.coalesce(is_active_at(as_of), F.lit(False)).alias("is_active_now"),
    )


def active_users(users: DataFrame, as_of: AsOf) -> DataFrame:
    """Humans active at as-of, numbered by user code."""
    humans = users.filter((F.col("actor_type") == "human") & is_active_at(as_of)).select(
        "user_id", "user_code", "display_name"
    )
    ranked = global_rank(humans, [F.col("user_code").asc(), F.col("user_id").asc()], "sort_order")
    return ranked.select("sort_order", "user_id", "user_code", "display_name")


STATE_ORDER = ("open", "assigned", "investigating", "action_agreed", "monitoring", "resolved", "closed", "suppressed")
SEVERITIES = ("low", "monitor", "medium", "high", "critical")


def dim_state(spark) -> DataFrame:
    """The eight case states with display order and flags."""
    rows = [
        (s, i + 1, s not in ("closed", "suppressed"), s == "closed", s == "suppressed")
        for i, s in enumerate(STATE_ORDER)
    ]
    return spark.createDataFrame(rows, "state string, state_order int, is_active boolean, is_closed boolean, is_suppressed boolean")


def dim_severity(spark) -> DataFrame:
    return spark.createDataFrame([(s, i + 1) for i, s in enumerate(SEVERITIES)], "severity string, severity_order int")


def dim_rule_component(spark) -> DataFrame:
    """The twelve scoring rules with family and evaluation order."""
    return spark.createDataFrame(
        [(r.code, r.family, i + 1) for i, r in enumerate(RULES)],
        "component_code string, component_family string, rule_order int",
    )


# --------------------------------------------------------------------------- facts


def rpt_risk_assessments(scored: DataFrame, commands: DataFrame) -> DataFrame:
    """One row per scored line with supplier, product, score, band and opened/linked/missing flags."""
    opened = (
        commands.filter(F.col("command") == "open").select("po_line_id", "site_id").distinct()
        .withColumn("_opened", F.lit(True))
    )
    j = scored.join(opened, ["po_line_id", "site_id"], "left")
    is_opened = F.coalesce(F.col("_opened"), F.lit(False))
    return j.select(
        "po_line_id", "supplier_id", "product_id", "site_id", "score", "band", "confidence", "disposition",
        is_opened.alias("is_opened_or_linked"),
        (F.col("opening_basis").isNotNull() & ~is_opened).alias("is_not_opened"),
        (F.col("missing_signal_count") > 0).alias("has_missing_signal"),
    )


def rpt_risk_components(scored: DataFrame) -> DataFrame:
    """One row per scored line and rule, with gross and applied points."""
    long = scored.select("po_line_id", F.inline_outer("components"))
    return long.select(
        "po_line_id", "component_code", "component_family", "availability_status", "gross_points",
        "cap_adjustment", "applied_points", "explanation_code",
        F.col("availability_status").isin(*MISSING_STATUSES).alias("is_missing_signal"),
    )


def rpt_approvals(replayed: DataFrame) -> DataFrame:
    """Every approval-needing command: decided when accepted, else pending."""
    from procura.operators.lifecycle import needs_approval

    rows = replayed.filter(needs_approval())
    return rows.select(
        "command_id", "episode_id", request_type().alias("request_type"), "approver_user_id",
        F.when(F.col("outcome") == "accepted", F.lit("decided")).otherwise(F.lit("pending")).alias("decision_status"),
        F.coalesce(F.col("approver_user_id") == F.col("actor_user_id"), F.lit(False)).alias("is_self_approval"),
        F.col("approver_ok").alias("is_approver_valid"),
    )


def rpt_exception_events(events: DataFrame) -> DataFrame:
    differ = ~F.col("before_state").eqNullSafe(F.col("after_state"))
    return events.select(
        "episode_id", "event_sequence", "event_type", "effective_at",
        F.when(differ, F.col("before_state")).alias("from_state"),
        F.when(differ, F.col("after_state")).alias("to_state"),
        (F.col("event_type") == "reopened").alias("is_reopen_event"),
        F.col("reason_text").isNotNull().alias("has_reason_text"),
        F.col("payload").isNotNull().alias("has_payload"),
    )


def rpt_suppressions(suppressed: DataFrame, projection: DataFrame) -> DataFrame:
    return suppressed.join(projection.select("episode_id", "current_state"), "episode_id", "left").select(
        "command_id", "episode_id", "current_state", "hours", "in_effect", "expired", "expiring_soon",
    )


def rpt_exception_summary(
    projection: DataFrame, exposure: DataFrame, approvals: DataFrame, events: DataFrame, suppressed: DataFrame,
    sla: DataFrame,
) -> DataFrame:
    """Reporting fact per episode; every child is rolled up to one row per episode before joining."""
    ev = events.groupBy("episode_id").agg(
        F.min(F.when((F.col("event_type") == "state_changed") & (F.col("after_state") == "resolved"),
                     F.col("effective_at"))).alias("first_resolved_at"),
        F.count_if(F.col("event_type") == "reopened").alias("reopen_count"),
        F.count(F.lit(1)).alias("event_count"),
    )
    ap = approvals.groupBy("episode_id").agg(
        F.count(F.lit(1)).alias("approval_count"),
        F.count_if(F.col("request_type") == "resolution").alias("resolution_count"),
    )
    sp = suppressed.groupBy("episode_id").agg(
        F.count(F.lit(1)).alias("suppression_count"), F.max("expires_at").alias("latest_suppression_expiry")
    )
    j = (
        projection.join(exposure.select("po_line_id", "quantity_basis", "residual_quantity", "residual_value_aud"),
                        "po_line_id", "left")
        .join(ev, "episode_id", "left").join(ap, "episode_id", "left").join(sp, "episode_id", "left")
        .join(sla.select("episode_id", "sla_status", "breached_obligation_count"), "episode_id", "left")
    )
    s = F.col("current_state")
    return j.select(
        "episode_id", "po_line_id", "site_id", "current_state",
        (~s.isin("closed", "suppressed")).alias("is_active"),
        (s == "closed").alias("is_closed"),
        (s == "suppressed").alias("is_suppressed"),
        "severity", "candidate_score", "current_owner_user_id", "opened_at", "closed_at",
        "quantity_basis", "residual_quantity", "residual_value_aud",
        "first_resolved_at",
        F.coalesce("reopen_count", F.lit(0)).cast("bigint").alias("reopen_count"),
        F.coalesce("approval_count", F.lit(0)).cast("bigint").alias("approval_count"),
        F.coalesce("resolution_count", F.lit(0)).cast("bigint").alias("resolution_count"),
        F.coalesce("suppression_count", F.lit(0)).cast("bigint").alias("suppression_count"),
        "latest_suppression_expiry",
        F.coalesce("sla_status", F.lit("not_tracked")).alias("sla_status"),
        F.coalesce("breached_obligation_count", F.lit(0)).cast("bigint").alias("breached_obligation_count"),
    )


# --------------------------------------------------------------------------- queues


@dataclass(frozen=True)
class QueueFilters:
    """Work-queue filters; empty lists mean no filter."""

    states: Sequence[str] = field(default_factory=tuple)
    severities: Sequence[str] = field(default_factory=tuple)
    site_ids: Sequence[int] = field(default_factory=tuple)
    supplier_ids: Sequence[int] = field(default_factory=tuple)
    owner_user_ids: Sequence[int] = field(default_factory=tuple)
    unassigned_only: bool = False
    sla_statuses: Sequence[str] = field(default_factory=tuple)
    search: str | None = None


def line_suppliers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Supplier of each line's current version, from the current header of its order."""
    cur = current_line_versions(lines, ["po_id", "canonical_line_key"]).select("po_line_id", "po_id", "canonical_line_key")
    hdr = current_headers(headers, ["supplier_id", "supplier_name"]).select("po_id", "supplier_id", "supplier_name")
    return cur.join(hdr, "po_id", "left").drop("po_id")


def exception_queue_rows(projection: DataFrame, line_info: DataFrame, exposure: DataFrame,
                         filters: QueueFilters = QueueFilters(), sla: DataFrame | None = None) -> DataFrame:
    """The exception queue's episodes with supplier, residual and exposure, filtered but not ranked.

    Every filter given must hold.  ``sla`` (episode_id, sla_status) is needed only to
    filter by service-level status.  The search text, trimmed and in any case, must
    occur in the line key or the supplier name.
    """
    rows = _passing(projection.join(line_info, "po_line_id", "left"), filters, sla)
    needle = (filters.search or "").strip().lower()
    if needle:
        rows = rows.filter(search_condition(needle, [F.col("canonical_line_key"), F.col("supplier_name")]))
    return rows.join(exposure.select("po_line_id", "residual_quantity", "residual_value_aud"), "po_line_id", "left")


def _passing(episodes: DataFrame, filters: QueueFilters, sla: DataFrame | None) -> DataFrame:
    """Episodes (with ``supplier_id``) that meet every filter but the search; NULL is in no list."""
    if filters.sla_statuses:
        if sla is None:
            raise ValueError("filtering by service-level status needs the episodes' sla_status")
        wanted = sla.filter(F.col("sla_status").isin(*filters.sla_statuses)).select("episode_id")
        episodes = episodes.join(wanted, "episode_id", "left_semi")
    lists = {"current_state": filters.states, "severity": filters.severities, "site_id": filters.site_ids,
             "supplier_id": filters.supplier_ids, "current_owner_user_id": filters.owner_user_ids}
    for column, values in lists.items():
        if values:
            episodes = episodes.filter(F.col(column).isin(*values))
    return episodes.filter(F.col("current_owner_user_id").isNull()) if filters.unassigned_only else episodes


def search_condition(needle: str, fields: Sequence[Column]) -> Column:
    """True when the lower-cased needle occurs in any field, ignoring case; NULL fields never match."""
    hit = F.lit(False)
    for f in fields:
        hit = hit | F.coalesce(F.lower(f).contains(needle), F.lit(False))
    return hit


def _exception_order() -> list[Column]:
    return [F.col("candidate_score").desc_nulls_last(), F.col("opened_at").desc(), F.col("episode_id").asc()]


def _candidate_order() -> list[Column]:
    return [F.col("score").desc(), F.col("residual_value_aud").desc_nulls_last(), F.col("po_line_id").asc()]


def exception_queue(projection: DataFrame, line_info: DataFrame, exposure: DataFrame, as_of: AsOf,
                    filters: QueueFilters = QueueFilters(), sla: DataFrame | None = None) -> DataFrame:
    """Episodes with supplier, residual, exposure and age, filtered and ranked highest score first."""
    rows = exception_queue_rows(projection, line_info, exposure, filters, sla).withColumn(
        "age_days", F.floor(days_between(F.lit(as_of.instant), "opened_at")).cast("int")
    )
    ranked = global_rank(rows, _exception_order(), "queue_rank")
    return ranked.select(
        "queue_rank", "episode_id", "current_state", "severity", "candidate_score", "supplier_id",
        "current_owner_user_id", "residual_quantity", "residual_value_aud", "age_days", "po_line_id", "site_id",
    )


def candidate_queue_rows(scored: DataFrame, site_ids: Sequence[int] = (), supplier_ids: Sequence[int] = (),
                         search: str | None = None) -> DataFrame:
    """Eligible scored lines with no linked episode, filtered but not ranked.

    The search text, trimmed and in any case, must occur in the site, supplier, line or product id.
    """
    rows = scored.filter(
        (F.col("disposition") == "opening-eligible-no-workflow") & F.col("linked_episode_id").isNull()
    )
    if site_ids:
        rows = rows.filter(F.col("site_id").isin(*site_ids))
    if supplier_ids:
        rows = rows.filter(F.col("supplier_id").isin(*supplier_ids))
    needle = (search or "").strip().lower()
    if needle:
        rows = rows.filter(search_condition(
            needle, [F.col(c).cast("string") for c in ("site_id", "supplier_id", "po_line_id", "product_id")]))
    return rows


def candidate_queue(scored: DataFrame, site_ids: Sequence[int] = (), supplier_ids: Sequence[int] = ()) -> DataFrame:
    """Eligible scored lines with no linked episode, best first."""
    rows = candidate_queue_rows(scored, site_ids, supplier_ids)
    ranked = global_rank(
        rows.select("po_line_id", "site_id", "supplier_id", "score", "band", "opening_basis", "residual_value_aud"),
        _candidate_order(), "queue_rank",
    )
    return ranked.select("queue_rank", "po_line_id", "site_id", "supplier_id", "score", "band", "opening_basis",
                         "residual_value_aud")


def line_texts(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """What a search over both queues looks in: each line's key, supplier name and latest product description."""
    current = current_line_versions(lines, ["po_id", "product_id", "canonical_line_key"]).select(
        "po_line_id", "po_id", "product_id", "canonical_line_key")
    suppliers = current_headers(headers, ["supplier_name"]).select("po_id", "supplier_name")
    described = products.groupBy("product_id").agg(
        F.max_by("description", F.struct("effective_from", "product_version_id")).alias("description"))
    return current.join(suppliers, "po_id", "left").join(described, "product_id", "left").select(
        "po_line_id", "canonical_line_key", "supplier_name", "description")


def filtered_queues(projection: DataFrame, scored: DataFrame, line_info: DataFrame, texts: DataFrame,
                    filters: QueueFilters, sla: DataFrame | None = None) -> DataFrame:
    """What is left of both work queues under ``filters``, each ranked anew in its own order.

    Candidates have no case yet, so only site, supplier and search apply to them.  The search text,
    trimmed and in any case, must occur in one of the line's ``texts`` (see :func:`line_texts`).
    """
    suppliers = line_info.select("po_line_id", "supplier_id")
    episodes = _passing(projection.join(suppliers, "po_line_id", "left"), filters, sla)
    candidates = candidate_queue_rows(scored, filters.site_ids, filters.supplier_ids)
    needle = (filters.search or "").strip().lower()
    if needle:
        found = texts.filter(search_condition(
            needle, [F.col("canonical_line_key"), F.col("supplier_name"), F.col("description")])).select("po_line_id")
        episodes = episodes.join(found, "po_line_id", "left_semi")
        candidates = candidates.join(found, "po_line_id", "left_semi")
    cases = global_rank(episodes.select("episode_id", "candidate_score", "opened_at"), _exception_order(), "queue_rank")
    lines = global_rank(candidates.select("po_line_id", "score", "residual_value_aud"), _candidate_order(), "queue_rank")
    return cases.select(F.lit("exception").alias("queue"), F.col("episode_id").alias("item_id"), "queue_rank").unionByName(
        lines.select(F.lit("candidate").alias("queue"), F.col("po_line_id").alias("item_id"), "queue_rank"))


def top_priority(queue: DataFrame, k: int = 10) -> DataFrame:
    """The k most urgent active episodes by score, then exposure (NULL as 0), then queue order."""
    active = queue.filter(F.col("current_state") != "closed")
    best = top_k(
        active,
        [F.coalesce("candidate_score", F.lit(0)).desc(), F.coalesce("residual_value_aud", F.lit(0)).desc(),
         F.col("queue_rank").asc()],
        k,
        "priority_rank",
    )
    return best.select("priority_rank", "episode_id", "candidate_score", "residual_value_aud")


def top_risk_lines(scored: DataFrame, k: int = 50) -> DataFrame:
    """The k highest-scored candidate lines with supplier, exposure, band and opening basis."""
    best = top_k(
        scored.select("po_line_id", "supplier_id", "residual_value_aud", "score", "band", "opening_basis"),
        [F.col("score").desc(), F.col("residual_value_aud").desc_nulls_last(), F.col("po_line_id").asc()],
        k,
        "rank",
    )
    return best.select("rank", "po_line_id", "supplier_id", "residual_value_aud", "score", "band", "opening_basis")


def control_tower_summary(projection: DataFrame) -> DataFrame:
    """Headline counts (active, critical or high, unassigned) and state and severity distributions."""
    active = F.col("current_state") != "closed"
    headline = projection.agg(
        F.count_if(active).alias("active"),
        F.count_if(active & F.col("severity").isin("critical", "high")).alias("critical_or_high"),
        F.count_if(active & F.col("current_owner_user_id").isNull()).alias("unassigned"),
    ).select(F.expr("stack(3, 'active', 'all', active, 'critical_or_high', 'all', critical_or_high, "
                    "'unassigned', 'all', unassigned) as (metric, value, episode_count)"))
    states = projection.groupBy(F.col("current_state").alias("value")).agg(F.count(F.lit(1)).alias("episode_count"))
    severities = projection.groupBy(F.coalesce("severity", F.lit("unknown")).alias("value")).agg(
        F.count(F.lit(1)).alias("episode_count"))
    return (
        headline.unionByName(states.select(F.lit("state").alias("metric"), "value", "episode_count"))
        .unionByName(severities.select(F.lit("severity").alias("metric"), "value", "episode_count"))
        .select("metric", "value", F.col("episode_count").cast("bigint"))
    )


def filter_options(queue: DataFrame, candidates: DataFrame, projection: DataFrame) -> DataFrame:
    """Distinct values offered as queue filters.

    ``queue`` and ``candidates`` need only site_id and supplier_id, so the unranked
    queue rows serve (ranking them first would sort both queues for nothing).
    """
    both = queue.select("site_id", "supplier_id").unionByName(candidates.select("site_id", "supplier_id"))
    parts = [
        both.select(F.lit("site").alias("option_type"), F.col("site_id").cast("string").alias("option_value")),
        both.select(F.lit("supplier").alias("option_type"), F.col("supplier_id").cast("string").alias("option_value")),
        projection.select(F.lit("owner").alias("option_type"),
                          F.col("current_owner_user_id").cast("string").alias("option_value")),
        projection.select(F.lit("state").alias("option_type"), F.col("current_state").alias("option_value")),
        projection.select(F.lit("severity").alias("option_type"), F.col("severity").alias("option_value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("option_value").isNotNull()).distinct()


def episode_detail(projection, owners, actions, approvals, suppressed, events) -> DataFrame:
    """Per episode: state and its ordered owners, actions, approvals and events (empty lists as [])."""
    def ordered_list(df, order_col, value_col, name):
        return df.groupBy("episode_id").agg(
            F.transform(F.sort_array(F.collect_list(F.struct(order_col, value_col))), lambda s: s[value_col]).alias(name)
        )

    own = ordered_list(owners, "ownership_sequence", "new_owner_user_id", "owners")
    act = ordered_list(actions, "action_sequence", "category", "actions")
    apv = ordered_list(approvals.select("episode_id", "command_sequence", "command_id", "request_type")
                       .withColumn("_o", F.struct("command_sequence", "command_id")), "_o", "request_type", "approvals")
    evs = ordered_list(events, "event_sequence", "event_type", "events")
    sup = suppressed.groupBy("episode_id").agg(F.count(F.lit(1)).cast("int").alias("suppression_count"))
    j = (projection.select("episode_id", "current_state")
         .join(own, "episode_id", "left").join(act, "episode_id", "left").join(apv, "episode_id", "left")
         .join(sup, "episode_id", "left").join(evs, "episode_id", "left"))
    empty_long = F.array().cast("array<bigint>")
    empty_str = F.array().cast("array<string>")
    return j.select(
        "episode_id", "current_state",
        F.coalesce("owners", empty_long).alias("owners"),
        F.coalesce("actions", empty_str).alias("actions"),
        F.coalesce("approvals", empty_str).alias("approvals"),
        F.coalesce("suppression_count", F.lit(0)).cast("int").alias("suppression_count"),
        F.coalesce("events", empty_str).alias("events"),
    )


# --------------------------------------------------------------------------- KPIs


def kpi_active_workload(projection: DataFrame, exposure: DataFrame) -> DataFrame:
    active = projection.filter(~F.col("current_state").isin("closed", "suppressed"))
    j = active.join(exposure.select("po_line_id", "residual_value_aud"), "po_line_id", "left")
    return j.groupBy(F.coalesce("severity", F.lit("unknown")).alias("severity")).agg(
        F.count(F.lit(1)).cast("bigint").alias("active_count"),
        F.coalesce(F.sum("residual_value_aud"), F.lit(0)).cast("decimal(28,2)").alias("exposure_aud"),
        F.count_if(F.col("residual_value_aud").isNull()).cast("bigint").alias("missing_exposure_count"),
    )


def kpi_unopened_candidates(assessments: DataFrame) -> DataFrame:
    return assessments.filter(F.col("is_not_opened")).groupBy("band", "confidence").agg(
        F.count(F.lit(1)).cast("bigint").alias("candidate_count")
    )


def kpi_component_points(components: DataFrame) -> DataFrame:
    return components.groupBy("component_family", "component_code", "availability_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.sum("applied_points").cast("decimal(18,2)").alias("applied_points"),
        F.count_if(F.col("is_missing_signal")).cast("bigint").alias("missing_signal_count"),
    )


def kpi_approval_governance(approvals: DataFrame) -> DataFrame:
    return approvals.groupBy("request_type", "decision_status").agg(
        F.count_distinct("command_id").cast("bigint").alias("request_count"),
        F.count_distinct(F.when(F.col("is_self_approval"), F.col("command_id"))).cast("bigint").alias(
            "self_approval_count"),
        F.count_distinct(F.when(~F.col("is_approver_valid"), F.col("command_id"))).cast("bigint").alias(
            "invalid_approver_count"),
    )
