"""Data-quality checks over the extracts.

Every check returns findings rows and never raises, so checks can be stacked into
one findings table and a load can quarantine exactly the rows they name.  Repeated
copies of a source row give one finding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.config import AsOf
from procura.functions.columns import explode_struct_array
from procura.functions.ids import DEFAULT_NAMESPACE, uuid5
from procura.functions.scan import spread_running_sums
from procura.operators.supply import allocations
from procura.operators.versions import current_line_versions
from procura.sources.extracts import ROW_ID, Extracts

FINDING_COLUMNS = ["table_name", "row_id", "field_name"]

# Fields that must be present in every row, per extract.
REQUIRED_FIELDS = {
    "po_versions": ["po_id", "supplier_id", "amendment_version", "order_date", "order_status", "effective_at"],
    "po_line_versions": [
        "po_line_id", "product_id", "site_id", "ordered_quantity", "need_date", "line_status", "base_quantity",
    ],
    "delivery_schedules": ["po_line_id", "scheduled_quantity"],
    "receipt_transactions": ["po_line_id", "posted_at", "base_quantity"],
    "inventory_snapshots": ["snapshot_at", "available_quantity"],
    "demand_requirements": ["required_date", "required_quantity"],
}

# Allowed values of coded fields; compared exactly, NULL passes.
ORDER_STATUSES = ("open", "closed", "cancelled", "on_hold")
TRANSACTION_TYPES = ("receipt", "correction", "reversal")
ALLOCATION_BUCKETS = ("schedule", "line_residual")
ACTOR_TYPES = ("human", "system", "queue")
CODE_DOMAINS = {
    ("po_versions", "order_status"): ORDER_STATUSES,
    ("po_line_versions", "line_status"): ORDER_STATUSES,
    ("receipt_transactions", "transaction_type"): TRANSACTION_TYPES,
    ("users", "actor_type"): ACTOR_TYPES,
}

# Natural keys per extract.
NATURAL_KEYS = {
    "po_versions": ["po_id", "amendment_version"],
    "po_line_versions": ["po_line_id", "amendment_version"],
    "delivery_schedules": ["po_line_id", "source_schedule_key", "schedule_version"],
    "receipt_transactions": ["source_system", "receipt_document", "receipt_item_sequence"],
    "demand_requirements": ["source_requirement_ref", "requirement_version"],
    "inventory_snapshots": ["product_id", "site_id", "snapshot_at", "snapshot_version"],
}

# Observed instants that may not lie after as-of (planned dates may).
OBSERVED_INSTANTS = {
    "receipt_transactions": "posted_at",
    "inventory_snapshots": "snapshot_at",
    "po_versions": "effective_at",
    "po_line_versions": "effective_at",
}

# Free-text fields scanned for personal data and credentials.
SCANNED_TEXT = {
    "case_commands": ["reason_text", "payload", "evidence_reference"],
    "product_versions": ["description"],
    "users": ["display_name"],
}
# Credential markers, matched ignoring case.
CREDENTIAL_MARKERS = ("password", "passwd", "api_key", "secret=", "bearer ")
EMAIL_PATTERN = r"[a-z0-9._%+\-]+@[a-z0-9\-]+(\.[a-z0-9\-]+)*\.[a-z]{2,}"

TOLERANCE = "0.0001"


def _unpivot_flags(df: DataFrame, table: str, flags: dict[str, Column], extra: dict[str, Column] | None = None) -> DataFrame:
    """Findings (table_name, row_id, field_name, extras...) for every flag that is true."""
    extra = extra or {}
    items = [
        F.struct(F.lit(name).alias("field_name"), flag.alias("_hit"), *[e(name).alias(k) for k, e in extra.items()])
        for name, flag in flags.items()
    ]
    return (
        df.select(F.lit(table).alias("table_name"), F.col(ROW_ID[table]).cast("bigint").alias("row_id"),
                  F.inline(F.array(*items)))
        .filter(F.col("_hit"))
        .drop("_hit")
    )


def required_field_check(tables: Extracts) -> DataFrame:
    """One finding per row and mandatory field that is NULL (empty strings are not NULL)."""
    parts = [
        _unpivot_flags(tables.table(t), t, {f: F.col(f).isNull() for f in fields})
        for t, fields in REQUIRED_FIELDS.items()
    ]
    return _union(parts).distinct()


def code_domain_check(tables: Extracts) -> DataFrame:
    """Coded values outside their allowed sets (exact comparison), incl. each allocation's bucket."""
    parts = []
    for (t, f), allowed in CODE_DOMAINS.items():
        df = tables.table(t)
        parts.append(
            df.filter(F.col(f).isNotNull() & ~F.col(f).isin(*allowed)).select(
                F.lit(t).alias("table_name"), F.col(ROW_ID[t]).alias("row_id"), F.lit(f).alias("field_name"),
                F.col(f).alias("observed_value"),
            )
        )
    allocs = explode_struct_array(tables.receipt_transactions, "allocations", ["receipt_id"])
    parts.append(
        allocs.filter(F.col("allocation_bucket").isNotNull() & ~F.col("allocation_bucket").isin(*ALLOCATION_BUCKETS))
        .select(F.lit("receipt_transactions").alias("table_name"), F.col("receipt_id").alias("row_id"),
                F.lit("allocation_bucket").alias("field_name"), F.col("allocation_bucket").alias("observed_value"))
    )
    return _union(parts).distinct()


def duplicate_keys(tables: Extracts) -> DataFrame:
    """Natural keys held by two or more distinct rows; keys with a NULL field are skipped."""
    parts = []
    for t, keys in NATURAL_KEYS.items():
        df = _distinct(tables, t).select(*keys)
        complete = df.filter(all_present(keys))
        grouped = complete.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)
        parts.append(
            grouped.select(
                F.lit(t).alias("table_name"),
                F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
                F.col("row_count").cast("bigint"),
            )
        )
    return _union(parts)


def _distinct(tables: Extracts, name: str) -> DataFrame:
    if name == "receipt_transactions":
        return tables.receipts
    if name == "demand_requirements":
        return tables.demand
    if name == "case_commands":
        return tables.commands
    return tables.table(name)


def duplicate_key_rows(tables: Extracts) -> DataFrame:
    """Row ids of the rows behind :func:`duplicate_keys` findings, for quarantine.

    Keys held twice are found by a partially aggregated count, then their rows by a
    semi join, so a key held by very many rows is never gathered into one task.
    """
    parts = []
    for t, keys in NATURAL_KEYS.items():
        df = _distinct(tables, t).filter(all_present(keys))
        repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(*keys)
        parts.append(
            df.join(repeated, keys, "left_semi").select(
                F.lit(t).alias("table_name"), F.col(ROW_ID[t]).alias("row_id"), F.lit("|".join(keys)).alias("field_name")
            )
        )
    return _union(parts)


# References (referring table, field, target) checked by fk_orphans; targets are named parent key sets.
REFERENCES = [
    ("po_line_versions", "product_id", "product"),
    ("po_line_versions", "po_id", "po"),
    ("delivery_schedules", "po_line_id", "po_line"),
    ("receipt_transactions", "po_line_id", "po_line"),
    ("receipt_transactions", "corrects_receipt_id", "receipt"),
    ("case_commands", "actor_user_id", "user"),
    ("case_commands", "owner_user_id", "user"),
    ("case_commands", "approver_user_id", "user"),
]


def fk_orphans(tables: Extracts) -> DataFrame:
    """References to ids that do not exist; NULL references pass.

    All references are stacked and checked against all parent key sets in a single
    anti join on (target, id).
    """
    parents = _union(
        [
            tables.product_versions.select(F.lit("product").alias("target"), F.col("product_id").alias("ref_id")),
            tables.po_versions.select(F.lit("po").alias("target"), F.col("po_id").alias("ref_id")),
            tables.po_line_versions.select(F.lit("po_line").alias("target"), F.col("po_line_id").alias("ref_id")),
            tables.receipt_transactions.select(F.lit("receipt").alias("target"), F.col("receipt_id").alias("ref_id")),
            tables.delivery_schedules.select(F.lit("schedule").alias("target"), F.col("schedule_id").alias("ref_id")),
            tables.users.select(F.lit("user").alias("target"), F.col("user_id").alias("ref_id")),
        ]
    ).distinct()
    refs = [
        tables.table(t).select(
            F.lit(t).alias("table_name"), F.col(ROW_ID[t]).alias("row_id"), F.lit(f).alias("field_name"),
            F.lit(target).alias("target"), F.col(f).cast("bigint").alias("ref_id"),
        )
        for t, f, target in REFERENCES
    ]
    allocs = explode_struct_array(tables.receipt_transactions, "allocations", ["receipt_id"])
    refs.append(
        allocs.select(
            F.lit("receipt_transactions").alias("table_name"), F.col("receipt_id").alias("row_id"),
            F.lit("delivery_schedule_id").alias("field_name"), F.lit("schedule").alias("target"),
            F.col("delivery_schedule_id").alias("ref_id"),
        )
    )
    stacked = _union(refs).filter(F.col("ref_id").isNotNull())
    # Distinct referenced ids first: a partial aggregate shrinks a hot id to one row per task.
    missing = stacked.select("target", "ref_id").distinct().join(parents, ["target", "ref_id"], "left_anti")
    return (
        stacked.join(missing, ["target", "ref_id"], "left_semi")
        .select("table_name", "row_id", "field_name", F.col("ref_id").alias("missing_id"))
        .distinct()
    )


def future_leak_check(tables: Extracts, as_of: AsOf) -> DataFrame:
    """Observed instants strictly after as-of; planned dates are never reported."""
    t = F.lit(as_of.instant)
    parts = [
        tables.table(name).filter(F.col(f) > t).select(
            F.lit(name).alias("table_name"), F.col(ROW_ID[name]).alias("row_id"), F.lit(f).alias("field_name"),
            F.col(f).alias("observed_at"),
        )
        for name, f in OBSERVED_INSTANTS.items()
    ]
    return _union(parts).distinct()


def line_value_check(lines: DataFrame) -> DataFrame:
    """Line versions with a negative amount, or a value off quantity x price (half-even cents) by over 0.01."""
    expected = F.bround(F.col("ordered_quantity") * F.col("unit_price_aud"), 2).cast("decimal(18,2)")
    negative = (F.col("unit_price_aud") < 0) | (F.col("line_value_aud") < 0)
    mismatch = F.abs(expected - F.col("line_value_aud")) > F.lit("0.01").cast("decimal(4,2)")
    defect = F.when(F.coalesce(negative, F.lit(False)), F.lit("NEGATIVE_MONETARY_VALUE")).when(
        F.coalesce(mismatch, F.lit(False)), F.lit("LINE_VALUE_MISMATCH")
    )
    return (
        lines.select("line_version_id", defect.alias("defect"), expected.alias("expected_value"), "line_value_aud")
        .filter(F.col("defect").isNotNull())
    )


def allocation_bucket_check(receipts: DataFrame) -> DataFrame:
    """Allocations whose bucket and schedule reference disagree."""
    allocs = explode_struct_array(receipts, "allocations", ["receipt_id"])
    defect = F.when(
        (F.col("allocation_bucket") == "line_residual") & F.col("delivery_schedule_id").isNotNull(),
        F.lit("LINE_RESIDUAL_HAS_SCHEDULE"),
    ).when((F.col("allocation_bucket") == "schedule") & F.col("delivery_schedule_id").isNull(),
           F.lit("SCHEDULE_BUCKET_MISSING_SCHEDULE"))
    return (
        allocs.select("receipt_id", "allocation_sequence", defect.alias("defect"))
        .filter(F.col("defect").isNotNull())
        .distinct()
    )


def receipt_reconciliation(receipts: DataFrame) -> DataFrame:
    """Receipts (distinct) whose allocations do not total the absolute base quantity."""
    total = F.aggregate(
        "allocations", F.lit(0).cast("decimal(28,4)"),
        lambda acc, a: (acc + F.coalesce(a["allocated_base_quantity"], F.lit(0))).cast("decimal(28,4)"),
    )
    return (
        receipts.filter(F.col("base_quantity").isNotNull())
        .select("receipt_id", total.alias("allocated_total"), "base_quantity")
        .filter(F.col("allocated_total") != F.abs(F.col("base_quantity")))
        .withColumn("defect", F.lit("RECEIPT_ALLOCATION_MISMATCH"))
    )


def same_line_check(receipts: DataFrame, schedules: DataFrame) -> DataFrame:
    """Allocations naming an existing schedule of another order line."""
    allocs = explode_struct_array(receipts, "allocations", ["receipt_id", "po_line_id"]).filter(
        F.col("delivery_schedule_id").isNotNull()
    )
    sched = schedules.select(F.col("schedule_id").alias("delivery_schedule_id"), F.col("po_line_id").alias("schedule_line_id"))
    return (
        allocs.join(sched, "delivery_schedule_id")
        .filter(F.col("po_line_id") != F.col("schedule_line_id"))
        .select("receipt_id", "allocation_sequence", F.col("po_line_id").alias("receipt_line_id"), "schedule_line_id",
                F.lit("RECEIPT_SCHEDULE_LINE_MISMATCH").alias("defect"))
        .distinct()
    )


def signed_allocations(receipts: DataFrame) -> DataFrame:
    """Allocations signed -1 for reversals and negative base quantities, else +1."""
    allocs = allocations(receipts)
    negative = (F.col("transaction_type") == "reversal") | (F.col("base_quantity") < 0)
    sign = F.when(F.coalesce(negative, F.lit(False)), F.lit(-1)).otherwise(F.lit(1))
    return allocs.withColumn("signed_quantity", (F.col("allocated_base_quantity") * sign).cast("decimal(18,4)"))


def net_capacity_check(receipts: DataFrame, schedules: DataFrame) -> DataFrame:
    """Schedules over-allocated by signed net allocations, and lines with a negative residual bucket."""
    signed = signed_allocations(receipts)
    tol = F.lit(TOLERANCE).cast("decimal(8,4)")
    per_schedule = (
        signed.filter((F.col("allocation_bucket") == "schedule") & F.col("delivery_schedule_id").isNotNull())
        .groupBy("delivery_schedule_id").agg(F.sum("signed_quantity").alias("net"))
        .join(schedules.select(F.col("schedule_id").alias("delivery_schedule_id"), "scheduled_quantity"),
              "delivery_schedule_id")
        .filter(F.col("net") > F.col("scheduled_quantity") + tol)
        .select(F.lit("SCHEDULE_OVER_ALLOCATED").alias("defect"), F.col("delivery_schedule_id").alias("subject_id"),
                F.col("net").cast("decimal(28,4)").alias("net_quantity"))
    )
    per_line = (
        signed.filter(F.col("allocation_bucket") == "line_residual")
        .groupBy("po_line_id").agg(F.sum("signed_quantity").alias("net"))
        .filter(F.col("net") < -tol)
        .select(F.lit("NEGATIVE_RESIDUAL_BUCKET").alias("defect"), F.col("po_line_id").alias("subject_id"),
                F.col("net").cast("decimal(28,4)").alias("net_quantity"))
    )
    return per_schedule.unionByName(per_line)


def schedule_reconciliation(schedules: DataFrame, lines: DataFrame) -> DataFrame:
    """Scheduled lines whose schedules (all versions) do not total the current base quantity."""
    totals = schedules.groupBy("po_line_id").agg(F.sum("scheduled_quantity").cast("decimal(28,4)").alias("scheduled_total"))
    cur = current_line_versions(lines, ["base_quantity"]).filter(F.col("base_quantity").isNotNull()).select("po_line_id", "base_quantity")
    return (
        totals.join(cur, "po_line_id")
        .filter(F.bround(F.col("scheduled_total"), 4) != F.bround(F.col("base_quantity"), 4))
        .withColumn("defect", F.lit("SCHEDULE_LINE_QUANTITY_MISMATCH"))
    )


def single_supplier_check(headers: DataFrame) -> DataFrame:
    """Orders whose header versions name two or more suppliers."""
    return (
        headers.groupBy("po_id").agg(F.count_distinct("supplier_id").alias("supplier_count"))
        .filter(F.col("supplier_count") > 1)
        .select("po_id", F.col("supplier_count").cast("bigint"), F.lit("MULTI_SUPPLIER_PO").alias("defect"))
    )


_FAR_FUTURE = dt.datetime(9999, 12, 31)


def interval_overlap(df: DataFrame, table: str, keys: list[str], id_col: str) -> DataFrame:
    """Pairs of versions of one key whose half-open validity intervals share an instant.

    Versions are numbered 1..n per key in (start, id) order.  A version u overlaps
    exactly the later versions v whose start lies before u's end, and since starts are
    sorted those form one run of numbers: rank(u)+1 .. (starts before end(u)).  Both
    numbers come from one running count over the start and end instants of the key
    (ends sort before starts at the same instant, so touching intervals never meet),
    and each u expands to its run, which is exactly its overlapping partners.  The
    partners are then found by an equi-join on (key, number), so no candidate pair is
    ever formed that does not overlap, and a key with many versions is spread over
    tasks by the running count rather than held in one.  Empty or inverted intervals
    overlap nothing and are dropped first.
    """
    end = F.coalesce(F.col("effective_to"), F.lit(_FAR_FUTURE))
    base = df.select(*keys, F.col(id_col).alias("vid"), F.col("effective_from").alias("s"), end.alias("e")).filter(
        all_present([*keys, "vid", "s"]) & (F.col("s") < F.col("e"))
    )
    events = base.select(*keys, "vid", F.col("s").alias("t"), F.lit(1).alias("is_start")).unionByName(
        base.select(*keys, "vid", F.col("e").alias("t"), F.lit(0).alias("is_start"))
    )
    counted = spread_running_sums(
        events, keys, [F.col("t"), F.col("is_start"), F.col("vid")], {"n": F.col("is_start")}
    )
    ranks = counted.filter(F.col("is_start") == 1).select(*keys, "vid", F.col("n").alias("rank"))
    reach = counted.filter(F.col("is_start") == 0).select(*keys, "vid", F.col("n").alias("reach"))
    runs = ranks.join(reach, [*keys, "vid"]).filter(F.col("reach") > F.col("rank")).select(
        *keys, F.col("vid").alias("vid_u"), F.explode(F.sequence(F.col("rank") + 1, F.col("reach"))).alias("rank")
    )
    pairs = runs.join(ranks, [*keys, "rank"]).filter(F.col("vid_u") != F.col("vid"))
    return pairs.select(
        F.lit(table).alias("table_name"),
        F.least("vid_u", "vid").alias("first_id"),
        F.greatest("vid_u", "vid").alias("second_id"),
    ).distinct()


def interval_overlap_check(tables: Extracts) -> DataFrame:
    return interval_overlap(tables.product_versions, "product_versions", ["product_id"], "product_version_id").unionByName(
        interval_overlap(tables.inventory_policies, "inventory_policies", ["product_id", "site_id"], "policy_id")
    )


def sensitive_marker_scan(tables: Extracts) -> DataFrame:
    """Cells of free-text fields holding an e-mail address or a credential marker (ignoring case)."""
    def hit(c: str) -> Column:
        low = F.lower(F.col(c))
        markers = [low.contains(m) for m in CREDENTIAL_MARKERS]
        found = low.rlike(EMAIL_PATTERN)
        for m in markers:
            found = found | m
        return F.coalesce(found, F.lit(False))

    parts = [_unpivot_flags(tables.table(t), t, {f: hit(f) for f in fields}) for t, fields in SCANNED_TEXT.items()]
    return _union(parts).distinct()


def row_fingerprint(receipts: DataFrame) -> DataFrame:
    """SHA-256 of each receipt row as key-sorted JSON with NULLs kept; copies share a fingerprint."""
    cols = sorted(receipts.columns)
    payload = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return receipts.select("receipt_id", F.sha2(payload, 256).alias("row_fingerprint")).distinct()


def as_of_split(receipts: DataFrame, as_of: AsOf) -> DataFrame:
    """Receipts known at as-of ('operational') and posted later ('evaluation_only')."""
    return receipts.select(
        "receipt_id", "po_line_id", "posted_at",
        F.when(F.col("posted_at") <= F.lit(as_of.instant), F.lit("operational")).otherwise(
            F.lit("evaluation_only")).alias("visibility"),
    )


def stable_id(lines: DataFrame, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Name-based (version 5) UUID of 'po_line:' + canonical line key, as stored."""
    keys = lines.select("canonical_line_key").filter(F.col("canonical_line_key").isNotNull()).distinct()
    return keys.withColumn("line_uuid", uuid5(F.concat(F.lit("po_line:"), F.col("canonical_line_key")), namespace))


def all_present(names: list[str]) -> Column:
    cond = F.col(names[0]).isNotNull()
    for n in names[1:]:
        cond = cond & F.col(n).isNotNull()
    return cond


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tag_orphans(tags: DataFrame, registry: DataFrame) -> DataFrame:
    """Scenario codes on order lines that no registered scenario has, as (po_line_id, scenario_code).

    Codes are compared exactly as typed; empty pieces of the semicolon list are no codes.
    """
    codes = tags.select("po_line_id", F.explode(F.split("scenario_codes", ";")).alias("scenario_code"))
    return codes.where("scenario_code <> ''").distinct().join(registry, "scenario_code", "left_anti").select(
        "po_line_id", "scenario_code")
