"""Supply analytics: receipt allocation, schedule splits, unit conversion and order status."""

from __future__ import annotations

import heapq
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.functions.columns import latest_by
from procura.functions.fold import fold_sorted_groups
from procura.functions.scan import spread_running_sums
from procura.operators.supply import delivery_dates
from procura.operators.versions import current_headers, current_line_versions

ALLOCATION_SCHEMA = (
    "receipt_id bigint, allocation_sequence int, allocation_bucket string, delivery_schedule_id bigint, "
    "allocated_base_quantity decimal(18,4)"
)


def current_schedules(schedules: DataFrame) -> DataFrame:
    """Highest schedule version per line and source schedule key."""
    return latest_by(
        schedules.select("po_line_id", "source_schedule_key", "schedule_version", "schedule_id", "scheduled_quantity",
                         "expected_date"),
        ["po_line_id", "source_schedule_key"],
        [F.col("schedule_version"), F.col("schedule_id")],
    )


def fifo_allocation(receipts: DataFrame, schedules: DataFrame) -> DataFrame:
    """Greedy FIFO fill of each line's current schedules by its receipts; the excess goes to line_residual.

    Receipts (in posting order) and schedules (expected date, NULL last, then key)
    each become ranges on the line's cumulative quantity axis, from running sums
    that stay spread over many tasks however many receipts one line has.

    - A receipt starting at or beyond the line's scheduled total goes wholly to
      line_residual (a blanket line's receipts take this path).
    - For the others, every distinct breakpoint (the end of a receipt or schedule
      range) closes a segment owned by the receipt and schedule whose ranges
      contain it.  Counting the receipt and schedule ends before each breakpoint
      names both owners, so the fill is a merge of two sorted lists, never a
      pairing of all receipts with all schedules of a line.
    - A piece is the overlap of its receipt's and schedule's ranges; its sequence
      within the receipt counts the non-empty schedules before it.
    """
    recv = receipts.filter((F.col("transaction_type") == "receipt") & F.col("base_quantity").isNotNull()).select(
        "po_line_id", "receipt_id", "posted_at", F.col("base_quantity").cast("decimal(28,4)").alias("q")
    )
    return fill_ranges(recv, current_schedules(schedules))


def fill_ranges(recv: DataFrame, current: DataFrame) -> DataFrame:
    """The range-based FIFO fill of :func:`fifo_allocation`.

    ``recv`` holds the consuming rows (po_line_id, receipt_id, posted_at, q) and
    ``current`` the current schedules; returns allocation rows.
    """
    recv = spread_running_sums(recv, ["po_line_id"], [F.col("posted_at"), F.col("receipt_id")],
                               {"r_end": F.col("q"), "r_idx": F.lit(1)})
    sched = current.select(
        "po_line_id", "schedule_id", "source_schedule_key", "expected_date",
        F.greatest(F.col("scheduled_quantity"), F.lit(0)).cast("decimal(28,4)").alias("q"),
    )
    sched = spread_running_sums(
        sched, ["po_line_id"],
        [F.col("expected_date").asc_nulls_last(), F.col("source_schedule_key"), F.col("schedule_id")],
        {"s_end": F.col("q"), "s_idx": F.lit(1), "s_nonempty": (F.col("q") > 0).cast("int")},
    ).checkpoint()  # read by every later step, so it is computed once
    capacity = sched.groupBy("po_line_id").agg(F.sum("q").alias("capacity"))
    recv = recv.join(capacity, "po_line_id", "left").select(
        "po_line_id", "receipt_id", "r_idx", (F.col("r_end") - F.col("q")).alias("r_start"), "r_end",
        F.coalesce("capacity", F.lit(0)).alias("capacity"),
    ).checkpoint()
    beyond = recv.filter(F.col("r_start") >= F.col("capacity"))
    within = recv.filter(F.col("r_start") < F.col("capacity"))

    ends = within.select("po_line_id", F.col("r_end").alias("pos"), F.lit(1).alias("n_r"), F.lit(0).alias("n_s"))
    ends = ends.unionByName(
        sched.select("po_line_id", F.col("s_end").alias("pos"), F.lit(0).alias("n_r"), F.lit(1).alias("n_s")))
    breakpoints = ends.groupBy("po_line_id", "pos").agg(F.sum("n_r").alias("n_r"), F.sum("n_s").alias("n_s"))
    breakpoints = spread_running_sums(breakpoints, ["po_line_id"], [F.col("pos")],
                                      {"cum_r": F.col("n_r"), "cum_s": F.col("n_s")})
    owners = breakpoints.select(
        "po_line_id",
        (F.col("cum_r") - F.col("n_r") + 1).alias("r_idx"),
        (F.col("cum_s") - F.col("n_s") + 1).alias("s_idx"),
    )
    pieces = (
        owners.join(within, ["po_line_id", "r_idx"])
        .join(sched.select("po_line_id", "s_idx", "schedule_id", (F.col("s_end") - F.col("q")).alias("s_start"),
                           "s_end", "s_nonempty"), ["po_line_id", "s_idx"])
        .select("receipt_id", "schedule_id", "s_nonempty",
                (F.least("r_end", "s_end") - F.greatest("r_start", "s_start")).alias("qty"))
        .filter(F.col("qty") > 0)
    ).checkpoint()
    per_receipt = pieces.groupBy("receipt_id").agg(
        F.min("s_nonempty").alias("first_nonempty"), F.count(F.lit(1)).alias("pieces"))
    scheduled = pieces.join(per_receipt, "receipt_id").select(
        "receipt_id",
        (F.col("s_nonempty") - F.col("first_nonempty") + 1).cast("int").alias("allocation_sequence"),
        F.lit("schedule").alias("allocation_bucket"),
        F.col("schedule_id").alias("delivery_schedule_id"),
        "qty",
    )
    excess = within.filter(F.col("r_end") > F.col("capacity")).join(per_receipt, "receipt_id", "left").select(
        "receipt_id",
        (F.coalesce("pieces", F.lit(0)) + 1).cast("int").alias("allocation_sequence"),
        F.lit("line_residual").alias("allocation_bucket"),
        F.lit(None).cast("bigint").alias("delivery_schedule_id"),
        (F.col("r_end") - F.greatest("r_start", "capacity")).alias("qty"),
    )
    beyond_rows = beyond.filter(F.col("r_end") > F.col("r_start")).select(
        "receipt_id",
        F.lit(1).alias("allocation_sequence"),
        F.lit("line_residual").alias("allocation_bucket"),
        F.lit(None).cast("bigint").alias("delivery_schedule_id"),
        (F.col("r_end") - F.col("r_start")).alias("qty"),
    )
    return scheduled.unionByName(excess).unionByName(beyond_rows).select(
        "receipt_id", "allocation_sequence", "allocation_bucket", "delivery_schedule_id",
        F.col("qty").cast("decimal(18,4)").alias("allocated_base_quantity"),
    )


class LineAllocator:
    """FIFO fill of one line where reversals mirror their original and return its schedule capacity.

    Slots with capacity left sit in a min-heap by fill order, so a fill starts at the
    first slot with capacity instead of rescanning spent ones, and capacity returned
    by a reversal puts its slot back in the heap.  Only receipts flagged
    ``reversed_later`` (a reversal on the line names them) keep their schedule
    allocations, until that reversal consumes them, so the state is the open slots
    plus the allocations still awaiting a reversal.
    """

    def __init__(self):
        self.remaining: list[Decimal] = []  # capacity left per slot, in fill order
        self.slot_ids: list[int] = []  # schedule id per slot
        self.slots_of: dict[int, list[int]] = {}  # schedule id -> its slots
        self.open_slots: list[int] = []  # heap of slots with capacity left
        self.scheduled: dict[int, list[tuple[int, Decimal]]] = {}  # reversed receipt -> its schedule allocations

    def step(self, row: dict) -> list[dict]:
        if row["kind"] == 0:
            slot = len(self.remaining)
            self.remaining.append(Decimal(row["quantity"] or 0))
            self.slot_ids.append(row["schedule_id"])
            self.slots_of.setdefault(row["schedule_id"], []).append(slot)
            if self.remaining[slot] > 0:
                heapq.heappush(self.open_slots, slot)
            return []
        rid, qty = row["receipt_id"], Decimal(row["quantity"] or 0)
        if row["transaction_type"] == "reversal":
            return self._reverse(rid, row["corrects_receipt_id"], qty)
        return self._fill(rid, qty, bool(row.get("reversed_later")))

    def _fill(self, rid: int, qty: Decimal, keep: bool) -> list[dict]:
        out, left = [], qty
        while left > 0 and self.open_slots:
            slot = self.open_slots[0]
            take = min(left, self.remaining[slot])
            self.remaining[slot] -= take
            left -= take
            out.append((self.slot_ids[slot], take))
            if self.remaining[slot] <= 0:
                heapq.heappop(self.open_slots)
        if out and keep:
            self.scheduled[rid] = out
        rows = [self._row(rid, i + 1, sid, q) for i, (sid, q) in enumerate(out)]
        if left > 0:
            rows.append(self._row(rid, len(rows) + 1, None, left))
        return rows

    def _reverse(self, rid: int, original: int | None, qty: Decimal) -> list[dict]:
        parts = self.scheduled.pop(original, []) if original is not None else []
        rows, left = [], qty
        for sid, q in parts:
            back = min(q, left)
            if back <= 0:
                break
            for slot in self.slots_of.get(sid, []):
                was = self.remaining[slot]
                self.remaining[slot] += back
                if was <= 0 < self.remaining[slot]:
                    heapq.heappush(self.open_slots, slot)
            left -= back
            rows.append(self._row(rid, len(rows) + 1, sid, back))
        if left > 0:
            rows.append(self._row(rid, len(rows) + 1, None, left))
        return rows

    @staticmethod
    def _row(rid, seq, sid, q) -> dict:
        return {
            "receipt_id": rid,
            "allocation_sequence": seq,
            "allocation_bucket": "line_residual" if sid is None else "schedule",
            "delivery_schedule_id": sid,
            "allocated_base_quantity": q,
        }


def reversal_allocation(receipts: DataFrame, schedules: DataFrame) -> DataFrame:
    """FIFO allocation in posting order where a reversal returns its original's schedule capacity.

    Receipts and corrections consume capacity; a reversal mirrors the allocations of
    the receipt it corrects (positive quantities) and frees that capacity for later
    receipts.  Lines with schedule capacity are folded per line, in posting order;
    lines without capacity (blanket lines) send each row wholly to line_residual.
    Only a line with a reversal needs the fold, since returned capacity changes
    later fills.  A line with capacity and no reversal takes the range-based fill of
    :func:`fifo_allocation`, which spreads it over many tasks.
    """
    sched = current_schedules(schedules)
    capacity = (
        sched.groupBy("po_line_id")
        .agg(F.sum(F.greatest(F.col("scheduled_quantity"), F.lit(0))).alias("capacity"))
        .filter(F.col("capacity") > 0)
        .select("po_line_id")
    )
    rrows = receipts.filter(F.col("base_quantity").isNotNull()).select(
        "po_line_id", F.lit(1).alias("kind"), "posted_at", F.col("receipt_id").alias("seq"), "receipt_id",
        F.lit(None).cast("bigint").alias("schedule_id"), "transaction_type", "corrects_receipt_id",
        F.abs("base_quantity").cast("decimal(18,4)").alias("quantity"),
    )
    reversal_lines = rrows.filter(F.col("transaction_type") == "reversal").select("po_line_id").distinct()
    plain_lines = capacity.join(reversal_lines, "po_line_id", "left_anti")
    folded_lines = capacity.join(reversal_lines, "po_line_id", "left_semi")
    filled = fill_ranges(
        rrows.join(plain_lines, "po_line_id", "left_semi").select(
            "po_line_id", "receipt_id", "posted_at", F.col("quantity").cast("decimal(28,4)").alias("q")),
        sched.join(plain_lines, "po_line_id", "left_semi"),
    )

    fold_rows = rrows.join(folded_lines, "po_line_id", "left_semi")
    reversed_ids = fold_rows.filter(F.col("transaction_type") == "reversal").select(
        "po_line_id", F.col("corrects_receipt_id").alias("receipt_id"), F.lit(True).alias("reversed_later")
    ).filter(F.col("receipt_id").isNotNull()).distinct()
    fold_rows = fold_rows.join(reversed_ids, ["po_line_id", "receipt_id"], "left").select(
        *rrows.columns, F.coalesce("reversed_later", F.lit(False)).alias("reversed_later"))
    ws = Window.partitionBy("po_line_id").orderBy(F.col("expected_date").asc_nulls_last(), "source_schedule_key",
                                                  "schedule_id")
    srows = sched.join(folded_lines, "po_line_id", "left_semi").select(
        "po_line_id", F.lit(0).alias("kind"), F.lit(None).cast("timestamp").alias("posted_at"),
        F.row_number().over(ws).cast("bigint").alias("seq"), F.lit(None).cast("bigint").alias("receipt_id"),
        "schedule_id", F.lit(None).cast("string").alias("transaction_type"),
        F.lit(None).cast("bigint").alias("corrects_receipt_id"),
        F.greatest(F.col("scheduled_quantity"), F.lit(0)).cast("decimal(18,4)").alias("quantity"),
        F.lit(False).alias("reversed_later"),
    )
    folded = fold_sorted_groups(
        srows.unionByName(fold_rows), ["po_line_id"], ["kind", "posted_at", "seq"], LineAllocator, ALLOCATION_SCHEMA,
    )
    unscheduled = rrows.join(capacity, "po_line_id", "left_anti").filter(F.col("quantity") > 0).select(
        "receipt_id",
        F.lit(1).alias("allocation_sequence"),
        F.lit("line_residual").alias("allocation_bucket"),
        F.lit(None).cast("bigint").alias("delivery_schedule_id"),
        F.col("quantity").alias("allocated_base_quantity"),
    )
    return folded.unionByName(filled).unionByName(unscheduled)


def schedule_split(lines: DataFrame, schedules: DataFrame) -> DataFrame:
    """Equal shares of each scheduled line's quantity, truncated to 4 places; the last takes the remainder."""
    n = schedules.groupBy("po_line_id").agg(F.count_distinct("source_schedule_key").alias("n"))
    cur = current_line_versions(lines, ["base_quantity", "ordered_quantity"]).select(
        "po_line_id", F.coalesce("base_quantity", "ordered_quantity").cast("decimal(18,4)").alias("quantity")
    )
    j = cur.join(n, "po_line_id").filter(F.col("n") > 0)
    exact = (F.col("quantity") / F.col("n").cast("decimal(10,0)"))
    share = F.when(exact >= 0, F.floor(exact, F.lit(4))).otherwise(F.ceil(exact, F.lit(4))).cast("decimal(18,4)")
    j = j.withColumn("share", share)
    return j.select(
        "po_line_id",
        F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("share_number"),
        "share", "quantity", "n",
    ).select(
        "po_line_id",
        F.col("share_number").cast("int"),
        F.when(F.col("share_number") < F.col("n"), F.col("share"))
        .otherwise(F.col("quantity") - F.col("share") * (F.col("n") - 1))
        .cast("decimal(18,4)").alias("share_quantity"),
    )


def uom_conversion(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Base quantity from the ordered quantity and the pack factor of the product version in force.

    The version in force at the line version's effective_at: latest start, then highest id.
    """
    pv = products.select(
        "product_id", "product_version_id", "effective_from", "effective_to", "base_uom", "pack_uom", "pack_factor"
    )
    lv = lines.select("line_version_id", "product_id", "effective_at", "order_uom", "ordered_quantity", "base_quantity")
    in_force = lv.join(pv, "product_id").filter(
        (F.col("effective_from") <= F.col("effective_at"))
        & (F.col("effective_to").isNull() | (F.col("effective_at") < F.col("effective_to")))
    )
    chosen = latest_by(
        in_force.select("line_version_id", "product_version_id", "effective_from", "base_uom", "pack_uom", "pack_factor"),
        ["line_version_id"],
        [F.col("effective_from"), F.col("product_version_id")],
    )
    j = lv.join(chosen, "line_version_id", "left")
    uom = F.upper(F.trim("order_uom"))
    factor = (
        F.when(uom == F.upper(F.trim("pack_uom")), F.col("pack_factor"))
        .when(uom == F.upper(F.trim("base_uom")), F.lit(1))
        .cast("decimal(18,8)")
    )
    expected = (F.col("ordered_quantity") * F.col("factor")).cast("decimal(38,12)")
    return j.withColumn("factor", factor).select(
        "line_version_id", "factor", expected.alias("expected_base_quantity"), "base_quantity",
        F.when(expected.isNotNull() & F.col("base_quantity").isNotNull(),
               expected == F.col("base_quantity").cast("decimal(38,12)")).alias("base_ok"),
    )


def order_status_rollup(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Order status derived from the current lines, compared with the current header status."""
    cur = current_line_versions(lines, ["po_id", "line_status"])
    agg = cur.groupBy("po_id").agg(
        F.max((F.col("line_status") == "open").cast("int")).alias("any_open"),
        F.max((F.col("line_status") == "on_hold").cast("int")).alias("any_hold"),
        F.min(F.coalesce(F.col("line_status") == "cancelled", F.lit(False)).cast("int")).alias("all_cancelled"),
    )
    derived = (
        F.when(F.col("any_open") == 1, F.lit("open"))
        .when(F.col("any_hold") == 1, F.lit("on_hold"))
        .when(F.col("all_cancelled") == 1, F.lit("cancelled"))
        .otherwise(F.lit("closed"))
    )
    hdr = current_headers(headers, ["order_status"]).select("po_id", F.col("order_status").alias("stored_status"))
    return agg.join(hdr, "po_id", "left").select(
        "po_id", derived.alias("derived_status"), "stored_status",
        F.coalesce(derived == F.col("stored_status"), F.lit(False)).alias("agrees"),
    )


def commitment_breaches(schedules: DataFrame, receipts: DataFrame) -> DataFrame:
    """Lines whose last receipt date is after the earliest date the supplier committed to."""
    committed = schedules.groupBy("po_line_id").agg(
        F.min(F.array_min(F.transform("commitments", lambda c: c["committed_date"]))).alias("earliest_commitment")
    )
    last = receipts.filter(F.col("transaction_type") == "receipt").groupBy("po_line_id").agg(
        F.max(F.to_date("posted_at")).alias("last_receipt")
    )
    return committed.join(last, "po_line_id").filter(F.col("last_receipt") > F.col("earliest_commitment")).select(
        "po_line_id", "earliest_commitment", "last_receipt",
        F.datediff("last_receipt", "earliest_commitment").alias("days_late"),
    )


def line_conditions(lines: DataFrame, receipts: DataFrame, schedules: DataFrame) -> DataFrame:
    """Per current line, flags of the supply conditions its facts show (split, partial, late, corrected...)."""
    from procura.operators.supply import allocated_per_line

    cur = current_line_versions(
        lines, ["site_id", "product_id", "line_status", "need_date", "base_quantity", "ordered_quantity"])
    basis = F.when(F.col("base_quantity") > 0, F.col("base_quantity")).otherwise(F.col("ordered_quantity"))
    keys = schedules.groupBy("po_line_id").agg(F.count_distinct("source_schedule_key").alias("schedule_keys"))
    kinds = receipts.groupBy("po_line_id").agg(
        F.max((F.col("transaction_type") == "reversal").cast("int")).alias("_rev"),
        F.max((F.col("transaction_type") == "correction").cast("int")).alias("_cor"),
        F.count_if(F.col("transaction_type") == "receipt").alias("receipt_count"),
    )
    dates = delivery_dates(lines, schedules).select("po_line_id", "expected_receipt_date", "earliest_committed")
    breaches = commitment_breaches(schedules, receipts).select("po_line_id", F.lit(True).alias("_breach"))
    j = (
        cur.select("po_line_id", "site_id", "product_id", "line_status", "need_date", basis.alias("quantity_basis"))
        .join(allocated_per_line(receipts), "po_line_id", "left")
        .join(keys, "po_line_id", "left").join(kinds, "po_line_id", "left").join(dates, "po_line_id", "left")
        .join(breaches, "po_line_id", "left")
    )
    alloc = F.coalesce("allocated_quantity", F.lit(0))
    return j.select(
        "po_line_id", "site_id", "product_id", "line_status",
        (F.coalesce("schedule_keys", F.lit(0)) >= 2).alias("is_split"),
        ((alloc > 0) & (alloc < F.col("quantity_basis"))).alias("is_partial"),
        F.coalesce(alloc >= F.col("quantity_basis"), F.lit(False)).alias("is_complete"),
        F.coalesce(F.col("expected_receipt_date") > F.col("need_date"), F.lit(False)).alias("is_late"),
        ((F.coalesce("_rev", F.lit(0)) + F.coalesce("_cor", F.lit(0))) > 0).alias("is_corrected"),
        (F.coalesce("_rev", F.lit(0)) == 1).alias("has_reversal"),
        (F.coalesce("_cor", F.lit(0)) == 1).alias("has_correction"),
        F.coalesce("_breach", F.lit(False)).alias("is_commitment_breach"),
        (F.col("expected_receipt_date").isNull() & F.col("earliest_committed").isNull()).alias("has_no_supplier_date"),
    )


def _rate(name: str):
    return F.avg(F.col(name).cast("double"))


def distribution_profile(lines: DataFrame, products: DataFrame, receipts: DataFrame, schedules: DataFrame) -> DataFrame:
    """Current lines profiled by site, category and status with split, partial, late and correction rates."""
    cond = line_conditions(lines, receipts, schedules)
    open_ended = latest_by(
        products.filter(F.col("effective_to").isNull()).select("product_id", "category", "effective_from",
                                                               "product_version_id"),
        ["product_id"], [F.col("effective_from"), F.col("product_version_id")],
    ).select("product_id", "category")
    j = cond.join(open_ended, "product_id", "left")
    dims = F.array(
        F.struct(F.lit("site").alias("dimension"), F.col("site_id").cast("string").alias("value")),
        F.struct(F.lit("category").alias("dimension"), F.coalesce("category", F.lit("unknown")).alias("value")),
        F.struct(F.lit("status").alias("dimension"), F.col("line_status").alias("value")),
    )
    long = j.select("is_split", "is_partial", "is_late", "is_corrected", F.inline(dims))
    return long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        _rate("is_split").alias("split_rate"),
        _rate("is_partial").alias("partial_rate"),
        _rate("is_late").alias("late_rate"),
        _rate("is_corrected").alias("correction_rate"),
    )
