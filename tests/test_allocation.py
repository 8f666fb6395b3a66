"""FIFO receipt allocation against a plain greedy fill, in both of its execution forms."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from procura import session
from procura.functions.scan import spread_running_sums
from procura.operators import allocation
from procura.plans import jobs
from procura.sources.extracts import Extracts


def greedy_fill(receipts, schedules):
    """Per line: schedules in (expected date, NULL last; key; id) order filled by receipts in posting order."""
    far = dt.date(9999, 12, 31)
    by_line: dict[int, list] = {}
    for s in sorted(schedules, key=lambda s: (s["expected_date"] or far, s["expected_date"] is None,
                                              s["source_schedule_key"], s["schedule_id"])):
        by_line.setdefault(s["po_line_id"], []).append([s["schedule_id"], max(s["scheduled_quantity"], Decimal(0))])
    out = set()
    for r in sorted(receipts, key=lambda r: (r["po_line_id"], r["posted_at"], r["receipt_id"])):
        left, seq = r["base_quantity"], 0
        for slot in by_line.get(r["po_line_id"], []):
            take = min(left, slot[1])
            if take > 0:
                slot[1] -= take
                left -= take
                seq += 1
                out.add((r["receipt_id"], seq, "schedule", slot[0], take))
        if left > 0:
            out.add((r["receipt_id"], seq + 1, "line_residual", None, left))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_fifo_allocation_equals_a_greedy_fill(spark, request, which):
    tables = Extracts(spark, request.getfixturevalue(which))
    receipts = [r.asDict() for r in tables.receipts.filter(
        (F.col("transaction_type") == "receipt") & F.col("base_quantity").isNotNull()).collect()]
    current = allocation.current_schedules(tables.delivery_schedules)
    schedules = [r.asDict() for r in current.collect()]
    got = {tuple(r) for r in allocation.fifo_allocation(tables.receipts, tables.delivery_schedules).collect()}
    assert got == greedy_fill(receipts, schedules)


def test_spread_running_sums_equal_a_window(spark):
    # One hot key holding most rows, a few small keys, and ties broken by id.
    rows = [(1, i // 3, i, Decimal(i % 7)) for i in range(3000)] + [
        (k, 0, k, Decimal(1)) for k in range(2, 40)] + [(None, i, i, Decimal(2)) for i in range(50)]
    df = spark.createDataFrame(rows, "k int, t int, id int, q decimal(18,4)").repartition(7)
    order = [F.col("t"), F.col("id")]
    window = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    plain = df.select("*", F.sum("q").over(window).alias("total"), F.count("*").over(window).alias("n"))
    spread = spread_running_sums(df, ["k"], order, {"total": F.col("q"), "n": F.lit(1)})
    assert set(map(tuple, plain.collect())) == set(map(tuple, spread.collect()))
    assert spread.count() == len(rows)
    hot = {r["id"]: (r["total"], r["n"]) for r in spread.filter("k = 1").collect()}
    assert hot[2999] == (sum(Decimal(i % 7) for i in range(3000)), 3000)


def replay_with_reversals(receipts, schedules):
    """Per line, in posting order: receipts and corrections fill schedules from the first with room;
    a reversal gives back what its original took from each schedule (up to its own quantity), and the
    rest of any row goes to line_residual.  Lines without schedule capacity send every row to line_residual."""
    far = dt.date(9999, 12, 31)
    slots: dict[int, list] = {}
    for s in sorted(schedules, key=lambda s: (s["expected_date"] or far, s["expected_date"] is None,
                                              s["source_schedule_key"], s["schedule_id"])):
        slots.setdefault(s["po_line_id"], []).append([s["schedule_id"], max(s["scheduled_quantity"], Decimal(0))])
    scheduled = {line for line, ss in slots.items() if any(q > 0 for _, q in ss)}
    taken: dict[int, list] = {}
    out = set()
    for r in sorted(receipts, key=lambda r: (r["po_line_id"], r["posted_at"], r["receipt_id"])):
        line = slots.get(r["po_line_id"], [])
        left, pieces = abs(r["base_quantity"]), []
        if r["po_line_id"] not in scheduled:
            if left > 0:
                out.add((r["receipt_id"], 1, "line_residual", None, left))
            continue
        if r["transaction_type"] == "reversal":
            for sid, q in taken.pop((r["po_line_id"], r["corrects_receipt_id"]), []):
                back = min(q, left)
                if back <= 0:
                    break
                for slot in line:
                    if slot[0] == sid:
                        slot[1] += back
                left -= back
                pieces.append((sid, back))
        else:
            for slot in line:
                take = min(left, slot[1])
                if take > 0:
                    slot[1] -= take
                    left -= take
                    pieces.append((slot[0], take))
            if pieces:
                taken[(r["po_line_id"], r["receipt_id"])] = pieces
        for i, (sid, q) in enumerate(pieces):
            out.add((r["receipt_id"], i + 1, "schedule", sid, q))
        if left > 0:
            out.add((r["receipt_id"], len(pieces) + 1, "line_residual", None, left))
    return out


def day_at(n: int) -> dt.datetime:
    return dt.datetime(2026, 3, 1) + dt.timedelta(hours=n)


# Line 1: a reversal frees the first schedule, and a later receipt refills it before the third schedule;
# a partial reversal, a reversal of an unknown receipt and a correction that consumes capacity.
# Line 2 has no schedule capacity (a zero-quantity schedule only), line 3 receives past its schedules,
# line 4 has no reversal: a negative correction consumes its absolute quantity and the last receipt overflows.
EDGE_SCHEDULES = [
    (11, 1, "A", 1, Decimal(10), dt.date(2026, 3, 1)), (12, 1, "B", 1, Decimal(5), dt.date(2026, 3, 2)),
    (13, 1, "C", 1, Decimal(5), None), (21, 2, "A", 1, Decimal(0), dt.date(2026, 3, 1)),
    (31, 3, "A", 1, Decimal(4), dt.date(2026, 3, 1)), (41, 4, "A", 1, Decimal(5), dt.date(2026, 3, 3)),
    (42, 4, "B", 1, Decimal(0), dt.date(2026, 3, 4)), (43, 4, "C", 1, Decimal(5), None),
]
EDGE_RECEIPTS = [
    (101, 1, "receipt", Decimal(12), day_at(1), None), (102, 1, "receipt", Decimal(2), day_at(2), None),
    (103, 1, "reversal", Decimal(-12), day_at(3), 101), (104, 1, "receipt", Decimal(11), day_at(4), None),
    (105, 1, "reversal", Decimal(-1), day_at(5), 104), (106, 1, "reversal", Decimal(-3), day_at(6), 999),
    (107, 1, "correction", Decimal(7), day_at(7), None), (201, 2, "receipt", Decimal(3), day_at(1), None),
    (202, 2, "reversal", Decimal(-3), day_at(2), 201), (301, 3, "receipt", Decimal(6), day_at(1), None),
    (302, 3, "reversal", Decimal(-6), day_at(2), 301), (303, 3, "receipt", Decimal(5), day_at(3), None),
    (401, 4, "receipt", Decimal(3), day_at(1), None), (402, 4, "correction", Decimal(-4), day_at(2), None),
    (403, 4, "receipt", Decimal(0), day_at(3), None), (404, 4, "receipt", Decimal(6), day_at(4), None),
]


@pytest.mark.parametrize("which", ["small", "odd", "edges"])
def test_reversal_allocation_equals_a_plain_replay(spark, request, which):
    if which == "edges":
        schedules_df = spark.createDataFrame(
            EDGE_SCHEDULES, "schedule_id bigint, po_line_id bigint, source_schedule_key string, "
                            "schedule_version int, scheduled_quantity decimal(18,4), expected_date date")
        receipts_df = spark.createDataFrame(
            EDGE_RECEIPTS, "receipt_id bigint, po_line_id bigint, transaction_type string, "
                           "base_quantity decimal(18,4), posted_at timestamp, corrects_receipt_id bigint")
    else:
        tables = Extracts(spark, request.getfixturevalue(which))
        schedules_df, receipts_df = tables.delivery_schedules, tables.receipts
    receipts = [r.asDict() for r in receipts_df.filter(F.col("base_quantity").isNotNull()).collect()]
    schedules = [r.asDict() for r in allocation.current_schedules(schedules_df).collect()]
    got = {tuple(r) for r in allocation.reversal_allocation(receipts_df, schedules_df).collect()}
    assert got == replay_with_reversals(receipts, schedules)


@pytest.mark.parametrize("job", [jobs.fifo_allocation, jobs.reversal_allocation])
def test_more_receipts_are_allocated_by_more_tasks(spark, small, monkeypatch, job):
    usual = job(spark, small)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100, raising=False)
    spread = job(spark, small)
    tables = Extracts(spark, small)
    rows = tables.receipt_transactions.count() + tables.delivery_schedules.count()
    assert int(spread.sparkSession.conf.get("spark.sql.shuffle.partitions")) > rows / 100 > 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spread.sparkSession.conf.get("spark.sql.session.timeZone") == "UTC"
    assert sorted(map(str, spread.collect())) == sorted(map(str, usual.collect()))
