"""Work-queue filters on hand-built episodes, against the same filters applied in Python."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from procura.config import AsOf
from procura.operators import reporting
from procura.operators.reporting import QueueFilters

T = dt.datetime(2026, 6, 1, 9)
EPISODES = [
    # episode_id, po_line_id, site_id, current_state, owner, score, severity, opened_at
    (1, 11, 1, "open", None, Decimal("80.00"), "critical", T),
    (2, 12, 2, "assigned", 7, Decimal("55.00"), "high", T + dt.timedelta(days=1)),
    (3, 13, 1, "monitoring", 8, None, None, T + dt.timedelta(days=2)),
    (4, 14, 3, "closed", 7, Decimal("20.00"), "monitor", T + dt.timedelta(days=3)),
]
LINES = {11: ("PO-1|1", 100, "Acme Pty"), 12: ("PO-1|2", 100, "Acme Pty"), 13: ("PO-2|1", 200, None),
         14: ("PO-3|1", 300, "Bolt Ltd")}
SLA = {1: "breached", 2: "active", 3: "not_tracked", 4: "not_tracked"}


@pytest.fixture(scope="module")
def frames(spark):
    projection = spark.createDataFrame(
        [(e, l, s, st, o, sc, sev, at, None) for e, l, s, st, o, sc, sev, at in EPISODES],
        "episode_id bigint, po_line_id bigint, site_id int, current_state string, current_owner_user_id bigint, "
        "candidate_score decimal(5,2), severity string, opened_at timestamp, closed_at timestamp")
    line_info = spark.createDataFrame(
        [(l, key, sup, name) for l, (key, sup, name) in LINES.items()],
        "po_line_id bigint, canonical_line_key string, supplier_id bigint, supplier_name string")
    exposure = spark.createDataFrame([(l, Decimal("1"), Decimal("2.00")) for l in LINES],
                                     "po_line_id bigint, residual_quantity decimal(28,4), residual_value_aud decimal(18,2)")
    sla = spark.createDataFrame(list(SLA.items()), "episode_id bigint, sla_status string")
    return projection, line_info, exposure, sla


def expected(f: QueueFilters) -> set[int]:
    out = set()
    for e, line, site, state, owner, _, severity, _ in EPISODES:
        key, supplier, name = LINES[line]
        needle = (f.search or "").strip().lower()
        checks = [
            not f.states or state in f.states,
            not f.severities or severity in f.severities,
            not f.site_ids or site in f.site_ids,
            not f.supplier_ids or supplier in f.supplier_ids,
            not f.owner_user_ids or owner in f.owner_user_ids,
            not f.unassigned_only or owner is None,
            not f.sla_statuses or SLA[e] in f.sla_statuses,
            not needle or any(needle in v.lower() for v in (key, name) if v is not None),
        ]
        if all(checks):
            out.add(e)
    return out


FILTERS = [
    QueueFilters(),
    QueueFilters(states=("open", "assigned")),
    QueueFilters(severities=("critical", "high"), site_ids=(1,)),
    QueueFilters(supplier_ids=(100,), owner_user_ids=(7,)),
    QueueFilters(unassigned_only=True),
    QueueFilters(sla_statuses=("breached", "active")),
    QueueFilters(search="  acme "),
    QueueFilters(search="po-2"),
    QueueFilters(search="3"),
    QueueFilters(search="po-3", states=("closed",), sla_statuses=("not_tracked",)),
]


@pytest.mark.parametrize("filters", FILTERS)
def test_exception_queue_applies_every_filter(frames, filters):
    projection, line_info, exposure, sla = frames
    queue = reporting.exception_queue(projection, line_info, exposure, AsOf.of(None), filters, sla)
    rows = queue.collect()
    assert {r["episode_id"] for r in rows} == expected(filters)
    assert sorted(r["queue_rank"] for r in rows) == list(range(1, len(rows) + 1))


def test_sla_filter_needs_the_statuses(frames):
    projection, line_info, exposure, _ = frames
    with pytest.raises(ValueError):
        reporting.exception_queue_rows(projection, line_info, exposure, QueueFilters(sla_statuses=("breached",)))


def test_both_queues_are_filtered_and_ranked_anew(spark, frames):
    projection, line_info, _, sla = frames
    scored = spark.createDataFrame(
        [(21, 1, 100, 70, Decimal("5.00"), "opening-eligible-no-workflow", None),
         (22, 1, 100, 90, None, "opening-eligible-no-workflow", None),
         (23, 2, 100, 95, None, "opening-eligible-no-workflow", None),
         (24, 1, 100, 99, None, "opening-eligible-no-workflow", 1)],
        "po_line_id bigint, site_id int, supplier_id bigint, score int, residual_value_aud decimal(18,2), "
        "disposition string, linked_episode_id bigint")
    texts = spark.createDataFrame(
        [(11, "PO-1|1", "Acme", None), (13, None, None, "Steel PIPE"), (21, "PO-9|1", None, "pipe, long"),
         (22, "PIPE-1|1", None, None), (23, "PO-9|3", None, "pipe")],
        "po_line_id bigint, canonical_line_key string, supplier_name string, description string")

    def left(**filters):
        return {tuple(r) for r in reporting.filtered_queues(
            projection, scored, line_info, texts, QueueFilters(**filters), sla).collect()}

    assert left(site_ids=(1,), search=" Pipe ") == {("exception", 3, 1), ("candidate", 22, 1), ("candidate", 21, 2)}
    # What only a case has does not narrow the candidates.
    assert left(owner_user_ids=(7,), sla_statuses=("active",), search=" ") == {
        ("exception", 2, 1), ("candidate", 23, 1), ("candidate", 22, 2), ("candidate", 21, 3)}
