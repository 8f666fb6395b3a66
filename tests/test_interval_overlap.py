"""Overlapping validity intervals against a check of every pair, in both execution forms."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from procura.operators.quality import interval_overlap

FAR = dt.datetime(9999, 12, 31)


def every_pair(rows):
    """Unordered pairs of distinct ids of one key whose [from, to) intervals share an instant."""
    out = set()
    for a, b in itertools.combinations(rows, 2):
        if a[0] is None or a[0] != b[0] or a[1] == b[1] or a[2] is None or b[2] is None:
            continue
        if max(a[2], b[2]) < min(a[3] or FAR, b[3] or FAR):
            out.add(("t", min(a[1], b[1]), max(a[1], b[1])))
    return out


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


EDGE_ROWS = [
    # key 1: touching intervals, a nested one, equal starts and an open end
    (1, 10, day(0), day(5)), (1, 11, day(5), day(9)), (1, 12, day(6), day(7)),
    (1, 13, day(6), day(8)), (1, 14, day(20), None), (1, 15, day(25), day(30)),
    # key 2: an empty and an inverted interval overlap nothing
    (2, 20, day(0), day(10)), (2, 21, day(3), day(3)), (2, 22, day(8), day(4)), (2, 23, day(9), day(12)),
    # key 3: a single version; NULL key; NULL start
    (3, 30, day(0), None), (None, 40, day(0), None), (None, 41, day(1), None), (4, 50, None, day(3)),
    (4, 51, day(0), day(9)),
]


def chain_rows(n: int):
    """One hot key of n short intervals, each overlapping only its neighbours, plus a long one over all."""
    rows = [(7, 1000 + i, day(i), day(i) + dt.timedelta(hours=30)) for i in range(n)]
    return rows + [(7, 999, day(0), day(n)), (8, 1, day(0), day(1))]


@pytest.mark.parametrize("rows", [EDGE_ROWS, chain_rows(400)], ids=["edges", "hot_chain"])
def test_interval_overlap_equals_every_pair(spark, rows):
    df = spark.createDataFrame(rows, "k int, id bigint, effective_from timestamp, effective_to timestamp")
    got = {tuple(r) for r in interval_overlap(df.repartition(5), "t", ["k"], "id").collect()}
    assert got == every_pair(rows)
