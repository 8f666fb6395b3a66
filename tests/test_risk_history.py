"""Past scores hold only what was known then."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from procura.config import UTC, AsOf
from procura.operators.risk import score_candidates
from procura.operators.risk_history import risk_history
from procura.sources.extracts import SCHEMAS, Extracts

MAY, JUNE = (dt.datetime(2026, month, day, 8, tzinfo=UTC) for month, day in ((5, 31), (6, 30)))


def test_late_rows_never_change_an_earlier_score(spark, small):
    tables = Extracts(spark, small)
    found = {(r.step, r.po_line_id): (r.score, r.movement) for r in risk_history(tables, [JUNE, MAY]).withColumn(
        "step", F.month("as_of")).collect()}
    may = {line: score for (month, line), (score, _) in found.items() if month == 5}
    assert may and all(found[5, line][1] == "new" for line in may)
    for (month, line), (score, movement) in found.items():
        if month == 6:
            before = may.get(line)
            assert movement == ("new" if before is None else "up" if score > before else "down" if score < before else "same")
    # The same scores from extracts that end in May.
    frames = {name: tables.table(name) for name in SCHEMAS}
    for name, rows in frames.items():
        if "recorded_at" in rows.columns:
            frames[name] = rows.filter(F.col("recorded_at") <= F.lit(MAY))
    frames["delivery_schedules"] = frames["delivery_schedules"].withColumn(
        "commitments", F.expr("filter(commitments, c -> c.observed_at <= timestamp'2026-05-31 08:00:00')"))
    alone = score_candidates(Extracts.from_frames(spark, frames), AsOf.of(MAY)).select("po_line_id", "score").collect()
    assert {r.po_line_id: r.score for r in alone} == may
