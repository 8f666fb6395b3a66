"""How the risk of open lines moved: the same scoring at several instants, each with what was known then."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.config import UTC, AsOf, ScoringConfig
from procura.operators.risk import score_candidates
from procura.sources.extracts import SCHEMAS, Extracts, schema_of

MONTH_ENDS = tuple(dt.datetime(2026, month, day, 8, tzinfo=UTC) for month, day in (
    (1, 31), (2, 28), (3, 31), (4, 30), (5, 31), (6, 30)))


def known_at(tables: Extracts, as_of: AsOf) -> Extracts:
    """The extracts as they stood at an instant: without rows recorded, and commitments observed, after it."""
    t = F.lit(as_of.instant)
    frames = {name: tables.table(name).filter(F.col("recorded_at") <= t) if "recorded_at" in schema_of(name).names
              else tables.table(name) for name in SCHEMAS}
    frames["delivery_schedules"] = frames["delivery_schedules"].withColumn(
        "commitments", F.filter("commitments", lambda commitment: commitment["observed_at"] <= t))
    return Extracts.from_frames(tables.spark, frames)


def risk_history(tables: Extracts, instants: Sequence[dt.datetime] = MONTH_ENDS,
                 config: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Score and band of every candidate line at each instant, and how the score moved since the one before.

    ``movement`` is ``up``, ``down`` or ``same``, or ``new`` for a line that was no candidate at the instant before.
    Rows recorded after an instant never change its result.  Each instant is scored by its own job and checkpointed,
    so plans stay small and a lost executor costs one instant at most.
    """
    parts = []
    for step, instant in enumerate(sorted(instants)):
        as_of = AsOf.of(instant)
        scored = score_candidates(known_at(tables, as_of), as_of, config).select("po_line_id", "score", "band")
        parts.append(scored.checkpoint().select(F.lit(step).alias("step"), F.lit(as_of.instant).alias("as_of"), "*"))
    line = Window.partitionBy("po_line_id").orderBy("step")
    before = F.when(F.lag("step").over(line) == F.col("step") - 1, F.lag("score").over(line))
    return reduce(DataFrame.unionByName, parts).withColumn("before", before).select(
        "as_of", "po_line_id", "score", "band",
        F.when(F.col("before").isNull(), "new").when(F.col("score") > F.col("before"), "up")
        .when(F.col("score") < F.col("before"), "down").otherwise("same").alias("movement"))
