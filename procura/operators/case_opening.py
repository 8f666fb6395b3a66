"""Opening cases for the order lines that scoring finds at risk, on top of the lasting case history."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.config import AsOf
from procura.operators.case_history import apply_commands, current_cases
from procura.operators.ingest import append
from procura.sources.extracts import SCHEMAS

OPENED, LINKED = "opened-new-episode", "linked-existing-active-episode"


def opening_outcomes(decided: DataFrame, episodes: DataFrame) -> DataFrame:
    """What becomes of each scored line that has, or should have, a case.

    ``decided`` has the scored lines with their opening decision, ``episodes`` the openings so far with the
    number of each line's cases (``episode_sequence``).
    """
    last = episodes.groupBy("po_line_id", "site_id").agg(F.max("episode_sequence").alias("last"))
    linked = F.col("disposition") == LINKED
    return decided.filter(F.col("disposition").isin(LINKED, "opening-eligible-no-workflow")).join(
        last, ["po_line_id", "site_id"], "left").select(
        "po_line_id", "site_id", F.when(linked, F.lit(LINKED)).otherwise(F.lit(OPENED)).alias("outcome"),
        F.when(~linked, F.coalesce("last", F.lit(0)) + 1).cast("int").alias("episode_sequence"),
        "linked_episode_id", "score", F.col("band").alias("severity"), "opening_basis")


def open_cases(outcomes: DataFrame, users: DataFrame, history: str, as_of: AsOf) -> DataFrame:
    """Open a case in the history for every line of ``outcomes`` without one, and record where each line stands.

    A line and site with a case that is not closed never gets a second one, so a repeated run opens none.  Cases
    opened here have negative ids, which those that users open never have.  Returns the record: ``po_line_id``,
    ``site_id``, ``outcome``, ``episode_id``, ``score`` and ``opening_basis``.
    """
    spark = outcomes.sparkSession
    unclosed = current_cases(spark, history).filter("current_state is not null and current_state <> 'closed'")
    place = ["po_line_id", "site_id"]
    number = -F.shiftrightunsigned(F.xxhash64(*place, "episode_sequence"), 1) - 1
    new = outcomes.filter(F.col("outcome") == OPENED).join(unclosed.select(*place).distinct(), place, "left_anti")
    commands = new.select(
        number.alias("command_id"), number.alias("episode_id"), F.lit(1).cast("bigint").alias("command_sequence"),
        F.lit("open").alias("command"), F.concat_ws(":", F.lit("opened"), *place, "episode_sequence").alias("idempotency_key"),
        F.lit(as_of.instant).alias("effective_at"), *place, F.col("score").alias("candidate_score"), "severity",
        F.col("opening_basis").alias("reason_code"))
    empty = spark.createDataFrame([], SCHEMAS["case_commands"])
    apply_commands(empty.unionByName(commands, allowMissingColumns=True), users, history)

    held = current_cases(spark, history).filter("current_state is not null and current_state <> 'closed'").groupBy(
        *place).agg(F.max_by("episode_id", "opened_at").alias("episode_id"))
    record = outcomes.join(held, place, "left").select(
        *place, "outcome", F.coalesce("linked_episode_id", "episode_id").alias("episode_id"), "score", "opening_basis")
    path = os.path.join(history, "openings", f"run={uuid4().hex}")
    append(record, path)
    return spark.read.schema(record.schema).parquet(path)

