"""The lasting history of cases, kept up to date from successive batches of commands.

Layout under a history folder (shared storage), each table written in one part per batch:

    commands/batch=<batch>/  every judged command with its outcome, and why it was refused
    events/batch=<batch>/    the events that accepted commands emit, numbered per case
    cases/batch=<batch>/     the cases that the batch touched, as they stand after it
    commits/                 one row per batch, written last

Readers see only batches with a commit row, so a failed batch leaves nothing behind, and a later
application goes on from the stored history.  A batch is judged on the stored state of its cases and
on those stored idempotency keys that it uses again; earlier commands are not replayed.  Batches
into one history must follow each other.
"""

from __future__ import annotations

import datetime as dt
import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions.columns import latest_by
from procura.functions.fold import fold_sorted_groups, split_fields
from procura.operators.ingest import append, read_or_empty
from procura.operators.lifecycle import (
    ACCEPTED,
    EDGES,
    REFUSED,
    REPLAY_SCHEMA,
    REPLAYED,
    EpisodeReplay,
    accepted,
    audit_event_log,
    needs_approval,
    replay_inputs,
)
from procura.sources.extracts import SCHEMAS

COMMANDS_SCHEMA = SCHEMAS["case_commands"] + (
    ", replay_order int, outcome string, state_before string, state_after string, key_use string, refusal_reason string")
EVENTS_SCHEMA = (
    "episode_id bigint, event_sequence int, command_id bigint, event_type string, effective_at timestamp, "
    "actor_user_id bigint, reason_code string, before_state string, after_state string, reason_text string, payload string")
CASES_SCHEMA = (
    "episode_id bigint, po_line_id bigint, site_id int, current_state string, current_owner_user_id bigint, "
    "candidate_score decimal(5,2), severity string, opened_at timestamp, closed_at timestamp, commands_judged int, "
    "events_stored int, batch_number int")
SUMMARY_SCHEMA = (
    "episode_id bigint, accepted_commands bigint, replayed_commands bigint, refused_commands bigint, new_events bigint, "
    "total_events bigint, current_state string, current_owner_user_id bigint")
COMMITS_SCHEMA = "batch string, batch_number int, committed_at timestamp, commands bigint"


def _stored(spark: SparkSession, history: str, table: str, schema: str) -> DataFrame:
    """Rows of committed batches."""
    rows = read_or_empty(spark, os.path.join(history, table), schema + ", batch string")
    commits = read_or_empty(spark, os.path.join(history, "commits"), COMMITS_SCHEMA)
    return rows.join(commits.select("batch"), "batch", "left_semi").drop("batch")


def stored_events(spark: SparkSession, history: str) -> DataFrame:
    """The append-only event history of all cases."""
    return _stored(spark, history, "events", EVENTS_SCHEMA)


def judged_commands(spark: SparkSession, history: str) -> DataFrame:
    """Every command ever judged, with its outcome; refused ones with ``refusal_reason``."""
    return _stored(spark, history, "commands", COMMANDS_SCHEMA)


def current_cases(spark: SparkSession, history: str) -> DataFrame:
    """Each case as its latest batch left it; one without an accepted opening has no state."""
    return latest_by(_stored(spark, history, "cases", CASES_SCHEMA), ["episode_id"], [F.col("batch_number")])


class ContinuedReplay(EpisodeReplay):
    """Replay that first takes up what the history holds of the case: its state, then its keys in use again."""

    def step(self, row: dict) -> list[dict]:
        if row["part"] == 0:
            self.state, self.position = row["to_state"], int(row["command_sequence"])
            return []
        if row["part"] == 1:
            self.used_keys[row["idempotency_key"]] = row["command"]
            return []
        return super().step(row)


def _refusal_reason():
    """Why a command was refused: the first control in the order in which the replay applies them."""
    state, command = F.col("state_before"), F.col("command")
    edges = F.array(*[F.lit(f"{a}>{b}") for a, b in sorted(EDGES)])
    allowed = F.when(command == "transition", F.array_contains(edges, F.concat_ws(">", state, "to_state"))).otherwise(
        (command == "suppress") & ~state.isin("closed", "suppressed"))
    return F.when(F.col("outcome") == REFUSED, (
        F.when(F.col("key_use") == "conflict", F.lit("KEY_USED_BY_OTHER_COMMAND"))
        .when((command == "open") & state.isNotNull(), F.lit("ALREADY_OPEN"))
        .when(state.isNull(), F.lit("NOT_OPENED"))
        .when(~F.coalesce(allowed, F.lit(False)), F.lit("NOT_ALLOWED_IN_STATE"))
        .when((command == "suppress") & ~F.col("suppress_ok"), F.lit("SUPPRESSION_INCOMPLETE"))
        .when(needs_approval(), F.col("approver_reason"))
        .otherwise(F.lit("NOT_ALLOWED_IN_STATE"))))


def _replayed(new: DataFrame, users: DataFrame, before: DataFrame, stored: DataFrame) -> DataFrame:
    """``new`` commands judged on top of the cases ``before`` and the ``stored`` commands."""
    inputs = replay_inputs(new, users)
    fields = ["episode_id", "command_sequence", "command_id", "command", "idempotency_key", "to_state", "approver_ok",
              "suppress_ok"]
    touched = new.select("episode_id").distinct()
    states = before.join(touched, "episode_id", "left_semi").select(
        "episode_id", F.lit(0).alias("part"), F.col("commands_judged").cast("bigint").alias("command_sequence"),
        F.col("current_state").alias("to_state"))
    keys = accepted(stored).join(
        new.select("episode_id", "idempotency_key").distinct(), ["episode_id", "idempotency_key"], "left_semi").select(
        "episode_id", F.lit(1).alias("part"), "command", "idempotency_key")
    rows = inputs.select(*fields, F.lit(2).alias("part")).unionByName(states, allowMissingColumns=True).unionByName(
        keys, allowMissingColumns=True)
    outcomes = fold_sorted_groups(
        rows, ["episode_id"], ["part", "command_sequence", "command_id"], ContinuedReplay, REPLAY_SCHEMA)
    return inputs.join(outcomes.drop("episode_id"), "command_id")


def _cases_after(judged: DataFrame, events: DataFrame, before: DataFrame, batch_number: int) -> DataFrame:
    """The cases with new commands, updated from these alone."""
    ok = F.col("outcome") == ACCEPTED
    opened, assigned = ok & (F.col("command") == "open"), ok & (F.col("command") == "assign")
    closed = ok & (F.col("command") == "transition") & (F.col("to_state") == "closed")
    opening = F.struct("po_line_id", "site_id", "candidate_score", "severity", "effective_at")
    new = judged.groupBy("episode_id").agg(
        F.max("replay_order").alias("judged"), F.max_by(F.when(ok, F.col("state_after")), F.when(ok, F.col("replay_order"))).alias("state"),
        F.max(F.when(assigned, F.struct("replay_order", "owner_user_id"))).alias("owner"),
        F.max(F.when(closed, F.col("effective_at"))).alias("closing"), F.first(F.when(opened, opening), True).alias("opening"))
    counts = events.groupBy("episode_id").agg(F.max("event_sequence").alias("events"))
    old = before.select("episode_id", F.struct(*[c for c in before.columns if c != "episode_id"]).alias("old"))
    joined = new.join(counts, "episode_id", "left").join(old, "episode_id", "left")
    return joined.select(
        "episode_id",
        F.coalesce("opening.po_line_id", "old.po_line_id").alias("po_line_id"),
        F.coalesce("opening.site_id", "old.site_id").alias("site_id"),
        F.coalesce("state", "old.current_state").alias("current_state"),
        F.when(F.col("owner").isNotNull(), F.col("owner.owner_user_id")).otherwise(
            F.col("old.current_owner_user_id")).alias("current_owner_user_id"),
        F.coalesce("opening.candidate_score", "old.candidate_score").alias("candidate_score"),
        F.coalesce("opening.severity", "old.severity").alias("severity"),
        F.coalesce("opening.effective_at", "old.opened_at").alias("opened_at"),
        F.greatest("closing", "old.closed_at").alias("closed_at"),
        F.col("judged").alias("commands_judged"),
        F.coalesce("events", "old.events_stored", F.lit(0)).alias("events_stored"),
        F.lit(batch_number).alias("batch_number"),
    )


def apply_commands(commands: DataFrame, users: DataFrame, history: str) -> DataFrame:
    """Judge those of a batch of commands that the history does not hold yet, and store what comes of them.

    A command id that was judged before is skipped, whatever its outcome was; repeated rows count once.
    Returns one row per case with new commands: how many were accepted, replayed and refused, the events
    they added, all events of the case, its state and its owner.  A repeated batch stores nothing.
    """
    spark = commands.sparkSession
    stored = judged_commands(spark, history)
    new = commands.dropDuplicates(["command_id"]).join(stored.select("command_id"), "command_id", "left_anti")
    if new.isEmpty():
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    before = current_cases(spark, history)
    number = read_or_empty(spark, os.path.join(history, "commits"), COMMITS_SCHEMA).count() + 1
    batch = f"{number}-{uuid4().hex}"

    def written(table: str, rows: DataFrame, schema: str) -> DataFrame:
        path = os.path.join(history, table, f"batch={batch}")
        append(rows, path)
        return spark.read.schema(schema).parquet(path)

    judged = _replayed(new, users, before, stored).withColumn("refusal_reason", _refusal_reason())
    fields = [field.split(" ", 1)[0] for field in split_fields(COMMANDS_SCHEMA)]
    judged = written("commands", judged.select(*fields), COMMANDS_SCHEMA)
    earlier = before.select("episode_id", F.col("events_stored").alias("_earlier"))
    events = audit_event_log(judged).join(earlier, "episode_id", "left").withColumn(
        "event_sequence", F.col("event_sequence") + F.coalesce("_earlier", F.lit(0))).drop("_earlier")
    events = written("events", events, EVENTS_SCHEMA)
    cases = written("cases", _cases_after(judged, events, before, number), CASES_SCHEMA)
    append(spark.createDataFrame([(batch, number, dt.datetime.now(dt.timezone.utc), judged.count())], COMMITS_SCHEMA),
           os.path.join(history, "commits"))
    counts = judged.groupBy("episode_id").agg(*[
        F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_commands") for outcome in (ACCEPTED, REPLAYED, REFUSED)])
    added = events.groupBy("episode_id").agg(F.count(F.lit(1)).alias("new_events"))
    return counts.join(cases, "episode_id").join(added, "episode_id", "left").select(
        "episode_id", "accepted_commands", "replayed_commands", "refused_commands",
        F.coalesce("new_events", F.lit(0)).cast("bigint").alias("new_events"),
        F.col("events_stored").cast("bigint").alias("total_events"), "current_state", "current_owner_user_id")
