"""Scored lines get one case each, however often the job runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from procura.config import AsOf
from procura.operators.case_history import apply_commands, current_cases, stored_events
from procura.operators.case_opening import LINKED, OPENED, open_cases, opening_outcomes
from procura.sources.extracts import SCHEMAS

DECIDED = ("po_line_id bigint, site_id int, score decimal(5,2), band string, opening_basis string, disposition string, "
           "linked_episode_id bigint")


def test_each_line_gets_one_case(spark, tmp_path):
    as_of, history = AsOf.of(None), str(tmp_path / "history")
    users = spark.createDataFrame([], SCHEMAS["users"])
    decided = spark.createDataFrame([
        (1, 1, 60, "high", "OPEN_SCORE", "opening-eligible-no-workflow", None),
        (2, 1, 55, "high", "OPEN_SCORE", "opening-eligible-no-workflow", None),
        (3, 2, 70, "critical", "OPEN_SCORE", LINKED, 30),
        (4, 2, 5, "monitor", None, "below-opening-threshold", None),
    ], DECIDED.replace("decimal(5,2)", "int")).withColumn("score", F.col("score").cast("decimal(5,2)"))
    episodes = spark.createDataFrame([(2, 1, 1), (2, 1, 2), (2, 1, None)], "po_line_id bigint, site_id int, episode_sequence int")
    # The users' own case of line 3, as their command opened it.
    opened = spark.createDataFrame(
        [(300, 30, 1, "open", dt.datetime(2026, 1, 1), 3, 2)],
        "command_id bigint, episode_id bigint, command_sequence bigint, command string, effective_at timestamp, "
        "po_line_id bigint, site_id int")
    commands = spark.createDataFrame([], SCHEMAS["case_commands"]).unionByName(opened, allowMissingColumns=True)
    apply_commands(commands, users, history)

    outcomes = opening_outcomes(decided, episodes)
    fields = ["po_line_id", "outcome", "episode_sequence", "linked_episode_id"]
    assert sorted(map(tuple, outcomes.select(*fields).collect())) == [
        (1, OPENED, 1, None), (2, OPENED, 3, None), (3, LINKED, None, 30)]
    first = {r.po_line_id: r.episode_id for r in open_cases(outcomes, users, history, as_of).collect()}
    assert first[3] == 30 and first[1] < 0 and first[2] < 0 and first[1] != first[2]
    again = {r.po_line_id: r.episode_id for r in open_cases(outcomes, users, history, as_of).collect()}
    assert again == first
    cases = current_cases(spark, history).select("po_line_id", "current_state", "severity").collect()
    assert sorted(map(tuple, cases)) == [(1, "open", "high"), (2, "open", "high"), (3, "open", None)]
    assert stored_events(spark, history).filter("event_type = 'episode_opened'").count() == 3
