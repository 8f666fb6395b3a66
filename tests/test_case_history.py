"""A history kept from successive batches equals one replay of all commands."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from procura.operators import lifecycle
from procura.operators.case_history import apply_commands, current_cases, judged_commands, stored_events
from procura.sources.extracts import Extracts


def test_batches_build_the_history_of_one_replay(spark, odd, tmp_path):
    tables, history = Extracts(spark, odd), str(tmp_path / "history")
    commands = tables.case_commands
    totals = []
    for part in (commands.filter("command_sequence <= 3"), commands.filter("command_sequence <= 6"), commands, commands):
        totals.append(apply_commands(part, tables.users, history).agg(
            F.count("*"), F.sum(F.expr("accepted_commands + replayed_commands + refused_commands"))).first())
    assert totals[3][0] == 0 and totals[0][0] > 0
    assert sum(t[1] or 0 for t in totals) == tables.commands.count()
    assert len(os.listdir(os.path.join(history, "commits"))) > 0

    replayed = lifecycle.lifecycle_replay(tables.commands, tables.users)
    fields = ["command_id", "outcome", "state_before", "state_after", "key_use", "replay_order"]
    stored = judged_commands(spark, history)
    assert sorted(stored.select(*fields).collect(), key=str) == sorted(replayed.select(*fields).collect(), key=str)
    assert stored.filter("(outcome = 'refused') <> (refusal_reason is not null)").count() == 0
    events = lifecycle.audit_event_log(replayed)
    assert sorted(stored_events(spark, history).select(events.columns).collect(), key=str) == sorted(events.collect(), key=str)
    wanted = lifecycle.episode_projection(replayed)
    cases = current_cases(spark, history).filter("current_state is not null").select(wanted.columns)
    assert sorted(cases.collect(), key=str) == sorted(wanted.collect(), key=str)
