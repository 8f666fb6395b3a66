"""The stream of case commands goes on from stored state in later runs."""

from __future__ import annotations

import datetime as dt

from procura.sources.extracts import schema_of
from procura.streaming.commands import STATE_STORE, run_command_stream

NOON = dt.datetime(2026, 5, 4, 12, tzinfo=dt.timezone.utc)


def test_later_runs_resume_without_repeats(spark, tmp_path):
    source, warehouse = str(tmp_path / "commands"), str(tmp_path / "warehouse")
    users = spark.createDataFrame([], schema_of("users"))
    schema = schema_of("case_commands")

    def deliver(*commands):
        fields = ("command_id", "command_sequence", "command", "idempotency_key", "to_state")
        records = [dict(zip(fields, c), episode_id=1, effective_at=NOON) for c in commands]
        spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in records], schema).coalesce(1).write.mode(
            "append").parquet(source)
        rows = run_command_stream(spark, source, users, warehouse).collect()
        assert len(rows) == len({r.command_id for r in rows})
        return {r.command_id: (r.outcome, r.state_before, r.state_after) for r in rows}

    before = spark.conf.get(STATE_STORE)
    first = deliver((12, 3, "assign", "b", None), (10, 1, "open", "a", None), (10, 1, "open", "a", None))
    assert first == {10: ("accepted", None, "open"), 12: ("accepted", "open", "assigned")}
    second = deliver(
        (10, 1, "open", "a", None),  # delivered again
        (11, 2, "assign", "c", None),  # too late: a later command was applied
        (13, 4, "assign", "b", None),  # a key used for the same command
        (14, 5, "transition", "b", "investigating"),  # and for another one
        (15, 6, "transition", None, "investigating"),
    )
    assert second == first | {
        11: ("refused", "assigned", "assigned"), 13: ("replayed", "assigned", "assigned"),
        14: ("refused", "assigned", "assigned"), 15: ("accepted", "assigned", "investigating"),
    }
    assert deliver((15, 6, "transition", None, "investigating")) == second
    assert spark.conf.get(STATE_STORE) == before


def test_many_small_files_make_one_batch(spark, tmp_path):
    source, warehouse = str(tmp_path / "commands"), str(tmp_path / "warehouse")
    schema = schema_of("case_commands")
    for i in range(3):
        command = {"command_id": i, "command_sequence": i, "episode_id": i, "command": "open", "effective_at": NOON}
        spark.createDataFrame([tuple(map(command.get, schema.names))], schema).coalesce(1).write.mode("append").parquet(source)
    assert run_command_stream(spark, source, spark.createDataFrame([], schema_of("users")), warehouse).count() == 3
    assert spark.read.parquet(f"{warehouse}/stream_cases/_commits").count() == 1
