"""Streaming replay of case commands with episode state kept between micro-batches.

The state machine is the one of the batch replay; per episode the stream keeps the
current state, the last applied position, the idempotency keys used and the command
ids seen.  Keys and ids are entries of their own in the state store, so a batch reads
and writes only those its commands name, however long an episode has become.  State
never expires: cases and their keys live on.
A command arriving after a later-sequenced one of its episode was applied is
refused; a repeated command id produces nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from procura.operators.ingest import append, read_or_empty
from procura.operators.lifecycle import REFUSED, EpisodeReplay, replay_inputs
from procura.sources.extracts import schema_of
from procura.streaming import BATCH_BYTES

OUTPUT_SCHEMA = "episode_id bigint, command_id bigint, outcome string, state_before string, state_after string"
COMMIT_SCHEMA = "batch_id bigint, attempt string"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
KEYED_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class UsedKeys:
    """An episode's idempotency keys and the command each was used for, read from the state store one by one."""

    def __init__(self, entries) -> None:
        self.entries = entries

    def __contains__(self, key: str) -> bool:
        return self.entries.containsKey((key,))

    def __getitem__(self, key: str) -> str:
        return self.entries.getValue((key,))[0]

    def __setitem__(self, key: str, command: str) -> None:
        self.entries.updateValue((key,), (command,))


class EpisodeStream(StatefulProcessor):
    """Applies an episode's new commands in order to what earlier batches left."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.progress = handle.getValueState("progress", "state string, last_sequence bigint, last_command bigint")
        self.keys = handle.getMapState("keys", "idempotency_key string", "command string")
        self.seen = handle.getMapState("seen", "command_id bigint", "command_sequence bigint")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        state, *last = self.progress.get() if self.progress.exists() else (None, None, None)
        replay, last = EpisodeReplay(state, UsedKeys(self.keys)), None if last[0] is None else tuple(last)
        for row in sorted(rows, key=lambda r: (r.command_sequence, r.command_id)):
            if self.seen.containsKey((row.command_id,)):
                continue
            self.seen.updateValue((row.command_id,), (row.command_sequence,))
            position = (row.command_sequence, row.command_id)
            if last is not None and position < last:
                yield Row(episode_id=row.episode_id, command_id=row.command_id, outcome=REFUSED,
                          state_before=replay.state, state_after=replay.state)
                continue
            last, result = position, replay.step(row.asDict())[0]
            yield Row(**{c: result[c] for c in ("episode_id", "command_id", "outcome", "state_before", "state_after")})
        self.progress.update((replay.state, *(last or (None, None))))

    def close(self) -> None:
        pass


def replay_stream(commands: DataFrame, users: DataFrame) -> DataFrame:
    """The streaming replay over a stream of case commands (users static)."""
    inputs = replay_inputs(commands, users).select(
        "episode_id", "command_sequence", "command_id", "command", "idempotency_key", "to_state",
        "approver_ok", "suppress_ok",
    )
    return inputs.groupBy("episode_id").transformWithState(
        EpisodeStream(), StructType.fromDDL(OUTPUT_SCHEMA), "append", "none")


def committed_outcomes(spark: SparkSession, target: str) -> DataFrame:
    commits = read_or_empty(spark, os.path.join(target, "_commits"), COMMIT_SCHEMA)
    rows = read_or_empty(spark, os.path.join(target, "rows"), OUTPUT_SCHEMA + ", attempt string")
    return rows.join(commits.select("attempt"), "attempt", "left_semi").drop("attempt")


def run_command_stream(spark: SparkSession, source: str, users: DataFrame, warehouse: str,
                       max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Run the stream over the command files at ``source`` to completion; returns all outcomes so far.

    A batch takes files up to ``max_bytes_per_trigger``, one at least.
    """
    target = os.path.join(warehouse, "stream_cases")

    def handle(batch: DataFrame, batch_id: int) -> None:
        commits = read_or_empty(spark, os.path.join(target, "_commits"), COMMIT_SCHEMA)
        if commits.filter(F.col("batch_id") == batch_id).limit(1).count() > 0:
            return
        attempt = f"{batch_id}-{uuid.uuid4().hex}"
        append(batch.withColumn("attempt", F.lit(attempt)), os.path.join(target, "rows"))
        append(spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA), os.path.join(target, "_commits"))

    stream = (
        spark.readStream.schema(schema_of("case_commands"))
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(source)
    )
    writer = (
        replay_stream(stream, users).writeStream.outputMode("append").foreachBatch(handle)
        .option("checkpointLocation", os.path.join(warehouse, "_stream_checkpoints", "cases"))
        .trigger(availableNow=True)
    )
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, KEYED_STATE_STORE)
    try:
        query = writer.start()  # keeps the settings it starts with
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    return committed_outcomes(spark, target)
