"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, ANSI semantics, adaptive execution.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Skip capturing a Python call site for every DataFrame call; plans with many expressions build faster.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Rows that one task of a session for many rows sorts or joins.
ROWS_PER_TASK = 200_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "procura") -> SparkSession:
    """A session for local runs and tests; on a cluster, use the cluster's own session."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def session_for_rows(spark: SparkSession, rows: int) -> SparkSession:
    """A session with the settings of ``spark``, but with so many tasks that each holds a bounded part of ``rows``.

    Narrow rows shrink twenty-fold and more when shuffled, so Spark's usual sizes let a task's memory grow with the input.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own.conf.set("spark.sql.shuffle.partitions", max(shuffled, rows // ROWS_PER_TASK + 1))
    own.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    own.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    return own


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def shared_folder(spark: SparkSession, name: str) -> str:
    """A sub-folder of the checkpoint folder, for tables a job writes.

    Raises when the session names no checkpoint folder: written tables must live
    in storage every executor sees.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return os.path.join(base, name)


def lasting_folder(spark: SparkSession, name: str) -> str:
    """A sub-folder of the configured checkpoint folder that later applications find again.

    Spark gives each application a checkpoint folder of its own inside the configured one.
    """
    return os.path.join(os.path.dirname(shared_folder(spark, "").rstrip("/")), name)
