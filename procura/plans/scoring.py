"""Persisting scoring runs: an evaluation row per candidate and twelve contribution rows each.

Rows of an attempt are written to their own partitions first and become visible
only when the attempt's commit row is appended to the scoring ledger, so a failed
attempt leaves nothing readable.  A rerun under the same run reference stores only
candidates not already committed for it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.operators.ingest import RUNS_SCHEMA, append, ledger_path, new_attempt_id, read_or_empty

COMMITS_SCHEMA = (
    "attempt_id string, run_reference string, committed_at timestamp, evaluated bigint, inserted bigint"
)
EVALUATION_COLUMNS = [
    "po_line_id", "site_id", "supplier_id", "product_id", "score", "band", "confidence", "missing_signal_count",
    "opening_basis", "disposition", "linked_episode_id", "residual_quantity", "residual_value_aud",
    "input_fingerprint",
]


def committed_evaluations(spark, warehouse: str, run_reference: str) -> DataFrame:
    commits = read_or_empty(spark, ledger_path(warehouse, "score_commits"), COMMITS_SCHEMA).filter(
        F.col("run_reference") == run_reference)
    evals = read_or_empty(spark, os.path.join(warehouse, "scores", "evaluations"),
                          "po_line_id bigint, site_id int, attempt_id string")
    return evals.join(commits.select("attempt_id"), "attempt_id", "left_semi")


def persist_scoring_run(decided: DataFrame, warehouse: str, run_reference: str) -> DataFrame:
    """Store the run's evaluations and contributions; returns evaluated, inserted and existing counts."""
    spark = decided.sparkSession
    started = dt.datetime.now(dt.timezone.utc)
    attempt_id = new_attempt_id(run_reference)

    stored = committed_evaluations(spark, warehouse, run_reference).select("po_line_id", "site_id")
    rows = decided.select(*EVALUATION_COLUMNS, "components").persist()
    new = rows.join(stored, ["po_line_id", "site_id"], "left_anti").withColumn("attempt_id", F.lit(attempt_id))
    append(new.drop("components").withColumn("run_reference", F.lit(run_reference)),
           os.path.join(warehouse, "scores", "evaluations"), ["attempt_id"])
    append(new.select("attempt_id", "po_line_id", "site_id", F.inline_outer("components")),
           os.path.join(warehouse, "scores", "contributions"), ["attempt_id"])

    written = spark.read.parquet(os.path.join(warehouse, "scores", "evaluations")).filter(
        F.col("attempt_id") == attempt_id)
    evaluated = rows.count()
    inserted = written.count()
    finished = dt.datetime.now(dt.timezone.utc)
    append(spark.createDataFrame([(attempt_id, run_reference, finished, evaluated, inserted)], COMMITS_SCHEMA),
           ledger_path(warehouse, "score_commits"))
    append(spark.createDataFrame(
        [(attempt_id, "score", run_reference, None, started, finished, "succeeded", None, evaluated, 0,
          inserted, inserted)], RUNS_SCHEMA), ledger_path(warehouse, "runs"))
    rows.unpersist()
    result = read_or_empty(spark, ledger_path(warehouse, "score_commits"), COMMITS_SCHEMA).filter(
        F.col("attempt_id") == attempt_id)
    return result.select(
        "run_reference", "evaluated", "inserted", (F.col("evaluated") - F.col("inserted")).alias("existing"))
