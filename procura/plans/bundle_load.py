"""Loading a CSV bundle into the warehouse, behind a check of its files against its manifest."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.operators.ingest import RUNS_SCHEMA, append, ledger_path, load_delivery, new_attempt_id
from procura.sources.csv_bundle import dataset_verdicts, parse_extract, verify_bundle
from procura.sources.extracts import EVALUATION_ONLY, SCHEMAS

VERDICTS_SCHEMA = (
    "dataset_name string, declared_records bigint, actual_records bigint, codes array<string>, blocking boolean")


def load_bundle(spark: SparkSession, folder: str, warehouse: str, reference: str) -> DataFrame:
    """Verify the bundle in ``folder`` and load it only if nothing blocks it; returns the verdict on each dataset.

    The verdicts and the findings per file are kept in the warehouse's ledger under the run that made them.  A
    blocked bundle is recorded as a run with status ``blocked`` and leaves no rows.  A bundle without a manifest is
    blocked as a whole.
    """
    started = dt.datetime.now(dt.timezone.utc)
    run_id = new_attempt_id(reference)
    path = os.path.join(ledger_path(warehouse, "bundle_findings"), f"run_id={run_id}")
    append(verify_bundle(spark, folder), path)
    findings = spark.read.schema("dataset string, file_name string, code string, detail string").parquet(path)
    if findings.filter(F.col("code") == "MISSING_CONTROL_FILE").isEmpty():
        verdicts = dataset_verdicts(spark, folder, findings)
    else:
        verdicts = findings.select(
            F.explode(F.array(*[F.lit(name) for name in SCHEMAS])).alias("dataset_name"),
            F.lit(None).cast("bigint").alias("declared_records"), F.lit(None).cast("bigint").alias("actual_records"),
            F.array("code").alias("codes"), F.lit(True).alias("blocking"))
    path = os.path.join(ledger_path(warehouse, "bundle_verdicts"), f"run_id={run_id}")
    append(verdicts, path)
    verdicts = spark.read.schema(VERDICTS_SCHEMA).parquet(path)
    if verdicts.filter("blocking").isEmpty():
        delivered = {row["dataset_name"] for row in verdicts.select("dataset_name").collect()} - set(EVALUATION_ONLY)
        frames = {name: parse_extract(spark, folder, name)[0] for name in SCHEMAS if name in delivered}
        load_delivery(spark, frames, warehouse, reference)
    else:
        append(spark.createDataFrame(
            [(run_id, "load", reference, None, started, dt.datetime.now(dt.timezone.utc), "blocked",
              "bundle_verification_failed", 0, 0, 0, 0)], RUNS_SCHEMA), ledger_path(warehouse, "runs"))
    return verdicts
