"""Streaming ingestion of receipt extracts.

Each micro-batch is validated against the static order lines and schedules;
accepted receipts are appended to the target exactly once and rejected ones go to
a quarantine with a reason.  A batch's rows are written under its own attempt
folder and become visible when the batch's commit row is appended, so a batch
replayed after a failure, or a re-delivered file, adds nothing.

Accepted receipts are stored by posting month.  Copies of a receipt are equal in all
fields, so a batch is compared with the months it holds, not with the whole target.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.config import AsOf
from procura.operators.ingest import append, read_or_empty
from procura.operators.quality import ALLOCATION_BUCKETS, TRANSACTION_TYPES
from procura.sources.extracts import schema_of
from procura.streaming import BATCH_BYTES

ACCEPTED_SCHEMA = (
    "receipt_id bigint, po_line_id bigint, transaction_type string, base_quantity decimal(18,4), "
    "posted_at timestamp, allocation_count int"
)
REJECTED_SCHEMA = ACCEPTED_SCHEMA + ", reason string"
TARGET = "receipts_by_month"
STORED_SCHEMA = ACCEPTED_SCHEMA + ", posted_month date"
COMMIT_SCHEMA = "batch_id bigint, attempt string"


def receipt_verdicts(batch: DataFrame, line_ids: DataFrame, schedule_ids: DataFrame, as_of: AsOf) -> DataFrame:
    """Each distinct receipt of a batch with ``reason`` (NULL when accepted)."""
    receipts = batch.dropDuplicates(["receipt_id"])
    allocs = receipts.select("receipt_id", F.explode("allocations").alias("a")).select(
        "receipt_id", "a.allocation_bucket", "a.delivery_schedule_id")
    known = schedule_ids.select(F.col("schedule_id").alias("delivery_schedule_id"), F.lit(True).alias("_known"))
    bad_alloc = (
        allocs.join(known, "delivery_schedule_id", "left")
        .filter(
            ((F.col("allocation_bucket") == "schedule") & F.col("_known").isNull())
            | ((F.col("allocation_bucket") == "line_residual") & F.col("delivery_schedule_id").isNotNull())
            | ~F.col("allocation_bucket").isin(*ALLOCATION_BUCKETS)
            | F.col("allocation_bucket").isNull()
        )
        .select("receipt_id").distinct().withColumn("_bad_alloc", F.lit(True))
    )
    lines = line_ids.select("po_line_id").distinct().withColumn("_line", F.lit(True))
    total = F.aggregate("allocations", F.lit(0).cast("decimal(28,4)"),
                        lambda acc, a: (acc + F.coalesce(a["allocated_base_quantity"], F.lit(0))).cast("decimal(28,4)"))
    j = receipts.join(lines, "po_line_id", "left").join(bad_alloc, "receipt_id", "left")
    reason = (
        F.when(F.col("_line").isNull(), F.lit("UNKNOWN_LINE"))
        .when(~F.coalesce(F.col("transaction_type").isin(*TRANSACTION_TYPES), F.lit(False)), F.lit("INVALID_TYPE"))
        .when(F.col("posted_at") > F.lit(as_of.instant), F.lit("POSTED_AFTER_AS_OF"))
        .when(F.col("base_quantity").isNull() | (total != F.abs(F.col("base_quantity"))),
              F.lit("RECEIPT_ALLOCATION_MISMATCH"))
        .when(F.col("_bad_alloc").isNotNull(), F.lit("ALLOCATION_SCHEDULE_MISMATCH"))
    )
    return j.select(
        "receipt_id", "po_line_id", "transaction_type", "base_quantity", "posted_at",
        F.size("allocations").cast("int").alias("allocation_count"), reason.alias("reason"),
    )


def committed(spark: SparkSession, target: str, schema: str, table: str = "rows") -> DataFrame:
    """Rows of committed batch attempts only, from ``rows`` or ``rejected``."""
    commits = read_or_empty(spark, os.path.join(target, "_commits"), COMMIT_SCHEMA)
    rows = read_or_empty(spark, os.path.join(target, table), schema + ", attempt string")
    return rows.join(commits.select("attempt"), "attempt", "left_semi").drop("attempt")


def new_receipts(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Accepted receipts that are not ``stored`` yet, with their ``posted_month``."""
    dated = accepted.withColumn("posted_month", F.trunc("posted_at", "month"))
    months = [r.posted_month for r in dated.select("posted_month").distinct().collect()]
    return dated.join(stored.filter(F.col("posted_month").isin(months)).select("receipt_id"), "receipt_id", "left_anti")


def start_receipt_stream(spark: SparkSession, source: str, lines: DataFrame, schedules: DataFrame,
                         warehouse: str, as_of: AsOf, max_bytes_per_trigger: int = BATCH_BYTES):
    """Start the stream over receipt files at ``source`` (a file, folder or glob); returns the query.

    A batch takes files up to ``max_bytes_per_trigger``, one at least.
    """
    target = os.path.join(warehouse, TARGET)
    line_ids = lines.select("po_line_id")
    schedule_ids = schedules.select("schedule_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        commits = read_or_empty(spark, os.path.join(target, "_commits"), COMMIT_SCHEMA)
        if commits.filter(F.col("batch_id") == batch_id).limit(1).count() > 0:
            return
        attempt = f"{batch_id}-{uuid.uuid4().hex}"
        verdicts = receipt_verdicts(batch, line_ids, schedule_ids, as_of).persist()
        fresh = new_receipts(verdicts.filter(F.col("reason").isNull()).drop("reason"),
                             committed(spark, target, STORED_SCHEMA))
        append(fresh.withColumn("attempt", F.lit(attempt)), os.path.join(target, "rows"), ["posted_month"])
        append(verdicts.filter(F.col("reason").isNotNull()).withColumn("attempt", F.lit(attempt)),
               os.path.join(target, "rejected"))
        append(spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA), os.path.join(target, "_commits"))
        verdicts.unpersist()

    stream = (
        spark.readStream.schema(schema_of("receipt_transactions"))
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(source)
    )
    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(warehouse, "_stream_checkpoints", TARGET))
        .trigger(availableNow=True)
        .start()
    )


def rejected_receipts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Receipts that the stream refused, each once, with the ``reason``."""
    return committed(spark, os.path.join(warehouse, TARGET), REJECTED_SCHEMA, "rejected")


def ingest_receipt_stream(spark: SparkSession, source: str, lines: DataFrame, schedules: DataFrame,
                          warehouse: str, as_of: AsOf) -> DataFrame:
    """Run the receipt stream over everything available and return all accepted receipts so far."""
    query = start_receipt_stream(spark, source, lines, schedules, warehouse, as_of)
    query.awaitTermination()
    return committed(spark, os.path.join(warehouse, TARGET), ACCEPTED_SCHEMA)
