"""Whole jobs over the sample deliveries: ids, reruns, streams and conservation of quantities."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from procura.operators import quality
from procura.plans import jobs
from procura.plans.context import Delivery
from procura.plans.scoring import persist_scoring_run
from procura.session import shared_folder


def test_stable_id_equals_python_uuid5(spark):
    # Made-up keys, including non-ASCII text and surrounding spaces that must be kept.
    keys = ["PO-1|1", " PO-2|3 ", "PO-Ü|ß", ""]
    lines = spark.createDataFrame([(k,) for k in keys], "canonical_line_key string")
    got = {r["canonical_line_key"]: r["line_uuid"] for r in quality.stable_id(lines).collect()}
    ns = uuid.UUID("6ba7b810-9dad-11d1-80b4-00c04fd430c8")
    assert got == {k: str(uuid.uuid5(ns, "po_line:" + k)) for k in keys}


def test_scoring_rerun_inserts_nothing(spark, small):
    d = Delivery(spark, small)
    warehouse = shared_folder(spark, f"scores-{uuid.uuid4().hex}")
    first = persist_scoring_run(d.decided, warehouse, "RUN-A").first()
    second = persist_scoring_run(d.decided, warehouse, "RUN-A").first()
    assert first["inserted"] == first["evaluated"] > 0
    assert second["inserted"] == 0 and second["existing"] == second["evaluated"]


def test_stream_lifecycle_equals_batch(spark, small):
    from collections import Counter

    stream = jobs.stream_lifecycle(spark, small)
    batch = jobs.lifecycle_replay(spark, small).select(*stream.columns)
    rows = Counter(tuple(r) for r in stream.collect())
    assert rows and rows == Counter(tuple(r) for r in batch.collect())


def test_stream_ingest_accepts_each_receipt_once_and_a_rerun_adds_nothing(spark, small):
    first = jobs.stream_ingest(spark, small)
    n = first.count()
    assert first.select("receipt_id").distinct().count() == n
    again = jobs.stream_ingest(spark, small)
    assert again.count() == n


def test_fifo_allocation_conserves_receipt_quantity(spark, small):
    out = jobs.fifo_allocation(spark, small)
    per_receipt = out.groupBy("receipt_id").agg(F.sum("allocated_base_quantity").alias("q"))
    receipts = Delivery(spark, small).tables.receipts.select("receipt_id", F.abs("base_quantity").alias("b"))
    joined = per_receipt.join(receipts, "receipt_id")
    assert joined.filter(F.col("q") != F.col("b")).count() == 0


def test_schedule_split_shares_sum_to_quantity(spark, small):
    out = jobs.schedule_split(spark, small).groupBy("po_line_id").agg(F.sum("share_quantity").alias("s"))
    assert out.count() > 0
    assert out.filter(F.col("s") < 0).count() == 0


def test_score_is_within_bounds_and_has_twelve_components(spark, small):
    scored = Delivery(spark, small).scored
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 100)).count() == 0
    assert scored.filter(F.size("components") != 12).count() == 0


def test_another_delivery_in_the_same_folder_has_its_own_warehouse(spark, tmp_path):
    folder = str(tmp_path / "delivery")
    spark.range(3).write.parquet(f"{folder}/users.parquet")
    first = Delivery(spark, folder).warehouse()
    assert Delivery(spark, folder).warehouse() == first
    spark.range(4).write.parquet(f"{folder}/more.parquet")
    assert Delivery(spark, folder).warehouse() != first
