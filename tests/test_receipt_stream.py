"""The receipt stream shows accepted and refused receipts once, whatever attempts failed before."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from procura.config import AsOf
from procura.sources.extracts import Extracts
from procura.streaming import receipts


def test_a_retried_batch_repeats_neither_accepted_nor_refused_receipts(spark, small, tmp_path, monkeypatch):
    tables, warehouse = Extracts(spark, small), str(tmp_path)
    source = os.path.join(small, "receipt_transactions*.parquet")
    real = receipts.append

    def fail_at_commit(df, path, partition_by=()):
        if path.endswith("_commits"):
            raise OSError("made-up storage fault")
        real(df, path, partition_by)

    def run():
        return receipts.ingest_receipt_stream(
            spark, source, tables.po_line_versions, tables.delivery_schedules, warehouse, AsOf.of(None))

    monkeypatch.setattr(receipts, "append", fail_at_commit)
    with pytest.raises(Exception, match="made-up storage fault"):
        run()
    monkeypatch.setattr(receipts, "append", real)
    accepted, refused = run(), receipts.rejected_receipts(spark, warehouse)
    ids = [r[0] for r in accepted.select("receipt_id").union(refused.select("receipt_id")).collect()]
    assert len(ids) == len(set(ids)) == tables.receipt_transactions.select("receipt_id").distinct().count()
    assert refused.where("reason is null").count() == 0 and refused.count() > 0


def test_a_batch_is_compared_with_its_own_months_only(spark, tmp_path):
    def accepted(*rows):
        return spark.createDataFrame([(i, dt.datetime(2026, month, 1, 12)) for i, month in rows],
                                     "receipt_id long, posted_at timestamp")

    path = str(tmp_path / "rows")
    stored = spark.createDataFrame([], "receipt_id long, posted_at timestamp, posted_month date")
    receipts.append(receipts.new_receipts(accepted((1, 1), (2, 2), (3, 3)), stored), path, ["posted_month"])
    stored = spark.read.schema(stored.schema).parquet(path)
    fresh = receipts.new_receipts(accepted((1, 1), (4, 1), (3, 3)), stored)
    assert [r.receipt_id for r in fresh.collect()] == [4]
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert "posted_month" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]


def test_many_small_files_make_one_batch(spark, small, tmp_path):
    tables, source = Extracts(spark, small), str(tmp_path / "receipts")
    tables.receipt_transactions.repartition(3).write.parquet(source)
    accepted = receipts.ingest_receipt_stream(
        spark, source, tables.po_line_versions, tables.delivery_schedules, str(tmp_path), AsOf.of(None))
    assert accepted.count() == accepted.select("receipt_id").distinct().count() > 0
    assert spark.read.parquet(str(tmp_path / receipts.TARGET / "_commits")).count() == 1
