"""The as-of instant is the same whatever zone the Python process runs in."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from procura.config import AsOf


@pytest.mark.parametrize("zone", ["UTC", "Australia/Brisbane"])
def test_instant_does_not_follow_the_process_zone(spark, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        micros = spark.range(1).select(F.unix_micros(F.lit(AsOf.of(None).instant))).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert micros == 1_782_806_400_000_000  # 2026-06-30 08:00 UTC
