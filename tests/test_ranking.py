"""Global ranking and exact ids in ordered folds."""

from __future__ import annotations

from pyspark.sql import functions as F

from procura.functions.fold import fold_sorted_groups
from procura.functions.ranking import global_rank


def test_every_row_is_ranked_once(spark):
    rows = spark.range(1_000_000).select("id", F.xxhash64("id").alias("key"), F.repeat(F.hex("id"), 12).alias("wide"))
    ranked = global_rank(rows, [F.col("key").asc(), F.col("id").asc()])
    got = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(got) == (1_000_000, 1_000_000, 1, 1_000_000)


class _Echo:
    def step(self, row: dict) -> list[dict]:
        return [row]


def test_folds_keep_large_ids_next_to_nulls(spark):
    rows = spark.createDataFrame([(1, 2**53 + 1), (1, None), (2, 2**62 + 1)], "k long, v long")
    got = fold_sorted_groups(rows, ["k"], ["v"], _Echo, "k long, v long").collect()
    assert sorted(map(tuple, got), key=str) == [(1, 2**53 + 1), (1, None), (2, 2**62 + 1)]
