"""Ordered per-key folds see every row of a key in one sequence, whatever the input's partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from procura.functions.fold import fold_sorted_groups


class Positions:
    """Numbers the rows of one key as the fold sees them."""

    def __init__(self):
        self.seen = 0

    def step(self, row: dict) -> list[dict]:
        self.seen += 1
        return [{"k": row["k"], "t": row["t"], "position": self.seen}]


def test_fold_over_a_union_of_key_partitioned_inputs(spark):
    # Each side is partitioned by k already when planned, so a repartition by k alone may look
    # redundant to the planner.
    left = spark.range(0, 4000).select((F.col("id") % 37).alias("k"), F.col("id").alias("t")).repartition("k")
    # An aggregate that looks large when planned but is small when run: adaptive execution turns the
    # planned shuffle join into a broadcast join that reads the other side without its partitioning.
    small = spark.range(0, 3_700_000).groupBy((F.col("id") % 37).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    right = spark.range(4000, 6000).select((F.col("id") % 37).alias("k"), F.col("id").alias("t")) \
        .join(small, "k", "left_semi")
    out = fold_sorted_groups(left.unionByName(right), ["k"], ["t"], Positions, "k bigint, t bigint, position int")
    rows = out.collect()
    by_key: dict[int, list] = {}
    for r in rows:
        by_key.setdefault(r["k"], []).append((r["t"], r["position"]))
    assert len(rows) == 6000 and len(by_key) == 37
    for k, seen in by_key.items():
        ordered = sorted(seen)
        assert [p for _, p in ordered] == list(range(1, len(ordered) + 1)), k
