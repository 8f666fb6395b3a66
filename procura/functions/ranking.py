"""Ranking over a whole DataFrame without funnelling it through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` (which must be a total order).

    A range-partitioned sort spreads the rows over many tasks and its result is checkpointed to the
    session's shared folder.  Counting and numbering then read the same partitions: a second sort could
    cut them elsewhere and lose rows.  A row's number is its partition's offset plus its index within
    the partition; only the per-partition counts are combined in one place.
    """
    if checkpoint_dir(df.sparkSession) is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder to rank rows")
    ordered = df.orderBy(*order).checkpoint().withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", _ROW_BITS)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    ranked = ordered.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1).cast("int")
    )
    return ranked.drop("_mid", "_pid", "_idx", "_off")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k; each task keeps only its own best k."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
