"""Running totals per key that stay spread over many tasks when one key is hot.

A window partitioned by the key would put every row of a key into one task.  Here
the rows are range-partitioned and sorted by (key, order) instead, so a hot key
spans many partitions; each partition's piece of a key gets its local running
total, and the totals of the key's earlier pieces are added as an offset.  Only
one row per key and partition is combined to find the offsets, so no task holds
more than one partition of rows.

The sorted rows are checkpointed to the session's shared checkpoint folder before
they are numbered: the local totals and the offsets then read the same
partitions, and a lost executor re-reads them instead of re-sorting rows whose
arrival order may differ.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.session import checkpoint_dir


def spread_running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                        values: Mapping[str, Column]) -> DataFrame:
    """Adds, for each ``name: value``, the inclusive running sum of ``value`` per key in ``order``.

    ``order`` must make a total order within each key.  Rows with NULL keys form a key of their own.
    """
    if checkpoint_dir(df.sparkSession) is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for running sums")
    staged = df.select("*", *[expr.alias(f"_v_{name}") for name, expr in values.items()])
    ordered = staged.orderBy(*[F.col(k) for k in keys], *order).checkpoint()
    ordered = ordered.withColumn("_pid", F.spark_partition_id())
    piece = Window.partitionBy(*keys, "_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ordered.select("*", *[F.sum(f"_v_{name}").over(piece).alias(f"_l_{name}") for name in values])
    totals = ordered.groupBy(*keys, "_pid").agg(*[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in values])
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_pid", *[F.sum(f"_t_{name}").over(earlier).alias(f"_o_{name}") for name in values])
    same = F.col("_pid") == F.col("_p")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    joined = local.join(offsets.withColumnsRenamed({"_pid": "_p"} | {k: f"_k_{k}" for k in keys}), same)
    return joined.select(
        *df.columns,
        *[(F.col(f"_l_{name}") + F.coalesce(F.col(f"_o_{name}"), F.lit(0))).alias(name) for name in values],
    )
