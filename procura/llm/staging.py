"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from procura.session import shared_folder

BATCH_BYTES = "8m"  # a Python worker holds several copies of a batch, and its results


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the session's checkpoint folder and return the written rows.

    Later steps then read the same rows instead of recomputing them, also after an executor is
    lost, and the planner knows the table's real size.
    """
    path = f"{shared_folder(df.sparkSession, 'corpus')}/{name}-{uuid4().hex}"
    conf, setting = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    before = conf.get(setting)
    conf.set(setting, BATCH_BYTES)
    try:
        df.write.parquet(path)
    finally:
        conf.set(setting, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
