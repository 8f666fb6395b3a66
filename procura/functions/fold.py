"""Ordered per-key folds for rules whose outcome depends on every earlier row of the key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Protocol

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class KeyFold(Protocol):
    """State carried through one key's rows; a new instance starts each key."""

    def step(self, row: dict) -> Iterable[dict]:
        """Consume the next row of the key and return the output rows it produces."""


def fold_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence["str | Column"],
    new_fold: Callable[[], KeyFold],
    schema: str,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Apply a fresh ``new_fold()`` to each key's rows in ``order``.

    Rows are hash-partitioned by ``keys`` and sorted within each partition, then
    streamed through the Python worker in Arrow batches.  A key's rows are never
    gathered into one in-memory group: the fold sees them one at a time and holds
    only its own running state, so long histories stream through in order.
    """
    out_columns = [f.split(" ", 1)[0] for f in split_fields(schema)]
    key_names = list(keys)
    # Partitioned on a hash of the keys rather than the keys themselves: no input can claim that
    # distribution already, so the shuffle is always planned.  A plain repartition by the keys may
    # be dropped when the input (say, a union of two inputs each hash-partitioned by the keys) looks
    # partitioned already, and adaptive execution can later read one side without its shuffle
    # partitioning, which would split a key across tasks.
    sorted_rows = df.repartition(F.xxhash64(*keys)).sortWithinPartitions(*keys, *order)
    # pandas holds a bigint column with NULLs as floats, which are exact only up to 2^53; decimals stay exact.
    whole = {name for name, kind in df.dtypes if kind == "bigint"}
    sorted_rows = sorted_rows.select(*[
        F.col(name).cast("decimal(20,0)").alias(name) if name in whole else F.col(name) for name in df.columns])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[dict] = []
        current = None
        state: KeyFold | None = None
        for batch in batches:
            for raw in batch.to_dict("records"):
                row = {k: (None if _missing(v) else int(v) if k in whole else v) for k, v in raw.items()}
                key = tuple(row[k] for k in key_names)
                if state is None or key != current:
                    current, state = key, new_fold()
                out.extend(state.step(row))
                if len(out) >= batch_rows:
                    yield pd.DataFrame(out, columns=out_columns, dtype=object)
                    out = []
        if out:
            yield pd.DataFrame(out, columns=out_columns, dtype=object)

    return sorted_rows.mapInPandas(run, schema)


def _missing(value: object) -> bool:
    """NULL as pandas shows it: None, NaN (nullable integers arrive as floats), NaT or NA."""
    if value is None or value is pd.NaT or value is pd.NA:
        return True
    return isinstance(value, float) and math.isnan(value)


def split_fields(schema: str) -> list[str]:
    """Split a DDL field list on its top-level commas."""
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(schema):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            fields.append(schema[start:i].strip())
            start = i + 1
    fields.append(schema[start:].strip())
    return fields
