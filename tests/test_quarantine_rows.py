"""Rows named for quarantine by the duplicate-key check, against a count in Python."""

from __future__ import annotations

from collections import Counter

from procura.operators import quality
from procura.sources.extracts import ROW_ID, Extracts


def test_duplicate_key_rows_name_every_row_of_a_repeated_key(spark, odd):
    tables = Extracts(spark, odd)
    want = set()
    for t, keys in quality.NATURAL_KEYS.items():
        rows = {(r[ROW_ID[t]], tuple(r[k] for k in keys)) for r in quality._distinct(tables, t).collect()}
        complete = [(rid, key) for rid, key in rows if all(v is not None for v in key)]
        counts = Counter(key for _, key in complete)
        want |= {(t, rid, "|".join(keys)) for rid, key in complete if counts[key] > 1}
    got = {tuple(r) for r in quality.duplicate_key_rows(tables).collect()}
    assert got == want
    assert want, "the odd delivery has repeated keys"
