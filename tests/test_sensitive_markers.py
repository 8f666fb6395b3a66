"""Sensitive-marker scan against a plain check of every cell, on built rows with hits."""

from __future__ import annotations

import re

from procura.operators import quality
from procura.sources.extracts import ROW_ID

# Made up for the test: the addresses, passwords and tokens below are not real.
CELLS = {
    "users": {"display_name": ["Plain Name", "Reach me at Jo.Smith+ops@Example.co.uk", None, "a@b", "x@y.io"]},
    "product_versions": {"description": ["Widget, PASSWORD=hunter2", "no marker", "passwd", "api-key", None]},
    "case_commands": {
        "reason_text": ["Bearer abc.def", "bearer", "ok", None, "secret = 1"],
        "payload": ['{"secret=": 1}', "{}", None, "{\"api_key\": \"zzz\"}", "{}"],
        "evidence_reference": ["doc-1", "mail to ops@vendor.example", None, "doc-2", "doc-3"],
    },
}
EMAIL = re.compile(r"[a-z0-9._%+\-]+@[a-z0-9\-]+(\.[a-z0-9\-]+)*\.[a-z]{2,}")
MARKERS = ("password", "passwd", "api_key", "secret=", "bearer ")


def is_hit(cell):
    if cell is None:
        return False
    low = cell.lower()
    return bool(EMAIL.search(low)) or any(m in low for m in MARKERS)


class BuiltTables:
    def __init__(self, spark):
        self.frames = {}
        for table, fields in CELLS.items():
            names = list(fields)
            rows = [(i + 1, *[fields[f][i] for f in names]) for i in range(5)]
            rows.append(rows[0])  # a repeated row gives one finding
            schema = ", ".join([f"{ROW_ID[table]} bigint"] + [f"{f} string" for f in names])
            self.frames[table] = spark.createDataFrame(rows, schema)

    def table(self, name):
        return self.frames[name]


def test_marker_scan_equals_a_check_of_every_cell(spark):
    want = {(t, i + 1, f) for t, fields in CELLS.items() for f, cells in fields.items()
            for i, cell in enumerate(cells) if is_hit(cell)}
    got = [tuple(r) for r in quality.sensitive_marker_scan(BuiltTables(spark)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
    assert ("users", 2, "display_name") in want and ("users", 4, "display_name") not in want
