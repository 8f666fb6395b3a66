"""The registered query over whole texts gives what plain regular expressions give."""

from __future__ import annotations

import hashlib
import re

from procura.llm.personal_data import document_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_counts_and_digests_of_a_whole_table(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    found = document_personal_data(spark, odd).collect()
    kinds_seen = set()
    for row in found:
        spans = [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items()
                 for m in re.finditer(pattern, texts[row.doc_id]) if passes(kind, m.group())]
        counts = [sum(kind == k for k, *_ in spans) for kind in PATTERNS]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == counts, row.doc_id
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))
        kinds_seen.update(kind for kind, *_ in spans)
    assert kinds_seen == set(PATTERNS)
