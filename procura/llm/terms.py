"""Search terms of a text as 64-bit hashes, computed with array operations.

A term is a longest run of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from procura.llm.words import mixed

PIECE_BYTES = 1 << 20  # a longer text is cut between terms, so memory does not grow with its length
FILTER_BITS = 20
_OUTSIDE = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
_RANDOM = np.random.default_rng(20_250_101)
_INSIDE = np.array([_OUTSIDE.match(bytes([code])) is None for code in range(256)])
_BYTE = np.where(_INSIDE, _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1), np.uint64(0))
_PLACE = np.uint64(0xD6E8FEB86659FD93)


def _piece_hashes(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, dtype=np.uint8)
    inside = _INSIDE[codes]
    starts = np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1])))
    if not len(starts):
        return np.zeros(0, dtype=np.int64)
    spans = np.diff(np.append(starts, len(codes)))
    places = np.full(int(spans.max()), _PLACE)
    places[0] = 1
    places = np.multiply.accumulate(places)
    offsets = np.arange(starts[0], len(codes)) - np.repeat(starts, spans)
    return mixed(np.add.reduceat(_BYTE[codes[starts[0]:]] * places[offsets], starts - starts[0])).view(np.int64)


def term_hashes(text: str | None) -> np.ndarray:
    """One hash per term of ``text``, in text order; none for NULL."""
    data = (text or "").encode().lower()
    parts, start = [np.zeros(0, dtype=np.int64)], 0
    while start < len(data):
        cut = _OUTSIDE.search(data, start + PIECE_BYTES)
        end = cut.start() if cut else len(data)
        parts.append(_piece_hashes(data[start:end]))
        start = end
    return np.concatenate(parts)


@F.pandas_udf(ArrayType(LongType()))
def text_terms(texts: pd.Series) -> pd.Series:
    """Term hashes of every text."""
    return pd.Series([term_hashes(text) for text in texts], dtype=object)


def term_filter(terms: DataFrame) -> np.ndarray:
    """A table of one flag per leading ``FILTER_BITS`` bits of a hash, true for those in ``terms(term)``.

    Its size does not depend on the number of terms.  It passes every one of them, and a few others.
    """
    passed = np.zeros(1 << FILTER_BITS, dtype=bool)
    passed[terms.select(F.shiftrightunsigned("term", 64 - FILTER_BITS).cast("int").alias("slot")).distinct().toPandas()["slot"]] = True
    return passed


def passes(hashes: np.ndarray, passed: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` a table of :func:`term_filter` lets through."""
    return passed[hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)]
