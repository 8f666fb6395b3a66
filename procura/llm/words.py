"""Words and word n-grams of a text as 64-bit hashes, computed with array operations.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, so UTF-8 text is never cut inside a character.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20_240_229)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[_SPACE] = 0
_PLACE = np.uint64(0x9E3779B97F4A7C15)
_ORDER = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word of ``data``, in text order."""
    codes = np.frombuffer(data, dtype=np.uint8)
    space = _SPACE[codes]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    spans = np.diff(np.append(starts, len(codes)))
    places = np.full(int(spans.max()), _PLACE)
    places[0] = 1
    places = np.multiply.accumulate(places)
    offsets = np.arange(starts[0], len(codes)) - np.repeat(starts, spans)
    return mixed(np.add.reduceat(_BYTE[codes[starts[0]:]] * places[offsets], starts - starts[0]))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per window of ``n`` words; a shorter sequence is a single window, an empty one has none."""
    size = min(n, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, np.uint64(size))
    for i in range(size):
        total += words[i:len(words) - size + 1 + i] * _ORDER[i % len(_ORDER)]
    return mixed(total)
