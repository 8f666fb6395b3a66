"""Signature trees: find similar sets without comparing all pairs.

A tree's leaves hold a few sets of similar size; every node keeps the OR of its sets' bitmaps and
the range of their sizes.  Two nodes are walked together, and a pair of nodes is left out as soon
as no set below one can overlap a set below the other enough, or all sets below both are already
known to belong together.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

LEAF = 16
FAN_OUT = 8


class _Level:
    """Nodes of one depth: OR-ed bitmaps and sides, size range, largest number of elements hidden by shared bits."""

    def __init__(self, maps: np.ndarray, low: np.ndarray, high: np.ndarray, hidden: np.ndarray, sides: np.ndarray,
                 step: int) -> None:
        self.maps, self.low, self.high, self.hidden, self.sides, self.step = maps, low, high, hidden, sides, step

    def above(self, fan: int) -> "_Level":
        at = np.arange(0, len(self.low), fan)
        return _Level(np.bitwise_or.reduceat(self.maps, at), np.minimum.reduceat(self.low, at),
                      np.maximum.reduceat(self.high, at), np.maximum.reduceat(self.hidden, at),
                      np.bitwise_or.reduceat(self.sides, at), self.step * fan)


def _bitmaps(sets: Sequence[np.ndarray], width: int) -> np.ndarray:
    maps = np.zeros((len(sets), width // 64), dtype=np.uint64)
    for row, values in enumerate(sets):
        bits = np.zeros(width, dtype=bool)
        bits[values & np.uint64(width - 1)] = True
        maps[row] = np.packbits(bits).view(np.uint64)
    return maps


def tree_links(sets: Sequence[np.ndarray], labels: Sequence[int], share: tuple[int, int],
               sides: Sequence[int] | None = None) -> list[tuple[int, int]]:
    """Positions (a, b) of similar sets, enough of them to connect every similar pair.

    ``sets`` are sorted arrays of distinct 64-bit hashes.  Two sets are similar when
    ``share[1] * overlap >= share[0] * union``.  Sets with equal ``labels`` are known to belong
    together, so they are not compared; empty sets are similar to nothing.  With ``sides`` of 1 and 2,
    only sets of different sides are compared; a side of 0 is compared with all.
    """
    side = np.zeros(len(sets), dtype=np.int64) if sides is None else np.asarray(sides, dtype=np.int64)
    side = np.where(side == 0, 3, side)
    order = sorted((i for i in range(len(sets)) if len(sets[i])),
                   key=lambda i: (int(side[i]), len(sets[i]), int(sets[i][0])))
    if len(order) < 2:
        return []
    part, whole = share
    picked = [sets[i] for i in order]
    sizes = np.array([len(s) for s in picked], dtype=np.int64)
    maps = _bitmaps(picked, 1 << max(8, int(4 * sizes.max() - 1).bit_length()))
    hidden = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
    levels = [_Level(maps, sizes, sizes, hidden, side[order], 1)]
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].above(LEAF if len(levels) == 1 else FAN_OUT))

    _, group = np.unique([labels[i] for i in order], return_inverse=True)
    members = {int(g): np.flatnonzero(group == g) for g in np.unique(group)} if len(set(group)) < len(group) else {}
    links: list[tuple[int, int]] = []

    def join(a: int, b: int) -> None:
        keep, gone = int(group[a]), int(group[b])
        one, other = members.get(keep, np.array([a])), members.get(gone, np.array([b]))
        if len(one) < len(other):
            keep, gone, one, other = gone, keep, other, one
        group[other] = keep
        members[keep] = np.concatenate((one, other))
        links.append((order[a], order[b]))

    def may_overlap(level: _Level, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether some set below node i can be similar to one below node j."""
        shared = np.bitwise_count(level.maps[i] & level.maps[j]).sum(axis=-1, dtype=np.int64)
        most = shared + np.minimum(level.hidden[i], level.hidden[j])
        return ((whole + part) * most >= part * (level.low[i] + level.low[j])) \
            & (whole * level.high[i] >= part * level.low[j]) & (whole * level.high[j] >= part * level.low[i])

    stack = [(len(levels) - 1, 0, 0)]
    while stack:
        depth, i, j = stack.pop()
        step = levels[depth].step
        below = group[i * step:(i + 1) * step], group[j * step:(j + 1) * step]
        if (below[0] == below[0][0]).all() and (below[1] == below[0][0]).all():
            continue
        child = levels[depth - 1]
        fan = step // child.step
        one = np.arange(i * fan, min((i + 1) * fan, len(child.low)))
        other = np.arange(j * fan, min((j + 1) * fan, len(child.low)))
        a, b = (x.ravel() for x in np.meshgrid(one, other, indexing="ij"))
        wanted = a < b if depth == 1 else a <= b
        a, b = a[wanted], b[wanted]
        if not len(a):
            continue
        apart = (child.sides[a] | child.sides[b]) == 3
        a, b = a[apart], b[apart]
        fits = may_overlap(child, a, b) | (a == b)
        pairs = zip(a[fits].tolist(), b[fits].tolist())
        if depth > 1:
            # Nodes close in size order come off the stack first: they hold most of the similar sets.
            stack.extend((depth - 1, x, y) for x, y in sorted(pairs, key=lambda p: p[0] - p[1]))
            continue
        for x, y in pairs:
            if group[x] != group[y]:
                overlap = len(np.intersect1d(picked[x], picked[y], assume_unique=True))
                if whole * overlap >= part * (sizes[x] + sizes[y] - overlap):
                    join(x, y)
    return links
