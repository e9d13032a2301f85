"""Cutting a series into levels: stretches whose values scatter around one mean."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np


def level_starts(values: Sequence[float], min_length: int, strictness: float) -> list[int]:
    """Where the levels of ``values`` begin, the first at 0.

    The cheapest cutting into levels of at least ``min_length`` values wins.
    It costs the squared distances from each level's mean, and ``strictness *
    ln(n) * variance`` for every cut, so that only lasting changes pay.  Ties
    go to fewer and then to earlier cuts.  Found by dynamic programming over
    the ends of levels, in time quadratic in the length.
    """
    n = len(values)
    y = np.asarray(values, float)
    y = y - y.mean()
    variance = float(np.mean(y * y))
    if n < 2 * min_length or variance < 1e-18:
        return [0]
    sums, squares = np.concatenate([[0.0], np.cumsum(y)]), np.concatenate([[0.0], np.cumsum(y * y)])
    per_cut = strictness * math.log(n) * variance
    same = 1e-9 * n * variance  # costs closer than this are equal up to rounding
    # By end: cost and starts of the best cutting of all values before it.
    best: list[tuple[float, list[int]] | None] = [None] * (n + 1)
    best[0] = (-per_cut, [])
    for end in range(min_length, n + 1):
        for start in range(0, end - min_length + 1):
            if best[start] is None:
                continue
            before, cuts = best[start]
            total = sums[end] - sums[start]
            cost = before + per_cut + squares[end] - squares[start] - total * total / (end - start)
            found, now = (cost, [*cuts, start]), best[end]
            if now is None or cost < now[0] - same or (
                    cost <= now[0] + same and (len(found[1]), found[1]) < (len(now[1]), now[1])):
                best[end] = found
    return best[n][1]
