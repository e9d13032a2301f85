"""Cutting series into levels: against trying every cutting, and known shifts."""

import datetime as dt
import math
import random
from itertools import combinations

import pytest

from punctus.functions.levels import level_starts
from punctus.plans import routes, shifts


def cost(values, starts, strictness):
    n, mean = len(values), sum(values) / len(values)
    total = strictness * math.log(n) * sum((v - mean) ** 2 for v in values) / n * (len(starts) - 1)
    for a, b in zip(starts, [*starts[1:], n]):
        level = values[a:b]
        total += sum((v - sum(level) / len(level)) ** 2 for v in level)
    return total


@pytest.mark.parametrize("seed", range(12))
def test_equals_trying_every_cutting(seed):
    r = random.Random(seed)
    n, least, strictness = r.randint(6, 13), r.choice([2, 3]), r.choice([0.1, 0.5, 2])
    values = [r.choice([0, 0, 5]) * (i > n // 2) + r.randint(0, 2) for i in range(n)]
    every = [[0, *cuts] for k in range(n // least) for cuts in combinations(range(least, n - least + 1), k)
             if all(b - a >= least for a, b in zip([0, *cuts], [*cuts, n]))]
    want = min(every, key=lambda s: (round(cost(values, s, strictness), 7), len(s), s))
    assert level_starts(values, least, strictness) == want


def test_constant_short_and_shifted_series():
    assert level_starts([3.3] * 40, 7, 2) == [0]
    assert level_starts([0.0] * 6 + [50.0] * 7, 7, 2) == [0]
    assert level_starts([1.0, 2.0] * 10 + [30.0, 31.0] * 10, 7, 2) == [0, 20]
    assert level_starts([1.0] * 15 + [90.0] + [1.0] * 15, 7, 2) == [0]  # one bad day is no new level


def test_levels_cover_every_route_group(spark, sf_small):
    stats = {(r.origin, r.destination, r.hour) for r in routes.route_stats(spark, sf_small).collect()}
    levels = shifts.route_delay_shifts(spark, sf_small).collect()
    assert {(r.origin, r.destination, r.hour) for r in levels} == stats
    before = {}
    for r in sorted(levels, key=lambda r: (r.origin, r.destination, r.hour, r.first_day)):
        key = (r.origin, r.destination, r.hour)
        assert r.first_day <= r.last_day and (r.change is None) == (key not in before)
        if key in before:
            assert before[key].last_day < r.first_day and r.change == pytest.approx(r.mean_delay - before[key].mean_delay)
            assert r.days >= 7
        before[key] = r
    assert isinstance(levels[0].first_day, dt.date)
