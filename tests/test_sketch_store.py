"""Stored delay sketches: quantiles of every span near the exact ones, and months that are stored again."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from punctus.plans import sketches
from punctus.plans.sql_fragments import delay_sql
from tests.conftest import duck_for


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_quantiles_are_near_the_exact_ones_for_every_span(spark, request, where, tmp_path):
    tables_dir = request.getfixturevalue(where)
    rows = duck_for(tables_dir).execute(f"""
        SELECT month, COALESCE(a.canonical_name, e.station_name), {delay_sql('arrival_planned_time', 'arrival_change_time')}
        FROM stop_events e LEFT JOIN station_aliases a ON e.station_name = a.alias
        WHERE train_type IN ('ICE', 'IC') AND e.station_name IS NOT NULL""").fetchall()
    months = sorted({m for m, in duck_for(tables_dir).execute("SELECT DISTINCT month FROM stop_events").fetchall()})
    want = defaultdict(list)
    for month, station, delay in rows:
        for first in (m for m in months if m <= month):
            for last in (m for m in months if m >= month):
                want[first, last, station].append(delay)
    got = sketches.monthly_sketch_store(spark, tables_dir, str(tmp_path / "store")).collect()
    assert {(r.first_month, r.last_month, r.station_name) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        delays = sorted(want[r.first_month, r.last_month, r.station_name])
        assert r.stops == len(delays)
        for found, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            low, high = bisect_left(delays, found) + 1, bisect_right(delays, found)
            exact, off = math.ceil(q * len(delays)), max(1, 0.01 * len(delays))
            assert low <= high and low - off <= exact <= high + off


def test_storing_a_month_again_replaces_only_that_month(spark, sf_tiny, tmp_path):
    store = str(tmp_path / "store")
    sketches.store_months(spark, sf_tiny, store)

    def counts():
        return {(r.month, r.station_name): r.stops for r in spark.read.parquet(store).select("month", "station_name", "stops").collect()}
    before = counts()
    sketches.store_months(spark, sf_tiny, store, [sorted({m for m, _ in before})[1]])
    assert counts() == before
