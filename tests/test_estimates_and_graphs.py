"""Estimates checked against exact counts; graph jobs checked against brute force."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from punctus.plans import approx, legs, runs, trains
from punctus.plans.context import PunctualityRun
from punctus.sources.tables import apply_aliases, hub_names
from tests.conftest import duck_for


def test_monthly_distinct_counts_within_five_percent(spark, sf_small):
    got = {r.month: r for r in approx.monthly_distinct_counts_approx(spark, sf_small).collect()}
    con = duck_for(sf_small)
    exact = con.execute("""
        SELECT month, count(*), count(DISTINCT train_line_ride_id),
               count(DISTINCT CASE WHEN train_type IS NOT NULL AND train_number IS NOT NULL
                                   THEN (train_type, train_number) END),
               count(DISTINCT station_name)
        FROM stop_events GROUP BY month""").fetchall()
    assert len(exact) == len(got)
    for month, rows, rides, tr, stations in exact:
        g = got[month]
        assert g.stop_rows == rows
        for est, true in ((g.rides, rides), (g.trains, tr), (g.stations, stations)):
            assert est >= 0 and abs(est - true) <= 0.05 * true


def _rank_ok(value, values, q):
    values = sorted(values)
    n = len(values)
    exact = max(1, math.ceil(q * n))
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return bool(ranks) and any(abs(r - exact) <= tol for r in ranks)


def test_route_delay_quantiles_are_leg_delays_near_the_rank(spark, sf_small):
    leg_rows = legs.route_legs(spark, sf_small).select("origin", "destination", "hour", "delay").collect()
    by_group = defaultdict(list)
    for r in leg_rows:
        by_group[(r.origin, r.destination, r.hour)].append(r.delay)
    out = approx.route_delay_quantiles_approx(spark, sf_small).collect()
    kept = {k for k, v in by_group.items() if len(v) >= 15}
    assert {(r.origin, r.destination, r.hour) for r in out} == kept
    for r in out:
        values = by_group[(r.origin, r.destination, r.hour)]
        assert r.samples == len(values)
        assert _rank_ok(r.p50, values, 0.5) and _rank_ok(r.p90, values, 0.9) and _rank_ok(r.p99, values, 0.99)


def test_train_delay_quantiles_match_train_stats_rows(spark, sf_small):
    out = approx.train_delay_quantiles_approx(spark, sf_small)
    stats = trains.train_stats(spark, sf_small)
    assert sorted((r.train_type, r.train_number, r.samples) for r in out.collect()) == \
        sorted((r.train_type, r.train_number, r.samples) for r in stats.collect())
    rows = PunctualityRun(spark, sf_small).long_distance().where("train_number IS NOT NULL").select(
        "train_type", "train_number", "arrival_delay_min").collect()
    by_train = defaultdict(list)
    for r in rows:
        by_train[(r.train_type, r.train_number)].append(r.arrival_delay_min)
    for r in out.collect():
        values = by_train[(r.train_type, r.train_number)]
        assert _rank_ok(r.p50, values, 0.5) and _rank_ok(r.p90, values, 0.9)


def test_route_distinct_trains_close_to_exact(spark, sf_small):
    run = PunctualityRun(spark, sf_small)
    exact = {(r.origin, r.destination, r.hour): r for r in run.legs().groupBy("origin", "destination", "hour").agg(
        F.count(F.lit(1)).alias("legs"), F.countDistinct("origin_train_number").alias("t"),
        F.countDistinct("ride_id").alias("r")).collect()}
    got = approx.route_distinct_trains_approx(spark, sf_small).collect()
    assert len(got) == len(exact)
    bad = 0
    for g in got:
        e = exact[(g.origin, g.destination, g.hour)]
        assert g.legs == e.legs
        for est, true in ((g.est_trains, e.t), (g.est_rides, e.r)):
            if true == 0:
                assert est == 0
            elif abs(est - true) > 0.05 * true:
                bad += 1
    assert bad <= 0.05 * 2 * len(got)


def test_heavy_hitters_thresholds(spark, odd_dir):
    con = duck_for(odd_dir)
    total = con.execute("SELECT count(*) FROM stop_events").fetchone()[0]
    counts = dict(con.execute("SELECT station_name, count(*) FROM stop_events GROUP BY 1").fetchall())
    got = {r.station_name: r.est_rows for r in approx.station_heavy_hitters_approx(spark, odd_dir).collect()}
    for name, n in counts.items():
        if n >= 0.01 * total:
            assert name in got and abs(got[name] - n) <= 0.001 * total
        if n < 0.008 * total:
            assert name not in got


def test_hub_travel_times_match_brute_force(spark, sf_small):
    snap = runs.snapshot_of(spark, sf_small)
    hubs = {r.hub_name for r in hub_names(spark, sf_small).collect()}
    rows = apply_aliases(snap.where("train_type IN ('ICE', 'IC')"), spark, sf_small).collect()
    by_run = defaultdict(list)
    for r in rows:
        if r.station_name in hubs and "-" in r.id:
            by_run[r.id.rsplit("-", 1)[0]].append(r)
    w = {}
    for stops in by_run.values():
        for a in stops:
            for b in stops:
                if (a.departure_planned_time and b.arrival_planned_time and a.train_line_station_num is not None
                        and b.train_line_station_num is not None
                        and b.train_line_station_num > a.train_line_station_num
                        and a.station_name != b.station_name):
                    m = int((b.arrival_planned_time - a.departure_planned_time).total_seconds() // 60)
                    if m > 0:
                        key = (a.station_name, b.station_name)
                        w[key] = min(w.get(key, m), m)
    best = {k: (v, 1) for k, v in w.items()}
    nodes = sorted(hubs)
    for k in nodes:
        for i in nodes:
            for j in nodes:
                if i != j and (i, k) in best and (k, j) in best:
                    cand = (best[(i, k)][0] + best[(k, j)][0], best[(i, k)][1] + best[(k, j)][1])
                    if (i, j) not in best or cand < best[(i, j)]:
                        best[(i, j)] = cand
    got = {(r.origin, r.destination): (r.minutes, r.hops) for r in runs.hub_travel_times(spark, sf_small).collect()}
    assert got == best


def test_station_components_match_union_find(spark, odd_dir):
    rows = duck_for(odd_dir).execute("""
        SELECT regexp_extract(id, '^(.*)-', 1), train_line_station_num, station_name FROM stop_events
        WHERE instr(id, '-') > 0 AND station_name IS NOT NULL AND train_line_station_num IS NOT NULL""").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_run = defaultdict(lambda: defaultdict(set))
    for run_id, p, name in rows:
        parent.setdefault(name, name)
        by_run[run_id][p].add(name)
    for positions in by_run.values():
        ps = sorted(positions)
        for p, q in zip(ps, ps[1:]):
            for u in positions[p]:
                for v in positions[q]:
                    ru, rv = find(u), find(v)
                    if ru != rv:
                        parent[max(ru, rv)] = min(ru, rv)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    want = {n: (min(members[find(n)]), len(members[find(n)])) for n in parent}
    got = {r.station_name: (r.component, r.component_size)
           for r in runs.station_network_components(spark, odd_dir).collect()}
    assert got == want
