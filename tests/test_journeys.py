"""Journeys with changes and delay handover: against reference SQL and a plain search, with small made-up runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from punctus.plans import handover, runs
from punctus.plans.runs import snapshot_of


def search(stops, hub, start, min_transfer):
    """Earliest arrival and fewest changes at every station, ride by ride over all runs."""
    best = {hub: (start - min_transfer, -1)}
    for rides in range(50):
        found = {}
        for run in stops.values():
            for a in run:
                if a.departure_planned_time is None or a.station_name not in best or a.train_line_station_num is None:
                    continue
                if a.departure_planned_time < best[a.station_name][0] + min_transfer:
                    continue
                for b in run:
                    if (b.arrival_planned_time is not None and b.train_line_station_num is not None
                            and b.train_line_station_num > a.train_line_station_num
                            and b.arrival_planned_time >= a.departure_planned_time):
                        found[b.station_name] = min(found.get(b.station_name, b.arrival_planned_time), b.arrival_planned_time)
        better = {s: (t, rides) for s, t in found.items() if s not in best or t < best[s][0]}
        if not better:
            return {s: b for s, b in best.items() if s != hub}
        best |= better
    raise AssertionError("no end")


def test_stop_before_is_carried_over_days_and_past_the_same_run(spark):
    # Made-up stops: (station, day, hour, run, expected id before).
    rows = [("A", 1, 8, "r1", None), ("A", 1, 9, "r1", None), ("A", 3, 7, "r1", None), ("A", 3, 8, "r2", "A-3-7"),
            ("A", 3, 9, "r2", "A-3-7"), ("A", 4, 8, "r2", "A-3-7"), ("A", 9, 8, "r2", "A-3-7"), ("A", 9, 9, "r1", "A-9-8"),
            ("A", 9, 9.5, "r2", "A-9-9"), ("B", 2, 8, "r3", None)]
    stops = spark.createDataFrame([(s, dt.datetime(2026, 1, d, int(h), int(h % 1 * 60)), f"{s}-{d}-{h}", run, 0) for s, d, h, run, _ in rows],
                                  "station_name string, at timestamp_ntz, id string, run string, delay long")
    found = handover.with_stop_before(stops.select("station_name", F.struct("at", "id", "run", "delay").alias("stop")))
    assert {r.stop.id: r.before and r.before.id for r in found.collect()} == {f"{s}-{d}-{h}": b for s, d, h, _, b in rows}


def test_busy_minutes_are_counted_without_pairing_trains(spark, tmp_path):
    # Made-up trains: all arrive at 10:00 and leave at 10:10, so each connects with all others.
    n = 50_000
    at = {"arrival": "TIMESTAMP_NTZ'2026-01-01 10:00:00'", "departure": "TIMESTAMP_NTZ'2026-01-01 10:10:00'"}
    spark.range(n).selectExpr(
        "concat(id, '-1-1') id", "id source_order", "'2026-01' month", "'A' station_name", "'IC' train_type", "'1' train_number",
        "cast(id as string) train_line_ride_id", "1 train_line_station_num",
        *[f"{t} {side}_{kind}_time" for side, t in at.items() for kind in ("planned", "change")],
        "false arrival_is_canceled", "false departure_is_canceled").write.parquet(f"{tmp_path}/stop_events.parquet")
    spark.sql("SELECT 'A' hub_name").write.parquet(f"{tmp_path}/hub_stations.parquet")
    spark.sql("SELECT 'a' alias, 'A' canonical_name").write.parquet(f"{tmp_path}/station_aliases.parquet")
    row = runs.hub_transfer_misses(spark, str(tmp_path)).first()
    assert (row.connections, row.broken) == (n * (n - 1), 0)
