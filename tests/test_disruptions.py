"""Episodes of trouble and recovery times: against reference SQL, deliveries in any order, and known spells."""

import datetime as dt
import os

import duckdb
import pytest

from punctus.plans import recovery


def test_spells_that_recover_or_are_cut_off(spark):
    # Made-up runs: (run, [(position, late, cancelled)]).
    runs = {"a": [(1, 0, 0), (2, 1, 0), (3, 1, 0), (5, 0, 0), (6, 1, 0)], "b": [(1, 1, 0), (2, 1, 1), (3, 1, 0), (4, 0, 0)]}
    stops = spark.createDataFrame([(run, f"{run}-{p}", "ICE", p, bool(c), 30 * late) for run, stops in runs.items() for p, late, c in stops],
                                  "run_id string, id string, train_type string, train_line_station_num int, is_canceled boolean, arrival_delay_min long")
    spells = recovery.late_spells(stops, 20)
    assert sorted((r.length, r.recovered) for r in spells.collect()) == [(0, False), (0, False), (1, True), (3, True)]
    got = [tuple(r)[1:] for r in recovery.survival(spells).orderBy("length").collect()]
    assert got == [(0, 4, 0, 2, 1.0), (1, 2, 1, 0, 0.5), (3, 1, 1, 0, 0.0)]
