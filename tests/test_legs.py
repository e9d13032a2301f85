"""One-pass legs against the join of separately built departures and arrivals, on hand-built rows."""

import datetime as dt

from punctus.operators import legs as leg_ops
from tests.compare import spark_rows

SCHEMA = ("request_pos int, source_order bigint, station_name string, train_number string, "
          "train_line_ride_id string, train_line_station_num int, departure_planned_time timestamp_ntz, "
          "departure_change_time timestamp_ntz, arrival_planned_time timestamp_ntz, "
          "arrival_change_time timestamp_ntz, arrival_is_canceled boolean, departure_is_canceled boolean")


def t(day, hh, mm):
    return dt.datetime(2026, 1, day, hh, mm)


def test_one_pass_legs_equal_joined_legs(spark):
    rows = [
        # ride r1: A -> B -> C on the 5th, B reported twice (the later report wins on arrival)
        (1, 1, "A", "100", "r1", 1, t(5, 8, 0), t(5, 8, 3), None, None, None, None),
        (1, 2, "B", "100", "r1", 2, t(5, 9, 0), t(5, 9, 0), t(5, 8, 58), t(5, 9, 20), False, False),
        (1, 3, "B", "100", "r1", 2, t(5, 9, 0), t(5, 9, 5), t(5, 8, 58), t(5, 9, 30), False, False),
        (1, 4, "C", "100", "r1", 3, None, None, t(5, 10, 0), t(5, 10, 0), None, True),
        # ride r2 crosses midnight at B: arrival on the 5th, departure on the 6th
        (1, 5, "A", "200", "r2", 1, t(5, 22, 0), t(5, 22, 0), None, None, False, False),
        (1, 6, "B", "200", "r2", 2, t(6, 0, 10), t(6, 0, 15), t(5, 23, 50), t(6, 0, 5), False, False),
        (1, 7, "C", "200", "r2", 3, None, None, t(6, 1, 0), t(6, 1, 40), False, False),
        # ride-less stops of one day pair up with each other
        (2, 1, "A", "300", None, 1, t(7, 6, 0), t(7, 6, 0), None, None, None, None),
        (2, 2, "C", "301", None, 4, None, None, t(7, 7, 0), t(7, 7, 25), None, None),
        # no position: never a destination; no times at all: no day
        (2, 3, "B", "400", "r4", None, t(8, 6, 0), t(8, 6, 0), t(8, 5, 58), t(8, 5, 58), None, None),
        (2, 4, "C", "400", "r4", 5, None, None, None, None, None, None),
    ]
    hub = spark.createDataFrame(rows, SCHEMA)
    joined = leg_ops.pair_legs(leg_ops.hub_departures(hub), leg_ops.hub_arrivals(hub))
    one_pass = leg_ops.one_pass_legs(hub)
    assert set(one_pass.columns) == set(joined.columns)
    assert spark_rows(one_pass.select(*joined.columns)) == spark_rows(joined)
    got = {(r.ride_id, r.day.isoformat(), r.origin, r.destination) for r in one_pass.collect()}
    assert ("r2", "2026-01-06", "B", "C") in got and ("r2", "2026-01-05", "A", "B") in got
    assert (None, "2026-01-07", "A", "C") in got


def _operators(plan) -> list[str]:
    """Names of a physical plan's operators, without those that once filled kept tables."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _operators(plan.executedPlan())
    children = plan.children()
    return [plan.nodeName(), *(name for i in range(children.size()) for name in _operators(children.apply(i)))]
