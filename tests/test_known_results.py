"""A small made-up timetable whose figures were worked out by hand, and values at the edges of the rules."""

import datetime as dt

import pytest
from punctus.functions.delays import arrival_delay, round1
from punctus.operators.routes import group_summaries, grouped_partials
from punctus.operators.trains import train_stats

AS_OF = dt.date(2024, 1, 20)
EVENTS = ("source_order long, month string, id string, eva long, station_name string, train_type string, train_number string, "
          "line_number string, train_line_ride_id string, train_line_station_num int, departure_planned_time timestamp_ntz, "
          "departure_change_time timestamp_ntz, arrival_planned_time timestamp_ntz, arrival_change_time timestamp_ntz, "
          "arrival_is_canceled boolean, departure_is_canceled boolean")

# order,type,number,ride,position,station,arrival,seconds late,departure,arrival cancelled,departure cancelled
TIMETABLE = """
1,ICE,1,r1,1,A,,,2024-01-10 08:05,,
2,ICE,1,r1,2,B,2024-01-10 09:00,1170,2024-01-10 09:02,false,false
3,ICE,1,r1,3,C,2024-01-10 10:00,150,,false,false
4,ICE,1,r1,1,A,,,2024-01-11 08:05,false,true
5,ICE,1,r1,1,A,,,2024-01-11 07:55,false,false
6,ICE,1,r1,2,B,2024-01-11 09:00,3600,,false,false
7,ICE,1,r1,2,B,2024-01-11 09:00,-90,,false,false
8,IC,2,r2,1,A,,,2024-01-10 08:30,false,false
9,IC,2,r2,2,B,2024-01-10 09:30,300,,false,false
10,IC,2,r2,1,A,,,2023-12-21 08:30,false,false
11,IC,2,r2,2,B,2023-12-21 09:30,,2023-12-21 09:32,false,true
12,IC,3,r3,1,A,,,2024-01-10 23:30,false,false
13,IC,3,r3,2,C,2024-01-11 01:00,600,,false,false
14,IC,3,r3,1,A,,,2024-01-11 23:30,false,false
15,IC,3,r3,2,C,2024-01-12 01:00,2400,,false,false
16,IC,,,1,C,,,2023-12-20 12:00,false,false
17,IC,,,2,B,2023-12-20 13:00,,,true,
18,ICE,4,r4,1,B,,,2024-01-10 14:00,false,false
19,ICE,4,r4,2,X,2024-01-10 14:30,1800,2024-01-10 14:32,false,false
20,ICE,4,r4,3,B,2024-01-10 15:00,60,,false,false
21,RE,5,r5,1,A,,,2024-01-10 08:10,false,false
22,RE,5,r5,2,B,2024-01-10 09:10,6000,,false,false
"""


def event(line):
    order, kind, number, ride, position, station, arrival, late, departure, arr_off, dep_off = line.split(",")
    arr, dep = (dt.datetime.fromisoformat(t) if t else None for t in (arrival, departure))
    flags = [None if not f else f == "true" for f in (arr_off, dep_off)]
    changed = arr + dt.timedelta(seconds=int(late)) if arr and late else None
    return (int(order), f"{arr or dep:%Y-%m}", order, None, station, kind, number or None, None, ride or None, int(position),
            dep, None, arr, changed, *flags)


def write_tables(spark, folder, events, hubs="ABC", aliases=()):
    spark.createDataFrame(events, EVENTS).coalesce(1).write.parquet(f"{folder}/stop_events.parquet")
    spark.createDataFrame([(h, h, i) for i, h in enumerate(hubs)], "hub_name string, audit_keyword string, list_position int"
                          ).write.parquet(f"{folder}/hub_stations.parquet")
    spark.createDataFrame(list(aliases), "alias string, canonical_name string").write.parquet(f"{folder}/station_aliases.parquet")
    return str(folder)


def test_rounding_to_one_decimal(spark):
    means = spark.createDataFrame([(0.05,), (0.15,), (0.25,), (0.45,), (9.95,)], "x double")
    assert [r[0] for r in means.select(round1("x")).collect()] == [0.1, 0.1, 0.2, 0.5, 9.9]


def test_delay_minutes_at_half_a_minute_and_without_a_changed_time(spark):
    nine = dt.datetime(2024, 1, 10, 9)
    rows = spark.createDataFrame([(nine, nine + dt.timedelta(seconds=90)), (nine, None)],
                                 "arrival_planned_time timestamp_ntz, arrival_change_time timestamp_ntz")
    assert [r[0] for r in rows.select(arrival_delay()).collect()] == [2, 0]


@pytest.mark.parametrize("legs,delay_sum,shown", [(20, 199, False), (25, 249, True)])
def test_series_is_shown_from_the_rounded_mean_on(spark, legs, delay_sum, shown):
    partial = spark.createDataFrame(
        [("A", "B", 8, AS_OF, "08:00", legs, 0, delay_sum, 0)],
        "origin string, destination string, hour int, day date, departure_time string, n long, problems long, delay_sum long, "
        "cancelled_legs long")
    row = group_summaries(grouped_partials(partial), AS_OF).first()
    assert (row.days is not None) == shown
