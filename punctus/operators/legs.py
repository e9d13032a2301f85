"""Pairing main-station calls of a ride into origin-to-destination legs.

A leg starts at the *first* recorded departure of a ride from a main station
on a day and ends at the *last* recorded call of the same ride at a later
main station on the same calendar day.  "First" and "last" follow input
order (request position of the month, then delivery order), not time.

Semantics kept on purpose, although they look like upstream quirks:

* null ride ids are equal to each other, so ride-less stops of a day pair up;
* each side uses its own calendar day, so a ride past midnight pairs a
  late-evening departure with the same date's early-morning arrival of
  another run, or loses the leg;
* every later main station pairs, not only the next one, and origin and
  destination may be the same station.

De-duplication is an aggregation with ``min_by``/``max_by`` on the input
order, which Spark combines map-side before the shuffle, so a key holding
many repeated reports never gathers its rows in one task.  After it a
(ride, day) key holds at most one row per main station and side, which
bounds the join fan-out by the number of main stations squared.

:func:`one_pass_legs` builds the same legs from a single scan: one
aggregation finds both sides of every (ride, station, day), and the
pairing happens inside each (ride, day) group, so the stop events are
read once and shuffled twice instead of read twice and shuffled four times.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctus.config import RunConfig
from punctus.functions.dates import clock_text, planned_day
from punctus.functions.delays import arrival_delay, departure_delay, is_cancelled, is_problem



def _input_order() -> F.Column:
    """Input order: request position of the month, then delivery order."""
    return F.struct(F.col("request_pos"), F.col("source_order"))


def hub_departures(hub_stops: DataFrame) -> DataFrame:
    """First departure per (ride, station, day) from main-station rows.

    ``hub_stops`` are already category-filtered, aliased and restricted to
    main stations, with ``request_pos`` and ``source_order``.
    """
    first = (hub_stops
             .where(F.col("departure_planned_time").isNotNull())
             .withColumn("day", F.col("departure_planned_time").cast("date"))
             .groupBy(F.col("train_line_ride_id").alias("ride_id"),
                      F.col("station_name").alias("origin"), "day")
             .agg(F.min_by(F.struct(F.col("train_line_station_num").alias("origin_num"),
                                    F.col("departure_planned_time").alias("dpt"),
                                    departure_delay().alias("origin_delay"),
                                    F.col("train_number"),
                                    F.col("source_order")), _input_order()).alias("r")))
    return first.select(
        "ride_id", "origin", F.col("r.origin_num").alias("origin_num"), "day",
        F.hour("r.dpt").alias("hour"), clock_text("r.dpt").alias("departure_time"),
        F.col("r.source_order").alias("source_order"), F.col("r.origin_delay").alias("origin_delay"),
        F.col("r.train_number").alias("origin_train_number"))


def last_calls(hub_stops: DataFrame) -> DataFrame:
    """Last call per (ride, station, day) at main stations, with its delay and cancel flag.

    The day is that of the planned arrival, else of the planned departure.
    The cancel flag of either direction cancels the leg ending here, even
    when only the onward departure was cancelled.
    """
    last = (hub_stops
            .withColumn("day", planned_day())
            .groupBy(F.col("train_line_ride_id").alias("ride_id"),
                     F.col("station_name").alias("destination"), "day")
            .agg(F.max_by(F.struct(F.col("train_line_station_num").alias("dest_num"),
                                   arrival_delay().alias("delay"),
                                   is_cancelled().alias("cancelled"),
                                   F.hour("arrival_planned_time").alias("arrival_hour"),
                                   F.col("source_order")), _input_order()).alias("r")))
    return last.select(
        "ride_id", "destination", F.col("r.dest_num").alias("dest_num"), "day",
        F.col("r.delay").alias("delay"), F.col("r.cancelled").alias("cancelled"),
        F.col("r.source_order").alias("source_order"), F.col("r.arrival_hour").alias("arrival_hour"))


def hub_arrivals(hub_stops: DataFrame) -> DataFrame:
    """The arrival side of legs: :func:`last_calls` without the hour of arrival."""
    return last_calls(hub_stops).drop("arrival_hour")


def pair_legs(departures: DataFrame, arrivals: DataFrame, config: RunConfig = RunConfig()) -> DataFrame:
    """Join departures and arrivals of the same ride and day into legs.

    Ride ids compare null-safely; the day must be non-null and equal; the
    destination must come later along the ride (a null position never does).
    The position test sits inside the equi-join condition.
    """
    d = departures.alias("d")
    a = arrivals.where(F.col("day").isNotNull()).alias("a")
    cond = (F.col("d.ride_id").eqNullSafe(F.col("a.ride_id"))
            & (F.col("d.day") == F.col("a.day"))
            & (F.col("a.dest_num") > F.col("d.origin_num")))
    return (d.join(a, cond, "inner")
             .select(F.col("d.ride_id").alias("ride_id"), F.col("d.day").alias("day"),
                     "d.origin", "d.origin_num", "a.destination", "a.dest_num",
                     "d.hour", "d.departure_time", "a.delay", "a.cancelled", "d.origin_delay",
                     "d.origin_train_number",
                     is_problem("a.cancelled", "a.delay", config.late_minutes).alias("problem")))


def hub_calls(hub_stops: DataFrame) -> DataFrame:
    """Both sides of every (ride, station, day) in one aggregation.

    ``dep`` is the first departure of the day (as in :func:`hub_departures`)
    and ``arr`` the last call of the day (as in :func:`hub_arrivals`).  A
    stop takes the departure role on the day of its planned departure and
    the call role on its planned day; the two days differ only for stops
    whose planned arrival and departure fall on different dates, which then
    appear under both days.  An ordering of null leaves a row out of a
    side, so each side sees exactly its own rows.  ``calls`` and
    ``departures`` count the rows of either side.
    """
    dpt = F.col("departure_planned_time")
    has_dep = dpt.isNotNull()
    dep_day, call_day = dpt.cast("date"), planned_day()

    def role(day, dep, call):
        return F.struct(day.alias("day"), dep.alias("dep_role"), call.alias("call_role"))

    roles = F.when(~has_dep | (dep_day == call_day), F.array(role(call_day, has_dep, F.lit(True)))) \
             .otherwise(F.array(role(dep_day, F.lit(True), F.lit(False)),
                                role(call_day, F.lit(False), F.lit(True))))
    rows = hub_stops.select("*", F.inline(roles))
    dep = F.struct(F.col("train_line_station_num").alias("origin_num"), F.hour(dpt).alias("hour"),
                   clock_text(dpt).alias("departure_time"), departure_delay().alias("origin_delay"),
                   F.col("train_number").alias("origin_train_number"))
    arr = F.struct(F.col("train_line_station_num").alias("dest_num"), arrival_delay().alias("delay"),
                   is_cancelled().alias("cancelled"))
    return (rows.groupBy(F.col("train_line_ride_id").alias("ride_id"), F.col("station_name").alias("station"), "day")
                .agg(F.min_by(dep, F.when(F.col("dep_role"), _input_order())).alias("dep"),
                     F.max_by(arr, F.when(F.col("call_role"), _input_order())).alias("arr"),
                     F.count_if("call_role").alias("calls"), F.count_if("dep_role").alias("departures")))


def calls_by_ride(hub_stops: DataFrame, partitions: int) -> DataFrame:
    """:func:`hub_calls` of one monthly file, laid out by ride and day.

    Files with the same number of partitions can be merged and paired without moving their calls again.
    """
    return (hub_calls(hub_stops).where(F.col("day").isNotNull()).select("ride_id", "station", "day", "dep", "arr")
                                .repartition(partitions, "ride_id", "day"))


def merged_calls(files: list[DataFrame]) -> DataFrame:
    """Both sides of every (ride, station, day) over monthly files in request order, each from :func:`calls_by_ride`."""
    rows = reduce(DataFrame.unionByName, [calls.withColumn("pos", F.lit(i)) for i, calls in enumerate(files)])
    return rows.groupBy("ride_id", "station", "day").agg(
        F.min_by("dep", F.when(F.col("dep").isNotNull(), F.col("pos"))).alias("dep"),
        F.max_by("arr", F.when(F.col("arr").isNotNull(), F.col("pos"))).alias("arr"))


# Pairs within one (ride, day): every departure with every later call.
PAIRS_SQL = """flatten(transform(filter(calls, d -> d.dep IS NOT NULL), d ->
  transform(filter(calls, a -> a.arr.dest_num > d.dep.origin_num), a ->
    struct(d.station AS origin, d.dep.origin_num AS origin_num, a.station AS destination,
           a.arr.dest_num AS dest_num, d.dep.hour AS hour, d.dep.departure_time AS departure_time,
           a.arr.delay AS delay, a.arr.cancelled AS cancelled, d.dep.origin_delay AS origin_delay,
           d.dep.origin_train_number AS origin_train_number))))"""


def one_pass_legs(hub_stops: DataFrame, config: RunConfig = RunConfig(), found: DataFrame | None = None) -> DataFrame:
    """The legs of :func:`pair_legs` from one scan of main-station rows.

    After :func:`hub_calls` a (ride, day) key holds at most one row per
    main station, also for the ride-less key, so gathering a key's calls
    into one list is bounded by the number of main stations; the legs are
    the pairs of that list whose destination lies later along the ride.
    ``found`` are the calls of these rows, if they are known already.
    """
    calls = ((hub_calls(hub_stops) if found is None else found).where(F.col("day").isNotNull())
             .groupBy("ride_id", "day").agg(F.collect_list(F.struct("station", "dep", "arr")).alias("calls")))
    legs = calls.select("ride_id", "day", F.inline(F.expr(PAIRS_SQL)))
    return legs.select("*", is_problem("cancelled", "delay", config.late_minutes).alias("problem"))
