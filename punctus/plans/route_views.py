"""Views over route legs: profiles by hour, weekday, day and month, rankings,
delay gain, hub coverage, rolling means, cancellation streaks and the leg funnel.

All of them start from the legs of one run (requested months, main
stations, same ride and day).  Grouping keys are small (hours, days, hub
pairs), so each is one partial-then-final aggregation over the legs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctus.config import RunConfig
from punctus.functions.dates import month_of
from punctus.functions.delays import round1
from punctus.operators import legs as leg_ops
from punctus.operators import routes as route_ops
from punctus.operators.trains import train_stats as train_stats_op
from punctus.plans.context import PunctualityRun
from punctus.plans.sql_fragments import ROUTE_STATS, round1_sql

GROUP = list(route_ops.GROUP)
BASE = "WITH" + ROUTE_STATS


def _leg_figures(*keys, rounded: bool = True, min_samples: int = 0, count_name: str = "legs"):
    def build(legs: DataFrame) -> DataFrame:
        agg = legs.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(count_name), F.count_if("cancelled").alias("cancelled_legs"),
            F.count_if("problem").alias("problems"), F.sum("delay").alias("_d"))
        if min_samples:
            agg = agg.where(F.col(count_name) >= min_samples)
        pct, avg = f"problems / {count_name} * 100.0D", f"_d / {count_name}"
        if rounded:
            return agg.select("*", round1(pct).alias("pct"), round1(avg).alias("avg_delay"))
        return agg.select("*", F.expr(pct).alias("pct"), F.expr(avg).alias("avg_delay"))
    return build


def departure_hour_profile(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                           config: RunConfig = RunConfig()) -> DataFrame:
    """Leg punctuality by hour of planned departure."""
    legs = PunctualityRun(spark, tables_dir, as_of, config).legs()
    return _leg_figures("hour")(legs).select("hour", "legs", "cancelled_legs", "pct", "avg_delay")


DEPARTURE_HOUR_PROFILE_SQL = BASE + f"""
SELECT hour, count(*) AS legs, count(*) FILTER (WHERE cancelled) AS cancelled_legs,
       {round1_sql('count(*) FILTER (WHERE problem) / count(*) * 100.0')} AS pct,
       {round1_sql('sum(delay) / count(*)')} AS avg_delay
FROM legs GROUP BY hour"""


def hub_pair_stats(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                   min_samples: int = 15, config: RunConfig = RunConfig()) -> DataFrame:
    """Punctuality per origin and destination hub over all hours, for pairs with enough legs."""
    legs = PunctualityRun(spark, tables_dir, as_of, config).legs()
    out = _leg_figures("origin", "destination", min_samples=min_samples, count_name="samples")(legs)
    return out.select("origin", "destination", "samples", "pct", "avg_delay")


HUB_PAIR_STATS_SQL = BASE + f"""
SELECT origin, destination, count(*) AS samples,
       {round1_sql('count(*) FILTER (WHERE problem) / count(*) * 100.0')} AS pct,
       {round1_sql('sum(delay) / count(*)')} AS avg_delay
FROM legs GROUP BY ALL HAVING count(*) >= 15"""


def network_daily_delay(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                        config: RunConfig = RunConfig()) -> DataFrame:
    """Network-wide daily punctuality of all legs between main stations."""
    legs = PunctualityRun(spark, tables_dir, as_of, config).legs()
    return _leg_figures("day")(legs).select("day", "legs", "cancelled_legs", "pct", "avg_delay")


NETWORK_DAILY_DELAY_SQL = BASE + f"""
SELECT day, count(*) AS legs, count(*) FILTER (WHERE cancelled) AS cancelled_legs,
       {round1_sql('count(*) FILTER (WHERE problem) / count(*) * 100.0')} AS pct,
       {round1_sql('sum(delay) / count(*)')} AS avg_delay
FROM legs GROUP BY day"""


def weekday_hour_profile(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                         config: RunConfig = RunConfig()) -> DataFrame:
    """Leg punctuality by ISO weekday (1 = Monday) and departure hour, unrounded."""
    legs = PunctualityRun(spark, tables_dir, as_of, config).legs().withColumn(
        "weekday", (F.weekday("day") + 1).cast("int"))
    out = _leg_figures("weekday", "hour", rounded=False)(legs)
    return out.select("weekday", "hour", "legs", "problems", "pct", "avg_delay")


WEEKDAY_HOUR_PROFILE_SQL = BASE + """
SELECT CAST(isodow(day) AS INTEGER) AS weekday, hour, count(*) AS legs,
       count(*) FILTER (WHERE problem) AS problems,
       count(*) FILTER (WHERE problem) / count(*) * 100.0 AS pct, sum(delay) / count(*) AS avg_delay
FROM legs GROUP BY ALL"""


def route_stats_by_month(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                         config: RunConfig = RunConfig()) -> DataFrame:
    """Route-group punctuality per calendar month of the leg, no sample minimum."""
    legs = PunctualityRun(spark, tables_dir, as_of, config).legs().withColumn("leg_month", month_of(F.col("day")))
    out = _leg_figures("leg_month", *GROUP, count_name="samples")(legs)
    return out.select("leg_month", *GROUP, "samples", "pct", "avg_delay")


ROUTE_STATS_BY_MONTH_SQL = BASE + f"""
SELECT strftime(day, '%Y-%m') AS leg_month, origin, destination, hour, count(*) AS samples,
       {round1_sql('count(*) FILTER (WHERE problem) / count(*) * 100.0')} AS pct,
       {round1_sql('sum(delay) / count(*)')} AS avg_delay
FROM legs GROUP BY ALL"""


def route_recent_stats(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                       days_window: int = 30, min_samples: int = 15, config: RunConfig = RunConfig()) -> DataFrame:
    """Headline route-group figures over the recent window only."""
    run = PunctualityRun(spark, tables_dir, as_of, config)
    since = run.as_of - dt.timedelta(days=days_window)
    legs = run.legs().where(F.col("day") >= F.lit(since))
    return route_ops.stats_from_groups(route_ops.grouped_partials(route_ops.route_partials(legs)), min_samples)


ROUTE_RECENT_STATS_SQL = BASE + f""",
rl AS (SELECT * FROM legs WHERE day >= (SELECT as_of FROM params) - INTERVAL 30 DAY),
rg AS (
  SELECT origin, destination, hour, count(*) AS samples,
         count(*) FILTER (WHERE problem) AS problems, sum(delay) AS delay_sum
  FROM rl GROUP BY ALL HAVING count(*) >= 15
),
rt AS (SELECT origin, destination, hour, departure_time, count(*) AS n FROM rl GROUP BY ALL),
rm AS (SELECT origin, destination, hour, first(departure_time ORDER BY n DESC, departure_time) AS typical_time
       FROM rt GROUP BY ALL)
SELECT g.origin, g.destination, g.hour, g.samples,
       {round1_sql('g.problems / g.samples * 100.0')} AS pct,
       {round1_sql('g.delay_sum / g.samples')} AS avg_delay, m.typical_time
FROM rg g JOIN rm m USING (origin, destination, hour)"""


def _top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """First ``k`` rows in ``order``, numbered from 1.

    The limit is a distributed top-k (each partition keeps its best ``k``);
    the numbering then runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def worst_routes(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, k: int = 20,
                 config: RunConfig = RunConfig()) -> DataFrame:
    """The ``k`` least reliable kept route groups."""
    stats = PunctualityRun(spark, tables_dir, as_of, config).route_stats()
    order = [F.col("pct").desc(), F.col("avg_delay").desc(), F.col("samples").desc(),
             F.col("origin"), F.col("destination"), F.col("hour")]
    return _top_k(stats, order, k).select("rank", *GROUP, "samples", "pct", "avg_delay")


WORST_ROUTES_SQL = BASE + """
SELECT CAST(row_number() OVER (ORDER BY pct DESC, avg_delay DESC, samples DESC, origin, destination, hour)
            AS INTEGER) AS rank, origin, destination, hour, samples, pct, avg_delay
FROM stats ORDER BY rank LIMIT 20"""


def worst_trains(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, k: int = 10,
                 config: RunConfig = RunConfig()) -> DataFrame:
    """The ``k`` least reliable long-distance trains."""
    run = PunctualityRun(spark, tables_dir, as_of, config)
    stats = train_stats_op(run.long_distance(), config.min_train_samples)
    order = [F.col("pct").desc(), F.col("avg_delay").desc(), F.col("train_type"), F.col("train_number")]
    return _top_k(stats, order, k).select("rank", "train_type", "train_number", "samples", "pct", "avg_delay")


WORST_TRAINS_SQL = BASE + """
SELECT CAST(row_number() OVER (ORDER BY pct DESC, avg_delay DESC, train_type, train_number) AS INTEGER) AS rank,
       train_type, train_number, samples, pct, avg_delay
FROM trains ORDER BY rank LIMIT 10"""


def leg_delay_gain(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                   config: RunConfig = RunConfig()) -> DataFrame:
    """Delay gained (or recovered) between origin departure and destination arrival, per route group."""
    legs = PunctualityRun(spark, tables_dir, as_of, config).legs().where(~F.col("cancelled"))
    agg = legs.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("legs"), F.avg("origin_delay").alias("mean_origin_delay"),
        F.avg("delay").alias("mean_arrival_delay"), F.avg(F.col("delay") - F.col("origin_delay")).alias("mean_gain"))
    return agg


LEG_DELAY_GAIN_SQL = BASE + """
SELECT origin, destination, hour, count(*) AS legs, avg(origin_delay) AS mean_origin_delay,
       avg(delay) AS mean_arrival_delay, avg(delay - origin_delay) AS mean_gain
FROM legs WHERE NOT cancelled GROUP BY ALL"""


def hub_station_coverage(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                         config: RunConfig = RunConfig()) -> DataFrame:
    """How much each configured hub contributes as origin and destination."""
    run = PunctualityRun(spark, tables_dir, as_of, config)
    hubs = run.table("hub_stations").select("hub_name", "list_position")
    departures, arrivals = run.departures(), run.arrivals()
    deps = departures.groupBy(F.col("origin").alias("hub_name")).agg(F.count(F.lit(1)).alias("departures"))
    arrs = arrivals.groupBy(F.col("destination").alias("hub_name")).agg(F.count(F.lit(1)).alias("arrivals"))
    # Legs from the same departures and arrivals, so their scans and shuffles are shared.
    legs = leg_ops.pair_legs(departures, arrivals, run.config)
    groups = route_ops.grouped_partials(route_ops.route_partials(legs)).select(*GROUP, "n", "samples")
    frm = groups.groupBy(F.col("origin").alias("hub_name")).agg(
        F.sum("n").alias("legs_from"),
        F.countDistinct(F.when(F.col("samples") >= config.min_route_samples,
                               F.struct("destination", "hour"))).alias("kept_groups_from"))
    to = groups.groupBy(F.col("destination").alias("hub_name")).agg(F.sum("n").alias("legs_to"))
    out = reduce(lambda a, b: a.join(b, "hub_name", "left"), [hubs, deps, arrs, frm, to])
    return out.select("hub_name", "list_position",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("departures", "arrivals", "legs_from", "legs_to", "kept_groups_from")])


HUB_STATION_COVERAGE_SQL = BASE + """
SELECT h.hub_name, h.list_position,
  (SELECT count(*) FROM dep WHERE origin = h.hub_name) AS departures,
  (SELECT count(*) FROM arr WHERE destination = h.hub_name) AS arrivals,
  (SELECT count(*) FROM legs WHERE origin = h.hub_name) AS legs_from,
  (SELECT count(*) FROM legs WHERE destination = h.hub_name) AS legs_to,
  (SELECT count(*) FROM stats WHERE origin = h.hub_name) AS kept_groups_from
FROM hub_stations h"""


def route_rolling_delay(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                        span_days: int = 7, config: RunConfig = RunConfig()) -> DataFrame:
    """Trailing seven-day mean of the daily delay points of each kept group."""
    daily = PunctualityRun(spark, tables_dir, as_of, config).route_daily()
    dn = F.datediff("day", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy(*GROUP).orderBy("_dn").rangeBetween(-(span_days - 1), 0)
    return (daily.withColumn("_dn", dn)
                 .select(*GROUP, "day", F.avg("delay").over(w).alias("rolling_delay"),
                         F.count(F.lit(1)).over(w).alias("days_with_legs"),
                         F.count_if("cancelled").over(w).alias("cancelled_days")))


ROUTE_ROLLING_DELAY_SQL = BASE + """
SELECT origin, destination, hour, day, avg(delay) OVER w AS rolling_delay,
       count(*) OVER w AS days_with_legs, count(*) FILTER (WHERE cancelled) OVER w AS cancelled_days
FROM daily
WINDOW w AS (PARTITION BY origin, destination, hour ORDER BY day
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""


def route_cancellation_streaks(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                               config: RunConfig = RunConfig()) -> DataFrame:
    """Longest run of consecutive cancelled days per kept group in the recent window.

    Consecutive dates share ``day - rank`` (gaps and islands), so streaks
    are an aggregation, with no per-group loop.
    """
    daily = PunctualityRun(spark, tables_dir, as_of, config).route_daily().where(F.col("cancelled"))
    dn = F.datediff("day", F.lit("1970-01-01").cast("date"))
    islands = daily.withColumn(
        "_island", dn - F.row_number().over(Window.partitionBy(*GROUP).orderBy("day")))
    streaks = islands.groupBy(*GROUP, "_island").agg(F.count(F.lit(1)).alias("_len"), F.min("day").alias("_start"))
    best = streaks.groupBy(*GROUP).agg(
        F.min_by(F.struct("_len", "_start"), F.struct(-F.col("_len"), F.col("_start"))).alias("_best"),
        F.count(F.lit(1)).alias("streaks"))
    return best.select(*GROUP, F.col("_best._len").cast("int").alias("longest_streak"),
                       F.col("_best._start").alias("streak_start"), "streaks")


ROUTE_CANCELLATION_STREAKS_SQL = BASE + """,
isl AS (
  SELECT origin, destination, hour, day,
         day - CAST(row_number() OVER (PARTITION BY origin, destination, hour ORDER BY day) AS INTEGER) AS island
  FROM daily WHERE cancelled
),
st AS (SELECT origin, destination, hour, island, count(*) AS len, min(day) AS start FROM isl GROUP BY ALL)
SELECT origin, destination, hour, CAST(first(len ORDER BY len DESC, start) AS INTEGER) AS longest_streak,
       first(start ORDER BY len DESC, start) AS streak_start, count(*) AS streaks
FROM st GROUP BY ALL"""


# The numbers of a (ride, day), and the route group of each of its legs, as rows of one shape.
_FUNNEL_ROWS_SQL = f"""concat(
  array(struct(string(null) AS origin, string(null) AS destination, int(null) AS hour, hub_rows, planned, departures, arrivals,
               CASE WHEN day IS NULL THEN 0L ELSE departures * arrivals END AS joined, 0L AS legs)),
  transform(CASE WHEN day IS NOT NULL THEN {leg_ops.PAIRS_SQL} ELSE array() END, l ->
            struct(l.origin AS origin, l.destination AS destination, l.hour AS hour, 0L AS hub_rows, 0L AS planned,
                   0L AS departures, 0L AS arrivals, 0L AS joined, 1L AS legs)))"""


def leg_funnel(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
               min_samples: int = 15, config: RunConfig = RunConfig()) -> DataFrame:
    """Row counts at each stage of leg matching and route grouping, all from one scan.

    Every (ride, day) gives its own numbers and its legs' route groups.  Both
    are summed by route group, where the numbers share the group without an
    origin, and the sums become the stages.
    """
    calls = leg_ops.hub_calls(PunctualityRun(spark, tables_dir, as_of, config).hub_stops())
    rides = calls.groupBy("ride_id", "day").agg(
        F.sum("calls").alias("hub_rows"), F.sum("departures").alias("planned"), F.count("dep").alias("departures"),
        F.count("arr").alias("arrivals"), F.collect_list(F.struct("station", "dep", "arr")).alias("calls"))
    counted = ["hub_rows", "planned", "departures", "arrivals", "joined", "legs"]
    groups = rides.select(F.inline(F.expr(_FUNNEL_ROWS_SQL))).groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in counted])
    totals = groups.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counted], F.count("origin").alias("groups"),
                        F.count_if(F.col("origin").isNotNull() & (F.col("legs") >= min_samples)).alias("kept"))
    stages = {"origin_hubs": "hub_rows", "origin_planned": "planned", "origin_dedup": "departures", "dest_hubs": "hub_rows",
              "dest_dedup": "arrivals", "joined": "joined", "legs": "legs", "groups": "groups", "groups_kept": "kept"}
    return totals.select(F.inline(F.array(*[F.struct(F.lit(stage).alias("stage"), F.col(c).alias("row_count"))
                                            for stage, c in stages.items()])))


LEG_FUNNEL_SQL = BASE + """
SELECT 'origin_hubs' AS stage, count(*) AS row_count FROM hub
UNION ALL SELECT 'origin_planned', count(*) FROM hub WHERE departure_planned_time IS NOT NULL
UNION ALL SELECT 'origin_dedup', count(*) FROM dep
UNION ALL SELECT 'dest_hubs', count(*) FROM hub
UNION ALL SELECT 'dest_dedup', count(*) FROM arr
UNION ALL SELECT 'joined', count(*) FROM dep d JOIN arr a ON d.ride_id IS NOT DISTINCT FROM a.ride_id AND d.day = a.day
UNION ALL SELECT 'legs', count(*) FROM legs
UNION ALL SELECT 'groups', count(*) FROM groups
UNION ALL SELECT 'groups_kept', count(*) FROM stats"""


def station_hour_heatmap(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                         config: RunConfig = RunConfig()) -> DataFrame:
    """Arrivals and their problem share at every main station in every hour of the day.

    A ride counts once per station and day, by its last report.  Hours
    without arrivals have a row too, with a null share.
    """
    run = PunctualityRun(spark, tables_dir, as_of, config)
    calls = leg_ops.last_calls(run.hub_stops()).where(F.col("arrival_hour").isNotNull())
    counts = calls.groupBy(F.col("destination").alias("station"), F.col("arrival_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(F.col("cancelled") | (F.col("delay") >= config.late_minutes)).alias("problems"))
    cells = run.table("hub_stations").select(F.col("hub_name").alias("station"),
                                             F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return (cells.join(counts, ["station", "hour"], "left").fillna(0, ["arrivals", "problems"])
            .withColumn("pct", F.when(F.col("arrivals") > 0, round1("problems / arrivals * 100.0D"))))


STATION_HOUR_HEATMAP_SQL = BASE + f""",
calls AS (
  SELECT a.destination AS station, hour(h.arrival_planned_time) AS hour, a.cancelled OR a.delay >= 20 AS problem
  FROM arr a JOIN hub h ON a.source_order = h.source_order WHERE h.arrival_planned_time IS NOT NULL
)
SELECT s.hub_name AS station, CAST(g.hour AS INTEGER) AS hour, count(c.station) AS arrivals,
       count(*) FILTER (WHERE c.problem) AS problems,
       CASE WHEN count(c.station) > 0
            THEN {round1_sql('count(*) FILTER (WHERE c.problem) / count(c.station) * 100.0')} END AS pct
FROM hub_stations s CROSS JOIN range(24) g(hour) LEFT JOIN calls c ON c.station = s.hub_name AND c.hour = g.hour
GROUP BY ALL"""
