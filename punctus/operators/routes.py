"""Route-group figures: per origin, destination and hour of planned departure.

Legs are first reduced to *partials* per (group, day, departure time):
leg count, problem count, delay sum and whether any leg was cancelled.
That aggregation is combined map-side, so however many legs a busy group
has, the shuffle carries at most one row per partial key and task.  The
partials are bounded by main stations squared x 24 hours x days x clock
times, and every later figure (headline statistics, daily points,
cancelled days, series) is an exact merge of them: counts and integer
delay sums add up, and the mode of the departure time is taken from summed
per-time counts.

The partials are laid out by group once; the statistics, the daily points
and their joins then reuse that layout without further shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctus.config import RunConfig
from punctus.functions.delays import round1

GROUP = ("origin", "destination", "hour")

DAY_POINT = "struct<date:string,delay:bigint,cancelled:boolean>"
DAYS_TYPE = f"array<{DAY_POINT}>"


def route_partials(legs: DataFrame) -> DataFrame:
    """Per (origin, destination, hour, day, departure_time): n, problems, delay_sum, any_cancelled."""
    return (legs.groupBy(*GROUP, "day", "departure_time")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_if("problem").alias("problems"),
                     F.sum("delay").alias("delay_sum"),
                     F.count_if("cancelled").alias("cancelled_legs")))


def grouped_partials(partials: DataFrame) -> DataFrame:
    """Partials laid out by group, each row carrying its group's totals.

    Window aggregates over the group add the leg count, problem count,
    delay sum and typical departure time (most frequent, earliest on a
    tie).  Everything downstream is then a narrow step or an aggregation
    on keys that extend the group, so no further shuffle is needed.
    """
    by_group = Window.partitionBy(*GROUP)
    by_time = Window.partitionBy(*GROUP, "departure_time")
    g = (partials.repartition(*GROUP)
                 .withColumn("time_n", F.sum("n").over(by_time))
                 .withColumn("samples", F.sum("n").over(by_group))
                 .withColumn("problems_all", F.sum("problems").over(by_group))
                 .withColumn("delay_all", F.sum("delay_sum").over(by_group))
                 .withColumn("typical_time", F.min_by(
                     "departure_time", F.struct(-F.col("time_n"), F.col("departure_time"))).over(by_group)))
    return g


def group_counts(partials: DataFrame, min_samples: int) -> DataFrame:
    """Leg count of every route group, and whether it reaches ``min_samples``."""
    return (partials.groupBy(*GROUP).agg(F.sum("n").alias("samples"))
                    .withColumn("kept", F.col("samples") >= F.lit(min_samples)))


def _figures(samples: str = "samples", problems: str = "problems_all", delay: str = "delay_all"):
    return [round1(f"{problems} / {samples} * 100.0D").alias("pct"),
            round1(f"{delay} / {samples}").alias("avg_delay")]


def stats_from_groups(groups: DataFrame, min_samples: int) -> DataFrame:
    """Headline figures of groups with at least ``min_samples`` legs.

    pct is the problem share times 100 and avg_delay the mean leg delay
    (cancelled legs included), both rounded to one decimal as Python's
    ``round`` does.  typical_time is the most frequent departure time, the
    earliest one on a tie.
    """
    kept = groups.where(F.col("samples") >= F.lit(min_samples))
    agg = kept.groupBy(*GROUP).agg(*[F.first(c).alias(c) for c in
                                     ("samples", "problems_all", "delay_all", "typical_time")])
    return agg.select(*GROUP, "samples", *_figures(), "typical_time")


def _day_points(groups: DataFrame, min_samples: int) -> DataFrame:
    """Per kept group and day: the group totals plus the day's legs, delay sum and cancel state."""
    kept = groups.where(F.col("samples") >= F.lit(min_samples))
    return kept.groupBy(*GROUP, "day").agg(
        *[F.first(c).alias(c) for c in ("samples", "problems_all", "delay_all", "typical_time")],
        F.sum("n").alias("day_n"), F.sum("delay_sum").alias("day_delay_sum"),
        (F.sum("cancelled_legs") > 0).alias("cancelled"))


def _day_delay() -> F.Column:
    return F.when(~F.col("cancelled"),
                  F.bround(F.col("day_delay_sum") / F.col("day_n"), 0).cast("long"))


def daily_from_groups(groups: DataFrame, since: dt.date, min_samples: int) -> DataFrame:
    """Daily points of kept groups on days on or after ``since`` (no upper bound).

    One cancelled leg blanks the day: delay is null and cancelled true.
    Otherwise delay is the day's mean leg delay rounded half to even.
    """
    days = _day_points(groups, min_samples).where(F.col("day") >= F.lit(since))
    return days.select(*GROUP, "day", _day_delay().alias("delay"), "cancelled")


def series_gate(config: RunConfig) -> F.Column:
    """Whether the rounded figures of a group call for its daily series."""
    return ((F.col("avg_delay") >= F.lit(config.detail_min_delay))
            | (F.col("pct") >= F.lit(config.detail_min_pct)))


def group_summaries(groups: DataFrame, since: dt.date, config: RunConfig = RunConfig()) -> DataFrame:
    """One row per kept group: figures, cancelled recent days and the gated series.

    cancelled_count counts recent *days* with a cancellation, whether or
    not the series is shown.  days is null when the gate on the rounded
    figures fails, an empty list when it passes without recent legs, and
    otherwise the recent points sorted by date.
    """
    points = _day_points(groups, config.min_route_samples)
    recent = F.col("day") >= F.lit(since)
    point = F.struct(F.date_format("day", "yyyy-MM-dd").alias("date"),
                     _day_delay().alias("delay"), F.col("cancelled"))
    per_group = points.groupBy(*GROUP).agg(
        *[F.first(c).alias(c) for c in ("samples", "problems_all", "delay_all", "typical_time")],
        F.count_if(recent & F.col("cancelled")).alias("cancelled_count"),
        F.sort_array(F.collect_list(F.when(recent, point))).alias("_days"))
    figures = per_group.select(*GROUP, "samples", *_figures(), "typical_time", "cancelled_count", "_days")
    return figures.withColumn(
        "days", F.when(series_gate(config), F.col("_days")).cast(DAYS_TYPE)).drop("_days")


def route_key() -> F.Column:
    """Report key: origin|destination|hour, the hour unpadded."""
    return F.concat_ws("|", F.col("origin"), F.col("destination"), F.col("hour").cast("string"))


def report_entries(summaries: DataFrame) -> DataFrame:
    """Route entries as the report holds them, keyed by :func:`route_key`."""
    return summaries.select(*GROUP, route_key().alias("route_key"), "samples", "pct", "avg_delay",
                            "typical_time", "cancelled_count", "days")
