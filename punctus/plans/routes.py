"""Route-group jobs: headline figures, daily points, series and report entries."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctus.config import RunConfig
from punctus.operators import routes as route_ops
from punctus.plans.context import PunctualityRun
from punctus.plans.sql_fragments import ROUTE_STATS

GROUP = list(route_ops.GROUP)


def route_stats(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                min_samples: int = 15, config: RunConfig = RunConfig()) -> DataFrame:
    """Samples, problem %, mean delay and typical departure time per kept route group."""
    return PunctualityRun(spark, tables_dir, as_of, config).route_stats(min_samples)


def route_group_counts(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                       min_samples: int = 15, config: RunConfig = RunConfig()) -> DataFrame:
    """Leg count of every route group before the sample minimum, and whether it is kept."""
    run = PunctualityRun(spark, tables_dir, as_of, config)
    return route_ops.group_counts(run.partials(), min_samples)


def route_daily(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                days_window: int = 30, config: RunConfig = RunConfig()) -> DataFrame:
    """Daily delay points of kept groups in the recent window; a cancellation blanks the day."""
    return PunctualityRun(spark, tables_dir, as_of, config).route_daily(days_window)


def route_cancelled_days(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                         days_window: int = 30, config: RunConfig = RunConfig()) -> DataFrame:
    """Number of recent days with a cancellation, for every kept group."""
    run = PunctualityRun(spark, tables_dir, as_of, config)
    return run.route_summaries(days_window).select(*GROUP, "cancelled_count")


def route_series(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                 config: RunConfig = RunConfig()) -> DataFrame:
    """Recent daily series of kept groups that look unreliable; null for the others."""
    run = PunctualityRun(spark, tables_dir, as_of, config)
    return run.route_summaries().select(*GROUP, "days")


def route_report_entries(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                         config: RunConfig = RunConfig()) -> DataFrame:
    """Kept route groups under their report key, with cancelled days and series."""
    return PunctualityRun(spark, tables_dir, as_of, config).route_entries().drop(*GROUP)


ROUTE_STATS_SQL = "WITH" + ROUTE_STATS + "\nSELECT * FROM stats"

ROUTE_GROUP_COUNTS_SQL = ("WITH" + ROUTE_STATS +
                          "\nSELECT origin, destination, hour, samples, samples >= 15 AS kept FROM groups")

ROUTE_DAILY_SQL = "WITH" + ROUTE_STATS + "\nSELECT * FROM daily"

ROUTE_CANCELLED_DAYS_SQL = "WITH" + ROUTE_STATS + "\nSELECT * FROM cancelled_days"

ROUTE_SERIES_SQL = "WITH" + ROUTE_STATS + "\nSELECT * FROM series"

ROUTE_REPORT_ENTRIES_SQL = "WITH" + ROUTE_STATS + """
SELECT s.origin || '|' || s.destination || '|' || CAST(s.hour AS VARCHAR) AS route_key,
       s.samples, s.pct, s.avg_delay, s.typical_time, c.cancelled_count, r.days
FROM stats s JOIN cancelled_days c USING (origin, destination, hour)
JOIN series r USING (origin, destination, hour)"""
