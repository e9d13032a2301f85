"""Comparing reports: what changed between two runs, and how far a report foretells the weeks after it."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctus.config import RunConfig
from punctus.functions.dates import shift_month
from punctus.operators.routes import GROUP
from punctus.plans.context import PunctualityRun
from punctus.plans.sql_fragments import LEGS

FIGURES = ("samples", "pct", "avg_delay", "typical_time", "cancelled_count")


def month_earlier(day: dt.date) -> dt.date:
    """The same day of the month before, or that month's last day if it is shorter."""
    year, month = shift_month(day.year, day.month, 1)
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def report_diff(spark: SparkSession, tables_dir: str, new_as_of: dt.date | str | None = None,
                old_as_of: dt.date | str | None = None, config: RunConfig = RunConfig()) -> DataFrame:
    """Route figures of two reports side by side, by default of the newest run and one a month earlier.

    ``change`` is added, removed, changed or unchanged; figures that a
    report lacks are null.
    """
    new = PunctualityRun(spark, tables_dir, new_as_of, config)
    old = PunctualityRun(spark, tables_dir, old_as_of or month_earlier(new.as_of), config)

    def figures(run: PunctualityRun, name: str) -> DataFrame:
        return run.route_entries().select("route_key", F.struct(*FIGURES).alias(name))

    both = figures(old, "old").join(figures(new, "new"), "route_key", "full")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old") != F.col("new"), "changed").otherwise("unchanged"))
    return both.select("route_key", change.alias("change"),
                       *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in FIGURES for side in ("old", "new")])


def report_backtest(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, test_days: int = 30,
                    min_samples: int = 15, config: RunConfig = RunConfig()) -> DataFrame:
    """Problem shares of route groups before the last ``test_days`` days against those within them.

    Groups are put in bands of ten percent by their earlier share.  In a
    report that can be trusted, both shares of a band are close.
    """
    run = PunctualityRun(spark, tables_dir, as_of, config)
    past = F.col("day") < F.lit(run.as_of - dt.timedelta(days=test_days))
    groups = run.legs().groupBy(*GROUP).agg(
        F.count_if(past).alias("n"), F.count_if(past & F.col("problem")).alias("p"),
        F.count_if(~past).alias("test_n"), F.count_if(~past & F.col("problem")).alias("test_p"),
    ).where(F.col("n") >= min_samples)
    return groups.groupBy(F.expr("cast(p * 10 div n * 10 as int)").alias("band")).agg(
        F.count(F.lit(1)).alias("groups"), F.sum("test_n").alias("test_legs"),
        F.expr("sum(p / n * 100 * test_n) / nullif(sum(test_n), 0)").alias("forecast_pct"),
        F.expr("sum(test_p) / nullif(sum(test_n), 0) * 100").alias("observed_pct"))


REPORT_BACKTEST_SQL = "WITH" + LEGS + """,
marked AS (SELECT *, day < (SELECT as_of FROM params) - INTERVAL 30 DAY AS past FROM legs),
shares AS (
  SELECT origin, destination, hour, count(*) AS n, count(*) FILTER (WHERE problem) AS p
  FROM marked WHERE past GROUP BY ALL HAVING count(*) >= 15
),
test AS (SELECT * FROM marked WHERE NOT past)
SELECT CAST(s.p * 10 // s.n * 10 AS INTEGER) AS band, count(DISTINCT (s.origin, s.destination, s.hour)) AS groups,
       count(t.day) AS test_legs, avg(s.p / s.n * 100) FILTER (WHERE t.day IS NOT NULL) AS forecast_pct,
       count(*) FILTER (WHERE t.problem) / nullif(count(t.day), 0) * 100 AS observed_pct
FROM shares s LEFT JOIN test t USING (origin, destination, hour) GROUP BY band"""
