"""Lasting changes in the delay level of route groups."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctus.config import RunConfig
from punctus.functions.levels import level_starts
from punctus.operators.routes import GROUP
from punctus.plans.context import PunctualityRun

LEVEL_SCHEMA = ("origin string, destination string, hour int, first_day date, last_day date, days bigint, "
                "mean_delay double, change double")


def delay_levels(daily: DataFrame, min_days: int, strictness: float) -> DataFrame:
    """The levels of every route group's series of daily values (``day``, ``value``).

    A group has one row per day, so a series is short however many legs it stands for.
    """
    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day").reset_index(drop=True)
        starts = level_starts(series["value"], min_days, strictness)
        levels = [series.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(series)])]
        out = pd.DataFrame({"first_day": [x["day"].iloc[0] for x in levels], "last_day": [x["day"].iloc[-1] for x in levels],
                            "days": [len(x) for x in levels], "mean_delay": [x["value"].mean() for x in levels]})
        out["change"] = out["mean_delay"].diff()
        for i, name in enumerate(GROUP):
            out.insert(i, name, series[name].iloc[0])
        return out

    levels = daily.groupBy(*GROUP).applyInPandas(cut, LEVEL_SCHEMA)
    return levels.withColumn("change", F.when(~F.isnan("change"), F.col("change")))


def route_delay_shifts(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, min_days: int = 7,
                       strictness: float = 2, config: RunConfig = RunConfig()) -> DataFrame:
    """Levels of mean daily delay of the route groups in the report, and the change from one to the next."""
    legs = PunctualityRun(spark, tables_dir, as_of, config).legs()
    daily = legs.groupBy(*GROUP, "day").agg(F.count(F.lit(1)).alias("legs"), F.avg("delay").alias("value"))
    enough = daily.withColumn("samples", F.sum("legs").over(Window.partitionBy(*GROUP))).where(
        F.col("samples") >= config.min_route_samples)
    return delay_levels(enough.select(*GROUP, "day", "value"), min_days, strictness)
