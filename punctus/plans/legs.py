"""Jobs exposing the two sides of route legs and the legs themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from punctus.config import RunConfig
from punctus.plans.context import PunctualityRun
from punctus.plans.sql_fragments import LEGS


def hub_departures(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                   config: RunConfig = RunConfig()) -> DataFrame:
    """First recorded departure of each ride from each main station per day."""
    return PunctualityRun(spark, tables_dir, as_of, config).departures().drop("origin_delay", "origin_train_number")


def hub_arrivals(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                 config: RunConfig = RunConfig()) -> DataFrame:
    """Last recorded call of each ride at each main station per day."""
    return PunctualityRun(spark, tables_dir, as_of, config).arrivals()


def route_legs(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
               config: RunConfig = RunConfig()) -> DataFrame:
    """Origin-to-destination legs between main stations of the same ride and day."""
    return PunctualityRun(spark, tables_dir, as_of, config).legs().drop("origin_delay", "origin_train_number")


HUB_DEPARTURES_SQL = "WITH" + LEGS + "\nSELECT * EXCLUDE (origin_delay) FROM dep"

HUB_ARRIVALS_SQL = "WITH" + LEGS + "\nSELECT * FROM arr"

ROUTE_LEGS_SQL = "WITH" + LEGS + "\nSELECT * EXCLUDE (origin_delay) FROM legs"
