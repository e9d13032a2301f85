"""Train-number jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from punctus.config import RunConfig
from punctus.operators import trains as train_ops
from punctus.plans.context import PunctualityRun
from punctus.plans.sql_fragments import ROUTE_STATS


def train_stats(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                config: RunConfig = RunConfig()) -> DataFrame:
    """Problem share and mean arrival delay per train number over the requested months."""
    run = PunctualityRun(spark, tables_dir, as_of, config)
    return train_ops.train_stats(run.long_distance(), config.min_train_samples)


def train_report_entries(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                         config: RunConfig = RunConfig()) -> DataFrame:
    """Kept trains under their report key."""
    stats = train_stats(spark, tables_dir, as_of, config)
    return train_ops.train_entries(stats).drop(*train_ops.TRAIN)


TRAIN_STATS_SQL = "WITH" + ROUTE_STATS + "\nSELECT * FROM trains"

TRAIN_REPORT_ENTRIES_SQL = ("WITH" + ROUTE_STATS +
                            "\nSELECT train_type || ' ' || train_number AS train_key, samples, pct, avg_delay FROM trains")
