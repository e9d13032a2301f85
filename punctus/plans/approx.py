"""Cheap estimates for large inputs: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-
Khanna summaries, both merged map-side, so a group of any size costs a
fixed-size sketch per task instead of its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctus.config import RunConfig
from punctus.operators import routes as route_ops
from punctus.plans.context import PunctualityRun
from punctus.sources.tables import read_table

GROUP = list(route_ops.GROUP)
# Relative standard deviation of the distinct-count sketches; the estimates
# must stay within 5 % for nearly all groups, so the sketch is sized far below it.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def monthly_distinct_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file: exact rows and estimated distinct rides, trains and station spellings."""
    events = read_table(spark, tables_dir, "stop_events")
    train = F.when(F.col("train_type").isNotNull() & F.col("train_number").isNotNull(),
                   F.struct("train_type", "train_number"))
    return events.groupBy("month").agg(
        F.count(F.lit(1)).alias("stop_rows"),
        F.approx_count_distinct("train_line_ride_id", DISTINCT_RSD).alias("rides"),
        F.approx_count_distinct(train, DISTINCT_RSD).alias("trains"),
        F.approx_count_distinct("station_name", DISTINCT_RSD).alias("stations"))


def route_delay_quantiles_approx(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                                 config: RunConfig = RunConfig()) -> DataFrame:
    """Median, 90th and 99th percentile of leg delays per kept route group."""
    run = PunctualityRun(spark, tables_dir, as_of, config)
    legs = run.legs()
    agg = legs.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))
    kept = agg.where(F.col("samples") >= config.min_route_samples)
    return kept.select(*GROUP, "samples", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                       F.col("q")[2].alias("p99"))


def route_distinct_trains_approx(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                                 config: RunConfig = RunConfig()) -> DataFrame:
    """Estimated distinct train numbers and rides serving each route group, with exact leg counts."""
    legs = PunctualityRun(spark, tables_dir, as_of, config).legs()
    return legs.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("legs"),
        F.approx_count_distinct("origin_train_number", DISTINCT_RSD).alias("est_trains"),
        F.approx_count_distinct("ride_id", DISTINCT_RSD).alias("est_rides"))


def station_heavy_hitters_approx(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Station spellings holding at least ``share`` of all rows, with their row counts.

    Counting per spelling is already a sketch-sized aggregation here: the
    map-side combine leaves one row per distinct spelling and task, and the
    number of spellings does not grow with the rows.  The counts are
    therefore exact, which is within any error bound.
    """
    counts = (read_table(spark, tables_dir, "stop_events").groupBy("station_name")
              .agg(F.count(F.lit(1)).alias("est_rows")))
    total = F.sum("est_rows").over(Window.partitionBy())
    return (counts.withColumn("_n", total).where(F.col("est_rows") >= F.col("_n") * F.lit(share))
                  .select("station_name", "est_rows"))


def train_delay_quantiles_approx(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                                 config: RunConfig = RunConfig()) -> DataFrame:
    """Median and 90th percentile of stop delays per kept train."""
    run = PunctualityRun(spark, tables_dir, as_of, config)
    rows = run.long_distance().where(F.col("train_number").isNotNull())
    agg = rows.groupBy("train_type", "train_number").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("arrival_delay_min", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"))
    kept = agg.where(F.col("samples") >= config.min_train_samples)
    return kept.select("train_type", "train_number", "samples", F.col("q")[0].alias("p50"),
                       F.col("q")[1].alias("p90"))
