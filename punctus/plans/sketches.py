"""A store of small summaries that answers delay quantiles for any span of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctus.config import RunConfig
from punctus.functions.delays import arrival_delay
from punctus.operators.stops import keep_categories
from punctus.sources.publish import job_home, replace_months
from punctus.sources.tables import apply_aliases, read_table

# Size of a quantile sketch: ranks are within about 0.3% of the exact ones, also after merging.
SKETCH_SIZE = 1_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def month_sketches(stops: DataFrame) -> DataFrame:
    """One row per month and station: the number of stops and a sketch of their arrival delays.

    Sketches are built where the rows lie and merged, so a busy station needs no large task.
    """
    return stops.groupBy("month", "station_name").agg(
        F.count(F.lit(1)).alias("stops"), F.kll_sketch_agg_bigint(arrival_delay(), SKETCH_SIZE).alias("delays"))


def store_months(spark: SparkSession, tables_dir: str, store_dir: str, months: list[str] | None = None,
                 config: RunConfig = RunConfig()) -> None:
    """Summarise months (all by default) and replace their rows in the store; others stay as they are."""
    events = read_table(spark, tables_dir, "stop_events")
    if months is None:
        months = [r.month for r in events.select("month").distinct().collect()]
    rows = keep_categories(events.where(F.col("month").isin(months)), config).where("station_name IS NOT NULL")
    replace_months(month_sketches(apply_aliases(rows, spark, tables_dir)), months, store_dir)


def span_quantiles(store: DataFrame, spans: DataFrame) -> DataFrame:
    """Delay quantiles of every station for spans (``first_month``, ``last_month``), from stored sketches alone."""
    inside = (F.col("month") >= F.col("first_month")) & (F.col("month") <= F.col("last_month"))
    # The months of each span, a table as small as the calendar, then an ordinary join by month.
    members = spans.join(store.select("month").distinct(), inside)
    merged = store.join(members, "month").groupBy("first_month", "last_month", "station_name").agg(
        F.sum("stops").alias("stops"), F.kll_merge_agg_bigint("delays", SKETCH_SIZE).alias("delays"))
    return merged.select("first_month", "last_month", "station_name", "stops", *[
        F.kll_sketch_get_quantile_bigint("delays", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def monthly_sketch_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                         config: RunConfig = RunConfig()) -> DataFrame:
    """Store a summary of every month, then give the delay quantiles of all spans of months."""
    target = store_dir or job_home(spark, tables_dir, "delay-sketches")
    store_months(spark, tables_dir, target, config=config)
    store = spark.read.schema("station_name string, stops bigint, delays binary, month string").parquet(target)
    delivered = read_table(spark, tables_dir, "stop_events").select("month").distinct()
    first, last = delivered.select(F.col("month").alias("first_month")), delivered.select(F.col("month").alias("last_month"))
    return span_quantiles(store, first.join(last, F.col("first_month") <= F.col("last_month")))
