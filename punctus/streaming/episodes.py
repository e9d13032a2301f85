"""Episodes of trouble at stations, kept up to date as reports stream in.

An episode is a chain of problem stops at one station in which each comes
less than ``quiet`` after the one before.  The table of episodes grows by what
a batch changes: it adds new and longer episodes and marks those that others
have absorbed.  A batch looks only at episodes near its own reports, and
reads nothing that it or a later batch has written, so it can be repeated.
Reports may come in any order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctus.config import RunConfig
from punctus.operators.stops import keep_categories, with_delays
from punctus.sources.publish import path_exists
from punctus.sources.tables import apply_aliases
from punctus.streaming.jobs import _run_available, stop_event_stream

EPISODE = ("station_name", "started", "ended", "stops", "cancelled")
STORED_SCHEMA = ("station_name string, started timestamp_ntz, ended timestamp_ntz, stops array<string>, "
                 "cancelled array<string>, absorbed boolean, batch_id bigint")


def joined_ids(name: str) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)


def chain(episodes: DataFrame, quiet: dt.timedelta, *part: str) -> DataFrame:
    """Join episodes of each part that lie less than ``quiet`` apart."""
    order = Window.partitionBy(*part).orderBy("started", "ended")
    until = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.when(until.isNull() | (F.col("started") - until >= F.lit(quiet)), F.col("started"))
    marked = episodes.withColumn("_first", first)
    return (marked.withColumn("_first", F.last("_first", True).over(order)).groupBy(*part, "_first")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), joined_ids("stops"), joined_ids("cancelled"))
            .drop("_first"))


def episodes_of(reports: DataFrame, quiet: dt.timedelta) -> DataFrame:
    """The episodes among (station_name, at, id, is_canceled).

    Chained by station and day first, so that a busy station's reports are
    spread over tasks; what is left for the whole station is short.
    """
    single = reports.groupBy("station_name", "at").agg(
        F.collect_set("id").alias("stops"), F.collect_set(F.when(F.col("is_canceled"), F.col("id"))).alias("cancelled"))
    days = chain(single.select("station_name", F.col("at").cast("date").alias("day"), F.col("at").alias("started"),
                               F.col("at").alias("ended"), "stops", "cancelled"), quiet, "station_name", "day")
    return chain(days.drop("day"), quiet, "station_name").select(*EPISODE)


def current_episodes(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """The episodes after all batches, or after those before ``before``."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], STORED_SCHEMA).select(*EPISODE)
    stored = spark.read.schema(STORED_SCHEMA).parquet(table_dir)
    if before is not None:
        stored = stored.where(F.col("batch_id") < before)
    latest = stored.groupBy("station_name", "started").agg(
        F.max_by(F.struct("ended", "stops", "cancelled", "absorbed"), "batch_id").alias("e"))
    return latest.select("station_name", "started", "e.*").where("NOT absorbed").select(*EPISODE)


def near(old: DataFrame, new: DataFrame, quiet: dt.timedelta) -> DataFrame:
    """The ``old`` episodes that lie less than ``quiet`` from one of ``new`` at the same station."""
    def by_day(episodes: DataFrame, margin: dt.timedelta) -> DataFrame:
        first, last = (F.col("started") - F.lit(margin)).cast("date"), (F.col("ended") + F.lit(margin)).cast("date")
        return episodes.withColumn("day", F.explode(F.sequence(first, last)))
    o, n = by_day(old, dt.timedelta()).alias("o"), by_day(new, quiet).alias("n")
    close = ((F.col("o.station_name") == F.col("n.station_name")) & (F.col("o.day") == F.col("n.day"))
             & (F.col("o.started") - F.col("n.ended") < F.lit(quiet)) & (F.col("n.started") - F.col("o.ended") < F.lit(quiet)))
    return o.join(n, close, "left_semi").drop("day").dropDuplicates(["station_name", "started"])


def disruption_stream(spark: SparkSession, landing_dir: str, tables_dir: str, table_dir: str, checkpoint_dir: str,
                      quiet: dt.timedelta, config: RunConfig = RunConfig(), file_glob: str = "*.parquet",
                      files_per_batch: int | None = None) -> None:
    """Process what has landed since the last start, then stop."""
    rows = stop_event_stream(spark, landing_dir, file_glob, files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        s.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        problems = with_delays(keep_categories(batch, config), config).where("is_problem AND station_name IS NOT NULL")
        reports = apply_aliases(problems, s, tables_dir).withColumn(
            "at", F.coalesce("arrival_planned_time", "departure_planned_time")).where("at IS NOT NULL")
        new = episodes_of(reports, quiet).persist()
        touched = near(current_episodes(s, table_dir, batch_id), new, quiet).persist()
        merged = chain(touched.unionByName(new), quiet, "station_name").select(*EPISODE)
        absorbed = touched.join(merged.select("station_name", "started"), ["station_name", "started"], "left_anti")
        (merged.withColumn("absorbed", F.lit(False)).unionByName(absorbed.withColumn("absorbed", F.lit(True)))
         .withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").partitionBy("batch_id").parquet(table_dir))
        touched.unpersist()
        new.unpersist()

    query = (rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process)
                 .trigger(availableNow=True).start())
    _run_available(query)
