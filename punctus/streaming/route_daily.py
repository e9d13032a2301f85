"""Daily delay points of route groups, maintained as stop events stream in.

The stream turns arriving rows at main stations into reports of *calls*,
keyed by side, ride, station and day.  Both sides come from one pass over
each row (an array of the two candidate calls, exploded).  Every micro-batch
adds its reports, tagged with the batch id, to a table partitioned by side
and day.  That table is the only state of the stream: it outlives restarts,
and no executor holds it in memory.

The batch writer then recomputes the daily points of exactly the days it
touched from the current calls of those days: the origin side counts the
first report (lowest ``source_order``), the destination side the last one.
A late report therefore corrects a day already emitted: the day's points are
rebuilt and the new version supersedes the old one.  Replaying a batch after
a failure rewrites the same partitions with the same rows.

The work per batch is bounded by the days it touches, not by the history
of the stream: the stored reports are read with partition pruning on day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctus.config import RunConfig
from punctus.functions.dates import planned_day
from punctus.functions.delays import arrival_delay, is_cancelled
from punctus.operators import legs as leg_ops
from punctus.operators.routes import GROUP
from punctus.operators.stops import keep_categories
from punctus.sources.tables import at_hubs
from punctus.streaming.jobs import _run_available, stop_event_stream

CALL_KEY = ("side", "ride_id", "station", "day")

CALL_FIELDS = ("source_order", "num", "hour", "delay", "cancelled")
CALL_TYPE = "struct<source_order:bigint,num:int,hour:int,delay:bigint,cancelled:boolean>"


def _candidate_calls(hub_rows: DataFrame, *also: str) -> DataFrame:
    """Each main-station row as a departure call (if it departs) and an arrival call, with the columns ``also``."""
    dpt = F.col("departure_planned_time")
    dep = F.when(dpt.isNotNull(), F.struct(
        F.lit("d").alias("side"), dpt.cast("date").alias("day"),
        F.struct(F.col("source_order"), F.col("train_line_station_num").alias("num"), F.hour(dpt).alias("hour"),
                 F.lit(None).cast("bigint").alias("delay"),
                 F.lit(None).cast("boolean").alias("cancelled")).cast(CALL_TYPE).alias("call")))
    arr = F.struct(
        F.lit("a").alias("side"), planned_day().alias("day"),
        F.struct(F.col("source_order"), F.col("train_line_station_num").alias("num"),
                 F.lit(None).cast("int").alias("hour"), arrival_delay().alias("delay"),
                 is_cancelled().alias("cancelled")).cast(CALL_TYPE).alias("call"))
    return (hub_rows.select(F.col("train_line_ride_id").alias("ride_id"), F.col("station_name").alias("station"), *also,
                            F.explode(F.array(dep, arr)).alias("c"))
                    .where(F.col("c").isNotNull())
                    .select(F.col("c.side").alias("side"), "ride_id", "station", F.col("c.day").alias("day"),
                            F.col("c.call").alias("call"), *also))


def current_calls(reports: DataFrame) -> DataFrame:
    """The current call of every ``CALL_KEY``: of departures the first report, of arrivals the last one.

    Each field is picked by itself, as Spark aggregates plain numbers and flags by hashing but sorts rows for structs.
    """
    flat = reports.select(*CALL_KEY, "call.*")
    # The complement of a number falls as the number rises, so the greatest one belongs to the first report.
    order = F.when(F.col("side") == "d", F.bitwise_not("source_order")).otherwise(F.col("source_order"))
    return flat.groupBy(*CALL_KEY).agg(*[F.max_by(c, order).alias(c) for c in CALL_FIELDS])


def route_daily_stream(spark: SparkSession, landing_dir: str, tables_dir: str, out_dir: str, checkpoint_dir: str,
                       config: RunConfig = RunConfig(), file_glob: str = "*.parquet") -> None:
    """Process what has landed since the last start, then stop.

    ``tables_dir`` supplies the main stations and aliases.
    """
    rows = keep_categories(stop_event_stream(spark, landing_dir, file_glob), config)
    reports = _candidate_calls(at_hubs(rows, spark, tables_dir))
    reports_dir, points_dir, touched_dir = f"{out_dir}/reports", f"{out_dir}/points", f"{out_dir}/touched"
    stored_schema = reports.withColumn("batch_id", F.lit(0).cast("long")).schema

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        s.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
              .write.mode("overwrite").partitionBy("side", "day", "batch_id").parquet(reports_dir))
        stored = s.read.schema(stored_schema).parquet(reports_dir)
        # Days are calendar days of one batch: a bounded list, inlined so the read prunes partitions.
        days = [r.day for r in stored.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        if not days:
            return
        mine = stored.where(F.col("day").isin(days) & (F.col("batch_id") <= batch_id))
        points = points_of_calls(current_calls(mine), config)
        (points.withColumn("batch_id", F.lit(batch_id).cast("long"))
               .write.mode("overwrite").partitionBy("batch_id").parquet(points_dir))
        (s.createDataFrame([(d,) for d in days], "day date").withColumn("batch_id", F.lit(batch_id).cast("long"))
          .write.mode("overwrite").partitionBy("batch_id").parquet(touched_dir))

    query = (reports.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process)
                    .trigger(availableNow=True).start())
    _run_available(query)


def points_of_calls(calls: DataFrame, config: RunConfig = RunConfig()) -> DataFrame:
    """Daily points of the legs between current calls, which have the columns of ``CALL_KEY`` and ``CALL_FIELDS``."""
    deps = calls.where(F.col("side") == "d").select(
        "ride_id", F.col("station").alias("origin"), F.col("num").alias("origin_num"), "day", "hour",
        F.lit(None).cast("string").alias("departure_time"), F.lit(None).cast("bigint").alias("origin_delay"),
        F.lit(None).cast("string").alias("origin_train_number"))
    arrs = calls.where(F.col("side") == "a").select(
        "ride_id", F.col("station").alias("destination"), F.col("num").alias("dest_num"), "day", "delay",
        "cancelled")
    return daily_points(leg_ops.pair_legs(deps, arrs, config))


def daily_points(legs: DataFrame) -> DataFrame:
    """Per route group and day: legs, mean delay rounded half to even (null if any leg was cancelled)."""
    g = legs.groupBy(*GROUP, "day").agg(F.count(F.lit(1)).alias("legs"), F.sum("delay").alias("_sum"),
                                        F.bool_or("cancelled").alias("cancelled"))
    return g.select(*GROUP, "day", "legs",
                    F.when(~F.col("cancelled"), F.bround(F.col("_sum") / F.col("legs"), 0).cast("long"))
                     .alias("delay"), "cancelled")


POINTS_SCHEMA = ("origin string, destination string, hour int, day date, legs bigint, delay bigint, "
                 "cancelled boolean")


def route_daily_from_parts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current daily points: for each day, the version of the last batch that touched it."""
    try:
        touched = spark.read.parquet(f"{out_dir}/touched")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], POINTS_SCHEMA)
    last = touched.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    points = spark.read.schema(POINTS_SCHEMA + ", batch_id bigint").parquet(f"{out_dir}/points")
    return (points.join(last, ["day", "batch_id"], "left_semi")
                  .select(*GROUP, "day", "legs", "delay", "cancelled"))
