"""Daily delay points of route groups on an endless stream, with bounded state.

The state is a table of the current calls at main stations (see
``route_daily``) for the days that may still be corrected.  Each monthly
delivery is merged into it: calls of days too long past are refused, the
points of all days it touches are computed anew, and calls that no later
delivery may correct leave the state.  Points already given out stay.
However many deliveries a batch holds, its rows are read once.

A batch of the stream reads the state its predecessor left and writes its
own beside it, in one of two places that take turns.  A batch repeated after
a failure therefore starts from the same state and replaces its own output,
and old state is written over.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctus.config import RunConfig
from punctus.operators.stops import keep_categories
from punctus.sources.tables import at_hubs
from punctus.streaming.jobs import _run_available, stop_event_stream
from punctus.streaming.route_daily import (CALL_FIELDS, CALL_KEY, CALL_TYPE, _candidate_calls, current_calls,
                                           points_of_calls)

STATE_SCHEMA = f"side string, ride_id string, station string, day date, call {CALL_TYPE}"
PROGRESS_SCHEMA = "batch_id bigint, deliveries int, last_day date"

# Deliveries that one batch may hold; numbers of batches and deliveries form one number for each delivery.
DELIVERIES = 1 << 16


def merge_calls(state: DataFrame, arrived: DataFrame) -> DataFrame:
    """The current calls: of departures the first report, of arrivals the last one."""
    return current_calls(state.unionByName(arrived))


def state_after(spark: SparkSession, out_dir: str, batch_id: int) -> tuple[DataFrame, dt.date | None]:
    """The calls that batch ``batch_id`` left as state, and the greatest day of any call so far."""
    done = (spark.read.schema(PROGRESS_SCHEMA).parquet(f"{out_dir}/progress")
            .where(F.col("batch_id") == batch_id).first())
    place = f"{out_dir}/state/{batch_id % 2}/{done.deliveries - 1}"
    return spark.read.schema(STATE_SCHEMA).parquet(place), done.last_day


def route_daily_retention_stream(spark: SparkSession, landing_dir: str, tables_dir: str, out_dir: str, checkpoint_dir: str,
                                 lateness_days: int = 7, config: RunConfig = RunConfig(),
                                 file_glob: str = "*.parquet") -> None:
    """Process what has landed since the last start, delivery by delivery in order of month, then stop.

    A call is refused if its day lies more than ``lateness_days`` before the
    greatest day of all earlier deliveries.
    """
    rows = stop_event_stream(spark, landing_dir, file_glob)

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        s.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        state, last_day = state_after(s, out_dir, batch_id - 1) if batch_id else (s.createDataFrame([], STATE_SCHEMA), None)
        hub_rows = at_hubs(keep_categories(batch, config), s, tables_dir)
        calls = _candidate_calls(hub_rows, "month").where("day IS NOT NULL").persist()
        # Calendar days of each delivery: a short list.
        delivered: dict[str | None, list[dt.date]] = {}
        for r in calls.select("month", "day").distinct().orderBy("month").collect():
            delivered.setdefault(r.month, []).append(r.day)
        # A batch without calls counts as an empty delivery, which hands the state on.
        deliveries = delivered or {None: []}
        for i, (month, found) in enumerate(deliveries.items()):
            bound = None if last_day is None else last_day - dt.timedelta(days=lateness_days)
            days = [d for d in found if bound is None or d >= bound]
            last_day = max([d for d in (last_day, *found) if d], default=None)
            in_time = calls.where(F.col("month").eqNullSafe(month) & F.col("day").isin(days)).select(*CALL_KEY, "call")
            # Not kept: points need few columns of all touched days, the state all columns of the last days.
            merged = merge_calls(state, in_time)
            step = batch_id * DELIVERIES + i
            _write_step(points_of_calls(merged.where(F.col("day").isin(days)), config), f"{out_dir}/points", step)
            _write_step(s.createDataFrame([(d,) for d in days], "day date"), f"{out_dir}/touched", step)
            place = f"{out_dir}/state/{batch_id % 2}/{i}"
            keep = merged if last_day is None else merged.where(
                F.col("day") >= F.lit(last_day - dt.timedelta(days=lateness_days)))
            keep.select(*CALL_KEY, F.struct(*CALL_FIELDS).alias("call")).write.mode("overwrite").parquet(place)
            state = s.read.schema(STATE_SCHEMA).parquet(place)
        calls.unpersist()
        (s.createDataFrame([(batch_id, len(deliveries), last_day)], PROGRESS_SCHEMA)
          .write.mode("overwrite").partitionBy("batch_id").parquet(f"{out_dir}/progress"))

    query = (rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process)
                 .trigger(availableNow=True).start())
    _run_available(query)


def _write_step(rows: DataFrame, table_dir: str, step: int) -> None:
    rows.withColumn("batch_id", F.lit(step).cast("long")).write.mode("overwrite").partitionBy("batch_id").parquet(table_dir)
