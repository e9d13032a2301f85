"""How delay passes from train to train at a station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctus.config import RunConfig
from punctus.functions.delays import is_cancelled
from punctus.operators import runs as run_ops
from punctus.operators.stops import keep_categories, with_delays
from punctus.plans.runs import snapshot_of
from punctus.plans.sql_fragments import CANCELLED, delay_sql
from punctus.sources.tables import apply_aliases


def _before(rows: DataFrame, *part: str) -> DataFrame:
    """Adds ``before``: the nearest earlier ``stop`` of another run within each part, null if there is none.

    Rows of one run in a row share it, the last stop ahead of that stretch.
    """
    order = Window.partitionBy(*part).orderBy("stop")
    last_of_stretch = F.when(F.lead("stop.run").over(order) != F.col("stop.run"), F.col("stop"))
    return rows.withColumn("_end", last_of_stretch).withColumn(
        "before", F.last("_end", True).over(order.rowsBetween(Window.unboundedPreceding, -1))).drop("_end")


def with_stop_before(stops: DataFrame) -> DataFrame:
    """Every stop with the one before it at its station that belongs to another run, however long ago.

    ``stops`` have ``station_name`` and ``stop``, a struct that sorts by time
    and holds ``at`` and ``run``.  A busy station's stops are searched day by
    day.  What a day hands on to later ones is its last stop and the last one
    of another run, so the search across days sees two rows per station and
    day.
    """
    daily = _before(stops.withColumn("day", F.col("stop.at").cast("date")), "station_name", "day")
    ends = daily.groupBy("station_name", "day").agg(F.max(F.struct("stop", "before")).alias("last"))
    handed_on = ends.select("station_name", "day", F.explode(F.array("last.stop", "last.before")).alias("stop")).where("stop IS NOT NULL")
    across = _before(handed_on, "station_name").withColumn(
        "ahead", F.lag(F.struct("stop", "before")).over(Window.partitionBy("station_name").orderBy("stop")))
    carried = across.groupBy("station_name", "day").agg(F.min_by("ahead", "stop").alias("ahead"))
    same_run = F.col("ahead.stop.run") == F.col("stop.run")
    return daily.join(carried, ["station_name", "day"]).select(
        "station_name", "stop", F.coalesce("before", F.when(same_run, F.col("ahead.before")).otherwise(F.col("ahead.stop"))).alias("before"))


def delay_handover(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """How much of its departure delay each long-distance train takes over from the train before it at the station.

    It is the time from the planned departure until the train before has
    left, between zero and the train's own delay.
    """
    snap = keep_categories(snapshot_of(spark, tables_dir), config).where(
        F.col("station_name").isNotNull() & F.col("departure_planned_time").isNotNull() & ~is_cancelled())
    stops = with_delays(apply_aliases(snap, spark, tables_dir), config).select("station_name", F.struct(
        F.col("departure_planned_time").alias("at"), "id", F.coalesce(F.expr(run_ops.RUN_ID_SQL), "id").alias("run"),
        F.col("departure_delay_min").alias("delay")).alias("stop"))
    blocked = F.expr("timestampdiff(MICROSECOND, stop.at, before.at) / 60000000D + before.delay")
    taken = F.greatest(F.lit(0.0), F.least(blocked, F.col("stop.delay").cast("double")))
    return with_stop_before(stops).select(
        "stop.id", "station_name", "stop.delay", F.col("before.id").alias("previous_id"),
        F.col("before.delay").alias("previous_delay"), F.when(F.col("before").isNotNull(), taken).alias("taken_over"))


DELAY_HANDOVER_SQL = f"""
WITH snap AS (SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order DESC) = 1),
s AS (
  SELECT id, CASE WHEN instr(id, '-') > 0 THEN regexp_extract(id, '^(.*)-', 1) ELSE id END AS run,
    COALESCE(a.canonical_name, snap.station_name) AS station_name, departure_planned_time AS planned,
    {delay_sql('departure_planned_time', 'departure_change_time')} AS delay
  FROM snap LEFT JOIN station_aliases a ON snap.station_name = a.alias
  WHERE train_type IN ('ICE', 'IC') AND snap.station_name IS NOT NULL AND departure_planned_time IS NOT NULL AND NOT {CANCELLED}
),
n AS (SELECT *, row_number() OVER (PARTITION BY station_name ORDER BY planned, id) AS place FROM s),
islands AS (SELECT *, lag(run) OVER w IS DISTINCT FROM run AS fresh FROM n WINDOW w AS (PARTITION BY station_name ORDER BY place)),
b AS (SELECT *, max(CASE WHEN fresh THEN place END) OVER (PARTITION BY station_name ORDER BY place) - 1 AS before FROM islands)
SELECT b.id, b.station_name, b.delay, p.id AS previous_id, p.delay AS previous_delay,
  CASE WHEN p.id IS NOT NULL THEN greatest(0.0, least(date_diff('microsecond', b.planned, p.planned) / 60000000.0 + p.delay, b.delay)) END AS taken_over
FROM b LEFT JOIN n p ON b.station_name = p.station_name AND p.place = b.before"""
