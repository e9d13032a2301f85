"""How long late trains stay late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctus.config import RunConfig
from punctus.operators import runs as run_ops
from punctus.operators.stops import keep_categories, with_delays
from punctus.plans.runs import snapshot_of
from punctus.plans.sql_fragments import CANCELLED, delay_sql


def late_spells(stops: DataFrame, late_minutes: int) -> DataFrame:
    """Every unbroken row of late stops in a run: ``train_type``, ``length`` in positions, and whether it ended on time.

    A spell that meets a cancelled stop or the end of the run is cut off:
    how long it would have lasted isn't known.
    """
    order = Window.partitionBy("run_id").orderBy("train_line_station_num", "id")
    late = ~F.col("is_canceled") & (F.col("arrival_delay_min") >= late_minutes)
    marked = stops.select("run_id", "id", "train_type", "is_canceled", F.col("train_line_station_num").alias("num"), late.alias("late"),
                          F.row_number().over(order).alias("place"))
    inside = Window.partitionBy("run_id").orderBy("place")
    following = marked.select("*", F.lead("num").over(inside).alias("next_num"), F.lead("is_canceled").over(inside).alias("next_cancelled"),
                              F.row_number().over(Window.partitionBy("run_id", "late").orderBy("place")).alias("nth"))
    # Late stops in a row have the same difference between their place in the run and among its late stops.
    spells = following.where("late").groupBy("run_id", F.col("place") - F.col("nth")).agg(
        F.min_by("train_type", "place").alias("train_type"), F.min("num").alias("first"), F.max("num").alias("last"),
        F.max_by(F.struct("next_num", "next_cancelled"), "place").alias("next"))
    recovered = F.coalesce(~F.col("next.next_cancelled"), F.lit(False))
    length = F.when(recovered, F.col("next.next_num")).otherwise(F.col("last")) - F.col("first")
    return spells.select("train_type", length.alias("length"), recovered.alias("recovered"))


def survival(spells: DataFrame) -> DataFrame:
    """Per train type and length: spells still running, ended and cut off there, and the estimated share that lasts longer.

    Cut-off spells count as running up to their length (product-limit estimate).
    """
    ends = spells.groupBy("train_type", "length").agg(F.count_if("recovered").alias("recovered"), F.count_if(~F.col("recovered")).alias("cut_off"))
    # One row for each length that occurs, which the longest run bounds.
    longer = Window.partitionBy("train_type").orderBy(F.desc("length"))
    up_to = Window.partitionBy("train_type").orderBy("length")
    at_risk = ends.withColumn("at_risk", F.sum(F.col("recovered") + F.col("cut_off")).over(longer))
    lasting = F.collect_list(F.lit(1.0) - F.col("recovered") / F.col("at_risk")).over(up_to)
    return at_risk.select("train_type", "length", "at_risk", "recovered", "cut_off",
                          F.aggregate(lasting, F.lit(1.0), lambda product, share: product * share).alias("still_late"))


def delay_recovery_times(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """How many stops a late long-distance train needs to be on time again."""
    snap = keep_categories(snapshot_of(spark, tables_dir), config).where(
        "train_line_station_num IS NOT NULL AND arrival_planned_time IS NOT NULL")
    return survival(late_spells(run_ops.with_run_id(with_delays(snap, config)), config.late_minutes))


DELAY_RECOVERY_TIMES_SQL = f"""
WITH s AS (
  SELECT regexp_extract(id, '^(.*)-', 1) AS run, id, train_type, train_line_station_num AS num, {CANCELLED} AS cancelled,
    NOT {CANCELLED} AND {delay_sql('arrival_planned_time', 'arrival_change_time')} >= 20 AS late
  FROM (SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order DESC) = 1)
  WHERE train_type IN ('ICE', 'IC') AND instr(id, '-') > 0 AND train_line_station_num IS NOT NULL AND arrival_planned_time IS NOT NULL
),
n AS (
  SELECT *, lead(num) OVER w AS next_num, lead(cancelled) OVER w AS next_cancelled, row_number() OVER w AS place,
    late AND NOT COALESCE(lag(late) OVER w, false) AS begins, late AND NOT COALESCE(lead(late) OVER w, false) AS ends
  FROM s WINDOW w AS (PARTITION BY run ORDER BY num, id)
),
spells AS (
  SELECT b.train_type, COALESCE(NOT e.next_cancelled, false) AS recovered,
    CASE WHEN COALESCE(NOT e.next_cancelled, false) THEN e.next_num ELSE e.num END - b.num AS length
  FROM n b JOIN n e ON b.run = e.run AND b.begins AND e.ends AND e.place >= b.place
  QUALIFY row_number() OVER (PARTITION BY b.run, b.place ORDER BY e.place) = 1
),
c AS (SELECT train_type, length, count(*) FILTER (WHERE recovered) AS recovered, count(*) FILTER (WHERE NOT recovered) AS cut_off
      FROM spells GROUP BY ALL),
r AS (SELECT *, (SELECT count(*) FROM spells x WHERE x.train_type = c.train_type AND x.length >= c.length) AS at_risk FROM c)
SELECT train_type, length, at_risk, recovered, cut_off,
  (SELECT product(1 - x.recovered / x.at_risk) FROM r x WHERE x.train_type = r.train_type AND x.length <= r.length) AS still_late
FROM r"""
