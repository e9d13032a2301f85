"""Jobs over stop snapshots and runs: latest reports, timelines, gaps, final delays,
segment gains, overnight runs, transfers at main stations and travel times."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctus.config import RunConfig
from punctus.functions.dates import planned_day
from punctus.functions.delays import CANCELLED_SQL, arrival_delay, departure_delay
from punctus.functions.text import in_list
from punctus.operators import runs as run_ops
from punctus.operators.stops import keep_categories, with_delays
from punctus.sources.publish import job_home, read_text_file, replace_months, work_root, write_text_file
from punctus.sources.tables import apply_aliases, hub_names, hub_spellings, read_table

SNAPSHOT_COLUMNS = (
    "id", "source_order", "month", "station_name", "train_type", "train_number", "train_line_ride_id",
    "train_line_station_num", "departure_planned_time", "departure_change_time", "arrival_planned_time",
    "arrival_change_time", "arrival_is_canceled", "departure_is_canceled")


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Cut the lineage of an iterative result: checkpoint it, or write it to the shared work folder."""
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = f"{work_root(spark)}/punctus-tmp/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


# -- snapshot --------------------------------------------------------------

def upsert_snapshot(spark: SparkSession, table_dir: str, batch: DataFrame) -> str:
    """Merge ``batch`` into the snapshot table at ``table_dir``; return the new version folder.

    The snapshot keeps one row per stop id, its latest report.  Each merge
    writes a new version (old snapshot plus batch, reduced by id) and then
    moves the ``CURRENT`` pointer, so readers always see a complete
    version and a failed merge changes nothing.  Merging is idempotent and
    order-independent.
    """
    current = read_text_file(spark, f"{table_dir}/CURRENT")
    rows = batch.select(*SNAPSHOT_COLUMNS)
    if current is not None:
        rows = spark.read.parquet(f"{table_dir}/{current.strip()}").select(*SNAPSHOT_COLUMNS).unionByName(rows)
    version = f"v-{uuid.uuid4().hex}"
    run_ops.latest_per_id(rows).write.parquet(f"{table_dir}/{version}")
    write_text_file(spark, f"{table_dir}/CURRENT", version + "\n")
    return f"{table_dir}/{version}"


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    current = read_text_file(spark, f"{table_dir}/CURRENT")
    if current is None:
        raise FileNotFoundError(f"no snapshot at {table_dir}")
    return spark.read.parquet(f"{table_dir}/{current.strip()}")


def stop_snapshot_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply each monthly delivery in turn to a snapshot keyed by stop id; return the final snapshot."""
    events = read_table(spark, tables_dir, "stop_events")
    target = table_dir or f"{work_root(spark)}/punctus-snapshots/{uuid.uuid4().hex}"
    months = [r.month for r in events.select("month").distinct().orderBy("month").collect()]
    for month in months:
        upsert_snapshot(spark, target, events.where(F.col("month") == month))
    return read_snapshot(spark, target).select(*SNAPSHOT_COLUMNS)


def snapshot_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest report per stop id over all delivered rows (the snapshot, computed in one pass)."""
    return run_ops.latest_per_id(read_table(spark, tables_dir, "stop_events").select(*SNAPSHOT_COLUMNS))


STOP_SNAPSHOT_UPSERT_SQL = ("SELECT " + ", ".join(SNAPSHOT_COLUMNS) +
                            " FROM stop_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order DESC) = 1")

_SNAP = ("WITH snap AS (SELECT * FROM stop_events QUALIFY row_number() OVER "
         "(PARTITION BY id ORDER BY source_order DESC) = 1),\n"
         "runs AS (SELECT *, CASE WHEN instr(id, '-') > 0 THEN regexp_extract(id, '^(.*)-', 1) END AS run_id FROM snap)")


# -- runs ------------------------------------------------------------------

def ride_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run rebuilt as its ordered list of stops from the latest reports."""
    return run_ops.ride_timelines(snapshot_of(spark, tables_dir))


RIDE_TIMELINES_SQL = _SNAP + """,
r AS (SELECT *, (COALESCE(arrival_is_canceled, false) OR COALESCE(departure_is_canceled, false)) AS is_canceled
      FROM runs WHERE run_id IS NOT NULL)
SELECT run_id,
  first(train_line_ride_id ORDER BY train_line_station_num NULLS LAST, source_order) AS ride_id,
  first(train_type ORDER BY train_line_station_num NULLS LAST, source_order) AS train_type,
  first(train_number ORDER BY train_line_station_num NULLS LAST, source_order) AS train_number,
  CAST(count(*) AS INTEGER) AS stop_count,
  list({'position': train_line_station_num, 'station_name': station_name,
        'arrival_planned_time': arrival_planned_time, 'departure_planned_time': departure_planned_time,
        'is_canceled': is_canceled} ORDER BY train_line_station_num NULLS LAST, source_order) AS stops
FROM r GROUP BY run_id"""


def ride_gap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs with holes in their reported positions."""
    return run_ops.ride_gaps(read_table(spark, tables_dir, "stop_events"))


RIDE_GAP_CHECK_SQL = """
WITH p AS (
  SELECT DISTINCT regexp_extract(id, '^(.*)-', 1) AS run_id, train_line_station_num AS p
  FROM stop_events WHERE instr(id, '-') > 0 AND train_line_station_num IS NOT NULL
),
m AS (SELECT run_id, max(p) AS max_position FROM p GROUP BY run_id),
q AS (SELECT p.run_id, p.p, row_number() OVER (PARTITION BY p.run_id ORDER BY p.p) AS rn FROM p WHERE p.p >= 1),
a AS (SELECT run_id, CAST(count(*) AS INTEGER) AS present, min(CASE WHEN p <> rn THEN rn END) AS gap
      FROM q GROUP BY run_id)
SELECT m.run_id, m.max_position, COALESCE(a.present, 0) AS present,
       CAST(m.max_position - COALESCE(a.present, 0) AS INTEGER) AS missing,
       CAST(COALESCE(a.gap, COALESCE(a.present, 0) + 1) AS INTEGER) AS first_missing
FROM m LEFT JOIN a USING (run_id) WHERE COALESCE(a.present, 0) < m.max_position"""


def run_final_delay(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """End-to-end punctuality of each long-distance run at its last reported stop."""
    snap = keep_categories(snapshot_of(spark, tables_dir), config).where(F.col("train_line_station_num").isNotNull())
    rows = run_ops.with_run_id(with_delays(snap, config))
    last = F.struct("train_type", "train_number", "station_name", "train_line_station_num",
                    "arrival_delay_min", "is_canceled")
    agg = rows.groupBy("run_id").agg(
        F.max_by(last, F.struct("train_line_station_num", "source_order")).alias("f"),
        F.count(F.lit(1)).alias("stops"), F.count_if("is_canceled").alias("cancelled_stops"))
    return agg.select("run_id", F.col("f.train_type").alias("train_type"),
                      F.col("f.train_number").alias("train_number"), F.col("f.station_name").alias("final_station"),
                      F.col("f.train_line_station_num").alias("final_position"),
                      F.col("f.arrival_delay_min").alias("final_delay"), F.col("f.is_canceled").alias("is_canceled"),
                      "stops", "cancelled_stops")


def _delay_sql(p: str, c: str) -> str:
    return (f"COALESCE(CAST(round_even(CAST(date_diff('microsecond', {p}, {c}) AS DOUBLE) / 60000000.0, 0)"
            f" AS BIGINT), 0)")


RUN_FINAL_DELAY_SQL = _SNAP + f""",
r AS (SELECT *, {_delay_sql('arrival_planned_time', 'arrival_change_time')} AS arrival_delay_min,
        (COALESCE(arrival_is_canceled, false) OR COALESCE(departure_is_canceled, false)) AS is_canceled
      FROM runs WHERE run_id IS NOT NULL AND train_type IN ('ICE', 'IC') AND train_line_station_num IS NOT NULL)
SELECT run_id,
  first(train_type ORDER BY train_line_station_num DESC, source_order DESC) AS train_type,
  first(train_number ORDER BY train_line_station_num DESC, source_order DESC) AS train_number,
  first(station_name ORDER BY train_line_station_num DESC, source_order DESC) AS final_station,
  max(train_line_station_num) AS final_position,
  first(arrival_delay_min ORDER BY train_line_station_num DESC, source_order DESC) AS final_delay,
  first(is_canceled ORDER BY train_line_station_num DESC, source_order DESC) AS is_canceled,
  count(*) AS stops, count(*) FILTER (WHERE is_canceled) AS cancelled_stops
FROM r GROUP BY run_id"""


def segment_delay_gain(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Delay gained between consecutive stops of long-distance runs, per station pair."""
    snap = keep_categories(snapshot_of(spark, tables_dir), config).where(
        F.col("train_line_station_num").isNotNull() & F.col("station_name").isNotNull())
    rows = run_ops.with_run_id(with_delays(apply_aliases(snap, spark, tables_dir), config))
    pairs = run_ops.consecutive_pairs(rows, ["station_name", "arrival_delay_min", "is_canceled"])
    seg = pairs.where(~F.col("is_canceled") & ~F.col("n_is_canceled")).withColumn(
        "gain", F.col("n_arrival_delay_min") - F.col("departure_delay_min"))
    return seg.groupBy(F.col("station_name").alias("from_station"), F.col("n_station_name").alias("to_station")).agg(
        F.count(F.lit(1)).alias("segments"), F.avg("gain").alias("mean_gain"), F.max("gain").alias("max_gain"))


SEGMENT_DELAY_GAIN_SQL = _SNAP + f""",
r AS (SELECT run_id, train_line_station_num AS pos, source_order,
        COALESCE(a.canonical_name, runs.station_name) AS station_name,
        {_delay_sql('arrival_planned_time', 'arrival_change_time')} AS arr,
        {_delay_sql('departure_planned_time', 'departure_change_time')} AS dep,
        (COALESCE(arrival_is_canceled, false) OR COALESCE(departure_is_canceled, false)) AS canc
      FROM runs LEFT JOIN station_aliases a ON runs.station_name = a.alias
      WHERE run_id IS NOT NULL AND train_type IN ('ICE', 'IC') AND train_line_station_num IS NOT NULL
        AND runs.station_name IS NOT NULL),
n AS (SELECT *, lead(pos) OVER w AS n_pos, lead(station_name) OVER w AS n_station, lead(arr) OVER w AS n_arr,
             lead(canc) OVER w AS n_canc
      FROM r WINDOW w AS (PARTITION BY run_id ORDER BY pos, source_order))
SELECT station_name AS from_station, n_station AS to_station, count(*) AS segments,
       avg(n_arr - dep) AS mean_gain, max(n_arr - dep) AS max_gain
FROM n WHERE n_pos > pos AND NOT canc AND NOT n_canc GROUP BY ALL"""


def overnight_leg_check(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Long-distance runs spanning several planned days, with their main-station calls after midnight."""
    hubs = hub_names(spark, tables_dir).select(F.col("hub_name").alias("station_name"), F.lit(True).alias("is_hub"))
    rows = apply_aliases(keep_categories(read_table(spark, tables_dir, "stop_events"), config)
                         .select("id", "station_name", "arrival_planned_time", "departure_planned_time"),
                         spark, tables_dir).join(hubs, "station_name", "left")
    rows = (run_ops.with_run_id(rows).withColumnRenamed("run_id", "run_key")
            .withColumn("day", planned_day()).where(F.col("day").isNotNull())
            .withColumn("first_day", F.min("day").over(Window.partitionBy("run_key"))))
    after = F.when(F.col("is_hub") & (F.col("day") > F.col("first_day")), F.col("id"))
    agg = rows.groupBy("run_key").agg(F.first("first_day").alias("first_day"), F.max("day").alias("last_day"),
                                      F.countDistinct(after).alias("hub_stops_after_midnight"))
    return agg.where(F.col("last_day") > F.col("first_day"))


OVERNIGHT_LEG_CHECK_SQL = """
WITH r AS (
  SELECT e.id, regexp_extract(e.id, '^(.*)-', 1) AS run_key, COALESCE(a.canonical_name, e.station_name) AS station,
         CAST(COALESCE(arrival_planned_time, departure_planned_time) AS DATE) AS day
  FROM stop_events e LEFT JOIN station_aliases a ON e.station_name = a.alias
  WHERE train_type IN ('ICE', 'IC') AND instr(e.id, '-') > 0
    AND COALESCE(arrival_planned_time, departure_planned_time) IS NOT NULL
),
f AS (SELECT *, min(day) OVER (PARTITION BY run_key) AS first_day FROM r)
SELECT run_key, min(first_day) AS first_day, max(day) AS last_day,
  count(DISTINCT CASE WHEN station IN (SELECT hub_name FROM hub_stations) AND day > first_day THEN id END)
    AS hub_stops_after_midnight
FROM f GROUP BY run_key HAVING max(day) > min(first_day)"""


def hub_snapshot(spark: SparkSession, tables_dir: str, config: RunConfig) -> DataFrame:
    """The latest reports of stops at main stations in the configured categories, with delays.

    Reports from elsewhere only show which one of a stop is the latest, so
    nothing but their id and position is shuffled.
    """
    hubs = hub_spellings(spark, tables_dir).groupBy("_spelling").agg(F.collect_list("_hub").alias("_hubs"))
    reports = (read_table(spark, tables_dir, "stop_events").select(*SNAPSHOT_COLUMNS)
               .join(hubs, F.col("station_name") == F.col("_spelling"), "left"))
    kept = [c for c in SNAPSHOT_COLUMNS if c not in ("id", "station_name", "month", "train_number")]
    wanted = in_list("train_type", config.categories) & F.col("_hubs").isNotNull()
    latest = reports.groupBy("id").agg(F.max_by(F.when(wanted, F.struct("_hubs", *kept)), "source_order").alias("r"))
    return with_delays(latest.where("r IS NOT NULL").select("id", F.explode("r._hubs").alias("station_name"),
                                                            *[f"r.{c}" for c in kept]), config)


def hub_transfer_misses(spark: SparkSession, tables_dir: str, min_transfer: int = 5, max_gap: int = 30,
                        config: RunConfig = RunConfig()) -> DataFrame:
    """Planned connections between two rides at a main station and how many delay or cancellation broke.

    Stops of one station that agree in planned time, delay and cancellation
    are counted first, and connections are counted between these groups: their
    number is bounded by the clock, however many trains run.  Groups meet on
    (station, time slot) with slots as wide as the longest connection.  What
    a ride would connect with itself is counted the same way and taken off.
    """
    stops = hub_snapshot(spark, tables_dir, config).where("train_line_ride_id IS NOT NULL")
    slot = f"floor(timestampdiff(MINUTE, TIMESTAMP_NTZ'1970-01-01 00:00:00', {{}}) / {int(max_gap)})"

    def side(name: str, planned: str, delay: str, first_slot: Column) -> DataFrame:
        return (stops.where(F.col(planned).isNotNull())
                .groupBy(F.col("station_name").alias("station"), F.col("train_line_ride_id").alias("ride"),
                         F.col(planned).alias(f"{name}_time"), F.col(delay).alias(f"{name}_delay"),
                         F.col("is_canceled").alias(f"{name}_canc"), first_slot.alias("slot"))
                .agg(F.count(F.lit(1)).alias(f"{name}_n")))

    a = side("a", "arrival_planned_time", "arrival_delay_min", F.expr(slot.format("arrival_planned_time")))
    b = side("b", "departure_planned_time", "departure_delay_min", F.expr(slot.format("departure_planned_time")))
    gap = F.expr("timestampdiff(MICROSECOND, a_time, b_time)")
    lo, hi = min_transfer * 60_000_000, max_gap * 60_000_000
    broken = (F.col("a_canc") | F.col("b_canc")
              | ((gap + (F.col("b_delay") - F.col("a_delay")) * 60_000_000) < lo))

    def connections(a: DataFrame, b: DataFrame, keys: list[str], sign: int) -> DataFrame:
        n = F.col("a_n") * F.col("b_n") * sign
        both_slots = a.withColumn("slot", F.explode(F.array("slot", F.col("slot") + 1)))
        return (both_slots.join(b, keys).where(gap.between(lo, hi))
                .groupBy("station", F.col("a_time").cast("date").alias("day"))
                .agg(F.sum(n).alias("connections"), F.sum(F.when(broken, n).otherwise(0)).alias("broken")))

    def any_ride(rows: DataFrame, name: str) -> DataFrame:
        return (rows.groupBy("station", f"{name}_time", f"{name}_delay", f"{name}_canc", "slot")
                .agg(F.sum(f"{name}_n").alias(f"{name}_n")))

    agg = (connections(any_ride(a, "a"), any_ride(b, "b"), ["station", "slot"], 1)
           .union(connections(a, b, ["station", "ride", "slot"], -1))
           .groupBy("station", "day").agg(F.sum("connections").alias("connections"), F.sum("broken").alias("broken"))
           .where("connections > 0"))
    return agg.withColumn("broken_pct", F.col("broken") / F.col("connections") * F.lit(100.0))


HUB_TRANSFER_MISSES_SQL = _SNAP + f""",
s AS (SELECT COALESCE(a.canonical_name, snap.station_name) AS station, train_line_ride_id AS ride,
        arrival_planned_time AS apt, departure_planned_time AS dpt,
        {_delay_sql('arrival_planned_time', 'arrival_change_time')} AS arr,
        {_delay_sql('departure_planned_time', 'departure_change_time')} AS dep,
        (COALESCE(arrival_is_canceled, false) OR COALESCE(departure_is_canceled, false)) AS canc
      FROM snap LEFT JOIN station_aliases a ON snap.station_name = a.alias
      WHERE train_type IN ('ICE', 'IC')),
h AS (SELECT * FROM s WHERE station IN (SELECT hub_name FROM hub_stations) AND ride IS NOT NULL),
p AS (SELECT x.station, CAST(x.apt AS DATE) AS day, date_diff('microsecond', x.apt, y.dpt) AS gap,
             x.canc OR y.canc OR date_diff('microsecond', x.apt, y.dpt) + (y.dep - x.arr) * 60000000 < 300000000
               AS broken
      FROM h x JOIN h y ON x.station = y.station AND x.ride <> y.ride
      WHERE x.apt IS NOT NULL AND y.dpt IS NOT NULL
        AND date_diff('microsecond', x.apt, y.dpt) BETWEEN 300000000 AND 1800000000)
SELECT station, day, count(*) AS connections, count(*) FILTER (WHERE broken) AS broken,
       count(*) FILTER (WHERE broken) / count(*) * 100.0 AS broken_pct
FROM p GROUP BY ALL"""


def hub_travel_times(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Shortest planned travel time between main stations over direct connections, changes allowed.

    Edges are the fastest direct run between two hubs; paths are relaxed
    by repeated joins with the edge table (at most one round per hub) and
    ties on time go to fewer hops.  The edge and path tables hold at most
    one row per hub pair.
    """
    stops = run_ops.with_run_id(hub_snapshot(spark, tables_dir, config))
    a = stops.where(F.col("departure_planned_time").isNotNull()).select(
        "run_id", F.col("station_name").alias("origin"), F.col("train_line_station_num").alias("pa"),
        F.col("departure_planned_time").alias("t0"))
    b = stops.where(F.col("arrival_planned_time").isNotNull()).select(
        "run_id", F.col("station_name").alias("destination"), F.col("train_line_station_num").alias("pb"),
        F.col("arrival_planned_time").alias("t1"))
    minutes = F.expr("timestampdiff(MINUTE, t0, t1)")
    edges = (a.join(b, "run_id").where((F.col("pb") > F.col("pa")) & (minutes > 0)
                                       & (F.col("origin") != F.col("destination")))
              .groupBy("origin", "destination").agg(F.min(minutes).alias("w")))
    edges = materialize(spark, edges)
    paths = edges.select("origin", "destination", F.col("w").alias("minutes"), F.lit(1).alias("hops"))
    for _ in range(hub_names(spark, tables_dir).count()):
        step = (paths.alias("p").join(edges.alias("e"), F.col("p.destination") == F.col("e.origin"))
                     .where(F.col("p.origin") != F.col("e.destination"))
                     .select(F.col("p.origin").alias("origin"), F.col("e.destination").alias("destination"),
                             (F.col("p.minutes") + F.col("e.w")).alias("minutes"),
                             (F.col("p.hops") + 1).alias("hops")))
        best = (paths.unionByName(step).groupBy("origin", "destination")
                     .agg(F.min(F.struct("minutes", "hops")).alias("b"))
                     .select("origin", "destination", "b.minutes", "b.hops"))
        best = materialize(spark, best)
        changed = best.join(paths, ["origin", "destination", "minutes", "hops"], "left_anti").limit(1).count()
        paths = best
        if changed == 0:
            break
    return paths.select("origin", "destination", F.col("minutes").cast("long"), F.col("hops").cast("int"))


def station_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of station spellings linked by consecutive stops of runs.

    Minimum-label propagation with pointer jumping: each round a name takes
    the smallest label among itself and its neighbours, then the label of
    its label.  Rounds repeat until no label changes; each is a join and an
    aggregation over the (small) tables of distinct names and links.
    """
    rows = run_ops.with_run_id(read_table(spark, tables_dir, "stop_events").where(
        F.col("station_name").isNotNull() & F.col("train_line_station_num").isNotNull()))
    at = rows.select("run_id", F.col("train_line_station_num").alias("p"), F.col("station_name").alias("name")).distinct()
    ranked = at.withColumn("r", F.dense_rank().over(Window.partitionBy("run_id").orderBy("p")))
    links = (ranked.alias("x").join(ranked.alias("y"), (F.col("x.run_id") == F.col("y.run_id"))
                                    & (F.col("y.r") == F.col("x.r") + 1))
                   .select(F.col("x.name").alias("u"), F.col("y.name").alias("v"))
                   .where(F.col("u") != F.col("v")).distinct())
    edges = materialize(spark, links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
    names = at.select("name").distinct()
    labels = materialize(spark, names.select("name", F.col("name").alias("label")))
    while True:
        nb = (edges.join(labels.select(F.col("name").alias("v"), F.col("label").alias("nl")), "v")
                   .groupBy(F.col("u").alias("name")).agg(F.min("nl").alias("nl")))
        merged = labels.join(nb, "name", "left").select(
            "name", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label"))
        hop = merged.select(F.col("name").alias("_n"), F.col("label").alias("_l"))
        jumped = (merged.join(hop, merged["label"] == hop["_n"], "left")
                        .select("name", F.least(F.col("label"), F.coalesce(F.col("_l"), F.col("label"))).alias("label")))
        jumped = materialize(spark, jumped)
        changed = jumped.join(labels, ["name", "label"], "left_anti").limit(1).count()
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(F.col("name").alias("station_name"), F.col("label").alias("component"),
                                              "component_size")


def stop_row_validation_frame(events: DataFrame, far_hours: int = 24) -> DataFrame:
    """Each stop row with the sorted codes of the rules it breaks and its verdict."""
    far = far_hours * 3_600_000_000
    checks = {
        "far_change": (f"abs(timestampdiff(MICROSECOND, arrival_planned_time, arrival_change_time)) > {far} OR "
                       f"abs(timestampdiff(MICROSECOND, departure_planned_time, departure_change_time)) > {far}"),
        "no_ride": "train_line_ride_id IS NULL OR train_line_station_num IS NULL",
        "no_station": "station_name IS NULL OR trim(station_name) = '' OR station_name RLIKE '^\\\\s*$'",
        "no_time": "arrival_planned_time IS NULL AND departure_planned_time IS NULL",
        "no_type": "train_type IS NULL",
    }
    codes = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{code}' END" for code, cond in sorted(checks.items()))
    reasons = F.expr(f"array_sort(filter(array({codes}), x -> x IS NOT NULL))")
    return events.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def write_validated(spark: SparkSession, events: DataFrame, clean_dir: str, quarantine_dir: str) -> list[str]:
    """Valid rows to the clean table, invalid ones with reasons to the quarantine table; return the months.

    Both tables are partitioned by month.  Validating a month again replaces
    it in both, also where it now has only valid or only invalid rows.
    """
    months = [r.month for r in events.select("month").distinct().collect()]
    named = [m for m in months if m is not None]
    checked = stop_row_validation_frame(events)
    replace_months(checked.where("valid").drop("reasons", "valid"), named, clean_dir)
    replace_months(checked.where("NOT valid").drop("valid"), named, quarantine_dir)
    return months


def stop_row_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every delivered row; write clean and quarantine tables; return each row's verdict."""
    events = read_table(spark, tables_dir, "stop_events")
    root = out_dir or job_home(spark, tables_dir, "validation")
    months = write_validated(spark, events, f"{root}/clean", f"{root}/quarantine")
    key = "source_order bigint, month string"
    clean = spark.read.schema(key).parquet(f"{root}/clean").select(
        "source_order", "month", F.lit(True).alias("valid"), F.expr("CAST(array() AS array<string>)").alias("reasons"))
    bad = spark.read.schema(f"{key}, reasons array<string>").parquet(f"{root}/quarantine").select(
        "source_order", "month", F.lit(False).alias("valid"), "reasons")
    delivered = F.col("month").isin([m for m in months if m is not None])
    return clean.unionByName(bad).where(delivered | F.col("month").isNull() if None in months else delivered)


STOP_ROW_VALIDATION_SQL = r"""
WITH r AS (
  SELECT source_order, month, list_sort(list_filter([
    CASE WHEN COALESCE(abs(date_diff('microsecond', arrival_planned_time, arrival_change_time)) > 86400000000
              OR abs(date_diff('microsecond', departure_planned_time, departure_change_time)) > 86400000000, false)
         THEN 'far_change' END,
    CASE WHEN train_line_ride_id IS NULL OR train_line_station_num IS NULL THEN 'no_ride' END,
    CASE WHEN station_name IS NULL OR regexp_matches(station_name, '^\s*$') THEN 'no_station' END,
    CASE WHEN arrival_planned_time IS NULL AND departure_planned_time IS NULL THEN 'no_time' END,
    CASE WHEN train_type IS NULL THEN 'no_type' END], lambda x: x IS NOT NULL)) AS reasons
  FROM stop_events
)
SELECT source_order, month, len(reasons) = 0 AS valid, reasons FROM r"""
