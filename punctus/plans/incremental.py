"""Incremental refresh of the route-group figures from stored per-month partials.

A full run rebuilds every leg of the requested months from the stop events.
Most months do not change between runs, though: a monthly file is
published once and only rarely republished.  This job keeps, per monthly
file, the results that depend on that file alone, and recomputes a month
only when its ``month_files.published_at`` differs from the value stored
with it (or nothing is stored, or the main stations, aliases or thresholds
changed).

Stored per month, each in a month-partitioned table, and a marker row
holding the file's ``published_at`` and the version id of the stored rows:

* ``departures`` and ``arrivals``: the month's de-duplicated main-station
  calls, the origin side (first departure per ride, station and day) and
  the destination side (last call per ride, station and day), in delivery
  order;
* ``partials``: per route group and departure time, the leg count, problem
  count and delay sum of the legs the month's calls form on their own.

The published figures are an exact merge.  Counts and integer delay sums
add up, and the typical departure time is the mode of summed per-time
counts.  Legs whose ride and day have calls in more than one requested month
cannot be attributed to one month, because the first and last calls are
chosen across months, in request order.  For those (ride, day) keys only, the
job subtracts the legs every month formed locally and adds the legs
paired from the merged calls, so the result equals a full run whatever
earlier runs stored.  The correction reads only the stored calls, never
the stop events.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctus.config import RunConfig
from punctus.functions.delays import round1
from punctus.functions.text import in_list
from punctus.operators import legs as leg_ops
from punctus.operators.routes import GROUP
from punctus.plans.context import PunctualityRun
from punctus.plans.sql_fragments import ROUTE_STATS
from punctus.sources.publish import job_home
from punctus.sources.tables import read_table

DEP_KEY = ("ride_id", "origin", "day")
ARR_KEY = ("ride_id", "destination", "day")
PARTIAL_KEY = (*GROUP, "departure_time")


def _fingerprint(run: PunctualityRun) -> str:
    """Digest of everything besides the monthly file that the stored results depend on.

    Main stations and aliases are summarised by Spark (count and a sum of
    row hashes), so the digest costs one small aggregation however large
    those tables are.
    """
    def table_digest(name: str, cols: tuple[str, ...]) -> str:
        row = read_table(run.spark, run.tables_dir, name).agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h")).first()
        return f"{row.n}:{row.h}"
    c = run.config
    parts = [repr(c.categories), str(c.late_minutes),
             table_digest("hub_stations", ("hub_name",)),
             table_digest("station_aliases", ("alias", "canonical_name"))]
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()


def _local_partials(deps: DataFrame, arrs: DataFrame, config: RunConfig) -> DataFrame:
    legs = leg_ops.pair_legs(deps, arrs, config)
    return legs.groupBy(*PARTIAL_KEY).agg(F.count(F.lit(1)).alias("n"),
                                          F.count_if("problem").alias("problems"),
                                          F.sum("delay").alias("delay_sum"))


def _compute_month(run: PunctualityRun, month: str, published_at, fingerprint: str, store: str) -> None:
    """Recompute and store one month's calls and partials, then its marker.

    Every computation gets a fresh version id, written into its rows and
    its marker; readers keep only rows of the marked version.  A month that
    now yields no rows (whose partition therefore is not replaced) or a
    computation that failed half-way thus never leaks old rows.
    """
    spark = run.spark
    version = uuid.uuid4().hex
    hub = run.hub_stops([month])
    tag = [F.lit(version).alias("version"), F.lit(month).alias("month")]
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (leg_ops.hub_departures(hub).select("*", *tag)
        .write.mode("overwrite").partitionBy("month").parquet(f"{store}/departures"))
    (leg_ops.hub_arrivals(hub).select("*", *tag)
        .write.mode("overwrite").partitionBy("month").parquet(f"{store}/arrivals"))
    # Partials are built from the calls just stored, so both always agree.
    mine = (F.col("month") == month) & (F.col("version") == version)
    stored_deps = spark.read.parquet(f"{store}/departures").where(mine)
    stored_arrs = spark.read.parquet(f"{store}/arrivals").where(mine)
    (_local_partials(stored_deps, stored_arrs, run.config).select("*", *tag)
        .write.mode("overwrite").partitionBy("month").parquet(f"{store}/partials"))
    # The marker comes last: a run that fails before it leaves the month stale.
    (spark.createDataFrame([(month, published_at, fingerprint, version)],
                           "month string, published_at timestamp_ntz, fingerprint string, version string")
          .write.mode("overwrite").partitionBy("month").parquet(f"{store}/markers"))


def _stored_schema(run: PunctualityRun, name: str):
    """Schema of a stored table, from the plan that writes it (no data is read)."""
    hub = run.hub_stops(run.months[:1])
    deps, arrs = leg_ops.hub_departures(hub), leg_ops.hub_arrivals(hub)
    plan = {"departures": deps, "arrivals": arrs, "partials": _local_partials(deps, arrs, run.config)}[name]
    return plan.select("*", F.lit("").alias("version"), F.lit("").alias("month")).schema


def _stored_markers(spark: SparkSession, store: str) -> dict[str, tuple]:
    """Marker per stored month: (published_at, fingerprint, version)."""
    try:
        rows = spark.read.parquet(f"{store}/markers").collect()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return {}
    return {r.month: (r.published_at, r.fingerprint, r.version) for r in rows}


def refresh_month_partials(run: PunctualityRun, store: str) -> list[str]:
    """Bring the stored results of the run's requested months up to date; return the months recomputed.

    The requested months are at most ``months_back + 1`` rows of
    ``month_files`` and of the marker table, so comparing them on the
    driver is bounded.
    """
    spark = run.spark
    files = (read_table(spark, run.tables_dir, "month_files").where(in_list("month", run.months))
             .select("month", F.col("published_at").cast("timestamp_ntz").alias("published_at")).collect())
    published = {r.month: r.published_at for r in files}
    fingerprint = _fingerprint(run)
    stored = _stored_markers(spark, store)
    changed = [m for m in run.months if stored.get(m, (None, None, None))[:2] != (published.get(m), fingerprint)]
    for month in changed:
        _compute_month(run, month, published.get(month), fingerprint, store)
    return changed


def _merge_calls(calls: DataFrame, key: tuple[str, ...], pick) -> DataFrame:
    """One call per key across months: ``pick`` (min_by or max_by) in request order."""
    others = [c for c in calls.columns if c not in key and c not in ("request_pos", "month", "version")]
    return (calls.groupBy(*key)
                 .agg(pick(F.struct(*others), F.struct("request_pos", "source_order")).alias("_call"))
                 .select(*key, "_call.*"))


def merged_partials(run: PunctualityRun, store: str) -> DataFrame:
    """Per-time partials of the requested months, exact across month boundaries."""
    spark = run.spark
    markers = _stored_markers(spark, store)
    current = [f"(month = '{m}' AND version = '{markers[m][2]}')" for m in run.months if m in markers]
    pos = F.expr("CASE month " + " ".join(f"WHEN '{m}' THEN {i + 1}" for i, m in enumerate(run.months))
                 + " END").cast("int")

    def stored(name: str) -> DataFrame:
        table = spark.read.schema(_stored_schema(run, name)).parquet(f"{store}/{name}")
        return (table.where(in_list("month", run.months)).where(" OR ".join(current) or "false")
                     .withColumn("request_pos", pos))

    deps, arrs, partials = stored("departures"), stored("arrivals"), stored("partials")
    # (ride, day) keys with calls in more than one requested month; null rides form one key.
    keys = (deps.select("ride_id", "day", "month").unionByName(arrs.select("ride_id", "day", "month"))
                .groupBy("ride_id", "day").agg(F.count_distinct("month").alias("months"))
                .where(F.col("months") > 1).drop("months"))

    def shared(calls: DataFrame) -> DataFrame:
        k = keys.select(F.col("ride_id").alias("_ride"), F.col("day").alias("_day"))
        cond = F.col("ride_id").eqNullSafe(F.col("_ride")) & (F.col("day") == F.col("_day"))
        return calls.join(k, cond, "left_semi")

    shared_deps, shared_arrs = shared(deps), shared(arrs)
    # Local legs of shared keys, per month, are taken back out ...
    local = [_local_partials(shared_deps.where(F.col("month") == m),
                             shared_arrs.where(F.col("month") == m), run.config) for m in run.months]
    removed = reduce(DataFrame.unionByName, local).select(
        *PARTIAL_KEY, (-F.col("n")).alias("n"), (-F.col("problems")).alias("problems"),
        (-F.col("delay_sum")).alias("delay_sum"))
    # ... and replaced by the legs of the calls merged across months.
    added = _local_partials(_merge_calls(shared_deps, DEP_KEY, F.min_by),
                            _merge_calls(shared_arrs, ARR_KEY, F.max_by), run.config)
    parts = partials.select(*PARTIAL_KEY, "n", "problems", "delay_sum")
    return (parts.unionByName(removed).unionByName(added)
                 .groupBy(*PARTIAL_KEY).agg(F.sum("n").alias("n"), F.sum("problems").alias("problems"),
                                            F.sum("delay_sum").alias("delay_sum"))
                 .where(F.col("n") > 0))


def stats_from_partials(partials: DataFrame, min_samples: int) -> DataFrame:
    """Route figures from per-time partials: totals, rounded shares and the modal time."""
    g = partials.groupBy(*GROUP).agg(
        F.sum("n").alias("samples"), F.sum("problems").alias("problems"), F.sum("delay_sum").alias("delay_sum"),
        F.min_by("departure_time", F.struct(-F.col("n"), F.col("departure_time"))).alias("typical_time"))
    return (g.where(F.col("samples") >= F.lit(min_samples))
             .select(*GROUP, "samples", round1("problems / samples * 100.0D").alias("pct"),
                     round1("delay_sum / samples").alias("avg_delay"), "typical_time"))


def incremental_route_refresh(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                              store_dir: str | None = None, min_samples: int = 15,
                              config: RunConfig = RunConfig()) -> DataFrame:
    """Route figures for ``as_of``, recomputing only the monthly files that changed since they were stored."""
    run = PunctualityRun(spark, tables_dir, as_of, config)
    store = store_dir or job_home(spark, tables_dir, "route-partials")
    refresh_month_partials(run, store)
    return stats_from_partials(merged_partials(run, store), min_samples)


INCREMENTAL_ROUTE_REFRESH_SQL = "WITH" + ROUTE_STATS + "\nSELECT * FROM stats"
