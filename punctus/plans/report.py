"""Publish gate, report document, JSON publication and the full refresh job.

The report is a single record by design: run metadata plus one map of
route entries and one map of train entries.  Its size is bounded by the
configuration, not by the data: route keys by main stations squared x 24
hours, train keys by the number of long-distance train numbers with
enough stops.  Both maps are built by ordered aggregation on the cluster;
only the gate's three counts reach the driver.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from punctus.config import RunConfig
from punctus.operators import routes as route_ops
from punctus.operators import trains as train_ops
from punctus.plans.context import PunctualityRun
from punctus.plans.sql_fragments import ROUTE_STATS
from punctus.sources.months import check_required_columns, requested_months_df
from punctus.sources.publish import publish_json, remove_own_folder, work_root, RoundTripMismatch

REPORT_SCHEMA = (
    "generatedAt string, monthsIncluded array<string>, daysWindow int, onlyCategories array<string>, "
    "minSamplesRoute int, minSamplesTrain int, note string, "
    "routes map<string,struct<samples:bigint,pct:double,avgDelay:double,typicalTime:string,"
    "cancelledCount:bigint,days:array<struct<date:string,delay:bigint,cancelled:boolean>>>>, "
    "trains map<string,struct<samples:bigint,pct:double,avgDelay:double>>")


class PublishRefused(RuntimeError):
    """The run must not publish: no month loaded, or implausibly few results."""


def _one_row(*parts: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row without a join.

    Each part fills its own columns and leaves the others null; a global
    aggregation keeps the non-null value of every column.
    """
    cols = [c for p in parts for c in p.columns]
    filled = [p.select(*[F.col(c) if c in p.columns else F.lit(None).alias(c) for c in cols]) for p in parts]
    typed = [f.select(*[F.col(c).cast(parts[[c in p.columns for p in parts].index(True)].schema[c].dataType)
                        .alias(c) for c in cols]) for f in filled]
    union = reduce(DataFrame.unionByName, typed)
    return union.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def gate_frame(run: PunctualityRun, month_samples: DataFrame | None = None) -> DataFrame:
    """One row: months loaded, kept route groups, kept trains and the publish verdict.

    ``month_samples`` (see :func:`trains.month_samples`) spares runs over the same months a scan of all stops each.
    """
    cfg = run.config
    months = requested_months_df(run.spark, run.tables_dir, run.as_of, cfg).agg(
        F.count_if("present").alias("months_loaded"))
    groups = run.route_stats().agg(F.count(F.lit(1)).alias("route_groups"))
    kept = (train_ops.train_stats(run.long_distance(), cfg.min_train_samples) if month_samples is None else
            train_ops.kept_trains(month_samples, run.months, cfg.min_train_samples))
    trains = kept.agg(F.count(F.lit(1)).alias("trains"))
    return _with_verdict(_one_row(months, groups, trains), cfg)


def _with_verdict(row: DataFrame, cfg: RunConfig) -> DataFrame:
    verdict = ((F.col("months_loaded") > 0) & (F.col("route_groups") >= cfg.min_routes)
               & (F.col("trains") >= cfg.min_trains))
    return row.select("months_loaded", "route_groups", "trains", verdict.alias("publish"))


def document_gate(run: PunctualityRun, document: DataFrame) -> Row:
    """The publish verdict of an already computed report record.

    The record holds exactly the kept route groups and trains, so their
    counts are the sizes of its two maps; nothing is recomputed.
    """
    months = requested_months_df(run.spark, run.tables_dir, run.as_of, run.config).agg(
        F.count_if("present").alias("months_loaded"))
    counts = document.select(F.size("routes").cast("bigint").alias("route_groups"),
                             F.size("trains").cast("bigint").alias("trains"))
    return _with_verdict(_one_row(months, counts), run.config).first()


def publish_gate(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                 config: RunConfig = RunConfig()) -> DataFrame:
    """Whether a run may publish: a month loaded, enough route groups and trains."""
    return gate_frame(PunctualityRun(spark, tables_dir, as_of, config))


PUBLISH_GATE_SQL = "WITH" + ROUTE_STATS + """,
g AS (
  SELECT (SELECT count(*) FROM req r WHERE EXISTS (SELECT 1 FROM month_files f WHERE f.month = r.month
                                                   AND f.http_status = 200)) AS months_loaded,
         (SELECT count(*) FROM stats) AS route_groups, (SELECT count(*) FROM trains) AS trains
)
SELECT *, (months_loaded > 0 AND route_groups >= 50 AND trains >= 20) AS publish FROM g"""


def _sql_array(values) -> str:
    from punctus.functions.text import sql_literal
    return "array(" + ", ".join(sql_literal(v) for v in values) + ")"


def document_frame(run: PunctualityRun, note: str | None = None) -> DataFrame:
    """The report record of a run, whatever the gate says."""
    cfg = run.config
    entries = run.route_entries()
    route_value = F.struct(F.col("samples"), F.col("pct"), F.col("avg_delay").alias("avgDelay"),
                           F.col("typical_time").alias("typicalTime"),
                           F.col("cancelled_count").alias("cancelledCount"), F.col("days"))
    routes = entries.agg(F.sort_array(F.collect_list(F.struct(
        "origin", "destination", "hour", F.col("route_key").alias("key"), route_value.alias("value"))))
        .alias("_r")).select(F.map_from_entries(F.expr("transform(_r, e -> struct(e.key, e.value))")).alias("routes"))
    tstats = train_ops.train_entries(train_ops.train_stats(run.long_distance(), cfg.min_train_samples))
    train_value = F.struct(F.col("samples"), F.col("pct"), F.col("avg_delay").alias("avgDelay"))
    trains = tstats.agg(F.sort_array(F.collect_list(F.struct(
        "train_type", "train_number", F.col("train_key").alias("key"), train_value.alias("value"))))
        .alias("_t")).select(F.map_from_entries(F.expr("transform(_t, e -> struct(e.key, e.value))")).alias("trains"))
    maps = _one_row(routes, trains)
    meta = [
        F.lit(run.as_of.isoformat()).alias("generatedAt"),
        F.expr(_sql_array(run.months)).alias("monthsIncluded"),
        F.lit(cfg.days_window).cast("int").alias("daysWindow"),
        F.expr(_sql_array(sorted(cfg.categories))).alias("onlyCategories"),
        F.lit(cfg.min_route_samples).cast("int").alias("minSamplesRoute"),
        F.lit(cfg.min_train_samples).cast("int").alias("minSamplesTrain"),
        F.lit(cfg.note() if note is None else note).alias("note"),
    ]
    return maps.select(*meta, "routes", "trains")


def report_document(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                    note: str | None = None, config: RunConfig = RunConfig()) -> DataFrame:
    """The single report record: run metadata, route entries and train entries."""
    return document_frame(PunctualityRun(spark, tables_dir, as_of, config), note)


def to_report_json(document: DataFrame) -> DataFrame:
    """Compact JSON of the record: explicit nulls, non-ASCII kept, map entry order kept."""
    return document.select(F.to_json(F.struct(*document.columns), {"ignoreNullFields": "false"})
                           .alias("report_json"))


def _comparable(df: DataFrame) -> DataFrame:
    """Maps as ordered entry arrays, so two records can be compared with set operations."""
    return df.select(*[F.map_entries(c).alias(c) if c in ("routes", "trains") else F.col(c) for c in df.columns])


def assert_round_trip(spark: SparkSession, document: DataFrame, path: str) -> None:
    """Read the written JSON back and require exactly the document's values."""
    back = spark.read.text(path).select(F.from_json("value", REPORT_SCHEMA).alias("r")).select("r.*")
    a, b = _comparable(document), _comparable(back)
    if not (a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()):
        raise RoundTripMismatch(f"report written to {path} does not read back equal")


def default_target(spark: SparkSession, tables_dir: str) -> str:
    """Publication folder of a table folder inside the session's shared work folder."""
    digest = hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/punctus-reports/{digest}"


def publish_report(run: PunctualityRun, target_dir: str, note: str | None = None,
                   max_mib: float | None = None) -> str:
    """Compute the record once, gate it, write, size-check, read back and switch ``CURRENT``.

    The record is computed a single time into a staging table below
    ``target_dir``; the gate, the JSON file and the read-back comparison
    all use that table, so the stop events are scanned once per
    publication.  The staging table is removed afterwards, and a refused
    run leaves the published versions untouched.  Raises on any failure.
    """
    spark = run.spark
    staging = f"{target_dir}/_staging/{uuid.uuid4().hex}"
    try:
        document_frame(run, note).write.parquet(staging)
        document = spark.read.parquet(staging)
        gate = document_gate(run, document)
        if not gate.publish:
            raise PublishRefused(f"refusing to publish: {gate.months_loaded} months, "
                                 f"{gate.route_groups} route groups, {gate.trains} trains")
        return publish_json(spark, to_report_json(document), target_dir, max_mib,
                            verify=lambda path: assert_round_trip(spark, document, path))
    finally:
        remove_own_folder(spark, staging)


def published_entries(spark: SparkSession, path: str) -> DataFrame:
    """The entries of a published report: one row per route key and one per train key."""
    doc = spark.read.text(path).select(F.from_json("value", REPORT_SCHEMA).alias("r"))
    routes = doc.select(F.explode("r.routes").alias("entry_key", "v")).select(
        F.lit("routes").alias("section"), "entry_key", "v.samples", "v.pct", F.col("v.avgDelay").alias("avg_delay"),
        F.col("v.typicalTime").alias("typical_time"), F.col("v.cancelledCount").alias("cancelled_count"), "v.days")
    trains = doc.select(F.explode("r.trains").alias("entry_key", "v")).select(
        F.lit("trains").alias("section"), "entry_key", "v.samples", "v.pct", F.col("v.avgDelay").alias("avg_delay"),
        F.lit(None).cast("string").alias("typical_time"), F.lit(None).cast("bigint").alias("cancelled_count"),
        F.lit(None).cast(route_ops.DAYS_TYPE).alias("days"))
    return routes.unionByName(trains)


def report_roundtrip(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                     note: str | None = None, target_dir: str | None = None,
                     config: RunConfig = RunConfig()) -> DataFrame:
    """Compact JSON of the report, published (when the gate passes) and proven to read back equal.

    Returns the JSON record as written.  When the gate fails nothing is
    published and the previous publication stays current.
    """
    run = PunctualityRun(spark, tables_dir, as_of, config)
    try:
        path = publish_report(run, target_dir or default_target(spark, tables_dir), note)
    except PublishRefused:
        return to_report_json(document_frame(run, note))
    return spark.read.text(path).select(F.col("value").alias("report_json"))


def delay_report_refresh(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                         note: str | None = None, target_dir: str | None = None,
                         config: RunConfig = RunConfig()) -> DataFrame:
    """Full refresh: check inputs, gate, publish the JSON report and return its entries.

    Fails (and publishes nothing) when no requested month exists, when a
    month's data lacks a needed column, when the gate refuses, or when the
    written report is too large.  The returned rows are the published
    entries, read from the published file: one per route key and one per
    train key.
    """
    run = PunctualityRun(spark, tables_dir, as_of, config)
    present = [r.month for r in requested_months_df(spark, tables_dir, run.as_of, config).collect() if r.present]
    if not present:
        raise PublishRefused(f"no requested month exists among {run.months}")
    check_required_columns(spark, tables_dir, present)
    path = publish_report(run, target_dir or default_target(spark, tables_dir), note, config.max_report_mib)
    return published_entries(spark, path)


DELAY_REPORT_REFRESH_SQL = "WITH" + ROUTE_STATS + """
SELECT 'routes' AS section, s.origin || '|' || s.destination || '|' || CAST(s.hour AS VARCHAR) AS entry_key,
       s.samples, s.pct, s.avg_delay, s.typical_time, c.cancelled_count, r.days
FROM stats s JOIN cancelled_days c USING (origin, destination, hour) JOIN series r USING (origin, destination, hour)
UNION ALL
SELECT 'trains', train_type || ' ' || train_number, samples, pct, avg_delay, NULL, NULL, NULL FROM trains"""
