"""Month selection, input checks and the station-name audit.

The audit compares the spellings in the data with the configured main
stations.  It works on *distinct* spellings (a few hundred at most, however
many rows), so the keyword match - a substring test, not an equality - is a
nested-loop join against the small, size-checked keyword list.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctus.config import NEEDED_COLUMNS, RunConfig
from punctus.functions.text import contains_ci, has_marker
from punctus.operators.stops import keep_categories
from punctus.plans.context import PunctualityRun
from punctus.plans.sql_fragments import PARAMS
from punctus.sources.months import dense_rank_by, requested_months_df, scan_months, schema_report
from punctus.sources.tables import apply_aliases, hub_names, read_table


def requested_months(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                     config: RunConfig = RunConfig()) -> DataFrame:
    """The three monthly files a run asks for, in request order, and whether each exists."""
    run = PunctualityRun(spark, tables_dir, as_of, config)
    return requested_months_df(spark, tables_dir, run.as_of, config)


REQUESTED_MONTHS_SQL = "WITH" + PARAMS + """
SELECT r.month, CAST(r.request_position AS INTEGER) AS request_position,
       EXISTS (SELECT 1 FROM month_files f WHERE f.month = r.month AND f.http_status = 200) AS present
FROM req r"""


def monthly_scan(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                 config: RunConfig = RunConfig()) -> DataFrame:
    """Stop events of the requested months with a gapless rank in input order."""
    run = PunctualityRun(spark, tables_dir, as_of, config)
    cols = ("source_order", "month", "station_name", "train_type", "train_number", "train_line_ride_id",
            "train_line_station_num", "departure_planned_time", "departure_change_time",
            "arrival_planned_time", "arrival_change_time", "arrival_is_canceled", "departure_is_canceled")
    ranked = dense_rank_by(scan_months(spark, tables_dir, run.months, cols), "request_pos", "source_order")
    return ranked.select("source_order", "input_rank", *cols[1:])


MONTHLY_SCAN_SQL = "WITH" + PARAMS + """
SELECT e.source_order, row_number() OVER (ORDER BY r.request_position, e.source_order) AS input_rank,
       e.month, e.station_name, e.train_type, e.train_number, e.train_line_ride_id, e.train_line_station_num,
       e.departure_planned_time, e.departure_change_time, e.arrival_planned_time, e.arrival_change_time,
       e.arrival_is_canceled, e.departure_is_canceled
FROM stop_events e JOIN req r ON e.month = r.month"""


def required_columns_check(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                           config: RunConfig = RunConfig()) -> DataFrame:
    """Per requested month and needed column: present, and of a usable type (from the schema only)."""
    run = PunctualityRun(spark, tables_dir, as_of, config)
    present = {r.month: r.present for r in requested_months_df(spark, tables_dir, run.as_of, config).collect()}
    rows = schema_report(spark, tables_dir, run.months, present)
    return spark.createDataFrame(rows, "month string, column_name string, present boolean, type_ok boolean")


_TYPE_CLASS = {
    "train_line_station_num": "('INTEGER', 'BIGINT', 'SMALLINT', 'TINYINT')",
    "arrival_is_canceled": "('BOOLEAN',)", "departure_is_canceled": "('BOOLEAN',)",
}
for _c in NEEDED_COLUMNS:
    if _c.endswith("_time"):
        _TYPE_CLASS[_c] = "('TIMESTAMP',)"
    _TYPE_CLASS.setdefault(_c, "('VARCHAR',)")

REQUIRED_COLUMNS_CHECK_SQL = "WITH" + PARAMS + """,
needed(column_name, allowed) AS (VALUES """ + ", ".join(
    f"('{c}', {_TYPE_CLASS[c].replace(',)', ')').replace('(', '[').replace(')', ']')})" for c in NEEDED_COLUMNS) + """),
present_months AS (
  SELECT r.month, EXISTS (SELECT 1 FROM month_files f WHERE f.month = r.month AND f.http_status = 200) AS ok
  FROM req r
),
cols AS (SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'stop_events')
SELECT p.month, n.column_name, (p.ok AND c.column_name IS NOT NULL) AS present,
       (p.ok AND c.column_name IS NOT NULL AND list_contains(n.allowed, c.data_type)) AS type_ok
FROM present_months p CROSS JOIN needed n LEFT JOIN cols c ON c.column_name = n.column_name"""


def _month_names(spark: SparkSession, tables_dir: str, run: PunctualityRun) -> DataFrame:
    rows = keep_categories(scan_months(spark, tables_dir, run.months, ("month", "station_name", "train_type")),
                           run.config)
    return rows.where(F.col("station_name").isNotNull()).select("month", "station_name").distinct()


def monthly_station_names(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                          config: RunConfig = RunConfig()) -> DataFrame:
    """Distinct long-distance station spellings per requested month, before aliasing."""
    run = PunctualityRun(spark, tables_dir, as_of, config)
    return _month_names(spark, tables_dir, run)


MONTHLY_STATION_NAMES_SQL = "WITH" + PARAMS + """
SELECT DISTINCT e.month, e.station_name FROM stop_events e JOIN req r ON e.month = r.month
WHERE e.train_type IN ('ICE', 'IC') AND e.station_name IS NOT NULL"""


def _keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hub_stations").select("audit_keyword").distinct()


def keyword_matches(names: DataFrame, keywords: DataFrame, config: RunConfig) -> DataFrame:
    """Pairs of a spelling and a keyword it contains case-insensitively, with the main-station mark."""
    return (names.join(keywords, contains_ci(F.col("station_name"), F.col("audit_keyword")))
                 .withColumn("marked", has_marker(F.col("station_name"), config.audit_markers)))


def keyword_station_matches(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                            config: RunConfig = RunConfig()) -> DataFrame:
    """Each month's spellings matched against each audit keyword, marking main-station spellings."""
    run = PunctualityRun(spark, tables_dir, as_of, config)
    m = keyword_matches(_month_names(spark, tables_dir, run), _keywords(spark, tables_dir), config)
    return m.select("month", "audit_keyword", "station_name", "marked")


KEYWORD_STATION_MATCHES_SQL = "WITH" + PARAMS + """,
names AS (
  SELECT DISTINCT e.month, e.station_name FROM stop_events e JOIN req r ON e.month = r.month
  WHERE e.train_type IN ('ICE', 'IC') AND e.station_name IS NOT NULL
),
matches AS (
  SELECT n.month, k.audit_keyword, n.station_name,
         (contains(lower(n.station_name), 'hbf') OR contains(lower(n.station_name), 'hauptbahnhof')) AS marked
  FROM names n JOIN (SELECT DISTINCT audit_keyword FROM hub_stations) k
    ON contains(lower(n.station_name), lower(k.audit_keyword))
)"""
KEYWORD_STATION_MATCHES_SQL_FULL = KEYWORD_STATION_MATCHES_SQL + "\nSELECT * FROM matches"


def station_name_audit(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                       audit_limit: int | None = None, config: RunConfig = RunConfig()) -> DataFrame:
    """Per month and keyword: matching spellings, main-station ones preferred, first few by code point.

    The cut to ``audit_limit`` names happens with a window rank before the
    names are gathered, so no group ever collects more than that many.
    """
    limit = config.audit_limit if audit_limit is None else audit_limit
    run = PunctualityRun(spark, tables_dir, as_of, config)
    m = keyword_matches(_month_names(spark, tables_dir, run), _keywords(spark, tables_dir), config)
    w = Window.partitionBy("month", "audit_keyword")
    ranked = (m.withColumn("match_count", F.count(F.lit(1)).over(w))
               .withColumn("_any_marked", F.max(F.col("marked").cast("int")).over(w))
               .where(F.col("marked").cast("int") == F.col("_any_marked"))
               .withColumn("_rank", F.row_number().over(w.orderBy("station_name")))
               .where(F.col("_rank") <= limit))
    return ranked.groupBy("month", "audit_keyword").agg(
        F.sort_array(F.collect_list("station_name")).alias("station_names"),
        F.first("match_count").cast("long").alias("match_count"))


STATION_NAME_AUDIT_SQL = KEYWORD_STATION_MATCHES_SQL + """,
ranked AS (
  SELECT *, count(*) OVER w AS match_count, max(CAST(marked AS INTEGER)) OVER w AS any_marked FROM matches
  WINDOW w AS (PARTITION BY month, audit_keyword)
),
chosen AS (
  SELECT *, row_number() OVER (PARTITION BY month, audit_keyword ORDER BY station_name) AS rn
  FROM ranked WHERE CAST(marked AS INTEGER) = any_marked
)
SELECT month, audit_keyword, list(station_name ORDER BY station_name) AS station_names,
       CAST(max(match_count) AS BIGINT) AS match_count
FROM chosen WHERE rn <= 8 GROUP BY ALL"""


def unmatched_hub_spellings(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Main-station-like spellings (after aliasing) that equal no configured hub name."""
    rows = apply_aliases(keep_categories(read_table(spark, tables_dir, "stop_events"), config)
                         .select("station_name"), spark, tables_dir)
    names = (rows.where(has_marker(F.col("station_name"), config.audit_markers))
                 .groupBy("station_name").agg(F.count(F.lit(1)).alias("stop_rows"))
                 .join(hub_names(spark, tables_dir), F.col("station_name") == F.col("hub_name"), "left_anti"))
    m = names.join(_keywords(spark, tables_dir), contains_ci(F.col("station_name"), F.col("audit_keyword")))
    return m.select("station_name", "audit_keyword", "stop_rows")


UNMATCHED_HUB_SPELLINGS_SQL = """
WITH r AS (
  SELECT COALESCE(a.canonical_name, e.station_name) AS station_name
  FROM stop_events e LEFT JOIN station_aliases a ON e.station_name = a.alias
  WHERE e.train_type IN ('ICE', 'IC')
),
n AS (
  SELECT station_name, count(*) AS stop_rows FROM r
  WHERE station_name IS NOT NULL AND station_name NOT IN (SELECT hub_name FROM hub_stations)
    AND (contains(lower(station_name), 'hbf') OR contains(lower(station_name), 'hauptbahnhof'))
  GROUP BY station_name
)
SELECT n.station_name, k.audit_keyword, n.stop_rows
FROM n JOIN (SELECT DISTINCT audit_keyword FROM hub_stations) k
  ON contains(lower(n.station_name), lower(k.audit_keyword))"""


_SPACE = re.compile(r"\s+")


def normalise_spelling(name: str) -> str:
    """NFC form, blanks trimmed, inner white space collapsed, full case folding."""
    return _SPACE.sub(" ", unicodedata.normalize("NFC", name).strip()).casefold()


def _normalise_batch(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else normalise_spelling(s))


def station_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of distinct spellings that differ only in case, blanks or Unicode form.

    Spark has no Unicode normalisation, so a vectorised Python function
    normalises each *distinct* spelling (after a map-side-combined count),
    never each row.
    """
    names = (read_table(spark, tables_dir, "stop_events").where(F.col("station_name").isNotNull())
             .groupBy("station_name").agg(F.count(F.lit(1)).alias("n")))
    normalise = F.pandas_udf(_normalise_batch, T.StringType())
    groups = names.withColumn("norm_name", normalise("station_name")).groupBy("norm_name").agg(
        F.sort_array(F.collect_list("station_name")).alias("spellings"), F.sum("n").alias("rows"))
    return groups.where(F.size("spellings") >= 2).select("norm_name", "spellings", "rows")


STATION_NAME_VARIANTS_SQL = r"""
WITH n AS (SELECT station_name, count(*) AS n FROM stop_events WHERE station_name IS NOT NULL GROUP BY 1),
g AS (SELECT lower(regexp_replace(trim(nfc_normalize(station_name)), '\s+', ' ', 'g')) AS norm_name, station_name, n
      FROM n)
SELECT norm_name, list(station_name ORDER BY station_name) AS spellings, CAST(sum(n) AS BIGINT) AS rows
FROM g GROUP BY 1 HAVING count(*) >= 2"""
