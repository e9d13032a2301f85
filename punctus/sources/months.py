"""Month selection and the monthly stop-event scan."""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctus.config import NEEDED_COLUMNS, RunConfig
from punctus.functions.dates import requested_months
from punctus.functions.text import in_list, sql_literal
from punctus.sources.tables import read_table

# Types each needed column must have to be usable; a whole number for the
# position, text for names and ids, timestamps for times, booleans for flags.
_TEXT = (T.StringType,)
_WHOLE = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
_TIME = (T.TimestampNTZType, T.TimestampType)
_FLAG = (T.BooleanType,)
EXPECTED_TYPES = {
    "station_name": _TEXT,
    "train_type": _TEXT,
    "train_number": _TEXT,
    "line_number": _TEXT,
    "train_line_ride_id": _TEXT,
    "train_line_station_num": _WHOLE,
    "departure_planned_time": _TIME,
    "departure_change_time": _TIME,
    "arrival_planned_time": _TIME,
    "arrival_change_time": _TIME,
    "arrival_is_canceled": _FLAG,
    "departure_is_canceled": _FLAG,
}

SCAN_COLUMNS = ("source_order", "month") + NEEDED_COLUMNS


def requested_months_df(spark: SparkSession, tables_dir: str, as_of: dt.date,
                        config: RunConfig = RunConfig()) -> DataFrame:
    """The months a run asks for, their request position and whether a file exists."""
    months = requested_months(as_of, config.months_back)
    wanted = spark.createDataFrame(
        [(m, i + 1) for i, m in enumerate(months)], "month string, request_position int")
    present = (read_table(spark, tables_dir, "month_files")
               .where(F.col("http_status") == 200)
               .select("month", F.lit(True).alias("present"))
               .distinct())
    return (wanted.join(present, "month", "left")
                  .select("month", "request_position",
                          F.coalesce("present", F.lit(False)).alias("present")))


def request_position(months: list[str]):
    """Column giving each month's 1-based position in the request list."""
    cases = " ".join(f"WHEN {sql_literal(m)} THEN {i + 1}" for i, m in enumerate(months))
    return F.expr(f"CAST(CASE month {cases} END AS INT)")


def scan_months(spark: SparkSession, tables_dir: str, months: list[str],
                columns: tuple[str, ...] = SCAN_COLUMNS) -> DataFrame:
    """Stop events of ``months`` with ``request_pos`` added.

    The month filter is a literal IN list, so it prunes month partitions of
    a partitioned layout and row groups of a flat file.  Input order is
    (request_pos, source_order): months in request order, rows in delivery
    order within a month.
    """
    events = read_table(spark, tables_dir, "stop_events")
    return (events.where(in_list("month", months))
                  .select(*columns)
                  .withColumn("request_pos", request_position(months)))


def dense_rank_by(df: DataFrame, major: str, minor: str, bucket_bits: int = 20) -> DataFrame:
    """Number rows 1..N without gaps in (major, minor) order, without a global sort.

    ``minor`` must be unique within ``major`` and integral.  Rows are cut
    into buckets of 2**bucket_bits consecutive ``minor`` values, so each
    bucket holds a bounded number of rows.  Bucket sizes are counted,
    prefix-summed over the (small) table of buckets, and added to the row
    number within the bucket.  No step puts all rows into one task.
    """
    keyed = df.withColumn("_bucket", F.shiftright(F.col(minor), bucket_bits))
    sizes = keyed.groupBy(major, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy(major, "_bucket")
                         .rowsBetween(Window.unboundedPreceding, -1))
    ).select(major, "_bucket", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    within = Window.partitionBy(major, "_bucket").orderBy(minor)
    return (keyed.join(offsets, [major, "_bucket"])
                 .withColumn("input_rank", F.col("_offset") + F.row_number().over(within))
                 .drop("_bucket", "_offset"))


def month_columns(spark: SparkSession, tables_dir: str, months: list[str]) -> dict[str, list[dict[str, T.DataType]]]:
    """By month, the columns and types of each file that holds rows of it.

    Every file's own schema is read: a column that one monthly delivery
    lacks would otherwise be read as nulls beside the other months.  Only
    the ``month`` column of the data is scanned.
    """
    rows = (read_table(spark, tables_dir, "stop_events").where(in_list("month", months))
            .select("month", "_metadata.file_path").distinct().collect())
    schemas = {path: {f.name: f.dataType for f in spark.read.parquet(unquote(path)).schema.fields}
               for path in {r.file_path for r in rows}}
    out: dict[str, list[dict[str, T.DataType]]] = {m: [] for m in months}
    for r in rows:
        out[r.month].append(schemas[r.file_path])
    return out


def schema_report(spark: SparkSession, tables_dir: str, months: list[str],
                  present: dict[str, bool]) -> list[tuple[str, str, bool, bool]]:
    """(month, column, present, type_ok) for every requested month and needed column.

    A column counts as present if each file of the month has it.  A month
    whose file exists but holds no rows is judged by the table's schema.
    """
    table = {f.name: f.dataType for f in read_table(spark, tables_dir, "stop_events").schema.fields}
    files = month_columns(spark, tables_dir, months)
    out = []
    for m in months:
        for c in NEEDED_COLUMNS:
            fields = files[m] or [table]
            has = bool(present.get(m)) and all(c in f for f in fields)
            out.append((m, c, has, has and all(isinstance(f[c], EXPECTED_TYPES[c]) for f in fields)))
    return out


class MissingColumns(ValueError):
    """A requested month's data lacks needed columns or has unusable types."""


def check_required_columns(spark: SparkSession, tables_dir: str, months: list[str]) -> None:
    """Raise unless every file of the given months has all needed columns with usable types."""
    faults = [(m, c) for m, c, _, ok in schema_report(spark, tables_dir, months, dict.fromkeys(months, True)) if not ok]
    if faults:
        raise MissingColumns("missing columns or unusable types: " + ", ".join(f"{m} {c}" for m, c in faults))
