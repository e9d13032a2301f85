"""Loading the input tables and applying the small configuration lookups.

Lookups (main stations, aliases) are always joined, whatever their size;
Spark broadcasts them when its statistics say that they are small.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name``: ``<dir>/<name>.parquet`` if present, else ``<dir>/<name>``."""
    file_path = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(file_path):
        return file_path
    return os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir`` with all files it has now."""
    return spark.read.parquet(table_path(tables_dir, name))


def apply_aliases(df: DataFrame, spark: SparkSession, tables_dir: str,
                  column: str = "station_name") -> DataFrame:
    """Replace whole, exactly equal alias spellings by their canonical name.

    Comparison is exact: case, white space and Unicode form matter, and
    null stays null.
    """
    aliases = read_table(spark, tables_dir, "station_aliases").select(
        F.col("alias").alias("_alias"), F.col("canonical_name").alias("_canonical"))
    return (df.join(aliases, F.col(column) == F.col("_alias"), "left")
              .withColumn(column, F.coalesce("_canonical", column)).drop("_alias", "_canonical"))


def hub_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical main-station names, in column ``hub_name``."""
    return read_table(spark, tables_dir, "hub_stations").select("hub_name").distinct()


def hub_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(_spelling, _hub): every spelling that stands for a main station."""
    hubs = hub_names(spark, tables_dir)
    aliases = read_table(spark, tables_dir, "station_aliases").select("alias", "canonical_name").distinct()
    own = hubs.join(aliases, F.col("hub_name") == F.col("alias"), "left_anti").select(
        F.col("hub_name").alias("_spelling"), F.col("hub_name").alias("_hub"))
    return own.union(aliases.join(hubs, F.col("canonical_name") == F.col("hub_name"), "left_semi"))


def at_hubs(df: DataFrame, spark: SparkSession, tables_dir: str, column: str = "station_name") -> DataFrame:
    """Rows of ``df`` at main stations, under their canonical names.

    One join does the work of alias replacement and selection: its table
    lists every spelling that stands for a main station.
    """
    return (df.join(hub_spellings(spark, tables_dir), F.col(column) == F.col("_spelling"))
              .withColumn(column, F.col("_hub")).drop("_spelling", "_hub"))


def default_as_of(spark: SparkSession, tables_dir: str) -> dt.date:
    """Run date when none is given: the day the newest delivered monthly file was published.

    A refresh normally runs right after a new delivery, so this makes runs
    over a fixed set of files repeatable instead of depending on the clock.
    """
    found = (read_table(spark, tables_dir, "month_files").where(F.col("http_status") == 200)
             .agg(F.max("published_at").cast("date")).first()[0])
    return dt.date.today() if found is None else found


def resolve_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None) -> dt.date:
    if as_of is None:
        return default_as_of(spark, tables_dir)
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of
