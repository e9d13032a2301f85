"""Jobs over individual stop rows: filters, delays and name replacement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctus.config import RunConfig
from punctus.operators.stops import keep_categories, with_delays
from punctus.plans.sql_fragments import ENRICHED as F_ENRICHED
from punctus.sources.tables import apply_aliases, read_table


def category_filter(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Rows of all months in the configured long-distance categories."""
    events = read_table(spark, tables_dir, "stop_events")
    return keep_categories(events, config).select("source_order", "month", "train_type")


def stop_delays(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Arrival/departure delay in whole minutes, cancel and problem flag of each long-distance stop."""
    events = read_table(spark, tables_dir, "stop_events")
    return (with_delays(keep_categories(events, config), config)
            .select("source_order", "arrival_delay_min", "departure_delay_min", "is_canceled", "is_problem"))


def canonical_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stop row with its stored and its canonical station name."""
    events = read_table(spark, tables_dir, "stop_events").select(
        "source_order", F.col("station_name").alias("raw_station_name"), "station_name")
    return apply_aliases(events, spark, tables_dir)


CATEGORY_FILTER_SQL = "SELECT source_order, month, train_type FROM stop_events WHERE train_type IN ('ICE', 'IC')"

STOP_DELAYS_SQL = ("WITH" + F_ENRICHED +
                   "\nSELECT source_order, arrival_delay_min, departure_delay_min, is_canceled, is_problem FROM ld_all")

CANONICAL_STATIONS_SQL = """
SELECT e.source_order, e.station_name AS raw_station_name,
       COALESCE(a.canonical_name, e.station_name) AS station_name
FROM stop_events e LEFT JOIN station_aliases a ON e.station_name = a.alias
"""
