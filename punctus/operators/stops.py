"""Per-stop enrichment: category filter, delays, cancel and problem flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctus.config import RunConfig
from punctus.functions.text import in_list
from punctus.functions.delays import arrival_delay, departure_delay, is_cancelled, is_problem


def keep_categories(stops: DataFrame, config: RunConfig = RunConfig()) -> DataFrame:
    """Rows whose ``train_type`` equals a configured category exactly.

    'ice' and 'IC ' (trailing blank) are other categories; null types drop.
    The literal IN list is pushed to the Parquet reader.
    """
    return stops.where(in_list("train_type", config.categories))


def with_delays(stops: DataFrame, config: RunConfig = RunConfig()) -> DataFrame:
    """Add arrival/departure delay minutes, ``is_canceled`` and ``is_problem``."""
    enriched = stops.select("*", arrival_delay().alias("arrival_delay_min"),
                            departure_delay().alias("departure_delay_min"), is_cancelled().alias("is_canceled"))
    return enriched.withColumn("is_problem", is_problem("is_canceled", "arrival_delay_min", config.late_minutes))


def long_distance_stops(stops: DataFrame, config: RunConfig = RunConfig()) -> DataFrame:
    """Category filter followed by the delay columns."""
    return with_delays(keep_categories(stops, config), config)
