"""Per-train-number punctuality over stop rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from punctus.functions.delays import round1
from punctus.functions.text import in_list

TRAIN = ("train_type", "train_number")


def train_stats(stops: DataFrame, min_samples: int, keys: tuple[str, ...] = TRAIN) -> DataFrame:
    """Samples, problem percentage and mean arrival delay per train.

    ``stops`` carry ``arrival_delay_min`` and ``is_problem``.  Every stop
    row counts (repeated reports and stops without arrival included), so
    these count stop rows, not journeys.  Rows with a null train number are
    left out.  Figures are rounded to one decimal as Python's ``round``.
    Aggregation is partial before the shuffle, so a train running every
    day costs no more than a rare one.
    """
    agg = (stops.where(F.col("train_number").isNotNull())
                .groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("samples"),
                     F.count_if("is_problem").alias("_problems"),
                     F.sum("arrival_delay_min").alias("_delay_sum")))
    return (agg.where(F.col("samples") >= F.lit(min_samples))
               .select(*keys, "samples",
                       round1("_problems / samples * 100.0D").alias("pct"),
                       round1("_delay_sum / samples").alias("avg_delay")))


def month_samples(stops: DataFrame) -> DataFrame:
    """Stop rows per train and monthly file, from which :func:`kept_trains` serves runs over any months."""
    return stops.where(F.col("train_number").isNotNull()).groupBy(*TRAIN, "month").agg(F.count(F.lit(1)).alias("n"))


def kept_trains(samples: DataFrame, months: list[str], min_samples: int) -> DataFrame:
    """The trains that :func:`train_stats` keeps for the stops of ``months``."""
    return (samples.where(in_list("month", months)).groupBy(*TRAIN).agg(F.sum("n").alias("samples"))
                   .where(F.col("samples") >= F.lit(min_samples)))


def train_key() -> F.Column:
    """Report key: train type, one blank, train number, both as stored."""
    return F.concat_ws(" ", F.col("train_type"), F.col("train_number"))


def train_entries(stats: DataFrame) -> DataFrame:
    return stats.select(*TRAIN, train_key().alias("train_key"), "samples", "pct", "avg_delay")
