"""Table folders as deliveries fill them: later files, a month without a column, many main stations."""

import shutil

import pytest
from pyspark.sql import functions as F

from punctus.plans import legs, runs, stops
from punctus.sources.tables import default_as_of

LOOKUPS = ("hub_stations", "station_aliases", "month_files", "stations")


@pytest.fixture
def folder(sf_tiny, tmp_path):
    """The lookup tables of the small set, without stop events."""
    for name in LOOKUPS:
        shutil.copy(f"{sf_tiny}/{name}.parquet", tmp_path / f"{name}.parquet")
        (tmp_path / f"{name}.parquet").chmod(0o644)
    return tmp_path


def deliver(events, folder, mode="append"):
    events.write.mode(mode).partitionBy("month").parquet(f"{folder}/stop_events.parquet")


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_later_files_are_read(spark, sf_tiny, folder, scheme):
    events = spark.read.parquet(f"{sf_tiny}/stop_events.parquet")
    deliver(events.where("source_order % 2 = 0"), folder)
    tables_dir = f"{scheme}{folder}"
    before = stops.canonical_stations(spark, tables_dir).count()
    deliver(events.where("source_order % 2 = 1"), folder)
    assert before < stops.canonical_stations(spark, tables_dir).count() == stops.canonical_stations(spark, sf_tiny).count()
    newest = default_as_of(spark, tables_dir)
    files = spark.read.parquet(f"{sf_tiny}/month_files.parquet")
    (files.withColumn("published_at", F.expr("published_at + interval 3 days"))
     .write.mode("overwrite").parquet(f"{folder}/later"))
    shutil.copy(next((folder / "later").glob("*.parquet")), folder / "month_files.parquet")
    assert (default_as_of(spark, tables_dir) - newest).days == 3


def test_many_main_stations(spark, sf_tiny, folder):
    shutil.copy(f"{sf_tiny}/stop_events.parquet", folder / "stop_events.parquet")
    hubs = spark.read.parquet(f"{sf_tiny}/hub_stations.parquet")
    more = spark.range(6_000).select(F.concat(F.lit("made-up stop "), "id").alias("hub_name"), F.lit("x").alias("audit_keyword"),
                                     (F.col("id") + 100).cast("int").alias("list_position"))
    hubs.unionByName(more.select(*hubs.columns)).coalesce(1).write.parquet(f"{folder}/hubs")
    shutil.copy(next((folder / "hubs").glob("*.parquet")), folder / "hub_stations.parquet")
    assert legs.route_legs(spark, str(folder)).count() == legs.route_legs(spark, sf_tiny).count()


def test_a_month_validated_again_is_replaced_in_both_tables(spark, sf_tiny, tmp_path):
    events = spark.read.parquet(f"{sf_tiny}/stop_events.parquet").where("month in ('2025-12', '2026-01')")
    bad = events.withColumn("station_name", F.expr("if(month = '2025-12', null, station_name)"))
    clean, quarantine = f"{tmp_path}/clean", f"{tmp_path}/quarantine"

    def rows(path):
        return spark.read.schema("source_order long, month string").parquet(path).where("month = '2025-12'").count()

    december = events.where("month = '2025-12'")
    runs.write_validated(spark, bad, clean, quarantine)
    assert (rows(clean), rows(quarantine)) == (0, december.count())
    good = runs.stop_row_validation_frame(december).where("valid").drop("valid", "reasons")
    runs.write_validated(spark, good, clean, quarantine)
    assert (rows(clean), rows(quarantine)) == (good.count(), 0)
    assert spark.read.parquet(clean).where("month = '2026-01'").count() > 0
