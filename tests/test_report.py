"""The report record: consistency with its parts, JSON form and publication rules."""

import json

import pytest
from pyspark.sql import functions as F
from punctus.plans import report, routes, trains
from punctus.sources.publish import current_version


def test_document_holds_the_entries_in_report_order(spark, sf_small):
    frame = report.report_document(spark, sf_small, note="made-up note for the test")
    doc = frame.collect()
    assert len(doc) == 1
    d = doc[0]
    assert d.daysWindow == 30 and d.onlyCategories == ["IC", "ICE"] and d.note == "made-up note for the test"
    assert d.minSamplesRoute == 15 and d.minSamplesTrain == 20 and len(d.monthsIncluded) == 3
    entries = {r.route_key: r for r in routes.route_report_entries(spark, sf_small).collect()}
    assert set(d.routes) == set(entries)
    for key, value in d.routes.items():
        e = entries[key]
        assert (value.samples, value.pct, value.avgDelay, value.typicalTime, value.cancelledCount) == \
            (e.samples, e.pct, e.avg_delay, e.typical_time, e.cancelled_count)
        assert value.days == e.days
    keys = frame.select(F.map_keys("routes").alias("k")).first().k
    parsed = [(k.split("|")[0], k.split("|")[1], int(k.split("|")[2])) for k in keys]
    assert parsed == sorted(parsed)
    train_keys = {r.train_key for r in trains.train_report_entries(spark, sf_small).collect()}
    assert set(d.trains) == train_keys


def test_round_trip_publishes_compact_json(spark, sf_small, tmp_path):
    target = str(tmp_path / "published")
    out = report.report_roundtrip(spark, sf_small, note="Zürich üben", target_dir=target).collect()
    text = out[0].report_json
    assert "Zürich üben" in text and ": " not in text and '"days":null' in text
    parsed = json.loads(text)
    assert list(parsed) == ["generatedAt", "monthsIncluded", "daysWindow", "onlyCategories", "minSamplesRoute",
                            "minSamplesTrain", "note", "routes", "trains"]
    assert current_version(spark, target) is not None
