"""Report differences, and deliveries checked against what their source sent."""

import datetime as dt
import zlib

import pytest

from punctus.plans import comparisons, routes, stop_profiles


def test_a_month_earlier():
    assert comparisons.month_earlier(dt.date(2026, 3, 31)) == dt.date(2026, 2, 28)
    assert comparisons.month_earlier(dt.date(2026, 1, 20)) == dt.date(2025, 12, 20)


def test_report_diff_is_symmetric_and_complete(spark, sf_small):
    new, old = dt.date(2026, 1, 20), dt.date(2025, 12, 20)
    there = {r.route_key: r for r in comparisons.report_diff(spark, sf_small, new, old).collect()}
    back = {r.route_key: r for r in comparisons.report_diff(spark, sf_small, old, new).collect()}
    entries = [{r.route_key: r for r in routes.route_report_entries(spark, sf_small, d).collect()} for d in (old, new)]
    assert set(there) == set(back) == set(entries[0]) | set(entries[1])
    swapped = {"added": "removed", "removed": "added"}
    for key, r in there.items():
        assert back[key].change == swapped.get(r.change, r.change)
        for side, rows in zip(("old", "new"), entries):
            want = rows.get(key)
            for c in comparisons.FIGURES:
                assert r[f"{side}_{c}"] == (None if want is None else want[c])
        same = all(r[f"old_{c}"] == r[f"new_{c}"] for c in comparisons.FIGURES)
        assert (r.change == "unchanged") == same
    assert {r.change for r in comparisons.report_diff(spark, sf_small, new, new).collect()} == {"unchanged"}


@pytest.mark.parametrize("fault", ["none", "lost", "doubled"])
def test_delivery_completeness(spark, tmp_path, fault):
    ids = ["a", "ü", "ü", None]
    rows = {"none": ids, "lost": ids[1:], "doubled": [*ids, "a"]}[fault]
    spark.createDataFrame([("2026-01", i) for i in rows] + [("2026-02", "x")], "month string, id string").write.parquet(
        f"{tmp_path}/stop_events.parquet")
    crc = sum(zlib.crc32(i.encode()) for i in ids if i)
    spark.createDataFrame([("2026-01", 3, crc - 5), ("2026-01", 1, 5), ("2026-03", 2, 7)],
                          "month string, row_count long, id_checksum long").write.parquet(f"{tmp_path}/file_manifests.parquet")
    got = {r.month: r for r in stop_profiles.delivery_completeness(spark, str(tmp_path)).collect()}
    assert got["2026-01"].complete == (fault == "none") and got["2026-01"].sent_checksum == crc
    assert tuple(got["2026-02"]) == ("2026-02", None, 1, None, zlib.crc32(b"x"), None)
    assert tuple(got["2026-03"]) == ("2026-03", 2, 0, 7, 0, False)
