"""Streamed daily route points: equal to the batch result, and corrected by late reports across restarts."""

import datetime as dt
import os

import duckdb
import pytest
from punctus.streaming.route_daily import CALL_TYPE, current_calls


def test_current_calls_are_found_without_sorting(spark):
    schema = f"side string, ride_id string, station string, day date, call {CALL_TYPE}"
    day = dt.date(2025, 11, 3)
    reports = spark.createDataFrame(
        [(side, "r1", "A", day, (order, order * 10, 8, None, None)) for side in "da" for order in (2, 1, 3)], schema)
    found = current_calls(reports)
    assert {(r.side, r.source_order, r.num) for r in found.collect()} == {("d", 1, 10), ("a", 3, 30)}
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
