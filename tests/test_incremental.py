"""Incremental route refresh: equal to a full run, recomputing only changed monthly files."""

import datetime as dt
import os
import shutil

import duckdb
import pytest

from punctus.plans import incremental
from punctus.plans.context import PunctualityRun
from tests.compare import assert_same, spark_rows
from tests.conftest import duck_for


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_equals_full_run_and_reuses_stored_months(spark, request, where, tmp_path):
    tables_dir = request.getfixturevalue(where)
    store = str(tmp_path / "store")
    con = duck_for(tables_dir)
    run = PunctualityRun(spark, tables_dir)
    # An earlier run date stores months under other request positions first.
    earlier = PunctualityRun(spark, tables_dir, dt.date(run.as_of.year, run.as_of.month, 1) - dt.timedelta(days=1))
    incremental.refresh_month_partials(earlier, store)
    got = incremental.incremental_route_refresh(spark, tables_dir, store_dir=store)
    assert_same(got, con, incremental.INCREMENTAL_ROUTE_REFRESH_SQL)
    assert incremental.refresh_month_partials(run, store) == []


def test_recomputes_only_the_republished_month(spark, sf_small, tmp_path):
    tables_dir = str(tmp_path / "tables")
    os.makedirs(tables_dir)
    for f in os.listdir(sf_small):
        if f.endswith(".parquet") and f != "month_files.parquet":
            shutil.copy(os.path.join(sf_small, f), tables_dir)
    files = os.path.join(sf_small, "month_files.parquet")
    target = os.path.join(tables_dir, "month_files.parquet")
    duckdb.execute(f"COPY (SELECT * FROM read_parquet('{files}')) TO '{target}' (FORMAT parquet)")
    store = str(tmp_path / "store")
    run = PunctualityRun(spark, tables_dir)
    assert incremental.refresh_month_partials(run, store) == run.months
    first = spark_rows(incremental.incremental_route_refresh(spark, tables_dir, store_dir=store))

    # The oldest requested month's file is published again, one hour later.
    month = run.months[1]
    os.remove(target)
    duckdb.execute(f"""COPY (SELECT * REPLACE (CASE WHEN month = '{month}' THEN published_at + INTERVAL 1 HOUR
                                              ELSE published_at END AS published_at)
                           FROM read_parquet('{files}')) TO '{target}' (FORMAT parquet)""")
    again = PunctualityRun(spark, tables_dir, run.as_of)
    assert incremental.refresh_month_partials(again, store) == [month]
    assert spark_rows(incremental.incremental_route_refresh(spark, tables_dir, run.as_of, store)) == first
    assert_same(incremental.incremental_route_refresh(spark, tables_dir, run.as_of, store), duck_for(sf_small),
                incremental.INCREMENTAL_ROUTE_REFRESH_SQL)
