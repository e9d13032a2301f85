"""Spark jobs against reference SQL over the same tables."""

import pytest

from punctus.plans import legs, routes, stops, trains
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (stops.category_filter, stops.CATEGORY_FILTER_SQL),
    (stops.stop_delays, stops.STOP_DELAYS_SQL),
    (stops.canonical_stations, stops.CANONICAL_STATIONS_SQL),
    (legs.hub_departures, legs.HUB_DEPARTURES_SQL),
    (legs.hub_arrivals, legs.HUB_ARRIVALS_SQL),
    (legs.route_legs, legs.ROUTE_LEGS_SQL),
    (routes.route_stats, routes.ROUTE_STATS_SQL),
    (routes.route_group_counts, routes.ROUTE_GROUP_COUNTS_SQL),
    (routes.route_daily, routes.ROUTE_DAILY_SQL),
    (routes.route_cancelled_days, routes.ROUTE_CANCELLED_DAYS_SQL),
    (routes.route_series, routes.ROUTE_SERIES_SQL),
    (routes.route_report_entries, routes.ROUTE_REPORT_ENTRIES_SQL),
    (trains.train_stats, trains.TRAIN_STATS_SQL),
    (trains.train_report_entries, trains.TRAIN_REPORT_ENTRIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, where, job, sql):
    tables = request.getfixturevalue(where)
    assert_same(job(spark, tables), duck_for(tables), sql)
