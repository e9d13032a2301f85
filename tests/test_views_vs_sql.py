"""Profile, audit and route-view jobs against reference SQL over the same tables."""

import pytest

from punctus.plans import audit, comparisons, route_views, stop_profiles
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (stop_profiles.category_stats, stop_profiles.CATEGORY_STATS_SQL),
    (stop_profiles.daily_cancellations, stop_profiles.DAILY_CANCELLATIONS_SQL),
    (stop_profiles.delay_by_stop_position, stop_profiles.DELAY_BY_STOP_POSITION_SQL),
    (stop_profiles.delay_distribution, stop_profiles.DELAY_DISTRIBUTION_SQL),
    (stop_profiles.punctuality_rollup, stop_profiles.PUNCTUALITY_ROLLUP_SQL),
    (stop_profiles.station_punctuality, stop_profiles.STATION_PUNCTUALITY_SQL),
    (stop_profiles.city_punctuality, stop_profiles.CITY_PUNCTUALITY_SQL),
    (stop_profiles.train_daily_delay, stop_profiles.TRAIN_DAILY_DELAY_SQL),
    (stop_profiles.train_stats_by_month, stop_profiles.TRAIN_STATS_BY_MONTH_SQL),
    (stop_profiles.network_delay_anomalies, stop_profiles.NETWORK_DELAY_ANOMALIES_SQL),
    (stop_profiles.late_delivered_stops, stop_profiles.LATE_DELIVERED_STOPS_SQL),
    (stop_profiles.month_coverage, stop_profiles.MONTH_COVERAGE_SQL),
    (stop_profiles.stop_null_profile, stop_profiles.STOP_NULL_PROFILE_SQL),
    (stop_profiles.duplicate_stop_report, stop_profiles.DUPLICATE_STOP_REPORT_SQL),
    (stop_profiles.report_revisions, stop_profiles.REPORT_REVISIONS_SQL),
    (stop_profiles.alias_usage, stop_profiles.ALIAS_USAGE_SQL),
    (stop_profiles.station_register_mismatch, stop_profiles.STATION_REGISTER_MISMATCH_SQL),
    (audit.requested_months, audit.REQUESTED_MONTHS_SQL),
    (audit.monthly_scan, audit.MONTHLY_SCAN_SQL),
    (audit.required_columns_check, audit.REQUIRED_COLUMNS_CHECK_SQL),
    (audit.monthly_station_names, audit.MONTHLY_STATION_NAMES_SQL),
    (audit.keyword_station_matches, audit.KEYWORD_STATION_MATCHES_SQL_FULL),
    (audit.station_name_audit, audit.STATION_NAME_AUDIT_SQL),
    (audit.unmatched_hub_spellings, audit.UNMATCHED_HUB_SPELLINGS_SQL),
    (audit.station_name_variants, audit.STATION_NAME_VARIANTS_SQL),
    (route_views.departure_hour_profile, route_views.DEPARTURE_HOUR_PROFILE_SQL),
    (route_views.hub_pair_stats, route_views.HUB_PAIR_STATS_SQL),
    (route_views.network_daily_delay, route_views.NETWORK_DAILY_DELAY_SQL),
    (route_views.weekday_hour_profile, route_views.WEEKDAY_HOUR_PROFILE_SQL),
    (route_views.route_stats_by_month, route_views.ROUTE_STATS_BY_MONTH_SQL),
    (route_views.route_recent_stats, route_views.ROUTE_RECENT_STATS_SQL),
    (route_views.worst_routes, route_views.WORST_ROUTES_SQL),
    (route_views.worst_trains, route_views.WORST_TRAINS_SQL),
    (route_views.leg_delay_gain, route_views.LEG_DELAY_GAIN_SQL),
    (route_views.hub_station_coverage, route_views.HUB_STATION_COVERAGE_SQL),
    (route_views.route_rolling_delay, route_views.ROUTE_ROLLING_DELAY_SQL),
    (route_views.route_cancellation_streaks, route_views.ROUTE_CANCELLATION_STREAKS_SQL),
    (stop_profiles.line_punctuality, stop_profiles.LINE_PUNCTUALITY_SQL),
    (route_views.station_hour_heatmap, route_views.STATION_HOUR_HEATMAP_SQL),
    (comparisons.report_backtest, comparisons.REPORT_BACKTEST_SQL),
    (route_views.leg_funnel, route_views.LEG_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, where, job, sql):
    tables = request.getfixturevalue(where)
    assert_same(job(spark, tables), duck_for(tables), sql)
