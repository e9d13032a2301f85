"""Run-level jobs and the report entries against reference SQL over the same tables."""

import pytest

from punctus.plans import report, runs
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (runs.stop_snapshot_upsert, runs.STOP_SNAPSHOT_UPSERT_SQL),
    (runs.ride_timelines, runs.RIDE_TIMELINES_SQL),
    (runs.ride_gap_check, runs.RIDE_GAP_CHECK_SQL),
    (runs.run_final_delay, runs.RUN_FINAL_DELAY_SQL),
    (runs.segment_delay_gain, runs.SEGMENT_DELAY_GAIN_SQL),
    (runs.overnight_leg_check, runs.OVERNIGHT_LEG_CHECK_SQL),
    (runs.hub_transfer_misses, runs.HUB_TRANSFER_MISSES_SQL),
    (runs.stop_row_validation, runs.STOP_ROW_VALIDATION_SQL),
    (report.publish_gate, report.PUBLISH_GATE_SQL),
    (report.delay_report_refresh, report.DELAY_REPORT_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, where, job, sql):
    tables = request.getfixturevalue(where)
    assert_same(job(spark, tables), duck_for(tables), sql)
