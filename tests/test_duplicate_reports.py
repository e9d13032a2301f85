"""Reports on repeated stop rows hold digests, not whole rows."""

import pytest

from punctus.plans import stop_profiles


@pytest.mark.parametrize("job", [stop_profiles.report_revisions])
def test_no_aggregation_holds_whole_rows(spark, sf_tiny, job):
    plan = job(spark, sf_tiny)._jdf.queryExecution().optimizedPlan().toString()
    steps = [line for line in plan.splitlines() if "Aggregate [" in line or "Window [" in line]
    assert steps and not any("xml_station_name" in line for line in steps)
