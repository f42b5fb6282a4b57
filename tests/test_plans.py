"""Physical plans: JVM-side expressions only, no single-task exchanges, pushed-down scans."""

from __future__ import annotations

import pytest

from fleetspark.plans import jobs


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


CORE_JOBS = [
    "quarantine_batch",
    "accepted_events",
    "enriched_events",
    "fleet_state_batch",
    "daily_metrics_batch",
    "history_after_append",
    "odometer_reset_rows",
    "driver_changes_raw",
    "quarantine_rate_by_company_day",
    "odometer_gps_divergence",
]


@pytest.mark.parametrize("name", CORE_JOBS)
def test_no_python_udf_and_no_single_partition(spark, small_folder, name):
    plan = _plan(getattr(jobs, name)(spark, small_folder))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "SinglePartition" not in plan


def test_route_filters_reach_the_scan(spark, small_folder):
    plan = _plan(jobs.vehicle_route(spark, small_folder))
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    assert "EqualTo(vehicle_id,BUS-000000)" in pushed
    assert "GreaterThanOrEqual(event_time" in pushed and "LessThanOrEqual(event_time" in pushed


def test_company_ranking_reads_only_needed_columns(spark, small_folder):
    plan = _plan(jobs.company_distance_ranking(spark, small_folder))
    read_schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "company_id" in read_schema and "distance_diff_km" in read_schema and "vehicle_id" in read_schema
    assert "driver_id" not in read_schema and "latitude" not in read_schema
