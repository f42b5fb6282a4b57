"""Each job over a data folder against independently written reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from fleetspark.operators import profile, validation
from fleetspark.plans import jobs, reference_sql, reports
from fleetspark.testing import collect, diff_rows
from tests.conftest import duckdb_over, folder_of

CASES = {
    "validation_rule_hits": (jobs.validation_rule_hits, validation.VALIDATION_RULE_HITS_SQL),
    "quarantine_batch": (jobs.quarantine_batch, validation.QUARANTINE_BATCH_SQL),
    "accepted_events": (jobs.accepted_events, validation.ACCEPTED_EVENTS_SQL),
    "error_distribution": (jobs.error_distribution, reference_sql.ERROR_DISTRIBUTION_SQL),
    "run_summary": (jobs.run_summary, reference_sql.RUN_SUMMARY_SQL),
    "enriched_events": (jobs.enriched_events, reference_sql.ENRICHED_EVENTS_SQL),
    "fleet_state_batch": (jobs.fleet_state_batch, reference_sql.FLEET_STATE_BATCH_SQL),
    "daily_metrics_batch": (jobs.daily_metrics_batch, reference_sql.DAILY_METRICS_BATCH_SQL),
    "alarm_episodes": (jobs.alarm_episodes, reference_sql.ALARM_EPISODES_SQL),
    "vehicle_trips": (jobs.vehicle_trips, reference_sql.VEHICLE_TRIPS_SQL),
    "vehicle_route": (jobs.vehicle_route, reports.VEHICLE_ROUTE_SQL),
    "top_overspeed_vehicles": (jobs.top_overspeed_vehicles, reports.TOP_OVERSPEED_VEHICLES_SQL),
    "company_distance_ranking": (
        jobs.company_distance_ranking,
        reports.COMPANY_DISTANCE_RANKING_SQL,
    ),
    "multi_driver_days": (jobs.multi_driver_days, reports.MULTI_DRIVER_DAYS_SQL),
    "coverage_blind_spots": (jobs.coverage_blind_spots, reports.COVERAGE_BLIND_SPOTS_SQL),
    "active_alarms": (jobs.active_alarms, reports.ACTIVE_ALARMS_SQL),
    "raw_preview": (jobs.raw_preview, profile.RAW_PREVIEW_SQL),
    "raw_shape": (jobs.raw_shape, profile.RAW_SHAPE_SQL),
    "raw_null_counts": (jobs.raw_null_counts, profile.RAW_NULL_COUNTS_SQL),
    "numeric_profile": (jobs.numeric_profile, profile.NUMERIC_PROFILE_SQL),
    "duplicate_event_rows": (jobs.duplicate_event_rows, profile.DUPLICATE_EVENT_ROWS_SQL),
    "future_event_rows": (jobs.future_event_rows, profile.FUTURE_EVENT_ROWS_SQL),
    "invalid_coordinate_rows": (jobs.invalid_coordinate_rows, profile.INVALID_COORDINATE_ROWS_SQL),
    "out_of_range_speed_rows": (jobs.out_of_range_speed_rows, profile.OUT_OF_RANGE_SPEED_ROWS_SQL),
    "late_event_rows": (jobs.late_event_rows, profile.LATE_EVENT_ROWS_SQL),
    "weak_coverage_zones": (jobs.weak_coverage_zones, profile.WEAK_COVERAGE_ZONES_SQL),
    "driver_changes_raw": (jobs.driver_changes_raw, profile.DRIVER_CHANGES_RAW_SQL),
    "odometer_reset_rows": (jobs.odometer_reset_rows, profile.ODOMETER_RESET_ROWS_SQL),
    "quarantine_after_append": (jobs.quarantine_after_append, reference_sql.QUARANTINE_AFTER_APPEND_SQL),
    "history_after_append": (jobs.history_after_append, reference_sql.HISTORY_AFTER_APPEND_SQL),
    "fleet_state_after_upsert": (jobs.fleet_state_after_upsert, reference_sql.FLEET_STATE_AFTER_UPSERT_SQL),
    "company_ranking_after_load": (
        jobs.company_ranking_after_load,
        reference_sql.COMPANY_RANKING_AFTER_LOAD_SQL,
    ),
    "active_alarms_after_load": (jobs.active_alarms_after_load, reference_sql.ACTIVE_ALARMS_AFTER_LOAD_SQL),
    "no_signal_vehicles": (jobs.no_signal_vehicles, reference_sql.NO_SIGNAL_VEHICLES_SQL),
    "store_constraint_violations": (
        jobs.store_constraint_violations,
        reference_sql.STORE_CONSTRAINT_VIOLATIONS_SQL,
    ),
    "distance_reconciliation": (jobs.distance_reconciliation, reports.DISTANCE_RECONCILIATION_SQL),
    "quarantine_rate_by_company_day": (
        jobs.quarantine_rate_by_company_day,
        reference_sql.QUARANTINE_RATE_BY_COMPANY_DAY_SQL,
    ),
    "run_summary_per_file": (jobs.run_summary_per_file, reference_sql.RUN_SUMMARY_PER_FILE_SQL),
    "fuel_drop_while_stopped": (jobs.fuel_drop_while_stopped, reference_sql.FUEL_DROP_WHILE_STOPPED_SQL),
    "fuel_drop_robust_scores": (jobs.fuel_drop_robust_scores, reference_sql.FUEL_DROP_ROBUST_SCORES_SQL),
    "fuel_burn_rate_fit": (jobs.fuel_burn_rate_fit, reference_sql.FUEL_BURN_RATE_FIT_SQL),
    "odometer_gps_divergence": (jobs.odometer_gps_divergence, reference_sql.ODOMETER_GPS_DIVERGENCE_SQL),
    "stored_history_profile": (jobs.stored_history_profile, profile.STORED_HISTORY_PROFILE_SQL),
    "daily_metrics_from_history": (jobs.daily_metrics_from_history, reports.DAILY_METRICS_FROM_HISTORY_SQL),
    "coverage_gap_clusters": (jobs.coverage_gap_clusters, reference_sql.COVERAGE_GAP_CLUSTERS_SQL),
    "vehicles_near_coverage_gaps": (
        jobs.vehicles_near_coverage_gaps,
        reference_sql.VEHICLES_NEAR_COVERAGE_GAPS_SQL,
    ),
}

# Jobs checked on the medium folder too: the small one holds no late clusters.
MEDIUM_ONLY = {"coverage_gap_clusters", "vehicles_near_coverage_gaps"}

# Results whose row order is part of their meaning, with a total order over the output.
TOTALLY_ORDERED = {
    "top_overspeed_vehicles",
    "company_distance_ranking",
    "multi_driver_days",
    "coverage_blind_spots",
    "raw_preview",
    "weak_coverage_zones",
    "driver_changes_raw",
}


def _compare(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    got = collect(df)
    cur = duckdb_over(folder).execute(sql)
    want = cur.fetchall()
    assert df.columns == [c[0] for c in cur.description]
    only_spark, only_sql = diff_rows(got, want, ordered=name in TOTALLY_ORDERED)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder_name, name):
    _compare(spark, folder_of(data_root, folder_name), name)


@pytest.mark.parametrize("name", sorted(MEDIUM_ONLY))
def test_clustering_matches_brute_force_on_medium_folder(spark, data_root, name):
    _compare(spark, folder_of(data_root, "sf0.01"), name)


def test_daily_metrics_after_upsert_matches_reference_sql(spark, data_root):
    _compare_with(spark, folder_of(data_root, "sf0.001"), jobs.daily_metrics_after_upsert,
                  reference_sql.DAILY_METRICS_AFTER_UPSERT_SQL)


def test_daily_upsert_refuses_two_companies_on_one_vehicle_day(spark, data_root):
    from fleetspark.operators.upsert import RepeatedKeyError

    with pytest.raises(RepeatedKeyError):
        jobs.daily_metrics_after_upsert(spark, folder_of(data_root, "odd")).collect()


def _compare_with(spark, folder, job, sql):
    df = job(spark, folder)
    cur = duckdb_over(folder).execute(sql)
    want = cur.fetchall()
    assert df.columns == [c[0] for c in cur.description]
    only_spark, only_sql = diff_rows(collect(df), want)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])
