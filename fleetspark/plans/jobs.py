"""Ready-to-run jobs over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

A data folder holds the raw batch and the stored tables as Parquet (see
:mod:`fleetspark.sources.tables`). These functions only wire readers to operators; all the
logic lives in :mod:`fleetspark.operators` and :mod:`fleetspark.plans.reports`.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import anomalies, clustering, conform, metrics, movement, profile, quality, spans, upsert, validation
from fleetspark.plans import reports
from fleetspark.schemas import DAILY_METRICS, FLEET_STATE, HISTORY, QUARANTINE
from fleetspark.sources import database, feed_csv
from fleetspark.sources import tables as T


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_raw_batch(spark, folder)


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_table(spark, folder, T.HISTORY_STORE)


def _enriched(spark: SparkSession, folder: str, sifted: bool = False) -> DataFrame:
    raw = _raw(spark, folder)
    return movement.enrich_events(validation.accepted_events(raw, sifted=sifted), sizes=raw)


# Validation of the raw batch.
def validation_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validation_rule_hits(_raw(spark, folder))


def quarantine_batch(spark: SparkSession, folder: str) -> DataFrame:
    return validation.quarantine_batch(_raw(spark, folder))


def accepted_events(spark: SparkSession, folder: str) -> DataFrame:
    return validation.accepted_events(_raw(spark, folder))


def error_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.error_distribution(validation.quarantine_batch(_raw(spark, folder)))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.run_summary(_raw(spark, folder))


# Enrichment, state and daily measures of the batch.
def enriched_events(spark: SparkSession, folder: str) -> DataFrame:
    return _enriched(spark, folder)


def fleet_state_batch(spark: SparkSession, folder: str) -> DataFrame:
    return movement.fleet_state_batch(_enriched(spark, folder))


def daily_metrics_batch(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.daily_metrics_batch(_enriched(spark, folder))


def alarm_episodes(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return spans.alarm_episodes(validation.accepted_events(raw), sizes=raw)


def vehicle_trips(spark: SparkSession, folder: str) -> DataFrame:
    return spans.vehicle_trips(_enriched(spark, folder), sizes=_raw(spark, folder))


# Reports over stored history and fleet state.
def vehicle_route(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vehicle_route(_history(spark, folder))


def top_overspeed_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_overspeed_vehicles(_history(spark, folder))


def company_distance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.company_distance_ranking(_history(spark, folder))


def company_active_vehicles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.company_active_vehicles_approx(_history(spark, folder))


def multi_driver_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.multi_driver_days(_history(spark, folder))


def coverage_blind_spots(spark: SparkSession, folder: str) -> DataFrame:
    return reports.coverage_blind_spots(_history(spark, folder))


def active_alarms(spark: SparkSession, folder: str) -> DataFrame:
    return reports.active_alarms(T.read_table(spark, folder, T.FLEET_STATE_STORE))


# Profiling of raw rows.
def raw_preview(spark: SparkSession, folder: str) -> DataFrame:
    return profile.raw_preview(_raw(spark, folder))


def raw_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profile.raw_shape(_raw(spark, folder))


def raw_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.raw_null_counts(_raw(spark, folder))


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.numeric_profile(_raw(spark, folder))


def numeric_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profile.numeric_profile_approx(_raw(spark, folder))


def duplicate_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profile.duplicate_event_rows(_raw(spark, folder))


def future_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profile.future_event_rows(_raw(spark, folder))


def invalid_coordinate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profile.invalid_coordinate_rows(_raw(spark, folder))


def out_of_range_speed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profile.out_of_range_speed_rows(_raw(spark, folder))


def late_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profile.late_event_rows(_raw(spark, folder))


def weak_coverage_zones(spark: SparkSession, folder: str) -> DataFrame:
    return profile.weak_coverage_zones(_raw(spark, folder))


def driver_changes_raw(spark: SparkSession, folder: str) -> DataFrame:
    return profile.driver_changes_raw(_raw(spark, folder))


def odometer_reset_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profile.odometer_reset_rows(_raw(spark, folder))


# The stored tables as they stand after merging this batch, computed without writing.
DEFAULT_LOAD_TIME = datetime(2025, 10, 1, 0, 30, 0)


def quarantine_after_append(spark: SparkSession, folder: str, now: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    quarantine = validation.quarantine_batch(_raw(spark, folder))
    stored = T.read_table(spark, folder, T.QUARANTINE_STORE)
    return upsert.quarantine_after_append(stored, quarantine, now)


def history_after_append(spark: SparkSession, folder: str, now: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    return upsert.history_after_append(_history(spark, folder), _enriched(spark, folder, sifted=True), now)


def fleet_state_after_upsert(spark: SparkSession, folder: str, now: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    stored = T.read_table(spark, folder, T.FLEET_STATE_STORE)
    return upsert.fleet_state_after_upsert(stored, movement.fleet_state_batch(_enriched(spark, folder)), now)


def daily_metrics_after_upsert(spark: SparkSession, folder: str, now: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    daily = metrics.daily_metrics_batch(_enriched(spark, folder))
    upsert.assert_unique_daily_keys(daily)
    stored = T.read_table(spark, folder, T.DAILY_METRICS_STORE)
    return upsert.daily_metrics_after_upsert(stored, daily, now)


def company_ranking_after_load(spark: SparkSession, folder: str, now: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    return reports.company_distance_ranking(history_after_append(spark, folder, now))


def active_alarms_after_load(spark: SparkSession, folder: str, now: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    return reports.active_alarms(fleet_state_after_upsert(spark, folder, now))


def no_signal_vehicles(spark: SparkSession, folder: str, now: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    return reports.no_signal_vehicles(fleet_state_after_upsert(spark, folder, now))


def export_to_database(spark: SparkSession, folder: str, now: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The four tables after the load as pages of SQL, also sent to the database that DB_HOST names."""
    loaded = {
        HISTORY: history_after_append, QUARANTINE: quarantine_after_append,
        FLEET_STATE: fleet_state_after_upsert, DAILY_METRICS: daily_metrics_after_upsert,
    }
    pages = reduce(DataFrame.unionByName, [database.sql_pages(after(spark, folder, now), table) for table, after in loaded.items()])
    settings = database.connection_settings()
    if settings:
        counts = database.send_pages(pages, settings)
        logging.getLogger(__name__).info("rows in the database: %s", counts)
    return pages


def store_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return conform.store_constraint_violations(_raw(spark, folder))


def distance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distance_reconciliation(
        _history(spark, folder), T.read_table(spark, folder, T.DAILY_METRICS_STORE)
    )


def quarantine_rate_by_company_day(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quarantine_rate_by_company_day(_raw(spark, folder))


def run_summary_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return quality.run_summary_per_file(_raw(spark, folder))


# Delivered CSV files, landed as a table of lines.
def parse_feed_csv(spark: SparkSession, folder: str) -> DataFrame:
    return feed_csv.parse_csv_lines(T.read_feed_lines(spark, folder))


def parse_feed_csv_text_times(spark: SparkSession, folder: str) -> DataFrame:
    return feed_csv.parse_csv_lines(T.read_feed_lines(spark, folder), text_times=True)


def feed_csv_inferred_types(spark: SparkSession, folder: str) -> DataFrame:
    return feed_csv.infer_csv_column_types(T.read_feed_lines(spark, folder))


def read_feed_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    return feed_csv.parse_inferred_csv(T.read_feed_lines(spark, folder))


# Fuel and odometer analytics of the batch.
def fuel_drop_while_stopped(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.fuel_drop_while_stopped(validation.accepted_events(_raw(spark, folder)))


def fuel_drop_robust_scores(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.fuel_drop_robust_scores(validation.accepted_events(_raw(spark, folder)))


def fuel_burn_rate_fit(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.fuel_burn_rate_fit(metrics.daily_metrics_batch(_enriched(spark, folder)))


def odometer_gps_divergence(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.odometer_gps_divergence(_enriched(spark, folder))


def fuel_theft_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on stored history, then flag the batch's stopped events that lost fuel."""
    model = anomalies.train_fuel_anomaly_model(anomalies.event_features(_history(spark, folder)))
    return anomalies.flag_fuel_theft(model, anomalies.event_features(_enriched(spark, folder)))


# Coverage gaps: density clusters of late deliveries, and vehicles near them.
LATE_SECONDS = 300


def late_accepted_positions(spark: SparkSession, folder: str) -> DataFrame:
    accepted = validation.accepted_events(_raw(spark, folder))
    delay_us = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at"))
    return accepted.where(delay_us > LATE_SECONDS * 1_000_000).select("source_row", "latitude", "longitude")


def coverage_gap_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.dbscan(late_accepted_positions(spark, folder), eps_km=0.3, min_points=10)


def vehicles_near_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    state = movement.fleet_state_batch(_enriched(spark, folder))
    clusters = coverage_gap_clusters(spark, folder)
    return clustering.points_near_clusters(state, clusters, radius_km=1.0)


# Checks of the stored tables themselves.
def stored_history_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.stored_history_profile(_history(spark, folder))


def daily_metrics_from_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_metrics_from_history(
        _history(spark, folder), T.read_table(spark, folder, T.DAILY_METRICS_STORE)
    )
