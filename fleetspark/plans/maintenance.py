"""Maintenance of a store between loads: relinked history, repaired days, recovered events.

Each job computes its changes from the store, stages them as files and publishes them as a
load does, so one that stops part-way is completed by the next load or job. Only dates
with a change are written again, and running a job twice changes nothing more.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators import conform, relink, upsert, validation
from fleetspark.plans import reports
from fleetspark.plans.load import new_load_id, publish_changes, recover_pending_loads
from fleetspark.schemas import DAILY_METRICS, FLEET_STATE, HISTORY, HISTORY_SCHEMA, RAW_COLUMNS
from fleetspark.sources.store import TelemetryStore, remove_own_folder

RESULT = "result"


def _dates(rows: DataFrame, column: str = "event_date") -> list:
    """The dates in ``rows``; there is one entry per date, never per row."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def _kept(store: TelemetryStore, job: str, name: str, rows: DataFrame) -> DataFrame:
    """Write a result of the job ``job`` to its folder and read it from there."""
    path = store.load_path(job, name)
    rows.write.mode("overwrite").parquet(path)
    return store.spark.read.parquet(path)


def _days_in_step(store: TelemetryStore, history: DataFrame, touched: DataFrame, now: datetime) -> DataFrame:
    """All daily rows of the dates of ``touched`` vehicle-days, with those days measured from ``history``."""
    days = touched.select("vehicle_id", F.col("event_date").alias("operational_date")).distinct()
    measured = relink.measured_days(history.join(touched.select("vehicle_id", "event_date").distinct(), ["vehicle_id", "event_date"], "left_semi"))
    stored = store.read(DAILY_METRICS).where(F.col("operational_date").isin(_dates(days, "operational_date")))
    return relink.reconciled_days(stored, measured, now).drop("repaired")


def relink_history(store: TelemetryStore, now: datetime) -> DataFrame:
    """Recompute distance, gap and odometer reset over all stored history.

    Writes the rows whose values changed, and brings the daily metrics of their vehicle-days
    in step. Returns the new values of every history row, and whether they ``changed``.
    """
    recover_pending_loads(store)
    job = new_load_id(now)
    result = _kept(store, job, RESULT, relink.relink(store.read(HISTORY)))
    changed = result.where("changed")
    dates = _dates(changed)
    if dates:
        touched = store.read(HISTORY).where(F.col("event_date").isin(dates))
        history = _kept(store, job, HISTORY, _with_links(touched, changed))
        _kept(store, job, DAILY_METRICS, _days_in_step(store, history, changed, now))
        publish_changes(store, job, now, {HISTORY: "overwrite", DAILY_METRICS: "overwrite"})
    return result.drop("event_date")


def _with_links(history: DataFrame, links: DataFrame) -> DataFrame:
    """``history`` with the links of the rows that ``links`` has."""
    new = links.select("tracking_id", F.struct(*relink.LINKS).alias("_new"))
    value = lambda c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in relink.LINKS else F.col(c)
    return history.join(new, "tracking_id", "left").select(*[value(c) for c in HISTORY_SCHEMA.fieldNames()])


def repair_daily_metrics(store: TelemetryStore, now: datetime) -> DataFrame:
    """Rewrite stored vehicle-days that are out of step with stored history, and add missing ones.

    Returns the whole daily table with ``repaired`` set on the rows that were written.
    """
    recover_pending_loads(store)
    job = new_load_id(now)
    measured = relink.measured_days(store.read(HISTORY))
    result = _kept(store, job, RESULT, relink.reconciled_days(store.read(DAILY_METRICS), measured, now))
    dates = _dates(result.where("repaired"), "operational_date")
    if dates:
        _kept(store, job, DAILY_METRICS, result.where(F.col("operational_date").isin(dates)).drop("repaired"))
        publish_changes(store, job, now, {DAILY_METRICS: "overwrite"})
    return result


def triage_silent_vehicles(store: TelemetryStore, clustered: DataFrame, now: datetime, **settings: float) -> DataFrame:
    """Raise the stored no-signal alarm for vehicles whose silence no coverage gap explains.

    All other vehicles lose the alarm. Returns :func:`~fleetspark.plans.reports.signal_loss_triage`.
    """
    recover_pending_loads(store)
    job = new_load_id(now)
    state = store.read(FLEET_STATE)
    result = _kept(store, job, RESULT, reports.signal_loss_triage(state, clustered, **settings))
    alarms = result.select("vehicle_id", F.col("has_no_signal_alarm").alias("_alarm"))
    alarm = F.coalesce("_alarm", F.lit(False))
    _kept(store, job, FLEET_STATE, state.join(alarms, "vehicle_id", "left").withColumn("has_no_signal_alarm", alarm).drop("_alarm"))
    publish_changes(store, job, now, {FLEET_STATE: "overwrite"})
    return result


def recoverable_events(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Valid events of ``raw`` that were lost because another copy of their id was rejected.

    One row per id that ``history`` lacks, the first by vehicle, time and input order, with the
    reason for which the id is in quarantine. Rows that break a stored rule stay out.
    """
    flagged = validation.with_rule_flags(raw)
    hit = F.greatest(*[F.col(f"_r{i}") for i in range(1, 6)])
    breaks = F.lit(False)
    for _, _, broken in conform.violation_checks(list(RAW_COLUMNS)):
        breaks = breaks | F.coalesce(broken, F.lit(False))
    rejected = validation.quarantine_from_flags(flagged, raw.columns).select("tracking_id", F.col("error_reason").alias("quarantine_reason"))
    sound = flagged.where(~hit & ~breaks).select(*raw.columns)
    lost = upsert.first_write_per_id(sound.join(rejected, "tracking_id", "left_semi"))
    return upsert.not_stored(lost, history).join(rejected, "tracking_id").select(*RAW_COLUMNS, "source_row", "quarantine_reason")


def recover_quarantined(store: TelemetryStore, raw: DataFrame, now: datetime) -> DataFrame:
    """Add the recoverable events of ``raw`` to stored history; the quarantine stays unchanged.

    Each is linked to the vehicle's event before it, and the event after it to the new one.
    Daily metrics of these vehicle-days are measured anew. Returns the recovered events.
    """
    recover_pending_loads(store)
    job = new_load_id(now)
    history = store.read(HISTORY)
    result = _kept(store, job, RESULT, recoverable_events(raw, history))
    if result.isEmpty():
        return result
    unlinked = {"distance_diff_km": F.lit(0.0), "time_diff_seconds": F.lit(0), "is_odometer_reset": F.lit(False)}
    late = conform.to_history_rows(result.withColumns(unlinked), now)
    around = history.join(late.select("vehicle_id").distinct(), "vehicle_id", "left_semi")
    both = around.withColumn("late", F.lit(False)).unionByName(late.withColumn("late", F.lit(True)))
    links = _kept(store, job, "links", relink.relink(both, carried=("late",)).where("late OR previous_late"))
    touched = history.where(F.col("event_date").isin(_dates(links))).unionByName(late)
    rewritten = _kept(store, job, HISTORY, _with_links(touched, links))
    _kept(store, job, DAILY_METRICS, _days_in_step(store, rewritten, links, now))
    publish_changes(store, job, now, {HISTORY: "overwrite", DAILY_METRICS: "overwrite"})
    remove_own_folder(store.spark, store.load_path(job, "links"))
    return result
