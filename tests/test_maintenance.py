"""Maintenance jobs on a store that is filled from the small data folder."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetspark.operators import relink, validation
from fleetspark.plans import jobs, load, maintenance, reference_sql, reports
from fleetspark.schemas import DAILY_METRICS, FLEET_STATE, HISTORY, HISTORY_NOT_NULL, QUARANTINE
from fleetspark.sources import tables
from fleetspark.sources.store import TelemetryStore
from fleetspark.testing import collect, diff_rows
from tests.conftest import duckdb_over, folder_of

NOW = datetime(2025, 10, 1, 0, 30)
LATER = NOW + timedelta(hours=1)
STORED = {HISTORY: tables.HISTORY_STORE, QUARANTINE: tables.QUARANTINE_STORE, FLEET_STATE: tables.FLEET_STATE_STORE, DAILY_METRICS: tables.DAILY_METRICS_STORE}


@pytest.fixture()
def store(spark, small_folder, tmp_path):
    store = TelemetryStore(spark, str(tmp_path / "store"))
    store.initialise({t: tables.read_table(spark, small_folder, name) for t, name in STORED.items()})
    return store


def content(rows) -> list:
    return sorted(map(repr, rows.collect()))


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("piece_rows", [None, 40])
def test_relink_matches_reference_sql(spark, data_root, folder_name, piece_rows):
    folder = folder_of(data_root, folder_name)
    got = relink.relink(tables.read_table(spark, folder, tables.HISTORY_STORE), piece_rows=piece_rows).drop("event_date")
    result = duckdb_over(folder).execute(relink.HISTORY_RELINK_SQL)
    assert got.columns == [c[0] for c in result.description]
    a, b = diff_rows(collect(got), result.fetchall())
    assert not a and not b, (a[:3], b[:3])


def test_relinking_writes_changes_once(spark, store):
    before = {r.tracking_id: r for r in store.read(HISTORY).collect()}
    result = {r.tracking_id: r for r in maintenance.relink_history(store, NOW).collect()}
    after = {r.tracking_id: r for r in store.read(HISTORY).collect()}
    assert any(r.changed for r in result.values()) and after.keys() == before.keys() == result.keys()
    for i, r in result.items():
        want = r if r.changed else before[i]
        assert [after[i][c] for c in relink.LINKS] == [want[c] for c in relink.LINKS]
        assert after[i].processed_at == before[i].processed_at
    days = {(r.vehicle_id, r.event_time.date()) for r in result.values() if r.changed}
    measured = {(r.vehicle_id, r.operational_date): r for r in relink.measured_days(store.read(HISTORY)).collect()}
    stored = {(r.vehicle_id, r.operational_date): r for r in store.read(DAILY_METRICS).collect()}
    for day in days:
        assert abs(stored[day].total_distance_km - measured[day].total_distance_km) <= 0.01
        assert all(stored[day][c] == measured[day][c] for c in relink.MEASURES[1:])
    tables_now = content(store.read(HISTORY)), content(store.read(DAILY_METRICS))
    assert not maintenance.relink_history(store, LATER).where("changed").count()
    assert tables_now == (content(store.read(HISTORY)), content(store.read(DAILY_METRICS)))


def test_repair_touches_only_days_out_of_step(spark, store, small_folder):
    load.telemetry_batch_load(spark, tables.read_raw_batch(spark, small_folder), store.root, NOW, required=HISTORY_NOT_NULL)
    before = {(r.vehicle_id, r.operational_date): r for r in store.read(DAILY_METRICS).collect()}
    repaired = maintenance.repair_daily_metrics(store, LATER)
    result = repaired.collect()
    assert {r.repaired for r in result} == {True, False}
    for r in result:
        old = before.get((r.vehicle_id, r.operational_date))
        assert (r.updated_at == LATER) == r.repaired and (r.repaired or tuple(r)[:-1] == tuple(old))
        assert old is None or r.company_id == old.company_id
    assert content(store.read(DAILY_METRICS)) == content(repaired.drop("repaired"))
    assert not maintenance.repair_daily_metrics(store, LATER).where("repaired").count()


def test_recovered_events_enter_history_once(spark, store, small_folder):
    raw = tables.read_raw_batch(spark, small_folder)
    quarantine, history = content(store.read(QUARANTINE)), store.read(HISTORY).count()
    found = maintenance.recover_quarantined(store, raw, NOW)
    ids = {r.tracking_id for r in found.collect()}
    assert ids and len(ids) == found.count()
    assert not found.join(validation.accepted_events(raw), "tracking_id", "left_semi").count()
    late = store.read(HISTORY).where(F.col("processed_at") == NOW)
    assert {r.tracking_id for r in late.collect()} == ids and store.read(HISTORY).count() == history + len(ids)
    assert content(store.read(QUARANTINE)) == quarantine
    # The new rows, and the rows after them, have the links that a full relink would give.
    links = relink.relink(store.read(HISTORY)).where("changed")
    assert not links.join(late, "tracking_id", "left_semi").count()
    assert maintenance.recover_quarantined(store, raw, LATER).count() == 0


def test_changes_stopped_part_way_are_completed(spark, store, monkeypatch):
    write = TelemetryStore.write_table

    def stop(self, table, rows, mode):
        if table == DAILY_METRICS:
            raise RuntimeError("stopped")
        write(self, table, rows, mode)

    monkeypatch.setattr(TelemetryStore, "write_table", stop)
    with pytest.raises(RuntimeError):
        maintenance.relink_history(store, NOW)
    monkeypatch.undo()
    assert load.recover_pending_loads(store)
    assert store.read(DAILY_METRICS).where(F.col("updated_at") == NOW).count()
    assert not maintenance.relink_history(store, LATER).where("changed").count()


def test_silent_vehicles_are_triaged(spark, store, medium_folder):
    state = jobs.fleet_state_after_upsert(spark, medium_folder)
    store.write_table(FLEET_STATE, state, "overwrite")
    clustered = jobs.coverage_gap_clusters(spark, medium_folder)
    result = maintenance.triage_silent_vehicles(store, clustered, NOW)
    want = duckdb_over(medium_folder).execute(reference_sql.SIGNAL_LOSS_TRIAGE_SQL)
    assert result.columns == [c[0] for c in want.description]
    a, b = diff_rows(collect(result), want.fetchall())
    assert not a and not b, (a[:3], b[:3])
    raised = {r.vehicle_id for r in result.collect() if r.has_no_signal_alarm}
    assert {r.vehicle_id for r in store.read(FLEET_STATE).collect() if r.has_no_signal_alarm} == raised
    assert store.read(FLEET_STATE).drop("has_no_signal_alarm").exceptAll(state.drop("has_no_signal_alarm")).isEmpty()
    # A point right at a silent vehicle explains its silence; without clusters nothing does.
    silent = store.read(FLEET_STATE).join(result.select("vehicle_id"), "vehicle_id").limit(1)
    here = silent.selectExpr("1L AS source_row", "double(latitude) AS latitude", "double(longitude) AS longitude", "explode(array(9L, 4L)) AS cluster_id")
    near = [r for r in reports.signal_loss_triage(state, here).collect() if r.explained_by_gap]
    assert near and {r.cluster_id for r in near} == {4}
    assert reports.signal_loss_triage(state, clustered.limit(0)).where("has_no_signal_alarm").count() == result.count()
