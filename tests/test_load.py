"""Batch loads into a store: idempotent replays, upserts, failures and recovery."""

from __future__ import annotations

import threading
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetspark.operators import movement, sifting, upsert, validation
from fleetspark.operators.conform import StoredRuleViolation
from fleetspark.operators.upsert import RepeatedKeyError
from fleetspark.plans import reports
from fleetspark.plans.cli import run_entry
from fleetspark.plans.load import store_row_counts, telemetry_batch_load
from fleetspark.schemas import BATCH_SCHEMA, DAILY_METRICS, FLEET_STATE, HISTORY, QUARANTINE, STORED_TABLES
from fleetspark.sources.store import TelemetryStore
from tests.test_edge_fixture import ROWS, _ts

NOW = datetime(2024, 3, 7, 1, 0, 0)


def _uuid(tid: str) -> str:
    return f"00000000-0000-4000-8000-0000000000{tid[1:]}"


def _batch(spark, rows=ROWS, start=0):
    data = [
        (_uuid(r[0]), r[1], r[2], r[3], r[4], _ts(r[5]), _ts(r[6]), *r[7:13], r[13], "GPS", "f.csv", start + i)
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(data, BATCH_SCHEMA)


def _counts(store):
    return dict(store_row_counts(store, STORED_TABLES).collect())


def _snapshot(store, drop=("processed_at", "quarantined_at", "updated_at")):
    out = {}
    for t in STORED_TABLES:
        df = store.read(t)
        out[t] = sorted(map(repr, df.select([c for c in df.columns if c not in drop]).collect()))
    return out


@pytest.fixture()
def store(spark, tmp_path):
    return TelemetryStore(spark, str(tmp_path / "store"))


def test_first_load_and_replay(spark, store):
    outcome = telemetry_batch_load(spark, _batch(spark), store.root, NOW)
    assert (outcome.total_records, outcome.accepted_records, outcome.rejected_records) == (12, 6, 5)
    assert _counts(store) == {HISTORY: 6, QUARANTINE: 5, FLEET_STATE: 2, DAILY_METRICS: 3}
    before = _snapshot(store)
    telemetry_batch_load(spark, _batch(spark), store.root, NOW + timedelta(hours=1))
    assert _snapshot(store) == before
    assert store.read(FLEET_STATE).select(F.max("updated_at")).first()[0] == NOW + timedelta(hours=1)


def test_tables_are_written_at_the_same_time(spark, store, monkeypatch):
    write, all_four = TelemetryStore.write_table, threading.Barrier(4)

    def meet(self, table, rows, mode):
        all_four.wait(60)
        write(self, table, rows, mode)

    monkeypatch.setattr(TelemetryStore, "write_table", meet)
    telemetry_batch_load(spark, _batch(spark), store.root, NOW)
    assert all(_counts(store).values())


def test_only_resent_events_are_compared(spark, store, monkeypatch):
    compared = []
    first_write = upsert.first_write_per_id
    monkeypatch.setattr(upsert, "first_write_per_id", lambda rows: compared.append(rows.count()) or first_write(rows))
    telemetry_batch_load(spark, _batch(spark, ROWS[:1]), store.root, NOW)
    telemetry_batch_load(spark, _batch(spark), store.root, NOW + timedelta(hours=1))
    assert compared == [0, 1]
    assert _counts(store)[HISTORY] == 6


@pytest.mark.parametrize("most", [0, 3])
def test_many_resent_events(spark, store, monkeypatch, most):
    """The hashes of the ids are too many to be sent to every task."""
    telemetry_batch_load(spark, _batch(spark), store.root, NOW)
    before = _snapshot(store)
    monkeypatch.setattr(sifting, "SENT_HASHES", most)
    telemetry_batch_load(spark, _batch(spark), store.root, NOW + timedelta(hours=1))
    assert _snapshot(store) == before


def test_sifted_validation_equals_plain(spark):
    rows = _batch(spark).unionByName(_batch(spark, ROWS[:3], start=100))
    rows = rows.unionByName(rows.withColumn("tracking_id", F.lit(None).cast("string"))).unionByName(rows.where("source_row < 2"))
    flags = [sorted(map(repr, validation.with_rule_flags(rows, sifted=s).collect())) for s in (False, True)]
    assert flags[0] == flags[1]
    quarantine = validation.quarantine_batch(rows.where("tracking_id IS NULL OR source_row > 2"))
    kept = [sorted(map(repr, validation.remove_quarantined(rows, quarantine, sifted=s).collect())) for s in (False, True)]
    assert kept[0] == kept[1]


def test_new_history_finds_null_ids_and_moves_rows_once(spark):
    enriched = movement.enrich_events(_batch(spark, ROWS[:3])).withColumn(
        "tracking_id", F.when(F.col("source_row") == 1, "").when(F.col("source_row") == 2, F.col("tracking_id"))
    )
    new = lambda stored: upsert.new_history_rows(spark.createDataFrame(stored, "tracking_id string"), enriched, NOW)
    assert {r.tracking_id for r in new([]).collect()} == {None, "", _uuid(ROWS[2][0])}
    assert {r.tracking_id for r in new([(None,)]).collect()} == {"", _uuid(ROWS[2][0])}
    # A join by more than the id itself would deal out the grouped rows again.
    assert "isnull(tracking_id" not in new([(None,)])._jdf.queryExecution().executedPlan().toString()


def test_older_file_rewinds_state_and_replaces_day(spark, store):
    telemetry_batch_load(spark, _batch(spark), store.root, NOW)
    telemetry_batch_load(spark, _batch(spark, ROWS[:1], start=100), store.root, NOW + timedelta(hours=1))
    state = {r.vehicle_id: r.tracking_id for r in store.read(FLEET_STATE).collect()}
    assert state["VEH_A"] == _uuid("t01")
    day = store.read(DAILY_METRICS).where("vehicle_id = 'VEH_A' AND operational_date = DATE'2024-03-04'").first()
    assert float(day.total_distance_km) == 0.0
    assert _counts(store)[HISTORY] == 6


def test_stored_no_signal_flag_survives(spark, store):
    telemetry_batch_load(spark, _batch(spark), store.root, NOW)
    flagged = store.read(FLEET_STATE).withColumn(
        "has_no_signal_alarm", F.col("vehicle_id") == "VEH_B"
    ).collect()
    store.write_table(FLEET_STATE, spark.createDataFrame(flagged, store.read(FLEET_STATE).schema), "overwrite")
    telemetry_batch_load(spark, _batch(spark, ROWS[10:], start=200), store.root, NOW + timedelta(hours=1))
    alarms = {r.vehicle_id: r.alarm_status_details for r in reports.active_alarms(store.read(FLEET_STATE)).collect()}
    assert alarms["VEH_B"] == "ALERTA: Pérdida de Señal GPS"


def test_null_speed_fails_before_any_write(spark, store):
    rows = [ROWS[0][:9] + (None,) + ROWS[0][10:]] + list(ROWS[1:])
    with pytest.raises(StoredRuleViolation):
        telemetry_batch_load(spark, _batch(spark, rows), store.root, NOW)
    assert _counts(store) == {t: 0 for t in STORED_TABLES}


def test_two_companies_on_one_vehicle_day_fail_before_any_write(spark, store):
    # Made-up extra event of VEH_A on its first day under another company.
    extra = ("t12", "VEH_A", "C9", "R1", "D1", "2024-03-04 09:30:00", "2024-03-04 09:30:01",
             0.5, 0.5, 10.0, 60.0, 90.0, 1200.0, 3)
    with pytest.raises(RepeatedKeyError):
        telemetry_batch_load(spark, _batch(spark, list(ROWS) + [extra]), store.root, NOW)
    assert _counts(store) == {t: 0 for t in STORED_TABLES}


def test_only_invalid_rows_touch_only_quarantine(spark, store):
    telemetry_batch_load(spark, _batch(spark, ROWS[4:6]), store.root, NOW)
    assert _counts(store) == {HISTORY: 0, QUARANTINE: 2, FLEET_STATE: 0, DAILY_METRICS: 0}


class _Stop(RuntimeError):
    pass


@pytest.mark.parametrize("stop_after", [QUARANTINE, HISTORY, FLEET_STATE, DAILY_METRICS])
def test_interrupted_load_recovers(spark, tmp_path, stop_after):
    clean = TelemetryStore(spark, str(tmp_path / "clean"))
    telemetry_batch_load(spark, _batch(spark), clean.root, NOW)
    broken = TelemetryStore(spark, str(tmp_path / "broken"))

    def stop(table):
        if table == stop_after:
            raise _Stop(table)

    with pytest.raises(_Stop):
        telemetry_batch_load(spark, _batch(spark), broken.root, NOW, after_write=stop)
    telemetry_batch_load(spark, _batch(spark), broken.root, NOW + timedelta(minutes=5))
    assert _snapshot(broken) == _snapshot(clean)


def test_entry_point_exit_status(spark, tmp_path):
    raw_path = str(tmp_path / "raw")
    _batch(spark).write.parquet(raw_path)
    store_root = str(tmp_path / "store")
    ok = run_entry(spark, [raw_path, store_root, "--load-time", NOW.isoformat()])
    assert ok.exit_status == 0 and ok.outcome.accepted_records == 6
    assert run_entry(spark, [raw_path]).exit_status == 1
    missing = run_entry(spark, [str(tmp_path / "absent"), str(tmp_path / "other")])
    assert missing.exit_status == 1
    assert not (tmp_path / "other").exists()


def test_create_tables_once(spark, store):
    assert set(store.create_tables()) == set(STORED_TABLES)
    assert store.create_tables() == []
    assert _counts(store) == {t: 0 for t in STORED_TABLES}
    assert store.read(HISTORY).columns[-1] == "event_date"


def test_column_types_of_raw_batch(spark):
    from fleetspark.operators.profile import column_types

    types = dict(column_types(_batch(spark)).collect())
    assert types["event_time"] == "timestamp_ntz" and types["passenger_count"] == "int"


def test_unreadable_load_time_gives_exit_status_1(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert run_entry(spark, [str(tmp_path / "in"), str(tmp_path / "store"), "--load-time", "yesterday"]).exit_status == 1


def test_further_required_columns_send_rows_to_the_quarantine(spark, store):
    raw = _batch(spark).withColumn("company_id", F.when(F.col("source_row") > 0, F.col("company_id")))
    with pytest.raises(StoredRuleViolation):
        telemetry_batch_load(spark, raw, store.root, NOW)
    path = f"{store.root}-input"
    raw.write.parquet(path)
    assert run_entry(spark, [path, store.root, "--also-required", "company_id"]).exit_status == 0
    rejected = store.read(QUARANTINE).where("error_reason = 'Missing required fields'")
    assert _uuid("t01") in {r.tracking_id for r in rejected.collect()}


def test_ids_are_checked_without_moving_the_stored_ones(spark, store):
    telemetry_batch_load(spark, _batch(spark), store.root, NOW)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        known = [(r.tracking_id,) for r in store.read(HISTORY).collect()]
        missing = store.ids(HISTORY).missing(spark.createDataFrame([*known, ("new",)], "tracking_id string"))
        assert [r.tracking_id for r in missing.collect()] == ["new"]
        plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(missing._jdf.queryExecution(), "simple")
        stored_side = plan[plan.rindex("Join"):].splitlines()
        scan = next(i for i, line in enumerate(stored_side) if "Scan parquet" in line and "id_key" in line)
        assert "Bucketed: true" in stored_side[scan]
        assert not any("Exchange" in line and "id_key" in line for line in stored_side[scan - 3 : scan])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
