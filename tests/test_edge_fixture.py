"""A 12-row batch that exercises every rule boundary, with values worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fleetspark.operators import metrics, movement, profile, validation
from fleetspark.schemas import BATCH_SCHEMA

# Made-up events for the test: two vehicles on 2024-03-04/05, one row per rule boundary.
ROWS = [
    ("t01", "VEH_A", "C1", "R1", "D1", "2024-03-04 08:00:00", "2024-03-04 08:00:00", 0.0, 0.0, 0.0, 90.0, 99.0, 1000.0, 5),
    ("t02", "VEH_A", "C1", "R1", "D1", "2024-03-04 09:00:00", "2024-03-04 09:05:00", 0.0, 1.0, 80.0, 80.0, 98.0, 1111.0, 7),
    ("t03", "VEH_A", "C1", "R1", "D2", "2024-03-04 10:00:00", "2024-03-04 10:05:01", 1.0, 1.0, 150.0, 70.0, 97.0, 5.0, 9),
    ("t04", "VEH_A", "C1", "R1", "D2", "2024-03-05 23:59:59.500", "2024-03-06 00:09:59.500", 1.0, 2.0, 80.01, 14.99, 96.0, 116.0, 0),
    ("t05", None, "C2", "R2", "D3", "2024-03-04 08:10:00", "2024-03-04 08:10:01", 0.0, 0.0, 200.0, 50.0, 90.0, 500.0, 1),
    ("t06", "VEH_B", "C2", "R2", "D3", "2024-03-04 08:20:00", "2024-03-04 08:20:01", 91.0, 0.0, 200.0, 50.0, 90.0, 500.0, 1),
    ("t07", "VEH_B", "C2", "R2", "D3", "2024-03-04 08:30:00", "2024-03-04 08:30:01", 0.0, 0.0, 150.01, 50.0, 90.0, 500.0, 1),
    ("t08", "VEH_B", "C2", "R2", "D3", "2024-03-04 08:40:00", "2024-03-04 08:40:01", 0.0, 0.0, 30.0, 50.0, 90.0, 500.0, 1),
    ("t08", "VEH_B", "C2", "R2", "D3", "2024-03-04 08:40:00", "2024-03-04 08:40:01", 0.0, 0.0, 30.0, 50.0, 90.0, 500.0, 1),
    ("t09", "VEH_B", "C2", "R2", "D3", "2024-03-04 08:50:00", "2024-03-04 08:49:00", 0.0, 0.0, 30.0, 50.0, 90.0, 500.0, 1),
    ("t10", "VEH_B", "C2", "R2", "D3", "2024-03-04 11:00:00", "2024-03-04 11:00:01", 90.0, 180.0, -5.0, 10.0, 90.0, 500.0, 1),
    ("t11", "VEH_B", "C2", None, None, "2024-03-04 12:00:00", "2024-03-04 12:00:01", 90.0, 180.0, 0.0, 15.0, None, 500.0, None),
]


def _ts(text: str) -> datetime:
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return datetime.strptime(text, fmt)


@pytest.fixture(scope="module")
def raw(spark):
    data = []
    for i, r in enumerate(ROWS):
        data.append(
            (r[0], r[1], r[2], r[3], r[4], _ts(r[5]), _ts(r[6]), *r[7:13], r[13], "GPS", "f.csv", i)
        )
    return spark.createDataFrame(data, BATCH_SCHEMA).repartition(3)


def test_validation_counts_and_reasons(raw):
    quarantine, accepted = validation.split_batch(raw)
    reasons = dict(quarantine.select("tracking_id", "error_reason").collect())
    assert reasons == {
        "t05": "Missing required fields",
        "t06": "Invalid GPS coordinates",
        "t07": "Impossible speed (>150 km/h)",
        "t08": "Duplicate event",
        "t09": "Event time > received_at",
    }
    assert sorted(r.tracking_id for r in accepted.collect()) == ["t01", "t02", "t03", "t04", "t10", "t11"]
    summary = metrics.run_summary(raw).collect()[0]
    assert tuple(summary) == (12, 6, 5)


def test_enrichment_values(raw):
    enriched = movement.enrich_events(validation.accepted_events(raw))
    got = {
        r.tracking_id: (round(r.distance_diff_km, 4), r.time_diff_seconds, r.is_odometer_reset)
        for r in enriched.collect()
    }
    assert got == {
        "t01": (0.0, 0, False),
        "t02": (111.1949, 3600, False),
        "t03": (111.1949, 3600, True),
        "t04": (111.178, 136799, False),
        "t10": (0.0, 0, False),
        "t11": (0.0, 3600, False),
    }


def test_daily_metrics(raw):
    enriched = movement.enrich_events(validation.accepted_events(raw))
    daily = {
        (r.vehicle_id, r.operational_date): (
            r.total_distance_km, r.avg_speed_kmh, r.max_speed_kmh,
            r.estimated_fuel_consumption_pct, r.overspeed_events_count,
        )
        for r in metrics.daily_metrics_batch(enriched).collect()
    }
    assert daily == {
        ("VEH_A", date(2024, 3, 4)): (222.39, 76.67, 150.0, 20.0, 1),
        ("VEH_A", date(2024, 3, 5)): (111.18, 80.01, 80.01, 0.0, 1),
        ("VEH_B", date(2024, 3, 4)): (0.0, -2.5, 0.0, -5.0, 0),
    }


def test_fleet_state(raw):
    state = {
        r.vehicle_id: r
        for r in movement.fleet_state_batch(
            movement.enrich_events(validation.accepted_events(raw))
        ).collect()
    }
    a, b = state["VEH_A"], state["VEH_B"]
    assert (a.tracking_id, a.operational_state, a.has_low_fuel_alarm, a.has_overspeed_alarm) == (
        "t04", "en ruta", True, True,
    )
    assert (b.tracking_id, b.operational_state, b.has_low_fuel_alarm, b.has_overspeed_alarm) == (
        "t11", "detenido", False, False,
    )


def test_raw_listings(raw):
    def ids(df):
        return sorted(r.tracking_id for r in df.collect())

    assert ids(profile.duplicate_event_rows(raw)) == ["t08", "t08"]
    assert ids(profile.future_event_rows(raw)) == ["t09"]
    assert ids(profile.invalid_coordinate_rows(raw)) == ["t06"]
    assert ids(profile.out_of_range_speed_rows(raw)) == ["t05", "t06", "t07", "t10"]
    late = [(r.tracking_id, r.delay_seconds) for r in profile.late_event_rows(raw).collect()]
    assert late == [("t04", 600.0), ("t03", 301.0)]
    resets = profile.odometer_reset_rows(raw).collect()
    assert [(r.tracking_id, r.odometer_drop) for r in resets] == [("t03", 1106.0)]
    changes = {
        r.vehicle_id: list(r.drivers_list) for r in profile.driver_changes_raw(raw).collect()
    }
    assert changes == {"VEH_A": ["D1", "D2"], "VEH_B": ["D3", None]}
    nulls = dict(profile.raw_null_counts(raw).collect())
    assert {k for k, v in nulls.items() if v} == {
        "vehicle_id", "route_id", "driver_id", "battery_level", "passenger_count"
    }


def test_partitioning_does_not_change_enrichment(raw):
    base = movement.enrich_events(validation.accepted_events(raw))
    spread = movement.enrich_events(validation.accepted_events(raw.repartition(7, F.rand(3))))
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, spread.collect()))
