"""Column lists and Spark schemas of raw GPS events and of the four stored tables.

Raw events arrive with 15 payload columns. A batch adds two bookkeeping columns:
``ingest_file`` (the delivered file a row came from) and ``source_row`` (a sortable
record of input order, used to break ties wherever order matters).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 payload columns of a raw event, in file order.
RAW_COLUMNS: tuple[str, ...] = (
    "tracking_id",
    "vehicle_id",
    "company_id",
    "route_id",
    "driver_id",
    "event_time",
    "received_at",
    "latitude",
    "longitude",
    "speed",
    "fuel_level",
    "battery_level",
    "odometer_km",
    "passenger_count",
    "event_type",
)

# Raw payload plus the two batch bookkeeping columns.
BATCH_COLUMNS: tuple[str, ...] = RAW_COLUMNS + ("ingest_file", "source_row")

NUMERIC_MEASURES: tuple[str, ...] = ("speed", "fuel_level", "battery_level", "odometer_km")

RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("tracking_id", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("fuel_level", T.DoubleType()),
        T.StructField("battery_level", T.DoubleType()),
        T.StructField("odometer_km", T.DoubleType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
    ]
)

BATCH_SCHEMA = T.StructType(
    RAW_EVENT_SCHEMA.fields
    + [T.StructField("ingest_file", T.StringType()), T.StructField("source_row", T.LongType())]
)

# Stored table names.
HISTORY = "telemetry_history"
QUARANTINE = "quarantine_events"
FLEET_STATE = "fleet_current_state"
DAILY_METRICS = "daily_operational_metrics"
STORED_TABLES: tuple[str, ...] = (HISTORY, QUARANTINE, FLEET_STATE, DAILY_METRICS)

# Tables whose rows never change: a key that is stored keeps its first row.
INSERT_ONLY: tuple[str, ...] = (HISTORY, QUARANTINE)

# Stored decimal types, (precision, scale).
STORED_DECIMALS: dict[str, tuple[int, int]] = {
    "latitude": (9, 6),
    "longitude": (9, 6),
    "speed": (5, 2),
    "fuel_level": (5, 2),
    "battery_level": (5, 2),
    "odometer_km": (12, 2),
    "distance_diff_km": (10, 4),
}

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("tracking_id", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("latitude", T.DecimalType(9, 6)),
        T.StructField("longitude", T.DecimalType(9, 6)),
        T.StructField("speed", T.DecimalType(5, 2)),
        T.StructField("fuel_level", T.DecimalType(5, 2)),
        T.StructField("battery_level", T.DecimalType(5, 2)),
        T.StructField("odometer_km", T.DecimalType(12, 2)),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("distance_diff_km", T.DecimalType(10, 4)),
        T.StructField("time_diff_seconds", T.IntegerType()),
        T.StructField("is_odometer_reset", T.BooleanType()),
        T.StructField("processed_at", T.TimestampNTZType()),
        T.StructField("event_date", T.DateType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
    + [
        T.StructField("error_reason", T.StringType()),
        T.StructField("quarantined_at", T.TimestampNTZType()),
    ]
)

FLEET_STATE_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("tracking_id", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("latitude", T.DecimalType(9, 6)),
        T.StructField("longitude", T.DecimalType(9, 6)),
        T.StructField("operational_state", T.StringType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("fuel_level", T.DecimalType(5, 2)),
        T.StructField("odometer_km", T.DecimalType(12, 2)),
        T.StructField("has_low_fuel_alarm", T.BooleanType()),
        T.StructField("has_overspeed_alarm", T.BooleanType()),
        T.StructField("has_no_signal_alarm", T.BooleanType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

DAILY_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("operational_date", T.DateType()),
        T.StructField("total_distance_km", T.DecimalType(12, 2)),
        T.StructField("avg_speed_kmh", T.DecimalType(5, 2)),
        T.StructField("max_speed_kmh", T.DecimalType(5, 2)),
        T.StructField("estimated_fuel_consumption_pct", T.DecimalType(5, 2)),
        T.StructField("overspeed_events_count", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

STORED_SCHEMAS: dict[str, T.StructType] = {
    HISTORY: HISTORY_SCHEMA,
    QUARANTINE: QUARANTINE_SCHEMA,
    FLEET_STATE: FLEET_STATE_SCHEMA,
    DAILY_METRICS: DAILY_METRICS_SCHEMA,
}

# Key columns of each stored table.
STORED_KEYS: dict[str, tuple[str, ...]] = {
    HISTORY: ("tracking_id",),
    QUARANTINE: ("tracking_id",),
    FLEET_STATE: ("vehicle_id",),
    DAILY_METRICS: ("vehicle_id", "operational_date"),
}

# Partition column of each stored table, where it has one.
STORED_PARTITIONS: dict[str, str | None] = {
    HISTORY: "event_date",
    QUARANTINE: None,
    FLEET_STATE: None,
    DAILY_METRICS: "operational_date",
}

# History rules checked before any write: NOT NULL columns and maximum text lengths.
HISTORY_NOT_NULL: tuple[str, ...] = (
    "tracking_id",
    "vehicle_id",
    "company_id",
    "event_time",
    "received_at",
    "latitude",
    "longitude",
    "speed",
    "odometer_km",
    "event_type",
)
HISTORY_MAX_LENGTH: dict[str, int] = {
    "vehicle_id": 50,
    "company_id": 50,
    "route_id": 50,
    "driver_id": 50,
    "event_type": 10,
}
