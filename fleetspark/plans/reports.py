"""Reports over the stored tables: routes, speeding, company mileage, driver changes,
coverage blind spots and active alarms.

The reports read the stored (rounded, decimal) values. Filters and the few projected
columns reach the Parquet scan; aggregates are partial before their shuffle, and top-k
cuts run as ``TakeOrderedAndProject`` so no global sort of all groups is needed.
"""

from __future__ import annotations

from datetime import datetime

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.clustering import points_near_clusters
from fleetspark.functions import labels as L
from fleetspark.functions.timecols import micros_between

DEFAULT_VEHICLE = "BUS-000000"
DEFAULT_ROUTE_START = datetime(2025, 8, 28, 0, 0, 0)
DEFAULT_ROUTE_END = datetime(2025, 8, 29, 23, 59, 59)


def vehicle_route(
    history: DataFrame,
    vehicle_id: str = DEFAULT_VEHICLE,
    start: datetime = DEFAULT_ROUTE_START,
    end: datetime = DEFAULT_ROUTE_END,
) -> DataFrame:
    """One vehicle's stored points between two inclusive times, oldest first.

    The history is partitioned by ``event_date``, so the date range is added as a
    partition filter; the vehicle and time predicates are pushed into the scan.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    rows = history.where(
        (F.col("vehicle_id") == vehicle_id)
        & F.col("event_time").between(lo, hi)
        & F.col("event_date").between(F.lit(start.date()), F.lit(end.date()))
    )
    return rows.select(
        "vehicle_id",
        "event_time",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("speed").cast("double").alias("speed"),
        F.col("distance_diff_km").cast("double").alias("distance_from_prev_point"),
    ).orderBy("event_time")


def top_overspeed_vehicles(history: DataFrame, kmh: float = 80.0, k: int = 10) -> DataFrame:
    """Vehicles with most stored events above ``kmh``, with their top speed; first ``k``."""
    return (
        history.where(F.col("speed") > Decimal(str(kmh)))
        .groupBy("vehicle_id", "company_id")
        .agg(
            F.count(F.lit(1)).alias("total_overspeed_events"),
            F.max("speed").alias("max_speed_recorded"),
        )
        .orderBy(F.desc("total_overspeed_events"), "vehicle_id", "company_id")
        .limit(k)
    )


def company_distance_ranking(history: DataFrame) -> DataFrame:
    """Total stored distance and exact active vehicles per company, longest first."""
    return (
        history.groupBy("company_id")
        .agg(
            F.round(F.sum("distance_diff_km"), 2).cast("double").alias("total_distance_km"),
            F.count_distinct("vehicle_id").alias("active_vehicles_in_period"),
        )
        .orderBy(F.desc("total_distance_km"), "company_id")
    )


def company_active_vehicles_approx(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`company_distance_ranking`, with a HyperLogLog++ distinct count.

    ``approx_count_distinct`` keeps a fixed-size sketch per group, so the aggregate never
    holds the set of vehicle ids; ``rsd`` 0.01 keeps estimates well inside 5 %.
    """
    return (
        history.groupBy("company_id")
        .agg(
            F.round(F.sum("distance_diff_km"), 2).cast("double").alias("total_distance_km"),
            F.approx_count_distinct("vehicle_id", rsd).alias("active_vehicles_approx"),
        )
        .orderBy(F.desc("total_distance_km"), "company_id")
    )


def multi_driver_days(history: DataFrame, min_drivers: int = 2) -> DataFrame:
    """Vehicle-days driven by at least ``min_drivers`` distinct (non-null) drivers.

    Distinct drivers are first reduced per (vehicle, day, driver), a partial aggregate,
    so the collected lists hold distinct values only.
    """
    pairs = (
        history.where(F.col("driver_id").isNotNull())
        .select("vehicle_id", F.to_date("event_time").alias("operation_date"), "driver_id")
        .distinct()
    )
    return (
        pairs.groupBy("vehicle_id", "operation_date")
        .agg(
            F.count(F.lit(1)).alias("unique_drivers_count"),
            F.array_sort(F.collect_list("driver_id")).alias("drivers_list"),
        )
        .where(F.col("unique_drivers_count") >= min_drivers)
        .orderBy(F.desc("operation_date"), F.desc("unique_drivers_count"), "vehicle_id")
    )


def coverage_blind_spots(
    history: DataFrame, minutes: int = 5, digits: int = 3, k: int = 10
) -> DataFrame:
    """The ``k`` zones with most events delivered over ``minutes`` late."""
    delay = micros_between(F.col("event_time"), F.col("received_at"))
    late = history.select("latitude", "longitude", delay.alias("_delay_us")).where(
        F.col("_delay_us") > minutes * 60 * 1_000_000
    )
    return (
        late.groupBy(
            F.round("latitude", digits).alias("zone_lat"),
            F.round("longitude", digits).alias("zone_lon"),
        )
        .agg(
            F.count(F.lit(1)).alias("total_delayed_events"),
            F.round(F.avg(F.col("_delay_us").cast("decimal(20,0)")) / 60_000_000, 2).alias(
                "average_delay_minutes"
            ),
        )
        .orderBy(F.desc("total_delayed_events"), "zone_lat", "zone_lon")
        .limit(k)
        .select(
            F.col("zone_lat").cast("double"),
            F.col("zone_lon").cast("double"),
            "total_delayed_events",
            F.col("average_delay_minutes").cast("double"),
        )
    )


def alarm_label() -> F.Column:
    low = F.coalesce(F.col("has_low_fuel_alarm"), F.lit(False))
    over = F.coalesce(F.col("has_overspeed_alarm"), F.lit(False))
    none = F.coalesce(F.col("has_no_signal_alarm"), F.lit(False))
    return (
        F.when(low & over, F.lit(L.ALARM_LOW_FUEL_AND_OVERSPEED))
        .when(low, F.lit(L.ALARM_LOW_FUEL))
        .when(over, F.lit(L.ALARM_OVERSPEED))
        .when(none, F.lit(L.ALARM_NO_SIGNAL))
        .otherwise(F.lit(L.ALARM_NONE))
    )


def active_alarms(state: DataFrame) -> DataFrame:
    """Vehicles with any alarm, with one priority label, newest update first."""
    return (
        state.where(
            F.col("has_low_fuel_alarm") | F.col("has_overspeed_alarm") | F.col("has_no_signal_alarm")
        )
        .select(
            "vehicle_id",
            "driver_id",
            "operational_state",
            "fuel_level",
            "odometer_km",
            "latitude",
            "longitude",
            alarm_label().alias("alarm_status_details"),
            F.col("updated_at").alias("last_telemetry_received"),
        )
        .orderBy(F.desc("last_telemetry_received"))
    )


# Reference SQL (DuckDB dialect) for the reports over the stored tables, registered as views
# ``history_store`` and ``fleet_state_store``.
TOP_OVERSPEED_VEHICLES_SQL = """
SELECT vehicle_id, company_id, count(*)::BIGINT AS total_overspeed_events,
       max(speed) AS max_speed_recorded
FROM history_store WHERE speed > 80
GROUP BY vehicle_id, company_id
ORDER BY total_overspeed_events DESC, vehicle_id, company_id
LIMIT 10
"""

COMPANY_DISTANCE_RANKING_SQL = """
SELECT company_id, round(sum(distance_diff_km), 2)::DOUBLE AS total_distance_km,
       count(DISTINCT vehicle_id)::BIGINT AS active_vehicles_in_period
FROM history_store GROUP BY company_id
ORDER BY total_distance_km DESC, company_id
"""

MULTI_DRIVER_DAYS_SQL = """
SELECT vehicle_id, CAST(event_time AS DATE) AS operation_date,
       count(DISTINCT driver_id)::BIGINT AS unique_drivers_count,
       list_sort(list(DISTINCT driver_id)) AS drivers_list
FROM history_store WHERE driver_id IS NOT NULL
GROUP BY vehicle_id, CAST(event_time AS DATE)
HAVING count(DISTINCT driver_id) >= 2
ORDER BY operation_date DESC, unique_drivers_count DESC, vehicle_id
"""

COVERAGE_BLIND_SPOTS_SQL = """
WITH late AS (
  SELECT latitude, longitude, epoch_us(received_at) - epoch_us(event_time) AS delay_us
  FROM history_store
  WHERE epoch_us(received_at) - epoch_us(event_time) > 300000000
)
SELECT round(latitude, 3)::DOUBLE AS zone_lat, round(longitude, 3)::DOUBLE AS zone_lon,
       count(*)::BIGINT AS total_delayed_events,
       ((200 * sum(delay_us)::HUGEINT + 60000000 * count(*)) // (120000000 * count(*)))::DOUBLE
         / 100 AS average_delay_minutes
FROM late GROUP BY round(latitude, 3), round(longitude, 3)
ORDER BY total_delayed_events DESC, zone_lat, zone_lon
LIMIT 10
"""

VEHICLE_ROUTE_SQL = """
SELECT vehicle_id, event_time, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude,
       speed::DOUBLE AS speed, distance_diff_km::DOUBLE AS distance_from_prev_point
FROM history_store
WHERE vehicle_id = 'BUS-000000'
  AND event_time BETWEEN TIMESTAMP '2025-08-28 00:00:00' AND TIMESTAMP '2025-08-29 23:59:59'
ORDER BY event_time
"""

ACTIVE_ALARMS_SQL = """
SELECT vehicle_id, driver_id, operational_state, fuel_level, odometer_km, latitude, longitude,
  CASE
    WHEN has_low_fuel_alarm AND has_overspeed_alarm THEN 'CRÍTICO: Bajo Combustible & Exceso de Velocidad'
    WHEN has_low_fuel_alarm THEN 'ALERTA: Bajo Combustible (<15%)'
    WHEN has_overspeed_alarm THEN 'PELIGRO: Exceso de Velocidad (>80 km/h)'
    WHEN has_no_signal_alarm THEN 'ALERTA: Pérdida de Señal GPS'
    ELSE 'Operación Normal'
  END AS alarm_status_details,
  updated_at AS last_telemetry_received
FROM fleet_state_store
WHERE has_low_fuel_alarm OR has_overspeed_alarm OR has_no_signal_alarm
ORDER BY updated_at DESC
"""


def no_signal_vehicles(state: DataFrame, silence_minutes: float = 60.0, as_of: datetime | None = None) -> DataFrame:
    """Vehicles silent for longer than ``silence_minutes`` at ``as_of``.

    ``as_of`` defaults to the latest event time in the state: one scalar aggregate.
    """
    if as_of is None:
        as_of = state.agg(F.max("event_time")).first()[0]
    ref = F.lit(as_of).cast("timestamp_ntz")
    silent_us = micros_between(F.col("event_time"), ref)
    return state.where(silent_us > silence_minutes * 60_000_000).select(
        "vehicle_id",
        F.col("event_time").alias("last_event_time"),
        (silent_us / 60_000_000.0).alias("minutes_silent"),
        "has_no_signal_alarm",
    )


def signal_loss_triage(
    state: DataFrame, clustered: DataFrame, silence_minutes: float = 60.0, radius_km: float = 1.0
) -> DataFrame:
    """Silent vehicles, and whether a coverage gap explains it: a clustered point within
    ``radius_km`` of the last position. Only the others deserve the no-signal alarm.

    ``cluster_id`` is that of the nearest point, the smallest one among equally near points.
    """
    silent = no_signal_vehicles(state, silence_minutes).drop("has_no_signal_alarm")
    last = state.select(
        "vehicle_id", "operational_state", F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude")
    ).join(silent, "vehicle_id")
    nearest = points_near_clusters(last.select("vehicle_id", "latitude", "longitude"), clustered, radius_km).groupBy("vehicle_id").agg(
        F.min(F.struct("distance_km", "cluster_id")).alias("_gap")
    )
    explained = F.col("_gap").isNotNull()
    return last.join(nearest, "vehicle_id", "left").select(
        "vehicle_id", "last_event_time", "minutes_silent", "operational_state", "_gap.cluster_id", "_gap.distance_km",
        explained.alias("explained_by_gap"), (~explained).alias("has_no_signal_alarm"),
    )


def distance_reconciliation(history: DataFrame, daily: DataFrame) -> DataFrame:
    """Stored per-event distances summed per vehicle-day next to the stored daily total."""
    from_history = history.groupBy("vehicle_id", F.col("event_date").alias("operational_date")).agg(
        F.round(F.sum("distance_diff_km"), 2).alias("h")
    )
    from_daily = daily.groupBy("vehicle_id", "operational_date").agg(
        F.max("total_distance_km").alias("d")
    )
    joined = from_history.join(from_daily, ["vehicle_id", "operational_date"], "full_outer")
    return joined.select(
        "vehicle_id",
        "operational_date",
        F.col("h").cast("double").alias("history_distance_km"),
        F.col("d").cast("double").alias("daily_distance_km"),
        (F.col("h") - F.col("d")).cast("double").alias("difference_km"),
    )


DISTANCE_RECONCILIATION_SQL = """
WITH h AS (
  SELECT vehicle_id, event_date AS operational_date, round(sum(distance_diff_km), 2) AS h
  FROM history_store GROUP BY 1, 2
), d AS (
  SELECT vehicle_id, operational_date, max(total_distance_km) AS d
  FROM daily_metrics_store GROUP BY 1, 2
)
SELECT coalesce(h.vehicle_id, d.vehicle_id) AS vehicle_id,
       coalesce(h.operational_date, d.operational_date) AS operational_date,
       h.h::DOUBLE AS history_distance_km, d.d::DOUBLE AS daily_distance_km,
       (h.h - d.d)::DOUBLE AS difference_km
FROM h FULL OUTER JOIN d ON h.vehicle_id = d.vehicle_id AND h.operational_date = d.operational_date
"""


def daily_metrics_from_history(history: DataFrame, daily: DataFrame, overspeed_kmh: float = 80.0) -> DataFrame:
    """Every stored vehicle-day recomputed from stored history, next to the stored figures.

    Stored daily rows of partial-day loads or of older companies drift from the history;
    this lists, per (vehicle, date), the measures recomputed from all stored events (in
    event-time order, then tracking id) and the stored ones, with ``matches`` telling
    whether the five measures agree. Only partial aggregates and one keyed join.
    """
    order = F.struct(F.col("event_time"), F.col("tracking_id"))
    recomputed = history.groupBy("vehicle_id", F.col("event_date").alias("operational_date")).agg(
        F.round(F.sum("distance_diff_km"), 2).cast("decimal(12,2)").alias("history_distance_km"),
        F.round(F.avg("speed"), 2).cast("decimal(5,2)").alias("history_avg_speed_kmh"),
        F.max("speed").alias("history_max_speed_kmh"),
        (F.min_by("fuel_level", order) - F.max_by("fuel_level", order)).alias("history_fuel_used_pct"),
        F.count_if(F.col("speed") > overspeed_kmh).cast("int").alias("history_overspeed_events"),
    )
    stored = daily.dropDuplicates().select(
        "vehicle_id", "operational_date", "total_distance_km", "avg_speed_kmh", "max_speed_kmh",
        "estimated_fuel_consumption_pct", "overspeed_events_count",
    )
    joined = recomputed.join(stored, ["vehicle_id", "operational_date"], "full_outer")
    same = (
        F.col("history_distance_km").eqNullSafe(F.col("total_distance_km"))
        & F.col("history_avg_speed_kmh").eqNullSafe(F.col("avg_speed_kmh"))
        & F.col("history_max_speed_kmh").eqNullSafe(F.col("max_speed_kmh"))
        & F.col("history_fuel_used_pct").eqNullSafe(F.col("estimated_fuel_consumption_pct"))
        & F.col("history_overspeed_events").eqNullSafe(F.col("overspeed_events_count"))
    )
    return joined.select(
        "vehicle_id", "operational_date",
        "history_distance_km", "total_distance_km",
        "history_avg_speed_kmh", "avg_speed_kmh",
        "history_max_speed_kmh", "max_speed_kmh",
        "history_fuel_used_pct", "estimated_fuel_consumption_pct",
        "history_overspeed_events", "overspeed_events_count",
        same.alias("matches"),
    )


DAILY_METRICS_FROM_HISTORY_SQL = """
WITH r AS (
  SELECT vehicle_id, event_date AS operational_date,
    round(sum(distance_diff_km), 2)::DECIMAL(12, 2) AS history_distance_km,
    (sign(sum(speed * 100)::BIGINT) * floor((2 * abs(sum(speed * 100)::BIGINT) + count(speed))
       / (2e0 * count(speed))) / 1e2)::DECIMAL(5, 2) AS history_avg_speed_kmh,
    max(speed) AS history_max_speed_kmh,
    arg_min_null(fuel_level, (event_time, tracking_id)) - arg_max_null(fuel_level, (event_time, tracking_id))
      AS history_fuel_used_pct,
    count(*) FILTER (WHERE speed > 80)::INTEGER AS history_overspeed_events
  FROM history_store GROUP BY 1, 2
), s AS (SELECT DISTINCT vehicle_id, operational_date, total_distance_km, avg_speed_kmh, max_speed_kmh,
                estimated_fuel_consumption_pct, overspeed_events_count FROM daily_metrics_store)
SELECT coalesce(r.vehicle_id, s.vehicle_id) AS vehicle_id,
  coalesce(r.operational_date, s.operational_date) AS operational_date,
  history_distance_km, total_distance_km, history_avg_speed_kmh, avg_speed_kmh,
  history_max_speed_kmh, max_speed_kmh, history_fuel_used_pct, estimated_fuel_consumption_pct,
  history_overspeed_events, overspeed_events_count,
  (history_distance_km IS NOT DISTINCT FROM total_distance_km
   AND history_avg_speed_kmh IS NOT DISTINCT FROM avg_speed_kmh
   AND history_max_speed_kmh IS NOT DISTINCT FROM max_speed_kmh
   AND history_fuel_used_pct IS NOT DISTINCT FROM estimated_fuel_consumption_pct
   AND history_overspeed_events IS NOT DISTINCT FROM overspeed_events_count) AS matches
FROM r FULL OUTER JOIN s ON r.vehicle_id = s.vehicle_id AND r.operational_date = s.operational_date
"""
