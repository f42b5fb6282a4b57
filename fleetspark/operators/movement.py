"""Per-vehicle movement: distance, time gap and odometer resets; latest state and alarms.

Each accepted row is compared with the vehicle's previous accepted row of the same batch,
ordered by (event_time, source_row). The previous row is looked up across midnight and
across rejected rows, and a batch starts afresh: the first row of a vehicle has distance 0,
gap 0 and no reset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.geo import EARTH_RADIUS_KM, haversine_km
from fleetspark.functions.labels import STATE_MOVING, STATE_STOPPED
from fleetspark.functions.timecols import whole_seconds_between
from fleetspark.operators.sequence import with_previous

EVENT_ORDER: tuple[str, ...] = ("event_time", "source_row")
LOW_FUEL_PCT = 15.0
OVERSPEED_KMH = 80.0


def enrich_events(
    accepted: DataFrame,
    radius_km: float = EARTH_RADIUS_KM,
    scope: tuple[str, ...] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add ``distance_diff_km``, ``time_diff_seconds`` and ``is_odometer_reset``.

    ``scope`` names columns that split rows into independent batches (for example the
    delivered file): the previous row is then looked up within the same batch only. ``sizes``
    is a table to find busy vehicles by that is cheaper to read than ``accepted``, such as the
    raw batch.
    """
    columns = accepted.columns
    prev = with_previous(
        accepted,
        key=[*scope, "vehicle_id"],
        order=EVENT_ORDER,
        values=("latitude", "longitude", "event_time", "odometer_km"),
        prefix="_prev_",
        sizes=sizes,
    )
    distance = haversine_km(
        F.col("_prev_latitude"), F.col("_prev_longitude"), F.col("latitude"), F.col("longitude"),
        radius_km,
    )
    return prev.select(
        *columns,
        F.coalesce(distance, F.lit(0.0)).alias("distance_diff_km"),
        F.coalesce(
            whole_seconds_between(F.col("_prev_event_time"), F.col("event_time")), F.lit(0)
        )
        .cast("bigint")
        .alias("time_diff_seconds"),
        F.coalesce(F.col("odometer_km") < F.col("_prev_odometer_km"), F.lit(False)).alias(
            "is_odometer_reset"
        ),
    )


def latest_per_vehicle(events: DataFrame) -> DataFrame:
    """Each vehicle's last row by (event_time, source_row), as a grouped ``max_by``.

    Partial aggregation keeps one candidate per vehicle and task before the shuffle, so a
    busy vehicle costs no more than a quiet one.
    """
    payload = [c for c in events.columns if c != "vehicle_id"]
    latest = events.groupBy("vehicle_id").agg(
        F.max_by(
            F.struct(*[F.col(c) for c in payload]), F.struct(*[F.col(c) for c in EVENT_ORDER])
        ).alias("_last")
    )
    return latest.select("vehicle_id", *[F.col(f"_last.{c}").alias(c) for c in payload])


def operational_state() -> F.Column:
    """'en ruta' when moving (speed > 0), else 'detenido' (null and negative included)."""
    return F.when(F.col("speed") > 0, F.lit(STATE_MOVING)).otherwise(F.lit(STATE_STOPPED))


def fleet_state_batch(
    enriched: DataFrame, low_fuel_pct: float = LOW_FUEL_PCT, overspeed_kmh: float = OVERSPEED_KMH
) -> DataFrame:
    """Each vehicle's latest accepted event with its operational state and alarms."""
    latest = latest_per_vehicle(
        enriched.select(
            "vehicle_id", "tracking_id", "event_time", "source_row", "latitude", "longitude",
            "speed", "driver_id", "fuel_level", "odometer_km",
        )
    )
    return latest.select(
        "vehicle_id",
        "tracking_id",
        "event_time",
        "latitude",
        "longitude",
        operational_state().alias("operational_state"),
        "driver_id",
        "fuel_level",
        "odometer_km",
        F.coalesce(F.col("fuel_level") < low_fuel_pct, F.lit(False)).alias("has_low_fuel_alarm"),
        F.coalesce(F.col("speed") > overspeed_kmh, F.lit(False)).alias("has_overspeed_alarm"),
        F.lit(False).alias("has_no_signal_alarm"),
    )


# Reference SQL (DuckDB dialect) for the batch enrichment and state, over ``telemetry_raw``.
# It needs the accepted rows; callers prepend the validation CTEs.
ENRICHED_CTE = """,
ordered AS (
  SELECT *,
    lag(latitude) OVER w AS p_lat, lag(longitude) OVER w AS p_lon,
    lag(event_time) OVER w AS p_time, lag(odometer_km) OVER w AS p_odo
  FROM accepted
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, source_row)
),
enriched AS (
  SELECT * EXCLUDE (p_lat, p_lon, p_time, p_odo, a),
    coalesce(2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)), 0.0) AS distance_diff_km,
    coalesce((epoch_us(event_time) - epoch_us(p_time)) // 1000000, 0)::BIGINT AS time_diff_seconds,
    coalesce(odometer_km < p_odo, false) AS is_odometer_reset
  FROM (
    SELECT *,
      pow(sin(radians(latitude - p_lat) / 2), 2)
        + cos(radians(p_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - p_lon) / 2), 2) AS a
    FROM ordered
  ) t
)
"""

FLEET_STATE_CTE = """,
fleet AS (
  SELECT vehicle_id, tracking_id, event_time, latitude, longitude,
    CASE WHEN speed > 0 THEN 'en ruta' ELSE 'detenido' END AS operational_state,
    driver_id, fuel_level, odometer_km,
    coalesce(fuel_level < 15, false) AS has_low_fuel_alarm,
    coalesce(speed > 80, false) AS has_overspeed_alarm,
    false AS has_no_signal_alarm
  FROM enriched
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, source_row DESC) = 1
)
"""
