"""Stored history as one sequence per vehicle, and vehicle-days measured from it.

Every load links its events only to each other, so distances and gaps restart at load
boundaries, and events that arrive in a later load never become anyone's previous row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.geo import EARTH_RADIUS_KM, haversine_km
from fleetspark.functions.timecols import whole_seconds_between
from fleetspark.operators.movement import OVERSPEED_KMH
from fleetspark.operators.sequence import with_previous
from fleetspark.schemas import DAILY_METRICS_SCHEMA

HISTORY_ORDER: tuple[str, ...] = ("event_time", "received_at", "tracking_id")
LINKS: tuple[str, ...] = ("distance_diff_km", "time_diff_seconds", "is_odometer_reset")
MEASURES: tuple[str, ...] = (
    "total_distance_km", "avg_speed_kmh", "max_speed_kmh", "estimated_fuel_consumption_pct", "overspeed_events_count",
)


def relink(history: DataFrame, tolerance_km: float = 0.001, piece_rows: int | None = None, carried: tuple[str, ...] = ()) -> DataFrame:
    """The three links of every history row to the vehicle's row before it, whichever load it came with.

    ``changed`` tells whether the stored links differ: the distance by more than
    ``tolerance_km``, the others at all; a stored null always does. ``carried`` columns of the
    previous row are added as ``previous_<name>``.
    """
    position = [F.col(c).cast("double").alias(c) for c in ("latitude", "longitude")]
    rows = history.select(*["vehicle_id", *HISTORY_ORDER, *position, "odometer_km", "event_date", *carried], *[F.col(c).alias(f"_old_{c}") for c in LINKS])
    linked = with_previous(rows, "vehicle_id", HISTORY_ORDER, ("latitude", "longitude", "event_time", "odometer_km", *carried), "previous_", piece_rows=piece_rows)
    distance = haversine_km(*[F.col(c) for c in ("previous_latitude", "previous_longitude", "latitude", "longitude")], EARTH_RADIUS_KM)
    new = linked.select(
        "tracking_id", "vehicle_id", "event_time",
        F.round(F.coalesce(distance, F.lit(0.0)), 4).cast("decimal(10,4)").alias("distance_diff_km"),
        F.coalesce(whole_seconds_between(F.col("previous_event_time"), F.col("event_time")), F.lit(0)).cast("int").alias("time_diff_seconds"),
        F.coalesce(F.col("odometer_km") < F.col("previous_odometer_km"), F.lit(False)).alias("is_odometer_reset"),
        "event_date", *[f"_old_{c}" for c in LINKS], *carried, *[f"previous_{c}" for c in carried],
    )
    same = (F.abs(F.col("distance_diff_km") - F.col("_old_distance_diff_km")) <= tolerance_km) & (
        F.col("time_diff_seconds") == F.col("_old_time_diff_seconds")
    ) & (F.col("is_odometer_reset") == F.col("_old_is_odometer_reset"))
    return new.withColumn("changed", ~F.coalesce(same, F.lit(False))).drop(*[f"_old_{c}" for c in LINKS])


def measured_days(history: DataFrame, overspeed_kmh: float = OVERSPEED_KMH) -> DataFrame:
    """The five daily measures of each vehicle-day of ``history``, over all its rows.

    ``company_id`` is that of the day's last event. Rounding is half-up to two places.
    """
    order = F.struct(*HISTORY_ORDER)
    # So many places that rounding the mean twice can't change it.
    speed = F.col("speed").cast("decimal(20,14)")
    return history.groupBy("vehicle_id", F.col("event_date").alias("operational_date")).agg(
        F.max_by("company_id", order).alias("company_id"),
        F.round(F.coalesce(F.sum("distance_diff_km"), F.lit(0)), 2).cast("decimal(12,2)").alias("total_distance_km"),
        F.round(F.avg(speed), 2).cast("decimal(5,2)").alias("avg_speed_kmh"),
        F.max("speed").cast("decimal(5,2)").alias("max_speed_kmh"),
        (F.min_by("fuel_level", order) - F.max_by("fuel_level", order)).cast("decimal(5,2)").alias("estimated_fuel_consumption_pct"),
        F.count_if(F.col("speed") > overspeed_kmh).cast("int").alias("overspeed_events_count"),
    )


def reconciled_days(daily: DataFrame, measured: DataFrame, now: datetime, tolerance_km: float = 0.01) -> DataFrame:
    """``daily`` brought in step with ``measured`` vehicle-days, and which rows were ``repaired``.

    A day out of step takes all five measures and keeps its company. A day that ``daily``
    lacks is added. Days that are in step, or not in ``measured``, stay as they are.
    """
    key = ["vehicle_id", "operational_date"]
    d, m = daily.dropDuplicates().withColumn("_stored", F.lit(True)).alias("d"), measured.withColumn("_measured", F.lit(True)).alias("m")
    joined = d.join(m, key, "full_outer")
    stored, found = F.coalesce("d._stored", F.lit(False)), F.coalesce("m._measured", F.lit(False))
    near = F.abs(F.col("d.total_distance_km") - F.col("m.total_distance_km")) <= tolerance_km
    for c in MEASURES[1:]:
        near = near & F.col(f"d.{c}").eqNullSafe(F.col(f"m.{c}"))
    joined = joined.withColumn("repaired", found & ~F.coalesce(near, F.lit(False)))

    def value(name: str) -> Column:
        if name in key:
            return F.col(name)
        if name == "company_id":
            return F.when(stored, F.col("d.company_id")).otherwise(F.col("m.company_id"))
        new = F.lit(now).cast("timestamp_ntz") if name == "updated_at" else F.col(f"m.{name}")
        return F.when(F.col("repaired"), new).otherwise(F.col(f"d.{name}"))

    return joined.select(*[value(f.name).cast(f.dataType).alias(f.name) for f in DAILY_METRICS_SCHEMA.fields], "repaired")


# Reference SQL (DuckDB dialect) over ``history_store``.
HISTORY_RELINK_SQL = """
WITH linked AS (
  SELECT *, lag(latitude::DOUBLE) OVER w AS p_lat, lag(longitude::DOUBLE) OVER w AS p_lon,
    lag(event_time) OVER w AS p_time, lag(odometer_km) OVER w AS p_odo
  FROM history_store WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, received_at, tracking_id)
),
angles AS (
  SELECT *, pow(sin(radians(latitude::DOUBLE - p_lat) / 2), 2)
    + cos(radians(p_lat)) * cos(radians(latitude::DOUBLE)) * pow(sin(radians(longitude::DOUBLE - p_lon) / 2), 2) AS a
  FROM linked
),
new AS (
  SELECT tracking_id, vehicle_id, event_time,
    coalesce(2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)), 0.0)::DECIMAL(10, 4) AS distance_diff_km,
    coalesce((epoch_us(event_time) - epoch_us(p_time)) // 1000000, 0)::INTEGER AS time_diff_seconds,
    coalesce(odometer_km < p_odo, false) AS is_odometer_reset,
    distance_diff_km AS old_km, time_diff_seconds AS old_seconds, is_odometer_reset AS old_reset
  FROM angles
)
SELECT * EXCLUDE (old_km, old_seconds, old_reset),
  NOT coalesce(abs(distance_diff_km - old_km) <= 0.001 AND time_diff_seconds = old_seconds
    AND is_odometer_reset = old_reset, false) AS changed
FROM new
"""
