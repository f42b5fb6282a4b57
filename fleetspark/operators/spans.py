"""Stretches of a vehicle's time: alarm episodes and trips.

Both number their stretches along each vehicle's rows and then group by that number, so a
stretch may run over midnight and over any number of pieces that a busy vehicle is cut into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.timecols import micros_between
from fleetspark.operators.movement import EVENT_ORDER, LOW_FUEL_PCT, OVERSPEED_KMH
from fleetspark.operators.sequence import cut, earlier_total, latest_known


def alarm_episodes(
    accepted: DataFrame,
    low_fuel_pct: float = LOW_FUEL_PCT,
    overspeed_kmh: float = OVERSPEED_KMH,
    sizes: DataFrame | None = None,
    piece_rows: int | None = None,
) -> DataFrame:
    """Unbroken runs of events with the low-fuel or the overspeed alarm, each judged alone.

    An episode ends at the vehicle's next event; it is open (``ended_at`` null) if there is none.
    ``peak_value`` is its lowest fuel level or highest speed. A missing reading is no alarm.
    """
    rows = accepted.select("vehicle_id", *EVENT_ORDER, "fuel_level", "speed")
    pieces = cut(rows, "vehicle_id", EVENT_ORDER, sizes, piece_rows, keep=True)
    alarms = {"low_fuel": F.col("fuel_level") < low_fuel_pct, "overspeed": F.col("speed") > overspeed_kmh}
    on = F.struct(*[F.coalesce(is_on, F.lit(False)).alias(name) for name, is_on in alarms.items()])
    flagged = pieces.rows.withColumn("_on", on)
    flagged = pieces.carry(
        flagged.withColumns({"_was": F.lag("_on").over(pieces.within), "_next": F.lead("event_time").over(pieces.within)}),
        _was_before=(F.max_by("_on", pieces.place), lambda last, along: F.lag(last).over(along)),
        _next_after=(F.min("event_time"), lambda first, along: F.lead(first).over(along)),
    )
    begins = {f"_{a}": (F.col(f"_on.{a}") & ~F.coalesce(f"_was.{a}", f"_was_before.{a}", F.lit(False))).cast("long") for a in alarms}
    flagged = flagged.withColumns(begins)
    so_far = pieces.within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = pieces.carry(flagged, **{f"{b}_earlier": (F.sum(b), earlier_total) for b in begins}).withColumns(
        {f"{b}_nth": F.sum(b).over(so_far) + F.coalesce(f"{b}_earlier", F.lit(0)) for b in begins}
    )
    per_alarm = F.array(*[
        F.struct(
            F.lit(a).alias("alarm"), F.col(f"_on.{a}").alias("on"), F.col(value).alias("value"), F.col(f"_{a}_nth").alias("episode"),
        )
        for a, value in (("low_fuel", "fuel_level"), ("overspeed", "speed"))
    ])
    alarmed = numbered.select("vehicle_id", *EVENT_ORDER, F.coalesce("_next", "_next_after").alias("_next"), F.explode(per_alarm).alias("_a")).where("_a.on")
    place = F.struct(*EVENT_ORDER)
    return (
        alarmed.groupBy("vehicle_id", "_a.alarm", "_a.episode")
        .agg(
            F.min(place).alias("_first"), F.max(F.struct(*EVENT_ORDER, "_next")).alias("_last"), F.count(F.lit(1)).alias("alarm_events"),
            F.min("_a.value").alias("_lowest"), F.max("_a.value").alias("_highest"),
        )
        .select(
            "vehicle_id", "alarm", F.col("_first.source_row").alias("first_source_row"), F.col("_first.event_time").alias("started_at"),
            F.col("_last.event_time").alias("last_alarm_at"), F.col("_last._next").alias("ended_at"), "alarm_events",
            F.when(F.col("alarm") == "low_fuel", F.col("_lowest")).otherwise(F.col("_highest")).alias("peak_value"),
        )
    )


def vehicle_trips(enriched: DataFrame, pause_minutes: float = 30, sizes: DataFrame | None = None, piece_rows: int | None = None) -> DataFrame:
    """Trips: moving events (speed above 0) that follow each other within ``pause_minutes``.

    The distance counts every event after the trip's first moving one up to its last, standing
    ones included. It comes from a running sum in exact decimals, so a long history does not
    blur a short trip.
    """
    columns = ("latitude", "longitude", "speed")
    rows = enriched.select("vehicle_id", *EVENT_ORDER, *columns, F.col("distance_diff_km").cast("decimal(20,12)").alias("_step"))
    pieces = cut(rows, "vehicle_id", EVENT_ORDER, sizes, piece_rows, keep=True)
    so_far = pieces.within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = pieces.within.rowsBetween(Window.unboundedPreceding, -1)
    moved_at = F.when(F.col("speed") > 0, F.col("event_time"))
    timed = pieces.carry(
        pieces.rows.withColumns({"_moved": F.last(moved_at, ignorenulls=True).over(before), "_driven": F.sum("_step").over(so_far)}),
        _moved_earlier=(F.max(moved_at), latest_known), _driven_earlier=(F.sum("_step"), earlier_total),
    )
    rest = micros_between(F.coalesce("_moved", "_moved_earlier"), F.col("event_time"))
    moving = F.coalesce(F.col("speed") > 0, F.lit(False))
    timed = timed.withColumn("_starts", (moving & F.coalesce(rest > pause_minutes * 60_000_000, F.lit(True))).cast("long"))
    numbered = pieces.carry(timed, _earlier=(F.sum("_starts"), earlier_total)).withColumn("_trip", F.sum("_starts").over(so_far) + F.coalesce("_earlier", F.lit(0)))
    driven = (F.col("_driven") + F.coalesce(F.col("_driven_earlier").cast("decimal(30,12)"), F.lit(0))).alias("driven")
    end = F.struct(*EVENT_ORDER, "latitude", "longitude", driven)
    trips = numbered.where(moving).groupBy("vehicle_id", "_trip").agg(
        F.min(end).alias("_a"), F.max(end).alias("_z"), F.count(F.lit(1)).alias("moving_events"), F.max("speed").alias("max_speed_kmh")
    )
    return trips.select(
        "vehicle_id", F.col("_a.event_time").alias("trip_start"), F.col("_z.event_time").alias("trip_end"),
        F.col("_a.latitude").alias("start_latitude"), F.col("_a.longitude").alias("start_longitude"),
        F.col("_z.latitude").alias("end_latitude"), F.col("_z.longitude").alias("end_longitude"),
        "moving_events", (F.col("_z.driven") - F.col("_a.driven")).cast("double").alias("distance_km"), "max_speed_kmh",
    )


# Reference SQL (DuckDB dialect), after the CTEs ``accepted`` and ``enriched``.
ALARM_EPISODES_SELECT = """,
next_rows AS (
  SELECT vehicle_id, event_time, source_row, fuel_level, speed,
    lead(event_time) OVER w AS next_time, row_number() OVER w AS nth
  FROM accepted WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, source_row)
),
alarms AS (
  SELECT *, 'low_fuel' AS alarm, fuel_level AS value FROM next_rows WHERE fuel_level < 15
  UNION ALL SELECT *, 'overspeed', speed FROM next_rows WHERE speed > 80
),
runs AS (SELECT *, nth - row_number() OVER (PARTITION BY vehicle_id, alarm ORDER BY nth) AS run FROM alarms)
SELECT vehicle_id, alarm, arg_min(source_row, nth) AS first_source_row, min(event_time) AS started_at,
  max(event_time) AS last_alarm_at, arg_max_null(next_time, nth) AS ended_at, count(*)::BIGINT AS alarm_events,
  CASE alarm WHEN 'low_fuel' THEN min(value) ELSE max(value) END AS peak_value
FROM runs GROUP BY vehicle_id, alarm, run
"""

VEHICLE_TRIPS_SELECT = """,
places AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time, source_row) AS nth FROM enriched),
gaps AS (
  SELECT *, CASE WHEN event_time - lag(event_time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM places WHERE speed > 0 WINDOW w AS (PARTITION BY vehicle_id ORDER BY nth)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY vehicle_id ORDER BY nth) AS trip FROM gaps),
trips AS (
  SELECT vehicle_id, trip, min(nth) AS first_nth, max(nth) AS last_nth, min(event_time) AS trip_start,
    max(event_time) AS trip_end, arg_min(latitude, nth) AS start_latitude, arg_min(longitude, nth) AS start_longitude,
    arg_max(latitude, nth) AS end_latitude, arg_max(longitude, nth) AS end_longitude,
    count(*)::BIGINT AS moving_events, max(speed) AS max_speed_kmh
  FROM numbered GROUP BY vehicle_id, trip
)
SELECT t.vehicle_id, trip_start, trip_end, start_latitude, start_longitude, end_latitude, end_longitude, moving_events,
  coalesce((SELECT sum(distance_diff_km) FROM places p
    WHERE p.vehicle_id = t.vehicle_id AND p.nth > t.first_nth AND p.nth <= t.last_nth), 0)::DOUBLE AS distance_km,
  max_speed_kmh
FROM trips t
"""
