"""Merging a batch into the stored tables, as pure DataFrame functions.

* History and quarantine are insert-only: a batch row enters only when its key is new
  (null-safe), and stored rows never change.
* Fleet state and daily metrics are upserts keyed by vehicle and by (vehicle, date): an
  incoming key replaces the stored values unconditionally, nulls included, while the stored
  no-signal flag and the stored company survive.

The merges are joins on the table keys; none collects anything on the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.numeric import to_stored_decimal
from fleetspark.operators.conform import to_history_rows, to_quarantine_rows
from fleetspark.schemas import DAILY_METRICS_SCHEMA, FLEET_STATE_SCHEMA


class RepeatedKeyError(ValueError):
    """Raised when a batch carries one stored key twice."""


def not_stored(rows: DataFrame, stored: DataFrame, key: str = "tracking_id") -> DataFrame:
    """Rows of a batch whose key is not among the stored keys (null equal to null).

    The stored table can be far larger than the batch, so the stored keys are first
    narrowed to those that occur in the batch: a semi-join whose small side is the batch's
    keys (broadcast when small, and a runtime filter source otherwise), which streams the
    stored key column instead of shuffling it. The batch is then anti-joined against that
    narrow set.
    """
    batch_keys = rows.select(F.col(key).alias("_bk"))
    stored_keys = stored.select(F.col(key).alias("_sk"))
    existing = stored_keys.join(batch_keys, stored_keys["_sk"].eqNullSafe(batch_keys["_bk"]), "left_semi")
    return rows.join(existing, rows[key].eqNullSafe(existing["_sk"]), "left_anti")


def new_quarantine_rows(stored: DataFrame, batch_quarantine: DataFrame, now: datetime) -> DataFrame:
    """Batch quarantine rows whose tracking id is not stored yet, as stored rows."""
    return to_quarantine_rows(not_stored(batch_quarantine, stored), now)


def quarantine_after_append(stored: DataFrame, batch_quarantine: DataFrame, now: datetime) -> DataFrame:
    return stored.unionByName(new_quarantine_rows(stored, batch_quarantine, now))


def first_write_per_id(enriched: DataFrame) -> DataFrame:
    """One enriched row per tracking id: the first by (vehicle_id, event_time, source_row)."""
    payload = [c for c in enriched.columns if c != "tracking_id"]
    firsts = enriched.groupBy("tracking_id").agg(
        F.min_by(
            F.struct(*[F.col(c) for c in payload]),
            F.struct(F.col("vehicle_id"), F.col("event_time"), F.col("source_row")),
        ).alias("_f")
    )
    return firsts.select("tracking_id", *[F.col(f"_f.{c}").alias(c) for c in payload])


def _with_plain_ids(rows: DataFrame) -> DataFrame:
    """``rows`` with tracking ids as texts that are never null."""
    return rows.withColumn("tracking_id", F.coalesce(F.concat(F.lit("="), "tracking_id"), F.lit("")))


def new_history_rows(stored: DataFrame, enriched: DataFrame, now: datetime) -> DataFrame:
    """First enriched row of each tracking id not stored yet, in stored types.

    A null-safe join of ids that may be null would deal the rows out again after they were
    grouped by id. With ids that are never null, it finds them in place.
    """
    firsts = first_write_per_id(_with_plain_ids(enriched))
    existing = _with_plain_ids(stored.select("tracking_id")).join(firsts.select("tracking_id"), "tracking_id", "left_semi")
    new = firsts.join(existing, "tracking_id", "left_anti")
    return to_history_rows(new.withColumn("tracking_id", F.when(F.col("tracking_id") != "", F.substr("tracking_id", F.lit(2)))), now)


def history_after_append(stored: DataFrame, enriched: DataFrame, now: datetime) -> DataFrame:
    return stored.unionByName(new_history_rows(stored, enriched, now))


def _stored_fleet_row(batch_state: DataFrame, now: datetime) -> DataFrame:
    return batch_state.select(
        "vehicle_id",
        "tracking_id",
        "event_time",
        to_stored_decimal(F.col("latitude"), "latitude").alias("latitude"),
        to_stored_decimal(F.col("longitude"), "longitude").alias("longitude"),
        "operational_state",
        "driver_id",
        to_stored_decimal(F.col("fuel_level"), "fuel_level").alias("fuel_level"),
        to_stored_decimal(F.col("odometer_km"), "odometer_km").alias("odometer_km"),
        "has_low_fuel_alarm",
        "has_overspeed_alarm",
        F.lit(now).cast("timestamp_ntz").alias("updated_at"),
    )


def fleet_state_after_upsert(stored: DataFrame, batch_state: DataFrame, now: datetime) -> DataFrame:
    """Stored fleet state with each batch vehicle replaced by its batch row.

    A full outer join on ``vehicle_id``; both sides hold one row per vehicle.
    """
    incoming = _stored_fleet_row(batch_state, now).withColumn("_in", F.lit(True))
    s = stored.alias("s")
    b = incoming.alias("b")
    joined = s.join(b, F.col("s.vehicle_id") == F.col("b.vehicle_id"), "full_outer")
    present = F.col("b._in").isNotNull()
    cols = []
    for field in FLEET_STATE_SCHEMA.fields:
        c = field.name
        if c == "has_no_signal_alarm":
            value = F.when(F.col("s.vehicle_id").isNotNull(), F.col("s.has_no_signal_alarm")).otherwise(
                F.lit(False)
            )
        else:
            value = F.when(present, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}"))
        cols.append(value.cast(field.dataType).alias(c))
    return joined.select(*cols)


def stored_daily_rows(batch_daily: DataFrame, now: datetime) -> DataFrame:
    """Batch daily measures in stored types (rounded half-up to 2 places)."""
    return batch_daily.select(
        "vehicle_id",
        "company_id",
        "operational_date",
        F.col("total_distance_km").cast("decimal(12,2)").alias("total_distance_km"),
        F.col("avg_speed_kmh").cast("decimal(5,2)").alias("avg_speed_kmh"),
        F.col("max_speed_kmh").cast("decimal(5,2)").alias("max_speed_kmh"),
        F.col("estimated_fuel_consumption_pct").cast("decimal(5,2)").alias(
            "estimated_fuel_consumption_pct"
        ),
        F.col("overspeed_events_count").cast("int").alias("overspeed_events_count"),
        F.lit(now).cast("timestamp_ntz").alias("updated_at"),
    )


def repeated_daily_keys(batch_daily: DataFrame) -> DataFrame:
    """(vehicle_id, operational_date) keys that the batch holds more than once."""
    return (
        batch_daily.groupBy("vehicle_id", "operational_date")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def assert_unique_daily_keys(batch_daily: DataFrame) -> None:
    repeated = repeated_daily_keys(batch_daily).limit(5).collect()
    if repeated:
        keys = ", ".join(f"{r.vehicle_id}@{r.operational_date}" for r in repeated)
        raise RepeatedKeyError(f"batch holds a vehicle-day under two companies: {keys}")


def touched_dates_of(batch_daily: DataFrame) -> list:
    """Operational dates of the batch; raises :class:`RepeatedKeyError` on a repeated key.

    One aggregate per date (a few rows per batch) answers both questions.
    """
    per_date = (
        batch_daily.groupBy("vehicle_id", "operational_date")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("operational_date")
        .agg(F.max("copies").alias("copies"))
        .collect()
    )
    if any(r.copies > 1 for r in per_date):
        assert_unique_daily_keys(batch_daily)
    return sorted(r.operational_date for r in per_date)


def daily_metrics_after_upsert(stored: DataFrame, batch_daily: DataFrame, now: datetime) -> DataFrame:
    """Stored daily metrics with each batch vehicle-day replaced; the stored company kept."""
    incoming = stored_daily_rows(batch_daily, now).withColumn("_in", F.lit(True))
    # Stored copies of one key are exact copies; keep one.
    s = stored.dropDuplicates().alias("s")
    b = incoming.alias("b")
    joined = s.join(
        b,
        (F.col("s.vehicle_id") == F.col("b.vehicle_id"))
        & (F.col("s.operational_date") == F.col("b.operational_date")),
        "full_outer",
    )
    present = F.col("b._in").isNotNull()
    was_stored = F.col("s.vehicle_id").isNotNull()
    cols = []
    for field in DAILY_METRICS_SCHEMA.fields:
        c = field.name
        if c in ("vehicle_id", "operational_date"):
            value = F.coalesce(F.col(f"b.{c}"), F.col(f"s.{c}"))
        elif c == "company_id":
            value = F.when(was_stored, F.col("s.company_id")).otherwise(F.col("b.company_id"))
        else:
            value = F.when(present, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}"))
        cols.append(value.cast(field.dataType).alias(c))
    return joined.select(*cols)
