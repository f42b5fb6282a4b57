"""Batch aggregates: daily operational metrics, reason counts and run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.movement import OVERSPEED_KMH
from fleetspark.operators.validation import split_batch



def daily_metrics_batch(enriched: DataFrame, overspeed_kmh: float = OVERSPEED_KMH) -> DataFrame:
    """Per (vehicle, operational date, company): distance, mean and top speed, fuel used.

    All measures are decomposable aggregates (sum, avg, max, min_by/max_by, count_if), so
    they combine map-side before the shuffle. The mean is taken over exact decimals and
    rounded half-up; fuel used is the day's first reading minus its last, null when either
    is null, negative after refuelling. A vehicle-day under two companies gives two rows.
    """
    order = F.struct(F.col("event_time"), F.col("source_row"))
    daily = enriched.groupBy(
        F.to_date("event_time").alias("operational_date"), "vehicle_id", "company_id"
    ).agg(
        F.sum("distance_diff_km").alias("_dist"),
        F.avg(F.col("speed").cast("decimal(18,6)")).alias("_avg"),
        F.max("speed").alias("_max"),
        (F.min_by("fuel_level", order) - F.max_by("fuel_level", order)).alias("_fuel"),
        F.count_if(F.col("speed") > overspeed_kmh).alias("overspeed_events_count"),
    )
    return daily.select(
        "vehicle_id",
        "company_id",
        "operational_date",
        F.round("_dist", 2).alias("total_distance_km"),
        F.round("_avg", 2).cast("double").alias("avg_speed_kmh"),
        F.round("_max", 2).alias("max_speed_kmh"),
        F.round("_fuel", 2).alias("estimated_fuel_consumption_pct"),
        F.col("overspeed_events_count").cast("bigint"),
    )


def error_distribution(quarantine: DataFrame) -> DataFrame:
    """Quarantined tracking ids per rejection reason."""
    return quarantine.groupBy("error_reason").agg(F.count(F.lit(1)).alias("rejected_ids"))


def run_summary_of(raw: DataFrame, quarantine: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row: raw rows, accepted rows and distinct rejected ids.

    The three inputs are tagged and unioned, then counted in one global aggregate, which
    each task pre-aggregates before the single-row merge.
    """
    tagged = (
        raw.select(F.lit(0).alias("_src"))
        .unionAll(accepted.select(F.lit(1).alias("_src")))
        .unionAll(quarantine.select(F.lit(2).alias("_src")))
    )
    return tagged.agg(
        F.count_if(F.col("_src") == 0).alias("total_records"),
        F.count_if(F.col("_src") == 1).alias("accepted_records"),
        F.count_if(F.col("_src") == 2).alias("rejected_records"),
    )


def run_summary(raw: DataFrame) -> DataFrame:
    quarantine, accepted = split_batch(raw)
    return run_summary_of(raw, quarantine, accepted)


# Reference SQL (DuckDB dialect) for the per vehicle-day measures over an ``enriched`` CTE.
# The mean is rounded half-up from exact integer hundredths.
DAILY_METRICS_CTE = """,
daily AS (
  SELECT vehicle_id, company_id, CAST(event_time AS DATE) AS operational_date,
    round(sum(distance_diff_km)::DECIMAL(38, 12), 2)::DOUBLE AS total_distance_km,
    (sign(sum(round(speed * 100)::BIGINT)) * floor((2 * abs(sum(round(speed * 100)::BIGINT)) + count(speed))
       / (2e0 * count(speed))) / 1e2) AS avg_speed_kmh,
    round(max(speed)::DECIMAL(38, 12), 2)::DOUBLE AS max_speed_kmh,
    round((arg_min_null(fuel_level, (event_time, source_row))
      - arg_max_null(fuel_level, (event_time, source_row)))::DECIMAL(38, 12), 2)::DOUBLE
      AS estimated_fuel_consumption_pct,
    count(*) FILTER (WHERE speed > 80)::BIGINT AS overspeed_events_count
  FROM enriched
  GROUP BY vehicle_id, company_id, CAST(event_time AS DATE)
)
"""
