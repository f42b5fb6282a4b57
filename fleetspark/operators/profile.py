"""Profiling and anomaly listings on raw, unvalidated rows.

These answer "what does the delivered data look like" before any rule is applied, so they
differ on purpose from the validation rules: for example negative speeds count as out of
range here, and invalid coordinates do not exempt a row from the speed check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.timecols import seconds_between
from fleetspark.operators.ranking import nearest_rank_quantiles
from fleetspark.operators.sequence import with_previous
from fleetspark.operators.validation import DUPLICATE_KEY
from fleetspark.schemas import NUMERIC_MEASURES


def raw_preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in input order (a top-k on ``source_row``)."""
    return raw.orderBy("source_row").limit(n)


def raw_shape(raw: DataFrame) -> DataFrame:
    """Rows and columns of a frame, as one row."""
    return raw.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(raw.columns)).cast("int").alias("column_count")
    )


def raw_null_counts(raw: DataFrame) -> DataFrame:
    """Nulls per column, one global aggregate unpivoted to (column_name, null_count)."""
    counts = raw.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns]
    )
    return counts.unpivot([], list(raw.columns), "column_name", "null_count")


def numeric_profile(raw: DataFrame, columns: Sequence[str] = NUMERIC_MEASURES) -> DataFrame:
    """Count, nulls, mean, sample std, extremes and exact nearest-rank quartiles.

    Quartiles take the value at 0-based position round((n - 1) q) of the sorted non-null
    values. Ranks come from a range-partitioned sort (see :mod:`fleetspark.operators.ranking`),
    so no column's values are gathered in one task.
    """
    longs = raw.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                    for c in columns
                ]
            )
        ).alias("m")
    ).select("m.column_name", "m.v")
    stats = longs.groupBy("column_name").agg(
        F.count("v").alias("value_count"),
        F.count_if(F.col("v").isNull()).alias("null_count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    picked = nearest_rank_quantiles(
        longs, "column_name", "v", {"q25": 0.25, "median": 0.5, "q75": 0.75}
    )
    return stats.join(picked, "column_name", "left").select(
        "column_name", "value_count", "null_count", "mean", "std", "min", "q25", "median", "q75", "max"
    )


def numeric_profile_approx(
    raw: DataFrame, columns: Sequence[str] = NUMERIC_MEASURES, accuracy: int = 10_000
) -> DataFrame:
    """As :func:`numeric_profile` with ``percentile_approx`` quartiles in one aggregate.

    The quantile sketch is fixed-size per column (relative rank error 1/accuracy), so the
    whole profile is a single pass with partial aggregation.
    """
    longs = raw.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                    for c in columns
                ]
            )
        ).alias("m")
    ).select("m.column_name", "m.v")
    return (
        longs.groupBy("column_name")
        .agg(
            F.count("v").alias("value_count"),
            F.count_if(F.col("v").isNull()).alias("null_count"),
            F.avg("v").alias("mean"),
            F.stddev_samp("v").alias("std"),
            F.min("v").alias("min"),
            F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q"),
            F.max("v").alias("max"),
        )
        .select(
            "column_name", "value_count", "null_count", "mean", "std", "min",
            F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"),
            "max",
        )
    )


def duplicate_event_rows(raw: DataFrame, key: Sequence[str] = DUPLICATE_KEY) -> DataFrame:
    """Every raw row whose event key occurs two or more times, the first copy included.

    Key counts are a partial aggregate; only repeated keys join back (null-safe).
    """
    repeated = (
        raw.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*[F.col(c).alias(f"_k_{c}") for c in key])
    )
    cond = None
    for c in key:
        part = raw[c].eqNullSafe(repeated[f"_k_{c}"])
        cond = part if cond is None else cond & part
    return raw.join(repeated, cond, "left_semi")


def future_event_rows(raw: DataFrame) -> DataFrame:
    """Rows whose event time is later than their receipt time."""
    return raw.where(F.col("event_time") > F.col("received_at"))


def invalid_coordinate_rows(raw: DataFrame) -> DataFrame:
    """Rows with latitude outside [-90, 90] or longitude outside [-180, 180]."""
    return raw.where(
        (F.col("latitude") < -90)
        | (F.col("latitude") > 90)
        | (F.col("longitude") < -180)
        | (F.col("longitude") > 180)
    )


def out_of_range_speed_rows(raw: DataFrame, lo: float = 0.0, hi: float = 150.0) -> DataFrame:
    """Rows with a speed below ``lo`` or above ``hi``."""
    return raw.where((F.col("speed") < lo) | (F.col("speed") > hi))


def late_event_rows(raw: DataFrame, minutes: int = 5) -> DataFrame:
    """Rows delivered over ``minutes`` after they happened, longest delay first."""
    delay = seconds_between(F.col("event_time"), F.col("received_at"))
    return (
        raw.withColumn("delay_seconds", delay)
        .where(F.col("delay_seconds") > minutes * 60)
        .orderBy(F.desc("delay_seconds"))
    )


def weak_coverage_zones(raw: DataFrame, minutes: int = 5, digits: int = 3) -> DataFrame:
    """Late raw rows per rounded position (null positions kept), busiest first."""
    delay = seconds_between(F.col("event_time"), F.col("received_at"))
    late = raw.select("latitude", "longitude", delay.alias("delay_seconds")).where(
        F.col("delay_seconds") > minutes * 60
    )
    return (
        late.groupBy(
            F.round("latitude", digits).alias("zone_lat"),
            F.round("longitude", digits).alias("zone_lon"),
        )
        .agg(
            F.count(F.lit(1)).alias("total_delayed_events"),
            F.avg("delay_seconds").alias("average_delay_seconds"),
        )
        .orderBy(
            F.desc("total_delayed_events"),
            F.col("zone_lat").asc_nulls_first(),
            F.col("zone_lon").asc_nulls_first(),
        )
    )


def driver_changes_raw(raw: DataFrame) -> DataFrame:
    """Raw vehicle-days with more than one driver, a missing driver counting as one.

    Distinct (vehicle, day, driver) triples come first (partial aggregate), so the list
    per group holds distinct drivers only; nulls are kept as a value and listed last.
    """
    triples = raw.select(
        "vehicle_id", F.to_date("event_time").alias("event_date"), "driver_id"
    ).distinct()
    return (
        triples.groupBy("vehicle_id", "event_date")
        .agg(
            F.count(F.lit(1)).alias("unique_drivers"),
            F.array_sort(F.collect_list(F.struct(F.col("driver_id").isNull().alias("n"), F.col("driver_id").alias("d")))).alias(
                "_drivers"
            ),
        )
        .where(F.col("unique_drivers") > 1)
        .select(
            "vehicle_id",
            "event_date",
            "unique_drivers",
            F.transform("_drivers", lambda s: s["d"]).alias("drivers_list"),
        )
        .orderBy(F.col("event_date").asc_nulls_first(), F.col("vehicle_id").asc_nulls_first())
    )


def odometer_reset_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose odometer fell below the vehicle's previous reading.

    Previous reading per vehicle (null vehicles as one group) in (event_time, source_row)
    order with null times first.
    """
    columns = raw.columns
    prev = with_previous(
        raw,
        key="vehicle_id",
        order=("event_time", "source_row"),
        values=("odometer_km",),
        prefix="previous_",
    )
    return prev.where(F.col("odometer_km") < F.col("previous_odometer_km")).select(
        *columns,
        F.col("previous_odometer_km").alias("previous_odometer"),
        (F.col("previous_odometer_km") - F.col("odometer_km")).alias("odometer_drop"),
    )


# Reference SQL (DuckDB dialect) for the raw profiling listings, over a view
# ``telemetry_raw``. Rounding of doubles goes through exact decimals so ties round half-up
# on the written digits, as Spark's ``round`` does.
RAW_PREVIEW_SQL = "SELECT * FROM telemetry_raw ORDER BY source_row LIMIT 5"

RAW_SHAPE_SQL = """
SELECT count(*)::BIGINT AS row_count,
       (SELECT count(*) FROM (DESCRIBE telemetry_raw))::INTEGER AS column_count
FROM telemetry_raw
"""


def _null_counts_sql(columns: Sequence[str]) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count "
        "FROM telemetry_raw"
        for c in columns
    ]
    return "\nUNION ALL ".join(parts)


RAW_NULL_COUNTS_SQL = _null_counts_sql(
    (
        "tracking_id", "vehicle_id", "company_id", "route_id", "driver_id", "event_time",
        "received_at", "latitude", "longitude", "speed", "fuel_level", "battery_level",
        "odometer_km", "passenger_count", "event_type", "ingest_file", "source_row",
    )
)

NUMERIC_PROFILE_SQL = """
WITH longs AS (
  SELECT 'speed' AS column_name, speed AS v FROM telemetry_raw
  UNION ALL SELECT 'fuel_level', fuel_level FROM telemetry_raw
  UNION ALL SELECT 'battery_level', battery_level FROM telemetry_raw
  UNION ALL SELECT 'odometer_km', odometer_km FROM telemetry_raw
),
s AS (
  SELECT column_name, count(v)::BIGINT AS value_count,
         count(*) FILTER (WHERE v IS NULL)::BIGINT AS null_count,
         avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, max(v) AS max,
         list_sort(list(v) FILTER (WHERE v IS NOT NULL)) AS vs
  FROM longs GROUP BY column_name
)
SELECT column_name, value_count, null_count, mean, std, min,
       vs[CAST(round((value_count - 1) * 0.25) AS BIGINT) + 1] AS q25,
       vs[CAST(round((value_count - 1) * 0.5) AS BIGINT) + 1] AS median,
       vs[CAST(round((value_count - 1) * 0.75) AS BIGINT) + 1] AS q75,
       max
FROM s
"""

DUPLICATE_EVENT_ROWS_SQL = """
SELECT * FROM telemetry_raw
QUALIFY count(*) OVER (PARTITION BY tracking_id, vehicle_id, event_time, event_type) > 1
"""

FUTURE_EVENT_ROWS_SQL = "SELECT * FROM telemetry_raw WHERE event_time > received_at"

INVALID_COORDINATE_ROWS_SQL = """
SELECT * FROM telemetry_raw
WHERE latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180
"""

OUT_OF_RANGE_SPEED_ROWS_SQL = "SELECT * FROM telemetry_raw WHERE speed < 0 OR speed > 150"

LATE_EVENT_ROWS_SQL = """
SELECT *, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM telemetry_raw
WHERE epoch_us(received_at) - epoch_us(event_time) > 300000000
ORDER BY delay_seconds DESC
"""

WEAK_COVERAGE_ZONES_SQL = """
SELECT round(latitude::DECIMAL(38, 12), 3)::DOUBLE AS zone_lat,
       round(longitude::DECIMAL(38, 12), 3)::DOUBLE AS zone_lon,
       count(*)::BIGINT AS total_delayed_events,
       avg((epoch_us(received_at) - epoch_us(event_time)) / 1e6) AS average_delay_seconds
FROM telemetry_raw
WHERE epoch_us(received_at) - epoch_us(event_time) > 300000000
GROUP BY 1, 2
ORDER BY total_delayed_events DESC, zone_lat NULLS FIRST, zone_lon NULLS FIRST
"""

DRIVER_CHANGES_RAW_SQL = """
SELECT vehicle_id, CAST(event_time AS DATE) AS event_date,
       (count(DISTINCT driver_id) + max(CASE WHEN driver_id IS NULL THEN 1 ELSE 0 END))::BIGINT
         AS unique_drivers,
       list_concat(
         coalesce(list_sort(list(DISTINCT driver_id) FILTER (WHERE driver_id IS NOT NULL)), []),
         CASE WHEN bool_or(driver_id IS NULL) THEN [NULL::VARCHAR] ELSE [] END
       ) AS drivers_list
FROM telemetry_raw
GROUP BY 1, 2
HAVING count(DISTINCT driver_id) + max(CASE WHEN driver_id IS NULL THEN 1 ELSE 0 END) > 1
ORDER BY event_date NULLS FIRST, vehicle_id NULLS FIRST
"""

ODOMETER_RESET_ROWS_SQL = """
SELECT * EXCLUDE (prev), prev AS previous_odometer, prev - odometer_km AS odometer_drop
FROM (
  SELECT *, lag(odometer_km) OVER (
    PARTITION BY vehicle_id ORDER BY event_time ASC NULLS FIRST, source_row) AS prev
  FROM telemetry_raw
) t
WHERE odometer_km < prev
"""


def stored_history_profile(history: DataFrame) -> DataFrame:
    """Numeric profile of stored history: speed, fuel, battery, odometer, stored distance and
    time gap, plus ``zero_position`` (1 when a stored position is exactly (0, 0), a glitch
    that validation lets through; its mean is the share of such rows)."""
    columns = ("speed", "fuel_level", "battery_level", "odometer_km", "distance_diff_km", "time_diff_seconds")
    as_doubles = history.select(
        *[F.col(c).cast("double").alias(c) for c in columns],
        ((F.col("latitude") == 0) & (F.col("longitude") == 0)).cast("double").alias("zero_position"),
    )
    return numeric_profile(as_doubles, (*columns, "zero_position"))


STORED_HISTORY_PROFILE_SQL = """
WITH longs AS (
  SELECT 'speed' AS column_name, speed::DOUBLE AS v FROM history_store
  UNION ALL SELECT 'fuel_level', fuel_level::DOUBLE FROM history_store
  UNION ALL SELECT 'battery_level', battery_level::DOUBLE FROM history_store
  UNION ALL SELECT 'odometer_km', odometer_km::DOUBLE FROM history_store
  UNION ALL SELECT 'distance_diff_km', distance_diff_km::DOUBLE FROM history_store
  UNION ALL SELECT 'time_diff_seconds', time_diff_seconds::DOUBLE FROM history_store
  UNION ALL SELECT 'zero_position', CASE WHEN latitude = 0 AND longitude = 0 THEN 1.0 ELSE 0.0 END FROM history_store
),
s AS (
  SELECT column_name, count(v)::BIGINT AS value_count,
         count(*) FILTER (WHERE v IS NULL)::BIGINT AS null_count,
         avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, max(v) AS max,
         list_sort(list(v) FILTER (WHERE v IS NOT NULL)) AS vs
  FROM longs GROUP BY column_name
)
SELECT column_name, value_count, null_count, mean, std, min,
       vs[CAST(round((value_count - 1) * 0.25) AS BIGINT) + 1] AS q25,
       vs[CAST(round((value_count - 1) * 0.5) AS BIGINT) + 1] AS median,
       vs[CAST(round((value_count - 1) * 0.75) AS BIGINT) + 1] AS q75,
       max
FROM s
"""


def column_types(df: DataFrame) -> DataFrame:
    """(column_name, data_type) of a frame, as read or as inferred, in column order."""
    rows = [(name, dtype) for name, dtype in df.dtypes]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string")
