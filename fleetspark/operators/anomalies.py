"""Fuel and odometer analytics on a vehicle's consecutive events.

* Fuel drops while stopped: a sudden loss of fuel between two events at speed 0 is the
  classic sign of fuel theft.
* Robust drop scores: each fuel change scored against the vehicle's own median and median
  absolute deviation, so a vehicle with noisy sensors does not drown the others.
* Burn rate: each vehicle's fuel use per kilometre from its daily figures (least squares).
* Odometer against GPS: per vehicle-day, the odometer advance next to the GPS distance.
* An anomaly model (k-means in standardised feature space, trained on stored history) that
  flags unusual fuel changes of stopped vehicles in a new batch.

Consecutive events come from the bucketed previous-row operator, so a busy vehicle never
lands in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.timecols import micros_between
from fleetspark.operators.movement import EVENT_ORDER
from fleetspark.operators.ranking import exact_medians
from fleetspark.operators.sequence import with_previous
from fleetspark.session import ensure_checkpoint_dir

MIN_DROP_PCT = 5.0
MAD_SCALE = 1.4826


def fuel_pairs(accepted: DataFrame) -> DataFrame:
    """Each accepted row next to the vehicle's previous accepted row (speed, fuel, time)."""
    return with_previous(
        accepted,
        key="vehicle_id",
        order=EVENT_ORDER,
        values=("speed", "fuel_level", "event_time"),
        prefix="previous_",
    )


def fuel_drop_while_stopped(accepted: DataFrame, min_drop: float = MIN_DROP_PCT) -> DataFrame:
    """Pairs of consecutive stopped events whose fuel fell by at least ``min_drop`` points."""
    pairs = fuel_pairs(accepted)
    drop = F.col("previous_fuel_level") - F.col("fuel_level")
    return pairs.where(
        (F.col("previous_speed") == 0)
        & (F.col("speed") == 0)
        & F.col("previous_fuel_level").isNotNull()
        & F.col("fuel_level").isNotNull()
        & (drop >= min_drop)
    ).select(
        "vehicle_id",
        "tracking_id",
        "source_row",
        "event_time",
        F.col("previous_fuel_level"),
        "fuel_level",
        drop.alias("fuel_drop"),
        (micros_between(F.col("previous_event_time"), F.col("event_time")) / 60_000_000.0).alias(
            "minutes_since_previous"
        ),
    )


def fuel_drop_robust_scores(accepted: DataFrame) -> DataFrame:
    """Every fuel change scored as (drop - median) / (1.4826 MAD) within its vehicle.

    The pairs (three narrow columns) feed both median passes several times, so they are
    checkpointed once into the shared checkpoint folder instead of being recomputed.
    """
    ensure_checkpoint_dir(accepted.sparkSession)
    pairs = (
        fuel_pairs(accepted)
        .where(F.col("previous_fuel_level").isNotNull() & F.col("fuel_level").isNotNull())
        .select(
            "vehicle_id",
            "source_row",
            (F.col("previous_fuel_level") - F.col("fuel_level")).alias("fuel_drop"),
        )
        .checkpoint()
    )
    medians = exact_medians(pairs, "vehicle_id", "fuel_drop").withColumnRenamed("median", "_m")
    centred = pairs.join(medians, "vehicle_id").withColumn(
        "_dev", F.abs(F.col("fuel_drop") - F.col("_m"))
    )
    mads = exact_medians(centred, "vehicle_id", "_dev").withColumnRenamed("median", "_mad")
    scored = centred.join(mads, "vehicle_id")
    return scored.select(
        "vehicle_id",
        "source_row",
        "fuel_drop",
        F.when(F.col("_mad") != 0, (F.col("fuel_drop") - F.col("_m")) / (MAD_SCALE * F.col("_mad"))).alias(
            "robust_score"
        ),
    )


def fuel_burn_rate_fit(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Least-squares fuel use (pct points) against distance (km) per vehicle.

    Built-in regression aggregates (``regr_slope``, ``regr_intercept``, ``regr_r2``) run as
    one partial aggregate per vehicle.
    """
    usable = daily.where(F.col("estimated_fuel_consumption_pct").isNotNull())
    y = F.col("estimated_fuel_consumption_pct")
    x = F.col("total_distance_km")
    fits = usable.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("days_used"),
        F.count_distinct(x).alias("_distinct_x"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope_pct_per_km"),
        F.regr_r2(y, x).alias("_r2"),
        F.var_pop(y).alias("_var_y"),
    )
    return fits.where((F.col("days_used") >= min_days) & (F.col("_distinct_x") >= 2)).select(
        "vehicle_id",
        "days_used",
        "intercept",
        "slope_pct_per_km",
        F.when(F.col("_var_y") > 0, F.col("_r2")).alias("r_squared"),
    )


def odometer_gps_divergence(enriched: DataFrame) -> DataFrame:
    """Per vehicle-day: events, GPS distance, odometer advance and reset count."""
    order = F.struct(F.col("event_time"), F.col("source_row"))
    return enriched.groupBy("vehicle_id", F.to_date("event_time").alias("operational_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("distance_diff_km").alias("gps_distance_km"),
        (F.max_by("odometer_km", order) - F.min_by("odometer_km", order)).alias("odometer_delta_km"),
        F.count_if("is_odometer_reset").alias("reset_count"),
    )


# Anomaly model for fuel extraction while stopped.
FEATURES = ("fuel_drop", "speed", "distance_km")


def event_features(events: DataFrame, distance_col: str = "distance_diff_km") -> DataFrame:
    """Per event: fuel drop since the vehicle's previous event, speed and distance moved.

    Works on batch events (ordered by event time, then input row) and on stored history,
    which has no input row and is ordered by event time, then tracking id.
    """
    if "source_row" in events.columns:
        order = EVENT_ORDER
        row = F.col("source_row")
    else:
        order = ("event_time", "tracking_id")
        row = F.lit(None).cast("bigint")
    pairs = with_previous(
        events.select(
            "vehicle_id", "tracking_id", row.alias("source_row"), "event_time",
            F.col("speed").cast("double").alias("speed"),
            F.col("fuel_level").cast("double").alias("fuel_level"),
            F.col(distance_col).cast("double").alias("distance_km"),
        ),
        key="vehicle_id",
        order=order,
        values=("speed", "fuel_level"),
        prefix="previous_",
    )
    return pairs.where(F.col("fuel_level").isNotNull() & F.col("previous_fuel_level").isNotNull()).select(
        "vehicle_id",
        "tracking_id",
        "source_row",
        "event_time",
        (F.col("previous_fuel_level") - F.col("fuel_level")).cast("double").alias("fuel_drop"),
        F.coalesce(F.col("speed").cast("double"), F.lit(0.0)).alias("speed"),
        F.coalesce(F.col("distance_km"), F.lit(0.0)).alias("distance_km"),
        ((F.col("speed") == 0) & (F.col("previous_speed") == 0)).alias("stopped"),
    )


@dataclass
class FuelAnomalyModel:
    """A fitted scaling + k-means pipeline and the distance that marks an anomaly."""

    pipeline: PipelineModel
    threshold: float

    def score(self, features: DataFrame) -> DataFrame:
        scored = self.pipeline.transform(features)
        centers = [c.tolist() for c in self.pipeline.stages[-1].clusterCenters()]
        centre = F.element_at(
            F.array(*[F.array(*[F.lit(v) for v in c]) for c in centers]), F.col("prediction") + 1
        )
        point = vector_to_array("scaled")
        distance = F.sqrt(
            F.aggregate(
                F.zip_with(point, centre, lambda a, b: (a - b) * (a - b)),
                F.lit(0.0),
                lambda acc, v: acc + v,
            )
        )
        return scored.withColumn("anomaly_score", distance).drop("features", "scaled", "prediction")


def train_fuel_anomaly_model(
    history_features: DataFrame, k: int = 8, quantile: float = 0.995, seed: int = 7
) -> FuelAnomalyModel:
    """Fit standardisation and k-means on historical events; the anomaly threshold is the
    ``quantile`` of training distances to the nearest centre (approximate quantile)."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
            KMeans(featuresCol="scaled", k=k, seed=seed),
        ]
    ).fit(history_features)
    partial = FuelAnomalyModel(pipeline, threshold=float("inf"))
    threshold = (
        partial.score(history_features)
        .agg(F.percentile_approx("anomaly_score", quantile, 10_000))
        .first()[0]
    )
    return FuelAnomalyModel(pipeline, float(threshold))


def flag_fuel_theft(model: FuelAnomalyModel, batch_features: DataFrame) -> DataFrame:
    """Batch events of stopped vehicles that lost fuel and score beyond the threshold."""
    scored = model.score(batch_features)
    return scored.withColumn(
        "is_suspected_theft",
        F.col("stopped") & (F.col("fuel_drop") > 0) & (F.col("anomaly_score") > F.lit(model.threshold)),
    ).select(
        "vehicle_id", "tracking_id", "source_row", "event_time", *FEATURES,
        "anomaly_score", "is_suspected_theft",
    )


# Reference SQL (DuckDB dialect) over an ``accepted`` / ``enriched`` CTE of the batch.
FUEL_PAIRS_CTE = """,
pairs AS (
  SELECT *,
    lag(speed) OVER w AS previous_speed, lag(fuel_level) OVER w AS previous_fuel_level,
    lag(event_time) OVER w AS previous_event_time
  FROM accepted
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, source_row)
)
"""

FUEL_DROP_WHILE_STOPPED_SELECT = """
SELECT vehicle_id, tracking_id, source_row, event_time, previous_fuel_level, fuel_level,
  previous_fuel_level - fuel_level AS fuel_drop,
  (epoch_us(event_time) - epoch_us(previous_event_time)) / 60000000.0 AS minutes_since_previous
FROM pairs
WHERE previous_speed = 0 AND speed = 0 AND previous_fuel_level IS NOT NULL
  AND fuel_level IS NOT NULL AND previous_fuel_level - fuel_level >= 5.0
"""

FUEL_DROP_ROBUST_SCORES_SELECT = """,
drops AS (
  SELECT vehicle_id, source_row, previous_fuel_level - fuel_level AS fuel_drop FROM pairs
  WHERE previous_fuel_level IS NOT NULL AND fuel_level IS NOT NULL
),
m AS (SELECT vehicle_id, median(fuel_drop) AS m FROM drops GROUP BY vehicle_id),
mad AS (
  SELECT d.vehicle_id, median(abs(d.fuel_drop - m.m)) AS mad
  FROM drops d JOIN m USING (vehicle_id) GROUP BY d.vehicle_id
)
SELECT d.vehicle_id, d.source_row, d.fuel_drop,
  CASE WHEN mad.mad <> 0 THEN (d.fuel_drop - m.m) / (1.4826 * mad.mad) END AS robust_score
FROM drops d JOIN m USING (vehicle_id) JOIN mad USING (vehicle_id)
"""

FUEL_BURN_RATE_FIT_SELECT = """
SELECT vehicle_id, count(*)::BIGINT AS days_used,
  regr_intercept(estimated_fuel_consumption_pct, total_distance_km) AS intercept,
  regr_slope(estimated_fuel_consumption_pct, total_distance_km) AS slope_pct_per_km,
  CASE WHEN var_pop(estimated_fuel_consumption_pct) > 0
       THEN regr_r2(estimated_fuel_consumption_pct, total_distance_km) END AS r_squared
FROM daily WHERE estimated_fuel_consumption_pct IS NOT NULL
GROUP BY vehicle_id
HAVING count(*) >= 3 AND count(DISTINCT total_distance_km) >= 2
"""

ODOMETER_GPS_DIVERGENCE_SELECT = """
SELECT vehicle_id, CAST(event_time AS DATE) AS operational_date, count(*)::BIGINT AS events,
  sum(distance_diff_km) AS gps_distance_km,
  arg_max_null(odometer_km, (event_time, source_row)) - arg_min_null(odometer_km, (event_time, source_row))
    AS odometer_delta_km,
  count(*) FILTER (WHERE is_odometer_reset)::BIGINT AS reset_count
FROM enriched GROUP BY 1, 2
"""
