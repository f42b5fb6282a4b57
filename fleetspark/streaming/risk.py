"""Operational risk scores on arriving events, kept on each vehicle's current state.

The model is trained on stored history: a class-weighted logistic regression predicting
whether an event is an incident (harsh braking or a panic button) from speed, fuel and
battery levels, passengers on board, hour of day and delivery delay. Its probability is
the event's risk score. Events are scored as they arrive, with a plain column expression
of the fitted coefficients. The vehicles and their current events are those of the continuous
fleet state (see :mod:`fleetspark.streaming.fleet`), so quarantined events never count and a
late event older than the state does not replace it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.timecols import seconds_between
from fleetspark.streaming.epochs import read_epochs, write_epoch
from fleetspark.streaming.fleet import FleetStateStream

# Event types counted as incidents when training.
INCIDENT_TYPES = ("HARSH_BRK", "PANIC")


@dataclass(frozen=True)
class RiskModel:
    """A fitted logistic regression over the features of ``risk_features``."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Predicted incident probability of an event."""
        features = risk_features()
        total = F.lit(self.intercept)
        for name, weight in self.weights.items():
            total = total + features[name] * weight
        return 1.0 / (1.0 + F.exp(-total))


def risk_features() -> dict[str, Column]:
    """Numeric model inputs; missing readings become 0 (their absence is itself rare)."""
    hour = F.hour("event_time") + F.minute("event_time") / 60.0
    delay = F.greatest(F.lit(0.0), F.coalesce(seconds_between(F.col("event_time"), F.col("received_at")), F.lit(0.0)))
    readings = ("speed", "fuel_level", "battery_level", "passenger_count")
    return {name: F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in readings} | {
        "hour_sin": F.coalesce(F.sin(hour * (2 * math.pi / 24)), F.lit(0.0)),
        "hour_cos": F.coalesce(F.cos(hour * (2 * math.pi / 24)), F.lit(0.0)),
        "log_delay": F.log1p(delay),
    }


def train_risk_model(history: DataFrame, max_iter: int = 50) -> RiskModel:
    """Fit the incident model on stored history (positives weighted up to balance)."""
    features = risk_features()
    incident = F.coalesce(F.upper(F.col("event_type")).isin(*INCIDENT_TYPES), F.lit(False)).cast("double")
    labelled = history.select(*[column.alias(name) for name, column in features.items()], incident.alias("label"))
    counts = labelled.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    pos = float(counts.pos or 0.0)
    ratio = (counts.n - pos) / pos if pos else 1.0
    weighted = labelled.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(ratio)).otherwise(F.lit(1.0)))
    _, scaler, regression = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=max_iter),
        ]
    ).fit(weighted).stages
    # The weights of the scaled features, stated for the features as they are.
    weights = [float(c / s) if s else 0.0 for c, s in zip(regression.coefficients, scaler.std)]
    shift = sum(w * float(m) for w, m in zip(weights, scaler.mean))
    return RiskModel(float(regression.intercept) - shift, dict(zip(features, weights)))


class RiskStateStream:
    """foreachBatch processor keeping fleet state and the risk scores of events under ``root``."""

    EVENT = ("vehicle_id", "tracking_id", "event_time")

    def __init__(self, spark: SparkSession, root: str, model: RiskModel):
        self.spark = spark
        self.fleet = FleetStateStream(spark, f"{root.rstrip('/')}/fleet")
        self.scores = f"{root.rstrip('/')}/scores"
        self.model = model

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        self.fleet(batch, epoch)
        write_epoch(batch.select(*self.EVENT, "source_row", self.model.score().alias("risk_score")), self.scores, epoch)

    def current(self) -> DataFrame:
        """The fleet state with the ``risk_score`` of each vehicle's current event."""
        state = self.fleet.current()
        event = state.select(*[F.col(c).alias(f"_{c}") for c in self.EVENT])
        same = (F.col("vehicle_id") == F.col("_vehicle_id")) & (F.col("event_time") == F.col("_event_time"))
        same = same & F.col("tracking_id").eqNullSafe(F.col("_tracking_id"))
        # One event per vehicle, so that few of all scores are left to be grouped.
        scores = read_epochs(self.spark, self.scores).join(event, same, "left_semi")
        scores = scores.groupBy(*[F.col(c).alias(f"_{c}") for c in self.EVENT]).agg(F.max_by("risk_score", "source_row").alias("risk_score"))
        return state.join(scores, same, "left").drop(*[f"_{c}" for c in self.EVENT])
