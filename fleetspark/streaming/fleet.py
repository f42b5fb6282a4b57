"""Continuous fleet state: each vehicle's latest accepted event and its alarms.

The sink keeps the latest accepted event of every vehicle, the events of every micro-batch
(only the columns the state needs) and the running quarantine (see
:mod:`fleetspark.streaming.quarantine`). A micro-batch is compared with the latest events. Earlier
events are read again only for vehicles whose latest event was just quarantined (a duplicate
can arrive hours after the original became the state). A late event older than the state does
not replace it, because the latest event is chosen by (event_time, source_row), not by arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators.movement import fleet_state_batch, latest_per_vehicle
from fleetspark.operators.validation import remove_quarantined
from fleetspark.streaming.epochs import EPOCH, read_epochs, write_epoch
from fleetspark.streaming.quarantine import QuarantineState

STATE_COLUMNS = (
    "vehicle_id", "tracking_id", "event_time", "source_row", "latitude", "longitude",
    "speed", "driver_id", "fuel_level", "odometer_km",
)


class FleetStateStream:
    """foreachBatch processor maintaining fleet state under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.quarantine = QuarantineState(spark, f"{self.root}/quarantine")
        self.events = f"{self.root}/events"
        self.latest = f"{self.root}/latest"

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        rejected = self.quarantine.process(batch, epoch)
        events = batch.select(*STATE_COLUMNS)
        write_epoch(events, self.events, epoch)
        ids = self.quarantine.written().where(F.col(EPOCH) <= epoch).select("tracking_id")
        previous = self._latest(before=epoch)
        if previous is None:
            latest = remove_quarantined(events, ids, sifted=True)
        else:
            # Few rows, one per vehicle; null ids equal each other.
            stands = remove_quarantined(previous, rejected)
            lost = previous.select("vehicle_id").join(stands, "vehicle_id", "left_anti")
            earlier = read_epochs(self.spark, self.events, before=epoch).select(*STATE_COLUMNS).join(lost, "vehicle_id", "left_semi")
            latest = remove_quarantined(events, ids, sifted=True).unionByName(remove_quarantined(earlier, ids)).unionByName(stands)
        write_epoch(latest_per_vehicle(latest), self.latest, epoch)
        batch.unpersist()

    def _latest(self, before: int | None = None) -> DataFrame | None:
        """The latest accepted event of each vehicle after the last micro-batch (before ``before``)."""
        kept = read_epochs(self.spark, self.latest, before)
        if kept is None:
            return None
        return kept.where(F.col(EPOCH) == kept.agg(F.max(EPOCH)).first()[0]).select(*STATE_COLUMNS)

    def current(self) -> DataFrame:
        latest = self._latest()
        if latest is None:
            raise ValueError("no micro-batch has been processed yet")
        return fleet_state_batch(latest)
