"""Continuous jobs equal their batch counterparts, across micro-batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetspark.operators import  validation
from fleetspark.plans.load import telemetry_batch_load
from fleetspark.schemas import DAILY_METRICS
from fleetspark.sources.store import TelemetryStore
from fleetspark.streaming.quarantine import QuarantineState
from fleetspark.testing import collect, diff_rows
from tests.test_load import NOW, _batch

BASE_TIME = 1_700_000_000


def _land_in_slices(df, folder, bounds):
    """Write rows with source_row in each [lo, hi) as its own file, oldest first."""
    os.makedirs(folder, exist_ok=True)
    for rank, (lo, hi) in enumerate(bounds):
        part_dir = f"{folder}-part{rank}"
        df.where((F.col("source_row") >= lo) & (F.col("source_row") < hi)).coalesce(1).write.parquet(part_dir)
        name = next(p for p in os.listdir(part_dir) if p.endswith(".parquet"))
        target = os.path.join(folder, f"slice-{rank}.parquet")
        os.replace(os.path.join(part_dir, name), target)
        os.utime(target, (BASE_TIME + rank, BASE_TIME + rank))


def _same(a, b):
    x, y = diff_rows(collect(a), collect(b))
    assert not x and not y, (x[:3], y[:3])


def test_only_events_that_occur_again_are_compared(spark, tmp_path, monkeypatch):
    raw = _batch(spark)
    compared = []

    def first_copies(rows, key):
        compared.append(sorted(r.source_row for r in rows.select("source_row").collect()))
        return validation._with_first_copy(rows, key)

    monkeypatch.setattr("fleetspark.streaming.quarantine._with_first_copy", first_copies)
    state = QuarantineState(spark, str(tmp_path / "state"))
    # Rows 7 and 8 are copies of one event.
    for epoch, rows in enumerate((raw.where("source_row < 8"), raw.where("source_row >= 8"))):
        state.process(rows, epoch)
    assert compared == [[], [7, 8]]
    _same(state.quarantine(), validation.quarantine_batch(raw))


def test_replaced_table_loses_dates_that_are_gone(spark, tmp_path):
    store = TelemetryStore(spark, str(tmp_path / "store"))
    telemetry_batch_load(spark, _batch(spark), store.root, NOW)
    kept = str(tmp_path / "kept")
    days = store.read(DAILY_METRICS)
    last = days.agg(F.max("operational_date")).first()[0]
    days.where(F.col("operational_date") < last).write.parquet(kept)
    store.replace_table(DAILY_METRICS, spark.read.parquet(kept))
    _same(store.read(DAILY_METRICS), spark.read.parquet(kept))
