"""Reading the Parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` per table: the raw batch (``telemetry_raw``),
raw CSV lines of later deliveries (``feed_lines``) and the stored tables as they were
before a run (``history_store``, ``quarantine_store``, ``fleet_state_store``,
``daily_metrics_store``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetspark.schemas import BATCH_COLUMNS

RAW_BATCH = "telemetry_raw"
FEED_LINES = "feed_lines"
HISTORY_STORE = "history_store"
QUARANTINE_STORE = "quarantine_store"
FLEET_STATE_STORE = "fleet_state_store"
DAILY_METRICS_STORE = "daily_metrics_store"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one Parquet table of ``folder``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_raw_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The raw GPS batch with its 15 payload columns, ``ingest_file`` and ``source_row``."""
    return read_table(spark, folder, RAW_BATCH).select(*BATCH_COLUMNS)


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_LINES)
