"""Shared fixtures: one local Spark session and the data folders named by TEST_DATA_DIR."""

from __future__ import annotations

import os

import duckdb
import pytest

from fleetspark.session import build_session

TABLES = (
    "telemetry_raw",
    "feed_lines",
    "history_store",
    "quarantine_store",
    "fleet_state_store",
    "daily_metrics_store",
)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder_of(data_root: str, name: str) -> str:
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"data folder {name} is absent")
    return path


@pytest.fixture(scope="session")
def small_folder(data_root) -> str:
    return folder_of(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_folder(data_root) -> str:
    return folder_of(data_root, "sf0.01")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
