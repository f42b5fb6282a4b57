"""Stored types and stored rules.

Before a load writes anything, every accepted row is checked against the history table's
rules: NOT NULL columns, tracking ids in UUID form, text no longer than its column, and
numbers that fit their decimal type after rounding half-up. The checks are one global
aggregate of ``count_if`` per (column, rule), computed in a single pass.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.numeric import to_stored_decimal
from fleetspark.schemas import (
    HISTORY_MAX_LENGTH,
    HISTORY_NOT_NULL,
    RAW_COLUMNS,
    STORED_DECIMALS,
)

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Raw numeric columns that are stored as decimals.
RAW_DECIMAL_COLUMNS: tuple[str, ...] = (
    "latitude",
    "longitude",
    "speed",
    "fuel_level",
    "battery_level",
    "odometer_km",
)


class StoredRuleViolation(ValueError):
    """Raised when rows of a batch would break a rule of a stored table."""


def _overflows(col: str) -> Column:
    precision, scale = STORED_DECIMALS[col]
    return F.col(col).isNotNull() & F.col(col).try_cast(f"decimal({precision},{scale})").isNull()


def violation_checks(columns: list[str]) -> list[tuple[str, str, Column]]:
    """(column, rule, predicate) for each stored history rule applicable to ``columns``."""
    checks: list[tuple[str, str, Column]] = []
    for c in HISTORY_NOT_NULL:
        if c in columns:
            checks.append((c, "not_null", F.col(c).isNull()))
    if "tracking_id" in columns:
        checks.append(
            ("tracking_id", "uuid", F.col("tracking_id").isNotNull() & ~F.col("tracking_id").rlike(UUID_PATTERN))
        )
    for c, n in HISTORY_MAX_LENGTH.items():
        if c in columns:
            checks.append((c, "max_length", F.coalesce(F.char_length(c) > n, F.lit(False))))
    for c in RAW_DECIMAL_COLUMNS + ("distance_diff_km",):
        if c in columns:
            checks.append((c, "overflow", _overflows(c)))
    return checks


def store_constraint_violations(rows: DataFrame) -> DataFrame:
    """(column_name, rule, violations) for every stored rule broken by at least one row."""
    checks = violation_checks(rows.columns)
    counts = rows.agg(
        *[F.count_if(pred).alias(f"{c}|{rule}") for c, rule, pred in checks]
    )
    longs = counts.unpivot([], [f"{c}|{rule}" for c, rule, _ in checks], "_check", "violations")
    return longs.where(F.col("violations") > 0).select(
        F.split("_check", r"\|")[0].alias("column_name"),
        F.split("_check", r"\|")[1].alias("rule"),
        F.col("violations").cast("bigint"),
    )


def assert_no_violations(rows: DataFrame, what: str) -> None:
    """Raise :class:`StoredRuleViolation` when any row breaks a stored rule."""
    found = store_constraint_violations(rows).collect()
    if found:
        detail = ", ".join(f"{r.column_name}:{r.rule}={r.violations}" for r in found)
        raise StoredRuleViolation(f"{what} would break stored rules: {detail}")


def to_history_rows(enriched: DataFrame, now: datetime) -> DataFrame:
    """Enriched events in stored history types, with load time and event date."""
    return enriched.select(
        "tracking_id",
        "vehicle_id",
        "company_id",
        "route_id",
        "driver_id",
        "event_time",
        "received_at",
        *[to_stored_decimal(F.col(c), c).alias(c) for c in RAW_DECIMAL_COLUMNS],
        F.col("passenger_count").cast("int"),
        "event_type",
        to_stored_decimal(F.col("distance_diff_km"), "distance_diff_km").alias("distance_diff_km"),
        F.col("time_diff_seconds").cast("int"),
        F.col("is_odometer_reset"),
        F.lit(now).cast("timestamp_ntz").alias("processed_at"),
        F.to_date("event_time").alias("event_date"),
    )


def to_quarantine_rows(quarantine: DataFrame, now: datetime) -> DataFrame:
    """Quarantine rows with the raw values as text, the reason and the load time."""
    return quarantine.select(
        *[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS],
        F.col("error_reason"),
        F.lit(now).cast("timestamp_ntz").alias("quarantined_at"),
    )
