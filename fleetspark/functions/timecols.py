"""Time differences on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds (exact; null if either side is null)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double with microsecond precision."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, the fraction dropped toward zero."""
    return F.timestamp_diff("SECOND", start, end)
