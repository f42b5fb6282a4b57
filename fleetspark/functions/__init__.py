"""Column expressions shared by the operators: geodesy, rounding, time gaps and fixed labels.

Everything here builds plain Spark ``Column`` expressions, so it stays inside whole-stage
code generation; nothing runs in Python per row.
"""

from fleetspark.functions.geo import EARTH_RADIUS_KM, haversine_km
from fleetspark.functions.labels import (
    ALARM_LABELS,
    REASONS,
    STATE_MOVING,
    STATE_STOPPED,
)
from fleetspark.functions.numeric import as_double, round_half_up, to_stored_decimal
from fleetspark.functions.timecols import micros_between, seconds_between

__all__ = [
    "ALARM_LABELS",
    "EARTH_RADIUS_KM",
    "REASONS",
    "STATE_MOVING",
    "STATE_STOPPED",
    "as_double",
    "haversine_km",
    "micros_between",
    "round_half_up",
    "seconds_between",
    "to_stored_decimal",
]
