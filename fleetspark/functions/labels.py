"""Fixed output texts: rejection reasons, operational states and alarm labels.

These strings are part of the stored data and of report output, so they must match
exactly, including accents.
"""

from __future__ import annotations

# Rejection reasons in rule order; a lower rule number wins when a tracking id has several.
REASON_MISSING = "Missing required fields"
REASON_COORDINATES = "Invalid GPS coordinates"
REASON_SPEED = "Impossible speed (>150 km/h)"
REASON_DUPLICATE = "Duplicate event"
REASON_FUTURE = "Event time > received_at"
REASONS: tuple[str, ...] = (
    REASON_MISSING,
    REASON_COORDINATES,
    REASON_SPEED,
    REASON_DUPLICATE,
    REASON_FUTURE,
)

# Operational state of a vehicle: moving ("en ruta") or stopped ("detenido").
STATE_MOVING = "en ruta"
STATE_STOPPED = "detenido"

# Alarm labels of the active-alarms report, in priority order (first match wins).
ALARM_LOW_FUEL_AND_OVERSPEED = "CRÍTICO: Bajo Combustible & Exceso de Velocidad"
ALARM_LOW_FUEL = "ALERTA: Bajo Combustible (<15%)"
ALARM_OVERSPEED = "PELIGRO: Exceso de Velocidad (>80 km/h)"
ALARM_NO_SIGNAL = "ALERTA: Pérdida de Señal GPS"
ALARM_NONE = "Operación Normal"
ALARM_LABELS: tuple[str, ...] = (
    ALARM_LOW_FUEL_AND_OVERSPEED,
    ALARM_LOW_FUEL,
    ALARM_OVERSPEED,
    ALARM_NO_SIGNAL,
    ALARM_NONE,
)
