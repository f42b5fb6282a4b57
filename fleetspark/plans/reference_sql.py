"""Reference SQL (DuckDB dialect) for the batch-derived results, composed from the CTEs that
sit next to each operator. Views are registered under the data folder's table names.
"""

from __future__ import annotations

from fleetspark.operators import anomalies
from fleetspark.operators.metrics import DAILY_METRICS_CTE
from fleetspark.operators.movement import ENRICHED_CTE, FLEET_STATE_CTE
from fleetspark.operators.quality import QUARANTINE_RATE_SELECT
from fleetspark.operators.spans import ALARM_EPISODES_SELECT, VEHICLE_TRIPS_SELECT
from fleetspark.operators.validation import RULE_FLAGS_SQL_CTE, rule_flags_sql_cte

_BATCH = "WITH " + RULE_FLAGS_SQL_CTE + ENRICHED_CTE

ENRICHED_EVENTS_SQL = _BATCH + "SELECT * FROM enriched"

FLEET_STATE_BATCH_SQL = _BATCH + FLEET_STATE_CTE + "SELECT * FROM fleet"

ALARM_EPISODES_SQL = _BATCH + ALARM_EPISODES_SELECT

VEHICLE_TRIPS_SQL = _BATCH + VEHICLE_TRIPS_SELECT

DAILY_METRICS_BATCH_SQL = _BATCH + DAILY_METRICS_CTE + "SELECT * FROM daily"

ERROR_DISTRIBUTION_SQL = (
    "WITH " + RULE_FLAGS_SQL_CTE
    + "SELECT error_reason, count(*)::BIGINT AS rejected_ids FROM quarantine GROUP BY error_reason"
)

RUN_SUMMARY_SQL = (
    "WITH " + RULE_FLAGS_SQL_CTE
    + """SELECT (SELECT count(*) FROM telemetry_raw)::BIGINT AS total_records,
       (SELECT count(*) FROM accepted)::BIGINT AS accepted_records,
       (SELECT count(*) FROM quarantine)::BIGINT AS rejected_records"""
)

# Load time used by the after-load results of the job module.
LOAD_TIME = "TIMESTAMP '2025-10-01 00:30:00'"

_HISTORY_NEW_CTE = """,
first_writes AS (
  SELECT * FROM enriched
  QUALIFY row_number() OVER (PARTITION BY tracking_id ORDER BY vehicle_id, event_time, source_row) = 1
),
history_new AS (
  SELECT tracking_id, vehicle_id, company_id, route_id, driver_id, event_time, received_at,
    latitude::DECIMAL(9, 6) AS latitude, longitude::DECIMAL(9, 6) AS longitude,
    speed::DECIMAL(5, 2) AS speed, fuel_level::DECIMAL(5, 2) AS fuel_level,
    battery_level::DECIMAL(5, 2) AS battery_level, odometer_km::DECIMAL(12, 2) AS odometer_km,
    passenger_count, event_type, distance_diff_km::DECIMAL(10, 4) AS distance_diff_km,
    time_diff_seconds::INTEGER AS time_diff_seconds, is_odometer_reset,
    """ + LOAD_TIME + """ AS processed_at, CAST(event_time AS DATE) AS event_date
  FROM first_writes f
  WHERE NOT EXISTS (SELECT 1 FROM history_store h WHERE h.tracking_id IS NOT DISTINCT FROM f.tracking_id)
),
history_after AS (SELECT * FROM history_store UNION ALL SELECT * FROM history_new)
"""

HISTORY_AFTER_APPEND_SQL = _BATCH + _HISTORY_NEW_CTE + "SELECT * FROM history_after"

COMPANY_RANKING_AFTER_LOAD_SQL = _BATCH + _HISTORY_NEW_CTE + """
SELECT company_id, round(sum(distance_diff_km), 2)::DOUBLE AS total_distance_km,
       count(DISTINCT vehicle_id)::BIGINT AS active_vehicles_in_period
FROM history_after GROUP BY company_id
ORDER BY total_distance_km DESC, company_id
"""

QUARANTINE_AFTER_APPEND_SQL = "WITH " + RULE_FLAGS_SQL_CTE + """
SELECT * FROM quarantine_store
UNION ALL
SELECT tracking_id, vehicle_id, company_id, route_id, driver_id,
  CAST(event_time AS VARCHAR), CAST(received_at AS VARCHAR), CAST(latitude AS VARCHAR),
  CAST(longitude AS VARCHAR), CAST(speed AS VARCHAR), CAST(fuel_level AS VARCHAR),
  CAST(battery_level AS VARCHAR), CAST(odometer_km AS VARCHAR), CAST(passenger_count AS VARCHAR),
  event_type, error_reason, """ + LOAD_TIME + """ AS quarantined_at
FROM quarantine q
WHERE NOT EXISTS (SELECT 1 FROM quarantine_store s WHERE s.tracking_id IS NOT DISTINCT FROM q.tracking_id)
"""

_FLEET_AFTER_CTE = """,
b AS (
  SELECT vehicle_id, tracking_id, event_time, latitude::DECIMAL(9, 6) AS latitude,
    longitude::DECIMAL(9, 6) AS longitude, operational_state, driver_id,
    fuel_level::DECIMAL(5, 2) AS fuel_level, odometer_km::DECIMAL(12, 2) AS odometer_km,
    has_low_fuel_alarm, has_overspeed_alarm
  FROM fleet
),
fleet_after AS (
  SELECT coalesce(b.vehicle_id, s.vehicle_id) AS vehicle_id,
    CASE WHEN b.vehicle_id IS NOT NULL THEN b.tracking_id ELSE s.tracking_id END AS tracking_id,
    CASE WHEN b.vehicle_id IS NOT NULL THEN b.event_time ELSE s.event_time END AS event_time,
    CASE WHEN b.vehicle_id IS NOT NULL THEN b.latitude ELSE s.latitude END AS latitude,
    CASE WHEN b.vehicle_id IS NOT NULL THEN b.longitude ELSE s.longitude END AS longitude,
    CASE WHEN b.vehicle_id IS NOT NULL THEN b.operational_state ELSE s.operational_state END AS operational_state,
    CASE WHEN b.vehicle_id IS NOT NULL THEN b.driver_id ELSE s.driver_id END AS driver_id,
    CASE WHEN b.vehicle_id IS NOT NULL THEN b.fuel_level ELSE s.fuel_level END AS fuel_level,
    CASE WHEN b.vehicle_id IS NOT NULL THEN b.odometer_km ELSE s.odometer_km END AS odometer_km,
    CASE WHEN b.vehicle_id IS NOT NULL THEN b.has_low_fuel_alarm ELSE s.has_low_fuel_alarm END AS has_low_fuel_alarm,
    CASE WHEN b.vehicle_id IS NOT NULL THEN b.has_overspeed_alarm ELSE s.has_overspeed_alarm END AS has_overspeed_alarm,
    CASE WHEN s.vehicle_id IS NOT NULL THEN s.has_no_signal_alarm ELSE false END AS has_no_signal_alarm,
    CASE WHEN b.vehicle_id IS NOT NULL THEN """ + LOAD_TIME + """ ELSE s.updated_at END AS updated_at
  FROM fleet_state_store s FULL OUTER JOIN b ON s.vehicle_id = b.vehicle_id
)
"""

FLEET_STATE_AFTER_UPSERT_SQL = _BATCH + FLEET_STATE_CTE + _FLEET_AFTER_CTE + "SELECT * FROM fleet_after"

ACTIVE_ALARMS_AFTER_LOAD_SQL = _BATCH + FLEET_STATE_CTE + _FLEET_AFTER_CTE + """
SELECT vehicle_id, driver_id, operational_state, fuel_level, odometer_km, latitude, longitude,
  CASE
    WHEN has_low_fuel_alarm AND has_overspeed_alarm THEN 'CRÍTICO: Bajo Combustible & Exceso de Velocidad'
    WHEN has_low_fuel_alarm THEN 'ALERTA: Bajo Combustible (<15%)'
    WHEN has_overspeed_alarm THEN 'PELIGRO: Exceso de Velocidad (>80 km/h)'
    WHEN has_no_signal_alarm THEN 'ALERTA: Pérdida de Señal GPS'
    ELSE 'Operación Normal'
  END AS alarm_status_details,
  updated_at AS last_telemetry_received
FROM fleet_after
WHERE has_low_fuel_alarm OR has_overspeed_alarm OR has_no_signal_alarm
ORDER BY updated_at DESC
"""

NO_SIGNAL_VEHICLES_SQL = _BATCH + FLEET_STATE_CTE + _FLEET_AFTER_CTE + """
SELECT vehicle_id, event_time AS last_event_time,
  (epoch_us((SELECT max(event_time) FROM fleet_after)) - epoch_us(event_time)) / 60000000.0 AS minutes_silent,
  has_no_signal_alarm
FROM fleet_after
WHERE epoch_us((SELECT max(event_time) FROM fleet_after)) - epoch_us(event_time) > 3600000000
"""

DAILY_METRICS_AFTER_UPSERT_SQL = _BATCH + DAILY_METRICS_CTE + """,
b AS (
  SELECT vehicle_id, company_id, operational_date,
    total_distance_km::DECIMAL(12, 2) AS total_distance_km, avg_speed_kmh::DECIMAL(5, 2) AS avg_speed_kmh,
    max_speed_kmh::DECIMAL(5, 2) AS max_speed_kmh,
    estimated_fuel_consumption_pct::DECIMAL(5, 2) AS estimated_fuel_consumption_pct,
    overspeed_events_count::INTEGER AS overspeed_events_count
  FROM daily
)
SELECT coalesce(b.vehicle_id, s.vehicle_id) AS vehicle_id,
  CASE WHEN s.vehicle_id IS NOT NULL THEN s.company_id ELSE b.company_id END AS company_id,
  coalesce(b.operational_date, s.operational_date) AS operational_date,
  CASE WHEN b.vehicle_id IS NOT NULL THEN b.total_distance_km ELSE s.total_distance_km END AS total_distance_km,
  CASE WHEN b.vehicle_id IS NOT NULL THEN b.avg_speed_kmh ELSE s.avg_speed_kmh END AS avg_speed_kmh,
  CASE WHEN b.vehicle_id IS NOT NULL THEN b.max_speed_kmh ELSE s.max_speed_kmh END AS max_speed_kmh,
  CASE WHEN b.vehicle_id IS NOT NULL THEN b.estimated_fuel_consumption_pct ELSE s.estimated_fuel_consumption_pct END
    AS estimated_fuel_consumption_pct,
  CASE WHEN b.vehicle_id IS NOT NULL THEN b.overspeed_events_count ELSE s.overspeed_events_count END
    AS overspeed_events_count,
  CASE WHEN b.vehicle_id IS NOT NULL THEN """ + LOAD_TIME + """ ELSE s.updated_at END AS updated_at
FROM (SELECT DISTINCT * FROM daily_metrics_store) s FULL OUTER JOIN b
  ON s.vehicle_id = b.vehicle_id AND s.operational_date = b.operational_date
"""

QUARANTINE_RATE_BY_COMPANY_DAY_SQL = "WITH " + RULE_FLAGS_SQL_CTE + QUARANTINE_RATE_SELECT

RUN_SUMMARY_PER_FILE_SQL = "WITH " + rule_flags_sql_cte("ingest_file") + """,
files AS (
  SELECT r.ingest_file, count(*)::BIGINT AS total_records,
    count(*) FILTER (WHERE NOT EXISTS (
      SELECT 1 FROM quarantine q
      WHERE q.ingest_file = r.ingest_file AND q.tracking_id IS NOT DISTINCT FROM r.tracking_id))::BIGINT
      AS accepted_records
  FROM telemetry_raw r GROUP BY r.ingest_file
),
reasons AS (
  SELECT ingest_file, error_reason, count(*)::BIGINT AS reason_count FROM quarantine GROUP BY 1, 2
),
per_file AS (
  SELECT f.*, coalesce((SELECT sum(reason_count) FROM reasons x WHERE x.ingest_file = f.ingest_file), 0)::BIGINT
    AS rejected_records
  FROM files f
)
SELECT p.ingest_file, r.error_reason, p.total_records, p.accepted_records, p.rejected_records, r.reason_count
FROM reasons r JOIN per_file p USING (ingest_file)
UNION ALL
SELECT ingest_file, NULL, total_records, accepted_records, rejected_records, rejected_records FROM per_file
"""


def _constraint_checks() -> list[tuple[str, str, str]]:
    not_null = ("tracking_id", "vehicle_id", "company_id", "event_time", "received_at", "latitude",
                "longitude", "speed", "odometer_km", "event_type")
    checks = [(c, "not_null", f"{c} IS NULL") for c in not_null]
    checks.append((
        "tracking_id", "uuid",
        "tracking_id IS NOT NULL AND NOT regexp_full_match(tracking_id, "
        "'[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')",
    ))
    for c, n in (("vehicle_id", 50), ("company_id", 50), ("route_id", 50), ("driver_id", 50), ("event_type", 10)):
        checks.append((c, "max_length", f"length({c}) > {n}"))
    for c, t in (("latitude", "9, 6"), ("longitude", "9, 6"), ("speed", "5, 2"), ("fuel_level", "5, 2"),
                 ("battery_level", "5, 2"), ("odometer_km", "12, 2")):
        checks.append((c, "overflow", f"{c} IS NOT NULL AND TRY_CAST({c} AS DECIMAL({t})) IS NULL"))
    return checks


STORE_CONSTRAINT_VIOLATIONS_SQL = "SELECT * FROM (\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{rule}' AS rule, count(*) FILTER (WHERE {pred})::BIGINT AS violations "
    "FROM telemetry_raw"
    for c, rule, pred in _constraint_checks()
) + "\n) t WHERE violations > 0"

FUEL_DROP_WHILE_STOPPED_SQL = (
    "WITH " + RULE_FLAGS_SQL_CTE + anomalies.FUEL_PAIRS_CTE + anomalies.FUEL_DROP_WHILE_STOPPED_SELECT
)
FUEL_DROP_ROBUST_SCORES_SQL = (
    "WITH " + RULE_FLAGS_SQL_CTE + anomalies.FUEL_PAIRS_CTE + anomalies.FUEL_DROP_ROBUST_SCORES_SELECT
)
FUEL_BURN_RATE_FIT_SQL = _BATCH + DAILY_METRICS_CTE + anomalies.FUEL_BURN_RATE_FIT_SELECT
ODOMETER_GPS_DIVERGENCE_SQL = _BATCH + anomalies.ODOMETER_GPS_DIVERGENCE_SELECT

# Brute-force density clustering: every pair of late points, components by recursion.
_HAV = """2 * 6371.0 * asin(sqrt(least(1.0,
  pow(sin(radians(b.latitude - a.latitude) / 2), 2)
  + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""

_CLUSTER_CTE = """,
pts AS (
  SELECT source_row, latitude, longitude FROM accepted
  WHERE epoch_us(received_at) - epoch_us(event_time) > 300000000
),
pairs AS (
  SELECT a.source_row AS a, b.source_row AS b, """ + _HAV + """ AS d
  FROM pts a JOIN pts b ON abs(a.latitude - b.latitude) <= 0.003
  WHERE """ + _HAV + """ <= 0.3
),
cores AS (SELECT a AS p FROM pairs GROUP BY a HAVING count(*) >= 10),
core_edges AS (
  SELECT a, b FROM pairs WHERE a IN (SELECT p FROM cores) AND b IN (SELECT p FROM cores)
),
reach(p, label) AS (
  SELECT p, p FROM cores
  UNION
  SELECT e.b, r.label FROM reach r JOIN core_edges e ON r.p = e.a
),
core_cluster AS (SELECT p, min(label) AS cluster_id FROM reach GROUP BY p),
border AS (
  SELECT a AS p, arg_min(c.cluster_id, (x.d, c.cluster_id)) AS cluster_id
  FROM pairs x JOIN core_cluster c ON x.b = c.p
  WHERE x.a NOT IN (SELECT p FROM cores)
  GROUP BY a
),
clustered AS (
  SELECT p, cluster_id, true AS is_core FROM core_cluster
  UNION ALL SELECT p, cluster_id, false FROM border
)
"""

COVERAGE_GAP_CLUSTERS_SQL = (
    "WITH RECURSIVE " + RULE_FLAGS_SQL_CTE + _CLUSTER_CTE
    + """SELECT pts.source_row, pts.latitude, pts.longitude, c.cluster_id, c.is_core
FROM clustered c JOIN pts ON pts.source_row = c.p"""
)

SIGNAL_LOSS_TRIAGE_SQL = (
    "WITH RECURSIVE " + RULE_FLAGS_SQL_CTE + ENRICHED_CTE + FLEET_STATE_CTE + _FLEET_AFTER_CTE + _CLUSTER_CTE
    + """, cpts AS (SELECT pts.latitude, pts.longitude, c.cluster_id FROM clustered c JOIN pts ON pts.source_row = c.p),
silent AS (
  SELECT vehicle_id, event_time, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, operational_state,
    (epoch_us((SELECT max(event_time) FROM fleet_after)) - epoch_us(event_time)) / 60000000.0 AS minutes_silent
  FROM fleet_after
),
near AS (
  SELECT vehicle_id, min(d) AS distance_km, arg_min(cluster_id, (d, cluster_id)) AS cluster_id
  FROM (SELECT a.vehicle_id, b.cluster_id, """ + _HAV + """ AS d FROM silent a, cpts b) WHERE d <= 1.0 GROUP BY vehicle_id
)
SELECT vehicle_id, event_time AS last_event_time, minutes_silent, operational_state, cluster_id, distance_km,
  distance_km IS NOT NULL AS explained_by_gap, distance_km IS NULL AS has_no_signal_alarm
FROM silent LEFT JOIN near USING (vehicle_id) WHERE minutes_silent > 60"""
)

VEHICLES_NEAR_COVERAGE_GAPS_SQL = (
    "WITH RECURSIVE " + RULE_FLAGS_SQL_CTE + ENRICHED_CTE + FLEET_STATE_CTE + _CLUSTER_CTE
    + """, cpts AS (SELECT pts.latitude, pts.longitude, c.cluster_id FROM clustered c JOIN pts ON pts.source_row = c.p)
SELECT f.vehicle_id, b.cluster_id, min(d) AS distance_km FROM (
  SELECT a.vehicle_id, b.cluster_id, """ + _HAV + """ AS d
  FROM fleet a, cpts b
) b JOIN fleet f USING (vehicle_id)
WHERE d <= 1.0
GROUP BY f.vehicle_id, b.cluster_id"""
)
