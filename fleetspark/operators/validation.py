"""Validation of a raw batch: rule hits, the quarantine and the accepted events.

Rules, in priority order:

1. ``Missing required fields``: vehicle, event time, latitude or longitude is null.
2. ``Invalid GPS coordinates``: latitude outside [-90, 90] or longitude outside [-180, 180].
3. ``Impossible speed (>150 km/h)``: speed above 150 on a row with valid coordinates.
4. ``Duplicate event``: a later copy, by ``source_row``, of an event key
   (tracking id, vehicle, event time, event type), nulls equal to nulls.
5. ``Event time > received_at``: the event claims to happen after its receipt.

Rules 2 to 5 only look at rows that pass rule 1. A tracking id with any hit is quarantined
once, under its lowest rule (then its smallest ``source_row``), and every raw row carrying
that id leaves the accepted events, the original of a duplicate included.

Scale notes. Duplicate detection aggregates per event key (partial aggregation first, so a
key repeated millions of times shrinks before the shuffle) and keeps only keys seen twice;
that small set joins back, and adaptive execution broadcasts it when it is small. The
quarantine is a grouped ``min`` of a struct, again partially aggregated, so a hot tracking id
(for example all null ids) never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.labels import REASONS
from fleetspark.operators import sifting
from fleetspark.schemas import BATCH_COLUMNS

REQUIRED_FIELDS: tuple[str, ...] = ("vehicle_id", "event_time", "latitude", "longitude")
DUPLICATE_KEY: tuple[str, ...] = ("tracking_id", "vehicle_id", "event_time", "event_type")
MAX_SPEED_KMH = 150.0


def _missing(required: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in required:
        cond = cond | F.col(c).isNull()
    return cond


def invalid_coordinates() -> Column:
    """Latitude or longitude outside its range; the bounds are valid, null is not invalid."""
    return F.coalesce(
        ~F.col("latitude").between(-90, 90) | ~F.col("longitude").between(-180, 180),
        F.lit(False),
    )


def _null_safe_join(left: DataFrame, right: DataFrame, key: Sequence[str], how: str) -> DataFrame:
    cond = None
    for c in key:
        part = left[c].eqNullSafe(right[f"_k_{c}"])
        cond = part if cond is None else cond & part
    return left.join(right, on=cond, how=how)


def _with_first_copy(flagged: DataFrame, duplicate_key: Sequence[str]) -> DataFrame:
    """Add ``_first_row``: the first row with the same event key, if that occurs at least twice
    among rule-1-passing rows."""
    repeated = (
        flagged.where(~F.col("_r1")).groupBy(*duplicate_key)
        .agg(F.min("source_row").alias("_first_row"), F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select(*[F.col(c).alias(f"_k_{c}") for c in duplicate_key], "_first_row")
    )
    return _null_safe_join(flagged, repeated, duplicate_key, "left").select(*flagged.columns, "_first_row")


def with_rule_flags(
    raw: DataFrame,
    required: Sequence[str] = REQUIRED_FIELDS,
    max_speed_kmh: float = MAX_SPEED_KMH,
    duplicate_key: Sequence[str] = DUPLICATE_KEY,
    scope: Sequence[str] = (),
    sifted: bool = False,
) -> DataFrame:
    """Add boolean columns ``_r1`` .. ``_r5``, one per rule, to every raw row.

    ``scope`` names columns that split the rows into independent batches (for example
    ``ingest_file`` to validate each delivered file on its own): duplicates are then only
    looked for within a batch. With ``sifted``, one pass over the keys first finds which rows
    may be duplicates, so that only these are moved to be compared; it pays for large batches.
    """
    duplicate_key = tuple(scope) + tuple(c for c in duplicate_key if c not in scope)
    flagged = raw.withColumn("_r1", _missing(required))
    hashes = sifting.few(sifting.repeated_hashes(flagged.where(~F.col("_r1")), duplicate_key)) if sifted else None
    if hashes is None:
        flagged = _with_first_copy(flagged, duplicate_key)
    else:
        suspects, others = sifting.sift(flagged, duplicate_key, hashes)
        suspects = _with_first_copy(suspects, duplicate_key)
        flagged = suspects.unionByName(others.withColumn("_first_row", F.lit(None).cast(suspects.schema["_first_row"].dataType)))
    return judge_rows(flagged, raw.columns, max_speed_kmh)


def judge_rows(flagged: DataFrame, columns: Sequence[str], max_speed_kmh: float = MAX_SPEED_KMH) -> DataFrame:
    """``columns`` and ``_r1`` .. ``_r5`` of rows that have ``_r1`` and, in ``_first_row``, the
    first copy of their event key (null if there is no other copy)."""
    bad_coords = invalid_coordinates()
    passes_1 = ~F.col("_r1")
    return flagged.select(
        *columns,
        F.col("_r1"),
        (passes_1 & bad_coords).alias("_r2"),
        (passes_1 & ~bad_coords & F.coalesce(F.col("speed") > max_speed_kmh, F.lit(False))).alias(
            "_r3"
        ),
        (passes_1 & F.coalesce(F.col("source_row") > F.col("_first_row"), F.lit(False))).alias(
            "_r4"
        ),
        (passes_1 & F.coalesce(F.col("event_time") > F.col("received_at"), F.lit(False))).alias(
            "_r5"
        ),
    )


def _first_rule(flagged: DataFrame) -> Column:
    """Number of the lowest rule a row breaks, or null."""
    return F.coalesce(*[F.when(F.col(f"_r{i}"), F.lit(i)) for i in range(1, 6)])


def _reason_of(rule: Column) -> Column:
    return F.element_at(F.array(*[F.lit(r) for r in REASONS]), rule)


def validation_rule_hits(raw: DataFrame, **rules) -> DataFrame:
    """One row per (source_row, error_reason) for every rule a raw row breaks."""
    flagged = with_rule_flags(raw, **rules)
    hits = F.filter(
        F.array(*[F.when(F.col(f"_r{i}"), F.lit(i)) for i in range(1, 6)]), lambda x: x.isNotNull()
    )
    return flagged.select(
        "source_row", "tracking_id", F.explode(hits).alias("_rule")
    ).select("source_row", "tracking_id", _reason_of(F.col("_rule")).alias("error_reason"))


def quarantine_from_flags(
    flagged: DataFrame, columns: Sequence[str] = BATCH_COLUMNS, scope: Sequence[str] = ()
) -> DataFrame:
    """Reduce flagged rows to one quarantine row per tracking id (lowest rule, then row)."""
    hit = flagged.withColumn("_rule", _first_rule(flagged)).where(F.col("_rule").isNotNull())
    group = [*scope, "tracking_id"]
    payload = [c for c in columns if c not in group and c != "source_row"]
    chosen = hit.groupBy(*group).agg(
        F.min(
            F.struct(
                F.col("_rule"), F.col("source_row"), *[F.col(c) for c in payload]
            )
        ).alias("_q")
    )
    return chosen.select(
        *[F.col(c) if c in group else F.col(f"_q.{c}").alias(c) for c in columns],
        _reason_of(F.col("_q._rule")).alias("error_reason"),
    )


def quarantine_batch(raw: DataFrame, scope: Sequence[str] = (), **rules) -> DataFrame:
    """One row per quarantined tracking id: the chosen raw row and its single reason."""
    return quarantine_from_flags(with_rule_flags(raw, scope=scope, **rules), raw.columns, scope)


def remove_quarantined(raw: DataFrame, quarantine: DataFrame, scope: Sequence[str] = (), sifted: bool = False) -> DataFrame:
    """Raw rows whose tracking id is not quarantined (null ids compared as equal).

    ``sifted`` is as for :func:`with_rule_flags`.
    """
    key = [*scope, "tracking_id"]
    hashes = sifting.few(sifting.hashes_of(quarantine, key)) if sifted else None
    if hashes is not None:
        suspects, others = sifting.sift(raw, key, hashes)
        return remove_quarantined(suspects, quarantine, scope).unionByName(others)
    ids = quarantine.select(*[F.col(c).alias(f"_k_{c}") for c in key]).distinct()
    return _null_safe_join(raw, ids, key, "left_anti")


def accepted_events(raw: DataFrame, sifted: bool = False, **rules) -> DataFrame:
    """Every raw row whose tracking id was not quarantined, columns unchanged."""
    return remove_quarantined(raw, quarantine_batch(raw, sifted=sifted, **rules), sifted=sifted)


def split_batch(raw: DataFrame, scope: Sequence[str] = (), **rules) -> tuple[DataFrame, DataFrame]:
    """(quarantine, accepted) of ``raw``, optionally per independent batch of ``scope``."""
    quarantine = quarantine_batch(raw, scope=scope, **rules)
    return quarantine, remove_quarantined(raw, quarantine, scope)


# Reference SQL (DuckDB dialect) for the validation results, over a view ``telemetry_raw``.
# Written independently of the Spark plan: rule 4 by join to each key's first row, the
# reduction by ``row_number``. The tests run it next to the Spark operators.
def rule_flags_sql_cte(scope: str | None = None) -> str:
    """CTEs ``rules``, ``quarantine`` and ``accepted``; ``scope`` validates per column value."""
    return """
flagged AS (
  SELECT r.*,
    (vehicle_id IS NULL OR event_time IS NULL OR latitude IS NULL OR longitude IS NULL) AS r1
  FROM telemetry_raw r
),
firsts AS (
  SELECT {scope_sel}tracking_id, vehicle_id, event_time, event_type, min(source_row) AS first_row
  FROM flagged WHERE NOT r1
  GROUP BY {scope_sel}tracking_id, vehicle_id, event_time, event_type
),
rules AS (
  SELECT f.* EXCLUDE (r1), f.r1,
    NOT f.r1 AND (f.latitude < -90 OR f.latitude > 90 OR f.longitude < -180 OR f.longitude > 180) AS r2,
    NOT f.r1 AND NOT (f.latitude < -90 OR f.latitude > 90 OR f.longitude < -180 OR f.longitude > 180)
      AND coalesce(f.speed > 150, false) AS r3,
    NOT f.r1 AND coalesce(f.source_row > g.first_row, false) AS r4,
    NOT f.r1 AND coalesce(f.event_time > f.received_at, false) AS r5
  FROM flagged f
  LEFT JOIN firsts g
    ON {scope_on}f.tracking_id IS NOT DISTINCT FROM g.tracking_id
   AND f.vehicle_id IS NOT DISTINCT FROM g.vehicle_id
   AND f.event_time IS NOT DISTINCT FROM g.event_time
   AND f.event_type IS NOT DISTINCT FROM g.event_type
),
quarantine AS (
  SELECT * EXCLUDE (r1, r2, r3, r4, r5, rule),
    CASE rule WHEN 1 THEN 'Missing required fields' WHEN 2 THEN 'Invalid GPS coordinates'
      WHEN 3 THEN 'Impossible speed (>150 km/h)' WHEN 4 THEN 'Duplicate event'
      ELSE 'Event time > received_at' END AS error_reason
  FROM (
    SELECT *, CASE WHEN r1 THEN 1 WHEN r2 THEN 2 WHEN r3 THEN 3 WHEN r4 THEN 4 WHEN r5 THEN 5 END AS rule
    FROM rules
  ) t
  WHERE rule IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {scope_sel}tracking_id ORDER BY rule, source_row) = 1
),
accepted AS (
  SELECT r.* FROM telemetry_raw r
  WHERE NOT EXISTS (
    SELECT 1 FROM quarantine q WHERE {scope_q}q.tracking_id IS NOT DISTINCT FROM r.tracking_id
  )
)
""".format(
        scope_sel=f"{scope}, " if scope else "",
        scope_on=f"f.{scope} IS NOT DISTINCT FROM g.{scope} AND " if scope else "",
        scope_q=f"q.{scope} IS NOT DISTINCT FROM r.{scope} AND " if scope else "",
    )


RULE_FLAGS_SQL_CTE = rule_flags_sql_cte()

VALIDATION_RULE_HITS_SQL = (
    "WITH "
    + RULE_FLAGS_SQL_CTE
    + """
SELECT source_row, tracking_id, 'Missing required fields' AS error_reason FROM rules WHERE r1
UNION ALL SELECT source_row, tracking_id, 'Invalid GPS coordinates' FROM rules WHERE r2
UNION ALL SELECT source_row, tracking_id, 'Impossible speed (>150 km/h)' FROM rules WHERE r3
UNION ALL SELECT source_row, tracking_id, 'Duplicate event' FROM rules WHERE r4
UNION ALL SELECT source_row, tracking_id, 'Event time > received_at' FROM rules WHERE r5
"""
)

QUARANTINE_BATCH_SQL = "WITH " + RULE_FLAGS_SQL_CTE + "SELECT * FROM quarantine"

ACCEPTED_EVENTS_SQL = "WITH " + RULE_FLAGS_SQL_CTE + "SELECT * FROM accepted"
