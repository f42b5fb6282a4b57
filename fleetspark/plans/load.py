"""The batch load: validate, enrich and merge one raw batch into the store, safely repeatable.

Order of work:

1. Finish any earlier load that was staged but not fully published (see *Recovery*).
2. Validate the batch and enrich the accepted rows. Both results are written once to the
   load's staging folder; every later step reads them from there, so the batch is
   validated once and an executor loss re-reads files instead of recomputing lineage.
3. Check every stored rule on the accepted rows and reject repeated daily keys. Any
   violation raises before the first write.
4. Compute the four table changes against the current store and stage them, then write a
   ``ready`` marker.
5. Publish: append new quarantine and history rows, replace the fleet state, and replace
   the touched daily partitions. Then write a ``done`` marker and remove the staging.
   When an interrupted load is redone, the staged new rows are checked against the stored
   keys again, so publishing twice adds nothing.

Recovery. Publishing reads only staged files and is idempotent, so a load interrupted
after its ``ready`` marker is completed by the next run before that run starts its own
work. A load interrupted earlier wrote nothing to the tables. Either way, running the
same batch again leaves the store as one clean load would, apart from load times.

The store is assumed to have one writer at a time. Readers can observe a load half
published; they see a consistent store again once it completes or is recovered.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.labels import REASONS
from fleetspark.operators import conform, metrics, movement, sifting, upsert, validation
from fleetspark.schemas import (
    BATCH_COLUMNS,
    DAILY_METRICS,
    FLEET_STATE,
    HISTORY,
    QUARANTINE,
    STORED_SCHEMAS,
)
from fleetspark.sources.id_index import IdIndex
from fleetspark.sources.store import (
    TelemetryStore,
    exists,
    list_folder,
    read_text_file,
    remove_own_folder,
    write_text_file,
)

READY = "_READY.json"
DONE = "_DONE.json"

@dataclass
class LoadOutcome:
    """Counts and timings of one load."""

    load_id: str
    total_records: int
    accepted_records: int
    rejected_records: int
    reasons: dict[str, int] = field(default_factory=dict)
    started: float = 0.0
    finished: float = 0.0

    @property
    def duration_seconds(self) -> float:
        return self.finished - self.started

    def summary(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.total_records, self.accepted_records, self.rejected_records)],
            "total_records bigint, accepted_records bigint, rejected_records bigint",
        )

    def report(self) -> str:
        lines = [
            f"load {self.load_id}",
            f"started   {datetime.fromtimestamp(self.started).isoformat(sep=' ')}",
            f"finished  {datetime.fromtimestamp(self.finished).isoformat(sep=' ')}",
            f"duration  {self.duration_seconds:.2f} s",
            f"total     {self.total_records}",
            f"accepted  {self.accepted_records}",
            f"rejected  {self.rejected_records}",
        ]
        lines += [f"  {reason}: {n}" for reason, n in sorted(self.reasons.items())]
        return "\n".join(lines)


def _stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: a durable cut of the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _together(spark: SparkSession, steps: Sequence[Callable[[], None]]) -> None:
    """Run steps that don't need each other at the same time, so that small ones share the cluster.

    All have ended when this returns or raises; of several errors, the first step's is raised.
    """
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inherit(step)) for step in steps]
    for step in running:
        step.result()


def _write_marker(
    spark: SparkSession, path: str, load_id: str, now: datetime, has_accepted: bool
) -> None:
    """A small JSON marker file: which load, when, and whether it has accepted rows."""
    marker = {"load_id": load_id, "load_time": now.isoformat(), "has_accepted": has_accepted}
    write_text_file(spark, path, json.dumps(marker))


def _publish(
    store: TelemetryStore,
    load_id: str,
    has_accepted: bool,
    after_write: Callable[[str], None] | None = None,
    recheck_keys: bool = True,
) -> None:
    """Apply a staged load to the tables. Safe to run again after any interruption.

    With ``recheck_keys`` the staged new rows are anti-joined against the stored keys once
    more, which makes a redo after a partial publish add nothing twice. The first publish
    of a load, right after staging against the same store (one writer), skips that
    second scan of the stored keys.
    """
    spark = store.spark

    def staged(name: str) -> DataFrame:
        return spark.read.parquet(store.load_path(load_id, name))

    def append(table: str, name: str) -> None:
        rows = staged(name)
        new = upsert.not_stored(rows, store.read(table)) if recheck_keys else rows
        store.write_table(table, new, "append")
        store.ids(table).add(rows)

    writes = {QUARANTINE: lambda: append(QUARANTINE, "quarantine_new")}
    if has_accepted:
        writes[HISTORY] = lambda: append(HISTORY, "history_new")
        writes[FLEET_STATE] = lambda: store.write_table(FLEET_STATE, staged("fleet_state"), "overwrite")
        writes[DAILY_METRICS] = lambda: store.write_table(DAILY_METRICS, staged("daily_metrics"), "overwrite")
    if after_write is None:
        _together(spark, list(writes.values()))
        return
    for table, write in writes.items():
        write()
        after_write(table)


def publish_changes(store: TelemetryStore, load_id: str, now: datetime, changes: dict[str, str]) -> None:
    """Apply tables that are staged whole: ``changes`` names each one's write mode.

    Markers are as for a load, so changes that are published in part are completed later.
    """
    marker = {"load_id": load_id, "load_time": now.isoformat(), "changes": changes}
    write_text_file(store.spark, store.load_path(load_id, READY), json.dumps(marker))
    _apply_changes(store, marker)


def _apply_changes(store: TelemetryStore, marker: dict) -> None:
    spark, load_id = store.spark, marker["load_id"]
    for table, mode in marker["changes"].items():
        store.write_table(table, spark.read.parquet(store.load_path(load_id, table)), mode)
    write_text_file(spark, store.load_path(load_id, DONE), json.dumps(marker))
    for table in marker["changes"]:
        remove_own_folder(spark, store.load_path(load_id, table))


def recover_pending_loads(store: TelemetryStore) -> list[str]:
    """Publish every staged load that has a ``ready`` marker but no ``done`` marker."""
    spark = store.spark
    pending = []
    for load_id in list_folder(spark, store.load_path("")):
        ready = read_text_file(spark, store.load_path(load_id, READY))
        if ready and not exists(spark, store.load_path(load_id, DONE)):
            pending.append(json.loads(ready))
    for marker in sorted(pending, key=lambda m: (m["load_time"], m["load_id"])):
        if "changes" in marker:
            _apply_changes(store, marker)
            continue
        _publish(store, marker["load_id"], marker["has_accepted"])
        write_text_file(spark, store.load_path(marker["load_id"], DONE), json.dumps(marker))
    return [m["load_id"] for m in pending]


@dataclass
class PreparedBatch:
    """A batch validated and enriched, staged as files, with its counts and checks."""

    quarantine: DataFrame
    enriched: DataFrame
    total: int
    accepted: int
    reasons: dict[str, int]
    violations: dict[str, int]
    dates: list

    @property
    def rejected(self) -> int:
        return sum(self.reasons.values())


def _history_checks():
    return conform.violation_checks(list(STORED_SCHEMAS[HISTORY].fieldNames()[:15]) + ["distance_diff_km"])


def prepare_batch(raw: DataFrame, stage_root: str, required: Sequence[str] = validation.REQUIRED_FIELDS) -> PreparedBatch:
    """Validate and enrich ``raw`` once, staging both results under ``stage_root``.

    Counts, reason counts, stored-rule checks and touched dates are observed while the two
    staging writes run, instead of by extra passes over the data.
    """
    raw = raw.select(*BATCH_COLUMNS)
    quarantine_seen = Observation("quarantine")
    quarantine = _stage(
        validation.quarantine_batch(raw, required=required, sifted=True).observe(
            quarantine_seen, *[F.count_if(F.col("error_reason") == r).alias(r) for r in REASONS]
        ),
        f"{stage_root}/quarantine_batch",
    )
    enriched_seen = Observation("enriched")
    enriched = _stage(
        movement.enrich_events(validation.remove_quarantined(raw, quarantine, sifted=True), sizes=raw).observe(
            enriched_seen,
            F.count(F.lit(1)).alias("_rows"),
            F.collect_set(F.to_date("event_time")).alias("_dates"),
            *[F.count_if(pred).alias(f"{c}|{rule}") for c, rule, pred in _history_checks()],
        ),
        f"{stage_root}/enriched",
    )
    seen = enriched_seen.get
    return PreparedBatch(
        quarantine=quarantine,
        enriched=enriched,
        total=raw.count(),
        accepted=seen["_rows"],
        reasons={r: n for r, n in quarantine_seen.get.items() if n},
        violations={k: v for k, v in seen.items() if "|" in k and v},
        dates=sorted(d for d in seen["_dates"] if d is not None),
    )


def prepare_files(raw: DataFrame, stage_root: str, file_col: str = "ingest_file") -> dict[str, PreparedBatch]:
    """Validate and enrich every delivered file as its own batch, in one distributed pass.

    Duplicates and previous rows are looked up within a file only. Results are staged
    partitioned by file, and per-file counts and checks come from one grouped aggregate,
    so a file-by-file load starts from files instead of recomputing each batch.
    """
    scope = (file_col,)
    raw = raw.select(*BATCH_COLUMNS)
    spark = raw.sparkSession
    quarantine = validation.quarantine_batch(raw, scope=scope)
    quarantine.write.mode("overwrite").partitionBy(file_col).parquet(f"{stage_root}/quarantine_batch")
    quarantine = spark.read.parquet(f"{stage_root}/quarantine_batch")
    enriched = movement.enrich_events(validation.remove_quarantined(raw, quarantine, scope), scope=scope, sizes=raw)
    enriched.write.mode("overwrite").partitionBy(file_col).parquet(f"{stage_root}/enriched")
    enriched = spark.read.parquet(f"{stage_root}/enriched")

    totals = {r[0]: r[1] for r in raw.groupBy(file_col).count().collect()}
    reasons: dict[str, dict[str, int]] = {}
    for r in quarantine.groupBy(file_col, "error_reason").count().collect():
        reasons.setdefault(r[0], {})[r[1]] = r[2]
    per_file = enriched.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.collect_set(F.to_date("event_time")).alias("_dates"),
        *[F.count_if(pred).alias(f"{c}|{rule}") for c, rule, pred in _history_checks()],
    ).collect()
    stats = {r[file_col]: r.asDict() for r in per_file}
    prepared = {}
    for name, total in totals.items():
        seen = stats.get(name, {"_rows": 0, "_dates": []})
        prepared[name] = PreparedBatch(
            quarantine=quarantine.where(F.col(file_col) == name).select(*BATCH_COLUMNS, "error_reason"),
            enriched=enriched.where(F.col(file_col) == name).select(
                *BATCH_COLUMNS, "distance_diff_km", "time_diff_seconds", "is_odometer_reset"
            ),
            total=total,
            accepted=seen["_rows"],
            reasons=reasons.get(name, {}),
            violations={k: v for k, v in seen.items() if "|" in k and v},
            dates=sorted(d for d in seen["_dates"] if d is not None),
        )
    return prepared


def _new_events(ids: IdIndex, enriched: DataFrame) -> DataFrame:
    """The first enriched row of each tracking id that is not stored yet.

    Most ids of a batch are new and occur once, or, when it is loaded again, are all stored. So
    only rows with another id are moved to be compared.
    """
    key = [ids.column]
    doubtful = sifting.few(sifting.hashes_of(ids.held(enriched), key).unionByName(sifting.repeated_hashes(enriched, key)))
    if doubtful is not None:
        compared, others = sifting.sift(enriched, key, doubtful)
        return ids.missing(upsert.first_write_per_id(compared)).unionByName(others)
    absent = sifting.few(sifting.hashes_of(ids.missing(enriched.select(*key)), key))
    compared = enriched if absent is None else sifting.sift(enriched, key, absent)[0]
    return ids.missing(upsert.first_write_per_id(compared))


def load_prepared(
    store: TelemetryStore,
    batch: PreparedBatch,
    now: datetime,
    load_id: str,
    after_write: Callable[[str], None] | None = None,
) -> None:
    """Check, stage and publish the table changes of a prepared batch (see module notes)."""
    spark = store.spark
    try:
        has_accepted = batch.accepted > 0
        if has_accepted:
            if batch.violations:
                detail = ", ".join(f"{k.replace('|', ':')}={v}" for k, v in sorted(batch.violations.items()))
                raise conform.StoredRuleViolation(f"accepted events would break stored rules: {detail}")
            daily = metrics.daily_metrics_batch(batch.enriched)
            upsert.assert_unique_daily_keys(daily)

        def stage_quarantine() -> None:
            new = conform.to_quarantine_rows(store.ids(QUARANTINE).missing(batch.quarantine), now)
            _stage(new, store.load_path(load_id, "quarantine_new"))

        def stage_history() -> None:
            new = conform.to_history_rows(_new_events(store.ids(HISTORY), batch.enriched), now)
            _stage(new, store.load_path(load_id, "history_new"))

        def stage_fleet_state() -> None:
            state = upsert.fleet_state_after_upsert(store.read(FLEET_STATE), movement.fleet_state_batch(batch.enriched), now)
            _stage(state, store.load_path(load_id, "fleet_state"))

        def stage_daily_metrics() -> None:
            stored_days = store.read(DAILY_METRICS).where(F.col("operational_date").isin(batch.dates))
            _stage(upsert.daily_metrics_after_upsert(stored_days, daily, now), store.load_path(load_id, "daily_metrics"))

        _together(spark, [stage_quarantine, *([stage_history, stage_fleet_state, stage_daily_metrics] if has_accepted else [])])
        _write_marker(spark, store.load_path(load_id, READY), load_id, now, has_accepted)
    except Exception:
        # Nothing was published: drop this run's own staging and re-raise.
        remove_own_folder(spark, store.load_path(load_id))
        raise

    _publish(store, load_id, has_accepted, after_write, recheck_keys=False)
    _write_marker(spark, store.load_path(load_id, DONE), load_id, now, has_accepted)
    for name in ("quarantine_batch", "enriched", "quarantine_new", "history_new", "fleet_state", "daily_metrics"):
        remove_own_folder(spark, store.load_path(load_id, name))


def new_load_id(now: datetime) -> str:
    return f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def telemetry_batch_load(
    spark: SparkSession,
    raw: DataFrame,
    store_root: str,
    now: datetime,
    load_id: str | None = None,
    after_write: Callable[[str], None] | None = None,
    required: Sequence[str] = validation.REQUIRED_FIELDS,
) -> LoadOutcome:
    """Load one raw batch into the store at ``store_root`` with load time ``now``.

    Rows with a null in a ``required`` column are quarantined. Columns that the store wants
    filled (such as ``company_id``) can be added, or else one null in them stops the load.

    ``after_write`` is called with a table name after each table is written; it lets
    callers observe progress (or stop the load part-way, to exercise recovery). With it, the
    tables are written one after the other, else at the same time.
    Raises :class:`~fleetspark.operators.conform.StoredRuleViolation` or
    :class:`~fleetspark.operators.upsert.RepeatedKeyError` before any write when the batch
    would break a stored rule.
    """
    started = time.time()
    store = TelemetryStore(spark, store_root)
    recover_pending_loads(store)
    load_id = load_id or new_load_id(now)
    try:
        batch = prepare_batch(raw, store.load_path(load_id), required)
    except Exception:
        remove_own_folder(spark, store.load_path(load_id))
        raise
    load_prepared(store, batch, now, load_id, after_write)
    return LoadOutcome(
        load_id=load_id,
        total_records=batch.total,
        accepted_records=batch.accepted,
        rejected_records=batch.rejected,
        reasons=batch.reasons,
        started=started,
        finished=time.time(),
    )


def store_row_counts(store: TelemetryStore, tables: tuple[str, ...] = (HISTORY, QUARANTINE)) -> DataFrame:
    """Row counts of stored tables, as (table_name, row_count)."""
    parts = [
        store.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sequential_file_loads(
    spark: SparkSession,
    raw: DataFrame,
    store_root: str,
    now: datetime,
    file_col: str = "ingest_file",
) -> list[LoadOutcome]:
    """Load ``raw`` file by file in arrival order, as daily scheduled runs would.

    Files are ordered by their smallest ``source_row``; file ``i`` (from 0) loads with load
    time ``now + i`` seconds onto the store left by the previous file, so each file is its
    own batch (duplicates and previous rows within the file only). Validation and
    enrichment of all files run once, up front; then each file's changes are merged and
    published in order. The first file that breaks a stored rule raises; earlier files
    stay loaded.
    """
    store = TelemetryStore(spark, store_root)
    recover_pending_loads(store)
    run_id = new_load_id(now)
    stage_root = store.load_path(f"{run_id}-files")
    order = (
        raw.groupBy(file_col).agg(F.min("source_row").alias("_first")).orderBy("_first", file_col).collect()
    )
    prepared = prepare_files(raw, stage_root, file_col)
    outcomes = []
    try:
        for i, row in enumerate(order):
            started = time.time()
            batch = prepared[row[file_col]]
            load_at = now + timedelta(seconds=i)
            load_id = new_load_id(load_at)
            load_prepared(store, batch, load_at, load_id)
            outcomes.append(
                LoadOutcome(load_id, batch.total, batch.accepted, batch.rejected, batch.reasons, started, time.time())
            )
    finally:
        remove_own_folder(spark, stage_root)
    return outcomes
