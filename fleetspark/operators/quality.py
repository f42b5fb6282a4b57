"""Data-quality monitoring of raw batches: rejection rates and per-file run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.validation import split_batch


def _with_rejected_flag(raw: DataFrame, quarantine: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows with ``_rejected``: their tracking id is quarantined (null-safe)."""
    key = [*scope, "tracking_id"]
    ids = quarantine.select(*[F.col(c).alias(f"_q_{c}") for c in key]).distinct().withColumn(
        "_rejected", F.lit(True)
    )
    cond = None
    for c in key:
        part = raw[c].eqNullSafe(ids[f"_q_{c}"])
        cond = part if cond is None else cond & part
    joined = raw.join(ids, cond, "left")
    return joined.withColumn("_rejected", F.coalesce(F.col("_rejected"), F.lit(False))).drop(
        *[f"_q_{c}" for c in key]
    )


def quarantine_rate_by_company_day(raw: DataFrame) -> DataFrame:
    """Share of raw rows rejected, per company and event day (null day as its own group)."""
    quarantine, _ = split_batch(raw)
    flagged = _with_rejected_flag(raw, quarantine)
    return (
        flagged.groupBy("company_id", F.to_date("event_time").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if("_rejected").alias("rejected_rows"),
        )
        .select(
            "company_id",
            "event_date",
            "raw_rows",
            "rejected_rows",
            (F.col("raw_rows") - F.col("rejected_rows")).alias("accepted_rows"),
            (F.col("rejected_rows") / F.col("raw_rows")).alias("rejected_share"),
        )
    )


def run_summary_per_file(raw: DataFrame, file_col: str = "ingest_file") -> DataFrame:
    """Each delivered file validated on its own: counts and reason counts per file.

    One row per (file, reason) with at least one rejected id, plus one row per file with a
    null reason whose ``reason_count`` is the file's rejected ids.
    """
    scope = (file_col,)
    quarantine, _ = split_batch(raw, scope=scope)
    flagged = _with_rejected_flag(raw, quarantine, scope)
    files = flagged.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(~F.col("_rejected")).alias("accepted_records"),
    )
    reasons = quarantine.groupBy(file_col, "error_reason").agg(
        F.count(F.lit(1)).alias("reason_count")
    )
    rejected = reasons.groupBy(file_col).agg(F.sum("reason_count").alias("rejected_records"))
    per_file = files.join(rejected, file_col, "left").select(
        file_col,
        "total_records",
        "accepted_records",
        F.coalesce(F.col("rejected_records"), F.lit(0)).cast("bigint").alias("rejected_records"),
    )
    reason_rows = reasons.join(per_file, file_col).select(
        file_col, "error_reason", "total_records", "accepted_records", "rejected_records", "reason_count"
    )
    null_rows = per_file.select(
        file_col,
        F.lit(None).cast("string").alias("error_reason"),
        "total_records",
        "accepted_records",
        "rejected_records",
        F.col("rejected_records").alias("reason_count"),
    )
    return reason_rows.unionByName(null_rows)


# Reference SQL (DuckDB dialect) over a view ``telemetry_raw``; prepend the validation CTEs.
QUARANTINE_RATE_SELECT = """
SELECT company_id, CAST(event_time AS DATE) AS event_date,
  count(*)::BIGINT AS raw_rows,
  count(*) FILTER (WHERE rej)::BIGINT AS rejected_rows,
  count(*) FILTER (WHERE NOT rej)::BIGINT AS accepted_rows,
  count(*) FILTER (WHERE rej) / count(*) AS rejected_share
FROM (
  SELECT r.*, EXISTS (
    SELECT 1 FROM quarantine q WHERE q.tracking_id IS NOT DISTINCT FROM r.tracking_id
  ) AS rej
  FROM telemetry_raw r
) t
GROUP BY 1, 2
"""
