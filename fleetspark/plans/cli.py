"""Command-line entry of the batch load.

    spark-submit -m fleetspark.plans.cli <raw batch path> <store root> [--format parquet|csv]

Reads the raw batch (a Parquet table with the raw batch columns, or a folder of delivered
CSV files), loads it into the store, prints the run summary (totals, reason counts, start,
end, duration) and exits with status 0, or 1 on a missing argument, a missing input path
or any failure of the load. A failed load writes nothing (see :mod:`fleetspark.plans.load`).
"""

from __future__ import annotations

import argparse
import logging
import sys
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators.validation import REQUIRED_FIELDS
from fleetspark.plans.load import LoadOutcome, telemetry_batch_load
from fleetspark.schemas import BATCH_COLUMNS
from fleetspark.sources.feed_csv import read_telemetry_csv
from fleetspark.sources.store import exists

log = logging.getLogger("fleetspark.load")


@dataclass
class EntryResult:
    exit_status: int
    outcome: LoadOutcome | None = None
    error: str | None = None

    def as_frame(self, spark: SparkSession) -> DataFrame:
        o = self.outcome
        row = (
            self.exit_status,
            o.total_records if o else None,
            o.accepted_records if o else None,
            o.rejected_records if o else None,
        )
        return spark.createDataFrame(
            [row],
            "exit_status int, total_records bigint, accepted_records bigint, rejected_records bigint",
        )


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="fleetspark-load", description="Load one raw GPS batch into the store.")
    p.add_argument("input", nargs="?", help="raw batch: Parquet table or folder of CSV files")
    p.add_argument("store", nargs="?", help="root folder of the store")
    p.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    p.add_argument("--load-time", help="load time, ISO format (default: now)")
    p.add_argument(
        "--also-required", nargs="+", default=[], choices=BATCH_COLUMNS, metavar="COLUMN",
        help="further columns whose nulls send a row to the quarantine",
    )
    return p


def _read_input(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        return read_telemetry_csv(spark, path)
    return spark.read.parquet(path).select(*BATCH_COLUMNS)


def run_entry(spark: SparkSession, argv: list[str]) -> EntryResult:
    """Validate arguments and run the load; never raises, returns the exit status."""
    try:
        args = _parser().parse_args(argv)
    except SystemExit:
        return EntryResult(1, error="invalid arguments")
    if not args.input or not args.store:
        log.error("both an input path and a store location are required")
        return EntryResult(1, error="missing argument")
    if not exists(spark, args.input):
        log.error("input path does not exist: %s", args.input)
        return EntryResult(1, error="input path does not exist")
    try:
        now = datetime.fromisoformat(args.load_time) if args.load_time else datetime.now()
        raw = _read_input(spark, args.input, args.format)
        required = (*REQUIRED_FIELDS, *args.also_required)
        outcome = telemetry_batch_load(spark, raw, args.store, now, required=required)
    except Exception as exc:
        log.exception("load failed")
        return EntryResult(1, error=f"{type(exc).__name__}: {exc}")
    print(outcome.report())
    return EntryResult(0, outcome)


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s [%(levelname)s] %(message)s")
    spark = SparkSession.builder.appName("fleetspark-load").getOrCreate()
    return run_entry(spark, list(sys.argv[1:] if argv is None else argv)).exit_status


if __name__ == "__main__":
    sys.exit(main())
