"""Continuous validation: the quarantine of rejected tracking ids, kept current.

Rules 1, 2, 3 and 5 look at one row at a time. Rule 4 (a later copy of an event key) needs
every earlier rule-1-passing row, however long ago it arrived, so the sink keeps per
micro-batch the first row of each event key it saw (``first_rows``), with a hash of the key.
A new micro-batch compares these hashes with its own. Only rows with a hash that occurs again,
new and stored ones, are then judged together by their keys:

* rows later than the key's first row are duplicates;
* if a copy earlier than a stored first row arrives (out-of-order delivery), that stored
  row becomes a duplicate too, and its stored payload supplies the quarantine candidate.

Each micro-batch writes its quarantine candidates. The quarantine at any time is the minimum
(the lowest rule, then smallest row) over all candidates per tracking id, which equals the batch
quarantine of all rows seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetspark.functions.labels import REASONS
from fleetspark.operators import sifting
from fleetspark.operators.validation import (
    DUPLICATE_KEY,
    REQUIRED_FIELDS,
    _missing,
    _reason_of,
    _with_first_copy,
    judge_rows,
    quarantine_from_flags,
)
from fleetspark.schemas import BATCH_COLUMNS, BATCH_SCHEMA
from fleetspark.sources.store import exists
from fleetspark.streaming.epochs import EPOCH, read_epochs, write_epoch


class QuarantineState:
    """Tables of a continuously maintained quarantine under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.first_rows = f"{self.root}/first_rows"
        self.candidates = f"{self.root}/candidates"

    def process(self, batch: DataFrame, epoch: int) -> DataFrame:
        """Validate one micro-batch; returns its quarantine candidates as they were written."""
        flagged = batch.select(*BATCH_COLUMNS, _missing(REQUIRED_FIELDS).alias("_r1"))
        hashes = sifting.hashes_of(flagged.where(~F.col("_r1")), DUPLICATE_KEY)
        again = sifting.repeated_hashes(flagged.where(~F.col("_r1")), DUPLICATE_KEY)
        stored = read_epochs(self.spark, self.first_rows, before=epoch)
        if stored is not None:
            again = again.unionByName(stored.select(sifting.HASH).join(hashes, sifting.HASH, "left_semi"))
        again = sifting.few(again)
        if again is None:
            suspects, others = flagged, flagged.where(F.lit(False))
        else:
            suspects, others = sifting.sift(flagged, DUPLICATE_KEY, again)
            hashes = F.broadcast(again)
        compared = suspects
        if stored is not None:
            copies = stored.join(hashes, sifting.HASH, "left_semi")
            compared = suspects.unionByName(copies.select(*BATCH_COLUMNS, F.lit(False).alias("_r1")))
        single = others.withColumn("_first_row", F.lit(None).cast("bigint"))
        rules = judge_rows(_with_first_copy(compared, DUPLICATE_KEY).unionByName(single), BATCH_COLUMNS)
        rule = F.array_position(F.array(*[F.lit(r) for r in REASONS]), F.col("error_reason")).cast("int")
        candidates = quarantine_from_flags(rules, BATCH_COLUMNS).withColumn("_rule", rule).drop("error_reason")
        write_epoch(candidates, self.candidates, epoch)

        row = F.struct(*[F.col(c) for c in BATCH_COLUMNS])
        firsts = suspects.where(~F.col("_r1")).groupBy(*DUPLICATE_KEY).agg(F.min_by(row, "source_row").alias("_row")).select("_row.*")
        firsts = firsts.unionByName(others.where(~F.col("_r1")).select(*BATCH_COLUMNS))
        write_epoch(firsts.withColumn(sifting.HASH, F.xxhash64(*DUPLICATE_KEY)), self.first_rows, epoch)
        return self.written().where(F.col(EPOCH) == epoch).drop(EPOCH)

    def written(self) -> DataFrame:
        """The candidates of every micro-batch so far, possibly none, with their ``epoch``."""
        candidates = read_epochs(self.spark, self.candidates)
        if candidates is None:
            fields = [f for f in BATCH_SCHEMA if f.name in BATCH_COLUMNS]
            nothing = self.spark.createDataFrame([], StructType(fields))
            candidates = nothing.select("*", F.lit(0).alias("_rule"), F.lit(0).cast("bigint").alias(EPOCH))
        return candidates

    def quarantine(self) -> DataFrame:
        """One row per quarantined tracking id over everything processed so far."""
        candidates = self.written()
        if not exists(self.spark, self.first_rows):
            raise ValueError("no micro-batch has been processed yet")
        payload = [c for c in BATCH_COLUMNS if c not in ("tracking_id", "source_row")]
        chosen = candidates.groupBy("tracking_id").agg(
            F.min(F.struct(F.col("_rule"), F.col("source_row"), *[F.col(c) for c in payload])).alias("_q")
        )
        return chosen.select(
            *[F.col("tracking_id") if c == "tracking_id" else F.col(f"_q.{c}").alias(c) for c in BATCH_COLUMNS],
            _reason_of(F.col("_q._rule")).alias("error_reason"),
        )
