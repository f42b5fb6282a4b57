"""Sifts rows by a hash of their key before a join that concerns few of them.

A join deals out both of its tables, whole rows and all, even if few rows find a partner. The
hashes of the keys that matter are short enough to be sent to every task, so the other rows can
stay where they are. Two keys may share a hash: rows picked by hash are only candidates, which
the join still has to compare by their keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.session import ensure_checkpoint_dir

HASH = "_key_hash"
#: Hashes that may be sent to every task, about a hundred megabytes there.
SENT_HASHES = 4_000_000


def hashes_of(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The hash of each row's ``key``; nulls equal nulls."""
    return rows.select(F.xxhash64(*key).alias(HASH))


def repeated_hashes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Hashes that occur more than once, among them those of every repeated ``key``."""
    return hashes_of(rows, key).groupBy(HASH).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(HASH)


def few(hashes: DataFrame, most: int | None = None) -> DataFrame | None:
    """The distinct ``hashes``, written out, or None if they are too many to send to every task."""
    ensure_checkpoint_dir(hashes.sparkSession)
    written = hashes.distinct().checkpoint()
    return written if written.count() <= (SENT_HASHES if most is None else most) else None


def sift(rows: DataFrame, key: Sequence[str], hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` has one of the few ``hashes``, and all others."""
    hashed = rows.withColumn(HASH, F.xxhash64(*key))
    picked, others = (hashed.join(F.broadcast(hashes), HASH, how).select(*rows.columns) for how in ("left_semi", "left_anti"))
    return picked, others
