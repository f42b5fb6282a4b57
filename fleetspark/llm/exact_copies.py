"""Exact deduplication by content sort.

Texts are compared without their white space. Rows are range-partitioned by sampled
splitters over the normalised text and sorted there, so equal texts lie next to each other,
and the sort's full comparison of neighbours bounds each group. The splitters hold a short
prefix and a hash of the text, so that sampling stays small however long the texts are.
A group with more copies than one task should hold is spread over several sort keys; the
results of its keys are then merged by the text's SHA-256.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.session import ensure_checkpoint_dir

#: Groups that are spread, the largest first. Any other holds less than this part of all rows.
SPREAD_GROUPS = 10_000
SPACES = (" ", "\t", "\n", "\x0b", "\x0c", "\r")


def without_spaces(text: Column) -> Column:
    return reduce(lambda c, s: F.replace(c, F.lit(s), F.lit("")), SPACES, F.coalesce(text, F.lit("")))


def exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", rows_per_key: int = 500) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the one with the most code points before normalising stays, then the one
    with the smallest id. Null texts count as empty. A row repeated with its id counts as
    often as it occurs, and each of its rows gets the same answer. A null id loses ties; where
    its text has the most code points, it stays and ``keep_id`` is null. Groups above
    ``rows_per_key`` copies are sorted under several keys.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("_id"), F.length(F.coalesce(F.col(text_column), F.lit(""))).cast("long").alias("_points"), without_spaces(F.col(text_column)).alias("_text"))
    keyed = texts.withColumn("_hash", F.xxhash64("_text"))
    large = keyed.groupBy("_hash").count().where(F.col("count") > rows_per_key).orderBy(F.desc("count"), "_hash").limit(SPREAD_GROUPS)
    large = large.select("_hash", F.ceil(F.col("count") / rows_per_key).alias("_keys")).checkpoint()
    # So few rows can go to every task, and no whole text is moved to meet them.
    spread = keyed.join(F.broadcast(large), "_hash", "left").withColumn(
        "_spread", F.when(F.col("_keys").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("_id", "_points"), F.col("_keys")))
    ).withColumn("_prefix", F.substring("_text", 1, 16))

    # The range partitioning already brings equal keys together: the window adds a sort only.
    key = ["_prefix", "_hash", "_spread"]
    copies = Window.partitionBy(*key, "_text")
    best = F.max(F.struct("_points", (-F.col("_id")).alias("_minus_id"))).over(copies)
    found = (
        spread.repartitionByRange(*key)
        .select("_id", "_spread", "_keys", best.alias("_best"), F.count(F.lit(1)).over(copies).alias("_size"), F.sha2("_text", 256).alias("text_sha256"))
        .checkpoint()
    )
    # Of a spread group, one number per key is left to merge.
    merged = (
        found.where(F.col("_keys").isNotNull())
        .groupBy("text_sha256", "_spread").agg(F.max("_best").alias("_best"), F.max("_size").alias("_size"))
        .groupBy("text_sha256").agg(F.max("_best").alias("_all_best"), F.sum("_size").alias("_all_size"))
    )
    keep = -F.coalesce("_all_best", "_best")["_minus_id"]
    return found.join(merged, "text_sha256", "left").select(
        F.col("_id").alias(id_column), keep.alias("keep_id"), F.coalesce("_all_size", "_size").alias("group_size"),
        F.col("_id").eqNullSafe(keep).alias("kept"), "text_sha256",
    )
