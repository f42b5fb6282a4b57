"""Exact order statistics per group without collecting any group in one place.

Values are range-partitioned on (group, value) and sorted within partitions, so a group
with a third of all rows spreads over many tasks. Each partition counts its rows per group;
a cumulative sum over those small counts gives every partition's starting rank, and a row's
global rank in its group is that offset plus its position in the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.session import ensure_checkpoint_dir


def rank_within_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """Add ``_rank``: the 0-based position of ``value`` in its ``group`` sorted ascending.

    Rows with a null value are dropped. Ties get consecutive ranks in an arbitrary order,
    which is what order statistics need. The sorted rows are checkpointed: both the counts
    and the rows must see the same partitions, and range bounds are sampled anew on each read.
    """
    ensure_checkpoint_dir(df.sparkSession)
    parts = (
        df.where(F.col(value).isNotNull())
        .repartitionByRange(group, value)
        .sortWithinPartitions(group, value)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = parts.groupBy(group, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first_local")
    )
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        group, "_pid", "_first_local", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    ranked = parts.join(offsets, [group, "_pid"])
    return ranked.withColumn(
        "_rank", F.col("_offset") + F.col("_local") - F.col("_first_local")
    ).drop("_pid", "_local", "_first_local", "_offset")


def exact_medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, median) with the mean of the two middle values for an even count."""
    counts = df.where(F.col(value).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    ranked = rank_within_group(df.select(group, value), group, value).join(counts, group)
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.ceil((F.col("_n") - 1) / 2)
    middle = ranked.where((F.col("_rank") == lo) | (F.col("_rank") == hi))
    return middle.groupBy(group).agg(F.avg(value).alias("median"))


def nearest_rank_quantiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """(group, one column per quantile): the value at 0-based rank round((n - 1) q)."""
    counts = df.where(F.col(value).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    ranked = rank_within_group(df.select(group, value), group, value).join(counts, group)
    return ranked.groupBy(group).agg(
        *[
            F.max(
                F.when(F.col("_rank") == F.round((F.col("_n") - 1) * q).cast("bigint"), F.col(value))
            ).alias(name)
            for name, q in quantiles.items()
        ]
    )
