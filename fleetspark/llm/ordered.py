"""Total orders over distributed rows: places in a global sort and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.session import ensure_checkpoint_dir


def slice_of(place: str) -> Column:
    """The range partition that a ``place`` of ``in_order`` lies in."""
    return F.shiftright(F.col(place), 33)


def in_order(rows: DataFrame, *order: Column | str, place: str = "_place") -> DataFrame:
    """``rows`` range-partitioned and sorted by ``order``, with an increasing number.

    The result is checkpointed, so the numbers stay the same however often it is read.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    return (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(place, F.monotonically_increasing_id())
        .checkpoint()
    )


def running_total(placed: DataFrame, value: str, total: str, place: str = "_place") -> DataFrame:
    """Add ``total``: the sum of ``value`` over all rows placed before this one.

    Each slice sums its own rows; only one number per slice meets in a single window.
    """
    ordered = placed.withColumn("_slice", slice_of(place))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ordered.groupBy("_slice").agg(F.sum(value).alias("_sum"))
        .select("_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    )
    inside = Window.partitionBy("_slice").orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ordered.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(offsets, "_slice")
        .withColumn(total, F.col("_inside") + F.col("_offset"))
        .drop("_slice", "_inside", "_offset")
    )
