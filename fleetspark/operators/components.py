"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest node) for all nodes of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are linked to the smallest node around it. The links of a component
    become a star after a number of rounds that grows with the logarithm of its size, and
    no step makes more links than there were. Each round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    down = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        centre = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
        larger = both.where(F.col("b") > F.col("a")).join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a")
        down = (
            smaller.select("a", F.col("m").alias("b"))
            .unionByName(smaller.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b")))
            .distinct().checkpoint()
        )
        # Equal link sets have equal counts and sums of hashes.
        now = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
