"""Mixing sources to target weights by weighted sampling without replacement.

Each document draws an exponential key scaled by its quality weight; taking documents by
ascending key is Efraimidis-Spirakis sampling. A source is passed through completely as
often as its target allows, and the rest comes from a prefix of the source's key order.
Where that prefix ends is found in two steps: sums over key ranges locate one range, and
only that range is sorted and summed document by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
DOCUMENTS_PER_RANGE = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plausible_word_length(text: Column, words: Column) -> Column:
    """Quality weight: texts whose words have a usual mean length count double."""
    mean = F.coalesce(F.length(text), F.lit(0)) / F.greatest(words, F.lit(1))
    return F.when(mean.between(3, 12), F.lit(1.0)).otherwise(F.lit(0.5))


def cyclic_weights(*weights: float):
    """Weights dealt to the sources in code point order, null last, repeating."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))


def source_targets(sizes: DataFrame, weight: Column, share: float, most_passes: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    The targets share ``share`` times all sizes by weight; none exceeds ``most_passes``
    times its source, and what is cut off goes to the others by weight. That is one common
    level per unit of weight, found over the sources sorted by where they reach their cap.
    """
    everything = Window.partitionBy()
    by_cap = Window.orderBy("_ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    capped = F.coalesce(F.sum("_cap").over(by_cap), F.lit(0.0))
    open_weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(by_cap), F.lit(0.0))
    level = (share * F.sum("source_size").over(everything) - capped) / open_weight
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_cap", F.col("source_size") * float(most_passes))
        .withColumn("_ratio", F.col("_cap") / F.col("_weight"))
        .withColumn("_level", level)
        # The first source in this order that stays below its cap fixes the level for all after it.
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct(F.row_number().over(Window.orderBy("_ratio", F.col("source").asc_nulls_last())).alias("n"), F.col("_level").alias("level")))).over(everything)["level"])
        .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap"))))
        .drop("_weight", "_cap", "_ratio", "_level")
    )


def mix_sources(
    documents: DataFrame, weight: Column, share: float = 1.5, most_passes: int = 2, seed: int = 17,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """``documents`` with ``_size`` (words), ``_source_size``, ``_target`` and ``_passes``:
    how often the mix takes each document.

    ``weight`` is an expression over one row per ``source``. Every document counts once as
    often as complete passes fit the target; the last pass takes the prefix that comes
    nearest to it. The draw depends on seed, id and text only, so reruns agree, and a row
    repeated with its id is taken or left as a whole. Empty texts have size 0.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text, size = F.col(text_column), word_count(F.col(text_column))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), text), 11) + 1) / float(1 << 53)
    sized = documents.withColumn("_size", size).withColumn("_key", -F.log(uniform) / plausible_word_length(text, F.col("_size")))
    draws = sized.select(F.col(source_column).alias("source"), F.col("_size"), "_key").checkpoint()

    ranges = max(64, draws.count() // DOCUMENTS_PER_RANGE)
    draws = draws.withColumn("_range", F.floor((1 - F.exp(-F.col("_key"))) * ranges))
    by_range = draws.groupBy("source", "_range").agg(F.sum("_size").alias("_words"))
    totals = by_range.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(totals, weight, share, most_passes).withColumn(
        "_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    ).withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size")).checkpoint()

    up_to = Window.partitionBy("source").orderBy("_range")
    joined = by_range.withColumn("_after", F.sum("_words").over(up_to)).alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    last_range = joined.where(F.col("_after") >= F.col("_rest")).groupBy("t.source").agg(
        F.min(F.struct("_range", (F.col("_after") - F.col("_words")).alias("_before"), "_rest")).alias("_end")
    )
    cutoff = (
        draws.alias("d").join(last_range.alias("l"), F.col("d.source").eqNullSafe(F.col("l.source")) & (F.col("d._range") == F.col("l._end._range")))
        .select("d.source", "_key", "_size", "_end", F.sum("_size").over(Window.partitionBy("d.source").orderBy("_key")).alias("_sum"))
        .withColumn("_taken", F.col("_end._before") + F.col("_sum") - F.col("_size") / 2 <= F.col("_end._rest"))
        .groupBy("source").agg(
            F.max(F.when(F.col("_taken"), F.col("_key"))).alias("_last_key"), F.min("_key").alias("_first_key")
        )
        # Nothing taken here: the prefix ends just before this range.
        .select(F.col("source").alias("_source"), F.coalesce("_last_key", F.col("_first_key") * (1 - 1e-12)).alias("_cutoff"))
    )
    plan = targets.join(cutoff, targets["source"].eqNullSafe(cutoff["_source"]), "left").select(
        F.col("source").alias("_of"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"), "_whole", "_cutoff"
    ).checkpoint()
    extra = F.when(F.col("_key") <= F.col("_cutoff"), F.lit(1)).otherwise(F.lit(0))
    return (
        sized.join(plan, sized[source_column].eqNullSafe(plan["_of"]))
        .withColumn("_passes", F.least(F.col("_whole") + extra, F.lit(most_passes)).cast("int"))
        .drop("_of", "_whole", "_cutoff", "_key")
    )
