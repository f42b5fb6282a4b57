"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves of one tree per group, and the groups' roots are leaves of a last tree. A
leaf's place is its rank among the ids of its group. No row is sorted to find it: the ids are
kept as bitmaps, of which only words with a bit set exist, and directories count the bits
before each word. Nodes then meet under the number of their run, each in the slot of its place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.ordered import in_order, running_total
from fleetspark.session import ensure_checkpoint_dir

#: Nodes of one run, which share a parent: two to the power of this.
RUN_BITS = 4
#: Entries of one directory, likewise. Three of these and the word's 6 bits leave 13 bits of an id.
DIRECTORY_BITS = 15
#: The word of rows without an id, before all others.
NO_ID = -(1 << 57) - 1
PATH = "array<struct<before: string, after: string>>"


def digest_of(*columns: Column) -> Column:
    """Hex SHA-256 of values, each as its length in bytes, a colon and its text; null is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _bitmaps(rows: DataFrame) -> DataFrame:
    """``_bits`` of every word of each group's bitmap, the bits ``_before`` it, and all (``_size``)."""
    words = rows.groupBy("_group", "_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")).checkpoint()
    directories = [words.select("_group", F.col("_word").alias("_at"), F.bit_count("_bits").cast("long").alias("_n"))]
    for up in (DIRECTORY_BITS,) * 3 + (63,):
        directories.append(directories[-1].groupBy("_group", F.shiftright("_at", up).alias("_at")).agg(F.sum("_n").alias("_n")))
    # Only the sign is left of the topmost places, so a group has two entries at most.
    top = directories.pop()
    whole = Window.partitionBy("_group")
    before = whole.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    known = top.select("_group", "_at", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("_size"))
    for up in (63,) + (DIRECTORY_BITS,) * 3:
        entries = directories.pop().withColumn("_up", F.shiftright("_at", up))
        inside = Window.partitionBy("_group", "_up").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
        known = (
            entries.withColumn("_inside", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
            .join(known.withColumnRenamed("_at", "_up"), ["_group", "_up"])
            .select("_group", "_at", (F.col("_before") + F.col("_inside")).alias("_before"), "_size")
        )
    return words.join(known.withColumnRenamed("_at", "_word"), ["_group", "_word"])


def _runs(nodes: DataFrame) -> list[DataFrame]:
    """Runs of nodes, level by level: ``_slots`` with the digests of a run, and its own ``_digest``.

    ``nodes`` has ``_group``, ``_place``, ``_digest`` and the ``_size`` of the group. A group's
    last run has all its nodes; ``_size`` counts the runs beside it, itself included.
    """
    levels, most = [], nodes.agg(F.max("_size")).first()[0] or 0
    while most > 1:
        slot = F.col("_place").bitwiseAND((1 << RUN_BITS) - 1)
        slots = F.array(*[F.min(F.when(slot == s, F.col("_digest"))) for s in range(1 << RUN_BITS)])
        levels.append(
            nodes.where("_size > 1").groupBy("_group", F.shiftright("_place", RUN_BITS).alias("_place"))
            .agg(slots.alias("_slots"), F.max("_size").alias("_size"))
            .select("_group", "_place", "_slots", F.sha2(F.array_join("_slots", ""), 256).alias("_digest"),
                    F.shiftright(F.col("_size") + ((1 << RUN_BITS) - 1), RUN_BITS).alias("_size"))
            .checkpoint()
        )
        nodes, most = levels[-1], (most + (1 << RUN_BITS) - 1) >> RUN_BITS
    return levels


def _siblings(slots: Column, slot: Column) -> Column:
    """The digests beside a slot, as the next step of a path."""
    return F.array(F.struct(
        F.array_join(F.slice(slots, F.lit(1), slot), "").alias("before"),
        F.array_join(F.slice(slots, slot + 2, F.lit(1 << RUN_BITS)), "").alias("after"),
    ))


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The runs of the lowest level with the ``_path`` from each to the root.

    ``tops`` has the path from every group's root on, and its ``_subroot``.
    """
    below = None
    for level in reversed(levels):
        found = level.where("_size = 1").join(tops, "_group")
        if below is not None:
            found = found.unionByName(level.where("_size > 1").join(below, ["_group", "_place"]))
        slot = F.col("_slot").cast("int")
        below = found.select("_group", "_place", "_slots", "_path", "_subroot", F.posexplode("_slots").alias("_slot", "_digest")).where("_digest IS NOT NULL").select(
            "_group", (F.shiftleft("_place", RUN_BITS) + slot).alias("_place"), F.concat(_siblings(F.col("_slots"), slot), "_path").alias("_path"), "_subroot"
        )
    return found.select("_group", "_place", "_slots", "_path", "_subroot")


def with_proofs(rows: DataFrame, id_column: str = "doc_id", group_column: str = "source", leaf_column: str = "leaf") -> DataFrame:
    """``rows`` with ``merkle``: the ``path`` of siblings from the leaf to the ``root``, and the
    ``subroot`` of the row's group.

    ``leaf_column`` holds each row's digest; other columns are carried along, so pass narrow
    rows. Leaves lie in the order of their ids, groups in that of their names as bytes; those
    that are null come first. Rows with the same id in one group share a leaf: the smallest of
    their digests, so that rows which differ from it do not lead to the root. An empty table
    has an empty manifest.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    number = F.col(id_column).cast("long")
    keyed = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit("")).alias("_group"),
        F.coalesce(F.shiftright(number, 6), F.lit(NO_ID)).alias("_word"), F.coalesce(number.bitwiseAND(63), F.lit(0)).cast("int").alias("_bit"),
        F.col(leaf_column).alias("_digest"), F.struct(*[rows[c] for c in rows.columns]).alias("_row"),
    )
    lower = F.col("_bits").bitwiseAND(F.expr("~shiftleft(-1L, _bit)"))
    placed = keyed.join(_bitmaps(keyed.select("_group", "_word", "_bit")), ["_group", "_word"]).select(
        "_group", (F.col("_before") + F.bit_count(lower)).alias("_place"), "_size", "_digest", "_row"
    ).checkpoint()

    levels = _runs(placed)
    alone = placed.where("_size = 1").groupBy("_group").agg(F.min("_digest").alias("_digest"))
    subroots = reduce(DataFrame.unionByName, [level.where("_size = 1").select("_group", "_digest") for level in levels], alone)
    groups = running_total(in_order(subroots, "_group").withColumn("_one", F.lit(1)), "_one", "_nth").checkpoint()
    n_groups = groups.count()
    tree = _runs(groups.select(F.lit("").alias("_group"), F.col("_nth").alias("_place"), "_digest", F.lit(n_groups).cast("long").alias("_size")))
    root = (tree[-1] if tree else groups).select("_digest").first()

    nothing = F.array().cast(PATH)
    tops = groups.select("_group", "_digest", "_nth", nothing.alias("_path"))
    if tree:
        start = rows.sparkSession.range(1).select(F.lit("").alias("_group"), nothing.alias("_path"), F.lit("").alias("_subroot"))
        runs = _with_paths(tree, start).select(F.col("_place").alias("_run"), "_slots", "_path")
        slot = F.col("_nth").bitwiseAND((1 << RUN_BITS) - 1).cast("int")
        tops = tops.drop("_path").withColumn("_run", F.shiftright("_nth", RUN_BITS)).join(runs, "_run").withColumn("_path", F.concat(_siblings(F.col("_slots"), slot), "_path"))
    tops = tops.select("_group", "_path", F.col("_digest").alias("_subroot")).checkpoint()

    single = alone.join(tops, "_group").select("_group", F.lit(0).cast("long").alias("_place"), F.lit(None).cast("array<string>").alias("_slots"), "_path", "_subroot")
    runs = single.unionByName(_with_paths(levels, tops)) if levels else single
    slot = F.col("_leaf_place").bitwiseAND((1 << RUN_BITS) - 1).cast("int")
    path = F.when(F.col("_slots").isNull(), F.col("_path")).otherwise(F.concat(_siblings(F.col("_slots"), slot), "_path"))
    proven = placed.select("_group", F.col("_place").alias("_leaf_place"), F.shiftright("_place", RUN_BITS).alias("_place"), "_row").join(runs, ["_group", "_place"])
    return proven.select("_row.*", F.struct(path.alias("path"), F.col("_subroot").alias("subroot"), F.lit(root[0] if root else None).cast("string").alias("root")).alias("merkle"))
