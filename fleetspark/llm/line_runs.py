"""Runs of lines that documents repeat, found with a suffix array over line ids.

All documents' lines form one long sequence of ids, with a gap after each document. Prefix
doubling sorts the suffixes by their first 1, 2, 4 ... lines: the rank for a double length
comes from the ranks of both halves. Suffixes that differ from all others drop out after each
round, and sorting ends when none is left.

Suffixes that start with the same lines are an interval of the suffix array. The earliest one
and the number of lines name the interval. Every suffix descends to the deepest interval in
which an earlier one lies: that is the longest run from here on that occurred before. It takes
one step for each sorted length, longest first. A run that reaches no further than the one
that starts a line before it is a part of that run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.ordered import in_order, running_total
from fleetspark.session import ensure_checkpoint_dir

#: Groups that may be sent to every task: a few kilobytes.
SENT_GROUPS = 1000


def line_sequence(documents: DataFrame, min_lines: int, min_chars: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``at`` (place in the sequence of all lines), ``doc``, ``line`` (from 0, blank lines
    included), ``id`` (hash of the trimmed line) and ``counts_from`` (how many lines from here
    on have ``min_chars`` characters, ``min_lines`` or the whole document at most) of every line
    that is not blank."""
    lines = F.split(F.coalesce(F.col(text_column), F.lit("")), "\n")
    hashes = F.transform(lines, lambda x, i: F.struct(i.alias("line"), F.when(F.trim(x) != "", F.xxhash64(F.trim(x))).alias("id"), F.length(F.trim(x)).alias("chars")))

    def counts_from(i: Column) -> Column:
        least, chars = F.lit(min_lines), [F.coalesce(F.get("lines", i + k)["chars"], F.lit(0)) for k in range(min_lines - 1)]
        for n in range(min_lines - 1, 0, -1):
            least = F.when(sum(chars[:n], F.lit(0)) >= min_chars, n).otherwise(least)
        return F.when(i == 0, F.least(least, F.size("lines"))).otherwise(least)

    texts = documents.select(F.col(id_column).alias("doc"), F.filter(hashes, lambda x: x["id"].isNotNull()).alias("lines"))
    texts = texts.select("doc", F.transform("lines", lambda x, i: F.struct(x["line"].alias("line"), x["id"].alias("id"), counts_from(i).alias("counts_from"))).alias("lines"))
    placed = in_order(texts.withColumn("n", F.size("lines").cast("long") + 1), "doc", F.xxhash64("lines"))
    starts = running_total(placed.select("_place", "n"), "n", "start").select("_place", "start")
    return placed.join(starts, "_place").select("doc", "start", F.posexplode("lines").alias("i", "l")).select(
        (F.col("start") + F.col("i")).alias("at"), "doc", "l.line", "l.id", "l.counts_from"
    )


def _with_group(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns of their group in ``groups``, which has its size as ``n``.

    The largest groups go to every task, so that none of them meets in one.
    """
    of_group = F.struct(*[c for c in groups.columns if c not in keys])
    large = groups.orderBy(F.desc("n")).limit(SENT_GROUPS).select(*keys, of_group.alias("_large"))
    dealt = rows.join(F.broadcast(large), keys, "left").withColumn("_deal", F.when(F.col("_large").isNull(), F.xxhash64(*keys)).otherwise(F.xxhash64("at")))
    others = groups.select(*keys, F.xxhash64(*keys).alias("_deal"), of_group.alias("_other"))
    found = dealt.join(others, [*keys, "_deal"], "left").withColumn("_group", F.coalesce("_large", "_other"))
    return found.where(F.col("_group").isNotNull()).select(*rows.columns, "_group.*")


def _ranked(suffixes: DataFrame) -> DataFrame:
    """``at`` and ``rank`` of the suffixes whose (``first``, ``second``) occurs more than once."""
    pairs = suffixes.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranks = in_order(pairs, "first", "second", place="rank")
    return _with_group(suffixes, ranks, ["first", "second"]).select("at", "rank").checkpoint()


def suffix_ranks(lines: DataFrame) -> list[DataFrame]:
    """Ranks of all suffixes that repeat by their first 1, 2, 4 ... lines, until none does."""
    ranks, levels = _ranked(lines.select("at", F.col("id").alias("first"), F.lit(0).alias("second"))), []
    while not ranks.isEmpty():
        levels.append(ranks)
        ahead = ranks.select((F.col("at") - (1 << len(levels) - 1)).alias("at"), F.col("rank").alias("second"))
        ranks = _ranked(ranks.withColumnRenamed("rank", "first").join(ahead, "at"))
    return levels


def longest_earlier(levels: list[DataFrame]) -> DataFrame:
    """``at``, ``length`` and ``origin`` of the longest run from each line on that also starts at
    an earlier line, and where it does so first."""
    state = ["at", "length", "origin"]
    found = levels[0].limit(0).select("at", F.lit(0).cast("long").alias("length"), F.col("at").alias("origin"))
    for level in reversed(range(len(levels))):
        ranks = levels[level]
        # The earliest suffix of an interval may lie in a smaller one already, so it joins in again.
        within = found.unionByName(found.select(F.col("origin").alias("at"), "length", "origin").distinct())
        further = within.withColumn("_next", F.col("at") + F.col("length")).join(ranks.select(F.col("at").alias("_next"), "rank"), "_next")
        starting = ranks.join(found, "at", "left_anti").select("at", F.lit(0).cast("long").alias("length"), F.lit(-1).cast("long").alias("origin"), "rank")
        members = starting.unionByName(further.select(*state, "rank"))
        intervals = members.groupBy("length", "origin", "rank").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("earliest")).where("n > 1")
        deeper = _with_group(members, intervals, ["length", "origin", "rank"]).where("at > earliest")
        deeper = deeper.select("at", (F.col("length") + (1 << level)).alias("length"), F.col("earliest").alias("origin"))
        found = found.unionByName(deeper).groupBy("at").agg(F.max(F.struct("length", "origin")).alias("_best")).select("at", "_best.*").checkpoint()
    return found


def repeated_runs(
    documents: DataFrame, min_lines: int = 3, min_chars: int = 100, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Maximal runs of lines that occurred before, in order of document id: id, ``first_line``,
    ``last_line`` and the earliest copy's ``copy_of`` and ``copy_line``. The first copy is never
    listed. A run counts if it has ``min_lines`` lines or ``min_chars`` characters, or if it is
    a whole document.

    Lines are compared without outer blanks, and blank lines between them don't count. Null
    and empty texts have no runs. Of rows that share an id, the later ones repeat the first.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    lines = line_sequence(documents, min_lines, min_chars, id_column, text_column).checkpoint()
    levels = suffix_ranks(lines)
    name = lambda at, doc, line: lines.select(F.col("at").alias(at), F.col("doc").alias(doc), F.col("line").alias(line))
    if not levels:
        return name("at", id_column, "first_line").join(name("at", "copy_of", "copy_line"), "at").select(
            id_column, "first_line", F.col("first_line").alias("last_line"), "copy_of", "copy_line"
        ).limit(0)
    longest = longest_earlier(levels).withColumn("end", F.col("at") + F.col("length") - 1)
    before = longest.select((F.col("at") + 1).alias("at"), F.col("end").alias("_reached"))
    runs = (
        longest.join(before, "at", "left").where("_reached IS NULL OR _reached < end")
        .join(lines.select("at", "counts_from", F.col("doc").alias(id_column), F.col("line").alias("first_line")), "at")
        .where("length >= counts_from").join(name("end", "_doc", "last_line"), "end")
        .select("at", "origin", id_column, "first_line", "last_line").checkpoint()
    )
    origins = runs.groupBy("origin").agg(F.count(F.lit(1)).alias("n")).join(name("origin", "copy_of", "copy_line"), "origin")
    return _with_group(runs, origins, ["origin"]).select(id_column, "first_line", "last_line", "copy_of", "copy_line")


def without_repeated_runs(documents: DataFrame, runs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with the lines of ``runs`` deleted; ids must be unique here."""
    spans = runs.groupBy(F.col(id_column).alias("_id")).agg(F.collect_list(F.struct("first_line", "last_line")).alias("_spans"))
    kept = F.filter(F.split(text_column, "\n"), lambda x, i: ~F.exists("_spans", lambda s: i.between(s["first_line"], s["last_line"])))
    return documents.join(spans, documents[id_column] == spans["_id"], "left").withColumn(
        text_column, F.when(F.col("_spans").isNull(), F.col(text_column)).otherwise(F.array_join(kept, "\n"))
    ).drop("_id", "_spans")
