"""Benchmark decontamination with a positional inverted index of the corpus.

A benchmark text is cut into windows of consecutive words. Of each window the three terms that
are rarest in the corpus stand for it: only their postings (document, position) are stored.
Moving each list back by the term's offset in the window gives places where the window could
start, and two lists must name the same place. Those candidates are then compared with the
document's own words. Exact phrases have all words in place. Proximity matches have two rare
terms at their distance and most of the other words.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.session import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII but digits and lower-case letters parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Stands behind a text's last word. A full stop parts words, so it is none itself.
END = "."
EXACT, NEAR = "exact", "near"

#: Terms of a benchmark that may be sent to every task: a few megabytes.
BROADCAST_TERMS = 100_000


def words_of(text: Column) -> Column:
    """The words of ``text``, A-Z lower-cased. The first and the last may be empty."""
    return F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS)


def _small_side(terms: DataFrame) -> DataFrame:
    """``terms``, to be broadcast if there are few enough; otherwise Spark joins by sorting."""
    terms = terms.checkpoint()
    return F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms


def benchmark_windows(benchmark: DataFrame, length: int, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Distinct ``item`` (id as text), ``window`` (its words joined by spaces), ``n``."""
    words = benchmark.select(F.col(id_column).cast("string").alias("item"), F.array_remove(words_of(F.col(text_column)), "").alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    return (
        words.select("item", "w", F.explode(starts).alias("s"))
        .select("item", F.slice("w", F.col("s"), F.lit(length)).alias("w"))
        .select("item", F.array_join("w", " ").alias("window"), F.size("w").alias("n"))
        .distinct()
    )


class Search(NamedTuple):
    """What documents share with benchmark texts. A row is known by ``_id`` and ``_hash`` (of its text)."""

    texts: DataFrame  # one row per document
    lengths: DataFrame  # ``n_words`` of each distinct row
    places: DataFrame  # ``first_word``, ``n``, ``window``, ``agree`` (words in place) of each match
    windows: DataFrame  # as ``benchmark_windows``


def _search(documents: DataFrame, benchmark: DataFrame, window: int, near_from: float, id_column: str, text_column: str) -> Search:
    ensure_checkpoint_dir(documents.sparkSession)
    # Inside a struct a null id equals another, so such rows find their hits too.
    texts = documents.select(F.struct(F.col(id_column).alias("id")).alias("_id"), F.xxhash64(text_column).alias("_hash"), F.col(text_column).alias("_text"))
    windows = benchmark_windows(benchmark, window).where(F.col("item").isNotNull()).checkpoint()
    terms = windows.select("window", "n", F.posexplode(F.split("window", " ")).alias("offset", "term")).distinct()
    vocabulary = _small_side(terms.select("term").distinct())

    spoken = texts.select("_id", "_hash", words_of(F.col("_text")).alias("_words"))
    frequency = spoken.select(F.explode("_words").alias("term")).join(vocabulary, "term", "left_semi").groupBy("term").count()
    # A changed word is often the rarest one, so any two of the three rarest make a pair. Words that
    # the corpus lacks shorten a window's list. Too short a list leaves no near match.
    pair = lambda a, b: F.struct(F.get("rare", F.lit(a)).alias("first"), F.get("rare", F.lit(b)).alias("second"))
    pairs = F.when(F.size("rare") == 1, F.array(pair(0, 0))).when(F.size("rare") == 2, F.array(pair(0, 1))).otherwise(F.array(pair(0, 1), pair(0, 2), pair(1, 2)))
    chosen = (
        terms.join(frequency, "term").groupBy("window", "n")
        .agg(F.sort_array(F.collect_list(F.struct("count", "offset", "term"))).alias("rare"))
        .where(F.size("rare") >= near_from * F.col("n"))
        .select("window", "n", F.inline(pairs)).checkpoint()
    )
    # The end mark and the empty strings before it are indexed too: they tell a text's length.
    marks = documents.sparkSession.range(1).select(F.explode(F.array(F.lit(""), F.lit(END))).alias("term"))
    anchors = _small_side(chosen.select(F.col("first.term").alias("term")).union(chosen.select("second.term")).union(marks).distinct())
    postings = spoken.select("_id", "_hash", F.posexplode(F.concat("_words", F.array(F.lit(END)))).alias("position", "term"))
    index = postings.join(anchors, "term", "left_semi").distinct().checkpoint()
    lengths = index.where(F.col("term").isin("", END)).groupBy("_id", "_hash").agg(
        F.sum(F.when(F.col("term") == END, F.col("position")).otherwise(-1)).cast("long").alias("n_words")
    )

    first = index.join(chosen.select("window", "n", "second", F.col("first.term").alias("term"), F.col("first.offset").alias("offset")), "term")
    places = first.select("_id", "_hash", "window", "n", (F.col("position") - F.col("offset")).alias("start"), F.col("second.term").alias("term"), (F.col("position") - F.col("offset") + F.col("second.offset")).alias("position"))
    found = places.where("start >= 0").join(index, ["_id", "_hash", "term", "position"], "left_semi")
    candidates = found.groupBy("_id", "_hash").agg(F.collect_set(F.struct("start", "n", "window")).alias("_places"))

    def compared(place: Column) -> Column:
        here = F.slice("_words", place["start"] + 1, place["n"])
        in_place = F.size(F.filter(F.zip_with(here, F.split(place["window"], " "), lambda a, b: a == b), lambda same: same))
        agree = F.when(F.array_join(here, " ") == place["window"], place["n"]).otherwise(in_place)
        before = F.when(F.col("_words")[0] == "", 1).otherwise(0)
        return F.struct((place["start"] - before).alias("first_word"), place["n"].alias("n"), place["window"].alias("window"), agree.alias("agree"))

    # Only documents with candidates are read again for the comparison word by word.
    matched = (
        texts.join(candidates, ["_id", "_hash"]).dropDuplicates(["_id", "_hash"])
        # Behind a generator the words are made once, not for each place.
        .select("_id", "_hash", "_places", F.explode(F.array(words_of(F.col("_text")))).alias("_words"))
        .select("_id", "_hash", F.explode(F.transform("_places", compared)).alias("_place"))
        .select("_id", "_hash", "_place.*").where(F.col("agree") >= near_from * F.col("n")).checkpoint()
    )
    return Search(texts.select("_id", "_hash"), lengths, matched, windows)


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, near_from: float = 0.8,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Where documents repeat benchmark windows: id, ``item``, ``first_word`` (from 0), ``n``
    (words) and ``kind``.

    An ``exact`` match has all words of the window in order. A ``near`` one has two of its three
    rarest words at their distance and at least ``near_from`` of all words in place. Rows that repeat
    an id with its text are listed once. Null texts match nothing.
    """
    found = _search(documents, benchmark, window, near_from, id_column, text_column)
    kind = F.when(F.col("agree") == F.col("n"), EXACT).otherwise(NEAR)
    return found.places.join(found.windows.select("window", "item"), "window").select(F.col("_id.id").alias(id_column), "item", "first_word", "n", kind.alias("kind"))


def contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20, near_from: float = 0.8,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Per document: id, ``n_words``, ``n_hit`` (words inside occurrences of a benchmark
    window), ``n_items`` (items with such windows), ``items_sha256`` (of their sorted ids,
    comma-joined), ``contaminated`` (at least one hit word in ``one_in``) and ``near_items``
    (sorted ids of the items that ``benchmark_matches`` finds only nearly).

    An item with fewer words than ``window`` is one window; one without words is ignored, as
    are items without an id. Null texts have no words. Repeated rows get equal answers.
    """
    found = _search(documents, benchmark, window, near_from, id_column, text_column)
    row, exact = ["_id", "_hash"], F.col("agree") == F.col("n")
    words = F.flatten(F.collect_set(F.when(exact, F.sequence("first_word", F.col("first_word") + F.col("n") - 1))))
    hits = found.places.groupBy(*row).agg(F.size(F.array_distinct(words)).alias("_n_hit"))
    items = (
        found.places.select(*row, "window", exact.alias("exact")).distinct().join(found.windows.select("window", "item"), "window")
        .groupBy(*row).agg(F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("_items"), F.collect_set("item").alias("_all"))
    )
    n_words, n_hit, named = F.coalesce("n_words", F.lit(0)).cast("long"), F.coalesce("_n_hit", F.lit(0)).cast("long"), F.coalesce("_items", F.array().cast("array<string>"))
    return (
        found.texts.join(found.lengths, row, "left").join(hits.join(items, row), row, "left")
        .select(
            F.col("_id.id").alias(id_column), n_words.alias("n_words"), n_hit.alias("n_hit"), F.size(named).cast("long").alias("n_items"),
            F.sha2(F.array_join(named, ","), 256).alias("items_sha256"),
            ((n_hit > 0) & (one_in * n_hit >= n_words)).alias("contaminated"),
            F.coalesce(F.sort_array(F.array_except("_all", "_items")), F.array().cast("array<string>")).alias("near_items"),
        )
    )
