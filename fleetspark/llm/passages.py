"""Passages that documents repeat, exactly or nearly, wherever they stand in a text.

Edited copies are found among whole lines: MinHash bands bring similar lines together, their
exact Jaccard similarity decides, and components of similar lines are classes.

Exact copies also stand inside lines, and line breaks move when text is copied. So texts are
cut by content as well: before each word whose hash is the lowest for some words around. A
copied passage is cut into the same pieces in every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.components import connected_components
from fleetspark.session import ensure_checkpoint_dir

U = np.uint64
SHINGLE = 5
#: A cut word has the lowest hash among this many words on either side.
REACH = 8
#: Text without such words, as one word over and over, is cut after this many.
LONGEST = 48
ODD = U(0x9E3779B97F4A7C15)
_random = np.random.default_rng(5)
BYTE = _random.integers(1 << 63, size=256, dtype=U)
IN_WORD = np.array([b not in b" \t\n\x0b\x0c\r" for b in range(256)])
FACTORS = _random.integers(1 << 63, size=1 << 13, dtype=U) * U(2) + U(1)


def tune_bands(similarity: float, recall: float, rows: int = 4) -> int:
    """The fewest bands of ``rows`` MinHashes that find pairs of ``similarity`` with ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(29))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    base, inverse = int(ODD), pow(int(ODD), -1, 1 << 64)
    return tuple(np.cumprod(np.r_[U(1), np.full(size, b, U)]) for b in (base, inverse))


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of ``values`` that doesn't depend on where it stands."""
    up, down = _powers(1 << max(16, len(values).bit_length()))
    sums = np.r_[U(0), np.cumsum(values * up[: len(values)])]
    return _mixed((sums[ends] - sums[starts]) * down[starts])


class Paragraphs:
    """The content-defined pieces of some texts, or their lines, of at least ``least`` words each.

    The texts lie in one array, with words of a zero byte between them, so that no text's
    cuts depend on its neighbours.
    """

    GAP = b" \0" * REACH + b" "

    def __init__(self, texts: list[str | None], lines: bool = False, least: int = SHINGLE):
        data = np.frombuffer(self.GAP + self.GAP.join((t or "").replace("\0", " ").encode("utf-8") for t in texts).lower() + self.GAP, np.uint8)
        edge = np.flatnonzero(np.diff(np.r_[False, IN_WORD[data], False].view(np.int8)))
        self.words = words = _span_hashes(BYTE[data], edge[::2], edge[1::2])
        gap = data[edge[::2]] == 0
        n = len(words)
        turn = np.r_[True, gap[1:] != gap[:-1]]
        if lines:
            breaks = np.cumsum(data == ord("\n"))[edge[::2]]
            starts = np.flatnonzero(turn | np.r_[True, breaks[1:] != breaks[:-1]])
        else:
            starts = self._cuts(words, gap, turn)
        ends = np.r_[starts[1:], n]
        # The n-th text lies after gap n * REACH; gaps don't count as words.
        text = np.cumsum(gap)[starts] // REACH - 1
        long = (ends - starts >= max(least, SHINGLE)) & ~gap[starts]
        begins = np.flatnonzero(turn & ~gap)
        self.text, self.starts, self.ends = text[long], starts[long], ends[long]
        self.first_word = self.starts - begins[np.searchsorted(begins, self.starts, side="right") - 1] if len(begins) else self.starts
        self.ids = _span_hashes(words, self.starts, self.ends).view("i8")

    @staticmethod
    def _cuts(words: np.ndarray, gap: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """Where pieces start by content."""
        rank = _mixed(words * FACTORS[0] + np.where(np.r_[True, gap[:-1]], U(0), np.r_[U(0), words[:-1]]))
        rank[gap] = np.iinfo(U).max
        lowest = rank
        for step in (1, 2, 4):  # of 2, 4 and at last 8 words from here on
            lowest = np.minimum(lowest[:-step], lowest[step:])
        n = len(words)
        inner = np.arange(REACH, n - REACH)
        cut = np.zeros(n, bool)
        cut[inner] = (rank[inner] < lowest[inner - REACH]) & (rank[inner] < lowest[inner + 1])
        starts = np.flatnonzero(cut | turn)
        lengths = np.diff(starts, append=n)
        if lengths.max() > LONGEST:
            pieces = -(-lengths // LONGEST)
            inside = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts = np.repeat(starts, pieces) + inside * LONGEST
        return starts

    def shingles(self) -> np.ndarray:
        """A hash of the five words from each word on."""
        n = len(self.words) - SHINGLE + 1
        return _mixed(sum(self.words[i : i + n] * FACTORS[i + 1] for i in range(SHINGLE)))

    def bands(self, bands: int, rows: int) -> np.ndarray:
        """One key per paragraph and band."""
        shingles, out = self.shingles(), []
        if not len(self.starts):
            return np.zeros((bands, 0), "i8")
        # Spans to reduce, alternating with what lies between them.
        spans = np.c_[self.starts, self.ends - SHINGLE + 1].ravel()
        spans = spans[:-1] if spans[-1] >= len(shingles) else spans
        for b in range(bands):
            key = np.full(len(self.starts), U(b + 1))
            for r in range(rows):
                key = _mixed(key * ODD + np.minimum.reduceat(_mixed(shingles * FACTORS[8 + b * rows + r]), spans)[::2])
            out.append(key.view("i8"))
        return np.array(out)


def _some_at_a_time(batches: Iterator[pd.DataFrame], size: int = 300) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), size):
            yield batch.iloc[at : at + size]


def _band_keys(documents: DataFrame, least: int, bands: int, rows: int) -> DataFrame:
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [Paragraphs(some["_text"].tolist(), True, least) for some in _some_at_a_time([batch])]
            # Copies within a batch are sent once.
            ids, first, n = np.unique(np.concatenate([p.ids for p in parts]), return_index=True, return_counts=True)
            for column in np.concatenate([p.bands(bands, rows) for p in parts], axis=1)[:, first]:
                yield pd.DataFrame({"key": column, "id": ids, "n": n})

    return documents.select("_text").mapInPandas(keys, "key long, id long, n long")


def _shingle_sets(documents: DataFrame, least: int) -> DataFrame:
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in _some_at_a_time(batches):
            p = Paragraphs(some["_text"].tolist(), True, least)
            shingles = p.shingles().astype(np.uint32).view("i4")
            ids, first = np.unique(p.ids, return_index=True)
            yield pd.DataFrame({"id": ids, "shingles": [shingles[a:b] for a, b in zip(p.starts[first], p.ends[first] - SHINGLE + 1)]})

    return documents.select("_text").mapInPandas(sets, "id long, shingles array<int>")


def _places(documents: DataFrame, lines: bool = False, least: int = SHINGLE) -> DataFrame:
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in _some_at_a_time(batches):
            p = Paragraphs(some["_text"].tolist(), lines, least)
            yield pd.DataFrame({"doc": some["_doc"].to_numpy()[p.text], "first_word": p.first_word, "end": p.first_word + p.ends - p.starts, "id": p.ids})

    return documents.where(F.col("_doc").isNotNull()).mapInPandas(places, "doc long, first_word int, end int, id long")


def _unlinked_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """``a``, ``b`` of different ``component`` whose ``shingles`` may be similar: none is missed.

    Similar sets share one of their first shingles when all are sorted alike, here rarest first.
    How many count as first follows from both sizes, so sets meet under a shingle and the size
    of the smaller one, in classes of under 2 %. Edited copies of one line, too far from each
    other, share only frequent shingles and never meet.
    """
    classes = 64
    size_class = lambda n: F.floor(F.log(n) * classes).cast("int")
    # Sets of n and m shingles are similar from this many common ones.
    common = lambda n, m: F.ceil((n + m) * (similarity / (1 + similarity)) - 1e-6)
    single = sets.select("id", "component", F.array_distinct("shingles").alias("shingles")).select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    ranked = single.join(single.groupBy("shingle").agg(F.count(F.lit(1)).alias("_lines")), "shingle").withColumn(
        "left", F.col("n") + 1 - F.row_number().over(Window.partitionBy("id").orderBy("_lines", "shingle"))
    )
    n, left = F.col("n"), F.col("left")
    first = ranked.where(left >= common(n, n * similarity)).checkpoint()
    smaller = first.where(left >= common(n, n)).select("shingle", size_class(n).alias("class"), F.col("id").alias("a"), n.alias("_n"), F.col("component").alias("_of_a"))
    fitting = F.filter(F.sequence(size_class(n * similarity), size_class(n)), lambda k: left >= common(n, F.greatest(F.ceil(F.exp(k / classes) - 1e-6), n * similarity)))
    larger = first.select("shingle", F.explode(fitting).alias("class"), F.col("id").alias("b"), "n", "component")
    return smaller.join(larger, ["shingle", "class"]).where("component != _of_a AND (_n < n OR _n = n AND a < b)").select("a", "b").distinct()


def similar_lines(documents: DataFrame, similarity: float, recall: float, least: int = SHINGLE) -> DataFrame:
    """``node``, ``component`` of the lines (of ``least`` words or more) that resemble another one.

    Within a band all lines are first compared with its most frequent one, which edited copies
    mostly come from. Where that leaves lines of a band apart, their rarest shingles tell
    which of them can be similar at all, and those are compared. So a band's links are complete,
    and a crowded band costs no more than its size, whether its lines are alike or not.
    """
    rows = 4
    band = Window.partitionBy("key")
    members = (
        _band_keys(documents, least, tune_bands(similarity, recall, rows), rows).groupBy("key", "id").agg(F.sum("n").alias("n"))
        .select("key", "id", F.max(F.struct("n", "id")).over(band)["id"].alias("centre"), F.count(F.lit(1)).over(band).alias("size"))
        .where("size > 1").checkpoint()
    )
    sets = _shingle_sets(documents, least).join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]).checkpoint()

    def links(pairs: DataFrame) -> DataFrame:
        a, b = F.col("_a"), F.col("_b")
        return (
            pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b")), "b")
            .where(F.size(F.array_intersect(a, b)) >= similarity * F.size(F.array_union(a, b))).select("a", "b")
        )

    joined = connected_components(links(members.where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()))
    # A band of two has been compared in full.
    named = members.where("size > 2").join(joined.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    torn = named.withColumn("_parts", F.min("component").over(band) != F.max("component").over(band)).where("_parts").select("id", "component").distinct()
    rest = links(_unlinked_pairs(sets.join(torn, "id"), similarity))
    return connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(rest))


def repeated_passages(
    documents: DataFrame, similarity: float = 0.8, recall: float = 0.99, min_words: int = 18,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Passages that occur in several documents: id, ``first_word``, ``n_words``,
    ``keep_id`` (the smallest id with a part of it) and ``removed`` (whether this copy goes).

    Of similar lines the first document's stays. Of exact pieces the first copy stays that no
    such line takes along. So a passage ends where text that stays meets text that goes, and
    one that stays for its edited copies may hold one that goes.

    ``min_words`` counts whole pieces: up to two thirds of a short passage lie in pieces that
    it shares with the text around it. Documents without such a passage have no row, nor have
    null and short texts. Rows that share an id count as one document.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("_doc"), F.col(text_column).alias("_text"))
    classes = similar_lines(texts, similarity, recall, min_words)
    lines = _places(texts, True, min_words).join(classes.withColumnRenamed("node", "id"), "id")
    first = lines.groupBy("component").agg(F.min("doc").alias("keep"), F.max("doc").alias("_last")).where("keep < _last").drop("_last")
    edited = lines.join(first, "component").select("doc", "first_word", "end", "keep", (F.col("keep") < F.col("doc")).alias("removed")).checkpoint()

    gone = edited.where("removed").groupBy("doc").agg(F.collect_list(F.struct("first_word", "end")).alias("gone"))
    whole = ~F.exists("gone", lambda g: (g["first_word"] < F.col("end")) & (F.col("first_word") < g["end"]))
    pieces = _places(texts).join(gone, "doc", "left").select("doc", "first_word", "end", "id", F.coalesce(whole, F.lit(True)).alias("whole")).checkpoint()
    shared = pieces.groupBy("id").agg(F.min("doc").alias("_first"), F.max("doc").alias("_last"), F.min(F.when(F.col("whole"), F.col("doc"))).alias("keep")).where("_first < _last AND keep IS NOT NULL")
    exact = pieces.join(shared, "id").select("doc", "first_word", "end", F.least("keep", "doc").alias("keep"), (F.col("keep") < F.col("doc")).alias("removed"))

    before = Window.partitionBy("doc", "removed").orderBy("first_word", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    return (
        edited.unionByName(exact).withColumn("_new", F.when(F.col("first_word") <= reached, 0).otherwise(1))
        .withColumn("run", F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc", "removed", "run").agg(F.min("first_word").alias("first_word"), (F.max("end") - F.min("first_word")).alias("n_words"), F.min("keep").alias("keep_id"))
        .where(F.col("n_words") >= min_words)
        .select(F.col("doc").alias(id_column), "first_word", "n_words", "keep_id", "removed")
    )
