"""SimHash near-duplicates: a self-join of the binary trie of all fingerprints.

Two fingerprints at most ``distance`` bits apart agree on at least one of ``distance + 1``
blocks of bits. So the trie is built once per block with that block's bits at the top:
fingerprints that share the block lie under one node, and all links between them lie below
it. Each task takes the subtrees of a key range, goes down pairs of nodes together, adds up
the bits in which they differ and drops a pair as soon as it exceeds the budget. Only links
that join parts not yet connected leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.components import connected_components
from fleetspark.session import ensure_checkpoint_dir

BITS = 64
HASH_SEED = 42
#: Pairs of nodes that a task holds at a time; more wait on its stack.
PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the word shingles, repeats included; 0 without words."""
    words = (text or "").encode("utf-8").lower().split()  # of bytes: A-Z and ASCII spaces only
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *[end + 1 for end in ends[:-1]]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1 :] or ends[-1:])], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(documents: DataFrame, shingle_words: int = 3, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """``documents`` with the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], "u8").view("i8"))

    return documents.withColumn(name, of(F.col(text_column)))


def trie_pairs(values: np.ndarray, top: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted distinct ``values`` that share the ``top`` highest bits and
    differ in at most ``distance`` bits.

    A node is a run of the sorted values; a pair of nodes is one row of the frontier.
    """
    if len(values) < 2:
        return
    keys = values >> np.uint64(BITS - top)
    edge = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    nodes = np.c_[edge[:-1], edge[1:]][np.diff(edge) > 1]
    # Columns: run a, run b, bits that differ so far.
    stack = [(top, np.c_[nodes[i : i + PAIRS_AT_ONCE], nodes[i : i + PAIRS_AT_ONCE], np.zeros(len(nodes[i : i + PAIRS_AT_ONCE]), np.int64)]) for i in range(0, len(nodes), PAIRS_AT_ONCE)]
    while stack:
        depth, pairs = stack.pop()
        single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        a, b = pairs[single, 0], pairs[single, 2]
        near = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= distance)
        if near.any():
            yield a[near], b[near]
        pairs = pairs[~single]
        if not len(pairs) or depth == BITS:
            continue
        bit = np.uint64(1) << np.uint64(BITS - 1 - depth)
        prefix = ~(bit | (bit - np.uint64(1)))
        a0, a1, b0, b1, spent = pairs.T
        # Where the next bit turns to 1 in each run.
        a_mid = np.clip(np.searchsorted(values, (values[a0] & prefix) | bit), a0, a1)
        b_mid = np.clip(np.searchsorted(values, (values[b0] & prefix) | bit), b0, b1)
        twins = a0 == b0
        children = np.concatenate([
            np.c_[a0, a_mid, b0, b_mid, spent], np.c_[a_mid, a1, b_mid, b1, spent],
            np.c_[a0, a_mid, b_mid, b1, spent + 1], np.c_[a_mid, a1, b0, b_mid, spent + 1][~twins],
        ])
        full = (children[:, 1] > children[:, 0]) & (children[:, 3] > children[:, 2]) & (children[:, 4] <= distance)
        lone_twin = (children[:, 0] == children[:, 2]) & (children[:, 1] - children[:, 0] == 1)
        children = children[full & ~lone_twin]
        stack += [(depth + 1, children[i : i + PAIRS_AT_ONCE]) for i in range(0, len(children), PAIRS_AT_ONCE)]


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the parts that the links a-b connect; a label is the smallest index of a part."""
    while True:
        low = np.minimum(labels[a], labels[b])
        if (low == labels[a]).all() and (low == labels[b]).all():
            return
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def near_links(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values at most
    ``distance`` bits apart, directly or through others."""
    blocks = distance + 1
    widths = [BITS // blocks + (i < BITS % blocks) for i in range(blocks)]
    turned = F.explode(F.array(*[
        F.struct(F.lit(i).alias("turn"), F.expr(f"(fingerprint << {s}) | shiftrightunsigned(fingerprint, {BITS - s})" if s else "fingerprint").alias("value"))
        for i, s in enumerate(sum(widths[:k]) for k in range(blocks))
    ]))
    shifts = [sum(widths[:k]) for k in range(blocks)]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [(b["turn"].to_numpy("i4"), b["value"].to_numpy("i8").view("u8")) for b in batches]
        if not frames:
            return
        turns, all_values = (np.concatenate(x) for x in zip(*frames))
        for turn in range(blocks):
            values = np.unique(all_values[turns == turn])
            labels = np.arange(len(values))
            for a, b in trie_pairs(values, min(widths), distance):
                merge(labels, a, b)
            rest = np.flatnonzero(labels != np.arange(len(values)))
            back = np.uint64(shifts[turn])
            plain = (values >> back) | (values << (np.uint64(BITS) - back)) if shifts[turn] else values
            yield pd.DataFrame({"a": plain[rest].view("i8"), "b": plain[labels[rest]].view("i8")})

    rows = fingerprints.select("fingerprint").distinct().select(turned.alias("t")).select("t.turn", "t.value")
    top = F.shiftrightunsigned("value", BITS - min(widths))
    return rows.withColumn("top", top).repartition("turn", "top").select("turn", "value").mapInPandas(links, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest id among all documents reachable over links of at most
    ``distance`` bits. Texts without words, null ones included, share the fingerprint 0 and
    link like any others. Repeated rows get equal answers.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    prints = with_fingerprint(documents.select(id_column, text_column), shingle_words, text_column).select(F.col(id_column).alias("_id"), "fingerprint").checkpoint()
    smallest = prints.groupBy("fingerprint").agg(F.min("_id").alias("_first"))
    groups = connected_components(near_links(prints, distance)).withColumnRenamed("node", "fingerprint")
    placed = smallest.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = placed.groupBy("component").agg(F.min("_first").alias("component_id"))
    answer = placed.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(answer, "fingerprint").select(
        F.col("_id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
