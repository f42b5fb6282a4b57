"""The manifest against a tree that is built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fleetspark.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes``, and the path from each of them."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at in range(len(nodes)):
            first = at // 16 * 16
            for leaf in under[at]:
                paths[leaf].append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 16])))
        starts = range(0, len(nodes), 16)
        under = [sum(under[a : a + 16], []) for a in starts]
        nodes = [sha("".join(nodes[a : a + 16])) for a in starts]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict:
    groups: dict = {}
    for i, source, leaf in rows:
        leaves = groups.setdefault(source, {})
        leaves[i] = min(leaf, leaves.get(i, leaf))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = {}
    for s in order:
        ids = sorted(groups[s], key=lambda i: (i is not None, i or 0))
        root, paths = tree([groups[s][i] for i in ids])
        built[s] = root, dict(zip(ids, paths))
    root, above = tree([built[s][0] for s in order])
    return {(i, s): (built[s][0], root, built[s][1][i] + above[order.index(s)]) for i, s, _ in rows}


def proofs(spark, rows: list[tuple]):
    frame = spark.createDataFrame([(*r, "kept", 1) for r in rows], "doc_id long, source string, leaf string, _group string, _size long")
    out = merkle.with_proofs(frame)
    assert out.columns == [*frame.columns, "merkle"]
    return out.withColumn("folded", merkle.fold(F.col("leaf"), F.col("merkle.path")))


@pytest.mark.parametrize("sources", [[None, "", "b", "é", "Z"], ["only"], [f"s{n}" for n in range(40)]])
def test_manifest_equals_a_plain_tree(spark, sources):
    r = random.Random(len(sources))
    ids = [*range(-40, 700), *(r.randrange(-(1 << 63), 1 << 63) for _ in range(60)), (1 << 63) - 1, -(1 << 63), None]
    rows = [(i, sources[0] if r.random() < 0.6 else r.choice(sources), sha(str(i))) for i in ids] + [(5, "alone", sha("a"))]
    want = expected(rows)
    got = proofs(spark, rows).collect()
    assert len(got) == len(rows)
    for g in got:
        assert (g.merkle.subroot, g.merkle.root, [tuple(p) for p in g.merkle.path]) == want[g.doc_id, g.source]
        assert g.folded == g.merkle.root


def test_rows_that_share_an_id_share_its_leaf(spark):
    rows = [(1, "a", "11"), (1, "a", "11"), (1, "a", "22"), (1, "b", "33"), (None, "a", "44")]
    got = proofs(spark, rows).collect()
    assert len(got) == 5 and {g.merkle.root for g in got} == {expected(rows)[1, "a"][1]}
    assert [g.leaf for g in got if g.folded != g.merkle.root] == ["22"]


def test_one_row_and_none(spark):
    only = proofs(spark, [(7, "a", "ab")]).first()
    assert only.merkle.root == only.merkle.subroot == only.folded == "ab" and only.merkle.path == []
    assert proofs(spark, []).count() == 0


def test_digest_tells_null_from_text_and_counts_bytes(spark):
    row = spark.createDataFrame([(7, None, "é", "")], "a long, b string, c string, d string")
    assert row.select(merkle.digest_of(*map(F.col, "abcd"))).first()[0] == sha("1:7-2:é0:")
