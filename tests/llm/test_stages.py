"""What pipeline stages keep, on small made-up tables with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from fleetspark.llm import stages, toxicity
from tests.llm.test_corpus_operators import texts

SCHEMA = "doc_id long, text string, source string, toxicity string, key int, row string, _passes int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", 1, "y", 2) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    some = texts(300, 5)
    # Made-up insults in every fourth document.
    rows = [(i, t + (" You zorp quiblet." if i % 4 == 0 else ""), f"s{i % 3}") for i, t in enumerate(some)]
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, some[1]), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(spark, stage, rows, folder) -> list[tuple]:
    out = stage(spark, table(spark, rows), folder)
    assert out.schema.names == table(spark, []).schema.names
    got = out.collect()
    assert all(tuple(r)[3:] == ("x", 1, "y", 2) for r in got)
    return sorted((tuple(r)[:3] for r in got), key=repr)


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_empty_tables(spark, stage, folder):
    assert stage(spark, table(spark, []), folder).count() == 0


def test_near_duplicates_lose_no_text(spark, folder):
    a, b, c, d = texts(4, 9)
    rows = [(1, a, "s"), (1, b, "s"), (2, a, "s"), (3, b, "s"), (3, c, "s"), (3, c, "s"), (None, c, "s"), (None, d, "s"), (None, d, "s"), (9, None, "s"), (8, "", "s")]
    want = [(1, a, "s"), (1, b, "s"), (3, c, "s"), (8, "", "s"), (None, d, "s")]
    assert kept(spark, stages.keep_one_of_near_duplicates, rows, folder) == sorted(want, key=repr)


def test_contaminated_rows_go_whatever_their_id(spark, folder):
    bad, (good, other) = texts(300, 5)[1], texts(2, 8)
    rows = [(1, bad, "s"), (1, good, "s"), (None, bad, None), (None, other, None), (4, None, "s")]
    assert kept(spark, stages.drop_contaminated, rows, folder) == sorted([rows[1], rows[3], rows[4]], key=repr)


def test_toxic_rows_go(spark, folder):
    a, b = texts(2, 8)
    rows = [(1, a, "s"), (1, b + " You zorp quiblet.", "s"), (None, "You zorp quiblet.", "s"), (None, None, "s"), (7, "", "s")]
    clean = spark.read.parquet(f"{folder}/documents.parquet").unionByName(table(spark, [(i and i + 1000, t, s) for i, t, s in rows]))
    got = stages.drop_toxic(spark, clean, folder)
    assert got.columns == clean.columns
    left = {(r.doc_id, r.text) for r in got.collect()}
    assert {r for r in left if r[0] is None or r[0] >= 1000} == {(1001, a), (None, None), (1007, "")}
    assert sum(i is not None and i < 300 for i, _ in left) == 225


def test_length_alone_makes_no_text_toxic(spark, folder):
    model = toxicity.train(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    judge = model.scorer().judge
    long = "\n".join(texts(900, 77))
    assert len(long.split()) > 50_000 and judge(long)[0] < 0.1
    assert judge(long + " You zorp quiblet. " + long)[0] > 0.7


def test_mix_repeats_whole_rows(spark, folder):
    r = random.Random(2)
    rows = [(i, t, r.choice(["a", "b", None])) for i, t in enumerate(texts(60, 3))] + [(99, None, "a")]
    got = kept(spark, stages.mix, rows, folder)
    assert set(got) <= set(rows) and len(got) > 60


def test_whole_pipeline(spark, folder):
    result = corpus_pipeline.run(spark, folder).collect()
    assert result and all(r.n_tokens > 1 for r in result)
    assert not {r.doc_id for r in result} & ({1} | set(range(0, 300, 4)))
