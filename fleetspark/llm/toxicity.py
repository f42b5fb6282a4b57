"""Toxicity by multiple-instance learning.

Only whole documents are labelled, yet a single sentence can make one toxic. Each sentence
gets a probability from a logistic model over its words and their stems; the document's is
the noisy-or of them: one minus the chance that no sentence is toxic. The loss is taken on
documents, so training itself finds the sentences to blame. A sentence without a telling word
adds nothing, so a long text is no more toxic than a short one.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.session import ensure_checkpoint_dir

SENTENCE = re.compile(r"[^.!?\n]+")
EDGES = ".,;:!?\"'()[]{}<>*_-"
STEMS = (4, 5, 6)
#: A sentence without known features is toxic with these odds (as a logarithm), which are so low
#: that many faintly suspicious ones don't add up. The risk is taken off again.
CALM = -11.0
CALM_RISK = math.log1p(math.exp(CALM))
#: Documents of the sample that a feature must be in.
LEAST = 5
#: Squared standard errors between the classes below which a feature may differ by chance.
TELLING = 40.0
#: Words whose weight a worker remembers before it starts afresh.
REMEMBERED = 300_000


def features_of(word: str) -> set[str]:
    """The lower-cased word, and its stems marked with a star."""
    plain = word.lower().strip(EDGES)
    return {plain, *(f"{plain[:n]}*" for n in STEMS if len(plain) > n)} if plain else set()


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of features, and the ``leak``: the odds, as a logarithm, that a document is toxic
    though no sentence shows it."""

    weights: dict[str, float]
    leak: float

    def scorer(self) -> "Scorer":
        return Scorer(self)


class Scorer(dict):
    """Remembers the summed weight of each word as written."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model, self.leak = model, math.log1p(math.exp(model.leak))

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = sum(self.model.weights.get(f, 0.0) for f in features_of(word))
        return found

    def judge(self, text: str | None) -> tuple[float, list[int], list[int]]:
        """Score of the text; start and end of the sentences more likely toxic than not."""
        total, starts, ends = self.leak, [], []
        for m in SENTENCE.finditer(text or ""):
            if weight := sum(map(self.__getitem__, m[0].split())):
                z = min(CALM + weight, 30.0)
                total += math.log1p(math.exp(z)) - CALM_RISK
                if z > 0:
                    starts.append(m.start())
                    ends.append(m.end())
        return -math.expm1(-max(total, 0.0)), starts, ends


def _contrast(clean, toxic, n_clean, n_toxic):
    """How far the shares of documents with a feature differ between the classes, as the square
    of the standard errors. Takes numbers and columns alike."""
    difference = toxic / n_toxic - clean / n_clean
    return difference * difference / (clean + toxic) * n_clean * n_toxic


def _sentences(text: str, number: dict[str, int]) -> list[list[int]]:
    """The known features of each sentence that has any."""
    found = ({number[f] for w in set(s.split()) for f in features_of(w) if f in number} for s in SENTENCE.findall(text))
    return [sorted(f) for f in found if f]


def fit(texts: list[str], toxic: list[int], most_features: int = 1000) -> ToxicityModel:
    """Fit on texts that fit into memory. Features are those whose presence differs most
    between the classes' documents."""
    seen = Counter(), Counter()
    for text, label in zip(texts, toxic):
        seen[label].update(set().union(*map(features_of, set(text.split()))))
    n = max(1, len(toxic) - sum(toxic)), max(1, sum(toxic))
    contrast = {f: _contrast(seen[0][f], seen[1][f], *n) for f in {*seen[0], *seen[1]} if seen[0][f] + seen[1][f] >= LEAST}
    names = sorted((f for f in contrast if contrast[f] >= TELLING), key=lambda f: (-contrast[f], f))[:most_features]
    number = {f: i for i, f in enumerate(names)}
    return _descend(names, [_sentences(t, number) for t in texts], toxic)


def _descend(names: list[str], documents: list[list[list[int]]], toxic: list[int], steps: int = 300, ridge: float = 1e-3) -> ToxicityModel:
    """Weights of the features and the leak, by gradient descent. Both classes weigh the same."""
    y = np.array(toxic, float)
    if not len(y) or y.min() == y.max():
        return ToxicityModel({}, -12.0)
    row, column, owner = array("q"), array("q"), array("q")
    for i, sentences in enumerate(documents):
        for found in sentences:
            row.extend([len(owner)] * len(found))
            column.extend(found)
            owner.append(i)
    row, column, owner = (np.array(x, np.int64) for x in (row, column, owner))
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))

    w, moment, spread = np.zeros(len(names) + 1), 0.0, 0.0
    w[-1] = -5.0
    for step in range(1, steps + 1):
        z = np.clip(CALM + np.bincount(row, w[column], len(owner)), -30, 30)
        total = np.bincount(owner, np.log1p(np.exp(z)) - CALM_RISK, len(y)) + np.log1p(np.exp(w[-1]))
        total = np.maximum(total, 1e-9)
        pull = share * np.where(y == 1, -1 / np.expm1(np.minimum(total, 50)), 1.0)
        by_sentence = pull[owner] / (1 + np.exp(-z))
        gradient = np.r_[np.bincount(column, by_sentence[row], len(names)) + ridge * w[:-1] / 10, pull.sum() / (1 + np.exp(-w[-1]))]
        moment, spread = 0.9 * moment + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        w -= 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel({f: float(x) for f, x in zip(names, w) if abs(x) > 1e-3}, float(w[-1]))


def held_out(id_column: Column) -> Column:
    """A third of all ids, never learnt from."""
    return F.crc32(id_column.cast("string")) % 3 == 1


def train(documents: DataFrame, labels: DataFrame, per_label: int = 4000, most_features: int = 1000) -> ToxicityModel:
    """Fit on at most ``per_label`` toxic and as many clean documents that are not held out.

    ``labels`` has ``doc_id`` and ``toxic``; a document labelled both ways counts as toxic,
    unlabelled rows are left out. The sample is drawn by a hash of the id; of rows that share an
    id, the first text in order stands for all. Only the features of its sentences reach the
    driver.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    drawn = [known.where(F.col("_toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for k in (0, 1)]
    sample = (
        documents.select("doc_id", "text").join(drawn[0].unionByName(drawn[1]), "doc_id")
        .groupBy("doc_id").agg(F.coalesce(F.min("text"), F.lit("")).alias("text"), F.max("_toxic").alias("toxic")).checkpoint()
    )
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                yield pd.DataFrame({"feature": list(set().union(*map(features_of, set(text.split())))), "toxic": label})

    seen = sample.select("text", "toxic").mapInPandas(features, "feature string, toxic int").groupBy("feature").agg(F.count_if(F.col("toxic") == 0).alias("_clean"), F.count_if(F.col("toxic") == 1).alias("_toxic"))
    contrast = _contrast(F.col("_clean"), F.col("_toxic"), max(1, n.get(0, 0)), max(1, n.get(1, 0)))
    best = seen.where((F.col("_clean") + F.col("_toxic") >= LEAST) & (contrast >= TELLING)).orderBy(contrast.desc(), "feature").limit(most_features)
    names = [r["feature"] for r in best.collect()]
    number = {f: i for i, f in enumerate(names)}

    @F.udf("array<array<int>>")
    def sentences(text: str) -> list[list[int]]:
        return _sentences(text, number)

    rows = sample.select("doc_id", sentences("text").alias("sentences"), "toxic").orderBy("doc_id").collect()
    return _descend(names, [r["sentences"] for r in rows], [r["toxic"] for r in rows])


def score_documents(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``documents`` with ``toxicity`` (score 0 to 1) and the spans of offending sentences
    (``starts``, ``ends`` in code points). Null and empty texts score 0."""

    @F.pandas_udf("score double, starts array<int>, ends array<int>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = model.scorer()
        for texts in batches:
            yield pd.DataFrame([scorer.judge(t) for t in texts], columns=["score", "starts", "ends"])

    return documents.withColumn("toxicity", judge(F.col(text_column)))
