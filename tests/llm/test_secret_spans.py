"""Secret scanning: patterns and decoding against plain versions, accuracy on unseen secrets.

All secrets here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest

from fleetspark.llm import secret_spans
from fleetspark.llm.secret_spans import BEGIN, INSIDE, OUTSIDE, Tagger

SCHEMA = "doc_id long, text string, secrets int, kind string, _draw int"


def prose(r: random.Random, words: int = 60) -> str:
    return " ".join("".join(r.choices("aeinorst", k=r.randint(2, 8))) + r.choice(("", "", "", ".", ",")) for _ in range(words))


@pytest.fixture(scope="module")
def tagger(spark):
    r = random.Random(1)
    rows = [(i, prose(r) + (' token = "' + "".join(r.choices("0123456789abcdef", k=40)) + '" ' if i % 5 == 0 else " ") + prose(r), 1, "k", 2) for i in range(400)]
    return secret_spans.train(spark.createDataFrame(rows, SCHEMA))


def best_by_trying_all(tagger: Tagger, scores: np.ndarray) -> float:
    return max(worth(tagger, scores, tags) for tags in product(range(3), repeat=len(scores)))


def worth(tagger: Tagger, scores: np.ndarray, tags) -> float:
    path = [OUTSIDE, *tags, OUTSIDE]
    if any(b == INSIDE and a == OUTSIDE for a, b in zip(path, path[1:])):
        return -np.inf
    return sum(tagger.steps[a, b] for a, b in zip(path, path[1:])) + sum((0, *s)[t] for s, t in zip(scores, tags))


@pytest.mark.parametrize("seed", range(60))
def test_tags_are_the_best_of_all(seed):
    r = np.random.default_rng(seed)
    model = Tagger((), np.zeros((4, len(secret_spans.Classes.SHAPES) + 1, 2)), np.zeros((3, 2)), r.normal(size=(3, 3)))
    scores = r.normal(-2, 3, size=(7, 2))
    model.scores = lambda texts, tokens: (np.vstack([np.full((2, 2), -np.inf), scores, np.full((2, 2), -np.inf)]), np.array([2, 11]))
    tags = [OUTSIDE] * 7
    for first, last in model.tag([""])[0]:
        tags[first : last + 1] = [BEGIN] + [INSIDE] * (last - first)
    assert np.isclose(worth(model, scores, tags), best_by_trying_all(model, scores))


def test_pattern_spans_equal_plain_matches():
    """Too short matches are dropped after matching, so what they cover stays covered."""
    plain = {
        "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
        "access": ("AKIA[A-Z0-9]+", 20, 0), "hex": ("[0-9a-f]+", 24, 0),
    }
    r = random.Random(4)
    parts = ["secret", "TOKEN", "toKen", "passwd", "api_key", "APIkey", ":", " = ", "=", '"', "'", " ", "\n", "abc12", "abcdef1234", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é", "ſ", "K"]
    for _ in range(3000):
        text = "".join(r.choices(parts, k=12))
        want = [(m.start(), k, m.end()) for k, (p, n, g) in plain.items() for m in re.finditer(p, text) if len(m[g]) >= n]
        assert [s[:3] for s in secret_spans.pattern_spans(text)] == sorted(want, key=lambda s: (s[0], list(plain).index(s[1])))


def test_finds_unseen_secrets_and_leaves_prose_alone(tagger):
    r, found, secrets, wrong = random.Random(11), 0, 0, 0
    for _ in range(600):
        text, there = secret_spans.planted(prose(r), r)
        spans = tagger.spans([text])[0]
        if there:
            secrets += 1
            found += any(s < there[0][1] and there[0][0] < e for _, s, e in spans)
        else:
            wrong += any(k == "tagged" for k, _, _ in spans)
    assert found >= 0.93 * secrets and wrong <= 0.03 * (600 - secrets)
    assert not any(any(tagger.spans([prose(r, 2000)])) for _ in range(20))


def test_odd_rows(spark, tagger):
    code = "0123456789abcdef01234567"
    long = "word " * 100_000 + f"é token = {code}."
    rows = [None, "", " \n", long, f"{code} {code}", f"{code} {code}"]
    frame = spark.createDataFrame([(None if i == 5 else i, t, 1, "k", 2) for i, t in enumerate(rows)], SCHEMA).drop("secrets")
    out = secret_spans.find_secrets(frame, tagger)
    assert out.columns == [*frame.columns, "secrets"]
    got = sorted(out.collect(), key=lambda g: (g.doc_id is None, g.doc_id))
    assert [len(g.secrets) for g in got] == [0, 0, 0, 2, 2, 2]
    assert [tuple(s) for s in got[3].secrets] == [("assign", 500_002, 500_002 + 33), ("hex", 500_010, 500_034)]


def test_without_documents_only_patterns_count(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = secret_spans.train(none)
    assert secret_spans.find_secrets(none, model).count() == 0
    assert [k for k, _, _ in model.spans(["token: abcdef and passphrase: Zx8kQ2pLm9Rt4Vb7"])[0]] == ["assign"]
