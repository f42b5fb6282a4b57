"""Secrets in texts: fixed patterns, and a conditional random field for what they miss.

The field tags each token as the begin of a secret, inside one, or outside. It looks at the
token's shape, the words around it and what kind of file it stands in, and Viterbi decoding
picks the best tags as a whole. It learns from the documents themselves: their patterns'
matches are labels, and secrets of other forms are planted into them.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import groupby, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Patterns, the least length of what counts, and the part that holds the secret.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6, 2),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20, 0),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 24, 0),
}
KINDS = (*PATTERNS, "tagged")
#: What every match of ``assign`` holds, and few other texts do.
ASSIGNS = re.compile(r"""[dnty]["']?\x20*[:=]""", re.I | re.A)
TOKEN = re.compile(r"""[=:]|[^\s=:"'`,;(){}\[\]<>|]+""")
OUTSIDE, BEGIN, INSIDE = range(3)

# Words that made-up training secrets follow, and words that harmless codes follow.
CUES = ("password", "passwd", "secret", "token", "apikey", "api_key", "pwd", "pass", "passphrase", "auth", "bearer", "authorization", "credential", "credentials", "private_key", "access_key", "client_secret", "secret_key", "session", "signature")
HARMLESS = ("id", "order", "invoice", "version", "build", "phone", "isbn", "part", "serial", "page", "file", "user", "date", "model")

#: A token's length up to each of these is one feature.
LENGTHS = (4, 7, 12, 20, 32)
CHARACTERS = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-.$!@#%&*~")
#: Places around a token whose words speak for or against it.
AROUND = (-2, -1, 0, 1)
#: Tokens whose class a worker remembers before it starts afresh.
REMEMBERED = 300_000


def pattern_spans(text: str) -> list[tuple[int, str, int, int, int]]:
    """Start, kind, end of all matches, and start and end of the secret in each."""
    found = [
        (m.start(), kind, m.end(), *m.span(part))
        for kind, (pattern, least, part) in PATTERNS.items() if kind != "assign" or ASSIGNS.search(text)
        for m in pattern.finditer(text) if len(m[part]) >= least
    ]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


class _Kinds(dict):
    """For ``str.translate``: each character becomes the digit of its kind."""

    def __missing__(self, code: int) -> str:
        self[code] = kind = str(next((k for k, known in enumerate(CHARACTERS) if chr(code) in known), len(CHARACTERS)))
        return kind


KIND_OF = _Kinds()


@lru_cache(maxsize=100_000)
def _shape(kinds: str) -> tuple[int, int, int]:
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    return sum(len(kinds) > n for n in LENGTHS), sum(1 << int(k) for k in set(kinds)), min(3, 8 * changes // len(kinds))


def shape(token: str) -> tuple[int, int, int]:
    """Length, kinds of characters and how often they change, each as a small number."""
    return _shape(token[:64].translate(KIND_OF))


class Classes(dict):
    """The class of each token: a word of the lexicon, or a shape. Class 0 lies between texts."""

    SHAPES = list(product(range(len(LENGTHS) + 1), range(1 << (len(CHARACTERS) + 1)), range(4)))

    def __init__(self, lexicon: tuple[str, ...]):
        super().__init__()
        self.lexicon = {w: 1 + i for i, w in enumerate(lexicon)}
        self.shapes = {s: 1 + len(lexicon) + i for i, s in enumerate(self.SHAPES)}

    def __missing__(self, token: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[token] = found = self.lexicon.get(token.lower()) or self.shapes[shape(token)]
        return found

    def features(self) -> np.ndarray:
        """One row per class, one column per feature of its tokens."""
        lengths, kinds, changes = len(LENGTHS) + 1, 1 << (len(CHARACTERS) + 1), 4
        rows = [(1, -1, -1, -1, -1)] + [(2 + i, *self._columns(shape(w))) for w, i in self.lexicon.items()]
        rows += [(0, *self._columns(s)) for s in self.SHAPES]
        sizes = (2 + len(self.lexicon) + 1, lengths, kinds, changes, lengths * kinds * changes)
        table, at = np.zeros((len(rows), sum(sizes))), 0
        for size, column in zip(sizes, np.array(rows).T):
            has = column >= 0
            table[np.flatnonzero(has), at + column[has]] = 1
            at += size
        return table[:, table.any(0)]

    @staticmethod
    def _columns(s: tuple[int, int, int]) -> tuple[int, int, int, int]:
        return *s, (s[0] * (1 << (len(CHARACTERS) + 1)) + s[1]) * 4 + s[2]


def file_kind(text: str, tokens: int) -> int:
    """0 for prose to 2 for code and settings, by the share of colons and equals signs."""
    share = (text.count("=") + text.count(":")) / max(1, tokens)
    return int(share > 0.005) + int(share > 0.05)


class Tagger:
    """A trained field: scores of begin and inside against outside, and of neighbouring tags."""

    def __init__(self, lexicon: tuple[str, ...], around: np.ndarray, by_file: np.ndarray, steps: np.ndarray):
        self.lexicon, self.around, self.by_file, self.steps = lexicon, around, by_file, steps

    @cached_property
    def classes(self) -> Classes:
        return Classes(self.lexicon)

    def scores(self, texts: list[str], tokens: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of all tokens, with gaps between texts, and where each text starts."""
        gap = max(map(abs, AROUND))
        starts = gap + np.cumsum([0] + [len(t) + gap for t in tokens])
        flat = np.zeros(starts[-1], np.int64)
        out = np.full((len(flat), 2), -np.inf)
        for text, t, s in zip(texts, tokens, starts.tolist()):
            flat[s : s + len(t)] = np.fromiter(map(self.classes.__getitem__, t), np.int64, len(t))
            out[s : s + len(t)] = self.by_file[file_kind(text, len(t))]
        for k, table in zip(AROUND, self.around):
            out += np.roll(table[flat], k * -1, axis=0)
        return out, starts

    def doubtful(self, scores: np.ndarray) -> np.ndarray:
        """Tokens that may be part of a secret. For all others outside is surely best, whatever
        their neighbours' tags, so texts can be decoded between them."""
        legal = lambda tags: all(b != INSIDE or a != OUTSIDE for a, b in zip(tags, tags[1:]))
        worth = lambda tags: sum(self.steps[a, b] for a, b in zip(tags, tags[1:]))
        most = max(
            worth((a, x, b, c)) - worth((a, OUTSIDE, BEGIN if b == INSIDE else b, c))
            for a, x, b, c in product(range(3), (BEGIN, INSIDE), range(3), range(3)) if legal((a, x, b, c))
        )
        begin, inside = np.where(np.isfinite(scores), scores, 0).T
        return (scores.max(1) + np.maximum(0, np.roll(inside - begin, -1)) + most >= 0) & np.isfinite(scores[:, 0])

    def viterbi(self, scores: np.ndarray) -> list[int]:
        """The best tags of tokens between two that are outside."""
        best, back = [0.0, -np.inf, -np.inf], []
        steps = self.steps.tolist()
        steps[OUTSIDE][INSIDE] = -np.inf
        for own in ([0.0, b, i] for b, i in scores.tolist()):
            before = [max(range(3), key=lambda a: best[a] + steps[a][tag]) for tag in range(3)]
            best = [best[a] + steps[a][tag] + own[tag] for tag, a in enumerate(before)]
            back.append(before)
        tags = [max(range(3), key=lambda a: best[a] + steps[a][OUTSIDE])]
        for before in back[:0:-1]:
            tags.append(before[tags[-1]])
        return tags[::-1]

    def tag(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """First and last token of every secret in each text."""
        scores, starts = self.scores(texts, [TOKEN.findall(t) for t in texts])
        found: list[list[tuple[int, int]]] = [[] for _ in texts]
        places = np.flatnonzero(self.doubtful(scores))
        for island in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1) if len(places) else []:
            for at, tag in zip(island.tolist(), self.viterbi(scores[island])):
                text = int(np.searchsorted(starts, at, side="right")) - 1
                if tag == BEGIN:
                    found[text].append((at - int(starts[text]),) * 2)
                elif tag == INSIDE:
                    found[text][-1] = found[text][-1][0], at - int(starts[text])
        return found

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """Kind, start and end of all secrets: matches of patterns, and tagged ones beside them."""
        out = []
        for text, tagged in zip(texts, self.tag(texts)):
            known = pattern_spans(text)
            spans = [(start, KINDS.index(kind), end) for start, kind, end, *_ in known]
            if tagged:
                tokens = [m.span() for m in TOKEN.finditer(text)]
                for first, last in tagged:
                    start, end = tokens[first][0], tokens[last][1]
                    end = start + len(text[start:end].rstrip(".!?"))
                    if start < end and not any(s < end and start < e for s, _, e in spans[: len(known)]):
                        spans.append((start, KINDS.index("tagged"), end))
            out.append([(KINDS[kind], start, end) for start, kind, end in sorted(spans)])
        return out


def _made_up(r: random.Random) -> str:
    """A random secret; some have several parts."""
    alphabet = r.choice(("0123456789abcdef", string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_uppercase + string.digits, string.ascii_letters + string.digits + "!@#$%&*_-"))
    if r.random() < 0.2:
        alphabet = string.digits + r.choice(("abcdef", string.ascii_uppercase))
        return r.choice(" :").join("".join(r.choices(alphabet, k=r.choice((4, 5, 8)))) for _ in range(r.randint(3, 6)))
    return "".join(r.choices(alphabet, k=r.randint(9, 48)))


def planted(window: str, r: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """``window`` with a made-up secret after a cue, or with something that only looks like one."""
    words = window.split(" ")
    at, quote, code = r.randrange(len(words) + 1), r.choice(("", "", '"', "'")), r.random() < 0.6
    plain = r.choice(words) or "a"
    lure = "".join(r.choices(string.digits + r.choice(("", "abcdef-", string.ascii_uppercase)), k=r.randint(4, 20)))
    cue, value = (r.choice(CUES), _made_up(r)) if code else r.choice(((r.choice(CUES), plain), (r.choice(HARMLESS), lure), (plain, lure)))
    cue = r.choice((cue, cue, cue.upper(), cue.title()))
    before = " ".join(words[:at]) + " " + cue + r.choice(("=", " = ", ": ", ":", " ", " is ")) + quote
    return before + value + quote + " " + " ".join(words[at:]), [(len(before), len(before) + len(value))] if code else []


def fit(windows: list[tuple[str, int]], steps: int = 150, ridge: float = 2e-4, most_words: int = 300) -> Tagger:
    """Train on stretches of text with the kind of file that each one is from."""
    r = random.Random(7)
    examples = [(text, kind, [s[3:] for s in pattern_spans(text)]) for text, kind in windows]
    for text, kind in windows:
        more, secrets = planted(text, r)
        examples.append((more, max(kind, r.randrange(3)), secrets + [s[3:] for s in pattern_spans(more) if secrets]))
    tokens, labels, near = [], [], Counter()
    for text, _, secrets in examples:
        found, tags, last = [], [], None
        for m in TOKEN.finditer(text):
            inside = next((s for s in secrets if s[0] < m.end() and m.start() < s[1]), None)
            tags.append(OUTSIDE if inside is None else INSIDE if inside == last else BEGIN)
            found.append(m[0])
            last = inside
        tokens.append(found)
        labels.append(tags)
        # The lexicon has words that stand just before codes of any sort.
        near.update({w.lower() for i, t in enumerate(found) if len(t) > 5 and any(c in string.digits for c in t) for w in found[max(0, i - 2) : i]})
    lexicon = tuple(sorted(w for w, n in near.most_common(most_words) if n >= 5 and w.isascii() and not any(c in string.digits for c in w)))
    classes = Classes(lexicon)
    table = classes.features()

    longest, gap = max(map(len, tokens), default=0), max(map(abs, AROUND))
    numbers = np.zeros((len(tokens), longest + 2 * gap), np.int64)
    truth = np.zeros((len(tokens), longest), np.int64)
    for row, (found, tags) in enumerate(zip(tokens, labels)):
        numbers[row, gap : gap + len(found)] = [classes[t] for t in found]
        truth[row, : len(tags)] = tags
    views = [numbers[:, gap + k : gap + k + longest] for k in AROUND]
    real, kinds = views[AROUND.index(0)] != 0, np.array([kind for _, kind, _ in examples], np.int64)
    tags = np.eye(3)[truth] * real[..., None]
    follows = lambda a, b: np.einsum("nta,ntb->ab", a[:, :-1], b[:, 1:])
    pad = lambda x: np.pad(x, ((0, 0), (1, 1), (0, 0)))
    outside = np.array([1.0, 0.0, 0.0])
    seen_steps = follows(tags, tags) + np.outer(outside, tags[:, 0].sum(0)) if len(tokens) else np.zeros((3, 3))

    shapes = ((len(AROUND), table.shape[1], 2), (3, 2), (3, 3))
    weights = np.zeros(sum(map(np.prod, shapes)))
    cut = np.cumsum([np.prod(s) for s in shapes])[:-1]
    parts = lambda w: [p.reshape(s) for p, s in zip(np.split(w, cut), shapes)]
    moment, spread = 0.0, 0.0
    for step in range(1, steps + 1 if len(tokens) else 1):
        around, by_file, between = parts(weights)
        scores = np.zeros((*truth.shape, 3))
        scores[..., 1:] = sum((table @ w)[v] for w, v in zip(around, views)) + by_file[kinds][:, None]
        scores[~real] = (0.0, -50.0, -50.0)
        push, moves = np.exp(np.clip(scores, -50, 50)), np.exp(between)
        moves[OUTSIDE, INSIDE] = 0.0
        forward, backward = np.empty_like(push), np.empty_like(push)
        state = np.tile(outside, (len(tokens), 1))
        for t in range(longest):
            state = (state @ moves) * push[:, t]
            forward[:, t] = state = state / state.sum(1, keepdims=True)
        state = np.ones((len(tokens), 3))
        for t in reversed(range(longest)):
            backward[:, t] = state
            state = (state * push[:, t]) @ moves.T
            state /= state.sum(1, keepdims=True)
        chance = forward * backward
        chance /= chance.sum(2, keepdims=True)
        pair = forward[:, :-1, :, None] * moves * (push * backward)[:, 1:, None, :]
        pair /= pair.sum((2, 3), keepdims=True)
        both = (pair * (real[:, :-1] & real[:, 1:])[..., None, None]).sum((0, 1)) + np.outer(outside, (chance[:, 0] * real[:, :1]).sum(0))
        excess = ((chance - tags) * real[..., None])[..., 1:]
        by_class = [np.stack([np.bincount(v.ravel(), excess[..., k].ravel(), len(table)) for k in (0, 1)], 1) for v in views]
        gradient = np.concatenate([
            np.array([table.T @ g for g in by_class]).ravel(),
            np.array([excess[kinds == k].sum((0, 1)) for k in range(3)]).ravel(), (both - seen_steps).ravel(),
        ]) / len(tokens) + ridge * weights
        moment, spread = 0.9 * moment + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        weights = weights - 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    around, by_file, between = parts(weights)
    if not len(tokens):
        by_file = by_file - 50.0
    return Tagger(lexicon, table @ around, by_file, between)


def _windows(texts: list[str], reach: int) -> Iterator[tuple[bool, str, int]]:
    """From each text: the surroundings of its first match, of its most code-like token, and of any."""
    for text in texts:
        tokens = [m.span() for m in TOKEN.finditer(text)]
        if tokens:
            kind = file_kind(text, len(tokens))
            known = pattern_spans(text)
            odd = max(range(len(tokens)), key=lambda i: sum(c in string.digits for c in text[slice(*tokens[i])][:64]))
            places = [(False, odd), (False, len(text) * 7919 % len(tokens))]
            if known:
                places.append((True, next(i for i, (_, end) in enumerate(tokens) if end > known[0][3])))
            for matched, at in places:
                near = tokens[max(0, at - reach) : at + reach]
                yield matched, text[near[0][0] : near[-1][1]], kind


def train(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample: int = 20_000, windows: int = 1500, reach: int = 15) -> Tagger:
    """Fit on at most ``windows`` stretches of ``2 * reach`` tokens, those with a match first,
    from about ``sample`` documents, drawn by a hash of the id."""
    draw = F.xxhash64(F.col(id_column))
    last = documents.select(draw.alias("_draw")).orderBy("_draw").limit(sample).agg(F.max("_draw")).first()[0]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(_windows(batch["_text"].tolist(), reach), columns=["matched", "text", "kind"])

    drawn = documents.where((draw <= F.lit(last)) & F.col(text_column).isNotNull()).select(F.col(text_column).alias("_text"))
    found = drawn.mapInPandas(cut, "matched boolean, text string, kind int").distinct()
    return fit([(w["text"], w["kind"]) for w in found.orderBy(F.desc("matched"), F.xxhash64("text"), "kind").limit(windows).collect()])


def find_secrets(documents: DataFrame, tagger: Tagger, text_column: str = "text") -> DataFrame:
    """``documents`` with ``secrets``: kind, start and end (code points, end exclusive) by start.

    Kinds are the patterns', then ``tagged`` for what only the field finds. Null and empty texts
    have none.
    """

    @F.pandas_udf("kind array<string>, start array<int>, end array<int>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for at in range(0, len(texts), 200):
                found += tagger.spans([t or "" for t in texts.iloc[at : at + 200]])
            yield pd.DataFrame([[list(c) for c in zip(*spans)] or [[], [], []] for spans in found], columns=["kind", "start", "end"])

    found = documents.withColumn("secrets", search(F.col(text_column)))
    return found.withColumn("secrets", F.arrays_zip("secrets.kind", "secrets.start", "secrets.end"))
