"""Corpus operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetspark.llm import contamination, exact_copies, licences, line_runs, mixing, passages, simhash, token_store, toxicity, url_rules
from fleetspark.llm.components import connected_components
from fleetspark.session import ensure_checkpoint_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, rule string, _hash long"
WORDS = [a + b for a in ("ba", "co", "di", "fu", "gé", "Ha") for b in ("n", "rt", "st", "lm", "x", "öl", "pp", "ck")]


def texts(count: int, seed: int = 1) -> list[str]:
    r = random.Random(seed)
    return ["\n".join(" ".join(r.choices(WORDS, k=r.randint(4, 30))) for _ in range(r.randint(1, 6))) for _ in range(count)]


def documents(spark, rows: list[str | None], ids=None):
    """Made-up documents, with extra columns whose names operators also use."""
    ids = range(len(rows)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, f"s{n % 3}" if n % 7 else None, None, "x", "y", 1) for n, (i, t) in enumerate(zip(ids, rows))], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows() -> list[str | None]:
    some = texts(60)
    return [*some, None, "", " \n\t ", "one", some[3], some[3] + " ", some[3].replace(" ", "\n"), *[some[5]] * 30, some[7] + " " + some[8], "long " * 30_000]


EVERY = {
    "exact": lambda s, d: exact_copies.exact_copies(d),
    "mix": lambda s, d: mixing.mix_sources(d, mixing.cyclic_weights(3, 1, 2)),
    "simhash": lambda s, d: simhash.near_duplicates(d),
    "lines": lambda s, d: line_runs.repeated_runs(d),
    "passages": lambda s, d: passages.repeated_passages(d),
    "contamination": lambda s, d: contamination.contamination(d, s.createDataFrame([], "item_id long, text string")),
    "licences": lambda s, d: licences.licence_notices(d),
    "toxicity": lambda s, d: toxicity.score_documents(d, toxicity.train(d, s.createDataFrame([], "doc_id long, toxic int"))),
}


@pytest.mark.parametrize("name", EVERY)
def test_empty_tables_and_null_ids(spark, name):
    assert EVERY[name](spark, documents(spark, [])).count() == 0
    EVERY[name](spark, documents(spark, [None, "a b c", None], [None, None, 4])).collect()


def test_exact_copies(spark, odd_rows):
    groups: dict[str, list] = {}
    for i, t in enumerate(odd_rows):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    for most in (500, 4):  # with and without spreading large groups
        found = exact_copies.exact_copies(documents(spark, odd_rows), rows_per_key=most).collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in found} == expected
        assert sum(r["kept"] for r in found) == len(groups) and len(found) == len(odd_rows)


def test_exact_copies_without_an_id(spark):
    rows = documents(spark, ["a b", "ab", "c  d", "cd", "c d"], [4, None, None, 7, 8])
    for most in (500, 1):
        found = {(r["doc_id"], r["text_sha256"][:8]): (r["keep_id"], r["kept"]) for r in exact_copies.exact_copies(rows, rows_per_key=most).collect()}
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()[:8]
        assert found == {(4, digest("ab")): (4, True), (None, digest("ab")): (4, False), (None, digest("cd")): (None, True), (7, digest("cd")): (None, False), (8, digest("cd")): (None, False)}


def test_mix_meets_targets_and_repeats(spark):
    docs = documents(spark, texts(600))
    run = lambda: mixing.mix_sources(docs, mixing.cyclic_weights(3, 1, 2)).select("doc_id", "source", "_size", "_source_size", "_target", "_passes").collect()
    rows = run()
    assert sorted(map(str, rows)) == sorted(map(str, run()))
    assert all(0 <= r["_passes"] <= 2 for r in rows)
    sources = {r["source"]: r for r in rows}
    assert sum(r["_target"] for r in sources.values()) == pytest.approx(1.5 * sum(r["_size"] for r in rows))
    for name, r in sources.items():
        assert r["_target"] <= 2 * r["_source_size"] + 1e-6
        assert sum(x["_passes"] * x["_size"] for x in rows if x["source"] == name) == pytest.approx(r["_target"], abs=100)


def test_targets_reshare_what_caps_cut_off(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes, mixing.cyclic_weights(3, 1, 2), 1.5, 2).collect()}
    assert found == pytest.approx({"a": 20, "b": 295 / 3, "c": 590 / 3})


def test_trie_join_finds_all_near_pairs():
    r = np.random.default_rng(3)
    base = r.integers(1 << 63, size=40, dtype=np.uint64)
    values = np.unique(np.concatenate([base ^ (np.uint64(1) << r.integers(44, size=40).astype(np.uint64)) ^ (np.uint64(k) << np.uint64(3)) for k in range(8)]))
    pairs = {(int(a), int(b)) for x, y in simhash.trie_pairs(values, 4, 2) for a, b in zip(np.minimum(x, y), np.maximum(x, y))}
    near = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if bin(int(values[i] ^ values[j])).count("1") <= 2 and values[i] >> np.uint64(60) == values[j] >> np.uint64(60)}
    assert pairs == near and near


def test_simhash_groups(spark, odd_rows):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, odd_rows)).collect()}
    prints = {i: simhash.fingerprint(t) for i, t in enumerate(odd_rows)}
    assert {i: int(r["fingerprint"], 16) for i, r in found.items()} == prints
    label = dict.fromkeys(prints)
    for start in prints:
        if label[start] is None:
            todo = [start]
            while todo:
                i = todo.pop()
                if label[i] is None:
                    label[i] = start
                    todo += [j for j in prints if label[j] is None and (prints[i] ^ prints[j]).bit_count() <= 2]
    assert {i: r["component_id"] for i, r in found.items()} == label


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}


def test_line_runs(spark, odd_rows):
    seen, covered = set(), set()
    for i, t in enumerate(odd_rows):
        lines = [(k, x.strip(" ")) for k, x in enumerate((t or "").split("\n")) if x.strip(" ")]
        for n, part in ((n, lines[s : s + n]) for s in range(len(lines)) for n in (1, 2, 3) if s + n <= len(lines)):
            window = tuple(x for _, x in part)
            covered |= {(i, k) for k, _ in part} if window in seen and (n in (3, len(lines)) or sum(map(len, window)) >= 100) else set()
            seen.add(window)
    docs = documents(spark, odd_rows)
    runs = line_runs.repeated_runs(docs)
    assert {(r["doc_id"], k) for r in runs.collect() for k in range(r["first_line"], r["last_line"] + 1)} == covered and covered
    left = {r["doc_id"]: r["text"] for r in line_runs.without_repeated_runs(docs, runs).collect()}
    assert all(left[i] == (None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in covered)) for i, t in enumerate(odd_rows))


def test_long_runs_of_few_lines(spark):
    a, b, c = "a long line " * 10, "half a long line " * 4, "the other half of it " * 3
    rows = [f"x\n{a}\ny", f"{b}\nz", f"{b}\n{c}\nu", f"v\n{a}", f"{b}\n\n{c}", "x\ny", b]
    found = line_runs.repeated_runs(documents(spark, rows), min_lines=5).collect()
    assert sorted(map(tuple, found)) == [(3, 1, 1, 0, 1), (4, 0, 2, 2, 0), (6, 0, 0, 1, 0)]


def test_runs_are_maximal(spark):
    found = line_runs.repeated_runs(documents(spark, ["\n".join(t) for t in ("abc", "abcdefgh", "abcdefgh", "xyzabcdef")])).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 2, 0, 0), (2, 0, 7, 1, 0), (3, 3, 8, 1, 0)]


def test_longest_runs_equal_brute_force(spark):
    r = random.Random(5)
    rows = ["\n".join(r.choices("ab" if n % 2 else "abcdefg", k=r.randint(1, 25))) for n in range(40)]
    rows += rows[:8] + ["\n".join("a" * 70)] * 2
    places = [(i, k) for i, t in enumerate(rows) for k in range(len(t.split("\n")))]
    lines = [t.split("\n") for t in rows]

    def shared(a, b):
        x, y = lines[a[0]][a[1] :], lines[b[0]][b[1] :]
        return next((n for n, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y)))

    expected, reached = set(), None
    for n, (i, k) in enumerate(places):
        length, _, (doc, line) = max(((shared((i, k), p), -m, p) for m, p in enumerate(places[:n])), default=(0, 0, (0, 0)))
        if length >= 3 and (reached is None or reached[0] != i or reached[1] < k + length) or length == len(lines[i]):
            expected.add((i, k, k + length - 1, doc, line))
        reached = (i, k + length)
    found = line_runs.repeated_runs(documents(spark, rows)).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_passages_inside_other_texts(spark):
    r = random.Random(4)
    word = lambda: "".join(r.choices("abcdefghij", k=6))
    plain = [" ".join(word() for _ in range(200)) for _ in range(60)]
    passage = " ".join(word() for _ in range(70))
    edited = passage.replace(passage.split()[30], "changed")
    rows = [*plain, *[f"{p[:300]} {passage if n % 2 else edited} {p[300:]}" for n, p in enumerate(texts(20, 9))], None, "", "short"]
    found = passages.repeated_passages(documents(spark, rows)).collect()
    assert {x["doc_id"] for x in found} >= set(range(60, 80)) and not {x["doc_id"] for x in found} & set(range(60))
    assert min(x["keep_id"] for x in found) == 60


def test_every_passage_keeps_one_copy(spark):
    r = random.Random(8)
    a, b, c, x, y = (" ".join("".join(r.choices("abcdefghij", k=6)) for _ in range(80)) for _ in range(5))
    rows = {1: f"{a} {b} {c}", 5: f"{a} {x} {c}", 9: f"{a} {x} {c} {y}", 12: f"{y} {x} {b}"}
    left = {i: t.split() for i, t in rows.items()}
    for p in passages.repeated_passages(documents(spark, list(rows.values()), list(rows))).where("removed").collect():
        left[p["doc_id"]][p["first_word"] : p["first_word"] + p["n_words"]] = [""] * p["n_words"]
    assert {w for t in left.values() for w in t if w} == {w for t in rows.values() for w in t.split()}
    assert sum(w != "" for t in left.values() for w in t) < 0.7 * sum(len(t.split()) for t in rows.values())


def test_similar_lines_equal_all_pairs(spark):
    r = random.Random(11)
    word = lambda: "".join(r.choices("abcdefghij", k=6))
    base = [[word() for _ in range(60)] for _ in range(6)]
    rows = [" ".join(w[:at] + [word()] * (n % 5 > 0) + w[at + (n % 5 > 0) :]) for w in base for n in range(25) for at in [r.randrange(60)]]
    # Lines that share half their words fill bands without being similar.
    rows += [" ".join(base[0][:45] + [word() for _ in range(15)]) for _ in range(40)]
    parts = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if label[i] != label[j] and len(parts[i] & parts[j]) >= 0.8 * len(parts[i] | parts[j]):
                label = [label[j] if x == label[i] else x for x in label]
    ids = [int(passages.Paragraphs([t], True).ids[0]) for t in rows]
    found = {x["node"]: x["component"] for x in passages.similar_lines(documents(spark, rows).withColumnRenamed("text", "_text"), 0.8, 0.99).collect()}
    same = [(i, j) for i in range(len(rows)) for j in range(i) if label[i] == label[j] and ids[i] != ids[j]]
    hits = sum(ids[i] in found and found[ids[i]] == found.get(ids[j]) for i, j in same)
    assert hits >= 0.99 * len(same) > 1000
    assert not any(found.get(ids[i], i) == found.get(ids[j], j) for i in range(len(rows)) for j in range(i) if label[i] != label[j])


def test_crowds_of_unlike_lines_miss_no_pair_and_form_few(spark):
    r = random.Random(12)
    base = list(range(80))
    sets = []
    for i in range(400):  # each differs from the others in two runs of shingles, some in one of them only a little
        own = [1000 + i * 20 + k for k in range(10)]
        at, shared = r.randrange(0, 60), r.randrange(5)
        sets.append(base[:at] + own + base[at + 10 :] + [900 + shared] * (i % 3 == 0) + r.sample(range(80, 90), i % 4))
    sets += [s[: len(s) - r.randrange(0, 12)] for s in sets[:60]]
    table = spark.createDataFrame([(i, i, s) for i, s in enumerate(sets)], "id long, component long, shingles array<int>")
    found = {tuple(sorted(p)) for p in passages._unlinked_pairs(table, 0.8).collect()}
    parts = [set(s) for s in sets]
    alike = {(i, j) for j in range(len(sets)) for i in range(j) if len(parts[i] & parts[j]) >= 0.8 * len(parts[i] | parts[j])}
    assert len(alike) >= 60 and alike <= found
    assert len(found) < 0.3 * len(sets) ** 2 / 2


def test_contamination(spark):
    r = random.Random(6)
    items = [" ".join(r.choices(WORDS, k=n)) for n in (30, 13, 5, 20)] + [None, "", "..."]
    rows = [f"{t} {items[n % 4]}! {t[:40]}" if n % 3 else t for n, t in enumerate(texts(60, 7))] + [None, "", items[0].upper(), " ".join(items[0].split()[:12])]
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(lower))
    windows = {(str(i), tuple(w[s : s + 13])) for i, w in enumerate(map(words, items)) if w for s in range(max(1, len(w) - 12))}
    expected = []
    for i, t in enumerate(rows):
        w, hit, named = words(t), set(), set()
        for item, window in windows:
            for s in range(len(w) - len(window) + 1):
                if tuple(w[s : s + len(window)]) == window:
                    hit.update(range(s, s + len(window)))
                    named.add(item)
        expected.append((i, len(w), len(hit), len(named), hashlib.sha256(",".join(sorted(named)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.contamination(documents(spark, rows), benchmark).drop("near_items")
    assert sorted(map(tuple, found.collect())) == expected


def test_changed_benchmark_texts_are_near_matches(spark):
    item = [f"w{n}" for n in range(60)]
    changed = [w if n % 10 != 4 else "other" for n, w in enumerate(item)]
    rows = ["... " + " ".join(changed), "x " + " ".join(item), " ".join(texts(1)), None, " ".join(item[::-1])]
    docs, benchmark = documents(spark, rows), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    matches = {(r["doc_id"], r["first_word"], r["kind"]) for r in contamination.benchmark_matches(docs, benchmark).collect()}
    in_place = {s: sum(a == b for a, b in zip(item[s : s + 13], changed[s : s + 13])) for s in range(48)}
    near = {s for d, s, kind in matches if (d, kind) == (0, "near")}
    assert near and near <= {s for s, n in in_place.items() if n >= 0.8 * 13} and {d for d, _, _ in matches} == {0, 1}
    assert {(s, kind) for d, s, kind in matches if d == 1} == {(s + 1, "exact") for s in range(48)}
    found = {r["doc_id"]: (r["n_hit"], r["near_items"]) for r in contamination.contamination(docs, benchmark).collect()}
    assert found == {0: (0, ["7"]), 1: (60, []), 2: (0, []), 3: (0, []), 4: (0, [])}


def test_licences(spark):
    notice = "Licensed under CC BY-NC 4.0."
    rows = [t + ("\n" + notice if n % 10 == 0 else "") for n, t in enumerate(texts(200))]
    found = licences.licence_notices(documents(spark, rows)).collect()
    assert {(r["doc_id"], r["family"], r["text"]) for r in found} == {(n, "cc-by-nc", notice) for n in range(0, 200, 10)}


def test_short_and_unknown_licences(spark):
    notices = {
        "SPDX-License-Identifier: MIT": "mit", "ISC License": "isc", "This is free and unencumbered software released into the public domain.": "public-domain",
        "SPDX-License-Identifier: Zlib": "unknown", "Licensed under the terms of the Artistic License.": "unknown",
    }
    rows = [t + "\n" + n for t, n in zip(texts(200), [*notices] + [""] * 195)]
    found = {r["text"]: r["family"] for r in licences.licence_notices(documents(spark, rows)).collect()}
    assert {n: found.get(n) for n in notices} == notices


def test_licence_model_learns_from_every_ordinary_paragraph(spark):
    # Made-up texts: more documents than a small sample would hold, some with a licence.
    rows = [f"the work of x{n}\n\nfor any person y{n}" + ("\nMIT License" if n % 3 == 0 else "") for n in range(5000)]
    examples = licences.ordinary_examples(documents(spark, rows)).collect()
    assert sum(r["n"] for r in examples) == 10_000 and len(examples) == len({r["features"] for r in examples}) == 2


def test_toxicity_on_held_out_texts():
    # Made-up insults in otherwise neutral texts.
    rows = [t + (f" You {('zorp', 'glunk')[n % 2]} quiblet. " if n % 4 == 0 else "") for n, t in enumerate(texts(400))]
    model = toxicity.fit(rows[:300], [int(n % 4 == 0) for n in range(300)])
    judge = model.scorer().judge
    scores = [judge(t)[0] for t in rows[300:]]
    assert np.mean([(s >= 0.7) == (n % 4 == 0) for n, s in enumerate(scores, 300)]) > 0.95
    _, starts, ends = judge("All is well. You zorp quiblet. Good day.")
    assert [(a, b) for a, b in zip(starts, ends)] == [(12, 29)]
    assert 0 <= judge(None)[0] < 0.1


def test_token_store_round_trip(spark, tmp_path, odd_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [*odd_rows, "ΑΣ İH̱ <|endoftext|> it's x\x1cy can't, é 12a.b", None]
    token_store.write_token_shards(documents(spark, rows), path, str(tmp_path / "shards"), shard_tokens=500)
    found = sorted(map(tuple, token_store.read_token_shards(spark, str(tmp_path / "shards")).collect()))
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for i, t in enumerate(rows):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected


def test_wavelet_matrix():
    ids = np.random.default_rng(1).integers(60, size=3000) * 800
    m = token_store.WaveletMatrix.of(ids)
    assert (m.ids() == ids).all() and [m.access(i) for i in range(0, 3000, 97)] == ids[::97].tolist()
    for token in (0, 800, 801):
        places = np.flatnonzero(ids == token)
        assert m.rank(token, 1500) == (places < 1500).sum() and m.select(token, len(places)) == -1
        assert not len(places) or m.select(token, 5) == places[5]


def test_url_rules(spark):
    rules = [("org/", "allow"), ("a.org/x", "block"), ("a.org/x/y", "allow"), ("a.org/x/y/z", "block"), ("com", "block"), ("b.com/q", "allow")]
    hosts, paths = ("org", "a.org", "w.a.org", "xa.org", "b.com", "c.b.com", "net", "b.comx"), ("", "/", "/x", "/x/y", "/x/yy/z", "/x/y/z/1", "/q?x", "/w#/x", "/X")
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no-scheme.org/x", "HTTP://A.ORG/x", "http://a.org/x"]

    def expected(url):
        host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "").groups() if "://" in (url or "") else ("", "")
        host = host.lower()
        fits = [(len(r), r, v) for r, v in rules for h, _, p in [r.partition("/")] if (host == h or host.endswith("." + h)) and path.startswith("/" + p if "/" in r else "")]
        return host, path, *(max(fits)[1:] if fits else (None, "allow"))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    found = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()}
    assert found == {i: expected(u) for i, u in enumerate(urls)}


def test_hosts_of_many_labels_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://" + "a." * 20_000 + "org/x"), (2, None)], "page_id long, url string")
    rules = spark.createDataFrame([("a.org/x", "block")], "rule string, verdict string")
    verdicts = lambda p, r: {x["page_id"]: x["verdict"] for x in url_rules.judge_urls(p, r).collect()}
    assert verdicts(pages, rules) == {1: "block", 2: "allow"}
    assert verdicts(pages, rules.limit(0)) == {1: "allow", 2: "allow"} and verdicts(pages.limit(0), rules) == {}


def test_suffixes_are_ranked_in_few_jobs(spark):
    """Sixteen equal lines: the suffixes that repeat by 1, 2, 4 and 8 lines, without a job for running totals."""
    ensure_checkpoint_dir(spark)
    spark.sparkContext.setJobGroup("ranks", "suffix ranks")
    levels = line_runs.suffix_ranks(spark.range(1, 17).selectExpr("id AS at", "7L AS id"))
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("ranks"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [level.count() for level in levels] == [16, 15, 13, 9]
    assert jobs < 75
