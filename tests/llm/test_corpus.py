"""Corpus operators against plain Python on small made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from veilscan.llm.exact import drop_exact_duplicates, exact_duplicates
from veilscan.llm.lexicon import FuzzyLexicon
from veilscan.llm.lines import drop_repeated_lines
from veilscan.llm.markov import markov_scores
from veilscan.llm.mixing import mix_sources, mixed_documents
from veilscan.llm.near import near_duplicates
from veilscan.llm.neighbours import nearest_neighbours
from veilscan.llm.pieces import PieceLattice, decode_pieces, encode_pieces
from veilscan.llm.quality import train_quality
from veilscan.llm.storage import Workspace
from veilscan.llm.token_counts import token_counts
from veilscan.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, source string, digest string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choice(words, 60)) for _ in range(30)]
    for base in range(5):  # near copies, each with some words changed
        for _ in range(6):
            own = texts[base].split(" ")
            for at in rng.integers(0, 60, rng.integers(1, 4)):
                own[at] = "changed"
            texts.append(" ".join(own))
    line = "A line of text that many documents share"
    texts += [f"{line}\n{t}" for t in texts[10:14]] + [texts[0].replace(" ", "\n"), texts[1], None, "", " \n", "one", "Ünï 日本\x0bx"]
    texts.append("long " * 30_000)
    return [(i, t, [None, "a", "b", "b"][i % 4], "clash") for i, t in enumerate(texts)] + [(3, texts[3], "b", "clash")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_duplicates(spark, docs, rows):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[plain(t)].append((-len(t or ""), i))
    want = Counter(
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(plain(t).encode()).hexdigest())
        for i, t, *_ in rows for g in [groups[plain(t)]]
    )
    decisions = Workspace(spark, "t").keep("d", exact_duplicates(docs))
    assert Counter(map(tuple, decisions.collect())) == want
    left = drop_exact_duplicates(docs, decisions)
    assert left.count() == len(groups) and left.columns == docs.columns


def test_near_duplicates(spark, docs, rows):
    sets = []
    for i, t, *_ in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append((i, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    group = {i: i for i, _ in sets}
    for (a, x), (b, y) in itertools.combinations(sets, 2):
        if x and 100 * len(x & y) >= 85 * len(x | y):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    found = near_duplicates(docs, Workspace(spark, "t"), percent=85)
    assert Counter(map(tuple, found.collect())) == Counter((i, len(s), group[i], group[i] == i) for i, s in sets)


def test_copies_alike_only_to_their_original(spark):
    """One changed word leaves 90 percent of the original's shingles, but two copies share only 81 or so."""
    original = [f"word{i}" for i in range(100)]
    texts = [(i, " ".join([*original[:k], f"new{i}", *original[k + 1 :]])) for i, k in enumerate(range(5, 95, 6))]
    texts.append((50, " ".join(original)))
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), Workspace(spark, "t"), percent=85)
    assert {r.component_id for r in found.collect()} == {0}


def test_variants_of_one_template(spark):
    """Most pairs of such variants are just too different, so few members of a bucket link to a centre."""
    rng, n, size = np.random.default_rng(3), 600, 60
    texts, kept = [], np.ones((n, size - 4))
    for i in range(n):
        words = [f"w{k}" for k in range(size)]
        for k in rng.choice(size, 2, replace=False):
            words[k], kept[i, max(0, k - 4) : k + 1] = f"new{i}x{k}", 0
        texts.append((i, " ".join(words)))
    both = kept @ kept.T
    near = 100 * both >= 80 * (2 * (size - 4) - both)
    np.fill_diagonal(near, True)
    group, before = np.arange(n), None
    while not np.array_equal(group, before):
        before, group = group, np.array([group[x].min() for x in near])
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), Workspace(spark, "t"), percent=80)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group.tolist()))


def test_mix_meets_targets(spark, docs):
    mixed = mix_sources(docs, Workspace(spark, "t"))
    got = mixed.toPandas()
    again = mix_sources(docs, Workspace(spark, "t")).toPandas()
    assert sorted(map(tuple, got.fillna("").values)) == sorted(map(tuple, again.fillna("").values))
    assert (got.taken <= 2 * got["size"]).all()
    sums = got.groupby(got.source.fillna("~")).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert (abs(sums.taken - sums.target) <= 1).all()
    targets, left, weights = {}, 1.5 * sums["size"].sum(), dict(zip(sums.index, (5, 2, 1), strict=True))
    while over := [s for s in weights if left * weights[s] / sum(weights.values()) > 2 * sums["size"][s]]:
        targets |= {s: 2.0 * sums["size"][s] for s in over}
        left -= sum(targets[s] for s in over)
        weights = {s: w for s, w in weights.items() if s not in over}
    targets |= {s: left * w / sum(weights.values()) for s, w in weights.items()}
    assert sums.target.to_dict() == pytest.approx(targets)
    assert mixed_documents(docs, mixed).columns == docs.columns


def test_token_counts_use_the_cache(spark, docs, rows):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    cache = Workspace(spark, "t").path("cache")
    for part in (docs.limit(20), docs, docs):
        got = token_counts(part, tokenizer("word_bpe_49k.json"), cache, word_by_word=True).collect()
    want = [(i, len((t or "").encode()), len(encoder.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows]
    assert Counter(map(tuple, got)) == Counter(want)
    assert spark.read.parquet(cache).groupBy("digest").count().filter("count > 1").isEmpty()


def test_repeated_lines(spark, docs, rows):
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, t, *_ in rows:
        for x in (t or "").split("\n"):
            holders[key(x)].add(i)
    gone = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v) >= 3}
    want = Counter()
    for i, t, *_ in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if gone.get(key(x), i) == i]
        want[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    assert len(gone) == 1
    assert Counter(map(tuple, drop_repeated_lines(docs, Workspace(spark, "t")).collect())) == want


def test_pieces_round_trip(spark, docs, rows):
    model = tokenizer("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(docs, model), model).collect()
    assert Counter((r.doc_id, r.text) for r in decoded) == Counter((i, t or "") for i, t, *_ in rows)
    assert all([o.score for o in r.others] == pytest.approx([r.next_score] if r.next_score is not None else []) for r in decoded)


def test_best_and_next_segmentation():
    names = [b"a", b"b", b"ab", b"ba", b" a", b" ", b"aba"]
    pieces = names + [bytes([i]) for i in range(256)]
    scores = np.array([-3.0, -4, -5, -6.5, -2, -1, -7.25, *[0] * 256])
    lattice = PieceLattice(pieces, scores, np.arange(7, 263))
    for text in ("a", "abab", "bbaaba", "ab aba"):
        def ways(rest):
            if not rest:
                yield 0.0
            for n, s in zip(names, lattice.scores, strict=False):
                if rest.startswith(n):
                    yield from (s + w for w in ways(rest[len(n) :]))

        best = sorted(ways(b" " + text.encode()), reverse=True)[:3]
        assert [s for s, _ in lattice.n_best(text, 3)] == pytest.approx(best)
        raw = np.frombuffer(text.encode(), np.uint8)
        _, _, score, following = lattice.encode(raw, np.array([0, len(raw)]))
        assert [score[0], following[0]] == pytest.approx(best[:2])
        best = sorted(ways(b" " + text.encode()), reverse=True)[:6]
        flat, _, score, _, others = lattice.encode_n(raw, np.array([0, len(raw)]), 6)
        found = [(flat, score[0]), *others[0]]
        assert [s for _, s in found] == pytest.approx(best) == [lattice.scores[p].sum() for p, _ in found]
        assert len({tuple(p) for p, _ in found}) == len(found)
        assert {b"".join(pieces[i] for i in p) for p, _ in found} == {b" " + text.encode()}


def test_decoding_long_texts_takes_little_memory():
    names = [b" sixteen letters", b"x"]
    lattice = PieceLattice(names + [bytes([i]) for i in range(256)], np.zeros(258), np.arange(2, 258))
    pieces, counts = np.tile([0, 1], 100_000), np.array([150_001, 0, 49_999])
    tracemalloc.start()
    texts = lattice.decode(pieces, counts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    whole = b"".join(names) * 100_000
    cut = 75_000 * 17 + 16
    assert texts == [whole[1:cut].decode(), "", whole[cut + 1 :].decode()]
    assert peak < 12 * len(whole)


def test_misspelled_terms():
    lexicon = FuzzyLexicon(["rotten", "bad"])
    words = ["rotten", "Roten", "rottten", "rotxen", "rotxe", "bad", "bat", "xrotten", "rotten"]
    text = " ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    at, terms, edits = lexicon.match(lexicon.symbols[points], ends - [len(w) for w in words], ends)
    assert list(zip(at, terms, edits, strict=True)) == [(0, 0, 0), (1, 0, 1), (2, 0, 1), (3, 0, 1), (5, 1, 0), (7, 0, 1), (8, 0, 0)]


def test_classifiers_on_held_out_rows(spark):
    rng = np.random.default_rng(2)
    made = []
    for i in range(600):
        words = [f"{a}{b}" for a, b in zip(rng.choice(list("bcdfg"), 40), rng.choice(["ano", "emi", "ilu"], 40), strict=True)]
        toxic, poor = i % 4 == 0, i % 3 == 0
        if toxic:
            words[rng.integers(40)] = "rotten"  # stands for any abusive word
        made.append((i, ("$$$ " if poor else " ").join(words), int(toxic), int(not poor)))
    frame = spark.createDataFrame(made, "doc_id long, text string, toxic int, quality int")
    labels = frame.select("doc_id", "toxic", "quality").filter("doc_id < 400")
    toxic = score_toxicity(frame, labels, Workspace(spark, "t")).join(frame, "doc_id").filter("doc_id >= 400").toPandas()
    assert ((toxic.score >= 0.3) == (toxic.toxic == 1)).mean() > 0.97
    good = train_quality(frame, labels, Workspace(spark, "t")).join(frame, "doc_id").filter("doc_id >= 400").toPandas()
    assert ((good.score >= 0.5) == (good.quality == 1)).mean() > 0.97


def test_markov_model_learns_order(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice([f"{k}{i}" for i in range(30)], 50)) for k in "xy" for _ in range(100)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "doc_id long, text string")
    got = markov_scores(frame, frame.doc_id % 5 != 0, Workspace(spark, "t")).toPandas()
    held = got[(got.doc_id % 5 == 0) & (got.n_tokens > 1)]
    assert held.score.sum() > held.base_score.sum() + 5 * len(held)
    assert len(got) == 201 and got.score.notna().all()


def test_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 16)) + 4 * rng.integers(0, 4, (400, 1))
    vectors[7] = vectors[100]
    data = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (1000, [0.0] * 16), (1100, [float("nan")] * 16), (1200, [1.0])]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    got = nearest_neighbours(frame, frame.vec_id % 100 == 0, Workspace(spark, "t"), k=5).toPandas()
    exact, hits = vectors.astype(np.float32).astype(float), 0
    for q in range(0, 400, 100):
        distances = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        near = [i for i in np.lexsort((np.arange(400), distances)) if i != q][:5]
        hits += len(set(near) & set(got[got.query_id == q].vec_id))
    assert hits >= 18 and set(got.query_id) == {0, 100, 200, 300}


def test_empty_table(spark, docs):
    none = docs.limit(0)
    labels = pd.DataFrame({"doc_id": [1], "quality": [1], "toxic": [0]})
    labels = spark.createDataFrame(labels)
    made = [
        exact_duplicates(none), near_duplicates(none, Workspace(spark, "t")), mix_sources(none, Workspace(spark, "t")),
        drop_repeated_lines(none, Workspace(spark, "t")), encode_pieces(none, tokenizer("piece_bpe_32k.model")),
        token_counts(none, tokenizer("word_bpe_49k.json"), Workspace(spark, "t").path("cache")),
        train_quality(none, labels, Workspace(spark, "t")), score_toxicity(none, labels, Workspace(spark, "t")),
        markov_scores(none, none.doc_id > 0, Workspace(spark, "t")),
    ]
    assert [x.count() for x in made] == [0] * len(made)
