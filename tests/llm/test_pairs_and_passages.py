"""Repeated passages, aligned tokens and hard negatives against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import json
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from veilscan.llm.alignment import align_tokens
from veilscan.llm.fm_index import FmIndex
from veilscan.llm.passages import drop_repeated_passages
from veilscan.llm.storage import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, shard string, part int, found string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def clashing(spark, rows):
    """A table whose other columns share names with columns that the operators make."""
    return spark.createDataFrame([(i, t, "x", "y", 1, "z") for i, t in rows], SCHEMA)


def test_index_finds_every_place():
    text = np.append(np.random.default_rng(1).integers(1, 4, 200), 0)
    length, low, high = (index := FmIndex(text, 5)).matches(text, np.arange(5, 201), 5, least=2)
    for end, size, a, b in zip(range(5, 201), length, low, high, strict=True):
        places = lambda n: [i for i in range(201 - n) if np.array_equal(text[i : i + n], text[end - n : end])]
        assert sorted(index.places[a:b]) == places(size)
        assert size == 5 or len(places(size + 1)) < 2


def passages_left(rows, window=13):
    first = {}
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    for i, w in words:
        for k in range(len(w) - window + 1):
            run = tuple(w[k : k + window])
            first[run] = min(i, first.get(run, i))
    want = Counter()
    for i, w in words:
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(window)}
        want[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    return want


def test_repeated_passages(spark):
    rng = np.random.default_rng(2)
    make = lambda n, words=400: " ".join(f"w{i}" for i in rng.integers(0, words, n))
    shared = [make(n) for n in (12, 13, 14, 60)]
    rows = [(i, f"{make(int(rng.integers(0, 50)))} {shared[i % 4]}\n{make(20)}") for i in range(60)]
    rows += [(100 + i, make(200, 2)) for i in range(5)]  # few words, so most runs repeat, also within a text
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "one"), (204, rows[0][1]), (204, rows[1][1]), (205, "same " * 20_000), (206, "same " * 50)]
    rows += [(207, "Ünï x 日本 " * 9), (208, "Ünï x 日本 " * 8), (-5, shared[3])]
    got = drop_repeated_passages(clashing(spark, rows).repartition(5)).collect()
    assert Counter(map(tuple, got)) == passages_left(rows)
    assert drop_repeated_passages(clashing(spark, [])).count() == 0


def test_passages_without_a_document_id(spark):
    text = " ".join(f"w{i}" for i in range(20))
    got = drop_repeated_passages(clashing(spark, [(None, text), (7, text)])).collect()
    assert {(r.doc_id, r.n_removed) for r in got} == {(None, 20), (7, 0)}


def aligned(rows):
    """Links by comparing every A token with every B token of a text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    definition = json.loads(a_model.to_str())
    definition["added_tokens"] = []
    a_model = Tokenizer.from_str(json.dumps(definition))
    b_model = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    texts, holders = [], defaultdict(set)
    for row, (i, t) in enumerate(rows):
        a = [(k, bytes(letters[c] for c in a_model.id_to_token(k))) for k in a_model.encode(" " + t, add_special_tokens=False).ids] if t else []
        b = [
            (k, bytes([int(b_model.id_to_piece(k)[1:-1], 16)]) if b_model.is_byte(k) else b_model.id_to_piece(k).replace("▁", " ").encode())
            for k in (b_model.encode(t) if t else [])
        ]
        if any(b"".join(x for _, x in side) != (" " + (t or "")).encode() for side in (a, b)):
            a = b = []
        spans = []
        for side in (a, b):
            ends = np.cumsum([len(x) for _, x in side]).tolist()
            spans.append([(k, e - len(x), e) for (k, x), e in zip(side, ends, strict=True)])
        links = [(x, y) for x, lo, hi in spans[0] for y, low, high in spans[1] if lo < high and low < hi]
        for pair in links:
            holders[pair].add(row)
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [
            "|".join(",".join(str(k) for k, _, e in side if low < e <= high) for side in spans)
            for low, high in zip([0, *cuts], cuts, strict=False)
        ]
        texts.append((i, len(a), len(b), links, groups))
    most = Counter()
    for (x, _), rows_ in holders.items():
        most[x] = max(most[x], len(rows_))
    return Counter(
        (i, a, b, len(groups), len(links), sum(len(holders[p]) == most[p[0]] for p in links), sum(len(holders[p]) for p in links), ";".join(groups))
        for i, a, b, links, groups in texts
    )


def test_aligned_tokens(spark):
    texts = [
        "The quick brown fox isn't here.", "quick  brown   foxes", None, "", " ", "  two", "tab\tand\nline\r\n", "<|endoftext|> and </s> are text",
        "Ünïcode 日本語 😀 é", "nul\x00byte", "a▁b", "no break 　 wide", "12345 67,890.12", "The quick brown fox isn't here.", "x" * 3000,
    ]
    rows = [*enumerate(texts), (3, "an id that repeats"), (None, "no id")]
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    got = align_tokens(clashing(spark, rows).repartition(3), *files, Workspace(spark, "t")).collect()
    assert Counter(map(tuple, got)) == aligned(rows)
    assert align_tokens(clashing(spark, []), *files, Workspace(spark, "t")).count() == 0


def mined(rows, anchors, positives=5, negatives=10):
    points = {i: (np.floor(np.float32(v).astype(float) * 256).astype(int), y) for i, v, y in rows}
    want = set()
    for a in anchors:
        score = {i: int(v @ points[a][0]) for i, (v, _) in points.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if points[i][1] == points[a][1]][:positives]:
            fit = [i for i in order if points[i][1] != points[a][1] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            want |= {(a, p, r, n, score[p], score[n]) for r, n in enumerate(fit[:negatives], 1)}
    return want
