"""Scoring texts with a hidden Markov language model trained by Baum-Welch over the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilscan.llm.storage import Workspace, ship_package
from veilscan.llm.words import mix, text_slices, word_hashes, word_spans

STATES = 6
#: Words with an emission of their own in each state; the others are emitted by ending.
OWN_WORDS = 16_384
ENDINGS = 256
#: Words whose counts every task holds (4 MB); the rest are looked up by a join.
COMMON_WORDS = 262_144
RUN_TOKENS = 256
WARM_ROWS = 1_000
END = int(np.uint64(0x454E44).view(np.int64))
_HELD_COUNTS = 500_000


def _words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every token, the end of each text included, and tokens before each row."""
    hashes, firsts = word_hashes(raw, offsets)
    _, ends, _ = word_spans(raw, offsets)
    last_two = raw[ends - 1].astype(np.uint64) * np.uint64(256) + raw[np.maximum(ends - 2, 0)]
    ending = (mix(last_two) >> np.uint64(56)).astype(np.int64)
    stops = firsts[1:]
    return np.insert(hashes.view(np.int64), stops, END), np.insert(ending, stops, 0), firsts + np.arange(len(firsts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum counts within the task and pass them on whenever half a million words are held."""
    held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)]

    def record() -> pa.RecordBatch:
        return pa.record_batch([pa.array(x) for x in held], names=["word", "ending", "n"])

    for batch in batches:
        for _, _, raw, offsets in text_slices(batch.column("text")):
            words, endings, _ = _words(raw, offsets)
            own, first, n = np.unique(words, return_index=True, return_counts=True)
            every = np.concatenate([held[0], own])
            merged, first_of, which = np.unique(every, return_index=True, return_inverse=True)
            counts = np.bincount(which, np.concatenate([held[2], n]), len(merged)).astype(np.int64)
            held = [merged, np.concatenate([held[1], endings[first]])[first_of], counts]
            if len(merged) > _HELD_COUNTS:
                yield record()
                held = [x[:0] for x in held]
    yield record()


@dataclass
class Markov:
    """Start, transition and emission probabilities; ``shares`` is how often each state holds overall."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray
    shares: np.ndarray

    def log10(self, flat: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The exact log10 likelihood of each symbol sequence: scaled forward recursion, all sequences in step."""
        order = np.argsort(-counts, kind="stable")
        starts, sizes = (np.cumsum(counts) - counts)[order], counts[order]
        found = np.zeros(len(counts))
        state = np.tile(self.start, (len(counts), 1))
        for t in range(int(sizes[0]) if len(sizes) else 0):
            active = int(np.searchsorted(-sizes, -t, side="left"))
            state = (state[:active] @ self.moves if t else state[:active]) * self.emits[flat[starts[:active] + t]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            found[:active] += np.log10(scale)
        result = np.zeros(len(counts))
        result[order] = found
        return result

    def expected(self, flat: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts of starts, moves and emissions, with long texts cut into runs of 256 tokens."""
        k, symbols = len(self.start), len(self.emits)
        starts, moves, emits = np.zeros(k), np.zeros((k, k)), np.zeros((k, symbols))
        runs = -(-counts // RUN_TOKENS)
        first = np.repeat(np.cumsum(counts) - counts, runs)
        part = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        sizes = np.minimum(np.repeat(counts, runs) - part * RUN_TOKENS, RUN_TOKENS)
        order = np.argsort(-sizes, kind="stable")
        begins, sizes, part = (first + part * RUN_TOKENS)[order], sizes[order], part[order]
        for lo in range(0, len(sizes), 512):
            at, n = begins[lo : lo + 512], sizes[lo : lo + 512]
            state = np.where(part[lo : lo + 512, None] == 0, self.start, self.shares)
            steps = []
            for t in range(int(n[0])):
                active = int(np.searchsorted(-n, -t, side="left"))
                symbol = flat[at[:active] + t]
                emit = self.emits[symbol]
                state = (state[:active] @ self.moves if t else state[:active]) * emit
                scale = state.sum(axis=1, keepdims=True)
                state = state / scale
                steps.append((symbol, emit / scale, state))
            after = np.ones((0, k))
            held = []
            for t in range(len(steps) - 1, -1, -1):
                symbol, emit, state = steps[t]
                after = np.concatenate([after, np.ones((len(state) - len(after), k))])
                posterior = state * after
                held.append((symbol, posterior))
                if t:
                    coming = after * emit
                    moves += steps[t - 1][2][: len(state)].T @ coming
                    after = coming @ self.moves.T
                else:
                    starts += posterior[part[lo : lo + 512] == 0].sum(axis=0)
            every, posterior = np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])
            for i in range(k):
                emits[i] += np.bincount(every, posterior[:, i], symbols)
        return starts, moves * self.moves, emits

    @classmethod
    def fit(cls, starts: np.ndarray, moves: np.ndarray, emits: np.ndarray, usual: np.ndarray) -> Markov:
        """Probabilities from counts; each state also gets a hundred tokens of usual text."""
        own = emits + 100 * usual
        return cls(
            (starts + 1) / (starts + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True),
            (own / own.sum(axis=1, keepdims=True)).T.copy(), (emits.sum(axis=1) + 1) / (emits.sum() + len(emits)),
        )


def _flat(column: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.zeros(0, np.int64), *column]).astype(np.int64), np.array([len(x) for x in column], np.int64)


def markov_scores(
    docs: DataFrame, learns: Column, workspace: Workspace, states: int = STATES, passes: int = 2, seed: int = 3
) -> DataFrame:
    """The log10 probability of every whole text under a model learnt from the rows where ``learns`` holds.

    Tokens are words with A-Z in lower case, then one end. A hidden state emits either a frequent
    word or the ending of a rarer one, which is then drawn by its count among words with that
    ending; one count a word class is kept for words never seen. So every text has a
    probability, and all of them add up to one.

    Word counts cover all learning rows. Texts are written once as symbol numbers; a warm start
    on up to 1,000 of them tells the states apart, then each pass sums expected counts over every
    partition of the corpus. Counts of rare words reach the documents by a join, those of the
    262,144 most frequent ones by a table of fixed size.

    Returns doc_id, n_tokens, n_known (tokens seen in learning), train_tokens, base_score (word
    counts alone, add-one smoothed) and score. Null and empty texts are just an end. Without
    learning rows nothing is known and scores rest on the added counts. Repeated rows each get a
    row; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    parts = texts.filter("learns").select("text").mapInArrow(_count_words, "word long, ending long, n long")
    counts = workspace.keep(
        "counts", parts.groupBy("word").agg(F.sum("n").alias("n"), F.min("ending").alias("ending"))
    )
    train_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas()
    own = common[common.word != END].head(OWN_WORDS)
    symbol_of = dict(zip(own.word, range(len(own)), strict=True)) | {END: len(own)}
    first_ending = len(own) + 1
    usual = np.zeros(first_ending + ENDINGS)
    usual[: len(own)], usual[len(own)] = own.n, common.n[common.word == END].sum()
    # What the words with emissions of their own leave to each ending: tokens and distinct words.
    left = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).toPandas().set_index("ending")
    left = left.reindex(range(ENDINGS), fill_value=0).astype(float)
    mine = common[common.word.isin(symbol_of)].groupby("ending").n.agg(["sum", "count"]).reindex(range(ENDINGS), fill_value=0)
    tokens, kinds = (left.n - mine["sum"]).to_numpy(), (left.v - mine["count"]).to_numpy()
    usual[first_ending:] = tokens
    usual = (usual + 1) / (usual + 1).sum()
    ending_cost = np.log10(tokens + kinds + 1)

    common = common.sort_values("word")
    table = spark.sparkContext.broadcast((
        common.word.to_numpy(np.int64), common.n.to_numpy(np.int64),
        np.array([symbol_of.get(w, -1) for w in common.word.tolist()], np.int64), ending_cost,
    ))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, known_n, symbols, cost = table.value
        for batch in batches:
            for lo, hi, raw, offsets in text_slices(batch.column("text")):
                words, endings, firsts = _words(raw, offsets)
                names, which = np.unique(words, return_inverse=True)
                at = np.minimum(np.searchsorted(keys, names), max(len(keys) - 1, 0))
                found = keys[at] == names if len(keys) else np.zeros(len(names), bool)
                n = np.where(found, known_n[at], 0)[which] if len(keys) else np.zeros(len(words))
                symbol = np.where(found, symbols[at], -1)[which] if len(keys) else np.where(words == END, 0, -1)
                common_word, by_ending = found[which], symbol < 0
                symbol = np.where(by_ending, first_ending + endings, symbol)
                rare = np.flatnonzero(~common_word & (words != END))

                def rows(values, firsts=firsts):
                    total = np.concatenate([[0.0], np.cumsum(values)])
                    return pa.array(total[firsts[1:]] - total[firsts[:-1]])

                logs = np.log10(n + 1)
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(lo, hi - lo), batch.column("learns").slice(lo, hi - lo),
                        pa.ListArray.from_arrays(firsts.astype(np.int32), pa.array(symbol.astype(np.int32))),
                        pa.ListArray.from_arrays(np.searchsorted(rare, firsts).astype(np.int32), pa.array(words[rare])),
                        rows(common_word), rows(logs), rows(np.where(by_ending, logs - cost[endings], 0)),
                    ],
                    names=["doc_id", "learns", "symbols", "rare", "n_common", "common_logs", "drawn_logs"],
                )

    numbered = workspace.keep(
        "numbered",
        texts.mapInArrow(
            number,
            "doc_id long, learns boolean, symbols array<int>, rare array<long>, n_common double, common_logs double, drawn_logs double",
        ).withColumn("row", F.monotonically_increasing_id()),
    )

    rng = np.random.default_rng(seed)
    model = Markov.fit(
        np.zeros(states), np.eye(states) * 1000, rng.gamma(0.5, size=(states, len(usual))) * usual * 1e5, usual
    )
    warm = numbered.filter("learns").orderBy(F.xxhash64("doc_id")).limit(WARM_ROWS).select("symbols")
    flat, sizes = _flat(warm.toPandas()["symbols"])
    for _ in range(15 if len(sizes) else 0):
        model = Markov.fit(*model.expected(flat, sizes), usual)

    columns = [f"s{i}" for i in range(states)]
    for _ in range(passes):
        def expect(batches: Iterator[pd.DataFrame], model: Markov = model) -> Iterator[pd.DataFrame]:
            total = None
            for b in batches:
                for lo in range(0, len(b), 1000):
                    got = model.expected(*_flat(b["symbols"].iloc[lo : lo + 1000]))
                    total = got if total is None else [x + y for x, y in zip(total, got, strict=True)]
            if total is not None:
                starts, moves, emits = total
                # Row 0 has the starts, the next ones the moves from each state, then come the symbols.
                rows = pd.DataFrame(np.vstack([starts, moves, emits.T]), columns=columns)
                yield rows.assign(place=np.arange(len(rows)))[["place", *columns]]

        parts = numbered.filter("learns").select("symbols").mapInPandas(
            expect, "place long, " + ", ".join(f"{c} double" for c in columns)
        )
        sums = parts.groupBy("place").agg(*[F.sum(c).alias(c) for c in columns]).toPandas().sort_values("place")
        if len(sums):
            sums = sums[columns].to_numpy()
            model = Markov.fit(sums[0], sums[1 : states + 1], sums[states + 1 :].T, usual)

    def score(batches: Iterator[pd.DataFrame], model: Markov = model) -> Iterator[pd.DataFrame]:
        for b in batches:
            flat, sizes = _flat(b["symbols"])
            yield b.drop(columns="symbols").assign(n_tokens=sizes, likelihood=model.log10(flat, sizes))

    scored = numbered.select("row", "doc_id", "n_common", "common_logs", "drawn_logs", "symbols").mapInPandas(
        score, "row long, doc_id long, n_common double, common_logs double, drawn_logs double, n_tokens long, likelihood double"
    )
    rare = numbered.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_logs")
    )
    logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common").cast("long") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(train_tokens)).cast("long").alias("train_tokens"),
        (F.col("common_logs") + logs - F.col("n_tokens") * F.lit(float(np.log10(train_tokens + distinct + 1)))).alias("base_score"),
        (F.col("likelihood") + F.col("drawn_logs") + logs).alias("score"),
    )
