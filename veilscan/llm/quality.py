"""A quality classifier on document statistics: random Fourier features, ridge scores, isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilscan.llm.storage import Workspace, ship_package
from veilscan.llm.words import shingle_sets, text_slices, word_hashes, word_spans

FOURIER_FEATURES = 128
BINS = 200

_KINDS = np.zeros((7, 256), dtype=bool)
_KINDS[0, ord("A") : ord("Z") + 1] = True
_KINDS[1, ord("a") : ord("z") + 1] = True
_KINDS[2, ord("0") : ord("9") + 1] = True
_KINDS[3, [*b".,;:'\"-()"]] = True
_KINDS[4, [*b"#$%&*@^~_=+<>|\\/{}[]`"]] = True
_KINDS[5, [*b"!?"]] = True
_KINDS[6, 0x80:] = True


def _row_sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[firsts[1:]] - total[firsts[:-1]]


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each whole text; all but the lengths are shares from 0 to 1."""
    found = []
    for _, _, raw, offsets in text_slices(texts):
        starts, ends, firsts = word_spans(raw, offsets)
        words, _ = word_hashes(raw, offsets)
        n_bytes, n_words = np.diff(offsets), np.diff(firsts)
        per_byte, per_word = np.maximum(n_bytes, 1), np.maximum(n_words, 1)
        kinds = [_row_sums(kind[raw], offsets) / per_byte for kind in _KINDS]
        again = np.zeros(len(words), dtype=bool)
        again[1:] = words[1:] == words[:-1]
        symbol_end = _KINDS[4][raw[ends - 1]] | _KINDS[5][raw[ends - 1]]
        upper_start = _KINDS[0][raw[starts]]
        lines = _row_sums(raw == ord("\n"), offsets) + 1
        distinct = [np.array([len(s) for s in shingle_sets(raw, offsets, k)]) / per_word for k in (1, 3)]
        spread = np.sqrt(_row_sums((ends - starts) ** 2, firsts) / per_word)
        found.append(np.column_stack([
            np.log1p(n_words), np.log1p(spread), _row_sums(ends - starts, firsts) / per_word / 20,
            *kinds, *distinct, _row_sums(again, firsts) / per_word, _row_sums(symbol_end, firsts) / per_word,
            _row_sums(upper_start, firsts) / per_word, lines / per_word,
            np.log1p(n_words) * distinct[0], np.minimum(n_words, 20) / 20,
        ]))
    return np.concatenate(found) if found else np.zeros((0, 20))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = document_statistics(batch.column("text"))
        stats = pa.ListArray.from_arrays(
            pa.array(np.arange(0, rows.size + 1, max(1, rows.shape[1]), dtype=np.int32)), pa.array(rows.ravel())
        )
        yield pa.record_batch([batch.column("doc_id"), stats], names=["doc_id", "stats"])


@dataclass(frozen=True)
class Fourier:
    """Cosines of random projections; their products approximate a Gaussian kernel."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, mean, scale, size: int, width: float, seed: int) -> Fourier:
        rng = np.random.default_rng(seed)
        directions = rng.normal(0, 1 / width, (len(mean), size))
        return cls(np.array(mean), np.where(np.array(scale) > 1e-9, scale, 1.0), directions, rng.uniform(0, 2 * np.pi, size))

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, z, np.ones(len(z))])


def add_up(rows: DataFrame, groups: int = 32) -> np.ndarray:
    """Sum the vectors in column ``sums``, one a task, in groups before they reach the driver."""

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [np.sum(np.stack(b["sums"].to_list()), axis=0) for b in batches if len(b)]
        if parts:
            yield pd.DataFrame({"sums": [np.sum(parts, axis=0)]})

    few = rows.repartition(groups).mapInPandas(total, "sums array<double>").collect()
    return np.sum([np.array(r[0]) for r in few], axis=0) if few else np.zeros(0)


def isotonic(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rising probabilities closest to the observed shares, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for hit, n in zip(positives.tolist(), counts.tolist(), strict=True):
        pools.append([hit, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.concatenate([np.full(int(width), hit / n) for hit, n, width in pools])


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    workspace: Workspace,
    features: int = FOURIER_FEATURES,
    ridge: float = 1e-3,
    width: float = 4.0,
    seed: int = 11,
) -> DataFrame:
    """Score every document from 0 to 1, higher for better, after learning from ``labels``.

    ``labels`` has doc_id and quality (0 or 1); rows with nulls teach nothing. Only statistics
    of the text are inputs. They are computed once for all documents and written as a narrow
    table. Each task sums its part of the normal equations over the labelled documents; the
    driver solves one system whose size depends on ``features`` alone. Ridge scores become
    probabilities by isotonic regression over a histogram of the labelled scores, with a small
    slope left inside each step so that ranks survive.

    Null and empty texts have the statistics of an empty text and are scored like any other.
    Without labels of both kinds every score is the labelled share, or 0.5 without any. Rows
    that repeat an id each get a row. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    described = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _describe, "doc_id long, stats array<double>"
    )
    described = workspace.keep("statistics", described)
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    taught = workspace.keep("taught", described.join(known, "doc_id").select("stats", "quality"))

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for b in batches:
            if len(b):
                x = np.stack(b["stats"].to_list())
                total = total + np.concatenate([[len(x), b["quality"].sum()], x.sum(0), (x**2).sum(0)])
        if np.ndim(total):
            yield pd.DataFrame({"sums": [total]})

    sums = add_up(taught.mapInPandas(moments, "sums array<double>"))
    if not len(sums) or sums[1] in (0, sums[0]):
        return described.select("doc_id", F.lit(float(sums[1] / sums[0]) if len(sums) else 0.5).alias("score"))
    n, mean = sums[0], sums[2:].reshape(2, -1)[0] / sums[0]
    fourier = Fourier.draw(mean, np.sqrt(np.maximum(sums[2:].reshape(2, -1)[1] / n - mean**2, 0)), features, width, seed)

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for b in batches:
            if len(b):
                x, y = fourier(np.stack(b["stats"].to_list())), b["quality"].to_numpy(float)
                total = total + np.column_stack([x.T @ x, x.T @ y]).ravel()
        if np.ndim(total):
            yield pd.DataFrame({"sums": [total]})

    system = add_up(taught.mapInPandas(equations, "sums array<double>"))
    size = int(np.sqrt(len(system)))
    system = system.reshape(size, size + 1)
    weights = np.linalg.solve(system[:, :size] / n + ridge * np.eye(size), system[:, size] / n)

    def bins(raw: np.ndarray) -> np.ndarray:
        return np.clip(((raw + 0.5) / 2 * BINS).astype(int), 0, BINS - 1)

    def histogram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 * BINS)
        for b in batches:
            if len(b):
                at = bins(fourier(np.stack(b["stats"].to_list())) @ weights)
                total += np.concatenate([np.bincount(at, b["quality"], BINS), np.bincount(at, minlength=BINS)])
        yield pd.DataFrame({"sums": [total]})

    good, seen = add_up(taught.mapInPandas(histogram, "sums array<double>")).reshape(2, BINS)
    # Half a made-up document a bin, with the score's own value, keeps empty bins in order.
    centres = np.clip((np.arange(BINS) + 0.5) / BINS * 2 - 0.5, 0.01, 0.99)
    steps = isotonic(good + 0.5 * centres, seen + 0.5)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                raw = fourier(np.stack(b["stats"].to_list())) @ weights
                slope = 1 / (1 + np.exp(-4 * (raw - 0.5)))
                yield pd.DataFrame({"doc_id": b["doc_id"], "score": 0.99 * steps[bins(raw)] + 0.01 * slope})

    plain = described.select("doc_id", "stats")
    return plain.mapInPandas(score, "doc_id long, score double")
