"""Toxicity scores from a learned lexicon, misspellings and the words around each hit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilscan.llm.lexicon import FuzzyLexicon
from veilscan.llm.storage import Workspace, ship_package
from veilscan.llm.words import text_slices

MAX_TERMS = 1000
SAMPLE_ROWS = 20_000
CONTEXT_WORDS = 8
_QUOTES = [ord(c) for c in "\"“”„‟«»‹›「」"]
FEATURES = ("plain", "misspelled", "quoted", "crowded", "strongest", "density")


def learn_terms(docs: DataFrame, labels: DataFrame, max_terms: int, sample_rows: int) -> list[tuple[str, float]]:
    """The words that mark toxic documents best, each with the log odds that it speaks for them.

    Counts documents, not uses. One made-up clean document a word keeps rare words weak. Learns from at most about ``sample_rows`` labelled rows, picked by a
    hash of the id: that bounds what is broadcast, and the explode below.
    """
    rows = labels.count()
    share = min(1.0, sample_rows / max(rows, 1))
    picked = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{M}]+"))
    counted = (
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
        .select("toxic", F.explode(words).alias("word"))
        .filter(F.char_length("word").between(3, 40))
        .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
    )
    sizes = picked.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    bad, good = float(sizes[0] or 0), float(sizes[1] - (sizes[0] or 0))
    if not bad or not good:
        return []
    odds = F.log((F.col("bad") + 0.1) / (bad + 0.2)) - F.log((F.col("n") - F.col("bad") + 1) / (good + 2))
    best = (
        counted.filter("bad >= 3").withColumn("odds", odds).filter("odds > 2.5")
        .orderBy((F.col("odds") * F.col("bad")).desc(), "word").limit(max_terms)
    )
    return [(r.word, r.odds) for r in best.collect()]


def _row_sums(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, weights=values, minlength=n)


class HitScorer:
    """Turns texts into hit statistics: what stands plainly, misspelled, between quotation marks or close together."""

    def __init__(self, terms: list[tuple[str, float]], context: int = CONTEXT_WORDS):
        self.lexicon = FuzzyLexicon([t for t, _ in terms])
        self.weights = np.array([w for _, w in terms])
        self.context = context

    def __call__(self, texts: pa.Array) -> np.ndarray:
        found = [np.zeros((0, len(FEATURES)))]
        for _, _, raw, offsets in text_slices(texts):
            points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
            before = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
            found.append(self._slice(points, before[offsets]))
        return np.concatenate(found)

    def _slice(self, points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n = len(offsets) - 1
        symbols = self.lexicon.symbols[points]
        letter = np.concatenate([[False], symbols > 0, [False]])
        starts = np.flatnonzero(letter[1:] & ~letter[:-1])
        inner = offsets[(offsets > 0) & (offsets < len(points))]
        starts = np.union1d(starts, inner[letter[inner + 1]])
        ends = np.union1d(np.flatnonzero(letter[:-1] & ~letter[1:]), inner[letter[inner]])
        firsts = np.searchsorted(starts, offsets)
        at, terms, edits = self.lexicon.match(symbols, starts, ends)
        row = np.searchsorted(offsets, starts[at], side="right") - 1
        # The words around a hit, within its own text.
        low = np.maximum(at - self.context, firsts[row])
        high = np.minimum(at + self.context, firsts[row + 1] - 1)
        marks = np.concatenate([[0], np.cumsum(np.isin(points, _QUOTES))])
        left = np.where(at - self.context < firsts[row], offsets[row], starts[low])
        right = np.where(at + self.context >= firsts[row + 1], offsets[row + 1], ends[high])
        quoted = (marks[starts[at]] > marks[left]) & (marks[right] > marks[ends[at]])
        near = np.searchsorted(at, high, side="right") - np.searchsorted(at, low) - 1
        weight = self.weights[terms]
        strongest = np.zeros(n)
        np.maximum.at(strongest, row, np.where(quoted, 0.3, 1.0) * np.where(edits > 0, 0.5, 1.0) * weight)
        plain = _row_sums(weight * (~quoted & (edits == 0)), row, n)
        return np.column_stack([
            np.log1p(plain),
            np.log1p(_row_sums(weight * (~quoted & (edits > 0)), row, n)),
            np.log1p(_row_sums(weight * quoted, row, n)),
            np.log1p(_row_sums((near > 0) & ~quoted, row, n)),
            strongest,
            np.sqrt(plain / np.maximum(np.diff(firsts), 1)),
        ])


_scorers: dict[int, HitScorer] = {}


def _hit_statistics(terms: list[tuple[str, float]]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The automaton grows with use, so a worker keeps it for its next tasks.
        scorer = _scorers.get(hash(tuple(terms)))
        if scorer is None:
            _scorers.clear()
            scorer = _scorers[hash(tuple(terms))] = HitScorer(terms)
        for batch in batches:
            rows = scorer(batch.column("text"))
            width = rows.shape[1]
            hits = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, width, dtype=np.int32), pa.array(rows.ravel()))
            yield pa.record_batch([batch.column("doc_id"), hits], names=["doc_id", "hits"])

    return score


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    workspace: Workspace,
    max_terms: int = MAX_TERMS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Score every whole text from 0 to 1, higher for likelier toxic, after learning from ``labels``.

    ``labels`` has doc_id and toxic (0 or 1); rows with nulls teach nothing. One half of them
    gives the lexicon (from at most about ``sample_rows`` rows), the other half the weights of exact,
    misspelled, quoted and crowded hits, so terms are weighed on documents that did not suggest
    them. Scoring reads each text once and shuffles none.

    Null and empty texts have no hits and get the lowest score that the weights give. Without
    labels of both kinds the score is the labelled share, or 0 without any. Rows that repeat an
    id each get a row. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    known = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    half = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(2))
    terms = learn_terms(docs, known.filter(half == 0), max_terms, sample_rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    share = known.agg(F.avg("toxic")).first()[0]
    if not terms:
        return texts.select("doc_id", F.lit(float(share or 0.0)).alias("score"))
    hits = workspace.keep("hits", texts.mapInArrow(_hit_statistics(terms), "doc_id long, hits array<double>"))
    taught = hits.join(known.filter(half == 1), "doc_id").select(array_to_vector("hits").alias("features"), "toxic")
    if taught.select("toxic").distinct().count() < 2:
        return hits.select("doc_id", F.lit(float(share)).alias("score"))
    model = LogisticRegression(labelCol="toxic", regParam=1e-3, maxIter=30).fit(taught)
    margin = F.lit(float(model.intercept))
    for i, w in enumerate(model.coefficients.toArray().tolist()):
        margin = margin + F.col("hits")[i] * F.lit(w)
    return hits.select("doc_id", (1 / (1 + F.exp(-margin))).alias("score"))
