"""Token counts kept in a digest cache, so that no text is encoded twice."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilscan.llm.storage import ship_package
from veilscan.llm.words import span_hashes, text_slices, word_spans

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"
REMEMBERED_WORDS = 1_000_000


class WordMemo:
    """Token counts of words already encoded by this worker, by hash; bounded."""

    def __init__(self, count: Callable[[list[str]], list[int]], limit: int = REMEMBERED_WORDS):
        self.count, self.limit = count, limit
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def totals(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each row: the sum over its words."""
        starts, ends, firsts = word_spans(raw, offsets)
        if not len(starts):
            return np.zeros(len(offsets) - 1, np.int64)
        words, first_seen, which = np.unique(span_hashes(raw, starts, ends), return_index=True, return_inverse=True)
        counts = np.zeros(len(words), np.int64)
        known = np.zeros(len(words), bool)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
            known = self.keys[at] == words
            counts[known] = self.counts[at[known]]
        new = np.flatnonzero(~known)
        if len(new):
            data = raw.tobytes()
            spans = zip(starts[first_seen[new]].tolist(), ends[first_seen[new]].tolist(), strict=True)
            counts[new] = self.count([data[a:b].decode() for a, b in spans])
            if len(self.keys) + len(new) > self.limit:
                self.keys, self.counts = words, counts
            else:
                keys = np.concatenate([self.keys, words[new]])
                order = np.argsort(keys)
                self.keys, self.counts = keys[order], np.concatenate([self.counts, counts[new]])[order]
        total = np.concatenate([[0], np.cumsum(counts[which])])
        return total[firsts[1:]] - total[firsts[:-1]]


_memos: dict[str, WordMemo] = {}


def _counter(definition: str) -> Callable[[list[str]], list[int]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _encoder(definition: str, version: str, word_by_word: bool):
    """The function that counts tokens of (digest, content) batches on the executors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if version not in _memos:
            _memos[version] = WordMemo(_counter(definition))
        memo = _memos[version]
        for batch in batches:
            texts = batch.column("content")
            n = np.zeros(len(texts), np.int64)
            for lo, hi, raw, offsets in text_slices(texts):
                n[lo:hi] = memo.totals(raw, offsets) if word_by_word else memo.count(texts[lo:hi].to_pylist())
            yield pa.record_batch([batch.column("digest"), pa.array(n)], names=["digest", "n_tokens"])

    return count


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(where)


def token_counts(docs: DataFrame, tokenizer_file: str, cache: str, word_by_word: bool = False) -> DataFrame:
    """Count the tokens of every whole text, encoding only texts that the cache lacks.

    ``tokenizer_file`` is a definition for the tokenizers library, read on the driver. No begin,
    end or padding tokens are added and nothing is truncated. ``cache`` is the folder of the
    cache, made on first use: one row per content digest and tokenizer version. Texts are first
    joined to it; of the misses, each distinct content is encoded once and its count appended.

    ``word_by_word`` is for tokenizers that drop white space and never join across it: content
    is then the same whichever white-space characters it has, and a worker remembers the counts
    of up to a million words instead of encoding them again.

    Null and empty texts have 0 bytes and 0 tokens. Repeated rows each get their row; other
    columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    text = F.coalesce(F.col("text"), F.lit(""))
    content = F.translate(text, "\t\n\x0b\f\r", "     ") if word_by_word else text
    digest = F.sha2(content.cast("binary"), 256)
    contents = docs.select(digest.alias("digest"), content.alias("content"))

    if _exists(spark, cache):
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
        contents = contents.join(known, "digest", "left_anti")
    misses = contents.groupBy("digest").agg(F.first("content").alias("content"))
    counted = misses.mapInArrow(_encoder(definition, version, word_by_word), "digest string, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)

    # An interrupted append may have left a digest twice, with the same count.
    counts = (
        spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
        .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    )
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest"))
    return rows.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
