"""Corpus jobs over a folder of Parquet tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilscan.llm.alignment import align_tokens
from veilscan.llm.exact import exact_duplicates as find_exact
from veilscan.llm.lines import drop_repeated_lines
from veilscan.llm.markov import markov_scores
from veilscan.llm.mixing import mix_sources as mix
from veilscan.llm.near import near_duplicates as find_near
from veilscan.llm.neighbours import nearest_neighbours as find_neighbours
from veilscan.llm.passages import drop_repeated_passages
from veilscan.llm.pieces import decode_pieces, encode_pieces
from veilscan.llm.quality import train_quality
from veilscan.llm.storage import Workspace, documents
from veilscan.llm.token_counts import token_counts as count_tokens
from veilscan.llm.toxicity import score_toxicity
from veilscan.session import job_path

CONTEXT_TOKENS = 2048


def tokenizer_path(name: str) -> str:
    """A file in the folder of tokenizers that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return find_exact(documents(spark, root))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a training mix takes from each document, by source weight."""
    return mix(documents(spark, root), Workspace(spark, "mix")).drop("source")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context of 2048 tokens.

    The cache stays in the shared folder, so later runs encode only texts that no run has seen.
    """
    cache = job_path(spark, "token-counts", "cache")
    counts = count_tokens(documents(spark, root), tokenizer_path("word_bpe_49k.json"), cache, word_by_word=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because others repeat them, and a digest of what is left."""
    left = drop_repeated_lines(documents(spark, root), Workspace(spark, "lines"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by sharing 85 percent of their five-word shingles."""
    return find_near(documents(spark, root), Workspace(spark, "near"), percent=85)


def _held_out(divisor: int, remainder: int):
    """Whether a document takes no part in learning, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor)) == remainder


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents; a third of the labels is held out."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality").filter(~_held_out(3, 1))
    scores = train_quality(documents(spark, root), labels, Workspace(spark, "quality"))
    return scores.select("doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents; a quarter of the labels is held out."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic").filter(~_held_out(4, 2))
    scores = score_toxicity(documents(spark, root), labels, Workspace(spark, "toxicity"))
    return scores.select("doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return find_neighbours(vectors, F.col("vec_id") % 100 == 0, Workspace(spark, "neighbours"))


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """The two best segmentations of each document with scores, and a digest of the text decoded from the best."""
    model = tokenizer_path("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(documents(spark, root), model), model)
    return decoded.select(
        "doc_id", "n_pieces", "pieces", "score", "next_score", "others", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each document; a seventh of them is held out from learning."""
    scores = markov_scores(documents(spark, root), ~_held_out(7, 2), Workspace(spark, "markov"))
    columns = [c for c in scores.columns if c != "doc_id"]
    return scores.select("doc_id", _held_out(7, 2).alias("held_out"), *columns)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses to passages of 13 words or more in earlier ones, and a digest of what is left."""
    left = drop_repeated_passages(documents(spark, root))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut each document, and how usual the pairs of tokens that meet are."""
    digest = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    aligned = align_tokens(documents(spark, root), *files, Workspace(spark, "alignment"), digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")
