"""From raw documents to training tokens, one stage after another.

STAGES names the stages; each takes (spark, docs, folder of tables) and returns a table that is
written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veilscan.llm import jobs
from veilscan.llm.exact import drop_exact_duplicates, exact_duplicates
from veilscan.llm.mixing import mix_sources, mixed_documents
from veilscan.llm.near import near_duplicates
from veilscan.llm.pieces import encode_pieces
from veilscan.llm.quality import train_quality
from veilscan.llm.storage import Workspace, documents, without


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that a classifier, trained on the labelled ones, calls poor."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    scores = train_quality(docs, labels, Workspace(spark, "quality-stage"))
    return without(docs, scores.filter("score < 0.5").select("doc_id"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    decisions = Workspace(spark, "exact-stage").keep("decisions", exact_duplicates(docs))
    return drop_exact_duplicates(docs, decisions)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 or more."""
    groups = near_duplicates(docs, Workspace(spark, "near-stage"), percent=80)
    return without(docs, groups.filter("NOT kept").select("doc_id"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until every source meets its share of the mix."""
    return mixed_documents(docs, mix_sources(docs, Workspace(spark, "mix-stage")))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of every document of the mix."""
    return encode_pieces(docs, jobs.tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``, each written before the next."""
    workspace = Workspace(spark, "pipeline")
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = workspace.keep(name, stage(spark, docs, root))
    return docs
