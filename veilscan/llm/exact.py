"""Exact duplicates: documents whose texts agree once white space is removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilscan.llm.storage import without

WHITE_SPACE = " \t\n\x0b\f\r"
SALTS = 64

#: What exact_duplicates returns, for DuckDB; for tables without repeated ids.
EXACT_DUPLICATES_SQL = r"""
WITH keyed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           sha256(regexp_replace(coalesce(text, ''), '[\x09-\x0D\x20]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS kept,
       text_sha256
FROM keyed
"""


def _content(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Decide for every document which one of its group of equal texts stays.

    Texts are equal when identical without ASCII white space; null counts as empty, and empty
    texts are equal to each other. The row with the most code points in its original text stays,
    then the smallest doc_id.

    Copies are combined three times, each time by digest and full content: within a task
    before any shuffle, then among the tasks that share a salt, then among the salts. A text
    with billions of copies so reaches no task more than once per task or salt before it.

    A row without a doc_id wins only when no row of its group has one. Rows that repeat both
    id and text are all marked kept (``drop_exact_duplicates`` leaves one of them). Other
    columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    content = _content(F.col("text"))
    digest = F.sha2(content.cast("binary"), 256)
    rank = F.struct(
        (-F.char_length(F.coalesce(F.col("text"), F.lit("")))).alias("shortness"),
        F.col("doc_id").isNull().alias("no_id"),
        F.col("doc_id").alias("id"),
    )
    salted = (
        texts.select(
            digest.alias("digest"),
            content.alias("content"),
            F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"),
            rank.alias("rank"),
        )
        .groupBy("digest", "content", "salt")
        .agg(F.min("rank").alias("rank"), F.count(F.lit(1)).alias("n"))
    )
    # The second hash keeps two texts apart that would share a SHA-256 digest.
    winners = (
        salted.groupBy("digest", "content")
        .agg(F.min("rank").alias("rank"), F.sum("n").alias("group_size"))
        .select(
            F.col("digest").alias("text_sha256"),
            F.xxhash64("content").alias("second"),
            F.col("rank.id").alias("keep_id"),
            "group_size",
        )
    )
    rows = texts.select("doc_id", digest.alias("text_sha256"), F.xxhash64(content).alias("second"))
    return rows.join(winners, ["text_sha256", "second"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Keep one document of each group of equal texts, with all its columns.

    ``decisions`` is what ``exact_duplicates(docs)`` returned, best read back from a written table.
    """
    left = without(docs, decisions.filter(~F.col("kept")).select("doc_id"))
    repeated = (
        decisions.filter("kept AND group_size > 1").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if repeated.isEmpty():
        return left
    # Some rows repeat a whole document, id included: of those one stays for each text.
    ids = repeated.toDF("veilscan_repeated_id")
    same = F.col("doc_id").eqNullSafe(F.col("veilscan_repeated_id"))
    twice = left.join(ids, same, "left_semi").withColumn("veilscan_content", _content(F.col("text")))
    once = twice.dropDuplicates(["doc_id", "veilscan_content"]).drop("veilscan_content")
    return left.join(ids, same, "left_anti").unionByName(once)
