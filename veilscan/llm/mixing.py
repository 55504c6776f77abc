"""Mixing sources to target weights: how many words of each document a training mix takes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilscan.llm.storage import Workspace

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 20_000


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float
) -> DataFrame:
    """Words to take from each source: one row per source, from rows of (source, size).

    The sources, by code point with null last, weigh ``weights`` in turn and share ``share``
    times all words. A source gives at most ``max_epochs`` times its words; what it can't give
    goes to the others by weight. So targets are ``min(weight * level, cap)`` for one level,
    found where the caps reached below it, taken in order of cap per weight, leave the right rest.
    The windows here see one row per source, never the documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    weighed = totals.select("*", weight.alias("weight"), (F.col("source_size") * max_epochs).alias("cap"))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    filled = weighed.select(
        "*",
        (F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap")).alias("before"),
        F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)).alias("open_weight"),
        (F.sum("source_size").over(every) * share).alias("all_words"),
    ).withColumn("level", (F.col("all_words") - F.col("before")) / F.col("open_weight"))
    # The first source, in order of filling, that the level does not fill sets it for all after it.
    reached = F.min(
        F.when(F.col("weight") * F.col("level") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))
    ).over(every)["level"]
    target = F.least(F.col("cap"), F.col("weight") * F.coalesce(reached, F.lit(float("inf"))))
    return filled.select("source", "source_size", "n_docs", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    workspace: Workspace,
    weights: Sequence[float] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Say how many words a mix takes of every document, so that each source meets its target.

    A document's random key is a hash of its id and the seed, so reruns agree. Each source is
    sorted by key and taken from the front: whole epochs first, then the words up to the exact
    budget, where the last document gives only its first words. Sizes are counted once and
    written as a narrow table. Prefix sums are distributed: keys are even, so equal key ranges
    cut a source into blocks of about 20,000 documents; block totals are summed first, then each
    block on its own. No source, however large, is sorted or summed in one task.

    Null text or no words: size 0, taken 0. A null source is a source of its own, the last.
    Rows that repeat an id are taken one after the other in order of size. Other columns are ignored.
    """
    size = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD)).cast("long")
    sized = workspace.keep("sizes", docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")))
    targets = workspace.keep("targets", source_targets(sized, weights, share, max_epochs))
    key = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40))
    blocks = F.ceil(F.col("n_docs") / BLOCK_ROWS)
    own = targets.withColumnRenamed("source", "own_source")
    keyed = sized.join(own, F.col("source").eqNullSafe(F.col("own_source"))).select(
        "doc_id", "source", "size", "source_size", "target", key.alias("key"),
        F.floor(key * blocks / F.lit(1 << 40)).alias("block"),
    )
    block_sums = keyed.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = block_sums.select(
        F.col("source").alias("start_source"),
        F.col("block").alias("start_block"),
        F.coalesce(F.sum("block_size").over(earlier), F.lit(0)).alias("start"),
    )
    within = Window.partitionBy("source", "block").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = keyed.join(
        starts,
        F.col("source").eqNullSafe(F.col("start_source")) & (F.col("block") == F.col("start_block")),
    ).withColumn("before", F.col("start") + F.sum("size").over(within) - F.col("size"))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    cut = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return placed.select(
        "doc_id", "size", "source_size", "target", (epochs * F.col("size") + cut).cast("long").alias("taken"), "source"
    )


def mixed_documents(docs: DataFrame, taken: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as the mix reaches it, with all their columns.

    A document at the cut stays whole. Documents without words have nothing to give and drop out.
    """
    times = (
        taken.filter("taken > 0")
        .groupBy("doc_id")
        .agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("veilscan_times"))
        .withColumnRenamed("doc_id", "veilscan_taken_id")
    )
    again = F.explode(F.sequence(F.lit(1), F.col("veilscan_times"))).alias("veilscan_time")
    return (
        docs.join(times, F.col("doc_id").eqNullSafe(F.col("veilscan_taken_id")))
        .select(*[F.col(f"`{c}`") for c in docs.columns], again)
        .drop("veilscan_time")
    )
