"""Fetch what the metadata service knows about requested entities, as the tables that tag sync reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilscan.operators.tagging import match_entities, placeholder
from veilscan.plans.sync import materialize
from veilscan.sources.metadata import HIT_COLUMNS, read_entities


@dataclass(frozen=True)
class FetchedEntities:
    """Search replies, hits and lookup replies in the layout of an export, and one ``summary`` row per request."""

    replies: DataFrame
    hits: DataFrame
    lookups: DataFrame
    summary: DataFrame


def fetch_entities(requests: DataFrame, service, path: str) -> FetchedEntities:
    """Search for every request, then look up by name the chosen hits that have only a placeholder guid.

    Each different search and name is asked for once, and the answers are written below ``path`` before
    anything reads them. A call that failed or timed out is a row with its error. ``replies``, ``hits``
    and ``lookups`` can be given to ``TagSync`` in place of an export.
    """
    key = ["type_name", "query"]
    searched = materialize(service.search(requests.select(*key).distinct()), f"{path}/searched")
    now = F.current_timestamp()
    replies = searched.where("hit IS NULL").select(
        F.xxhash64(*key).alias("reply_id"), F.lit("search").alias("step"), *key, F.lit(None).cast("string").alias("guid"),
        "status", F.lit(None).cast("string").alias("body"), "error", now.alias("replied_at"),
    )
    hits = searched.where("hit IS NOT NULL").select(*key, *[F.col(f"hit.{c}") for c in HIT_COLUMNS], now.alias("searched_at"))
    chosen = match_entities(requests, read_entities(hits))
    asked = placeholder(F.col("guid"))
    names = chosen.where(asked).select("type_name", F.col("name").alias("qualified_name")).distinct()
    lookups = materialize(service.lookup(names), f"{path}/lookups").select(
        F.xxhash64("type_name", "qualified_name").alias("lookup_id"), "*", now.alias("looked_up_at")
    )
    counts = searched.groupBy(*key).agg(
        F.max(F.when(F.col("hit").isNull(), F.struct("status", "error"))).alias("reply"), F.count("hit").alias("n_hits")
    )
    # Only names that were looked up meet a lookup; the others keep keys of their own.
    wanted = F.when(asked, F.col("name")).otherwise(F.concat(F.lit("\0"), "name_key"))
    answers = lookups.select(
        "type_name", F.col("qualified_name").alias("_wanted"), F.col("status").alias("lookup_status"), F.col("error").alias("lookup_error")
    )
    summary = chosen.withColumn("_wanted", wanted).join(counts, key).join(answers, ["type_name", "_wanted"], "left").select(
        "type_name", "name_key", "reply.status", "reply.error", "n_hits", asked.alias("looked_up"), "lookup_status", "lookup_error"
    )
    return FetchedEntities(replies, hits, lookups, summary)
