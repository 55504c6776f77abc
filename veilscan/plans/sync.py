"""Tag sync: add the PII tag to flagged columns and tables, never removing one.

Every intermediate that feeds more than one step, and every side effect, is
written once under the run's folder and read back: matched requests,
pending requests, the service's replies and the outcomes. A restart of the
same run reuses the replies already written instead of posting again, and
the tag log is appended per run id, so no guid is posted or logged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilscan.operators import tagging as G
from veilscan.session import job_path, new_run_id, path_exists
from veilscan.sources.metadata import TAG, RecordedService, TagLog, latest_search_replies, read_entities

LOGGED_OUTCOMES = ("TAGGED", "CONFLICT_SKIP")


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` was finished."""
    return path_exists(spark, f"{path}/_SUCCESS")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing an unfinished try) and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_tags(pending: DataFrame, service, path: str) -> DataFrame:
    """Post the tag to each distinct pending guid once and keep the replies as a table.

    If ``path`` already holds this run's replies they are read back and
    nothing is posted again.
    """
    spark = pending.sparkSession
    if not _exists(spark, path):
        guids = pending.select("guid").distinct()
        service.post(guids).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("guid", "status", "body", "error")


class TagSync:
    """One run of tag sync against a metadata service.

    ``hits`` are the search hits (one row per hit, as exported or returned by
    a client), ``lookups`` the exact-name lookups, ``replies`` the service's
    search replies (for search outcomes), ``service`` posts classifications
    and ``tag_log`` records what has been applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        hits: DataFrame,
        lookups: DataFrame,
        replies: DataFrame,
        service,
        tag_log: TagLog,
        run_id: str | None = None,
        job: str = "sync_tags",
    ):
        self.spark = spark
        self.entities = read_entities(hits)
        self.lookups = lookups
        self.replies = replies
        self.service = service
        self.tag_log = tag_log
        self.run_id = run_id or new_run_id()
        self.job = job

    def path(self, name: str) -> str:
        return job_path(self.spark, self.job, self.run_id, name)

    def resolve(self, requests: DataFrame) -> DataFrame:
        """Requests matched to entities, placeholder guids resolved."""
        matched = G.match_entities(requests, self.entities)
        return G.resolve_guids(matched, self.lookups)

    def run(self, requests: DataFrame) -> DataFrame:
        """Outcome per request; TAGGED and CONFLICT_SKIP guids are appended to the tag log."""
        resolved = materialize(self.resolve(requests), self.path("resolved"))
        searches = latest_search_replies(self.replies)
        pending = materialize(G.pending_tags(resolved, self.tag_log.frame()), self.path("pending"))
        # Hits of a search that failed may be stale, so nothing is posted for them.
        failed = searches.where(~F.col("search_status").eqNullSafe(F.lit(200)))
        search = ["type_name", "query"]
        posted = publish_tags(pending.join(failed, search, "left_anti"), self.service, self.path("replies"))
        # What the service last said about a guid that is held back still tells whether its request is in error.
        held = pending.join(failed, search, "left_semi").select("guid").distinct().join(posted, "guid", "left_anti")
        replies = posted.unionByName(RecordedService(self.replies).post(held))
        outcomes = G.tag_outcomes(resolved, pending, searches, replies)
        outcomes = materialize(outcomes, self.path("outcomes"))
        self.tag_log.append(
            outcomes.where(F.col("outcome").isin(*LOGGED_OUTCOMES)).select("guid"), self.run_id, TAG
        )
        return outcomes


def sync_tags(
    spark: SparkSession,
    verdicts: DataFrame,
    hits: DataFrame,
    lookups: DataFrame,
    replies: DataFrame,
    service,
    tag_log: TagLog,
    run_id: str | None = None,
) -> DataFrame:
    """Tag requests from column verdicts, synced; see ``TagSync``."""
    return TagSync(spark, hits, lookups, replies, service, tag_log, run_id).run(G.tag_requests(verdicts))
