"""From column verdicts to tag requests, matched entities and one outcome per request.

Each request names the metadata entity to tag. Matching, placeholder
resolution and the already-tagged test are equi-joins against search hits,
lookups and the tag log, after those have been reduced to one row per key
by partial aggregations, so a name with many hits never meets whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilscan.sources.metadata import COLUMN_TYPE, TABLE_TYPE, TAG, entity_name, latest_lookups, type_names

REQUEST_KEY = ["type_name", "name_key"]
REQUEST_COLUMNS = [
    "db", "table_name", "column_name", "type_name", "name_key", "query", "entity", "tag",
]
OUTCOMES = (
    "ERROR", "AUTH_FAILED", "SEARCH_FAILED", "NOT_FOUND", "ALREADY_TAGGED",
    "TAGGED", "CONFLICT_SKIP", "TAG_FAILED",
)


def usable(guid: Column) -> Column:
    """A guid that can be tagged: not null, not empty and not the placeholder '-1'."""
    return guid.isNotNull() & (guid != "") & (guid != "-1")


def placeholder(guid: Column) -> Column:
    """The guid '-1', which the search gives for an entity that only a lookup by name identifies."""
    return F.coalesce(guid == "-1", F.lit(False))


def column_requests(columns: DataFrame) -> DataFrame:
    """A column-tag request for each (db, table_name, column_name, entity) row."""
    return columns.select(
        "db", "table_name", "column_name",
        F.lit(COLUMN_TYPE).alias("type_name"),
        F.concat_ws(".", "db", "table_name", "column_name").alias("name_key"),
        F.concat_ws(" ", "table_name", "column_name").alias("query"),
        "entity",
        F.lit(TAG).alias("tag"),
    )


def tag_requests(verdicts: DataFrame) -> DataFrame:
    """One request per DETECTED column and one per table holding such a column.

    Column requests carry the column's entity; table requests carry 'PII'.
    Names are copied exactly.
    """
    detected = verdicts.where(F.col("status") == "DETECTED")
    cols = column_requests(detected.select("db", "table_name", "column_name", "entity"))
    tables = detected.select("db", "table_name").distinct().select(
        "db", "table_name",
        F.lit(None).cast("string").alias("column_name"),
        F.lit(TABLE_TYPE).alias("type_name"),
        F.concat_ws(".", "db", "table_name").alias("name_key"),
        F.col("table_name").alias("query"),
        F.lit(TAG).alias("entity"),
        F.lit(TAG).alias("tag"),
    )
    return cols.unionByName(tables).select(*REQUEST_COLUMNS)


def best_hits(entities: DataFrame) -> DataFrame:
    """The first hit per (type_name, query, name_key): lowest hit_rank, then hit_id."""
    packed = F.struct("hit_rank", "hit_id", "name", "guid", "tags")
    best = (
        entities.where(F.col("name_key").isNotNull())
        .groupBy("type_name", "query", "name_key")
        .agg(F.min(packed).alias("_h"))
    )
    return best.select(
        "type_name", "query", "name_key",
        *[F.col("_h")[c].alias(c) for c in ("hit_id", "name", "guid", "tags")],
    )


def match_entities(requests: DataFrame, entities: DataFrame) -> DataFrame:
    """Each request with the entity its search returned, by exact name before the '@'.

    Candidates share the request's type, query and name key (case-sensitive);
    the lowest rank wins, with no cap on rank. Unmatched requests keep null
    hit fields.
    """
    return requests.join(best_hits(entities), ["type_name", "query", "name_key"], "left").select(
        *requests.columns, "hit_id", "name", "guid", "tags"
    )


def resolve_guids(matched: DataFrame, lookups: DataFrame) -> DataFrame:
    """Replace the placeholder guid '-1' by the latest exact-name lookup's guid and tags.

    ``source`` says where the guid came from: 'search', 'lookup',
    'lookup_failed' (no 200 lookup, guid stays '-1') or null (no match).
    """
    last = latest_lookups(lookups).select(
        "type_name",
        F.col("qualified_name").alias("name"),
        F.col("status").alias("_ls"),
        F.col("guid").alias("_lg"),
        F.col("tags").alias("_lt"),
    )
    # Requests that need no lookup get a key that no name has, one of their own each, so they spread over all tasks.
    wanted = F.when(placeholder(F.col("guid")), F.col("name")).otherwise(F.concat(F.lit("\0"), "name_key"))
    joined = matched.withColumn("_wanted", wanted).join(
        last.withColumnsRenamed({"name": "_wanted"}), ["type_name", "_wanted"], "left"
    )
    asked, ok = placeholder(F.col("guid")), F.coalesce(F.col("_ls") == 200, F.lit(False))
    return joined.select(
        *[c for c in matched.columns if c not in ("guid", "tags")],
        F.when(~asked, F.col("guid")).when(ok, F.col("_lg")).otherwise(F.lit("-1")).alias("guid"),
        F.when(~asked, F.col("tags")).when(ok, F.col("_lt")).alias("tags"),
        F.when(asked & ok, "lookup").when(asked, "lookup_failed").when(F.col("hit_id").isNotNull(), "search").alias("source"),
    )


def unresolved_requests(resolved: DataFrame) -> DataFrame:
    """Requests with no usable guid, with the reason: no_match, lookup_failed or no_guid."""
    reason = (
        F.when(F.col("hit_id").isNull(), "no_match")
        .when(F.col("guid") == "-1", "lookup_failed")
        .otherwise("no_guid")
    )
    return resolved.where(~usable(F.col("guid")) | F.col("guid").isNull()).select(
        *REQUEST_KEY, reason.alias("reason")
    )


def tagged_guids(tag_log: DataFrame, tag: str = TAG) -> DataFrame:
    """Distinct guids the tag log already gives ``tag`` (exact, case-sensitive)."""
    return tag_log.where(F.col("tag") == tag).select("guid").distinct()


def with_tag_state(resolved: DataFrame, tag_log: DataFrame, tag: str = TAG) -> DataFrame:
    """Resolved requests with ``has_tag``: the guid is usable and carries ``tag``.

    Existing tags are the entity's own tags (null as empty) plus every tag the
    log records for the guid; the comparison is exact, so 'pii' is not 'PII'.
    """
    logged = tagged_guids(tag_log, tag).withColumn("_logged", F.lit(True))
    in_tags = F.array_contains(F.coalesce("tags", F.array().cast("array<string>")), tag)
    has = F.coalesce(usable(F.col("guid")), F.lit(False)) & (in_tags | F.col("_logged").isNotNull())
    return resolved.join(logged, "guid", "left").withColumn("has_tag", has).drop("_logged")


def pending_tags(resolved: DataFrame, tag_log: DataFrame, tag: str = TAG) -> DataFrame:
    """Resolved requests with a usable guid whose entity lacks the tag, so reruns add nothing."""
    state = with_tag_state(resolved, tag_log, tag)
    return state.where(usable(F.col("guid")) & ~F.col("has_tag")).drop("has_tag")


def tag_outcomes(
    resolved: DataFrame,
    pending: DataFrame,
    search_replies: DataFrame,
    post_replies: DataFrame,
) -> DataFrame:
    """Exactly one outcome per request.

    ``search_replies`` is (type_name, query, search_status, has_search); a
    search with no reply counts as 200. ``post_replies`` is (guid, status,
    body, error) for the posted guids. The first outcome that applies wins:
    ERROR, AUTH_FAILED, SEARCH_FAILED, NOT_FOUND, ALREADY_TAGGED, TAGGED,
    CONFLICT_SKIP, TAG_FAILED.
    """
    p = pending.select(*REQUEST_KEY, F.lit(True).alias("_pending"))
    posts = post_replies.select(
        "guid", F.col("status").alias("_ps"), F.col("body").alias("_pb"), F.lit(True).alias("_posted")
    )
    j = (
        resolved.join(search_replies, ["type_name", "query"], "left")
        .join(p, REQUEST_KEY, "left")
        .join(posts, "guid", "left")
    )
    has_search = F.col("has_search").isNotNull()
    s_status = F.col("search_status")
    is_pending = F.col("_pending").isNotNull()
    ok_guid = usable(F.col("guid"))
    outcome = (
        F.when(has_search & s_status.isNull(), "ERROR")
        .when(is_pending & F.col("_ps").isNull(), "ERROR")
        .when(has_search & (s_status == 401), "AUTH_FAILED")
        .when(has_search & (s_status != 200), "SEARCH_FAILED")
        .when(~F.coalesce(ok_guid, F.lit(False)), "NOT_FOUND")
        .when(~is_pending, "ALREADY_TAGGED")
        .when(F.col("_ps").isin(200, 204), "TAGGED")
        .when(F.coalesce(F.col("_pb").contains("already associated"), F.lit(False)), "CONFLICT_SKIP")
        .otherwise("TAG_FAILED")
    )
    return j.select(
        *[c for c in resolved.columns if c not in ("hit_id", "name", "tags", "source", "guid")],
        F.when(ok_guid, F.col("guid")).alias("guid"),
        outcome.alias("outcome"),
        F.col("_ps").cast("string").alias("_detail"),
    ).withColumn(
        "detail", F.when(F.col("outcome") == "TAG_FAILED", F.col("_detail"))
    ).drop("_detail")


def tag_sync_summary(outcomes: DataFrame) -> DataFrame:
    """Requests per (type_name, outcome)."""
    return outcomes.groupBy("type_name", "outcome").agg(F.count(F.lit(1)).alias("n"))


def duplicate_entity_names(entities: DataFrame) -> DataFrame:
    """Entity names that the search returns with more than one usable guid.

    Hits are made distinct on (type_name, name, guid) first, so each name's
    list is no longer than its distinct guids.
    """
    pairs = entities.where(F.col("name").isNotNull() & usable(F.col("guid"))).select(
        "type_name", "name", "guid"
    ).distinct()
    return (
        pairs.groupBy("type_name", "name")
        .agg(F.count(F.lit(1)).alias("n_guids"), F.sort_array(F.collect_list("guid")).alias("guids"))
        .where(F.col("n_guids") >= 2)
    )


def catalog_tag_coverage(resolved_tags: DataFrame) -> DataFrame:
    """Per db: columns, those with a usable entity guid, those whose entity carries the tag.

    ``resolved_tags`` is every scannable column's resolved request with
    ``has_tag`` as given by ``with_tag_state``.
    """
    ok = usable(F.col("guid"))
    return resolved_tags.groupBy("db").agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.count_if(F.coalesce(ok, F.lit(False))).alias("n_with_entity"),
        F.count_if(F.col("has_tag")).alias("n_tagged"),
    )


def lost_tags(tag_log: DataFrame, hits: DataFrame, lookups: DataFrame, tag: str = TAG) -> DataFrame:
    """Entities seen without ``tag`` after it was last applied, which a sync would skip as already tagged.

    An entity is seen in search hits and in successful lookups. Of its latest sightings, all at the
    same time, none may carry the tag; its name is the first in ascending order among them.
    """
    applied = tag_log.where((F.col("tag") == tag) & usable(F.col("guid"))).groupBy("guid").agg(F.max("applied_at").alias("applied_at"))
    tagged = F.array_contains(type_names(F.col("classifications")), tag).alias("tagged")
    seen = hits.select("guid", F.col("searched_at").alias("seen_at"), entity_name().alias("name"), tagged).unionByName(
        lookups.where("status = 200").select("guid", F.col("looked_up_at").alias("seen_at"), F.col("qualified_name").alias("name"), tagged)
    )
    times = seen.groupBy("guid", "seen_at").agg(F.max("tagged").alias("tagged"), F.min("name").alias("name"))
    last = times.groupBy("guid").agg(F.max(F.struct("seen_at", "tagged", "name")).alias("last"))
    return applied.join(last, "guid").where("last.seen_at > applied_at AND NOT last.tagged").select(
        "guid", "last.name", "applied_at", "last.seen_at"
    )
