"""The metadata service as tables: search hits, lookups, replies and the tag log.

A live service is reached through a caller-supplied client inside
``mapInPandas``; recorded replies (an export of what the service answered)
are joined instead. Either way the rest of the sync works on DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from veilscan.session import path_exists

TAG = "PII"
COLUMN_TYPE = "iceberg_column"
TABLE_TYPE = "iceberg_table"
REPLIES_SCHEMA = "guid string, status int, body string, error string"
CLASSIFICATIONS_TYPE = "array<struct<typeName:string>>"
HIT_COLUMNS = ("hit_id", "hit_rank", "guid", "attr_qualified_name", "qualified_name", "display_text", "classifications")
HIT_TYPE = (
    "struct<hit_id:bigint,hit_rank:int,guid:string,attr_qualified_name:string,qualified_name:string,"
    f"display_text:string,classifications:{CLASSIFICATIONS_TYPE}>"
)
#: One row for the reply to each search, without a hit, and one for each hit.
SEARCHED_SCHEMA = f"type_name string, query string, status int, error string, hit {HIT_TYPE}"
LOOKED_UP_SCHEMA = (
    f"type_name string, qualified_name string, status int, guid string, classifications {CLASSIFICATIONS_TYPE}, error string"
)


def type_names(classifications: Column) -> Column:
    """typeName of each classification in stored order, nulls dropped; null list as empty."""
    names = F.transform(
        F.coalesce(classifications, F.array().cast("array<struct<typeName:string>>")),
        lambda c: c["typeName"],
    )
    return F.filter(names, lambda n: n.isNotNull())


def _nonempty(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


def entity_name() -> Column:
    """The first non-empty of a hit's three name fields."""
    return F.coalesce(_nonempty("attr_qualified_name"), _nonempty("qualified_name"), _nonempty("display_text"))


def read_entities(hits: DataFrame) -> DataFrame:
    """Search hits as entities with a usable name, name key and tag list.

    The name is the first non-empty of the three name fields; the name key is
    the name up to its first '@' (the cluster is not part of it).
    """
    name = entity_name()
    return hits.select(
        "hit_id", "type_name", "query", "hit_rank", "guid",
        name.alias("name"),
        F.substring_index(name, "@", 1).alias("name_key"),
        type_names(F.col("classifications")).alias("tags"),
    )


def latest(df: DataFrame, keys: list[str], order: list[str], value_cols: list[str]) -> DataFrame:
    """The last row per key by ``order``, as a max over a struct (partial, then final aggregation)."""
    packed = F.struct(*[F.col(c) for c in order + value_cols])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_last"))
    return agg.select(*keys, *[F.col("_last")[c].alias(c) for c in value_cols])


def latest_lookups(lookups: DataFrame) -> DataFrame:
    """The latest exact-name lookup per (type_name, qualified_name)."""
    shaped = lookups.select(
        "type_name", "qualified_name", "looked_up_at", "lookup_id", "status", "guid",
        type_names(F.col("classifications")).alias("tags"),
    )
    return latest(
        shaped, ["type_name", "qualified_name"], ["looked_up_at", "lookup_id"], ["status", "guid", "tags"]
    )


def latest_search_replies(replies: DataFrame) -> DataFrame:
    """(type_name, query, status, has_reply): the latest search reply per search."""
    search = replies.where(F.col("step") == "search")
    out = latest(search, ["type_name", "query"], ["replied_at", "reply_id"], ["status", "body", "error"])
    return out.select("type_name", "query", F.col("status").alias("search_status"), F.lit(True).alias("has_search"))


def latest_post_replies(replies: DataFrame) -> DataFrame:
    """(guid, status, body, error): the latest recorded post reply per guid."""
    post = replies.where((F.col("step") == "post") & F.col("guid").isNotNull())
    return latest(post, ["guid"], ["replied_at", "reply_id"], ["status", "body", "error"])


def _hit_of(prefix: str) -> Column:
    return F.struct(*[F.col(f"{prefix}.{c}") for c in HIT_COLUMNS])


class RecordedService:
    """Answers of the metadata service taken from a recorded export.

    A post to a guid answers with the latest recorded post reply for it; a
    guid never posted before answers 204 with an empty body. A search without a
    recorded reply succeeded; a name without a recorded lookup is unknown (404).
    """

    def __init__(self, replies: DataFrame, hits: DataFrame | None = None, lookups: DataFrame | None = None):
        self.replies = replies
        self.hits = hits
        self.lookups = lookups

    def post(self, guids: DataFrame) -> DataFrame:
        recorded = latest_post_replies(self.replies).withColumn("_known", F.lit(True))
        known = F.col("_known").isNotNull()
        return guids.join(recorded, "guid", "left").select(
            "guid",
            F.when(known, F.col("status")).otherwise(F.lit(204)).cast("int").alias("status"),
            F.when(known, F.col("body")).otherwise(F.lit("")).alias("body"),
            F.when(known, F.col("error")).alias("error"),
        )

    def search(self, searches: DataFrame) -> DataFrame:
        search = self.replies.where(F.col("step") == "search")
        recorded = latest(search, ["type_name", "query"], ["replied_at", "reply_id"], ["status", "error"])
        known = recorded.withColumn("_known", F.lit(True))
        answered = searches.join(known, ["type_name", "query"], "left").select(
            "type_name", "query",
            F.when(F.col("_known"), F.col("status")).otherwise(F.lit(200)).cast("int").alias("status"), "error",
        )
        found = answered.where("status = 200").join(self.hits.alias("h"), ["type_name", "query"]).select(
            "type_name", "query", "status", "error", _hit_of("h").cast(HIT_TYPE).alias("hit")
        )
        return answered.withColumn("hit", F.lit(None).cast(HIT_TYPE)).unionByName(found)

    def lookup(self, names: DataFrame) -> DataFrame:
        last = latest(
            self.lookups, ["type_name", "qualified_name"], ["looked_up_at", "lookup_id"],
            ["status", "guid", "classifications", "error"],
        ).withColumn("_known", F.lit(True))
        return names.join(last, ["type_name", "qualified_name"], "left").select(
            "type_name", "qualified_name",
            F.when(F.col("_known"), F.col("status")).otherwise(F.lit(404)).cast("int").alias("status"),
            "guid", F.col("classifications").cast(CLASSIFICATIONS_TYPE).alias("classifications"), "error",
        )


def answered(call: Callable[[], tuple]) -> tuple:
    """(status, answer, error) of one call; a timeout or reset is an answer with an error."""
    try:
        status, answer = call()
        return int(status), answer, None
    except Exception as exc:
        return None, None, str(exc)


def post_tags(client_factory: Callable[[], object], tag: str):
    """Post ``tag`` to each guid of a task that does not carry it yet.

    A task that is tried again finds on the entity what the lost attempt posted,
    so that guid gets no second post.
    """

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()

        def put(guid: str) -> tuple:
            if tag in client.tags(guid):
                return 200, "already associated"
            return client.post_classification(guid, tag)

        for pdf in batches:
            rows = [(g, *answered(lambda g=g: put(g))) for g in pdf["guid"]]
            yield pd.DataFrame(rows, columns=["guid", "status", "body", "error"]).astype({"status": "Int32"})

    return post


class LiveService:
    """A live metadata service reached by a caller-supplied client on the executors.

    ``client_factory()`` returns an object that owns the URL, TLS and authentication:

    - ``search(type_name, query) -> (status, hits)``, each hit a dict with guid, the name fields
      attr_qualified_name, qualified_name and display_text, and classifications, a list of tag names
    - ``lookup(type_name, qualified_name) -> (status, entity)``, a dict with guid and classifications, or None
    - ``tags(guid) -> list of tag names``
    - ``post_classification(guid, tag) -> (status, body)``

    Calls are spread over at most ``max_parallel`` tasks so the service is not
    flooded. A failed call becomes a row with ``error`` set.
    """

    def __init__(self, client_factory: Callable[[], object], max_parallel: int = 8, tag: str = TAG):
        self.client_factory = client_factory
        self.max_parallel = max_parallel
        self.tag = tag

    def post(self, guids: DataFrame) -> DataFrame:
        return guids.repartition(self.max_parallel, "guid").mapInPandas(post_tags(self.client_factory, self.tag), REPLIES_SCHEMA)

    def search(self, searches: DataFrame) -> DataFrame:
        factory = self.client_factory

        def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            client = factory()
            for batch in batches:
                for s in batch.to_pylist():
                    status, hits, error = answered(lambda s=s: client.search(s["type_name"], s["query"]))
                    base = {**s, "status": status, "error": error}
                    rows = [{**base, "hit": None}]
                    for rank, hit in enumerate(hits or [] if status == 200 else []):
                        tags = [{"typeName": t} for t in hit.get("classifications") or []]
                        rows.append({**base, "hit": {**hit, "hit_id": rank, "hit_rank": rank, "classifications": tags}})
                    yield pa.RecordBatch.from_pylist(rows, schema)

        schema = to_arrow_schema(StructType.fromDDL(SEARCHED_SCHEMA))
        return searches.select("type_name", "query").repartition(self.max_parallel).mapInArrow(call, SEARCHED_SCHEMA)

    def lookup(self, names: DataFrame) -> DataFrame:
        factory = self.client_factory

        def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            client = factory()
            for batch in batches:
                rows = []
                for n in batch.to_pylist():
                    status, entity, error = answered(lambda n=n: client.lookup(n["type_name"], n["qualified_name"]))
                    entity = entity or {}
                    tags = [{"typeName": t} for t in entity.get("classifications") or []]
                    rows.append({**n, "status": status, "guid": entity.get("guid"), "classifications": tags, "error": error})
                yield pa.RecordBatch.from_pylist(rows, schema)

        schema = to_arrow_schema(StructType.fromDDL(LOOKED_UP_SCHEMA))
        return names.select("type_name", "qualified_name").repartition(self.max_parallel).mapInArrow(call, LOOKED_UP_SCHEMA)


class TagLog:
    """The tag log: tags already applied, as a base table plus this library's appends.

    ``base`` is the existing log (read-only to us); appends go to Parquet
    files under ``path``. Each append is keyed by its run id and replaces that
    run's rows, so replaying an append after a failure writes nothing twice.
    """

    def __init__(self, spark: SparkSession, base: DataFrame | None, path: str):
        self.spark = spark
        self.base = base
        self.path = path

    def _appended(self) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        schema = "guid string, tag string, applied_at timestamp, run_id string"
        return self.spark.read.schema(schema).parquet(self.path).select("guid", "tag", "run_id")

    def frame(self) -> DataFrame:
        """(guid, tag, run_id) of every applied tag."""
        parts = [p for p in (
            None if self.base is None else self.base.select("guid", "tag", "run_id"),
            self._appended(),
        ) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], "guid string, tag string, run_id string")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, guids: DataFrame, run_id: str, tag: str = TAG) -> None:
        """Record ``tag`` on each distinct guid for ``run_id`` (replacing an earlier try of that run)."""
        rows = guids.select("guid").distinct().select(
            "guid", F.lit(tag).alias("tag"), F.current_timestamp().alias("applied_at"),
            F.lit(run_id).alias("run_id"),
        )
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(self.path))
