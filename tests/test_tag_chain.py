"""The way from a request to its outcome on small rows made up for the tests: matches, lookups, replies, retries."""

from __future__ import annotations

import datetime as dt
import os

from veilscan.operators import tagging as G
from veilscan.plans.fetch import fetch_entities
from veilscan.plans.sync import TagSync
from veilscan.session import job_path, new_run_id
from veilscan.sources.metadata import LiveService, RecordedService, TagLog, post_tags, read_entities

TIME = dt.datetime(2026, 1, 1)
COLUMN = "iceberg_column"
HITS = (
    "hit_id long, type_name string, query string, hit_rank int, guid string, attr_qualified_name string, "
    "qualified_name string, display_text string, classifications array<struct<typeName:string>>, searched_at timestamp"
)
LOOKUPS = (
    "lookup_id long, type_name string, qualified_name string, status int, guid string, "
    "classifications array<struct<typeName:string>>, error string, looked_up_at timestamp"
)
REPLIES = (
    "reply_id long, step string, type_name string, query string, guid string, status int, body string, error string, replied_at timestamp"
)


def requests(spark, *columns):
    return G.tag_requests(spark.createDataFrame(
        [("d", "t", c, "DETECTED", "EMAIL_ADDRESS") for c in columns],
        "db string, table_name string, column_name string, status string, entity string",
    )).where("column_name IS NOT NULL")


def hits(spark, *rows):
    """Rows of (column searched for, rank, name, guid, tags)."""
    return spark.createDataFrame(
        [(i, COLUMN, f"t {c}", rank, guid, "", None, name, tags and [(t,) for t in tags], TIME) for i, (c, rank, name, guid, tags) in enumerate(rows)],
        HITS,
    )


def lookups(spark, *rows):
    """Rows of (name, status, guid, tags), later ones first in the list."""
    return spark.createDataFrame(
        [(-i, COLUMN, name, status, guid, tags and [(t,) for t in tags], None, TIME) for i, (name, status, guid, tags) in enumerate(rows)],
        LOOKUPS,
    )


def test_match_resolve_and_pending(spark):
    asked = requests(spark, "a", "b", "c", "e", "f", "g", "h")
    found = hits(
        spark,
        ("a", 0, "pred.t.a@x", "wrong", None), ("a", 3, "d.t.a@y", "late", None), ("a", 2, "d.t.a@x", "g-a", ["FINANCE", None]),
        ("b", 0, "D.t.b@x", "other case", None), ("c", 0, "d.t.c@x", "-1", ["stale"]), ("e", 0, "d.t.e@x", "-1", None),
        ("f", 0, "d.t.f@x", "", None), ("g", 0, "d.t.g@x", "g-g", ["pii"]), ("h", 0, "d.t.h@x", "g-h", ["PII"]),
    )
    looked = lookups(spark, ("d.t.c@x", 200, "g-c", None), ("d.t.c@x", 404, None, None), ("d.t.e@x", 404, None, None))
    matched = G.match_entities(asked, read_entities(found))
    assert {r.column_name: (r.hit_id, r.guid) for r in matched.collect()} == {
        "a": (2, "g-a"), "b": (None, None), "c": (4, "-1"), "e": (5, "-1"), "f": (6, ""), "g": (7, "g-g"), "h": (8, "g-h")
    }
    resolved = G.resolve_guids(matched, looked)
    assert {r.column_name: (r.guid, r.tags, r.source) for r in resolved.collect()} == {
        "a": ("g-a", ["FINANCE"], "search"), "b": (None, None, None), "c": ("g-c", [], "lookup"), "e": ("-1", None, "lookup_failed"),
        "f": ("", [], "search"), "g": ("g-g", ["pii"], "search"), "h": ("g-h", ["PII"], "search"),
    }
    reasons = {(r.name_key, r.reason) for r in G.unresolved_requests(resolved).collect()}
    assert reasons == {("d.t.b", "no_match"), ("d.t.e", "lookup_failed"), ("d.t.f", "no_guid")}
    log = spark.createDataFrame([("g-c", "PII"), ("g-c", "PII"), ("g-a", "pii")], "guid string, tag string")
    assert {r.guid for r in G.pending_tags(resolved, log).collect()} == {"g-a", "g-g"}


def test_every_outcome(spark):
    """Each column is named for the outcome that its replies must give."""
    cases = {  # search status, guid, tags, post status, post body
        "error_search": (None, "g1", None, 204, ""),
        "error_post": (200, "g2", None, None, None),
        "error_post_though_search_failed": (401, "g3", None, None, None),
        "auth_failed": (401, "g4", None, 204, ""),
        "search_failed": (500, "g5", None, None, "never posted"),
        "not_found": (200, None, None, None, None),
        "already_tagged": (200, "g7", ["PII"], None, None),
        "tagged": (200, "g8", None, 204, ""),
        "conflict_skip": (200, "g9", None, 400, "tag already associated"),
        "tag_failed": (200, "g10", None, 403, "no"),
    }
    found = hits(spark, *[(c, 0, f"d.t.{c}@x", guid, tags) for c, (_, guid, tags, *_) in cases.items()])
    replies = [(i, "search", COLUMN, f"t {c}", None, s, None, None, TIME) for i, (c, (s, *_)) in enumerate(cases.items())]
    replies += [
        (100 + i, "post", COLUMN, None, guid, status, body, None, TIME)
        for i, (_, guid, _, status, body) in enumerate(cases.values()) if body != "never posted"
    ]
    replies = spark.createDataFrame(replies, REPLIES)
    log = TagLog(spark, None, job_path(spark, "test", new_run_id(), "log"))
    sync = TagSync(spark, found, lookups(spark).limit(0), replies, RecordedService(replies), log)
    outcomes = {r.column_name: (r.outcome, r.detail) for r in sync.run(requests(spark, *cases)).collect()}
    want = {c: (c.split("_post")[0].removesuffix("_search").upper(), None) for c in cases} | {"tag_failed": ("TAG_FAILED", "403")}
    assert outcomes == want
    assert {r.guid for r in log.frame().collect()} == {"g8", "g9"}
    assert {r.guid for r in spark.read.parquet(sync.path("replies")).collect()} == {"g2", "g8", "g9", "g10"}


class FakeClient:
    """A made-up metadata service in a folder: one file for each post. Fails on names that hold 'broken'."""

    def __init__(self, folder):
        self.folder = folder

    def search(self, type_name, query):
        if "broken" in query:
            raise TimeoutError("no answer")
        name = "d." + query.replace(" ", ".") + "@x"
        guid = "-1" if query.endswith("later") else f"g-{query[2:]}"
        return 200, [{"guid": "other", "display_text": "else"}, {"guid": guid, "qualified_name": name, "classifications": ["FINANCE"]}]

    def lookup(self, type_name, name):
        return 200, {"guid": "g-found", "classifications": []}

    def tags(self, guid):
        return ["PII"] if any(f.startswith(f"{guid}.") for f in os.listdir(self.folder)) else []

    def post_classification(self, guid, tag):
        open(os.path.join(self.folder, f"{guid}.{new_run_id()}"), "w").close()
        return 204, ""


def test_a_retried_task_posts_once(tmp_path):
    import pandas as pd

    post, batches = post_tags(lambda: FakeClient(tmp_path), "PII"), [pd.DataFrame({"guid": ["a", "b"]}), pd.DataFrame({"guid": ["c"]})]
    lost = post(iter(batches))
    next(lost)
    lost.close()  # the executor is lost after its first batch
    again = pd.concat(post(iter(batches)))
    assert again.status.tolist() == [200, 200, 204]
    assert sorted(f.split(".")[0] for f in os.listdir(tmp_path)) == ["a", "b", "c"]


def test_fetch_and_sync_through_a_client(spark, tmp_path):
    folder = str(tmp_path)
    service = LiveService(lambda: FakeClient(folder), 2)
    asked = requests(spark, "now", "later", "broken")
    fetched = fetch_entities(asked, service, job_path(spark, "test", new_run_id()))
    assert {tuple(r) for r in fetched.summary.collect()} == {
        (COLUMN, "d.t.now", 200, None, 2, False, None, None),
        (COLUMN, "d.t.later", 200, None, 2, True, 200, None),
        (COLUMN, "d.t.broken", None, "no answer", 0, False, None, None),
    }
    log = TagLog(spark, None, job_path(spark, "test", new_run_id(), "log"))
    for want in ("TAGGED", "ALREADY_TAGGED"):
        outcomes = TagSync(spark, fetched.hits, fetched.lookups, fetched.replies, service, log).run(asked)
        assert {(r.column_name, r.guid, r.outcome) for r in outcomes.collect()} == {
            ("now", "g-now", want), ("later", "g-found", want), ("broken", None, "ERROR")
        }
    assert sorted(f.split(".")[0] for f in os.listdir(folder)) == ["g-found", "g-now"]


def test_tags_lost_after_a_sync(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    log = spark.createDataFrame(
        [("lost", "PII", day(1)), ("lost", "PII", day(3)), ("kept", "PII", day(1)), ("unseen", "PII", day(5)), ("other", "pii", day(1)), ("-1", "PII", day(1))],
        "guid string, tag string, applied_at timestamp",
    )
    rows = [
        ("lost", "b", None, day(4)), ("lost", "a", ["pii"], day(4)), ("lost", "0", ["PII"], day(2)), ("kept", "k", None, day(3)),
        ("unseen", "u", None, day(4)), ("other", "o", None, day(9)), ("-1", "p", None, day(9)),
    ]
    seen = spark.createDataFrame([(i, COLUMN, "", 0, g, n, None, None, t and [(x,) for x in t], d) for i, (g, n, t, d) in enumerate(rows)], HITS)
    looked = spark.createDataFrame(
        [(1, COLUMN, "k", 200, "kept", [("PII",)], None, day(3)), (2, COLUMN, "k", 404, "kept", None, None, day(8))], LOOKUPS
    )
    assert [tuple(r) for r in G.lost_tags(log, seen, looked).collect()] == [("lost", "a", day(3), day(4))]
