"""Scan history and comment verdicts on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from veilscan.operators.comments import comment_verdicts
from veilscan.operators.history import pii_changes, pii_status_by_month, rescan_queue, suggest_pii_columns
from veilscan.plans.scan import DatabaseScan
from veilscan.plans.settings import parse_settings
from veilscan.sources.tables import ScanTable

VERDICTS = "verdict_id long, db string, table_name string, column_name string, status string, entity string, scanned_at timestamp"


def verdicts(spark, *rows):
    """Rows of (id, table, column, status, entity), one day apart."""
    full = [(i, "d", t, c, s, e, dt.datetime(2026, 1, i)) for i, t, c, s, e in rows]
    return spark.createDataFrame(full, VERDICTS)


def test_changes_between_scans(spark):
    history = verdicts(
        spark,
        (1, "t", "c", "CLEAN", None), (2, "t", "c", "ERROR", None), (3, "t", "c", "DETECTED", "A"),
        (3, "t", "c", "DETECTED", "A"), (4, "t", "c", "DETECTED", None), (5, "t", "c", "CLEAN", None),
        (6, "t", "other", "DETECTED", "A"),
    )
    found = {(r.verdict_id, r.change, r.old_entity, r.entity) for r in pii_changes(history).collect()}
    assert found == {(3, "APPEARED", None, "A"), (4, "RETYPED", "A", None), (5, "CLEARED", None, None)}


def test_tables_due_for_a_scan(spark):
    tables = ("new", "failed", "grown", "done")
    catalog = spark.createDataFrame(
        [("d", t, c, i, "string", False) for t in tables for i, c in enumerate("ab")],
        "db string, table_name string, column_name string, ordinal int, data_type string, is_temporary boolean",
    )
    history = verdicts(
        spark,
        (1, "failed", "a", "CLEAN", None), (2, "failed", "a", "ERROR", None), (3, "grown", "a", "CLEAN", None),
        (4, "done", "a", "ERROR", None), (5, "done", "a", "CLEAN", None), (6, "done", "b", "SKIPPED", None),
    )
    due = {(r.table_name, r.reason, r.n_columns) for r in rescan_queue(catalog, history).collect()}
    assert due == {("new", "NEVER_SCANNED", 2), ("failed", "FAILED", 2), ("grown", "NEW_COLUMNS", 1)}


def test_comments_that_name_personal_data(spark):
    comments = ["Work  E-Mail", "microphone", "discard number", "card\nnumber", "phone of the email owner", None, "ssn_old"]
    rows = spark.createDataFrame(
        [("d", "t", str(i), c) for i, c in enumerate(comments)],
        "db string, table_name string, column_name string, comment string",
    )
    found = {r.column_name: r.entity for r in comment_verdicts(rows).collect()}
    assert found == {"0": "EMAIL_ADDRESS", "3": "CREDIT_CARD", "4": "EMAIL_ADDRESS"}


def test_rules_of_the_settings_flag_a_column(spark):
    pattern = {"entity": "STAFF_ID", "name": "staff", "regex": r"\bST-\d{4}\b", "score": 0.9}
    settings = parse_settings(json.dumps({"custom_patterns": [pattern]}))
    staff = spark.createDataFrame([(1, "ST-1234"), (2, "ST-9876")], "id long, code string")
    run = DatabaseScan(spark, [ScanTable("d", "staff", staff)], None, settings).run()
    assert [(r.status, r.entity) for r in run.column_verdicts().collect()] == [("DETECTED", "STAFF_ID")]


def test_status_by_month(spark):
    rows = [
        (1, "d", "t", "a", "CLEAN", None, dt.datetime(2026, 1, 31, 23, 59)), (2, "d", "t", "a", "DETECTED", "A", dt.datetime(2026, 3, 1)),
        (2, "d", "t", "a", "DETECTED", "A", dt.datetime(2026, 3, 1)), (3, "d", "t", "b", "CLEAN", None, dt.datetime(2026, 3, 2)),
        (4, "d", "t", "b", "ERROR", None, dt.datetime(2026, 3, 3)), (5, "e", "t", "a", "SKIPPED", None, dt.datetime(2026, 4, 1)),
    ]
    found = {(r.db, r.month.month, *r[2:]) for r in pii_status_by_month(spark.createDataFrame(rows, VERDICTS)).collect()}
    assert found == {("d", 1, 1, 0, 1, 0), ("d", 2, 1, 0, 1, 0), ("d", 3, 2, 1, 0, 1), ("d", 4, 2, 1, 0, 1), ("e", 4, 1, 0, 0, 0)}


def test_columns_suggested_by_their_name(spark):
    catalog = spark.createDataFrame(
        [("d", t, c, 0, "string", False) for t, c in (("new", "Mail"), ("new", "size"), ("old", "mail"), ("new", "other"), ("new", "Mail"))],
        "db string, table_name string, column_name string, ordinal int, data_type string, is_temporary boolean",
    )
    history = verdicts(
        spark,
        (1, "old", "mail", "DETECTED", "B"), (2, "gone", "MAIL", "DETECTED", "A"), (3, "x", "mail", "CLEAN", None), (4, "x", "mail", "ERROR", None),
        (5, "y", "mail", "CLEAN", None), (6, "y", "mail", "DETECTED", None), (7, "y", "size", "CLEAN", None),
    )
    found = [tuple(r) for r in suggest_pii_columns(catalog, history).collect()]
    assert found == [("d", "new", "Mail", 4, 3, 0.75, "A")]
