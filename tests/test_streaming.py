"""Streams give the batch result, and a stopped stream resumes without loss or repeats."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from veilscan import jobs
from veilscan.operators.tickets import pii_by_day
from veilscan.plans.scan import RULES_SCHEMA
from veilscan.streaming import jobs as stream_jobs
from veilscan.streaming import tickets as TK
from veilscan.streaming.sources import KeyedLog, folder_stream


def land_in_parts(spark, tickets, folder: str, parts: int) -> list[str]:
    """Write the tickets as ``parts`` files in arrival order (by ingested_at), copies included."""
    ordered = tickets.withColumn(
        "_part", F.ntile(parts).over(Window.orderBy("ingested_at", "ticket_id"))
    )
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p:03d}")
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_ticket_labels_survive_a_restart(spark, small_dir):
    tickets = jobs.table(spark, small_dir, "tickets")
    rules = jobs.rules_in_force(spark, small_dir)
    staging = tempfile.mkdtemp(prefix="veilscan-land-")
    parts = land_in_parts(spark, tickets, staging, 3)
    landing = tempfile.mkdtemp(prefix="veilscan-stream-")
    sinks = tempfile.mkdtemp(prefix="veilscan-sinks-")
    out, checkpoint = f"{sinks}/out", f"{sinks}/checkpoint"
    for i, part in enumerate(parts):
        # One file arrives, the stream runs on what is there, then stops.
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(landing, f"t{i}-{f}"))
        stream = folder_stream(spark, landing, "t*.parquet")
        TK.start_ticket_labelling(stream, rules, out, checkpoint).awaitTermination()
    got = spark.read.parquet(out)
    want = TK.ticket_labels(tickets, rules).dropDuplicates(["ticket_id"])
    assert got.count() == got.select("ticket_id").distinct().count()
    assert spark_rows(got.select(*TK.TICKET_LABEL_COLUMNS)) == spark_rows(want.select(*TK.TICKET_LABEL_COLUMNS))


def test_daily_counts_equal_the_batch_counts(spark, small_dir):
    tickets = jobs.table(spark, small_dir, "tickets")
    rules = jobs.rules_in_force(spark, small_dir)
    staging = tempfile.mkdtemp(prefix="veilscan-land-")
    parts = land_in_parts(spark, tickets, staging, 2)
    landing = tempfile.mkdtemp(prefix="veilscan-stream-")
    sinks = tempfile.mkdtemp(prefix="veilscan-sinks-")
    log = KeyedLog(spark, f"{sinks}/counts", ["day", "label"])
    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(landing, f"t{i}-{f}"))
        stream = folder_stream(spark, landing, "t*.parquet")
        TK.start_daily_pii_counts(stream, rules, log, f"{sinks}/checkpoint").awaitTermination()
    got = log.latest().select("day", "label", "n_tickets")
    assert spark_rows(got) == spark_rows(pii_by_day(tickets, rules))


def test_new_tables_of_a_catalog_stored_in_many_files(spark):
    """The catalog is made up: one table of two columns over two files, and a temporary one."""
    folder = tempfile.mkdtemp(prefix="veilscan-catalog-")
    rows = [("shop", "people", "email", "string", False), ("shop", "people", "tags", "array<string>", False), ("shop", "tmp", "x", "string", True)]
    catalog = spark.createDataFrame(rows, "db string, table_name string, column_name string, data_type string, is_temporary boolean")
    catalog = catalog.withColumn("created_at", F.lit("2026-01-01").cast("timestamp"))
    for row in range(len(rows)):
        one = catalog.where(F.col("column_name") == rows[row][2]).coalesce(1)
        one.write.mode("append").parquet(f"{folder}/catalog_columns.parquet")
    got = [(r.db, r.table_name, r.n_columns, r.n_scannable, r.n_nested) for r in stream_jobs.stream_new_tables(spark, folder).collect()]
    assert got == [("shop", "people", 2, 1, 1)]


def tickets_in_two_files(spark) -> str:
    """A folder of made-up tickets, one of them delivered twice, with no user rules."""
    folder = tempfile.mkdtemp(prefix="veilscan-tickets-")
    schema = "ticket_id bigint, contact_id bigint, opened_at timestamp, subject string, body string"
    day = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)
    first, second = (1, 7, day, "hello", "write to ann@mail.example"), (2, None, day, None, "no personal data")
    for rows in ([first, second], [first]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/tickets.parquet")
    spark.createDataFrame([], RULES_SCHEMA).write.parquet(f"{folder}/scan_rules.parquet")
    return folder


def with_other_file_names(folder: str, table: str) -> str:
    """The same tables, with the files of ``table`` named without an ending."""
    new = tempfile.mkdtemp(prefix="veilscan-named-")
    for name in os.listdir(folder):
        if name != f"{table}.parquet":
            os.symlink(f"{folder}/{name}", f"{new}/{name}")
    os.mkdir(f"{new}/{table}.parquet")
    for i, file in enumerate(sorted(f for f in os.listdir(f"{folder}/{table}.parquet") if f.endswith(".parquet"))):
        os.link(f"{folder}/{table}.parquet/{file}", f"{new}/{table}.parquet/part-{i}")
    return new


def test_tickets_in_files_without_an_ending_are_labelled(spark):
    got = stream_jobs.stream_scan_tickets(spark, with_other_file_names(tickets_in_two_files(spark), "tickets")).orderBy("ticket_id").collect()
    assert [(r.ticket_id, r.subject_label, r.body_label) for r in got] == [(1, "SAFE", "EMAIL_ADDRESS"), (2, "SAFE", "SAFE")]


def test_tickets_stored_in_many_files_are_labelled(spark):
    got = stream_jobs.stream_scan_tickets(spark, tickets_in_two_files(spark)).orderBy("ticket_id").collect()
    assert [(r.ticket_id, r.subject_label, r.body_label) for r in got] == [(1, "SAFE", "EMAIL_ADDRESS"), (2, "SAFE", "SAFE")]


def test_tickets_stored_in_many_files_are_counted_by_day(spark):
    got = stream_jobs.stream_daily_pii_counts(spark, tickets_in_two_files(spark)).collect()
    assert [tuple(r) for r in got] == [(dt.date(2026, 1, 5), "EMAIL_ADDRESS", 1)]


def test_tickets_in_files_without_an_ending_are_counted_by_day(spark):
    got = stream_jobs.stream_daily_pii_counts(spark, with_other_file_names(tickets_in_two_files(spark), "tickets")).collect()
    assert [tuple(r) for r in got] == [(dt.date(2026, 1, 5), "EMAIL_ADDRESS", 1)]


def test_tickets_without_personal_data_give_no_daily_counts(spark):
    folder = tempfile.mkdtemp(prefix="veilscan-tickets-")
    day = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)
    tickets = spark.createDataFrame([(1, 7, day, "hello", "no personal data")], "ticket_id bigint, contact_id bigint, opened_at timestamp, subject string, body string")
    tickets.write.parquet(f"{folder}/tickets.parquet")
    spark.createDataFrame([], RULES_SCHEMA).write.parquet(f"{folder}/scan_rules.parquet")
    assert stream_jobs.stream_daily_pii_counts(spark, folder).collect() == []
