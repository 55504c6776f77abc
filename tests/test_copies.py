"""Masked copies and erased people on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from veilscan import jobs
from veilscan.functions.rules import BUILTIN_RULES, Rule
from veilscan.operators.cells import CELL_KEY
from veilscan.operators.masking import mask_table, masked_cells
from veilscan.plans.copies import erase_people, mask_tables
from veilscan.session import job_path, new_run_id
from veilscan.sources.tables import ScanTable

MASKED = {
    "write to ann@mail.example, or bob@mail.example!": "write to <EMAIL_ADDRESS>, or <EMAIL_ADDRESS>!",
    "https://a.example/?m=ann@mail.example end": "<EMAIL_ADDRESS> end",  # the address lies inside the link and scores higher
    "on 2024-01-05 from 10.0.0.1": "on 2024-01-05 from <IP_ADDRESS>",
    "4111 1111 1111 1112 then 4111 1111 1111 1111": "4111 1111 1111 1112 then <CREDIT_CARD>",
    "account 12345678": "account <US_BANK_NUMBER>",
    "number 12345678": "number 12345678",
    "日本 😀 212-555-0100 é": "日本 😀 <PHONE_NUMBER> é",
    "abcab": "<X>c<X>", "x": "x", " ": " ", "": "", None: None,
}


def test_masked_text(spark):
    from decimal import Decimal

    rules = [*BUILTIN_RULES, Rule("x", "X", Decimal("0.5"), "(?:ab)?"), Rule("x2", "Y", Decimal("0.5"), "(?<=a)b")]
    frame = spark.createDataFrame([(i, v, [v]) for i, v in enumerate(MASKED)], "id long, v string, nested array<string>")
    table, path = ScanTable("d", "t", frame), job_path(spark, "test", new_run_id())
    cells = {r.row_key: (r.masked, r.n_masked) for r in mask_tables([table], rules, path).collect()}
    assert cells == {i: (new, 0 if new == v else new.count("<")) for i, (v, new) in enumerate(MASKED.items()) if v}
    copy = spark.read.parquet(f"{path}/copy/t")
    assert copy.schema == frame.schema
    assert {(r.v, r.nested[0]) for r in copy.collect()} == {(new, v) for v, new in MASKED.items()}


def test_masked_where_classified(spark, odd_dir):
    rules = jobs.rules_in_force(spark, odd_dir)
    labels = jobs.classify_values(spark, odd_dir).select(*CELL_KEY, (F.col("label") == "SAFE").alias("safe"))
    for t in jobs.scan_targets(spark, odd_dir):
        both = masked_cells(t, mask_table(t, rules)).join(labels, CELL_KEY)
        assert both.count() > 0 and both.where("safe != (n_masked = 0)").isEmpty()


def test_erased_people(spark):
    old, new = dt.datetime(2026, 1, 1), dt.datetime(2026, 12, 1)
    people = spark.createDataFrame(
        [(1, " Old@mail.example", old, None), (2, "shared@mail.example", old, None), (3, "shared@mail.example", new, "knows old@mail.example"), (4, None, None, "")],
        "contact_id long, email string, updated_at timestamp, note string",
    )
    text = "old@mail.example, OLD@mail.example; gold@mail.example shared@mail.example"
    tickets = spark.createDataFrame(
        [(10, 1, text, None, None), (11, 3, text, ["x", "old@mail.example", None], ("OLD@MAIL.EXAMPLE", 1)), (11, 3, text, ["x", "old@mail.example", None], ("OLD@MAIL.EXAMPLE", 1)),
         (12, None, "nothing", [], None), (13, None, None, None, None)],
        "id long, contact_id long, body string, tags array<string>, s struct<a:string,n:int>",
    )
    path = job_path(spark, "test", new_run_id())
    tables = [ScanTable("d", "people", people), ScanTable("d", "tickets", tickets)]
    found = {tuple(r)[1:] for r in erase_people(tables, people, dt.datetime(2026, 7, 1), path).collect()}
    assert found == {
        ("people", 1, "DELETED", 0), ("people", 2, "DELETED", 0), ("people", 3, "REDACTED", 1), ("tickets", 10, "DELETED", 0), ("tickets", 11, "REDACTED", 4)
    }
    copy = spark.read.parquet(f"{path}/copy/tickets")
    rows = sorted(map(tuple, copy.collect()), key=str)
    changed = (11, 3, "<ERASED>, <ERASED>; gold@mail.example shared@mail.example", ["x", "<ERASED>", None], ("<ERASED>", 1))
    assert copy.schema == tickets.schema
    assert rows == [changed, changed, (12, None, "nothing", [], None), (13, None, None, None, None)]
    assert {r.note for r in spark.read.parquet(f"{path}/copy/people").collect()} == {"knows <ERASED>", ""}
