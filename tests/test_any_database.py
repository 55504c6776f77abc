"""Scans of databases with unusual tables: no strings, unreadable files, keys that are no integers."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from veilscan.functions.regex import plain_boundaries
from veilscan.functions.rules import builtin_rules
from veilscan.operators.cells import to_cells
from veilscan.operators.detect import detect
from veilscan.operators.profile import heavy_values
from veilscan.operators.sampling import sample_columns
from veilscan.plans.scan import DatabaseScan
from veilscan.sources.tables import ScanTable


def test_only_numeric_tables(spark):
    run = DatabaseScan(spark, [ScanTable("d", "numbers", spark.range(5))], None).run()
    assert [tuple(r) for r in run.table_verdicts().collect()] == [("d", "numbers", False, 0, None)]
    assert run.column_verdicts().count() == 0


def test_only_unreadable_tables(spark):
    run = DatabaseScan(spark, [ScanTable("d", "gone", None, error="no such file")], None).run()
    row = run.table_verdicts().first()
    assert row.has_pii is None and row.error == "no such file"


def test_text_keys_keep_rows_apart(spark):
    # Made-up addresses.
    people = spark.createDataFrame([(k, f"{k}@mail.example") for k in ("x", "y", "z")], "id string, email string")
    cells = to_cells(spark, [ScanTable("d", "people", people, "id")])
    found = detect(cells.filter("column_name = 'email'"), builtin_rules("email"))
    assert found.count() == 3
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("email_address") == 1


def test_samples_above_a_thousand(spark):
    rows = spark.range(4000).select("id", F.concat(F.lit("v"), "id").alias("v"))
    sample = sample_columns(to_cells(spark, [ScanTable("d", "t", rows, "id")]), 1500)
    assert sample.agg(F.count("*"), F.max("row_key")).first()[:] == (1500, 1499)
    assert "WindowGroupLimit" in sample._jdf.queryExecution().executedPlan().toString()


def test_user_regex_keeps_all_but_boundaries():
    pattern = plain_boundaries(r"\x2D\b.")
    assert re.search(pattern, "-a") and not re.search(pattern, "- ")
    assert plain_boundaries(r"\\b[\b]\Qa\b\E") == r"\\b[\b]\Qa\b\E"


def test_heavy_values(spark):
    rows = spark.range(200).select("id", F.when(F.col("id") < 50, "n/a").otherwise(F.concat(F.lit("v"), "id")).alias("v"))
    heavy = heavy_values(to_cells(spark, [ScanTable("d", "t", rows, "id")]))
    assert [(r.value, r.est_share) for r in heavy.collect()] == [("n/a", 0.25)]
