"""Scans of new files only, of nested columns and of samples that grow, on small rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from veilscan.functions.rules import BUILTIN_RULES
from veilscan.operators.nested import scan_nested_columns
from veilscan.plans.decide import decide_pii_columns, judge
from veilscan.plans.incremental import IncrementalScan
from veilscan.plans.scan import scan_table
from veilscan.plans.settings import ScanSettings
from veilscan.session import job_path, new_run_id
from veilscan.sources.tables import ScanTable


def test_only_new_files_are_read(spark, tmp_path):
    base = job_path(spark, "test", new_run_id())
    schema = "id long, email string, note string, tags array<string>"
    deliveries = [
        [(1, "no address", "call 212-555-0100", ["x"]), (2, "", None, None)],
        [(3, "ann@mail.example", "ann@mail.example", None), (3, "ann@mail.example", "bob@mail.example", None), (4, "x", "a", [])],
    ]
    scan, kept = IncrementalScan(spark, "d", {"t": f"{base}/t"}, BUILTIN_RULES, f"{base}/scan"), []
    for number, rows in enumerate(deliveries, 1):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{base}/t")
        assert scan.run() == number
        kept.append(spark.read.parquet(f"{base}/t"))
    everything = scan_table(spark, [ScanTable("d", "t", kept[-1])], BUILTIN_RULES, ScanSettings(sample_rows=None))
    assert sorted(scan.verdicts().collect()) == sorted(everything.collect())
    found = {r.column_name: tuple(r[3:]) for r in scan.changes(2).collect()}
    assert found == {
        "email": ("CLEAN", "DETECTED", "EMAIL_ADDRESS", 2, 4, 3), "note": ("DETECTED", "DETECTED", "EMAIL_ADDRESS", 2, 4, 3),
        "tags": ("UNSUPPORTED", "UNSUPPORTED", None, 0, 0, 0),
    }
    # Nothing new: no batch runs, and no verdict changes.
    before = sorted(scan.verdicts().collect())
    again = scan.run()
    assert {r.n_new for r in scan.changes(again).collect()} == {0} and sorted(scan.verdicts().collect()) == before


def test_a_delivery_read_twice_counts_once(spark):
    base = job_path(spark, "test", new_run_id())
    spark.createDataFrame([(1, "ann@mail.example")], "id long, email string").write.parquet(f"{base}/t")

    class Stopped(IncrementalScan):
        """Ends after the counts are written and before the stream notes its progress."""

        def _start(self, name, scan_no):
            rows = self.spark.read.parquet(self.folders[name]).select(
                F.lit("d").alias("db"), F.lit(name).alias("table_name"), F.lit("email").alias("column_name"),
                F.lit("EMAIL_ADDRESS").alias("label"), F.lit(None).cast("string").alias("error"), F.lit(1).cast("long").alias("n"),
                F.lit(scan_no).alias("scan_no"),
            )
            rows.write.parquet(f"{self.path}/counts/{name}/0")
            return self.spark.readStream.format("rate").load().writeStream.format("noop").trigger(availableNow=True).start()

    args = spark, "d", {"t": f"{base}/t"}, BUILTIN_RULES, f"{base}/scan"
    Stopped(*args).run()
    scan = IncrementalScan(*args)
    scan.run()
    assert [r.n_sampled for r in scan.verdicts().collect()] == [1]


def test_strings_inside_nested_columns(spark):
    mail = "ann@mail.example"
    schema = (
        "id long, plain string, tags array<string>, deep array<struct<a:string,`b.c`:array<string>,n:int>>, "
        "m map<string,struct<v:string>>, none array<string>, numbers array<int>"
    )
    rows = [
        (1, mail, ["x", mail, "", None], [("a", [mail, "b"], 1), None, (None, None, 2)], {mail: ("v",), "k": None}, None, [1]),
        (1, mail, [mail], [], {}, [], None), (2, None, None, None, None, None, None),
    ]
    frame = spark.createDataFrame(rows, schema)
    tables = [ScanTable("d", "t", frame), ScanTable("d", "flat", spark.range(3)), ScanTable("d", "gone", None, error="x")]
    found = {r.path: tuple(r[3:]) for r in scan_nested_columns(spark, tables, BUILTIN_RULES).collect()}
    hit = lambda n, of: ("DETECTED", "EMAIL_ADDRESS", n, of)
    assert found == {
        "tags[]": hit(2, 3), "deep[].a": ("CLEAN", None, 0, 1), "deep[].b.c[]": hit(1, 2), "m{key}": hit(1, 2), "m{value}.v": ("CLEAN", None, 0, 1),
        "none[]": ("SKIPPED", None, 0, 0),
    }
    assert scan_nested_columns(spark, tables[1:], BUILTIN_RULES).count() == 0


def test_columns_are_decided_from_growing_samples(spark):
    mail = F.lit("ann@mail.example")
    rows = spark.range(20_000).select(
        "id", F.when(F.col("id") >= 18_000, mail).otherwise("x y").alias("last_tenth"), F.when(F.col("id") % 50 == 0, mail).otherwise("x y").alias("fiftieth"),
        F.when(F.col("id") % 19 == 0, mail).otherwise("x y").alias("close"), F.when(F.col("id") == 7, mail).alias("rare"), F.lit("").alias("blank"),
    )
    got = {r.column_name: (r.flagged, r.n_labelled) for r in decide_pii_columns(spark, [ScanTable("d", "t", rows)], BUILTIN_RULES).collect()}
    assert {c: flagged for c, (flagged, _) in got.items()} == {"last_tenth": True, "fiftieth": False, "close": True, "rare": True}
    assert got["last_tenth"][1] < 3_000 and got["fiftieth"][1] < 8_000 and got["rare"][1] == 1


def test_judgements_keep_to_their_error():
    """The chance of a wrong answer over all samples of one size, added up from the binomial distribution."""
    from math import comb

    for true, n in ((0.04, 500), (0.06, 500), (0.01, 300), (0.2, 50)):
        wrong = sum(
            comb(n, k) * true**k * (1 - true) ** (n - k) for k in range(n + 1) if judge(k, n, 0.05, 0.01, 0.01) is (true < 0.05)
        )
        assert wrong <= 0.01
    assert judge(0, 0, 0.05, 0.01, 0.01) is None and judge(0, 1000, 0.05, 0.01, 1e-6) is False
