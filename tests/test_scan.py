"""Database scan over small made-up tables: verdicts, restarts and sampling."""

from __future__ import annotations

from pyspark.sql import functions as F

from veilscan.functions.rules import BUILTIN_RULES
from veilscan.operators.cells import spread, to_cells
from veilscan.operators.sampling import first_cells, in_reach, sample_columns, sample_unkeyed
from veilscan.plans.scan import DatabaseScan
from veilscan.plans.settings import ScanSettings, parse_settings
from veilscan.sources.tables import ScanTable


def made_up_tables(spark):
    """Made-up people and orders; emails and cards are fake, one column is nested."""
    people = spark.createDataFrame(
        [
            (1, "ann@example.com", None, "hello", ["x"]),
            (2, "bob@example.org", "", "2024-01-05", ["y"]),
            (3, "no email here", None, "a", None),
            (3, "no email here", None, "a", None),
            (4, None, None, "   ", []),
        ],
        "id bigint, email string, empty_col string, note string, tags array<string>",
    )
    orders = spark.createDataFrame(
        [(10, "4111 1111 1111 1111"), (11, "4111 1111 1111 1112"), (12, "card 5500 0000 0000 0004")],
        "order_id bigint, card string",
    )
    return [ScanTable("shop", "people", people), ScanTable("shop", "orders", orders)]


def verdicts_by_column(df):
    return {r.column_name: (r.status, r.entity, r.n_hits, r.n_sampled) for r in df.collect()}


def test_column_and_table_verdicts(spark):
    scan = DatabaseScan(spark, made_up_tables(spark), None, ScanSettings()).run()
    v = verdicts_by_column(scan.column_verdicts())
    assert v["email"] == ("DETECTED", "EMAIL_ADDRESS", 2, 4)
    assert v["empty_col"] == ("SKIPPED", None, 0, 0)
    # A date alone is ignored; whitespace and one-letter values are SAFE.
    assert v["note"][0] == "CLEAN" and v["note"][3] == 5
    assert v["tags"][0] == "UNSUPPORTED"
    assert v["card"] == ("DETECTED", "CREDIT_CARD", 2, 3)
    tables = {r.table_name: r.has_pii for r in scan.table_verdicts().collect()}
    assert tables == {"people": True, "orders": True}


def test_restart_gives_the_same_verdicts(spark):
    tables = made_up_tables(spark)
    settings = ScanSettings(max_parallel_tables=1)
    whole = DatabaseScan(spark, tables, None, settings).run().column_verdicts()
    first = DatabaseScan(spark, tables, None, settings).run(stop_after=1, stop_before_commit=True)
    resumed = DatabaseScan(spark, tables, None, settings, run_id=first.run_id).run()
    assert sorted(whole.collect()) == sorted(resumed.column_verdicts().collect())


def test_unreadable_table_is_a_row(spark):
    tables = made_up_tables(spark) + [ScanTable("shop", "gone", None, error="not found")]
    scan = DatabaseScan(spark, tables, None, ScanSettings()).run()
    gone = scan.table_verdicts().where(F.col("table_name") == "gone").collect()
    assert len(gone) == 1 and gone[0].has_pii is None and gone[0].error == "not found"


def test_sample_is_first_by_key_then_value(spark):
    rows = [(k, f"v{k % 7}") for k in range(2500, 0, -1)] + [(0, None), (-1, "")]
    t = ScanTable("db", "t", spark.createDataFrame(rows, "k bigint, s string"))
    sample = sample_columns(to_cells(spark, [t]), 1000).orderBy("pos").collect()
    assert len(sample) == 1000
    keys = [r.row_key for r in sample]
    assert keys == sorted(keys) and keys[0] == 1 and keys[-1] == 1000
    assert [r.pos for r in sample] == list(range(1, 1001))


def test_settings_defaults():
    s = parse_settings('{"scan_config": {"sample_rows": 10}}')
    assert s.sample_rows == 10 and s.max_parallel_tables == 5 and s.database_name == "crm"
    assert parse_settings(None).sample_rows == 1000
    assert len(BUILTIN_RULES) > 10


def test_rule_validation_reasons(spark):
    from decimal import Decimal

    from veilscan.functions.rules import user_rules, validate_rules

    rules = spark.createDataFrame(
        [
            (1, "EMPLOYEE_ID", "emp", r"\bE\d{5}\b", Decimal("0.9"), True),
            (2, "BROKEN", "bad", r"(unclosed", Decimal("0.9"), True),
            (3, "X", None, r"x", Decimal("0.5"), True),
            (4, "EMPLOYEE_ID", "old", r"\bE\d{4}\b", Decimal("0.9"), False),
        ],
        "rule_id bigint, entity string, name string, regex string, score decimal(5,4), enabled boolean",
    )
    got = {r.rule_id: (r.valid, r.used, r.reason) for r in validate_rules(rules).collect()}
    assert got == {
        1: (True, True, None),
        2: (False, False, "invalid_regex"),
        3: (False, False, "missing_field"),
        4: (True, False, "disabled"),
    }
    assert [r.name for r in user_rules(rules)] == ["emp"]


def test_scan_writes_what_it_finds_and_what_it_rejects(spark):
    rules = spark.createDataFrame(
        [(1, "STAFF", "staff", "S-1", 0.9, True), (2, "BROKEN", "bad", "(", 0.9, True), (3, "OFF", "off", "x", 0.9, False)],
        "rule_id bigint, entity string, name string, regex string, score double, enabled boolean",
    ).withColumn("score", F.col("score").cast("decimal(5,4)"))
    scan = DatabaseScan(spark, made_up_tables(spark), rules, ScanSettings(max_parallel_tables=1)).run()
    assert {(r.name, r.reason) for r in scan.rejected_rules().collect()} == {("bad", "invalid_regex"), ("off", "disabled")}
    assert {r.db for r in spark.read.parquet(scan.tables_path).select("db").collect()} == {"shop"}
    batches = spark.read.parquet(scan.columns_path).select("batch_id", "table_name").distinct().collect()
    assert len(batches) == 2 == len({r.batch_id for r in batches})


def test_tables_come_from_the_catalog(spark, small_dir):
    from veilscan import jobs

    assert [t.name for t in jobs.database_tables(spark, small_dir)] == ["contacts", "payments", "tickets"]
    assert jobs.database_tables(spark, small_dir, "no such database") == []


def test_samples_read_only_the_rows_in_reach(spark, tmp_path):
    """Keys in mixed order; one column is full, one sparse, one holds its values only in the last rows."""
    rows = spark.range(5000).select(
        (F.pmod(F.col("id") * 37, F.lit(5000)) - 100).alias("k"), F.concat(F.lit("v"), F.col("id") % 7).alias("full"),
    ).selectExpr("*", "IF(k % 50 = 0, full, '') AS sparse", "IF(k > 4800, full, NULL) AS late")
    rows.unionByName(spark.sql("SELECT CAST(NULL AS LONG) k, 'x' full, 'x' sparse, 'x' late")).write.parquet(f"{tmp_path}/t")
    table = ScanTable("d", "t", spark.read.parquet(f"{tmp_path}/t"))
    parts = in_reach(table, 5)
    assert [names for _, names in parts] == [["full"], ["sparse"], ["late"]]
    assert "PushedFilters: [IsNotNull(k), LessThanOrEqual(k" in parts[0][0].frame._jdf.queryExecution().executedPlan().toString()
    for n in (5, 150):
        got = sample_columns(first_cells(spark, [table], n), n)
        assert sorted(map(str, got.collect())) == sorted(map(str, sample_columns(to_cells(spark, [table]), n).collect()))


def test_unkeyed_samples_stop_early(spark):
    tables = made_up_tables(spark)
    sample = sample_unkeyed(spark, tables, 2)
    counts = {r.column_name: r["count"] for r in sample.groupBy("column_name").count().collect()}
    assert counts == {"email": 2, "note": 2, "card": 2}
    plan = sample._jdf.queryExecution().executedPlan().toString()
    assert "LocalLimit 2" in plan and "Window" not in plan
    verdicts = verdicts_by_column(DatabaseScan(spark, tables, None, ScanSettings(keyed=False)).run().column_verdicts())
    assert verdicts["card"] == ("DETECTED", "CREDIT_CARD", 2, 3)


def test_a_large_table_read_by_one_task_is_dealt_out(spark):
    rows = spark.range(0, 1 << 30, 1, 1).where("id < 1000")
    per_task = spread(rows).groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 1 and sum(r["count"] for r in per_task) == 1000


def test_rows_of_unknown_size_are_dealt_to_few_tasks(spark):
    rows = spark.createDataFrame(spark.sparkContext.parallelize([(i,) for i in range(1000)], 1), "id bigint")
    tasks = spread(rows).select(F.spark_partition_id().alias("task")).distinct().count()
    assert 1 < tasks <= 4 * spark.sparkContext.defaultParallelism
