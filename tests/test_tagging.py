"""Tag sync: one outcome per request, tags only added, and a rerun adds nothing."""

from __future__ import annotations


from pyspark.sql import functions as F

from veilscan import jobs
from veilscan.operators.tagging import tag_requests
from veilscan.session import new_run_id
from veilscan.sources import tables as T


def catalog_verdicts(spark, folder):
    """Verdicts for the catalog's scannable columns: every third column counts as flagged."""
    cols = T.catalog_string_columns(jobs.table(spark, folder, "catalog_columns")).where("scannable")
    flagged = F.col("ordinal") % 3 == 0
    return cols.select(
        "db", "table_name", "column_name",
        F.when(flagged, "DETECTED").otherwise("CLEAN").alias("status"),
        F.when(flagged, "EMAIL_ADDRESS").alias("entity"),
    )


def test_requests_name_columns_and_tables(spark, small_dir):
    verdicts = catalog_verdicts(spark, small_dir)
    req = tag_requests(verdicts)
    n_cols = verdicts.where("status = 'DETECTED'").count()
    n_tables = verdicts.where("status = 'DETECTED'").select("db", "table_name").distinct().count()
    assert req.where("type_name = 'iceberg_column'").count() == n_cols
    assert req.where("type_name = 'iceberg_table'").count() == n_tables
    row = req.where("type_name = 'iceberg_column'").first()
    assert row.name_key == f"{row.db}.{row.table_name}.{row.column_name}"
    assert row.query == f"{row.table_name} {row.column_name}"


def test_one_outcome_per_request_and_rerun_adds_nothing(spark, small_dir):
    requests = tag_requests(catalog_verdicts(spark, small_dir))
    log = jobs.tag_log_for(spark, small_dir, "test_sync", new_run_id())
    first = jobs.tag_sync_for(spark, small_dir, "test_sync", tag_log=log).run(requests)
    after_first = log.frame().count()
    second = jobs.tag_sync_for(spark, small_dir, "test_sync", tag_log=log).run(requests)
    n = requests.count()
    assert first.count() == n and first.select("type_name", "name_key").distinct().count() == n
    assert second.count() == n
    assert log.frame().count() == after_first
    assert second.where("outcome = 'TAGGED'").count() == 0
    retagged = second.join(first.where("outcome = 'TAGGED'"), ["type_name", "name_key"], "left_semi")
    assert retagged.where("outcome != 'ALREADY_TAGGED'").count() == 0
