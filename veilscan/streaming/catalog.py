"""Newly created tables from a streaming catalog export, queued for a scan once each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilscan.sources.tables import is_chosen_type, is_nested_type
from veilscan.streaming.sources import KeyedLog

TABLE_KEY = ["db", "table_name"]
QUEUE_COLUMNS = ["db", "table_name", "first_seen", "n_columns", "n_scannable", "n_nested"]


def table_counts(catalog_stream: DataFrame) -> DataFrame:
    """Running per-table counts over the catalog rows seen so far.

    The state holds one small row per table; partial aggregation runs before
    the shuffle, so a table with very many columns costs one row per task.
    """
    dt = F.col("data_type")
    chosen = is_chosen_type(dt)
    nested = is_nested_type(dt)
    return catalog_stream.groupBy(*TABLE_KEY).agg(
        F.min("created_at").alias("first_seen"),
        F.count(F.lit(1)).alias("n_columns"),
        F.count(F.when(chosen & ~nested, 1)).alias("n_scannable"),
        F.count(F.when(dt.isNotNull() & F.lower(dt).contains("string") & nested, 1)).alias("n_nested"),
        F.max(F.col("is_temporary").cast("int")).cast("boolean").alias("any_temporary"),
    )


def start_table_queue(catalog_stream: DataFrame, log: KeyedLog, checkpoint: str, trigger=None):
    """Record each batch's changed tables in ``log`` (replayed batches overwrite themselves)."""
    writer = (table_counts(catalog_stream).writeStream.outputMode("update")
              .foreachBatch(log.write_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def queued_tables(log: KeyedLog) -> DataFrame:
    """One row per queued table, never a temporary one, with its latest counts.

    ``first_batch`` is the batch that queued the table; later batches only
    update its counts, so each table is queued once.
    """
    return log.latest().where(~F.col("any_temporary")).select(*QUEUE_COLUMNS, "first_batch")
