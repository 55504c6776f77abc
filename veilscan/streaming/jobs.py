"""Ready-made streaming jobs over a folder of Parquet tables.

Each job reads its table from the folder as a stream, runs until everything
present has been processed (``availableNow``), and returns the table the
stream wrote, read back. Checkpoints and results live in the shared folder
under a fresh run id, so a call starts from nothing; pass the same paths to
the ``start_*`` functions to resume a stopped stream instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veilscan import jobs
from veilscan.session import is_folder, job_path, new_run_id
from veilscan.streaming import catalog as CAT
from veilscan.streaming import tickets as TK
from veilscan.streaming.sources import KeyedLog, folder_stream


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table's rows as a stream, whether it is stored as one file or as a folder of files."""
    folder, files = root.rstrip("/"), f"{name}.parquet"
    if is_folder(spark, f"{folder}/{files}"):
        return folder_stream(spark, f"{folder}/{files}", "*")  # all that a batch read takes, however the files are named
    return folder_stream(spark, folder, files)


def stream_scan_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Tickets labelled for personal data as they stream in, one row per ticket_id."""
    run = new_run_id()
    out = job_path(spark, "stream_scan_tickets", run, "labels")
    query = TK.start_ticket_labelling(
        table_stream(spark, root, "tickets"), jobs.rules_in_force(spark, root),
        out, job_path(spark, "stream_scan_tickets", run, "checkpoint"),
    )
    query.awaitTermination()
    return spark.read.parquet(out).select(*TK.TICKET_LABEL_COLUMNS)


def stream_daily_pii_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running counts of tickets with each kind of personal data, per UTC opening day."""
    run = new_run_id()
    log = KeyedLog(spark, job_path(spark, "stream_daily_pii_counts", run, "counts"), ["day", "label"])
    query = TK.start_daily_pii_counts(
        table_stream(spark, root, "tickets"), jobs.rules_in_force(spark, root),
        log, job_path(spark, "stream_daily_pii_counts", run, "checkpoint"),
    )
    query.awaitTermination()
    return log.latest().select("day", "label", "n_tickets")


def stream_new_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables that appear in the streamed catalog, each queued once with its column counts."""
    run = new_run_id()
    log = KeyedLog(spark, job_path(spark, "stream_new_tables", run, "queue"), CAT.TABLE_KEY)
    query = CAT.start_table_queue(
        table_stream(spark, root, "catalog_columns"), log,
        job_path(spark, "stream_new_tables", run, "checkpoint"),
    )
    query.awaitTermination()
    return CAT.queued_tables(log).select(*CAT.QUEUE_COLUMNS)
