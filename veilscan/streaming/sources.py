"""Streams over landing folders and sinks that keep the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def folder_stream(
    spark: SparkSession,
    folder: str,
    files: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` (names matching ``files``) as a stream.

    The schema is taken once from the files already there, so the stream
    starts with the table's declared types. Progress is tracked per file by
    the checkpoint of the query that reads the stream.
    """
    schema = spark.read.option("pathGlobFilter", files).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


class KeyedLog:
    """A table of rows keyed by ``keys``, written one micro-batch at a time.

    Each batch lands in its own ``batch_id=N`` partition and replaces any
    earlier try of the same batch, so a batch replayed after a failure writes
    nothing twice. Reading keeps, per key, the row of the latest batch: this is
    how an update-mode aggregation becomes a table whose rows change when late
    data arrives.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Written to its own folder, a batch without rows leaves its schema too, so the table can always be read.
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def all_rows(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def latest(self) -> DataFrame:
        """One row per key: the one written by the latest batch, with ``first_batch``."""
        rows = self.all_rows()
        w = Window.partitionBy(*self.keys)
        last = rows.withColumn("_last", F.max("batch_id").over(w)).withColumn(
            "first_batch", F.min("batch_id").over(w)
        )
        return last.where(F.col("batch_id") == F.col("_last")).drop("_last")


def run_available(query_builder, checkpoint: str):
    """Start ``query_builder`` (a DataStreamWriter) on what is available now and wait for it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
