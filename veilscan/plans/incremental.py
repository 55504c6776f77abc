"""Scans that read only new files and merge what they find into the verdicts kept so far."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilscan.functions.rules import Rule
from veilscan.operators.cells import COLUMN_KEY, to_cells
from veilscan.operators.labels import classify_values
from veilscan.operators.verdicts import label_counts, verdicts_of_counts
from veilscan.session import path_exists
from veilscan.sources.tables import ScanTable, string_columns
from veilscan.streaming.sources import folder_stream

COUNTS_SCHEMA = "db string, table_name string, column_name string, label string, error string, n bigint, scan_no int"


class IncrementalScan:
    """A scan of tables that grow by whole files, kept below ``path``.

    ``folders`` names the Parquet folder of each table of ``db``. The kept state is, per delivery, how
    many values of a column got each label; it holds no cell values, and verdicts are sums over it.
    Which files have been read is the progress of one stream per table. A delivery that was cut off is
    read again as the same batch and replaces what it had written, so nothing counts twice.
    """

    def __init__(
        self, spark: SparkSession, db: str, folders: Mapping[str, str], rules: Sequence[Rule], path: str, tables_at_once: int = 5
    ):
        self.spark, self.db, self.folders = spark, db, dict(folders)
        self.rules, self.path, self.tables_at_once = rules, path, tables_at_once

    def _counts(self) -> DataFrame:
        path = f"{self.path}/counts"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], COUNTS_SCHEMA)
        return self.spark.read.schema(COUNTS_SCHEMA).option("recursiveFileLookup", True).parquet(path)

    def _start(self, name: str, scan_no: int):
        def each_batch(batch: DataFrame, batch_id: int) -> None:
            cells = to_cells(self.spark, [ScanTable(self.db, name, batch)])
            counts = label_counts(classify_values(cells, self.rules)).withColumn("scan_no", F.lit(scan_no))
            counts.write.mode("overwrite").parquet(f"{self.path}/counts/{name}/{batch_id}")

        writer = folder_stream(self.spark, self.folders[name]).writeStream.foreachBatch(each_batch)
        return writer.option("checkpointLocation", f"{self.path}/progress/{name}").trigger(availableNow=True).start()

    def run(self) -> int:
        """Label the values of files that came since the last scan; returns the number of this scan, from 1."""
        scan_no = (self._counts().agg(F.max("scan_no")).first()[0] or 0) + 1
        names = list(self.folders)
        for at in range(0, len(names), self.tables_at_once):
            started = [self._start(name, scan_no) for name in names[at : at + self.tables_at_once]]
            for query in started:
                query.awaitTermination()
        return scan_no

    def verdicts(self, up_to: int | None = None) -> DataFrame:
        """Column verdicts over everything read so far, or by the scans up to that number."""
        tables = [ScanTable(self.db, name, self.spark.read.parquet(folder)) for name, folder in self.folders.items()]
        counts = self._counts()
        if up_to is not None:
            counts = counts.where(F.col("scan_no") <= up_to)
        merged = counts.groupBy(*COLUMN_KEY, "label", "error").agg(F.sum("n").alias("n"))
        return verdicts_of_counts(string_columns(self.spark, tables), merged)

    def changes(self, scan_no: int) -> DataFrame:
        """Verdicts after a scan beside the status before it, with the number of values it added."""
        new = self._counts().where(F.col("scan_no") == scan_no).groupBy(*COLUMN_KEY).agg(F.sum("n").alias("n_new"))
        before = self.verdicts(scan_no - 1).select(*COLUMN_KEY, F.col("status").alias("first_status"))
        return self.verdicts(scan_no).join(before, COLUMN_KEY).join(new, COLUMN_KEY, "left").select(
            *COLUMN_KEY, "first_status", "status", "entity", "n_hits", "n_sampled", F.coalesce("n_new", F.lit(0)).alias("n_new")
        )
