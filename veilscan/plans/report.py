"""Stored results: the scan report and a kept verdict table merged scan by scan.

Both write Parquet and read back what was committed. The report replaces a
run's rows on a rewrite; the verdict table commits each merge as a complete
new snapshot, so a reader sees the table before or after a merge, never half
of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilscan.operators.cells import COLUMN_KEY
from veilscan.operators.verdicts import COLUMN_VERDICT_COLUMNS

KEPT_COLUMNS = [*COLUMN_KEY, "status", "entity", "n_hits", "n_sampled", "version"]


def write_report(verdicts: DataFrame, path: str, run_id: str) -> DataFrame:
    """Write column verdicts partitioned by db and run, replacing this run's earlier rows.

    Only names, statuses, entities and counts are written, never cell values.
    Returns the run's rows as read back.
    """
    rows = verdicts.select(*COLUMN_VERDICT_COLUMNS).withColumn("run_id", F.lit(run_id))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("db", "run_id").parquet(path))
    back = verdicts.sparkSession.read.parquet(path).where(F.col("run_id") == run_id)
    return back.select(*COLUMN_VERDICT_COLUMNS)


class VerdictTable:
    """A kept table of column verdicts with a version per column.

    Each merge writes a full snapshot under ``path/snapshot=<n>``; Spark's
    commit marks it complete with ``_SUCCESS``, and readers take the highest
    complete snapshot.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _snapshots(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        hconf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(hconf)
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("snapshot=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def read(self) -> DataFrame | None:
        snaps = self._snapshots()
        if not snaps:
            return self.spark.createDataFrame(
                [], "db string, table_name string, column_name string, status string, entity string, "
                "n_hits bigint, n_sampled bigint, version int",
            )
        return self.spark.read.parquet(f"{self.path}/snapshot={snaps[-1]}").select(*KEPT_COLUMNS)

    def merge(self, new: DataFrame) -> DataFrame:
        """Insert new columns at version 1, bump the version of changed ones, refresh counts.

        A column is changed when its status or entity differs (nulls equal);
        unchanged columns keep their version and take the new counts; columns
        missing from ``new`` stay as they were. Merging the same verdicts
        twice gives the same table.
        """
        snaps = self._snapshots()
        old = self.read().alias("o")
        n = new.select(*COLUMN_KEY, "status", "entity", "n_hits", "n_sampled").alias("n")
        j = old.join(n, COLUMN_KEY, "full_outer")
        in_new = F.col("n.status").isNotNull()
        in_old = F.col("o.status").isNotNull()
        same = F.col("o.status").eqNullSafe(F.col("n.status")) & F.col("o.entity").eqNullSafe(F.col("n.entity"))
        version = (
            F.when(~in_old, F.lit(1))
            .when(~in_new, F.col("o.version"))
            .when(same, F.col("o.version"))
            .otherwise(F.col("o.version") + 1)
        )
        merged = j.select(
            *COLUMN_KEY, *[F.when(in_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in ("status", "entity", "n_hits", "n_sampled")],
            version.cast("int").alias("version"),
        )
        nxt = (snaps[-1] + 1) if snaps else 1
        target = f"{self.path}/snapshot={nxt}"
        merged.write.mode("overwrite").parquet(target)
        return self.read()

