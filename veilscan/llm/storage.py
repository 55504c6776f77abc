"""Intermediate tables in the shared folder, and shipping this package to Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import veilscan
from veilscan.session import job_path, new_run_id

_shipped: set[str] = set()


class Workspace:
    """Tables that one run of a job writes below ``spark.checkpoint.dir``.

    A written table cuts the lineage: losing an executor later costs no recomputation
    of what stands before it. ``drop`` removes a table of this run that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.base = job_path(spark, job, new_run_id())
        self._made: set[str] = set()
        self._bucketed: dict[str, str] = {}

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def keep(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        df.write.parquet(self.path(name), partitionBy=partition_by)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def keep_bucketed(self, name: str, df: DataFrame, key: str, buckets: int) -> DataFrame:
        """Write a table bucketed and sorted by ``key``, which joins on it read without a shuffle."""
        table = f"veilscan_{name}_{new_run_id()}"
        df.write.bucketBy(buckets, key).sortBy(key).option("path", self.path(name)).saveAsTable(table)
        self._made.add(name)
        self._bucketed[name] = table
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self._bucketed[name])

    def drop(self, name: str) -> None:
        self._made.remove(name)
        if name in self._bucketed:
            self.spark.sql(f"DROP TABLE {self._bucketed.pop(name)}")
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable for the session's Python workers, once per session."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    top = os.path.dirname(os.path.abspath(veilscan.__file__))
    if os.path.isdir(top):
        path = os.path.join(tempfile.mkdtemp(prefix="veilscan-code-"), "veilscan.zip")
        with zipfile.ZipFile(path, "w") as archive:
            for folder, _, files in os.walk(top):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        archive.write(full, os.path.relpath(full, os.path.dirname(top)))
        context.addPyFile(path)
    _shipped.add(context.applicationId)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in the one column of ``ids``; all their columns stay.

    Rows without a doc_id stay unless ``ids`` holds a null.
    """
    gone = ids.toDF("veilscan_gone_id")
    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col("veilscan_gone_id")), "left_anti")
