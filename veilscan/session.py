"""Session helpers: where jobs keep the tables they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate and result tables below it, so that a lost
    executor never loses committed work. On a local master with no setting a
    fresh folder is made and registered; on a cluster the setting is required.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    made = tempfile.mkdtemp(prefix="veilscan-")
    spark.conf.set("spark.checkpoint.dir", made)
    sc.setCheckpointDir(made)
    return made


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, any that Spark reads, and the path on it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there; storage errors are raised."""
    files, where = _located(spark, path)
    return files.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; storage errors, and a missing path, are raised."""
    files, where = _located(spark, path)
    return files.getFileStatus(where).isDirectory()


def new_run_id() -> str:
    """A fresh identifier for one run of a job."""
    return uuid.uuid4().hex[:16]


def job_path(spark: SparkSession, job: str, run_id: str, *parts: str) -> str:
    """Path of a table written by ``job`` for ``run_id`` in the shared folder."""
    return "/".join([shared_dir(spark), "veilscan", job, run_id, *parts])
