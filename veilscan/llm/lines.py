"""Removing lines that many documents share, found through levelled sorted runs of line hashes."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilscan.llm.storage import Workspace, ship_package

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_BYTES = WHITE_SPACE.encode()


def _line_keys(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, numbers, keys = [], [], []
        for row, text in enumerate(batch.column("text")):
            for i, line in enumerate(text.as_py().split("\n")):
                if len(line) >= min_chars and len(line.strip(WHITE_SPACE)) >= min_chars:
                    rows.append(row)
                    numbers.append(i)
                    # bytes.lower() changes A to Z only.
                    keys.append(xxhash.xxh3_128_digest(line.encode().strip(WHITE_BYTES).lower()))
        of = batch.select(["doc_id", "text_hash"]).take(pa.array(rows, pa.int64()))
        yield pa.record_batch(
            [*of.columns, pa.array(numbers, pa.int32()), pa.array(keys, pa.binary())],
            names=["doc_id", "text_hash", "line", "key"],
        )


class LineRuns:
    """Runs of (line hash, documents holding it, largest doc_id), each sorted and bucketed by hash.

    A batch is merge-anti-joined with the runs: hashes that a run already knows from enough
    documents are settled and not stored again. What is left becomes a run of its own. As soon
    as a level holds ``fanout`` runs they are merged into one run of the next level, so a hash is
    rewritten once a level. Batches must come in falling order of doc_id, which makes the owner
    of a settled hash final.
    """

    def __init__(self, workspace: Workspace, min_docs: int, fanout: int = 3):
        self.workspace, self.min_docs, self.fanout = workspace, min_docs, fanout
        # Hashes are grouped into this many partitions anyway, so each bucket comes from one task.
        self.buckets = int(workspace.spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self._made = 0

    def _write(self, level: int, hashes: DataFrame) -> None:
        name = f"run{self._made}_level{level}"
        self._made += 1
        self.workspace.keep_bucketed(name, hashes, "key", self.buckets)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)

    def _merged(self, names: list[str]) -> DataFrame:
        runs = [self.workspace.table(n) for n in names]
        every = runs[0]
        for run in runs[1:]:
            every = every.unionByName(run)
        return every.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("owner").alias("owner"))

    def add(self, lines: DataFrame) -> None:
        """Add one batch of (key, doc_id) rows, repeats allowed."""
        hashes = (
            lines.select("key", "doc_id").distinct()
            .groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("owner"))
        )
        for name in [n for level in self.levels for n in level]:
            settled = self.workspace.table(name).filter(F.col("n_docs") >= self.min_docs)
            hashes = hashes.join(settled, "key", "left_anti")
        self._write(0, hashes)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            old, self.levels[level] = self.levels[level], []
            self._write(level + 1, self._merged(old))
            for name in old:
                self.workspace.drop(name)
            level += 1

    def repeated(self) -> DataFrame:
        """The hashes held by enough documents, with the document that keeps its lines."""
        return self._merged([n for level in self.levels for n in level]).filter(F.col("n_docs") >= self.min_docs)


def _without_lines(text: pd.Series, dropped: pd.Series) -> pd.Series:
    def cut(t, numbers):
        gone = set(numbers)
        return "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone)

    return pd.Series([None if t is None else cut(t, d) for t, d in zip(text, dropped, strict=True)], dtype=object)


def drop_repeated_lines(
    docs: DataFrame, workspace: Workspace, min_docs: int = 3, min_chars: int = 20, batches: int = 4
) -> DataFrame:
    """Remove lines that stand in ``min_docs`` documents or more from all but the largest doc_id.

    Lines are compared without white space at their ends and with A-Z in lower case; those
    shorter than ``min_chars`` code points always stay. Returns doc_id, n_lines (before),
    n_dropped and text (the lines left, joined again).

    The whole corpus goes through ``LineRuns`` in ``batches`` ranges of doc_id, the largest ids
    first, as later deliveries would. Only 16-byte hashes are shuffled for that. The texts meet
    their dropped line numbers in one join, and only texts that lose a line pass through Python.

    A null or empty text is one empty line. Rows that share an id count as one document, and each
    loses its own lines. A row without an id counts for no line; its lines go where others hold
    them often enough. Other columns are ignored; an empty table gives an empty result.
    """
    spark: SparkSession = docs.sparkSession
    ship_package(spark)
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    lines = texts.mapInArrow(
        lambda pages: _line_keys(pages, min_chars), "doc_id long, text_hash long, line int, key binary"
    )
    cuts = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    batch = sum((F.coalesce(F.col("doc_id") <= c, F.lit(False)).cast("int") for c in sorted(set(cuts))), F.lit(0))
    lines = workspace.keep("lines", lines.withColumn("batch", batch), partition_by="batch")

    runs = LineRuns(workspace, min_docs)
    for i in range(len(set(cuts)) + 1):
        runs.add(lines.filter((F.col("batch") == i) & F.col("doc_id").isNotNull()))
    repeated = runs.repeated().select("key", "owner")
    dropped = (
        lines.join(repeated, "key")
        .filter(~F.col("doc_id").eqNullSafe(F.col("owner")))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("line").alias("dropped"))
        .toDF("from_id", "from_hash", "dropped")
    )
    found = texts.join(
        dropped,
        F.col("doc_id").eqNullSafe(F.col("from_id")) & (F.col("text_hash") == F.col("from_hash")),
        "left",
    )
    changed = F.when(F.col("dropped").isNotNull(), F.col("text"))
    return found.select(
        "doc_id",
        (F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce(F.pandas_udf(_without_lines, "string")(changed, F.col("dropped")), F.col("text")).alias("text"),
    )
