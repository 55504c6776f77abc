"""Cells: one row per (table, string column, row) with the value as stored."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from veilscan.sources.tables import NESTED_TYPES, ScanTable, is_string_type, quote

CELL_KEY = ["db", "table_name", "column_name", "row_key"]
COLUMN_KEY = ["db", "table_name", "column_name"]
CELLS_SCHEMA = "db string, table_name string, column_name string, row_key bigint, value string"
MIN_LENGTH = 2
#: About as much is dealt to one task, with up to this many tasks for each core.
DEALT_BYTES, MOST_PER_CORE = 64 << 20, 4


def row_key(df: DataFrame, key_column: str) -> Column:
    """A row's key as a number. A key that is no whole number is replaced by its hash, which keeps rows apart and samples repeatable."""
    key = F.col(quote(key_column))
    whole = isinstance(df.select(key).schema[0].dataType, IntegralType)
    return key.cast("bigint") if whole else F.when(key.isNotNull(), F.xxhash64(key))


def table_cells(table: ScanTable, columns: Sequence[str] | None = None) -> DataFrame | None:
    """Unpivot one table's scannable string columns into cells.

    The columns are projected once and turned into rows by an ``Expand``; no
    shuffle is involved, and only the key and string columns are read.
    """
    df = table.frame
    if df is None:
        return None
    names = [
        f.name
        for f in df.schema.fields
        if is_string_type(f.dataType) and not isinstance(f.dataType, NESTED_TYPES)
    ]
    if columns is not None:
        wanted = set(columns)
        names = [n for n in names if n in wanted]
    if not names:
        return None
    key = row_key(df, table.key_column)
    slots = [f"c{i}" for i in range(len(names))]
    wide = df.select(key.alias("row_key"), *[F.col(quote(n)).alias(s) for n, s in zip(names, slots)])
    long = wide.unpivot(["row_key"], slots, "slot", "value")
    column_name = F.element_at(
        F.create_map(*[x for s, n in zip(slots, names) for x in (F.lit(s), F.lit(n))]),
        F.col("slot"),
    )
    return long.select(
        F.lit(table.db).alias("db"),
        F.lit(table.name).alias("table_name"),
        column_name.alias("column_name"),
        "row_key",
        "value",
    )


def to_cells(spark: SparkSession, tables: Sequence[ScanTable]) -> DataFrame:
    """All cells of the tables' scannable string columns, nulls included.

    Nested columns give no cells; repeated rows give repeated cells.
    """
    return union_cells(spark, [table_cells(t) for t in tables])


def union_cells(spark: SparkSession, parts: Sequence[DataFrame | None]) -> DataFrame:
    """All cells of ``parts``, of which those without string columns are None."""
    found = [p for p in parts if p is not None]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], CELLS_SCHEMA)


def drop_blank(cells: DataFrame) -> DataFrame:
    """Remove null and empty values; whitespace-only values stay."""
    return cells.where(F.col("value").isNotNull() & (F.col("value") != ""))


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows evenly over all cores, before work that costs far more than moving them.

    A file is read by as many tasks as it has row groups. One group may hold a million rows, so even a
    large table could leave most cores idle. Streams do not know their size; their batches get a task for each core.
    """
    cores = parts = df.sparkSession.sparkContext.defaultParallelism
    if not df.isStreaming:
        # Tables of unknown size are taken for endless, so the number of tasks is bounded by the cores.
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        parts = min(max(cores, size // DEALT_BYTES), MOST_PER_CORE * cores)
    return df.repartition(parts)


def scan_value(value: str = "value") -> Column:
    """The value when it has at least two characters, else null (never analysed)."""
    return F.when(F.length(value) >= MIN_LENGTH, F.col(value))


def guard_short(cells: DataFrame) -> DataFrame:
    """Non-blank cells with ``scan_value``: null for values under two characters.

    Short values are labelled SAFE without analysis but still fill a sample slot.
    """
    return drop_blank(cells).withColumn("scan_value", scan_value())
