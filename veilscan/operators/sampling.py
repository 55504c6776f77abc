"""Per-column samples of non-blank values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from veilscan.operators.cells import COLUMN_KEY, drop_blank, table_cells, union_cells
from veilscan.sources.tables import ScanTable, quote, string_column_rows

DEFAULT_SAMPLE = 1000
#: A bound on row keys has this many times the sample below it, and pays where a table is that much larger again.
STEP, SMALL = 8, 8


def _allow_group_limit(cells: DataFrame, n: int) -> None:
    """Let the planner cut each task to ``n`` rows a column, for samples above its usual limit too."""
    conf, name = cells.sparkSession.conf, "spark.sql.optimizer.windowGroupLimitThreshold"
    if int(conf.get(name)) < n:
        conf.set(name, str(n))


def sample_columns(cells: DataFrame, n: int | None = DEFAULT_SAMPLE) -> DataFrame:
    """Up to ``n`` non-blank values per column, ordered by row key, then value.

    ``pos`` numbers them from 1. Duplicates keep their own positions. The
    filter ``pos <= n`` over ``row_number`` is planned as a group limit, so each
    task keeps only its first ``n`` per column before the shuffle; a column
    that holds a third of all rows still moves at most ``n`` rows per task.
    With ``n`` None every non-blank value is kept.
    """
    nonblank = drop_blank(cells)
    if n is not None:
        _allow_group_limit(cells, n)
    w = Window.partitionBy(*COLUMN_KEY).orderBy(F.col("row_key").asc_nulls_last(), "value")
    if n is None:
        return nonblank.withColumn("pos", F.lit(None).cast("int"))
    return nonblank.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n)


def in_reach(table: ScanTable, n: int = DEFAULT_SAMPLE) -> list[tuple[ScanTable, list[str]]]:
    """The parts of a table that can hold the first ``n`` non-blank values by row key of its columns.

    Keys are read on their own to find a bound with eight times ``n`` rows below it; each task keeps only
    that many. Columns with ``n`` values below the bound need no row above it, so their part is a
    filter on the key that reaches the files. Sparser columns are looked for below a bound eight times
    as far, twice, and then in the whole table. Small tables, and keys that are no whole numbers, stay whole.
    """
    names = [c for *_, c, _, _, scannable in string_column_rows([table]) if scannable]
    frame, parts = table.frame, []
    key = None if frame is None else F.col(quote(table.key_column))
    if frame is None or not names or not isinstance(frame.select(key).schema[0].dataType, IntegralType):
        return [(table, names)]
    rows, below = frame.count(), STEP * n
    for _ in range(3):
        if rows < SMALL * below or not names:
            break
        bound = frame.select(key.alias("k")).where("k IS NOT NULL").orderBy("k").limit(below).agg(F.max("k")).first()[0]
        if bound is None:
            break
        near = frame.where(key <= bound)
        counts = near.select([F.count_if(F.coalesce(F.col(quote(c)) != "", F.lit(False))) for c in names]).first()
        full = [c for c, found in zip(names, counts, strict=True) if found >= n]
        if full:
            parts.append((replace(table, frame=near, key=table.key_column), full))
        names, below = [c for c in names if c not in full], below * STEP
    return [*parts, (table, names)] if names else parts


def first_cells(spark: SparkSession, tables: Sequence[ScanTable], n: int = DEFAULT_SAMPLE) -> DataFrame:
    """Cells among which ``sample_columns`` finds the same sample as among all cells of the tables."""
    return union_cells(spark, [table_cells(part, names) for t in tables for part, names in in_reach(t, n)])


def sample_unkeyed(spark: SparkSession, tables: Sequence[ScanTable], n: int = DEFAULT_SAMPLE) -> DataFrame:
    """Up to ``n`` non-blank values per column, whichever come first.

    This is the cheap, unrepeatable sample: each column is read on its own, and a task stops reading
    once it has ``n`` values.
    """
    columns = [(t, [name]) for t in tables for *_, name, _, _, scannable in string_column_rows([t]) if scannable]
    return union_cells(spark, [drop_blank(table_cells(t, name)).limit(n) for t, name in columns])
