"""Decide which columns hold personal data in a given share of their values, without labelling them all."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilscan.functions.rules import Rule
from veilscan.operators.cells import COLUMN_KEY, table_cells, union_cells
from veilscan.operators.labels import SAFE, classify_values
from veilscan.sources.tables import ScanTable, string_column_rows

FIRST_ROWS, GROWTH = 400, 4
MAX_ROUNDS = 40


def divergence(p: float, q: float) -> float:
    """Relative entropy of a coin with chance ``p`` against one with chance ``q``."""
    return sum(a * log(a / b) for a, b in ((p, q), (1 - p, 1 - q)) if a)


def judge(hits: int, n: int, share: float, margin: float, error: float) -> bool | None:
    """Whether the true share is at least ``share``, or None while a wrong answer is likelier than ``error``.

    An answer is wrong only where the true share lies ``margin`` or more on the other side. The
    chance of drawing ``hits`` of ``n`` then is at most exp(-n * divergence), with or without replacement.
    """
    if not n:
        return None
    seen, enough = hits / n, -log(error) / n
    above = seen > share - margin and divergence(seen, share - margin) > enough
    below = seen < share + margin and divergence(seen, share + margin) > enough
    return seen >= share if above and below else True if above else False if below else None


def decide_pii_columns(
    spark: SparkSession,
    tables: Sequence[ScanTable],
    rules: Sequence[Rule],
    share: float = 0.05,
    margin: float = 0.01,
    error: float = 1e-6,
    tables_at_once: int = 5,
    seed: int = 7,
) -> DataFrame:
    """Which string columns hold personal data in at least ``share`` of their non-blank values.

    (db, table_name, column_name, flagged, n_labelled) for each column with a value. A column whose true
    share lies within ``margin`` of ``share`` may get either answer; any other gets a wrong one with a
    chance of at most ``error``. Columns that never clear the bound are labelled to the end and judged exactly.

    Every row has a random number, so a sample is drawn from the whole table however its rows are
    stored. Each round labels the rows of the next, four times larger range of numbers, and reads only
    the columns not yet decided. Rows must come in the same order each time, as those of files do.
    """
    decided = []
    for at in range(0, len(tables), tables_at_once):
        some = [t for t in tables[at : at + tables_at_once] if t.frame is not None]
        open_ = {(db, t, c): (0, 0) for db, t, c, *_, scannable in string_column_rows(some) if scannable}
        numbered = {(t.db, t.name): (t, t.frame.count()) for t in some}
        size, before = FIRST_ROWS, 0
        while open_:
            parts, whole = [], set()
            for key, (t, rows) in numbered.items():
                names = [c for *of, c in open_ if tuple(of) == key]
                low, high = (min(1.0, x / max(rows, 1)) for x in (before, size))
                if high == 1:
                    whole.add(key)
                if names and low < high:
                    drawn = t.frame.withColumn("_draw", F.rand(seed)).where(f"_draw >= {low!r} AND _draw < {high!r}").drop("_draw")
                    parts.append(table_cells(replace(t, frame=drawn), names))
            if parts:
                labelled = classify_values(union_cells(spark, parts), rules)
                counts = labelled.groupBy(*COLUMN_KEY).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") != SAFE).alias("hits"))
                for r in counts.collect():
                    key = (r.db, r.table_name, r.column_name)
                    hits, n = open_[key]
                    open_[key] = hits + r.hits, n + r.n
            for key, (hits, n) in list(open_.items()):
                flagged = hits >= share * n if key[:2] in whole else judge(hits, n, share, margin, error / MAX_ROUNDS)
                if flagged is not None:
                    if n:
                        decided.append((*key, flagged, n))
                    del open_[key]
            before, size = size, size * GROWTH
    return spark.createDataFrame(decided, "db string, table_name string, column_name string, flagged boolean, n_labelled bigint")
