"""Column profiles that size and steer a scan: counts, lengths, frequent values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilscan.operators.cells import COLUMN_KEY, drop_blank

BLANK = r"^\s+$"


def column_profile(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Rows, nulls, empty and blank values, exact distinct count and longest value per column.

    The distinct count is exact: Spark plans it as a partial aggregation on
    (column, value) before the count, so no column's values meet in one task.
    """
    v = F.col("value")
    counts = cells.groupBy(*COLUMN_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v.isNull()).alias("n_null"),
        F.count_if(v == "").alias("n_empty"),
        F.count_if((v != "") & v.rlike(BLANK)).alias("n_whitespace"),
        F.count_distinct(F.when(v != "", v)).alias("n_distinct"),
        F.max(F.length(v)).alias("max_length"),
    )
    return columns.where("scannable").select(*COLUMN_KEY).join(counts, COLUMN_KEY, "left").select(
        *COLUMN_KEY,
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("n_rows", "n_null", "n_empty", "n_whitespace", "n_distinct")],
        F.col("max_length").cast("int"),
    )


def value_counts(cells: DataFrame) -> DataFrame:
    """Occurrences of each non-blank value per column (partial, then final aggregation)."""
    return drop_blank(cells).groupBy(*COLUMN_KEY, "value").agg(F.count(F.lit(1)).alias("n"))


def frequent_values(cells: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most repeated values of each column, ties by value ascending."""
    w = Window.partitionBy(*COLUMN_KEY).orderBy(F.desc("n"), F.asc("value"))
    return (
        value_counts(cells)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*COLUMN_KEY, "rank", "value", "n")
    )


def heavy_values(cells: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Values that fill at least ``min_share`` of a column's non-blank values.

    Counts are exact. Column totals are an aggregation of their own, of a few
    narrow rows, so a column's distinct values never meet in one task.
    """
    counts = value_counts(cells)
    totals = drop_blank(cells).groupBy(*COLUMN_KEY).agg(F.count(F.lit(1)).alias("total"))
    return (
        counts.join(totals, COLUMN_KEY)
        .withColumn("est_share", F.col("n") / F.col("total"))
        .where(F.col("est_share") >= min_share)
        .select(*COLUMN_KEY, "value", "est_share")
    )


def approx_distinct_values(cells: DataFrame, columns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-blank values per column (0 when none)."""
    est = drop_blank(cells).groupBy(*COLUMN_KEY).agg(
        F.approx_count_distinct("value", rsd).alias("est")
    )
    return columns.where("scannable").select(*COLUMN_KEY).join(est, COLUMN_KEY, "left").select(
        *COLUMN_KEY, F.coalesce("est", F.lit(0)).cast("double").alias("est_distinct")
    )


def value_length_quantiles(cells: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of value lengths (rank error 1/accuracy); exact max."""
    length = F.length("value")
    q = drop_blank(cells).groupBy(*COLUMN_KEY).agg(
        F.percentile_approx(length, [0.5, 0.95, 0.99], accuracy).alias("q"),
        F.max(length).alias("max_length"),
    )
    return q.select(
        *COLUMN_KEY,
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p95"),
        F.col("q")[2].cast("int").alias("p99"),
        F.col("max_length").cast("int"),
    )
