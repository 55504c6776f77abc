"""How much of each column carries each label, exactly or from a sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilscan.functions.rules import Rule
from veilscan.operators.cells import COLUMN_KEY, drop_blank, spread
from veilscan.operators.labels import classify_expr

SAMPLE_PER_COLUMN = 20000


def label_shares(labelled: DataFrame) -> DataFrame:
    """n_values and share per (column, label) from labelled values."""
    counts = labelled.groupBy(*COLUMN_KEY, "label").agg(F.count(F.lit(1)).alias("n_values"))
    total = F.sum("n_values").over(Window.partitionBy(*COLUMN_KEY))
    return counts.withColumn("share", F.col("n_values") / total)


def entity_prevalence(cells: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Share of each label over every non-blank value, each occurrence counted."""
    labelled = spread(drop_blank(cells)).select(*COLUMN_KEY, classify_expr(rules).alias("label"))
    return label_shares(labelled)


def approx_entity_prevalence(
    cells: DataFrame,
    rules: Sequence[Rule],
    per_column: int = SAMPLE_PER_COLUMN,
    seed: int = 17,
) -> DataFrame:
    """Label shares from a Bernoulli sample of about ``per_column`` values per column.

    Counting values per column is cheap (no detection); only the sampled
    values are labelled, so the detection cost no longer grows with the
    column. Columns smaller than the target are labelled in full. The per-column
    rates are one row per column and join back by broadcast.
    """
    nonblank = drop_blank(cells)
    sizes = nonblank.groupBy(*COLUMN_KEY).agg(F.count(F.lit(1)).alias("_n"))
    rates = sizes.select(*COLUMN_KEY, F.least(F.lit(1.0), F.lit(float(per_column)) / F.col("_n")).alias("_p"))
    sampled = nonblank.join(F.broadcast(rates), COLUMN_KEY).where(F.rand(seed) < F.col("_p"))
    labelled = sampled.select(*COLUMN_KEY, classify_expr(rules).alias("label"))
    return label_shares(labelled).select(*COLUMN_KEY, "label", F.col("share").alias("est_share"))


def rule_hit_counts(cells: DataFrame, rules: Sequence[Rule], min_score=None) -> DataFrame:
    """How often each rule fires over every distinct non-blank cell, zero counts included.

    Findings are exploded on every stored cell, then made distinct on
    (cell, rule), so repeated rows count once and only narrow rows shuffle.
    ``n_kept`` counts firings scored at or above the threshold.
    """
    from decimal import Decimal

    from veilscan.functions.rules import DEFAULT_THRESHOLD, SCORE_TYPE
    from veilscan.operators.detect import detect

    t = F.lit(Decimal(min_score if min_score is not None else DEFAULT_THRESHOLD)).cast(SCORE_TYPE)
    fired = detect(cells, rules)
    counts = fired.groupBy("rule").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count_if(F.col("score") >= t).alias("n_kept"),
        F.count_distinct(*COLUMN_KEY).alias("n_columns"),
    )
    spark = cells.sparkSession
    names = spark.createDataFrame([(r.name, r.entity) for r in rules], "rule string, entity string")
    return names.join(counts, "rule", "left").select(
        "rule", "entity",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_values", "n_kept", "n_columns")],
    )
