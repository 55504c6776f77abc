"""From findings to one label per value."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilscan.functions.rules import DEFAULT_IGNORED, DEFAULT_THRESHOLD, SCORE_TYPE, Rule
from veilscan.operators.cells import CELL_KEY, drop_blank, scan_value, spread
from veilscan.operators.detect import findings_expr

SAFE = "SAFE"


def threshold_expr(findings: Column, min_score: Decimal = DEFAULT_THRESHOLD) -> Column:
    """Findings scored at or above ``min_score``; order is kept."""
    t = F.lit(Decimal(min_score)).cast(SCORE_TYPE)
    return F.filter(findings, lambda f: f["score"] >= t)


def ignore_expr(findings: Column, ignored: Sequence[str] = DEFAULT_IGNORED) -> Column:
    """Findings whose entity is not ignored; order is kept."""
    if not ignored:
        return findings
    return F.filter(findings, lambda f: ~f["entity"].isin(*ignored))


def top_label(findings: Column) -> Column:
    """Entity of the first finding (findings are ordered), or SAFE."""
    return F.coalesce(F.try_element_at(findings, F.lit(1))["entity"], F.lit(SAFE))


def label_expr(
    findings: Column,
    min_score: Decimal = DEFAULT_THRESHOLD,
    ignored: Sequence[str] = DEFAULT_IGNORED,
    mode: str = "before_top",
) -> Column:
    """The label of a value from its ordered findings.

    ``before_top`` drops ignored entities, then takes the first finding, so a
    date does not hide other personal data. ``after_top`` takes the first
    finding and calls the value SAFE when that one is ignored.
    """
    kept = threshold_expr(findings, min_score)
    if mode == "before_top":
        return top_label(ignore_expr(kept, ignored))
    if mode == "after_top":
        top = top_label(kept)
        return F.when(top.isin(*ignored), F.lit(SAFE)).otherwise(top) if ignored else top
    raise ValueError(f"unknown mode {mode!r}")


def classify_expr(
    rules: Sequence[Rule],
    value: str = "value",
    min_score: Decimal = DEFAULT_THRESHOLD,
    ignored: Sequence[str] = DEFAULT_IGNORED,
    mode: str = "before_top",
) -> Column:
    """One native expression from a value to its label: guard, detect, threshold, ignore, top."""
    return label_expr(findings_expr(rules, scan_value(value)), min_score, ignored, mode)


def evaluated_once(df: DataFrame, *keep: str, **columns: Column) -> DataFrame:
    """``keep`` columns of ``df`` and the named ``columns``, each computed once per row.

    Catalyst pushes a filter below the projection that defines a column and
    substitutes the column's expression into it, so a later
    ``where(label != 'SAFE')`` would run detection a second time. Built inside
    a one-element ``explode`` generator, the columns stay below any later filter
    and are evaluated once.
    """
    row = F.struct(*[c.alias(n) for n, c in columns.items()])
    once = df.select(*(keep or df.columns), F.explode(F.array(row)).alias("_once"))
    return once.select(*(keep or df.columns), *[F.col(f"_once.{n}").alias(n) for n in columns])


def apply_threshold(findings: DataFrame, min_score: Decimal = DEFAULT_THRESHOLD) -> DataFrame:
    """Drop findings scored under ``min_score``; rows stay when the array empties."""
    return findings.withColumn("findings", threshold_expr(F.col("findings"), min_score))


def ignore_entities(findings: DataFrame, ignored: Sequence[str] = DEFAULT_IGNORED) -> DataFrame:
    """Remove findings of ignored entities, by default DATE_TIME."""
    return findings.withColumn("findings", ignore_expr(F.col("findings"), ignored))


def top_finding(
    findings: DataFrame,
    ignored: Sequence[str] = DEFAULT_IGNORED,
) -> DataFrame:
    """``label`` (ignored entities dropped first) and ``label_after_top`` (first finding, then ignored)."""
    f = F.col("findings")
    after = top_label(f)
    if ignored:
        after = F.when(after.isin(*ignored), F.lit(SAFE)).otherwise(after)
    return findings.select(
        *[c for c in findings.columns if c != "findings"],
        top_label(ignore_expr(f, ignored)).alias("label"),
        after.alias("label_after_top"),
    )


def classify_values(
    cells: DataFrame,
    rules: Sequence[Rule],
    min_score: Decimal = DEFAULT_THRESHOLD,
    ignored: Sequence[str] = DEFAULT_IGNORED,
    mode: str = "before_top",
) -> DataFrame:
    """Every non-blank cell with its ``label`` and ``error`` (null)."""
    return evaluated_once(
        spread(drop_blank(cells)), *CELL_KEY, "value",
        label=classify_expr(rules, "value", min_score, ignored, mode),
        error=F.lit(None).cast("string"),
    )


def keep_hits(labelled: DataFrame) -> DataFrame:
    """Cells that vote: a personal-data label and no error."""
    return labelled.where((F.col("label") != SAFE) & F.col("error").isNull())
