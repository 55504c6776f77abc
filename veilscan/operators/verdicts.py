"""Votes and verdicts: from labelled values to one answer per column and table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilscan.operators.cells import COLUMN_KEY
from veilscan.operators.labels import SAFE

TABLE_KEY = ["db", "table_name"]
COLUMN_VERDICT_COLUMNS = [
    *COLUMN_KEY, "status", "entity", "n_hits", "n_sampled", "n_errors",
]


def label_counts(labelled: DataFrame) -> DataFrame:
    """(column, label, error) -> n, a partial + final aggregation of narrow rows."""
    return labelled.groupBy(*COLUMN_KEY, "label", "error").agg(F.count(F.lit(1)).alias("n"))


def sample_sizes(columns: DataFrame, labelled: DataFrame) -> DataFrame:
    """n_sampled for every scannable column, 0 when its sample is empty."""
    sizes = labelled.groupBy(*COLUMN_KEY).agg(F.count(F.lit(1)).alias("n_sampled"))
    return (
        columns.where("scannable")
        .select(*COLUMN_KEY)
        .join(sizes, COLUMN_KEY, "left")
        .select(*COLUMN_KEY, F.coalesce("n_sampled", F.lit(0)).cast("bigint").alias("n_sampled"))
    )


def entity_votes(labelled: DataFrame) -> DataFrame:
    """Values per personal-data entity in each column; SAFE and failed values do not vote."""
    hits = labelled.where((F.col("label") != SAFE) & F.col("error").isNull())
    return hits.groupBy(*COLUMN_KEY, F.col("label").alias("entity")).agg(
        F.count(F.lit(1)).alias("n_hits")
    )


def dominant_entity(votes: DataFrame) -> DataFrame:
    """The most voted entity per column, ties to the entity first in ascending order."""
    w = Window.partitionBy(*COLUMN_KEY).orderBy(F.desc("n_hits"), F.asc("entity"))
    return (
        votes.withColumn("_r", F.row_number().over(w))
        .withColumn("n_entities", F.count(F.lit(1)).over(Window.partitionBy(*COLUMN_KEY)))
        .where("_r = 1")
        .select(*COLUMN_KEY, "entity", "n_hits", "n_entities")
    )


def counts_summary(counts: DataFrame) -> DataFrame:
    """Per column: sample size, errors and the dominant entity, from one count per (column, label, error).

    ``min`` over struct(-n, label) picks the most frequent label with ties to the smallest.
    """
    is_hit = (F.col("label") != SAFE) & F.col("error").isNull()
    return counts.groupBy(*COLUMN_KEY).agg(
        F.sum("n").alias("n_sampled"),
        F.sum(F.when(F.col("error").isNotNull(), F.col("n")).otherwise(0)).alias("n_errors"),
        F.min(F.when(is_hit, F.struct((-F.col("n")).alias("neg"), F.col("label").alias("e")))).alias("top"),
    )


def column_verdicts(columns: DataFrame, labelled: DataFrame) -> DataFrame:
    """One verdict per chosen column, from its labelled values; see ``verdicts_of_counts``."""
    return verdicts_of_counts(columns, label_counts(labelled))


def verdicts_of_counts(columns: DataFrame, counts: DataFrame) -> DataFrame:
    """One verdict per chosen column, from one count per (column, label, error).

    status is the first that applies of UNSUPPORTED (nested type), SKIPPED
    (empty sample), DETECTED (any hit), ERROR (any failed value) and CLEAN.
    One hit is enough; there is no minimum share.
    """
    summary = counts_summary(counts)
    j = columns.select(*COLUMN_KEY, "scannable").join(summary, COLUMN_KEY, "left")
    n_sampled = F.when(F.col("scannable"), F.coalesce("n_sampled", F.lit(0))).otherwise(0)
    n_errors = F.coalesce("n_errors", F.lit(0))
    status = (
        F.when(~F.col("scannable"), "UNSUPPORTED")
        .when(n_sampled == 0, "SKIPPED")
        .when(F.col("top").isNotNull(), "DETECTED")
        .when(n_errors > 0, "ERROR")
        .otherwise("CLEAN")
    )
    detected = status == "DETECTED"
    return j.select(
        *COLUMN_KEY,
        status.alias("status"),
        F.when(detected, F.col("top.e")).alias("entity"),
        F.when(detected, -F.col("top.neg")).otherwise(0).cast("bigint").alias("n_hits"),
        n_sampled.cast("bigint").alias("n_sampled"),
        n_errors.cast("bigint").alias("n_errors"),
    )


def table_verdicts(tables: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Whether each table holds personal data, from its column verdicts.

    ``tables`` has (db, table_name, error). has_pii is null, with error set,
    for a table that could not be read or has an ERROR column and no DETECTED
    one; false for a table with no string columns.
    """
    per_table = verdicts.groupBy(*TABLE_KEY).agg(
        F.count_if(F.col("status") == "DETECTED").alias("n_pii"),
        F.count_if(F.col("status") == "ERROR").alias("n_err"),
    )
    j = tables.join(per_table, TABLE_KEY, "left")
    n_pii = F.coalesce("n_pii", F.lit(0))
    n_err = F.coalesce("n_err", F.lit(0))
    unreadable = F.col("error").isNotNull()
    has_pii = F.when(unreadable, None).when(n_pii > 0, True).when(n_err > 0, None).otherwise(False)
    error = F.when(unreadable, F.col("error")).when((n_pii == 0) & (n_err > 0), "column scan errors")
    return j.select(
        *TABLE_KEY,
        has_pii.cast("boolean").alias("has_pii"),
        n_pii.cast("bigint").alias("n_pii_columns"),
        error.alias("error"),
    )


def pii_inventory(verdicts: DataFrame) -> DataFrame:
    """Per (table, entity), the DETECTED columns of that entity, names in ascending order."""
    detected = verdicts.where(F.col("status") == "DETECTED")
    return detected.groupBy(*TABLE_KEY, "entity").agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.sort_array(F.collect_list("column_name")).alias("column_names"),
    )
