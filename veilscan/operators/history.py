"""What earlier scans say: judgements that changed, tables due for another scan, and columns likely to hold personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilscan.operators.cells import COLUMN_KEY
from veilscan.sources.metadata import latest
from veilscan.sources.tables import catalog_string_columns

SCAN_ORDER = ["scanned_at", "verdict_id"]


def pii_changes(verdicts: DataFrame) -> DataFrame:
    """Each verdict that judges its column differently from the column's verdict before.

    ``change`` is APPEARED, CLEARED or RETYPED (another entity). Only DETECTED and CLEAN verdicts
    judge a column. A verdict delivered twice stands next to its copy, which is no change. A
    window holds the verdicts of one column, one per scan.
    """
    found = F.col("status") == "DETECTED"
    judged = verdicts.where(F.col("status").isin("DETECTED", "CLEAN")).select(
        *SCAN_ORDER, *COLUMN_KEY, found.alias("found"), F.when(found, F.col("entity")).alias("entity")
    )
    before = F.lag(F.struct("found", "entity")).over(Window.partitionBy(*COLUMN_KEY).orderBy(*SCAN_ORDER))
    change = (
        F.when(F.col("found") & ~F.col("before.found"), "APPEARED")
        .when(~F.col("found") & F.col("before.found"), "CLEARED")
        .when(~F.col("entity").eqNullSafe(F.col("before.entity")), "RETYPED")
    )
    return (
        judged.withColumn("before", before)
        .where("before IS NOT NULL")
        .withColumn("change", change)
        .where("change IS NOT NULL")
        .select(
            "verdict_id", *COLUMN_KEY, "scanned_at", "change",
            F.col("before.entity").alias("old_entity"), "entity",
        )
    )


def flagged_columns(verdicts: DataFrame) -> DataFrame:
    """Columns whose latest verdict is DETECTED, with its status and entity."""
    return latest(verdicts, COLUMN_KEY, SCAN_ORDER, ["status", "entity"]).where("status = 'DETECTED'")


def suggest_pii_columns(catalog_columns: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Columns without a verdict whose namesakes elsewhere hold personal data.

    Each judged column counts once, with its latest DETECTED or CLEAN verdict. Names are compared in
    lower case. ``share`` is the part of the ``n_judged`` namesakes that is DETECTED, ``entity``
    their most frequent entity, ties to the first in ascending order.
    """
    judged = latest(verdicts.where(F.col("status").isin("DETECTED", "CLEAN")), COLUMN_KEY, SCAN_ORDER, ["status", "entity"])
    found = F.col("status") == "DETECTED"
    by_entity = judged.groupBy(F.lower("column_name").alias("name"), F.when(found, F.col("entity")).alias("entity")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(found).alias("n_found")
    )
    top = F.min(F.when(F.col("entity").isNotNull(), F.struct((-F.col("n_found")).alias("fewest"), "entity")))
    names = by_entity.groupBy("name").agg(F.sum("n").alias("n_judged"), F.sum("n_found").alias("n_detected"), top.alias("top"))
    columns = catalog_string_columns(catalog_columns).where("scannable").select(*COLUMN_KEY).distinct()
    unscanned = columns.join(verdicts.select(*COLUMN_KEY), COLUMN_KEY, "left_anti").withColumn("name", F.lower("column_name"))
    return unscanned.join(names.where("n_detected > 0"), "name").select(
        *COLUMN_KEY, "n_judged", "n_detected", (F.col("n_detected") / F.col("n_judged")).alias("share"), "top.entity"
    )


def pii_status_by_month(verdicts: DataFrame) -> DataFrame:
    """Per database and month, how many columns had been judged by then, and how.

    A column keeps its status until a later verdict changes it. Each change is counted in the month
    it was made, and the counts are summed up month by month, so no row is made for a month in which
    a column was not scanned. Months are those of UTC; every month up to the last verdict has a row.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("scanned_at") / 86400).cast("int"))
    monthly = latest(verdicts.withColumn("month", F.trunc(day, "month")), [*COLUMN_KEY, "month"], SCAN_ORDER, ["status"])
    before = F.lag("status").over(Window.partitionBy(*COLUMN_KEY).orderBy("month"))
    states = {"n_detected": "DETECTED", "n_clean": "CLEAN", "n_failed": "ERROR"}

    def is_in(column: str, state: str):
        return F.coalesce(F.col(column) == state, F.lit(False)).cast("long")

    changes = monthly.withColumn("before", before).groupBy("db", "month").agg(
        F.count_if(F.col("before").isNull()).alias("n_columns"),
        *[F.sum(is_in("status", s) - is_in("before", s)).alias(n) for n, s in states.items()],
    )
    last = changes.agg(F.max("month")).scalar()
    months = changes.groupBy("db").agg(F.min("month").alias("first")).select(
        "db", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    so_far = Window.partitionBy("db").orderBy("month")
    return months.join(changes, ["db", "month"], "left").select(
        "db", "month", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in ("n_columns", *states)]
    )


def rescan_queue(catalog_columns: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Tables due for a scan, with the reason and the number of columns that call for it.

    NEVER_SCANNED tables have no verdict at all, FAILED ones a column whose latest verdict is
    ERROR, NEW_COLUMNS ones a column without a verdict. Columns that the catalog no longer lists
    only show when their table was scanned.
    """
    columns = catalog_string_columns(catalog_columns).select(*COLUMN_KEY).distinct()
    last = latest(verdicts, COLUMN_KEY, SCAN_ORDER, ["status"])
    scans = verdicts.groupBy("db", "table_name").agg(F.max("scanned_at").alias("last_scanned_at"))
    tables = columns.join(last, COLUMN_KEY, "left").groupBy("db", "table_name").agg(
        F.count_if(F.col("status") == "ERROR").alias("n_failed"),
        F.count_if(F.col("status").isNull()).alias("n_new"),
    )
    reason = (
        F.when(F.col("last_scanned_at").isNull(), "NEVER_SCANNED")
        .when(F.col("n_failed") > 0, "FAILED")
        .otherwise("NEW_COLUMNS")
    )
    return (
        tables.where("n_failed + n_new > 0")
        .join(scans, ["db", "table_name"], "left")
        .select(
            "db", "table_name", reason.alias("reason"),
            (F.col("n_failed") + F.col("n_new")).alias("n_columns"), "last_scanned_at",
        )
    )
