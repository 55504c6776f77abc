"""Scan jobs: verdicts for the string columns of a table or a whole database."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilscan.functions.rules import BUILTIN_RULES, SCORE_TYPE, Rule, checked_rules, rules_report, usable_rules, user_rules
from veilscan.operators.cells import COLUMN_KEY, drop_blank, spread, to_cells
from veilscan.operators.detect import findings_expr
from veilscan.operators.labels import classify_expr, evaluated_once, label_expr
from veilscan.operators.sampling import first_cells, sample_columns, sample_unkeyed
from veilscan.operators.verdicts import (
    COLUMN_VERDICT_COLUMNS,
    column_verdicts,
    table_verdicts,
)
from veilscan.plans.settings import ScanSettings
from veilscan.session import job_path, new_run_id, path_exists
from veilscan.sources.tables import ScanTable, string_columns, tables_frame

RULES_SCHEMA = (
    "rule_id bigint, entity string, name string, regex string, "
    "score decimal(5,4), enabled boolean"
)


COLUMNS_SCHEMA = (
    "db string, table_name string, column_name string, status string, entity string, "
    "n_hits bigint, n_sampled bigint, n_errors bigint, batch_id string"
)
REJECTED_SCHEMA = "rule_id bigint, entity string, name string, reason string"
TABLES_SCHEMA = (
    "db string, table_name string, has_pii boolean, n_pii_columns bigint, error string, batch_id string"
)


def rules_from_settings(spark: SparkSession, settings: ScanSettings) -> DataFrame:
    """The settings' custom patterns as a rules table, all enabled; negative ids keep them apart from stored rules."""
    rows = [
        (-i - 1, p.get("entity"), p.get("name"), p.get("regex"),
         None if p.get("score") is None else Decimal(str(p["score"])), True)
        for i, p in enumerate(settings.custom_patterns)
    ]
    return spark.createDataFrame(rows, RULES_SCHEMA)


def scan_rules_in_force(rules: DataFrame | None) -> tuple[Rule, ...]:
    """Built-in rules plus the valid, enabled user rules."""
    return BUILTIN_RULES + (user_rules(rules) if rules is not None else ())


def labelled_sample(
    spark: SparkSession,
    tables: Sequence[ScanTable],
    rules: Sequence[Rule],
    settings: ScanSettings,
) -> DataFrame:
    """The sample of every scannable column, each value with its label and error."""
    if settings.sample_rows is None:
        sample = spread(drop_blank(to_cells(spark, tables)))
    elif settings.keyed:
        sample = sample_columns(first_cells(spark, tables, settings.sample_rows), settings.sample_rows)
    else:
        sample = sample_unkeyed(spark, tables, settings.sample_rows)
    # The sample is small, so adaptive execution would leave its labelling to one task.
    if settings.sample_rows is not None:
        sample = sample.repartition(spark.sparkContext.defaultParallelism)
    label = classify_expr(rules, "value", settings.threshold, settings.ignored, settings.mode)
    return evaluated_once(sample, *COLUMN_KEY, label=label, error=F.lit(None).cast("string"))


def scan_table(
    spark: SparkSession,
    tables: Sequence[ScanTable],
    rules: Sequence[Rule],
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Column verdicts of the given tables as one lazy plan (no writes).

    One scan of each table feeds every column: the string columns are
    unpivoted, sampled by a group limit and labelled by native expressions,
    then counted in a single two-level aggregation.
    """
    columns = string_columns(spark, tables)
    labelled = labelled_sample(spark, tables, rules, settings)
    return column_verdicts(columns, labelled)


def _batches(items: Sequence[ScanTable], size: int) -> list[list[ScanTable]]:
    size = max(1, int(size))
    return [list(items[i : i + size]) for i in range(0, len(items), size)]


class DatabaseScan:
    """A database scan that commits its verdicts batch by batch.

    User rules that cannot be used are written with their reasons before the first
    batch. Tables are planned ``max_parallel_tables`` at a time. Each batch's column
    verdicts are written to a folder of their own, then its table verdicts, which are
    the commit record: a restart with the same run id skips committed tables,
    and column rows of a batch with no commit record are never read. A batch
    that fails is retried table by table; a table that still fails is
    committed as a table verdict with its error, so other tables go on.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Sequence[ScanTable],
        rules: DataFrame | None,
        settings: ScanSettings = ScanSettings(),
        run_id: str | None = None,
        job: str = "scan_database",
    ):
        self.spark = spark
        self.tables = list(tables)
        own = rules_from_settings(spark, settings) if settings.custom_patterns else None
        self.rules_table = rules.select(own.columns).unionByName(own) if rules is not None and own is not None else (own if rules is None else rules)
        self.settings = settings
        self.run_id = run_id or new_run_id()
        self.job = job
        self.columns_path = job_path(spark, job, self.run_id, "column_verdicts")
        self.tables_path = job_path(spark, job, self.run_id, "table_verdicts")
        self.rejected_path = job_path(spark, job, self.run_id, "rejected_rules")

    def rejected_rules(self) -> DataFrame:
        """User rules that this run leaves out, each with the reason."""
        return self._read(self.rejected_path, REJECTED_SCHEMA)

    def committed(self) -> set[tuple[str, str]]:
        """(db, table) pairs whose verdicts this run has committed."""
        rows = self._read(self.tables_path, TABLES_SCHEMA).select("db", "table_name").collect()
        return {(r.db, r.table_name) for r in rows}

    def _read(self, path: str, schema: str) -> DataFrame:
        """Rows written so far, none before the first write or when no batch had any."""
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _write_batch(
        self, batch: list[ScanTable], rules: Sequence[Rule], batch_id: str, commit: bool = True
    ) -> None:
        readable = [t for t in batch if t.frame is not None]
        verdicts = scan_table(self.spark, readable, rules, self.settings)
        own = f"{self.columns_path}/batch_id={batch_id}"
        verdicts.write.partitionBy("db").parquet(own)
        if not commit:
            return
        written = self.spark.read.schema(verdicts.schema).parquet(own)
        tv = table_verdicts(tables_frame(self.spark, batch), written)
        tv.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("db").parquet(
            self.tables_path
        )

    def run(self, stop_after: int | None = None, stop_before_commit: bool = False) -> "DatabaseScan":
        """Scan every table not yet committed.

        ``stop_after`` ends the run after that many batches, and with
        ``stop_before_commit`` the next batch's column verdicts are written but
        not committed, as when a run is killed between the two writes.
        """
        checked = [] if self.rules_table is None else checked_rules(self.rules_table)
        if checked and not path_exists(self.spark, f"{self.rejected_path}/_SUCCESS"):
            rejected = rules_report(self.spark, checked).where("NOT used").select("rule_id", "entity", "name", "reason")
            rejected.coalesce(1).write.mode("overwrite").parquet(self.rejected_path)
        rules = BUILTIN_RULES + usable_rules(checked)
        done = self.committed()
        pending = [t for t in self.tables if (t.db, t.name) not in done]
        for i, batch in enumerate(_batches(pending, self.settings.max_parallel_tables)):
            if stop_after is not None and i >= stop_after:
                if stop_before_commit:
                    self._write_batch(batch, rules, new_run_id(), commit=False)
                break
            try:
                self._write_batch(batch, rules, new_run_id())
            except Exception:  # isolate the failing table; the rest go on
                for t in batch:
                    try:
                        self._write_batch([t], rules, new_run_id())
                    except Exception as exc:
                        failed = ScanTable(t.db, t.name, None, error=str(exc))
                        self._write_batch([failed], rules, new_run_id())
        return self

    def table_verdicts(self) -> DataFrame:
        return self._read(self.tables_path, TABLES_SCHEMA).select(
            "db", "table_name", "has_pii", "n_pii_columns", "error"
        )

    def column_verdicts(self) -> DataFrame:
        """Committed column verdicts of the run, read back from storage."""
        cols = self._read(self.columns_path, COLUMNS_SCHEMA)
        commits = self._read(self.tables_path, TABLES_SCHEMA).select("db", "table_name", "batch_id")
        return cols.join(commits, ["db", "table_name", "batch_id"], "left_semi").select(
            *COLUMN_VERDICT_COLUMNS
        )


def scan_database(
    spark: SparkSession,
    tables: Sequence[ScanTable],
    rules: DataFrame | None,
    settings: ScanSettings = ScanSettings(),
    run_id: str | None = None,
) -> DatabaseScan:
    """Scan every table of a database and commit the verdicts; see ``DatabaseScan``."""
    return DatabaseScan(spark, tables, rules, settings, run_id).run()


THRESHOLDS = tuple(Decimal(t) for t in ("0.05", "0.30", "0.40", "0.50", "0.60", "0.85", "1.00"))


def threshold_sweep(
    spark: SparkSession,
    tables: Sequence[ScanTable],
    rules: Sequence[Rule],
    thresholds: Sequence[Decimal] = THRESHOLDS,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Column verdicts at each threshold, from one sample and one detection pass.

    Findings are computed once per sampled value; each threshold then only
    filters the array, and all thresholds share one aggregation.
    """
    sample = sample_columns(first_cells(spark, tables, settings.sample_rows), settings.sample_rows)
    with_findings = sample.select(
        *COLUMN_KEY, findings_expr(rules, F.when(F.length("value") >= 2, F.col("value"))).alias("f")
    )
    ts = F.array(*[F.lit(t).cast(SCORE_TYPE) for t in thresholds])
    per_t = with_findings.select(*COLUMN_KEY, "f", F.explode(ts).alias("threshold"))
    kept = F.filter(F.col("f"), lambda x: x["score"] >= F.col("threshold"))
    labelled = per_t.select(
        "threshold", *COLUMN_KEY,
        label_expr(kept, Decimal(0), settings.ignored, settings.mode).alias("label"),
        F.lit(None).cast("string").alias("error"),
    )
    columns = string_columns(spark, tables).where("scannable")
    grid = columns.select(*COLUMN_KEY, F.explode(ts).alias("threshold"))
    key = ["threshold", *COLUMN_KEY]
    counts = labelled.groupBy(*key, "label").agg(F.count(F.lit(1)).alias("n"))
    is_hit = F.col("label") != "SAFE"
    summary = counts.groupBy(*key).agg(
        F.sum("n").alias("n_sampled"),
        F.min(F.when(is_hit, F.struct((-F.col("n")).alias("neg"), F.col("label").alias("e")))).alias("top"),
    )
    j = grid.join(summary, key, "left")
    status = (
        F.when(F.coalesce("n_sampled", F.lit(0)) == 0, "SKIPPED")
        .when(F.col("top").isNotNull(), "DETECTED")
        .otherwise("CLEAN")
    )
    return j.select(
        "threshold", *COLUMN_KEY, status.alias("status"),
        F.col("top.e").alias("entity"),
        F.coalesce(-F.col("top.neg"), F.lit(0)).cast("bigint").alias("n_hits"),
    )
