"""Support tickets labelled as they arrive, and running per-day counts of personal data.

Labels are computed by native expressions before any stateful step, so the
state and the shuffles that drop repeated deliveries carry only keys and
labels, never the ticket text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilscan.functions.rules import Rule
from veilscan.operators.cells import spread
from veilscan.operators.labels import SAFE, classify_expr, evaluated_once
from veilscan.operators.tickets import utc_day
from veilscan.streaming.sources import KeyedLog

TICKET_LABEL_COLUMNS = ["ticket_id", "contact_id", "opened_at", "subject_label", "body_label"]
ALLOWED_LATENESS = "30 days"


def ticket_labels(tickets: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Each delivered ticket with the label of its subject and of its body (SAFE when blank)."""
    return evaluated_once(
        spread(tickets.select("ticket_id", "contact_id", "opened_at", "subject", "body")), "ticket_id", "contact_id", "opened_at",
        subject_label=F.coalesce(classify_expr(rules, "subject"), F.lit(SAFE)),
        body_label=F.coalesce(classify_expr(rules, "body"), F.lit(SAFE)),
    )


def labelled_tickets(stream: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One labelled row per ticket_id, however late a ticket or its copy arrives.

    The seen ticket ids are kept in the state store (partitioned by
    ticket_id across the shuffle partitions) with no watermark, since the
    stream must never drop a ticket as late, however long after it opened.
    """
    return ticket_labels(stream, rules).dropDuplicates(["ticket_id"])


def start_ticket_labelling(
    stream: DataFrame, rules: Sequence[Rule], table_path: str, checkpoint: str, trigger=None
):
    """Append labelled tickets to a Parquet table; the file sink commits each batch once."""
    writer = (labelled_tickets(stream, rules).writeStream.format("parquet")
              .outputMode("append").option("path", table_path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def daily_pii_counts(stream: DataFrame, rules: Sequence[Rule], lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Running distinct-ticket counts per (UTC opening day, body label), personal data only.

    Event time is opened_at. Repeated deliveries are dropped on
    (ticket_id, opened_at) under the watermark, so that state is purged once
    a day can no longer change; day windows are one UTC day long.
    """
    hits = (ticket_labels(stream, rules)
            .where(F.col("body_label") != SAFE)
            .select("ticket_id", "opened_at", F.col("body_label").alias("label"))
            .withWatermark("opened_at", lateness)
            .dropDuplicates(["ticket_id", "opened_at"]))
    counts = hits.groupBy(F.window("opened_at", "1 day"), "label").agg(
        F.count(F.lit(1)).alias("n_tickets")
    )
    return counts.select(utc_day(F.col("window.start")).alias("day"), "label", "n_tickets")


def start_daily_pii_counts(
    stream: DataFrame, rules: Sequence[Rule], log: KeyedLog, checkpoint: str,
    lateness: str = ALLOWED_LATENESS, trigger=None,
):
    """Write changed (day, label) counts each batch to ``log``; its latest rows are the counts."""
    writer = (daily_pii_counts(stream, rules, lateness).writeStream.outputMode("update")
              .foreachBatch(log.write_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
