"""Personal data in support tickets: counts per opening day and per customer.

Bodies are labelled before any de-duplication, so the shuffles that drop
repeated deliveries carry only (ticket_id, key, label), never the text. The
distinct counts are planned as a partial aggregation on (key, ticket_id)
first, which spreads a customer holding a large share of the tickets over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilscan.functions.rules import Rule
from veilscan.operators.cells import spread
from veilscan.operators.labels import SAFE, classify_expr, evaluated_once


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def body_labels(tickets: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(ticket_id, contact_id, opened_at, day, label) per stored ticket row; null bodies are SAFE."""
    return evaluated_once(
        spread(tickets.select("ticket_id", "contact_id", "opened_at", "body")), "ticket_id", "contact_id", "opened_at",
        day=utc_day(F.col("opened_at")), label=classify_expr(rules, "body"),
    )


def pii_by_day(tickets: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Distinct tickets per (UTC opening day, body label), personal-data labels only."""
    hits = body_labels(tickets, rules).where(F.col("label") != SAFE)
    return hits.groupBy("day", "label").agg(F.count_distinct("ticket_id").alias("n_tickets"))


def pii_by_contact(tickets: DataFrame, rules: Sequence[Rule], k: int = 100) -> DataFrame:
    """The ``k`` customers with the most tickets whose body holds personal data.

    Ties go to the lower contact_id; ``rank`` runs from 1. The final ordering
    sees one row per customer and keeps ``k`` (a top-k, not a full sort).
    """
    hits = body_labels(tickets, rules).where(
        F.col("contact_id").isNotNull() & (F.col("label") != SAFE)
    )
    counts = hits.groupBy("contact_id").agg(F.count_distinct("ticket_id").alias("n_tickets"))
    top = counts.orderBy(F.desc("n_tickets"), F.asc("contact_id")).limit(k)
    w = Window.orderBy(F.desc("n_tickets"), F.asc("contact_id"))
    return top.select("contact_id", "n_tickets", F.row_number().over(w).alias("rank"))
