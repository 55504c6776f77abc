"""Column verdicts from catalog comments, without reading any values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilscan.operators.cells import COLUMN_KEY

#: What a comment says when its column holds the entity; the first entity that applies wins.
COMMENT_TERMS = {
    "EMAIL_ADDRESS": ("email", "e-mail"),
    "PHONE_NUMBER": ("phone", "mobile"),
    "CREDIT_CARD": ("card number",),
    "IBAN_CODE": ("iban",),
    "US_SSN": ("ssn", "social security"),
    "US_PASSPORT": ("passport",),
    "PERSON": ("full name",),
}


def _mentions(terms: tuple[str, ...]) -> str:
    """A pattern for any of the terms as whole words, in any case and with any white space inside."""
    spaced = "|".join(t.replace(" ", r"[\s\p{Z}]+") for t in terms)
    return rf"(?i)(?<![\p{{L}}\p{{N}}_])(?:{spaced})(?![\p{{L}}\p{{N}}_])"


def comment_verdicts(comments: DataFrame) -> DataFrame:
    """A DETECTED verdict for every column with a comment that names personal data.

    A column listed several times counts once, with all its comments.
    """
    entities = list(COMMENT_TERMS)
    rank = F.coalesce(*[
        F.when(F.col("comment").rlike(_mentions(terms)), F.lit(i)) for i, terms in enumerate(COMMENT_TERMS.values(), 1)
    ])
    named = comments.select(*COLUMN_KEY, rank.alias("rank")).where("rank IS NOT NULL")
    return named.groupBy(*COLUMN_KEY).agg(F.min("rank").alias("rank")).select(
        *COLUMN_KEY,
        F.lit("DETECTED").alias("status"),
        F.element_at(F.array(*[F.lit(e) for e in entities]), F.col("rank")).alias("entity"),
    )
