"""Detection rules: the built-in set and the user's own regex rules.

A rule fires on a value when at least one regex match passes its check; the
check sees the match with spaces and hyphens removed. Scores are exact
decimals, so that a base score plus a cue bonus compares exactly with the
threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from veilscan.functions.regex import ASCII_BOUNDARY, holds_digit, keeps_off_plain_words, plain_boundaries, without_boundaries, words

SCORE_TYPE = "decimal(5,4)"
DEFAULT_THRESHOLD = Decimal("0.4")
CUE_BONUS = Decimal("0.35")
DEFAULT_IGNORED = ("DATE_TIME",)


@dataclass(frozen=True)
class Rule:
    """One detection rule.

    ``pattern`` is a Java regular expression, unanchored; ``check`` names a
    validator of ``veilscan.functions.checks``; ``cue`` lists words that add
    ``CUE_BONUS`` when one of them stands in the value as a whole word;
    ``guard`` is a literal that must occur in the value for the rule to run, and
    ``needs`` a cheaper pattern that every value the rule matches has to match.
    ``shortest`` is the least length of a match, so that shorter values are not searched.
    ``has_digit`` says that every match holds a digit, and ``plain_words_apart`` that no match holds any of ``operators.detect.PLAIN_WORDS``.
    """

    name: str
    entity: str
    score: Decimal
    pattern: str
    check: str | None = None
    cue: tuple[str, ...] = ()
    guard: tuple[str, ...] = ()
    needs: str | None = None
    shortest: int = 0
    has_digit: bool = False
    plain_words_apart: bool = False

    @property
    def cue_pattern(self) -> str | None:
        return words(r"(?i)\<(?:" + "|".join(self.cue) + r")\>") if self.cue else None


# Built-in rules: name, entity, score, Java pattern, check, cue words, literal guard.
_BUILTIN = (
    Rule("email_address", "EMAIL_ADDRESS", Decimal("1.0"),
         ASCII_BOUNDARY + r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", guard=("@",)),
    Rule("credit_card", "CREDIT_CARD", Decimal("1.0"),
         words(r"\<[2-6]\d{3}(?:[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}|[ -]\d{6}[ -]\d{4,5})\>"), check="luhn", shortest=13),
    Rule("person", "PERSON", Decimal("0.85"),
         words(r"\<(?:Mr|Mrs|Ms|Dr|Prof)\.? [A-Z][a-z]+(?: [A-Z][a-z]+)?"), guard=("Mr", "Ms", "Dr", "Prof")),
    Rule("date_time", "DATE_TIME", Decimal("0.6"),
         words(r"\<\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2})?Z?)?\>|\<\d{1,2}/\d{1,2}/\d{4}\>")),
    Rule("phone_number", "PHONE_NUMBER", Decimal("0.5"),
         words(r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\<\d{3}[ .-])\d{3}[ .-]\d{4}\>|\+[1-9](?:[ -]?\d){7,14}\>")),
    Rule("ipv4", "IP_ADDRESS", Decimal("0.6"),
         words(r"\<(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)\>"), guard=(".",)),
    Rule("ipv6", "IP_ADDRESS", Decimal("0.6"),
         words(r"(?i)\<(?:(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}|(?:[0-9a-f]{1,4}:){1,6}(?::[0-9a-f]{1,4}){1,6})\>"),
         guard=(":",)),
    Rule("url", "URL", Decimal("0.5"), words(r"""\<(?:https?://|www\.)[^\s"<>]+"""),
         guard=("http://", "https://", "www.")),
    Rule("iban_code", "IBAN_CODE", Decimal("1.0"),
         words(r"\<[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\>"), check="mod97", shortest=12),
    Rule("us_ssn", "US_SSN", Decimal("0.5"), words(r"\<\d{3}-\d{2}-\d{4}\>"), check="ssn", guard=("-",)),
    Rule("us_itin", "US_ITIN", Decimal("0.5"),
         words(r"\<9\d{2}-(?:5\d|6[0-5]|7\d|8[0-8]|9[0-24-9])-\d{4}\>"), guard=("-",)),
    Rule("us_passport", "US_PASSPORT", Decimal("0.05"), words(r"\<[A-Z0-9]\d{8}\>"), cue=("passport",)),
    Rule("us_driver_license", "US_DRIVER_LICENSE", Decimal("0.05"), words(r"\<[A-Z]\d{6,12}\>"),
         cue=("driver", "driving")),
    Rule("us_bank_number", "US_BANK_NUMBER", Decimal("0.05"), words(r"\<\d{8,17}\>"),
         cue=("bank", "account")),
    Rule("uk_nhs", "UK_NHS", Decimal("0.3"), words(r"\<\d{3}[ -]?\d{3}[ -]?\d{4}\>"), check="mod11",
         cue=("nhs",)),
    Rule("medical_license", "MEDICAL_LICENSE", Decimal("0.6"), words(r"\<[A-Z]{2}\d{7}\>"), check="dea"),
    Rule("crypto", "CRYPTO", Decimal("1.0"), words(r"\<[13][1-9A-HJ-NP-Za-km-z]{25,33}\>"), check="base58", shortest=26),
)
BUILTIN_RULES: tuple[Rule, ...] = tuple(
    replace(r, has_digit=r.name not in ("email_address", "person", "ipv6", "url"), plain_words_apart=True) for r in _BUILTIN
)

# Built-in rules grouped by the detector that owns them.
DETECTOR_RULES: dict[str, tuple[str, ...]] = {
    "email": ("email_address",),
    "credit_card": ("credit_card",),
    "person": ("person",),
    "phone": ("phone_number",),
    "ip": ("ipv4", "ipv6"),
    "url": ("url",),
    "datetime": ("date_time",),
    "iban": ("iban_code",),
    "us_tax_id": ("us_ssn", "us_itin"),
    "contextual_id": ("us_passport", "us_driver_license", "us_bank_number"),
    "health_id": ("uk_nhs", "medical_license"),
    "crypto": ("crypto",),
}


def builtin_rules(*detectors: str) -> tuple[Rule, ...]:
    """Built-in rules of the named detectors, or all of them."""
    if not detectors:
        return BUILTIN_RULES
    names = {n for d in detectors for n in DETECTOR_RULES[d]}
    return tuple(r for r in BUILTIN_RULES if r.name in names)


def _compiling(spark: SparkSession, regexes: dict[int, str]) -> set[int]:
    """Keys of the regexes that compile as Java patterns, tested in one job.

    ``try_reflect`` calls ``Pattern.matches`` and gives null when the pattern
    does not compile.
    """
    if not regexes:
        return set()
    rows = [(k, plain_boundaries(r)) for k, r in regexes.items()]
    df = spark.createDataFrame(rows, "k bigint, regex string")
    compiled = F.call_function(
        "try_reflect", F.lit("java.util.regex.Pattern"), F.lit("matches"), F.col("regex"), F.lit("")
    )
    return {r.k for r in df.where(compiled.isNotNull()).select("k").collect()}


def checked_rules(rules: DataFrame) -> list[tuple[Row, str | None]]:
    """Each user rule with the reason not to use it, if any.

    Rules are settings, a small table; its rows become literals of the plan.
    """
    rows = rules.select("rule_id", "entity", "name", "regex", "score", "enabled").collect()
    compiling = _compiling(rules.sparkSession, {i: r.regex for i, r in enumerate(rows) if r.regex is not None})
    out = []
    for i, r in enumerate(rows):
        if any(v is None for v in (r.entity, r.name, r.regex, r.score)):
            reason = "missing_field"
        elif i not in compiling:
            reason = "invalid_regex"
        else:
            reason = None if r.enabled else "disabled"
        out.append((r, reason))
    return out


def rules_report(spark: SparkSession, checked: list[tuple[Row, str | None]]) -> DataFrame:
    """One row per checked rule; see ``validate_rules``."""
    rows = [(r.rule_id, r.entity, r.name, reason in (None, "disabled"), reason is None, reason) for r, reason in checked]
    return spark.createDataFrame(rows, "rule_id bigint, entity string, name string, valid boolean, used boolean, reason string")


def usable_rules(checked: list[tuple[Row, str | None]]) -> tuple[Rule, ...]:
    """The checked rules that have no reason against them, ordered by rule_id."""
    used = sorted((r for r, reason in checked if reason is None), key=lambda r: r.rule_id)
    return tuple(
        Rule(
            r.name, r.entity, Decimal(r.score), plain_boundaries(r.regex), needs=without_boundaries(r.regex),
            has_digit=holds_digit(r.regex), plain_words_apart=keeps_off_plain_words(r.regex),
        )
        for r in used
    )


def validate_rules(rules: DataFrame) -> DataFrame:
    """Check each user rule before a scan.

    One row per rule with ``valid`` (entity, name, regex and score all set and
    the regex compiles), ``used`` (valid and enabled) and ``reason``, the first
    of ``missing_field``, ``invalid_regex`` and ``disabled`` that applies.
    """
    return rules_report(rules.sparkSession, checked_rules(rules))


def user_rules(rules: DataFrame) -> tuple[Rule, ...]:
    """The valid, enabled user rules as ``Rule`` objects, ordered by rule_id."""
    return usable_rules(checked_rules(rules))
