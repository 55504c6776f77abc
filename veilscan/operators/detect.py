"""Detection: every rule as one native column expression over the cell value.

A value's findings are built in a single projection, ``array_compact`` over
one conditional struct per rule, so detection stays inside whole-stage code
generation and needs no Python worker. Cheap literal guards and a plain
``rlike`` run before any regex extraction or check-digit work.

Most text is words that no built-in rule can match. They are cut out in one pass, and
the built-in rules then search the short rest, as do user rules whose matches hold no such words.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilscan.functions.checks import CHECKS
from veilscan.functions.regex import list_characters
from veilscan.functions.rules import CUE_BONUS, SCORE_TYPE, Rule
from veilscan.operators.cells import CELL_KEY, drop_blank, scan_value, spread

FINDING_TYPE = f"struct<entity:string,rule:string,score:{SCORE_TYPE}>"
FINDINGS_TYPE = f"array<{FINDING_TYPE}>"
FINDING_ROW_COLUMNS = [*CELL_KEY, "entity", "rule", "score"]


#: A space, characters that no match of such a rule holds after a space, and a space. Every word of a
#: match has a capital, a digit, ``@``, ``:`` or ``.``, and a match neither starts nor ends with a space.
#: Characters are listed one by one, which Java looks up much faster than ranges.
PLAIN_WORDS = f" [^{ascii_uppercase}{digits}@:.\t\n\x0b\f\r]+ "


def without_plain_words(value: Column) -> Column:
    """``value`` with a line break, which built-in rules never match, for each stretch of plain words."""
    return F.regexp_replace(value, PLAIN_WORDS, "\n")


def searched(value: Column) -> Column:
    """What rules search: the whole value, and its part that matters to built-in rules."""
    return F.struct(value.alias("whole"), without_plain_words(value).alias("part"))


def computed_once(column: Column, use: Callable[[Column], Column]) -> Column:
    """``use(column)``, with ``column`` computed once however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(column), use), 1)


def rule_fires(rule: Rule, value: Column) -> Column:
    """True when at least one match of the rule passes its check."""
    pattern = list_characters(rule.pattern)
    matched = value.rlike(pattern)
    if rule.check is not None:
        check = CHECKS[rule.check]
        matches = F.regexp_extract_all(value, F.lit(pattern), 0)
        compact = F.transform(matches, lambda m: F.regexp_replace(m, "[ -]", ""))
        passed = F.exists(compact, check)
        matched = F.when(matched, passed).otherwise(F.lit(False))
    if rule.needs is not None:
        matched = F.when(value.rlike(list_characters(rule.needs)), matched).otherwise(F.lit(False))
    if rule.guard:
        guard = F.lit(False)
        for g in rule.guard:
            guard = guard | value.contains(g)
        matched = F.when(guard, matched).otherwise(F.lit(False))
    if rule.shortest:
        matched = F.when(F.octet_length(value) >= rule.shortest, matched).otherwise(F.lit(False))
    return matched


def fires_in(rule: Rule, text: Column) -> Column:
    """``rule_fires`` for a value given as ``searched``."""
    return rule_fires(rule, text["part"] if rule.plain_words_apart else text["whole"])


def rule_score(rule: Rule, value: Column) -> Column:
    """The rule's score, raised by the cue bonus when a cue word stands in the value."""
    base = F.lit(rule.score).cast(SCORE_TYPE)
    if rule.cue_pattern is None:
        return base
    raised = F.lit(rule.score + CUE_BONUS).cast(SCORE_TYPE)
    return F.when(value.rlike(rule.cue_pattern), raised).otherwise(base)


def finding(rule: Rule, text: Column) -> Column:
    """A struct(entity, rule, score) when the rule fires on ``text``, see ``searched``, else null."""
    return F.when(
        fires_in(rule, text),
        F.struct(
            F.lit(rule.entity).alias("entity"),
            F.lit(rule.name).alias("rule"),
            rule_score(rule, text["whole"]).alias("score"),
        ),
    )


def found_by(rules: Sequence[Rule], text: Column, find: Callable[[Rule, Column], Column]) -> Column:
    """What ``find`` gives for each rule on ``text``, nulls left out. Rules that need a digit are not tried where there is none."""
    with_digits = F.array(*[find(r, text) for r in rules if r.has_digit])
    others = F.array(*[find(r, text) for r in rules if not r.has_digit])
    tried = []
    if any(r.has_digit for r in rules):
        tried.append(F.when(text["part"].rlike(f"[{digits}]"), with_digits))  # plain words hold no digit
    if not all(r.has_digit for r in rules):
        tried.append(others)
    return F.array_compact(F.flatten(F.array_compact(F.array(*tried))))


def order_findings(findings: Column) -> Column:
    """Order findings by score descending, then entity, then rule ascending."""
    keyed = F.transform(
        findings,
        lambda f: F.struct(
            (-f["score"]).alias("k"), f["entity"].alias("entity"), f["rule"].alias("rule"),
            f["score"].alias("score"),
        ),
    )
    return F.transform(
        F.sort_array(keyed),
        lambda f: F.struct(
            f["entity"].alias("entity"), f["rule"].alias("rule"), f["score"].alias("score")
        ),
    )


def findings_expr(rules: Sequence[Rule], value: Column) -> Column:
    """All findings of ``rules`` for ``value``, at most one per rule, ordered.

    ``value`` is the scan value: null for values too short to analyse, which
    then get an empty array.
    """
    if not rules:
        return F.array().cast(FINDINGS_TYPE)
    parts = computed_once(searched(value), lambda text: found_by(rules, text, finding)).cast(FINDINGS_TYPE)
    ordered = computed_once(parts, lambda found: F.when(F.size(found) > 1, order_findings(found).cast(FINDINGS_TYPE)).otherwise(found))
    return F.when(value.isNull(), F.array().cast(FINDINGS_TYPE)).otherwise(ordered)


def analyze(cells: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every finding for each non-blank cell, in one projection.

    Returns the cells' key and value with ``findings`` and ``error`` (null: a
    native expression does not fail per value).
    """
    nonblank = spread(drop_blank(cells))
    return nonblank.select(
        *CELL_KEY,
        "value",
        findings_expr(rules, scan_value()).alias("findings"),
        F.lit(None).cast("string").alias("error"),
    )


def distinct_cells(df: DataFrame) -> DataFrame:
    """One row per distinct cell: repeated deliveries of a row, equal in all columns, count once.

    Call on narrow rows (no cell value) so that the shuffle stays small.
    """
    return df.distinct()


def detect(cells: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per distinct cell and firing rule: (key, entity, rule, score).

    Detection runs on every stored cell; the findings, far fewer and without
    the value, are then exploded and de-duplicated.
    """
    # Exploding the expression itself, not a column, keeps detection from running in a filter too.
    found = spread(drop_blank(cells)).select(*CELL_KEY, F.explode(findings_expr(rules, scan_value())).alias("f"))
    return found.select(*CELL_KEY, "f.entity", "f.rule", "f.score").distinct()
