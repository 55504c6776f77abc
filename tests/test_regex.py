"""What each built-in rule finds in values written by hand; names, numbers and addresses are made up or public examples."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from veilscan.functions.regex import ASCII_BOUNDARY, holds_digit, keeps_off_plain_words, list_characters, plain_boundaries, without_boundaries
from veilscan.functions.rules import BUILTIN_RULES, user_rules
from veilscan.operators.detect import PLAIN_WORDS, findings_expr, rule_fires, without_plain_words
from veilscan.plans.scan import RULES_SCHEMA

# Values with the rules that fire on them and their scores.
FOUND = {
    "write to ann.lee+x@mail.example now": {"email_address": 1.0},
    "éann@mail.example": {"email_address": 1.0},
    "ann@mail": {},
    "@mail.example": {},
    "4111 1111 1111 1111": {"credit_card": 1.0},
    "4111 1111 1111 1112": {},
    "x4111 1111 1111 1111": {},
    "3782 822463 10005": {"credit_card": 1.0},
    "Dr. Ann Lee": {"person": 0.85},
    "éMr Smith": {"person": 0.85},
    "aMr Smith": {},
    "Prof ann": {},
    "on 2024-01-05T10:30Z": {"date_time": 0.6},
    "5/1/2024é": {"date_time": 0.6},
    "12024-01-05": {},
    "(212) 555-0100": {"phone_number": 0.5},
    "212.555.01001": {},
    "+44 20 7946 0958": {"phone_number": 0.5},
    "host 10.0.0.1.": {"ipv4": 0.6},
    "256.1.1.1": {},
    "fe80::1": {"ipv6": 0.6},
    "FE80:0:0:0:0:0:0:1": {"ipv6": 0.6},
    "12:30:45": {},
    "see https://a.example/x?y": {"url": 0.5},
    "awww.a.example": {},
    "GB82 WEST 1234 5698 7654 32": {"iban_code": 1.0},
    "GB83 WEST 1234 5698 7654 32": {},
    "123-45-6789": {"us_ssn": 0.5},
    "000-45-6789": {},
    "666-45-6789": {},
    "123-00-6789": {},
    "123-45-0000": {},
    "1123-45-6789": {},
    "912-70-1234": {"us_itin": 0.5},
    "912-66-1234": {},
    "Passport C12345678": {"us_passport": 0.4, "us_driver_license": 0.05},
    "driving licence D123456": {"us_driver_license": 0.4},
    "drivers D123456": {"us_driver_license": 0.05},
    "account 12345678": {"us_bank_number": 0.4},
    "12345678_": {},
    "NHS 9434765919": {"uk_nhs": 0.65, "us_bank_number": 0.05},
    "NHS 9434765918": {"us_bank_number": 0.05},
    "AB1234563": {"medical_license": 0.6},
    "AB1234564": {},
    "1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa": {"crypto": 1.0},
    "1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNb": {},
}


def test_rules_on_values_written_by_hand(spark):
    values = spark.createDataFrame([(v,) for v in FOUND], "value string")
    found = values.select("value", findings_expr(BUILTIN_RULES, values.value).alias("f")).collect()
    assert {r.value: {f.rule: float(f.score) for f in r.f} for r in found} == FOUND
    assert {rule for rules in FOUND.values() for rule in rules} == {r.name for r in BUILTIN_RULES}


def test_findings_are_ordered(spark):
    """By score from high to low, then by entity, then by rule."""
    value = "AB1234563 10.0.0.1 fe80::1 ann@mail.example 123-45-6789 www.a.example 4111 1111 1111 1111"
    row = spark.createDataFrame([(value,)], "value string").select(findings_expr(BUILTIN_RULES, F.col("value")).alias("f")).first()
    assert [f.rule for f in row.f] == ["credit_card", "email_address", "ipv4", "ipv6", "medical_license", "url", "us_ssn"]


def test_user_boundaries_are_ascii():
    assert plain_boundaries(r"\b\d{3}\b") == ASCII_BOUNDARY + r"\d{3}" + ASCII_BOUNDARY
    assert plain_boundaries(r"[\b]\\b") == r"[\b]\\b"


def test_rules_find_the_same_without_plain_words(spark):
    """Made-up texts: values with and without findings, in every order of two, between plain words and odd white space."""
    glue = [" ", "  ", " and then ", " é, ü ", " ( ", " - ", " _ ", "\n", " x\ty ", " + ", " a"]
    texts = [f"so {a}{g}{b} it is" for i, a in enumerate(FOUND) for b in FOUND for g in (glue[(i + len(b)) % len(glue)], " some plain words ")]
    values = spark.createDataFrame([(t,) for t in texts], "value string").repartition(8)
    part = without_plain_words(F.col("value"))
    differ = [F.count_if(rule_fires(r, F.col("value")) != rule_fires(r, F.col("part"))).alias(r.name) for r in BUILTIN_RULES]
    assert set(values.withColumn("part", part).agg(*differ).first()) == {0}


def test_plain_words_are_left_out_before_built_in_rules_search(spark):
    text = "call " + "many plain words " * 1000 + "10.0.0.1"
    row = spark.createDataFrame([(text,)], "value string").select(without_plain_words(F.col("value"))).first()
    assert row[0] == "call\n10.0.0.1" and PLAIN_WORDS.startswith(" ")


def test_cheaper_forms_of_user_patterns():
    assert without_boundaries(r"\bLY\d{8}\b") == r"LY\d{8}"
    for kept in (r"LY\d{8}", r"(?!\bx)y", r"(?:\b\w+\b ?)+x", r"a++\b", r"\b?x"):
        assert without_boundaries(kept) is None
    assert list_characters(r"[a-c1]x[^0-2]\[a-c][a-c&&b][_a-c]") == r"[abc1]x[^012]\[a-c][a-c&&b][_a-c]"


def test_only_patterns_that_cannot_match_without_a_digit_are_skipped_where_there_is_none():
    sure = [r"EMP-\d{6}", r"\bLY\d{8}\b", r"(?i)\b[a-z]{2}-\d{4}", r"TX/\d+", r"(a)\d"]
    unsure = [
        r"a|\d", r"a\d?", r"a\d*", r"a\d{0,2}", r"a(\d)?", r"(?:a(b)\d)?", r"(?!\d)a", r"[\d]a", r"[a[b]\d]", r"[]\d]",
        r"(?U)\d", r"(?x)a#\d", r"\Q\d\E", r"\\d", r"[0-9a-f]{16}",
    ]
    assert [p for p in sure if not holds_digit(p)] == []
    assert [p for p in unsure if holds_digit(p)] == []


def test_user_rules_leave_out_plain_words_where_no_match_can_hold_them(spark):
    """Made-up rules and texts: each rule's match between plain words, capitals and odd white space."""
    apart = {
        r"EMP-\d{6}": "EMP-123456", r"\bLY\d{8}\b": "LY12345678", r"LY \d{4} \d{4}": "LY 1234 5678", r"TX/\d+": "TX/7",
        r"(?i)\b[a-z]{2}-\d{4}-[a-z]{2}\b": "ab-1234-cd", r"[a-z]+\d": "word1", r"\d\.[a-z]*": "1.x",
    }
    whole = [
        r"\b[0-9a-f]{16}\b", r"a \d", r"\d ", r"LY +\d", r"(?i)LY \d", r"\d.", r"\d|a", r"\d\s", r"[^a]\d", r"\d? x", r"\d{0,3}",
        r"A?", r"\Qa b\E\d", r"\d$", r"(?=x)\d", r"A  \d", "\\d\n",
    ]
    assert [p for p in apart if not keeps_off_plain_words(p)] == []
    assert [p for p in whole if keeps_off_plain_words(p)] == []
    rows = [(i, "X", f"r{i}", p, Decimal("0.5"), True) for i, p in enumerate(apart)]
    rules = user_rules(spark.createDataFrame(rows, RULES_SCHEMA))
    assert all(r.plain_words_apart for r in rules)
    glue = ["", " ", "  ", " and then ", " é, ü ", " - ", "\n", "\t", " a", "b "]
    texts = [f"so it{g}{m}{h}is here" for m in apart.values() for g in glue for h in glue]
    values = spark.createDataFrame([(t,) for t in texts], "value string").withColumn("part", without_plain_words(F.col("value")))
    fired = values.agg(
        *[F.count_if(rule_fires(r, F.col("value")) != rule_fires(r, F.col("part"))) for r in rules],
        *[F.count_if(rule_fires(r, F.col("part"))) > 0 for r in rules],
    ).first()
    assert set(fired[: len(rules)]) == {0} and all(fired[len(rules):])


def test_the_shortest_match_of_a_rule_is_long_enough_to_be_searched(spark):
    """For each rule that states a length; the numbers are made up."""
    shortest = {"credit_card": "4111111111111", "iban_code": "GB8212345698", "crypto": "1" + "A" * 25}
    rules = {r.name: r for r in BUILTIN_RULES if r.shortest}
    assert {name: r.shortest for name, r in rules.items()} == {name: len(v) for name, v in shortest.items()}
    one = spark.range(1)
    for name, value in shortest.items():
        pattern = rules[name].pattern
        assert one.select(F.lit(value).rlike(pattern), F.lit(value[:-1]).rlike(pattern)).first() == (True, False)
