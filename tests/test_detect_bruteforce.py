"""Detectors agree with a plain Python scan of every cell, value by value."""

from __future__ import annotations

import regex as re

from tests.test_checks import py_base58, py_luhn, py_mod97
from veilscan import jobs
from veilscan.functions.rules import BUILTIN_RULES, CUE_BONUS
from veilscan.operators.dictionary import DICTIONARY_SCORE

PY_CHECKS = {"luhn": py_luhn, "mod97": py_mod97, "base58": py_base58}


def python_rule_fires(rule, value: str) -> bool:
    pattern = re.compile(rule.pattern, re.ASCII | re.V0)
    for m in pattern.finditer(value):
        if rule.check is None:
            return True
        if PY_CHECKS[rule.check](re.sub(r"[ -]", "", m.group(0))):
            return True
    return False


def python_findings(cells, rules):
    out = set()
    for r in cells:
        v = r.value
        if v is None or len(v) < 2:
            continue
        for rule in rules:
            if rule.guard and not any(g in v for g in rule.guard):
                continue
            if python_rule_fires(rule, v):
                score = rule.score
                if rule.cue and re.search(r"(?i)\b(?:" + "|".join(rule.cue) + r")\b", v, re.ASCII):
                    score += CUE_BONUS
                out.add((r.db, r.table_name, r.column_name, r.row_key, rule.entity, rule.name,
                         round(float(score), 4)))
    return out


def spark_findings(df):
    return {(r.db, r.table_name, r.column_name, r.row_key, r.entity, r.rule, round(float(r.score), 4))
            for r in df.collect()}


def test_pattern_detectors_match_python(spark, odd_dir):
    cells = jobs.drop_blank(spark, odd_dir).collect()
    rules = [r for r in BUILTIN_RULES if r.check in (None, "luhn", "mod97", "base58")]
    from veilscan.operators import detect as D

    got = spark_findings(D.detect(jobs.all_cells(spark, odd_dir), rules))
    want = python_findings(cells, rules)
    assert got == want, (sorted(want - got)[:5], sorted(got - want)[:5])


def test_dictionary_matches_python(spark, odd_dir):
    terms = {}
    for r in jobs.table(spark, odd_dir, "term_dictionary").collect():
        if r.term is None or r.entity is None:
            continue
        term = " ".join(r.term.split()).lower()
        terms.setdefault(term, set()).add(r.entity.strip().upper())
    rule_of = {"LOCATION": "location_dict", "NRP": "nrp_dict"}
    want = set()
    for r in jobs.drop_blank(spark, odd_dir).collect():
        if len(r.value) < 2:
            continue
        words = re.findall(r"\p{L}+", r.value.lower())
        runs = {" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)}
        for run in runs:
            for entity in terms.get(run, ()):
                if entity in rule_of:
                    want.add((r.db, r.table_name, r.column_name, r.row_key, entity, rule_of[entity],
                              round(float(DICTIONARY_SCORE), 4)))
    got = spark_findings(jobs.detect_place_group(spark, odd_dir))
    assert got == want, (sorted(want - got)[:5], sorted(got - want)[:5])


def test_only_runs_that_may_be_terms_are_built(spark):
    from veilscan.operators.dictionary import candidate_terms, detect_terms

    # Made-up terms and texts.
    terms = spark.createDataFrame([("new north port", "LOCATION"), ("ann", "PERSON"), (None, "PERSON")], "term string, entity string")
    texts = ["we like new north port and new things", "nothing to see here " * 500, "ANN", "new", ""]
    cells = spark.createDataFrame([("d", "t", "c", i, t) for i, t in enumerate(texts)], "db string, table_name string, column_name string, row_key long, value string")
    runs = {(r.row_key, r.term) for r in candidate_terms(cells, terms).collect()}
    assert runs == {
        (0, "new"), (0, "new north"), (0, "new north port"), (0, "new things"), (2, "ann"), (3, "new"),
    }
    found = detect_terms(cells, terms).collect()
    assert {(r.row_key, r.entity, r.rule) for r in found} == {(0, "LOCATION", "location_dict"), (2, "PERSON", "person_dict")}
    assert detect_terms(cells, terms.limit(0)).count() == 0
