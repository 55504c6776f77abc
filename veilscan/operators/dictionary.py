"""Dictionary detection: names, places and groups from a caller's term table.

A value's words are its maximal letter runs, lower-cased; runs of one to three
consecutive words are looked up in the terms by an equi-join. A Bloom filter over
the terms' first words comes before: a run is only built where a term may start, so
common words that start none never reach the join. The join itself is left to
adaptive execution, which broadcasts the terms when their measured size is under
the broadcast threshold and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilscan.functions.rules import SCORE_TYPE
from veilscan.operators.cells import CELL_KEY, drop_blank, scan_value, spread

DICTIONARY_SCORE = Decimal("0.85")
MAX_WORDS = 3
MAX_FILTER_LONGS = 1 << 18
# Dictionary rules: rule name and the term entity it looks for.
DICTIONARY_RULES = {"person_dict": "PERSON", "location_dict": "LOCATION", "nrp_dict": "NRP"}


def normalized_terms(terms: DataFrame) -> DataFrame:
    """(term, entity): trimmed, lower-cased, inner white space collapsed; entity upper-cased."""
    term = F.lower(F.regexp_replace(F.regexp_replace("term", r"^\s+|\s+$", ""), r"\s+", " "))
    entity = F.upper(F.regexp_replace("entity", r"^\s+|\s+$", ""))
    return terms.select(term.alias("term"), entity.alias("entity")).distinct()


def words_of(value: Column) -> Column:
    """A value's words: maximal letter runs, lower-cased."""
    return F.regexp_extract_all(F.lower(value), F.lit(r"\p{L}+"), 0)


def _filter_bits(word: Column, longs: int) -> tuple[Column, Column]:
    """The two bits that stand for a word in a filter of ``longs`` numbers of 64 bits, a power of two."""
    h = F.xxhash64(word)
    return tuple(x.bitwiseAND(F.lit(longs * 64 - 1)) for x in (h, F.shiftrightunsigned(h, 32)))


def first_word_filter(terms: DataFrame) -> tuple[Column, int]:
    """A Bloom filter over the first words of ``terms``, as an array of numbers, and its length.

    It has 16 bits a term, up to 2 MB; beyond that it lets more words pass, and the join still decides.
    """
    longs = min(MAX_FILTER_LONGS, 1 << max(4, (terms.count() // 4).bit_length()))
    words = terms.select(F.substring_index("term", " ", 1).alias("word"))
    bits = words.select(F.explode(F.array(*_filter_bits(F.col("word"), longs))).alias("bit"))
    one = F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")
    filled = bits.groupBy(F.shiftright("bit", 6).alias("id")).agg(F.bit_or(one).alias("set"))
    dense = terms.sparkSession.range(longs).join(filled, "id", "left").select("id", F.coalesce("set", F.lit(0)).alias("set"))
    return dense.agg(F.sort_array(F.collect_list(F.struct("id", "set")))["set"]).scalar(), longs


def may_start_a_term(word: Column, first_words: tuple[Column, int]) -> Column:
    """False only for words that no term starts with."""
    numbers, longs = first_words
    one, other = (
        F.getbit(F.element_at(numbers, F.shiftright(b, 6).cast("int") + 1), (b % 64).cast("int")) == 1 for b in _filter_bits(word, longs)
    )
    return one & other


def candidate_terms(cells: DataFrame, terms: DataFrame) -> DataFrame:
    """(key, term) for each run of words in a cell that may be one of ``terms``.

    Every word becomes a narrow row with the words after it; runs are joined up only where a term may start.
    """
    words = spread(drop_blank(cells)).select(*CELL_KEY, words_of(scan_value()).alias("words")).where(F.size("words") > 0)
    names = [f"word_{k}" for k in range(1, MAX_WORDS + 1)]
    shifted = [F.slice("words", k, F.size("words")).alias(n) for k, n in enumerate(names, 1)]
    rows = words.select(*CELL_KEY, F.inline(F.arrays_zip(*shifted)).alias(*names))
    near = rows.where(may_start_a_term(F.col(names[0]), first_word_filter(terms)))
    runs = [F.when(F.col(n).isNotNull(), F.concat_ws(" ", *names[:k])) for k, n in enumerate(names, 1)]
    return near.select(*CELL_KEY, F.explode(F.array_compact(F.array(*runs))).alias("term"))


def detect_terms(cells: DataFrame, terms: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """One row per distinct cell and firing dictionary rule: (key, entity, rule, score)."""
    rules = rules or DICTIONARY_RULES
    entity_rule = F.create_map(*[x for r, e in rules.items() for x in (F.lit(e), F.lit(r))])
    lookup = (
        normalized_terms(terms)
        .where(F.col("entity").isin(*rules.values()))
        .select("term", "entity", F.element_at(entity_rule, F.col("entity")).alias("rule"))
    )
    return (
        candidate_terms(cells, lookup).join(lookup, "term")
        .select(*CELL_KEY, "entity", "rule", F.lit(DICTIONARY_SCORE).cast(SCORE_TYPE).alias("score"))
        .distinct()
    )
