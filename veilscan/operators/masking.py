"""Copies of scanned tables in which personal data is replaced: by its type, or only that of some people."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilscan.functions.checks import CHECKS
from veilscan.functions.regex import list_characters
from veilscan.functions.rules import DEFAULT_IGNORED, DEFAULT_THRESHOLD, Rule
from veilscan.operators.cells import CELL_KEY, MIN_LENGTH, row_key, spread
from veilscan.operators.detect import fires_in, found_by, rule_score, searched
from veilscan.sources.tables import NESTED_TYPES, ScanTable, is_string_type, quote


def matches_of(value: Column, pattern: str) -> tuple[Column, Column]:
    """The texts a pattern matches, left to right, and the texts before, between and after them."""
    return F.regexp_extract_all(value, F.lit(pattern), 0), F.split(value, pattern, -1)


def _rule_matches(rule: Rule, text: Column, least: Decimal) -> Column:
    """Where a rule matches, as sizes of matches and of the gaps around them; null when it does not count."""
    value = text["whole"]
    found, gaps = matches_of(value, list_characters(rule.pattern))
    passed = F.transform(found, lambda m: F.lit(True))
    if rule.check is not None:
        passed = F.transform(F.transform(found, lambda m: F.regexp_replace(m, "[ -]", "")), CHECKS[rule.check])
    score = rule_score(rule, value)
    return F.when(
        fires_in(rule, text) & (score >= F.lit(least)),
        F.struct(
            F.lit(rule.entity).alias("entity"), score.cast("double").alias("score"), F.transform(gaps, F.length).alias("gaps"),
            F.transform(found, F.length).alias("sizes"), passed.alias("passed"),
        ),
    )


def _replace_stretches():
    """A function that puts the entity of each stretch of overlapping matches in its place."""

    def new_value(value: str | None, found: Sequence[dict]) -> tuple[str | None, int]:
        spans = []
        for rule in found:
            gaps, end = list(rule["gaps"]), 0
            if len(gaps) == len(rule["sizes"]):  # nothing stands before an empty match at the start
                gaps.insert(0, 0)
            for gap, size, passed in zip(gaps, rule["sizes"], rule["passed"], strict=False):
                start, end = end + gap, end + gap + size
                if size and passed:
                    spans.append((start, end, (-rule["score"], rule["entity"])))
        stretches = []
        for start, end, best in sorted(spans):
            if stretches and start < stretches[-1][1]:
                first, last, top = stretches.pop()
                start, end, best = first, max(last, end), min(top, best)
            stretches.append((start, end, best))
        parts, at = [], 0
        for start, end, (_, entity) in stretches:
            parts += [value[at:start], f"<{entity}>"]
            at = end
        return value and "".join([*parts, value[at:]]), len(stretches)

    @F.arrow_udf("masked array<string>, n_masked array<int>")
    def replace(values: pa.Array, found: pa.Array) -> pa.Array:
        masked, counts = [], []
        for row, places in zip(values.to_pylist(), found.to_pylist(), strict=True):
            new = [new_value(v, p) for v, p in zip(row or [], places or [], strict=True)]
            masked.append([v for v, _ in new])
            counts.append([n for _, n in new])
        return pa.StructArray.from_arrays([pa.array(masked, pa.list_(pa.string())), pa.array(counts, pa.list_(pa.int32()))], ["masked", "n_masked"])

    return replace


def mask_table(
    table: ScanTable, rules: Sequence[Rule], min_score: Decimal = DEFAULT_THRESHOLD, ignored: Sequence[str] = DEFAULT_IGNORED
) -> DataFrame:
    """The table with each string column as struct(masked, n_masked); other columns stay as they are.

    Rules match in the JVM; only the places they matched, and values that have any, go to Python to be joined
    into stretches. Matches that share a character, directly or through others, are one stretch and get the
    entity of the highest score, ties to the first in ascending order.
    """
    frame, counted = table.frame, [r for r in rules if r.entity not in ignored]
    names = [f.name for f in frame.schema.fields if is_string_type(f.dataType) and not isinstance(f.dataType, NESTED_TYPES)]
    if not names:
        return frame
    # One expression for all columns: the rules are planned once, however wide the table is.
    values = F.array(*[F.col(quote(n)).cast("string") for n in names])
    texts = F.transform(values, lambda v: searched(F.when(F.length(v) >= MIN_LENGTH, v)))
    found = F.transform(texts, lambda text: found_by(counted, text, lambda rule, text: _rule_matches(rule, text, min_score)))
    matched = spread(frame).withColumn("_found", found)
    any_ = F.exists("_found", lambda f: F.size(f) > 0)
    new = matched.withColumn("_new", _replace_stretches()(F.when(any_, values), F.when(any_, F.col("_found"))))

    def masked(i: int, name: str) -> Column:
        changed = F.struct(F.col("_new.masked")[i].alias("masked"), F.col("_new.n_masked")[i].alias("n_masked"))
        as_it_was = F.struct(F.col(quote(name)).cast("string").alias("masked"), F.lit(0).alias("n_masked"))
        return F.when(F.size("_new.masked") > 0, changed).otherwise(as_it_was).alias(name)

    slots = {n: i for i, n in enumerate(names)}
    return new.select([masked(slots[n], n) if n in slots else F.col(quote(n)) for n in frame.columns])


def masked_copy(table: ScanTable, masked: DataFrame) -> DataFrame:
    """A masked table in the schema of the original."""
    nested = {n for n, t in masked.dtypes if t == "struct<masked:string,n_masked:int>"}
    return masked.select([
        F.col(quote(f.name)).getField("masked").cast(f.dataType).alias(f.name) if f.name in nested and is_string_type(f.dataType) else F.col(quote(f.name))
        for f in table.frame.schema.fields
    ])


def masked_cells(table: ScanTable, masked: DataFrame) -> DataFrame:
    """Each distinct non-blank cell of a masked table: its key, the new value and the number of stretches replaced."""
    names = [n for n, t in masked.dtypes if t == "struct<masked:string,n_masked:int>"]
    cells = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(quote(n)).alias("m")) for n in names])
    rows = masked.select(row_key(masked, table.key_column).alias("row_key"), F.inline(cells))
    return rows.where("m.masked != ''").select(
        F.lit(table.db).alias("db"), F.lit(table.name).alias("table_name"), "column_name", "row_key", "m.masked", "m.n_masked"
    ).select(*CELL_KEY, "masked", "n_masked").distinct()


def change_strings(value: Column, data_type: T.DataType, change: Callable[[Column], Column]) -> Column:
    """``value`` with ``change`` applied to every string in it, inside arrays, maps' values and structs too."""
    if isinstance(data_type, (T.StringType, T.CharType, T.VarcharType)):
        return change(value)
    if isinstance(data_type, T.ArrayType) and is_string_type(data_type.elementType):
        return F.transform(value, lambda x: change_strings(x, data_type.elementType, change))
    if isinstance(data_type, T.MapType) and is_string_type(data_type.valueType):
        return F.transform_values(value, lambda _, x: change_strings(x, data_type.valueType, change))
    if isinstance(data_type, T.StructType):
        fields = [change_strings(value.getField(f.name), f.dataType, change).alias(f.name) for f in data_type.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value
