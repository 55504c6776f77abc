"""Strings inside array, map and struct columns, one path for each place that holds them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilscan.functions.rules import Rule
from veilscan.operators.cells import COLUMN_KEY, union_cells
from veilscan.operators.labels import classify_values
from veilscan.operators.verdicts import column_verdicts
from veilscan.sources.tables import NESTED_TYPES, ScanTable, quote

Leaf = tuple[str, Callable[[Column], Column]]


def strings_of_each(items: Callable[[Column], Column], strings: Callable[[Column], Column]) -> Callable[[Column], Column]:
    """All strings of all ``items``; one item without any would make the whole flattened array null."""
    return lambda c: F.flatten(F.transform(items(c), lambda x: F.coalesce(strings(x), F.array().cast("array<string>"))))


def strings_of_field(name: str, strings: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda c: strings(c.getField(name))


def string_leaves(data_type: T.DataType, path: str) -> Iterator[Leaf]:
    """Each path to strings in a value of ``data_type``, and how to get them from it as an array.

    Paths read ``tags[]`` for elements of an array, ``prefs.channel`` for a field, ``m{key}`` and
    ``m{value}`` for the two sides of a map.
    """
    sides = {}
    if isinstance(data_type, (T.StringType, T.CharType, T.VarcharType)):
        yield path, lambda c: F.array(c.cast("string"))
    elif isinstance(data_type, T.StructType):
        for f in data_type.fields:
            for leaf_path, strings in string_leaves(f.dataType, f"{path}.{f.name}"):
                yield leaf_path, strings_of_field(f.name, strings)
    elif isinstance(data_type, T.ArrayType):
        sides = {"[]": (lambda c: c, data_type.elementType)}
    elif isinstance(data_type, T.MapType):
        sides = {"{key}": (F.map_keys, data_type.keyType), "{value}": (F.map_values, data_type.valueType)}
    for suffix, (items, element) in sides.items():
        for leaf_path, strings in string_leaves(element, path + suffix):
            yield leaf_path, strings_of_each(items, strings)


def nested_leaves(table: ScanTable) -> list[tuple[str, Column]]:
    """(path, array of its strings) for every path inside the table's nested columns."""
    fields = [] if table.frame is None else [f for f in table.frame.schema.fields if isinstance(f.dataType, NESTED_TYPES)]
    return [(path, strings(F.col(quote(f.name)))) for f in fields for path, strings in string_leaves(f.dataType, f.name)]


def at_path(path: str) -> Callable[[Column], Column]:
    return lambda value: F.struct(F.lit(path).alias("column_name"), value.alias("value"))


def nested_cells(table: ScanTable) -> DataFrame | None:
    """Every string inside the table's nested columns as a cell whose column_name is its path.

    All paths are read in one pass and without a shuffle. Strings of one row share its null row_key:
    nested values are counted, not sampled by key.
    """
    leaves = nested_leaves(table)
    if not leaves:
        return None
    found = [F.transform(strings, at_path(path)) for path, strings in leaves]
    empty = F.array().cast("array<struct<column_name:string,value:string>>")
    rows = table.frame.select(F.inline(F.concat(*[F.coalesce(x, empty) for x in found])))
    return rows.select(
        F.lit(table.db).alias("db"), F.lit(table.name).alias("table_name"), "column_name", F.lit(None).cast("bigint").alias("row_key"), "value"
    )


def scan_nested_columns(spark: SparkSession, tables: Sequence[ScanTable], rules: Sequence[Rule]) -> DataFrame:
    """A verdict for every path inside nested columns, from all of its non-blank strings.

    ``status`` is SKIPPED without values, DETECTED if any value holds personal data, else CLEAN.
    Paths without values, and all paths of empty tables, have a row too.
    """
    paths = [(t.db, t.name, path, True) for t in tables for path, _ in nested_leaves(t)]
    columns = spark.createDataFrame(paths, "db string, table_name string, column_name string, scannable boolean")
    labelled = classify_values(union_cells(spark, [nested_cells(t) for t in tables]), rules)
    return column_verdicts(columns, labelled).select(
        *COLUMN_KEY[:2], F.col("column_name").alias("path"), "status", "entity", "n_hits", F.col("n_sampled").alias("n_values")
    )
