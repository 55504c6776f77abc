"""Tables to scan: catalog listings, Parquet folders and their string columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NESTED_TYPES = (T.ArrayType, T.MapType, T.StructType)


@dataclass(frozen=True)
class ScanTable:
    """One table of a database to scan, with the column that keys its rows.

    ``key`` names the row-key column; by default the table's first column.
    ``frame`` is None when the table could not be opened, with ``error`` set.
    """

    db: str
    name: str
    frame: DataFrame | None
    key: str | None = None
    error: str | None = None

    @property
    def key_column(self) -> str | None:
        if self.frame is None:
            return None
        return self.key or self.frame.schema.fields[0].name


def quote(name: str) -> str:
    """Quote a column name so that dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def list_catalog_tables(spark: SparkSession, db: str) -> DataFrame:
    """Tables of a catalog namespace, leaving out temporary views."""
    shown = spark.sql(f"SHOW TABLES IN {quote(db)}")
    return shown.where(~F.col("isTemporary")).select(
        F.lit(db).alias("db"), F.col("tableName").alias("table_name")
    )


def list_tables(catalog_columns: DataFrame) -> DataFrame:
    """Tables of a catalog export (one row per column), without temporary views.

    A table is left out when any of its rows is marked temporary. Names keep
    their case. ``n_columns`` counts the table's catalog rows.
    """
    return (
        catalog_columns.groupBy("db", "table_name")
        .agg(
            F.count(F.lit(1)).alias("n_columns"),
            F.max(F.col("is_temporary").cast("int")).alias("_tmp"),
        )
        .where(F.col("_tmp") == 0)
        .drop("_tmp")
    )


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its stored schema, every row as stored."""
    return spark.read.format(fmt).load(path)


def open_tables(
    spark: SparkSession,
    db: str,
    names: Iterable[str],
    root: str | None = None,
    keys: dict[str, str] | None = None,
    fmt: str = "parquet",
) -> list[ScanTable]:
    """Open the tables of one database.

    With ``root`` each table is ``{root}/{name}.{fmt}``; without, it is the
    catalog table ``db.name``. A table that cannot be opened is returned with
    its error instead of failing the scan.
    """
    keys = keys or {}
    out = []
    for name in names:
        try:
            if root is None:
                frame = spark.table(f"{quote(db)}.{quote(name)}")
            else:
                frame = read_table(spark, f"{root.rstrip('/')}/{name}.{fmt}", fmt)
            out.append(ScanTable(db, name, frame, keys.get(name)))
        except Exception as exc:  # an unreadable table becomes a row, not a failure
            out.append(ScanTable(db, name, None, error=str(exc)))
    return out


def is_string_type(dt: T.DataType) -> bool:
    """A column is chosen when its type name contains 'string', in any case."""
    return "string" in dt.simpleString().lower()


def string_column_rows(tables: Sequence[ScanTable]) -> list[tuple]:
    """(db, table, column, ordinal, data_type, scannable) for each chosen column."""
    rows = []
    for t in tables:
        if t.frame is None:
            continue
        for i, f in enumerate(t.frame.schema.fields):
            if is_string_type(f.dataType):
                scannable = not isinstance(f.dataType, NESTED_TYPES)
                rows.append((t.db, t.name, f.name, i, f.dataType.simpleString(), scannable))
    return rows


STRING_COLUMNS_SCHEMA = (
    "db string, table_name string, column_name string, ordinal int, "
    "data_type string, scannable boolean"
)


def string_columns(spark: SparkSession, tables: Sequence[ScanTable]) -> DataFrame:
    """The columns a scan looks at, in schema order, from the tables' schemas.

    Nested types that hold strings (array, map, struct) are listed with
    ``scannable`` false, so that they are reported rather than silently lost.
    """
    return spark.createDataFrame(string_column_rows(tables), STRING_COLUMNS_SCHEMA)


def tables_frame(spark: SparkSession, tables: Sequence[ScanTable]) -> DataFrame:
    """(db, table_name, error) for each table of a scan."""
    return spark.createDataFrame(
        [(t.db, t.name, t.error) for t in tables],
        "db string, table_name string, error string",
    )


def catalog_string_columns(catalog_columns: DataFrame) -> DataFrame:
    """The scan's columns across a whole catalog export, from type names.

    Keeps rows of non-temporary tables whose lower-cased type contains 'string'
    or starts with 'varchar' or 'char'; nested types are not scannable.
    """
    temp_tables = (
        catalog_columns.where(F.col("is_temporary")).select("db", "table_name").distinct()
    )
    chosen = catalog_columns.where(is_chosen_type(F.col("data_type")))
    return chosen.join(temp_tables, ["db", "table_name"], "left_anti").select(
        "db", "table_name", "column_name", "ordinal", "data_type",
        (~is_nested_type(F.col("data_type"))).alias("scannable"),
    )


def is_chosen_type(data_type: Column) -> Column:
    """A catalog type name holding text: contains 'string' or starts with 'varchar' or 'char'."""
    dt = F.lower(data_type)
    return dt.contains("string") | dt.startswith("varchar") | dt.startswith("char")


def is_nested_type(data_type: Column) -> Column:
    """A catalog type name of a nested type: starts with 'array', 'map' or 'struct'."""
    dt = F.lower(data_type)
    return dt.startswith("array") | dt.startswith("map") | dt.startswith("struct")


def unsupported_columns(catalog_columns: DataFrame) -> DataFrame:
    """Per database, the nested string-bearing columns a scan cannot read."""
    return (
        catalog_string_columns(catalog_columns)
        .where(~F.col("scannable"))
        .groupBy("db")
        .agg(
            F.countDistinct("table_name").alias("n_tables"),
            F.count(F.lit(1)).alias("n_columns"),
        )
    )
