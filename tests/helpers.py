"""Comparing Spark results with DuckDB results and plain Python, row for row."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

VIEW_TABLES = (
    "contacts", "tickets", "payments", "catalog_columns", "entity_hits", "entity_lookups",
    "api_replies", "tag_log", "scan_rules", "term_dictionary",
)


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duckdb_rows(sql: str, folder: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in VIEW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
    return Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def assert_same_rows(df, sql: str, folder: str) -> None:
    got = spark_rows(df)
    want = duckdb_rows(sql, folder, df.columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
