"""DuckDB SQL stating what the ready-made jobs return, used to test them.

Each constant runs over views named after the folder's tables (contacts,
tickets, payments, catalog_columns, entity_hits) and gives the same rows as
the job of the same purpose in ``veilscan.jobs``. They are tests of the
Spark jobs, not another way to run them.
"""

from __future__ import annotations

# The scanned tables of database crm: key column, then the top-level string
# columns in schema order (nested columns give no cells).
CRM_STRING_COLUMNS = {
    "contacts": ("contact_id", [
        "full_name", "email", "phone", "national_id", "ssn", "birth_date", "street", "city",
        "country_code", "note", "legacy_ref",
    ]),
    "tickets": ("ticket_id", ["channel", "subject", "body", "agent_name"]),
    "payments": ("payment_id", [
        "card_number", "card_holder", "iban", "currency", "client_ip", "device_id", "wallet", "memo",
    ]),
}


def _crm_cells() -> str:
    parts = [
        f"SELECT 'crm' AS db, '{t}' AS table_name, '{c}' AS column_name, "
        f"CAST({key} AS BIGINT) AS row_key, CAST(\"{c}\" AS VARCHAR) AS value FROM {t}"
        for t, (key, cols) in CRM_STRING_COLUMNS.items()
        for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


def _crm_columns() -> str:
    rows = ", ".join(
        f"('crm', '{t}', '{c}')" for t, (_, cols) in CRM_STRING_COLUMNS.items() for c in cols
    )
    return f"SELECT * FROM (VALUES {rows}) AS v(db, table_name, column_name)"


CRM_CELLS_SQL = _crm_cells()

NONBLANK_CELLS_SQL = f"""
SELECT * FROM ({CRM_CELLS_SQL}) AS cells WHERE value IS NOT NULL AND value <> ''
"""

SHORT_VALUES_GUARDED_SQL = f"""
SELECT *, CASE WHEN length(value) >= 2 THEN value END AS scan_value
FROM ({NONBLANK_CELLS_SQL}) AS cells
"""

KEYED_SAMPLE_SQL = f"""
SELECT db, table_name, column_name, row_key, value, CAST(pos AS INTEGER) AS pos FROM (
  SELECT *, row_number() OVER (
    PARTITION BY db, table_name, column_name ORDER BY row_key, value) AS pos
  FROM ({NONBLANK_CELLS_SQL}) AS cells
) WHERE pos <= 1000
"""

SAMPLE_SIZES_SQL = f"""
SELECT c.db, c.table_name, c.column_name,
       CAST(least(coalesce(n.n, 0), 1000) AS BIGINT) AS n_sampled
FROM ({_crm_columns()}) AS c
LEFT JOIN (
  SELECT db, table_name, column_name, count(*) AS n FROM ({NONBLANK_CELLS_SQL}) AS cells
  GROUP BY ALL
) AS n USING (db, table_name, column_name)
"""

COLUMN_PROFILE_SQL = f"""
SELECT c.db, c.table_name, c.column_name,
  CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_null,
  CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS n_empty,
  CAST(count(*) FILTER (WHERE value <> '' AND regexp_full_match(value, '\\s+')) AS BIGINT) AS n_whitespace,
  CAST(count(DISTINCT CASE WHEN value <> '' THEN value END) AS BIGINT) AS n_distinct,
  CAST(max(length(value)) AS INTEGER) AS max_length
FROM ({CRM_CELLS_SQL}) AS c
GROUP BY ALL
"""

FREQUENT_VALUES_SQL = f"""
SELECT db, table_name, column_name, CAST(rank AS INTEGER) AS rank, value, n FROM (
  SELECT *, row_number() OVER (
    PARTITION BY db, table_name, column_name ORDER BY n DESC, value) AS rank
  FROM (
    SELECT db, table_name, column_name, value, CAST(count(*) AS BIGINT) AS n
    FROM ({NONBLANK_CELLS_SQL}) AS cells GROUP BY ALL
  )
) WHERE rank <= 5
"""

CATALOG_TABLES_SQL = """
SELECT db, table_name, CAST(count(*) AS BIGINT) AS n_columns
FROM catalog_columns
GROUP BY db, table_name
HAVING NOT bool_or(is_temporary)
"""

CATALOG_STRING_COLUMNS_SQL = """
SELECT db, table_name, column_name, CAST(ordinal AS INTEGER) AS ordinal, data_type,
  NOT (lower(data_type) LIKE 'array%' OR lower(data_type) LIKE 'map%'
       OR lower(data_type) LIKE 'struct%') AS scannable
FROM catalog_columns
WHERE (lower(data_type) LIKE '%string%' OR lower(data_type) LIKE 'varchar%'
       OR lower(data_type) LIKE 'char%')
  AND (db, table_name) NOT IN (
    SELECT db, table_name FROM catalog_columns WHERE is_temporary)
"""

UNSUPPORTED_COLUMNS_SQL = f"""
SELECT db, CAST(count(DISTINCT table_name) AS BIGINT) AS n_tables,
       CAST(count(*) AS BIGINT) AS n_columns
FROM ({CATALOG_STRING_COLUMNS_SQL}) AS c
WHERE NOT scannable
GROUP BY db
"""

METADATA_ENTITIES_SQL = """
SELECT hit_id, type_name, query, hit_rank, guid, name,
  CASE WHEN name IS NULL THEN NULL
       WHEN strpos(name, '@') > 0 THEN substr(name, 1, strpos(name, '@') - 1)
       ELSE name END AS name_key,
  coalesce(list_filter(list_transform(classifications, lambda c: c.typeName), lambda x: x IS NOT NULL),
           []::VARCHAR[]) AS tags
FROM (
  SELECT *, coalesce(nullif(attr_qualified_name, ''), nullif(qualified_name, ''),
                     nullif(display_text, '')) AS name
  FROM entity_hits
)
"""

DUPLICATE_ENTITY_NAMES_SQL = f"""
SELECT type_name, name, CAST(count(DISTINCT guid) AS BIGINT) AS n_guids,
       list_sort(list(DISTINCT guid)) AS guids
FROM ({METADATA_ENTITIES_SQL}) AS e
WHERE name IS NOT NULL AND guid IS NOT NULL AND guid NOT IN ('', '-1')
GROUP BY type_name, name
HAVING count(DISTINCT guid) >= 2
"""

NEW_TABLES_SQL = """
SELECT db, table_name, min(created_at) AS first_seen,
  CAST(count(*) AS BIGINT) AS n_columns,
  CAST(count(*) FILTER (WHERE (lower(data_type) LIKE '%string%' OR lower(data_type) LIKE 'varchar%'
       OR lower(data_type) LIKE 'char%') AND NOT (lower(data_type) LIKE 'array%'
       OR lower(data_type) LIKE 'map%' OR lower(data_type) LIKE 'struct%')) AS BIGINT) AS n_scannable,
  CAST(count(*) FILTER (WHERE lower(data_type) LIKE '%string%' AND (lower(data_type) LIKE 'array%'
       OR lower(data_type) LIKE 'map%' OR lower(data_type) LIKE 'struct%')) AS BIGINT) AS n_nested
FROM catalog_columns
GROUP BY db, table_name
HAVING NOT bool_or(is_temporary)
"""
