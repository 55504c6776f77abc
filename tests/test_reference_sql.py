"""Jobs give exactly the rows their reference SQL states, on clean and on odd data."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows
from veilscan import jobs
from veilscan import reference_sql as sql
from veilscan.streaming import jobs as stream_jobs

CASES = [
    (jobs.list_tables, sql.CATALOG_TABLES_SQL),
    (jobs.catalog_string_columns, sql.CATALOG_STRING_COLUMNS_SQL),
    (jobs.unsupported_columns, sql.UNSUPPORTED_COLUMNS_SQL),
    (jobs.to_cells, sql.CRM_CELLS_SQL),
    (jobs.drop_blank, sql.NONBLANK_CELLS_SQL),
    (jobs.guard_short, sql.SHORT_VALUES_GUARDED_SQL),
    (jobs.sample_columns, sql.KEYED_SAMPLE_SQL),
    (jobs.sample_sizes, sql.SAMPLE_SIZES_SQL),
    (jobs.column_profile, sql.COLUMN_PROFILE_SQL),
    (jobs.frequent_values, sql.FREQUENT_VALUES_SQL),
    (jobs.read_entities, sql.METADATA_ENTITIES_SQL),
    (jobs.duplicate_entity_names, sql.DUPLICATE_ENTITY_NAMES_SQL),
    (stream_jobs.stream_new_tables, sql.NEW_TABLES_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_dir, job, query):
    assert_same_rows(job(spark, small_dir), query, small_dir)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, query):
    assert_same_rows(job(spark, odd_dir), query, odd_dir)
