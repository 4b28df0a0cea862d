"""Check that every query with a companion SQL file returns the same rows as DuckDB."""

import pytest

from roadzones.catalog import discover_queries
from tests.support.compare import assert_rows_equal
from tests.support.sql import SQL_FILES, run_sql_query


@pytest.mark.parametrize("name", SQL_FILES)
def test_query_matches_reference_sql(name, run, data_dir):
    actual = run(discover_queries()[name])
    expected = run_sql_query(name, data_dir)
    assert list(actual[0]) == list(expected[0])
    assert_rows_equal(actual, expected, tolerance=1e-6)
