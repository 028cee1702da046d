"""Test that every query with a reference SQL statement returns the same rows as DuckDB."""

from gamegraph.plain_sql import load_statements
from tests.support import assert_same_rows, run_sql_query, runs


@runs(*load_statements())
def test_query_matches_reference_sql(query, data_dir, result):
    expected = run_sql_query(query, data_dir)
    assert expected, "the tables give this query nothing to do"
    assert_same_rows(result, expected)
