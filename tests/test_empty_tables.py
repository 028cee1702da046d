"""Test that every query succeeds and returns no rows when its input tables are empty."""

from gamegraph.catalog import all_queries
from tests.support import runs


@runs(*all_queries(), on=["empty_dir"])
def test_empty_input_returns_empty_result(result):
    assert result.num_rows == 0
    assert result.column_names
