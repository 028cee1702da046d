"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from gamegraph.catalog import all_queries
from gamegraph.session import build_session
from tests import rough_data
from tests.support import read_table_rows, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Let all sessions share the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
        # Use a large, fractional-hour UTC offset to expose time zone dependencies.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("gamegraph tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory, which contains a few thousand games."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return a sample data directory with enough games to evaluate models."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    """Return a directory of small tables in which most rows are edge cases."""
    return write_tables(tmp_path_factory.mktemp("rough"), **rough_data.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request, tables):
    """Return the data directory for a test marked with `runs`."""
    return request.getfixturevalue(tables)


@pytest.fixture
def rows(data_dir):
    """Return the rows of the games table in `data_dir`."""
    return read_table_rows(data_dir, "games")


@pytest.fixture
def result(finished_runs, query, tables):
    """Return the query result as an Arrow table for a test marked with `runs`."""
    return finished_runs[query, tables].result()


@pytest.fixture(scope="module")
def run_query(spark):
    """Return a function that runs a query on a data directory. Modules may override this."""
    return lambda query, data_dir: all_queries()[query](spark, data_dir)


@pytest.fixture(scope="module")
def finished_runs(request, run_query):
    """Run the queries for a module's selected tests concurrently, since each uses few cores."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    param_sets = [
        item.callspec.params for item in module_items if "result" in item.fixturenames
    ]
    cases = {
        (params["query"], params["tables"]): params["tables"] for params in param_sets
    }
    data_dirs = {
        case: request.getfixturevalue(tables) for case, tables in cases.items()
    }

    def run_case(case):
        return run_query(case[0], data_dirs[case]).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(run_case, case) for case in cases}


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", returncode=4
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))
