"""Helpers for building small test tables and comparing query results."""

import json
from datetime import datetime, timezone
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gamegraph.cli import build_parser
from gamegraph.plain_sql import load_statements
from gamegraph.schemas import TABLE_SCHEMAS

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_SIDE_TYPE = pa.struct({"username": pa.string(), "result": pa.string()})
_PROFILE_FIELDS = {
    "player_id": pa.int64(),
    **dict.fromkeys(["username", "title", "status", "country"], pa.string()),
    "followers": pa.int64(),
    "is_streamer": pa.bool_(),
    "joined": _TIMESTAMP_TYPE,
    "fetched_at": _TIMESTAMP_TYPE,
}
_LINE_FIELDS = {
    "line_no": pa.int64(),
    "json_line": pa.string(),
    "landed_at": _TIMESTAMP_TYPE,
}
_GAME_FIELDS = {
    "game_seq": pa.int64(),
    **dict.fromkeys(["white", "black"], _SIDE_TYPE),
    **dict.fromkeys(["eco", "pgn"], pa.string()),
    **dict.fromkeys(["ended_at", "landed_at"], _TIMESTAMP_TYPE),
}
_SIGHTING_FIELDS = {
    name: _PROFILE_FIELDS[name] for name in ("player_id", "username", "fetched_at")
}
_TABLE_FIELDS = {
    "games": _GAME_FIELDS,
    "league_games": _GAME_FIELDS,
    "name_sightings": {"sighting_seq": pa.int64(), **_SIGHTING_FIELDS},
    "players": {"profile_seq": pa.int64(), **_PROFILE_FIELDS},
    "profile_updates": {"update_seq": pa.int64(), **_PROFILE_FIELDS},
    "game_lines": _LINE_FIELDS,
    "player_lines": _LINE_FIELDS,
    "payloads": {
        "fetch_id": pa.int64(),
        **dict.fromkeys(["entity", "entity_key", "body"], pa.string()),
        "fetched_at": _TIMESTAMP_TYPE,
    },
}


def runs(*queries, on=("sample_dir", "rough_dir")):
    """Parametrize a test by ``query`` and dataset for the ``result`` and ``data_dir`` fixtures."""
    cases = [(query, dataset) for query in queries for dataset in on]
    return pytest.mark.parametrize(("query", "tables"), cases)


def run_job(spark, *argv):
    """Run a CLI command using the test SparkSession."""
    args = build_parser().parse_args(list(map(str, argv)))
    args.run(spark, args)


def at(iso_string):
    """Parse an ISO date or datetime string as a UTC timestamp."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc)


def game(white, black, white_result="win", black_result="resigned", **extra_fields):
    """Build a row for the games table. White wins by default."""
    return {
        "white": {"username": white, "result": white_result},
        "black": {"username": black, "result": black_result},
        **extra_fields,
    }


def profile(username, player_id=1, **overrides):
    """Build a valid profile record with ``joined`` in epoch seconds."""
    return {
        "player_id": player_id,
        "username": username,
        "status": "basic",
        "country": "https://chess.example/country/US",
        "followers": 3,
        "is_streamer": False,
        "joined": 1_400_000_000,
        **overrides,
    }


def lines(records):
    """Build rows for a JSON Lines table, serializing dicts and leaving other values unchanged."""
    json_lines = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    return [
        {"line_no": line_no, "json_line": line, "landed_at": at("2025-01-05")}
        for line_no, line in enumerate(json_lines, 1)
    ]


def with_game_defaults(games):
    """Fill in a sequence number, a unique PGN and default timestamps where a game lacks them."""
    timestamp = at("2024-01-15")
    return [
        {
            "game_seq": seq,
            "pgn": f'[Link "{seq}"]',
            "ended_at": timestamp,
            "landed_at": timestamp,
            **row,
        }
        for seq, row in enumerate(games, 1)
    ]


def make_df(spark, table, rows):
    """Create a DataFrame from rows using the given table's schema."""
    return spark.createDataFrame(_make_arrow_table(table, rows), TABLE_SCHEMAS[table])


def write_part(data_dir, table, rows, part_name="part"):
    """Atomically add a Parquet part file with the given rows to a table in a data directory."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(table, rows), table_dir / f"_{part_name}")
    (table_dir / f"_{part_name}").rename(table_dir / f"{part_name}.parquet")


def write_tables(data_dir, **rows_by_table):
    """Write all tables to a data directory and return its path. Omitted tables are empty."""
    for table in TABLE_SCHEMAS:
        write_part(data_dir, table, rows_by_table.get(table, []))
    return str(data_dir)


def read_table_rows(data_dir, table):
    """Read a table from a data directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_json_records(directory):
    """Read the JSON records from a directory's part files, in filename order."""
    part_files = sorted(Path(directory).glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def run_sql_query(query_name, data_dir):
    """Run the named query's reference SQL against a data directory and return the rows."""
    return run_sql(load_statements()[query_name], data_dir)


def run_sql(statement, data_dir):
    """Run a statement in DuckDB against a data directory's tables and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table)
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def to_dicts(result):
    """Collect a DataFrame or Arrow table as dicts, normalizing timestamps to UTC."""
    return [
        {k: _to_utc(v) for k, v in row.items()}
        for row in _collect_as_arrow(result).to_pylist()
    ]


def to_tuples(result):
    """Collect a result as tuples, preserving row order."""
    return [tuple(row.values()) for row in to_dicts(result)]


def assert_same_rows(result, expected, tolerance=1e-9):
    """Assert that a result equals the given tuples or dicts, ignoring order but not duplicates."""
    result, expected = _collect_as_arrow(result), list(expected)
    if expected and isinstance(expected[0], dict):
        assert result.column_names == list(expected[0])
        expected = [tuple(map(_to_utc, row.values())) for row in expected]
    actual = to_tuples(result)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row), (actual_row, expected_row)
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("\n+- == Initial Plan ==")[0]


def _collect_as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _make_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(_TABLE_FIELDS[table]))


def _to_utc(value):
    if not isinstance(value, datetime):
        return value
    return (
        value.astimezone(timezone.utc)
        if value.tzinfo
        else value.replace(tzinfo=timezone.utc)
    )


def _sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b and type(a) is type(b)
