"""Reference implementations of the queries in plain SQL for DuckDB.

The statements live in each package's ``sql`` directory and are named after their query. They favour
clarity over performance, and the tests compare the Spark results against them. A statement can
reference the shared common table expressions (CTEs) in ``gamegraph/sql`` by file name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Map each query name to a self-contained SQL statement over views named after the tables."""
    ctes = _read_sql_files("sql/*.sql")
    return {
        name: _with_common_ctes(sql, ctes)
        for name, sql in _read_sql_files("*/sql/*.sql").items()
    }


def _read_sql_files(pattern: str) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_PACKAGE_DIR.glob(pattern))
    }


def _with_common_ctes(statement: str, ctes: dict[str, str]) -> str:
    def find_referenced_ctes(sql: str) -> list[str]:
        return [
            name for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql) if name in ctes
        ]

    dependencies = {}
    pending = find_referenced_ctes(statement)
    while pending:
        name = pending.pop()
        dependencies[name] = find_referenced_ctes(ctes[name])
        pending += dependencies[name]
    if not dependencies:
        return statement
    definitions = [
        f"{name} AS (\n{ctes[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(definitions) + f"\nSELECT * FROM (\n{statement})"
