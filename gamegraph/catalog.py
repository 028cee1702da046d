"""Registry of the queries that run on a data directory, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = ("reports", "crawl", "store", "analytics", "graph", "streaming", "models")


def discover_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in a package's ``queries``. Each takes ``(spark, data_dir)``."""
    module = importlib.import_module(f"gamegraph.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in discover_queries(package).items()
    }
