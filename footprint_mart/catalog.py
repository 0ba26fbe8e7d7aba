"""Registry of named queries and their reference SQL. Each query takes a session and a data path.

Queries that can be expressed in SQL have a simple DuckDB reference implementation at
``sql/<name>.sql`` in their package. The tests compare each query's output with its reference SQL.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "operators",
    "sources",
    "quality",
    "reports",
    "models",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"footprint_mart.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_sql_file(package: str, name: str) -> Traversable:
    return resources.files(f"footprint_mart.{package}") / "sql" / f"{name}.sql"


def _resolve_includes(sql: str) -> str:
    """Recursively replace each ``-- include <package>/<name>`` line with that file's contents."""

    def expand_include(match: re.Match) -> str:
        return _resolve_includes(_get_sql_file(*match.groups()).read_text("utf-8"))

    return re.sub(r"-- include (\w+)/(\w+)\n", expand_include, sql)


def build_sql(statement: str) -> str:
    """Prepend ``operators/sql/shared_steps.sql`` to a statement and resolve its includes."""
    return _resolve_includes(
        f"-- include operators/shared_steps\nSELECT * FROM (\n{statement})"
    )


def get_expected_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, if any. It reads views named after tables."""
    sql_file = _get_sql_file(query.__module__.split(".")[1], query.__name__)
    return build_sql(sql_file.read_text("utf-8")) if sql_file.is_file() else None
