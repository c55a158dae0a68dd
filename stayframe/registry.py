"""Registry of queries that can be run by name on a folder of tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("stayframe.ingest", "stayframe.plans", "stayframe.models")
_QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function of (spark, data_dir) under its own name and return it unchanged."""
    _QUERIES[function.__name__] = function
    return function


def named_queries() -> dict[str, Query]:
    """Import the query modules and return all registered queries, sorted by name."""
    for package in map(importlib.import_module, _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items()))


def get_reference_sql(function: Query) -> str | None:
    """Return the DuckDB SQL that defines a query's expected result, or None if it has no SQL equivalent."""
    sql_path = (
        Path(inspect.getfile(function)).parent / "sql" / f"{function.__name__}.sql"
    )
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
