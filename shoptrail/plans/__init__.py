"""Predefined queries. Each takes a Spark session and a directory containing ``<table>.parquet``.

A query passes the tables to an operator, job, stream or model with standard parameters and returns the result.
Queries that persist tables write them to a new directory under ``spark.checkpoint.dir`` and return the data read
back. Where a result can be specified exactly, ``sql/<query>.sql`` is an independent DuckDB reference implementation.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from shoptrail.plans import (
    ads,
    browsing,
    cohorts,
    estimates,
    live,
    loading,
    predictions,
    reports,
    shoppers,
)

_QUERY_MODULES = (
    ads,
    browsing,
    cohorts,
    estimates,
    live,
    loading,
    predictions,
    reports,
    shoppers,
)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql(query_name: str) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has none. The SQL expects views named after the tables."""
    sql_file = files(__name__) / "sql" / f"{query_name}.sql"
    return (
        with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as ``actions``, ``sessions`` and ``cohorts``, to a DuckDB statement."""
    ctes = (files(__name__) / "sql" / "shared_definitions.sql").read_text(
        encoding="utf-8"
    )
    return f"{ctes}SELECT * FROM (\n{statement})"
