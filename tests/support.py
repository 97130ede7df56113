"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from itertools import count
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans import equivalent_sql, with_shared_ctes
from shoptrail.schemas import INPUT_TABLES, TableSpec

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}

Rows = Iterable[Mapping[str, Any] | Sequence[Any]]


def get_sample_data_dir(scale: str) -> str:
    """Return the directory of generated shop tables for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def to_arrow(spec: TableSpec, rows: Rows) -> pa.Table:
    """Build an Arrow table from dicts (missing columns become null) or tuples in column order."""
    schema = pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in spec.types.items())
    records = [
        row if isinstance(row, Mapping) else dict(zip(spec.columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, schema: TableSpec | str, rows: Rows) -> DataFrame:
    spec = TableSpec("test", schema) if isinstance(schema, str) else schema
    return spec.conform(spark.createDataFrame(to_arrow(spec, rows)))


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for spec in INPUT_TABLES:
        pq.write_table(
            to_arrow(spec, tables.get(spec.name, [])), data_dir / f"{spec.name}.parquet"
        )
    return str(data_dir)


class LandingZone:
    """An input directory that simulates incremental file arrival for each table."""

    def __init__(self, data_dir: Path) -> None:
        self.path = str(data_dir)
        self._numbers = count()

    def deliver(self, spec: TableSpec, rows: Rows) -> None:
        table_dir = Path(self.path, f"{spec.name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow(spec, rows), table_dir / f"{next(self._numbers)}.parquet"
        )


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            path = Path(data_dir, f"{spec.name}.parquet")
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def run_sql_with_definitions(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement that may reference shared CTEs, such as ``actions`` and ``sessions``, and return its rows."""
    return run_sql(data_dir, with_shared_ctes(statement))[1]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their exact values, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order. Only doubles are compared with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that a result matches the named query's equivalent SQL, and return the row count."""
    columns, expected = run_sql(data_dir, equivalent_sql(query_name))
    assert result_df.columns == columns
    assert_same_rows(map(tuple, result_df.collect()), expected)
    return len(expected)


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9)
    return found == wanted and type(found) is type(wanted)
