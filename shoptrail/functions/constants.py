"""Literal columns and DataFrames for job parameters, built on the JVM without starting Python workers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are interpreted as UTC rather than local time."""
    return F.lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Return an array literal that keeps its element type when empty. Dictionaries become structs."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as the steps of a task's page flow."""
    return spark.range(1, numPartitions=1).select(
        F.inline(array_literal(rows, f"struct<{ddl}>"))
    )
