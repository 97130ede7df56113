"""Type conversion, date filtering and export of the action log."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.kinds import has_valid_time
from shoptrail.functions.text import (
    ID_PATTERN,
    matches,
    parse_day,
    parse_id_list,
    parse_time,
)
from shoptrail.schemas import ACTION_LOG, ID_LIST_COLUMNS

DETAIL_COLUMNS = [
    name for name in ACTION_LOG.columns if name not in ("date", "city_id")
]

# Null marker in collector files, which are unquoted TSV with one action per line.
NULL_FIELD = "\\N"


def normalize_actions(log: DataFrame) -> DataFrame:
    """Parse the log's dates, timestamps and id lists, preserving all rows and any extra columns.

    Malformed dates and timestamps and empty keywords become null; lists without an id become empty arrays.
    """
    return log.withColumns(
        {
            "date": parse_day(F.col("date")),
            "action_time": parse_time(F.col("action_time")),
            "search_keyword": F.when(
                F.col("search_keyword") != "", F.col("search_keyword")
            ),
            **{name: parse_id_list(F.col(name)) for name in ID_LIST_COLUMNS},
        }
    )


def filter_valid_times(actions: DataFrame) -> DataFrame:
    """Return the actions that have a valid timestamp.

    Spark inlines a column's parsing expression into every filter on it, but not across a generator. The ``explode``
    ensures the timestamp is parsed once, which halves the scan cost. Filters on other columns are still pushed down.
    """
    return actions.withColumn("action_time", F.explode(F.array("action_time"))).filter(
        has_valid_time()
    )


def date_between(start: date | None, end: date | None) -> Column:
    """Build an inclusive range predicate on ``date``. A bound of None leaves that side unbounded.

    Bounds are ISO strings, which sort chronologically, so the predicate works on both the raw log and
    typed actions, and prunes partitions and row groups in both.
    """
    in_range = F.col("date").isNotNull()
    if start is not None:
        in_range &= F.col("date") >= start.isoformat()
    if end is not None:
        in_range &= F.col("date") <= end.isoformat()
    return in_range


def has_valid_date() -> Column:
    """Check whether a log row's ``date`` string is a valid date."""
    return parse_day(F.col("date")).isNotNull()


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse raw collector lines, adding a ``status`` and the action log columns.

    The status is the first validation failure (``field_count``, ``bad_date`` or ``bad_number``), or ``loaded``.
    Log columns are null for invalid lines. String fields are left unchanged, including malformed timestamps.
    """
    id_or_null = f"(?:{ID_PATTERN}|{re.escape(NULL_FIELD)})"
    field_patterns = (
        id_or_null if dtype == "bigint" else r"[^\t]*+"
        for dtype in ACTION_LOG.types.values()
    )
    status = (
        F.when(F.size("_fields") != len(ACTION_LOG.columns), "field_count")
        .when(parse_day(F.get("_fields", 0)).isNull(), "bad_date")
        .when(~matches(F.col("line_text"), r"\t".join(field_patterns)), "bad_number")
        .otherwise("loaded")
    )
    values = F.transform("_fields", lambda field: F.when(field != NULL_FIELD, field))
    return (
        lines.withColumn("_fields", F.split("line_text", "\t"))
        .withColumn("status", status)
        .withColumn("_fields", F.when(F.col("status") == "loaded", values))
        .withColumns(
            {
                name: F.get("_fields", i).cast(dtype)
                for i, (name, dtype) in enumerate(ACTION_LOG.types.items())
            }
        )
        .drop("_fields")
    )
