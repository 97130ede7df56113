"""Strict parsers for the date, timestamp and id strings that the collectors write. Malformed values parse to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats. Spark's casts are far more permissive, so they only validate date and time values after a match.
# These patterns run on every log row, and are twice as fast without groups and counted quantifiers.
DAY_PATTERN = r"\d\d\d\d-\d\d-\d\d"
CLOCK_PATTERN = r"\d\d?+:\d\d:\d\d"
ID_PATTERN = r" *+([0-9]{1,18}+) *+"

# Date and timestamp formats used in result tables.
DAY_FORMAT = "yyyy-MM-dd"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. A trailing newline is not ignored."""
    return text.rlike(rf"\A{pattern}\z")


def parse_day(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` as a date, accepting only valid dates in the years 1900 to 2999."""
    return F.when(
        matches(text, DAY_PATTERN) & _has_accepted_year(text), text.try_cast("date")
    )


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd H:mm:ss`` as a timestamp. Zero-padding the hour is optional."""
    well_formed = matches(text, f"{DAY_PATTERN} {CLOCK_PATTERN}") & _has_accepted_year(
        text
    )
    return F.when(well_formed, text.try_cast("timestamp"))


def _has_accepted_year(text: Column) -> Column:
    return (text >= "1900") & (text < "3000")


def parse_id(text: Column) -> Column:
    """Parse 1 to 18 digits as a bigint, ignoring surrounding spaces."""
    return F.when(matches(text, ID_PATTERN), text.try_cast("bigint"))


def parse_id_list(text: Column) -> Column:
    """Parse comma-separated ids, preserving order and duplicates and skipping invalid tokens. Never returns null."""
    ids = F.regexp_extract_all(text, F.lit(rf"(?:\A|,){ID_PATTERN}(?=,|\z)"))
    return F.coalesce(ids.cast("array<bigint>"), F.array())


def has_stray_piece(text: Column) -> Column:
    """Check whether a non-empty id list contains an invalid or empty token."""
    return F.when(
        text != "", F.size(F.split(text, ",")) > F.size(parse_id_list(text))
    ).otherwise(False)


def parse_text_list(text: Column) -> Column:
    """Split a comma-separated string into its non-empty tokens, without trimming them."""
    return F.array_remove(F.split(text, ","), "")


def null_if_empty(values: Column) -> Column:
    """Return the array, or null if it is empty."""
    return F.when(F.size(values) > 0, values)


def join_values(values: Column, separator: str = ",") -> Column:
    """Join the elements of an array into a delimited string."""
    return F.array_join(values.cast("array<string>"), separator)
