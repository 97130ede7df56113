"""Ratios, argmax and time arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient, or null if the divisor is zero."""
    return F.call_function("div", dividend, F.nullifzero(divisor))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` rounded half up to two decimals, or null if ``denominator`` is zero.

    Integer arithmetic avoids floating-point error: as a double, 29/200 is just below 0.145 and would round to 0.14.
    """
    return integer_divide(200 * numerator + denominator, 2 * denominator) / 100


def max_by_weight(value_col: str, weight: Column) -> Column:
    """Return an aggregate expression for the value with the highest weight, breaking ties by the smallest value."""
    return F.min_by(value_col, F.struct(-weight, value_col))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_seconds(end) - F.unix_seconds(start)


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window of length ``seconds`` that contains the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)
