"""The six filters that select a task's cohort.

Each predicate builder returns None when its parameter is unset, meaning no filter applies. Strings must match
exactly, and null values never match.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.operators.tasks import Task

FILTER_NAMES = ("age", "professional", "city", "sex", "keyword", "category")


def age_between(min_age: int | None, max_age: int | None) -> Column | None:
    """Match users whose age is in an inclusive range. The filter applies only if both bounds are set."""
    return (
        None
        if min_age is None or max_age is None
        else F.col("age").between(min_age, max_age)
    )


def profession_in(professions: Sequence[str] | None) -> Column | None:
    return _optional_isin("professional", professions)


def city_in(cities: Sequence[str] | None) -> Column | None:
    """Match users whose home city is in ``cities``, regardless of where their requests originated."""
    return _optional_isin("city", cities)


def sex_is(sex: str | None) -> Column | None:
    return F.col("sex") == sex if sex else None


def searched_any(keywords: Sequence[str] | None) -> Column | None:
    """Match actions whose search keyword is in ``keywords``."""
    return _optional_isin("search_keyword", keywords)


def clicked_any(category_ids: Sequence[int] | None) -> Column | None:
    """Match actions whose click category is in ``category_ids``. Order and payment categories are ignored."""
    return _optional_isin("click_category_id", category_ids)


def user_filters(task: Task) -> dict[str, Column]:
    """Return the task's active user-level filters, keyed by name."""
    return _drop_unset_filters(
        age=age_between(task.start_age, task.end_age),
        professional=profession_in(task.professionals),
        city=city_in(task.cities),
        sex=sex_is(task.sex),
    )


def action_filters(task: Task) -> dict[str, Column]:
    """Return the task's active action-level filters, keyed by name. A session passes one if any of its rows match."""
    return _drop_unset_filters(
        keyword=searched_any(task.keywords), category=clicked_any(task.category_ids)
    )


def active_filter_names(task: Task) -> set[str]:
    """Return the names of the task's active filters."""
    return {*user_filters(task), *action_filters(task)}


def _optional_isin(column: str, values: Sequence[Any] | None) -> Column | None:
    return F.col(column).isin(list(values)) if values else None


def _drop_unset_filters(**filters: Column | None) -> dict[str, Column]:
    return {
        name: predicate for name, predicate in filters.items() if predicate is not None
    }
