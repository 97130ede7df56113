"""Parse the JSON parameters of analyst-submitted tasks and run multiple tasks in a single pass.

Parameters are a JSON object of arrays, such as ``{"startAge": ["18"], "cities": ["Oslo,Turku"]}``. Only the
first element of each array is used. A malformed parameter invalidates the whole task, because ignoring it
would silently disable a filter.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, fields
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.constants import create_literal_df
from shoptrail.functions.json import (
    is_array,
    is_string_or_integer,
    parse_json_object,
    parse_json_shapes,
)
from shoptrail.functions.text import (
    null_if_empty,
    parse_day,
    parse_id,
    parse_id_list,
    parse_text_list,
)
from shoptrail.operators.actions import date_between, has_valid_date


class TaskError(ValueError):
    """Raised when a requested task is missing or invalid."""


@dataclass(frozen=True)
class Task:
    """The parameters of a valid task; None means unset."""

    task_id: int
    start_date: date | None = None
    end_date: date | None = None
    start_age: int | None = None
    end_age: int | None = None
    professionals: Sequence[str] | None = None
    cities: Sequence[str] | None = None
    sex: str | None = None
    keywords: Sequence[str] | None = None
    category_ids: Sequence[int] | None = None
    target_page_flow: Sequence[int] | None = None

    @classmethod
    def from_row(cls, row: Row) -> Task:
        """Build a task from a valid row of :func:`parse_tasks`."""
        return cls(**{field.name: row[field.name] for field in fields(cls)})


TaskSelection = int | Sequence[Task]


@dataclass(frozen=True)
class _Parameter:
    """A JSON key with its output column and parser. If ``expects`` is set, an unparseable value is an error."""

    key: str
    column: str
    parse: Callable[[Column], Column]
    expects: str | None = None


def _texts(text: Column) -> Column:
    return null_if_empty(parse_text_list(text))


def _ids(text: Column) -> Column:
    return null_if_empty(parse_id_list(text))


# Supported JSON keys in submitted task parameters.
_PARAMETERS = (
    _Parameter("startDate", "start_date", parse_day, "a valid day"),
    _Parameter("endDate", "end_date", parse_day, "a valid day"),
    _Parameter("startAge", "start_age", parse_id, "a whole number"),
    _Parameter("endAge", "end_age", parse_id, "a whole number"),
    _Parameter("professionals", "professionals", _texts),
    _Parameter("cities", "cities", _texts),
    _Parameter("sex", "sex", lambda text: text),
    _Parameter("keywords", "keywords", _texts),
    _Parameter("categoryIds", "category_ids", _ids),
    _Parameter("targetPageFlow", "target_page_flow", _ids),
)


def parse_tasks(task_table: DataFrame) -> DataFrame:
    """Parse each task into ``task_id``, ``valid``, ten typed parameters and any validation error in ``problem``."""
    keys = [parameter.key for parameter in _PARAMETERS]
    raw_json = F.col("task_param")
    parsed = F.struct(
        parse_json_object(raw_json, keys).alias("text"),
        parse_json_shapes(raw_json, keys).alias("shape"),
    )
    first_elements = F.zip_with(F.array("text.*"), F.array("shape.*"), _first_element)
    # Generators (inline, explode) stop the optimizer from duplicating the JSON parsing in every downstream expression.
    unpacked = task_table.select("task_id", F.inline(F.array(parsed))).select(
        "task_id",
        F.col("text").isNotNull().alias("is_object"),
        F.explode(F.array(first_elements)).alias("firsts"),
    )

    errors = [F.when(~F.col("is_object"), "task_param is not a JSON object")]
    values = {}
    for index, parameter in enumerate(_PARAMETERS):
        element = F.col("firsts")[index]
        values[parameter.column] = parameter.parse(element["value"])
        errors.append(F.concat(F.lit(f"{parameter.key} "), element["problem"]))
        if parameter.expects:
            parse_failed = (
                element["value"].isNotNull() & values[parameter.column].isNull()
            )
            errors.append(
                F.when(parse_failed, f"{parameter.key} is not {parameter.expects}")
            )

    is_valid = F.col("problem").isNull()
    return unpacked.withColumn("problem", F.coalesce(*errors)).select(
        "task_id",
        is_valid.alias("valid"),
        *(F.when(is_valid, value).alias(name) for name, value in values.items()),
        "problem",
    )


def _first_element(array_text: Column, array_shape: Column) -> Column:
    """Return a struct of the array's first ``value`` (a non-empty string or null) and any type error in ``problem``."""
    text = F.get(F.from_json(array_text, "array<string>"), 0)
    value = F.when(
        is_string_or_integer(text, F.get(F.from_json(array_shape, "array<string>"), 0)),
        text,
    )
    error = F.when(
        array_text.isNotNull() & ~is_array(array_shape), "is not an array"
    ).when(text.isNotNull() & value.isNull(), "holds neither a string nor an integer")
    return F.struct(F.when(value != "", value).alias("value"), error.alias("problem"))


def load_task(task_table: DataFrame, task_id: int) -> Task:
    """Load a task by id, raising :class:`TaskError` if it is missing, duplicated or invalid."""
    rows = parse_tasks(task_table.filter(F.col("task_id") == task_id)).take(2)
    if len(rows) != 1:
        raise TaskError(
            f"task {task_id} {'is listed more than once' if rows else 'does not exist'}"
        )
    if not rows[0].valid:
        raise TaskError(f"task {task_id} is invalid: {rows[0].problem}")
    return Task.from_row(rows[0])


def load_valid_tasks(
    task_table: DataFrame,
    task_ids: Iterable[int] | None = None,
    task_type: str | None = None,
) -> list[Task]:
    """Load valid tasks sorted by id, optionally filtered by ids and type.

    Tasks are job parameters, so there are few enough to collect to the driver.
    """
    if task_ids is not None:
        task_table = task_table.filter(F.col("task_id").isin(list(task_ids)))
    if task_type is not None:
        task_table = task_table.filter(F.col("task_type") == task_type)
    tasks = (
        Task.from_row(row) for row in parse_tasks(task_table).collect() if row.valid
    )
    return sorted(tasks, key=lambda task: task.task_id)


def get_task_ids(tasks: Sequence[Task]) -> list[int]:
    return [task.task_id for task in tasks]


def task_id_table(spark: SparkSession, tasks: Sequence[Task]) -> DataFrame:
    """Return one row per task, so reports can include tasks that match no data."""
    return create_literal_df(
        spark, ({"task_id": task.task_id} for task in tasks), "task_id bigint"
    )


def filter_to_task_dates(log: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Keep rows with a valid log date in at least one task's date range. This can truncate sessions."""
    date_filters = (date_between(task.start_date, task.end_date) for task in tasks)
    return log.filter(
        reduce(operator.or_, date_filters, F.lit(False)) & has_valid_date()
    )


def explode_by_task(df: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Explode each row from :func:`filter_to_task_dates` into one row per ``task_id`` whose date range contains it."""
    if len(tasks) == 1:
        return df.withColumn("task_id", F.lit(tasks[0].task_id).cast("bigint"))
    task_ids = (
        F.when(date_between(task.start_date, task.end_date), task.task_id)
        for task in tasks
    )
    exploded = df.withColumn(
        "task_id", F.explode(F.array(*task_ids).cast("array<bigint>"))
    )
    return exploded.filter(F.col("task_id").isNotNull())


def case_by_task(values: Mapping[int, Column], otherwise: Column) -> Column:
    """Build a CASE expression that selects from ``values`` by ``task_id``, defaulting to ``otherwise``."""
    case_expr = F.when(F.lit(False), otherwise)
    for task_id, value in values.items():
        case_expr = case_expr.when(F.col("task_id") == task_id, value)
    return case_expr.otherwise(otherwise)
