"""Queries for each step from task parameters to cohort selection, used to check a task before running it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.constants import create_literal_df
from shoptrail.operators.cohorts import (
    cohort_overlap,
    count_filter_passes,
    select_cohorts,
)
from shoptrail.operators.filters import active_filter_names
from shoptrail.operators.lengths import (
    count_lengths,
    length_histogram,
    length_ratios,
    observe_lengths,
)
from shoptrail.operators.sampling import allocate_quotas, count_sessions_per_hour
from shoptrail.operators.sessions import (
    USER_ATTRIBUTES,
    roll_up_sessions,
    summarize_sessions,
    join_user_attributes,
)
from shoptrail.operators.tasks import (
    Task,
    explode_by_task,
    get_task_ids,
    filter_to_task_dates,
    parse_tasks,
    load_valid_tasks,
)
from shoptrail.runtime import materialize
from shoptrail.sources.tables import ShopTables

_SESSION_COLUMNS = (
    "session_id",
    "user_id",
    *USER_ATTRIBUTES,
    "start_time",
    "visit_length",
    "step_length",
)


def _load_cohorts(
    spark: SparkSession, data_dir: str, task_ids: Sequence[int]
) -> tuple[DataFrame, list[Task]]:
    tables = ShopTables.in_folder(spark, data_dir)
    tasks = load_valid_tasks(tables.tasks, task_ids)
    return select_cohorts(tables.log, tables.users, tasks), tasks


def _sessions_passing_filter(
    spark: SparkSession, data_dir: str, filter_name: str
) -> DataFrame:
    """Apply only the named filter to the candidate sessions of each session task that sets it."""
    tables = ShopTables.in_folder(spark, data_dir)
    tasks = [
        task
        for task in load_valid_tasks(tables.tasks, task_type="session")
        if filter_name in active_filter_names(task)
    ]
    return select_cohorts(tables.log, tables.users, tasks, [filter_name]).select(
        "task_id", *_SESSION_COLUMNS
    )


def _histogram(
    spark: SparkSession, data_dir: str, task_id: int, measure: str
) -> DataFrame:
    bucket_counts = length_histogram(
        count_lengths(*_load_cohorts(spark, data_dir, [task_id]))
    )
    return bucket_counts.filter(F.col("measure") == measure).select(
        "bucket", "session_count"
    )


def task_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each task's parameters into typed columns with a validity flag.

    Analysts can check how their JSON was parsed before any log data is read.
    """
    return parse_tasks(ShopTables.in_folder(spark, data_dir).tasks).drop("problem")


def task_lookup(spark: SparkSession, data_dir: str, task_id: int = 1) -> DataFrame:
    """Return a task's record, with the number of log rows in its date range as a cost estimate.

    The result is empty if the task is missing or invalid.
    """
    tables = ShopTables.in_folder(spark, data_dir)
    tasks = load_valid_tasks(tables.tasks, [task_id])
    row_counts = (
        explode_by_task(filter_to_task_dates(tables.log, tasks), tasks)
        .groupBy("task_id")
        .agg(F.count("*").alias("log_rows"))
    )
    return (
        tables.tasks.filter(F.col("task_id").isin(get_task_ids(tasks)))
        .join(row_counts, "task_id", "left")
        .fillna(0)
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full log to one row per session with its user, keywords, categories, duration and depth.

    This table answers most session-level questions and is about a tenth the size of the log.
    """
    return summarize_sessions(ShopTables.in_folder(spark, data_dir).actions)


def sessions_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions of known users, joined with their user attributes.

    These are the candidate sessions for a task with no date range.
    """
    tables = ShopTables.in_folder(spark, data_dir)
    return join_user_attributes(roll_up_sessions(tables.actions), tables.users).select(
        *_SESSION_COLUMNS
    )


def filter_date_range(
    spark: SparkSession, data_dir: str, task_id: int = 1
) -> DataFrame:
    """Return the log rows within a task's date range.

    The date filter is applied before session aggregation, so the task's jobs see only these rows.
    """
    tables = ShopTables.in_folder(spark, data_dir)
    return filter_to_task_dates(tables.log, load_valid_tasks(tables.tasks, [task_id]))


def filter_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each task with an age filter, return the sessions of users within the age range.

    Other filters are ignored to isolate its effect. The filter has no effect if only one bound is set.
    """
    return _sessions_passing_filter(spark, data_dir, "age")


def filter_profession(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each task with a profession filter, return the sessions of users with a listed profession.

    Other filters are ignored to isolate its effect.
    """
    return _sessions_passing_filter(spark, data_dir, "professional")


def filter_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each task with a city filter, return the sessions of users who live in a listed city.

    Other filters are ignored. Matching uses the user's home city, not the request location.
    """
    return _sessions_passing_filter(spark, data_dir, "city")


def filter_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each task that filters by sex, return the sessions of matching users.

    Other filters are ignored to isolate its effect.
    """
    return _sessions_passing_filter(spark, data_dir, "sex")


def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each task with a keyword filter, return the sessions that searched for a listed keyword.

    Other filters are ignored. A keyword must exactly match the full search phrase.
    """
    return _sessions_passing_filter(spark, data_dir, "keyword")


def filter_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each task with a category filter, return the sessions that clicked a listed category.

    Other filters are ignored. Categories that were only ordered or paid for do not match.
    """
    return _sessions_passing_filter(spark, data_dir, "category")


def session_cohort(spark: SparkSession, data_dir: str, task_id: int = 5) -> DataFrame:
    """Return the sessions that pass all of a task's filters, with their user attributes.

    All of the task's reports are based on this cohort.
    """
    cohort, _ = _load_cohorts(spark, data_dir, [task_id])
    return cohort.select(*_SESSION_COLUMNS)


def cohort_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that pass each filter, individually and cumulatively, for every session task.

    Identifies which filter is responsible when a cohort is smaller than expected.
    """
    tables = ShopTables.in_folder(spark, data_dir)
    return count_filter_passes(
        tables.log, tables.users, load_valid_tasks(tables.tasks, task_type="session")
    )


def task_cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session and user overlap between the cohorts of each pair of session tasks.

    Two tasks with nearly the same users should not be treated as a comparison of different audiences.
    """
    tables = ShopTables.in_folder(spark, data_dir)
    tasks = load_valid_tasks(tables.tasks, task_type="session")
    return cohort_overlap(select_cohorts(tables.log, tables.users, tasks), tasks)


def session_stats(spark: SparkSession, data_dir: str, task_id: int = 1) -> DataFrame:
    """Return a task's cohort size and the share of sessions in each duration and depth bucket.

    Previews the session report's metrics without writing any output.
    """
    return length_ratios(count_lengths(*_load_cohorts(spark, data_dir, [task_id])))


def observed_session_stats(
    spark: SparkSession, data_dir: str, task_id: int = 1
) -> DataFrame:
    """Collect the 16 session length counters as observed metrics while materializing a task's cohort.

    This lets a job that already writes the cohort compute its statistics without a second pass.
    """
    cohort, tasks = _load_cohorts(spark, data_dir, [task_id])
    cohort, observation = observe_lengths(cohort)
    materialize(cohort)
    ddl = ", ".join(f"{name} bigint" for name in ("task_id", *observation.get))
    return create_literal_df(
        spark, ({"task_id": task.task_id, **observation.get} for task in tasks), ddl
    )


def visit_length_histogram(
    spark: SparkSession, data_dir: str, task_id: int = 1
) -> DataFrame:
    """Count a task's cohort sessions in each of the nine duration buckets.

    Empty buckets are included. Zero-duration sessions are excluded.
    """
    return _histogram(spark, data_dir, task_id, "visit_length")


def step_length_histogram(
    spark: SparkSession, data_dir: str, task_id: int = 1
) -> DataFrame:
    """Count a task's cohort sessions in each of the six depth buckets.

    Empty buckets are included, and the counts sum to the cohort size.
    """
    return _histogram(spark, data_dir, task_id, "step_length")


def sessions_per_hour(
    spark: SparkSession, data_dir: str, task_id: int = 1
) -> DataFrame:
    """Count a task's cohort sessions by start date and hour.

    Shows when the cohort is active. These hours are the strata used for sampling.
    """
    cohort, _ = _load_cohorts(spark, data_dir, [task_id])
    return count_sessions_per_hour(cohort)


def sample_quotas(
    spark: SparkSession, data_dir: str, task_ids: Sequence[int] = (1, 2)
) -> DataFrame:
    """Allocate each task's target sample size across its sessions' start dates and hours.

    Quotas are rounded down, so a sample can be smaller than its target size, or empty.
    """
    cohorts, _ = _load_cohorts(spark, data_dir, task_ids)
    return allocate_quotas(cohorts)
