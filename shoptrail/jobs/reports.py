"""Report jobs for analysis tasks.

Each job takes a task id, the source tables and a target. It raises
:class:`~shoptrail.operators.tasks.TaskError` before writing anything if that task is missing or invalid.
Given a list of loaded tasks instead, it runs them all in one pass over the log. A rerun overwrites the rows of
its own tasks, even if the new result is empty, and does not affect other tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoptrail.jobs import results
from shoptrail.operators.categories import (
    cohort_category_counts,
    measure_category_lift,
    rank_categories,
    rank_sessions_per_category,
)
from shoptrail.operators.cohorts import (
    get_session_actions,
    get_cohort_actions,
    select_cohorts,
)
from shoptrail.operators.lengths import count_lengths, length_ratios
from shoptrail.operators.pages import find_flow_detours, measure_page_conversion
from shoptrail.operators.products import top_products_by_area
from shoptrail.operators.sampling import (
    DEFAULT_BUDGET,
    DEFAULT_SEED,
    summarize_sample,
    sample_sessions,
)
from shoptrail.operators.tasks import Task, TaskSelection, get_task_ids, load_task
from shoptrail.runtime import cached, materialize, run_concurrently
from shoptrail.sinks import ResultStore
from shoptrail.sources.tables import ShopTables

REPORT_COLUMNS = ("task_id", "session_id", "start_time", "visit_length", "step_length")


def run_session_report(
    task: TaskSelection,
    tables: ShopTables,
    target: ResultStore,
    budget: int = DEFAULT_BUDGET,
    seed: int = DEFAULT_SEED,
) -> None:
    """Write the cohort's session length statistics, a session sample and the sampled sessions' actions."""
    tasks = _resolve_tasks(task, tables)
    with cached(
        select_cohorts(tables.log, tables.users, tasks).select(*REPORT_COLUMNS)
    ) as cohorts:
        store_session_report(cohorts, tasks, tables, target, budget, seed)


def store_session_report(
    cohorts: DataFrame,
    tasks: Sequence[Task],
    tables: ShopTables,
    target: ResultStore,
    budget: int,
    seed: int,
) -> None:
    """Write the three tables of :func:`run_session_report` for precomputed cohorts."""
    run_concurrently(
        tables.spark,
        lambda: _store_stats(cohorts, tasks, target),
        lambda: _store_sample(cohorts, tasks, tables, target, budget, seed),
    )


def run_session_stats(
    task: TaskSelection, tables: ShopTables, target: ResultStore
) -> None:
    """Write only the cohort's session count and the ratio of sessions in each duration and depth bucket."""
    tasks = _resolve_tasks(task, tables)
    _store_stats(select_cohorts(tables.log, tables.users, tasks), tasks, target)


def run_session_sample(
    task: TaskSelection,
    tables: ShopTables,
    target: ResultStore,
    budget: int = DEFAULT_BUDGET,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a sample of the cohort and its actions. Return the sampled sessions with their strata."""
    tasks = _resolve_tasks(task, tables)
    session_starts = select_cohorts(tables.log, tables.users, tasks).select(
        "task_id", "session_id", "start_time"
    )
    with cached(session_starts) as cohorts:
        return _store_sample(cohorts, tasks, tables, target, budget, seed)


def run_cohort_sessions(
    task: TaskSelection, tables: ShopTables, target: ResultStore
) -> None:
    """Write the cohort's sessions, enriched with user attributes."""
    tasks = _resolve_tasks(task, tables)
    target.table(results.COHORT_SESSIONS).replace(
        select_cohorts(tables.log, tables.users, tasks), get_task_ids(tasks)
    )


def run_cohort_export(
    task: TaskSelection, tables: ShopTables, target: ResultStore
) -> None:
    """Write all of the cohort's actions within the task's date range."""
    tasks = _resolve_tasks(task, tables)
    actions = get_cohort_actions(tables.log, tables.users, tasks)
    target.table(results.COHORT_DETAIL).replace(actions, get_task_ids(tasks))


def run_top_categories(
    task: TaskSelection, tables: ShopTables, target: ResultStore, k: int = 10
) -> None:
    """Write the cohort's top ``k`` categories by clicks, orders and payments."""
    tasks = _resolve_tasks(task, tables)
    ranking = rank_categories(
        cohort_category_counts(tables.log, tables.users, tasks), k
    )
    target.table(results.TOP_CATEGORIES).replace(ranking, get_task_ids(tasks))


def run_top_sessions(
    task: TaskSelection,
    tables: ShopTables,
    target: ResultStore,
    categories: int = 10,
    k: int = 10,
) -> None:
    """Write the top ``k`` sessions by clicks for each top category, and their actions once per session."""
    tasks = _resolve_tasks(task, tables)
    ranking_table = target.table(results.TOP_SESSIONS)
    with cached(cohort_category_counts(tables.log, tables.users, tasks)) as counts:
        ranking_table.replace(
            rank_sessions_per_category(counts, categories, k), get_task_ids(tasks)
        )
    actions = get_session_actions(
        tables.log,
        ranking_table.read(get_task_ids(tasks)),
        tasks,
        at_most=categories * k * len(tasks),
    )
    target.table(results.TOP_SESSION_DETAIL).replace(actions, get_task_ids(tasks))


def run_category_lift(
    task: TaskSelection, tables: ShopTables, target: ResultStore
) -> None:
    """Write the cohort's lift for each category, relative to sessions outside the cohort."""
    tasks = _resolve_tasks(task, tables)
    target.table(results.CATEGORY_LIFT).replace(
        measure_category_lift(tables.log, tables.users, tasks), get_task_ids(tasks)
    )


def run_page_conversion(
    task: TaskSelection, tables: ShopTables, target: ResultStore
) -> None:
    """Write the conversion rate from each page in the task's flow directly to the next."""
    tasks = _resolve_tasks(task, tables)
    target.table(results.PAGE_CONVERSION).replace(
        measure_page_conversion(tables.log, tasks), get_task_ids(tasks)
    )


def run_page_detours(
    task: TaskSelection, tables: ShopTables, target: ResultStore, k: int = 5
) -> None:
    """Write the top ``k`` destinations of visitors who leave the task's page flow at each step."""
    tasks = _resolve_tasks(task, tables)
    target.table(results.PAGE_DETOURS).replace(
        find_flow_detours(tables.log, tasks, k), get_task_ids(tasks)
    )


def run_area_products(
    task: TaskSelection, tables: ShopTables, target: ResultStore, k: int = 3
) -> None:
    """Write each sales area's top ``k`` products by clicks within the task's date range."""
    tasks = _resolve_tasks(task, tables)
    ranking = top_products_by_area(tables.log, tables.cities, tables.products, tasks, k)
    target.table(results.AREA_PRODUCTS).replace(ranking, get_task_ids(tasks))


def _resolve_tasks(task: TaskSelection, tables: ShopTables) -> Sequence[Task]:
    return [load_task(tables.tasks, task)] if isinstance(task, int) else task


def _store_stats(
    cohorts: DataFrame, tasks: Sequence[Task], target: ResultStore
) -> None:
    target.table(results.SESSION_STATS).replace(
        length_ratios(count_lengths(cohorts, tasks)), get_task_ids(tasks)
    )


def _store_sample(
    cohorts: DataFrame,
    tasks: Sequence[Task],
    tables: ShopTables,
    target: ResultStore,
    budget: int,
    seed: int,
) -> DataFrame:
    sample = materialize(sample_sessions(cohorts, budget, seed))
    detail_table = target.table(results.SESSION_DETAIL)
    detail_table.replace(
        get_session_actions(tables.log, sample, tasks, at_most=budget * len(tasks)),
        get_task_ids(tasks),
    )
    sample_summary = summarize_sample(sample, detail_table.read(get_task_ids(tasks)))
    target.table(results.SESSION_SAMPLE).replace(sample_summary, get_task_ids(tasks))
    return sample_summary
