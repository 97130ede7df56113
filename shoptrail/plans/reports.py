"""End-to-end queries for analysis tasks. Missing or invalid tasks produce no rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import reports, results
from shoptrail.jobs.backlog import run_session_backlog
from shoptrail.operators.lengths import count_lengths, length_histogram
from shoptrail.operators.tasks import load_valid_tasks
from shoptrail.plans.workspace import open_workspace
from shoptrail.schemas import TableSpec


def _run_job_and_read_table(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., object],
    table: TableSpec,
    task_ids: Sequence[int] | None = None,
    task_type: str | None = None,
) -> DataFrame:
    """Run a job for the selected tasks and return one of its output tables."""
    tables, store = open_workspace(spark, data_dir)
    job(load_valid_tasks(tables.tasks, task_ids, task_type), tables, store)
    return store.table(table).read()


def session_report(
    spark: SparkSession, data_dir: str, task_ids: Sequence[int] = (1, 2)
) -> DataFrame:
    """Write the statistics, sample and sampled actions for session tasks, and return the statistics.

    This is the standard report for a session task: cohort size, session duration and depth, and a sample of
    sessions for manual review.
    """
    return _run_job_and_read_table(
        spark, data_dir, reports.run_session_report, results.SESSION_STATS, task_ids
    )


def session_sample(spark: SparkSession, data_dir: str, task_id: int = 2) -> DataFrame:
    """Write a sample of a task's cohort, stratified by day and hour, and return the sampled sessions.

    Analysts review these sessions to interpret the metrics, so no day or time of day should be overrepresented.
    """
    tables, store = open_workspace(spark, data_dir)
    return reports.run_session_sample(
        load_valid_tasks(tables.tasks, [task_id]), tables, store
    )


def sampled_session_detail(
    spark: SparkSession, data_dir: str, task_id: int = 2
) -> DataFrame:
    """Write and return all actions in a task's sampled sessions.

    Sampling depends only on the seed and the session ids, so an audit can reproduce it with any tool.
    """
    return _run_job_and_read_table(
        spark, data_dir, reports.run_session_sample, results.SESSION_DETAIL, [task_id]
    )


def sink_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all session tasks and return the statistics table.

    The table has one row per task, so cohorts can be compared directly.
    """
    return _run_job_and_read_table(
        spark,
        data_dir,
        reports.run_session_stats,
        results.SESSION_STATS,
        task_type="session",
    )


def sink_session_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all session tasks and return the sample table.

    The result uses the storage schema: five columns, with timestamps and lists serialized as strings.
    """
    return _run_job_and_read_table(
        spark,
        data_dir,
        reports.run_session_sample,
        results.SESSION_SAMPLE,
        task_type="session",
    )


def sink_session_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all session tasks and return the table of sampled actions.

    A session sampled by several tasks is stored once per task, filtered to that task's date range.
    """
    return _run_job_and_read_table(
        spark,
        data_dir,
        reports.run_session_sample,
        results.SESSION_DETAIL,
        task_type="session",
    )


def session_task_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all unfinished session tasks, and return the outcome and size of each.

    Tasks share scans of the log, which is much cheaper than running them separately. Malformed tasks are rejected
    without blocking the others.
    """
    tables, store = open_workspace(spark, data_dir)
    run_session_backlog(tables, store)
    return store.table(results.TASK_OUTCOMES).read().drop("reason")


def session_histograms(
    spark: SparkSession, data_dir: str, task_id: int = 1
) -> DataFrame:
    """Write a task's cohort and count its sessions by duration and depth bucket.

    Counts are computed from the stored table, so they are always consistent with it.
    """
    tables, store = open_workspace(spark, data_dir)
    tasks = load_valid_tasks(tables.tasks, [task_id])
    reports.run_cohort_sessions(tasks, tables, store)
    return length_histogram(
        count_lengths(store.table(results.COHORT_SESSIONS).read(), tasks)
    ).drop("task_id")


def cohort_actions(spark: SparkSession, data_dir: str, task_id: int = 1) -> DataFrame:
    """Export and return all of a cohort's actions within the task's date range.

    Analysts use this extract for ad hoc analysis. Values are unchanged from the raw log.
    """
    return _run_job_and_read_table(
        spark, data_dir, reports.run_cohort_export, results.COHORT_DETAIL, [task_id]
    )


def top_categories(spark: SparkSession, data_dir: str, task_id: int = 1) -> DataFrame:
    """Return the top ten categories for a task's cohort by clicks, orders and payments.

    Shows what the cohort is interested in. Ties in clicks are broken by orders, then payments, then lowest id.
    """
    return _run_job_and_read_table(
        spark, data_dir, reports.run_top_categories, results.TOP_CATEGORIES, [task_id]
    )


def top_sessions_per_category(
    spark: SparkSession, data_dir: str, task_id: int = 1
) -> DataFrame:
    """Return the top ten cohort sessions by clicks for each of the top ten categories.

    Their actions are also written, to show how a category's most engaged visitors behave.
    """
    return _run_job_and_read_table(
        spark, data_dir, reports.run_top_sessions, results.TOP_SESSIONS, [task_id]
    ).drop("task_id")


def cohort_category_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-category lift of each session task's cohort relative to other sessions.

    The same large categories lead every cohort's top ten; lift shows what distinguishes a cohort.
    """
    return _run_job_and_read_table(
        spark,
        data_dir,
        reports.run_category_lift,
        results.CATEGORY_LIFT,
        task_type="session",
    )


def page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct conversion rate between consecutive pages in each page task's flow.

    The lowest-converting step is the best candidate for a redesign. Steps with no traffic are still included.
    """
    return _run_job_and_read_table(
        spark,
        data_dir,
        reports.run_page_conversion,
        results.PAGE_CONVERSION,
        task_type="page",
    )


def page_flow_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five alternative destinations at each step of each page task's flow.

    For a low-converting step, this shows whether visitors exit, go back or navigate elsewhere.
    """
    return _run_job_and_read_table(
        spark,
        data_dir,
        reports.run_page_detours,
        results.PAGE_DETOURS,
        task_type="page",
    )


def area_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by clicks per sales area for each product task.

    Used to plan regional stock and promotions. Each row includes the product's name, its status and the cities
    the clicks came from.
    """
    return _run_job_and_read_table(
        spark,
        data_dir,
        reports.run_area_products,
        results.AREA_PRODUCTS,
        task_type="product",
    )
