"""Process the backlog of unfinished session tasks in a single run."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shoptrail.functions.constants import create_literal_df
from shoptrail.jobs.reports import REPORT_COLUMNS, store_session_report
from shoptrail.jobs.results import SESSION_SAMPLE, TASK_OUTCOMES
from shoptrail.operators.cohorts import select_cohorts
from shoptrail.operators.sampling import DEFAULT_BUDGET, DEFAULT_SEED
from shoptrail.operators.tasks import Task, get_task_ids, parse_tasks
from shoptrail.runtime import cached
from shoptrail.sinks import ResultStore
from shoptrail.sources.tables import ShopTables

logger = logging.getLogger(__name__)

TASKS_PER_BATCH = 32


def run_session_backlog(
    tables: ShopTables,
    target: ResultStore,
    budget: int = DEFAULT_BUDGET,
    seed: int = DEFAULT_SEED,
    tasks_per_pass: int = TASKS_PER_BATCH,
) -> None:
    """Store the session report of every unfinished session task, and record each task's outcome.

    Up to ``tasks_per_pass`` tasks share one scan of the log. Invalid tasks are recorded as rejected, with
    the reason. Outcomes are written after the reports, so a rerun resumes with only the remaining tasks.
    """
    outcomes_table = target.table(TASK_OUTCOMES)
    unfinished = tables.tasks.filter(
        (F.col("task_type") == "session") & F.col("finish_time").isNull()
    )
    while True:
        pending = unfinished.join(outcomes_table.read(), "task_id", "left_anti")
        task_rows = parse_tasks(
            pending.orderBy("task_id").limit(tasks_per_pass)
        ).collect()
        if task_rows:
            _run_task_batch(task_rows, tables, target, budget, seed)
        if len(task_rows) < tasks_per_pass:
            return


def _run_task_batch(
    task_rows: Sequence[Row],
    tables: ShopTables,
    target: ResultStore,
    budget: int,
    seed: int,
) -> None:
    for row in task_rows:
        if not row.valid:
            logger.warning("rejecting task %d: %s", row.task_id, row.problem)
    tasks = [Task.from_row(row) for row in task_rows if row.valid]
    logger.info("running tasks %s in one pass", get_task_ids(tasks))
    with cached(
        select_cohorts(tables.log, tables.users, tasks).select(*REPORT_COLUMNS)
    ) as cohorts:
        store_session_report(cohorts, tasks, tables, target, budget, seed)
        outcomes = _build_task_outcomes(
            task_rows, cohorts, target.table(SESSION_SAMPLE).read(get_task_ids(tasks))
        )
        target.table(TASK_OUTCOMES).replace(
            outcomes, [row.task_id for row in task_rows]
        )


def _build_task_outcomes(
    task_rows: Sequence[Row], cohorts: DataFrame, sample: DataFrame
) -> DataFrame:
    reasons = ({"task_id": row.task_id, "reason": row.problem} for row in task_rows)
    cohort_stats = cohorts.groupBy("task_id").agg(
        F.count("*").alias("session_count"),
        F.sum("step_length").alias("action_count"),
        F.sum("visit_length").alias("visit_seconds"),
    )
    sample_counts = sample.groupBy("task_id").agg(F.count("*").alias("sample_sessions"))
    is_done = F.col("reason").isNull()
    metric_cols = ("session_count", "action_count", "visit_seconds", "sample_sessions")
    return (
        create_literal_df(
            cohorts.sparkSession, reasons, "task_id bigint, reason string"
        )
        .join(cohort_stats, "task_id", "left")
        .join(sample_counts, "task_id", "left")
        .withColumn("outcome", F.when(is_done, "done").otherwise("rejected"))
        .withColumns(
            {name: F.when(is_done, F.coalesce(name, F.lit(0))) for name in metric_cols}
        )
    )
