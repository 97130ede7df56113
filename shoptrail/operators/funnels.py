"""Funnel analysis: count the sessions that complete a series of steps in order, with gaps allowed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.constants import array_literal, create_literal_df
from shoptrail.functions.kinds import (
    has_session,
    is_click,
    is_order,
    is_payment,
    is_search,
)
from shoptrail.operators.actions import normalize_actions, filter_valid_times
from shoptrail.operators.pages import page_views
from shoptrail.operators.sessions import find_heavy_sessions
from shoptrail.operators.tasks import (
    Task,
    case_by_task,
    explode_by_task,
    filter_to_task_dates,
)
from shoptrail.primitives.sequences import count_funnel_steps


def page_funnel(log: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Count the sessions that reach each step of each task's target page flow.

    Each step requires a separate page view. ``step_rate`` is the conversion rate from the previous step.
    """
    tasks = [task for task in tasks if task.target_page_flow]
    flows_by_task = {
        task.task_id: array_literal(task.target_page_flow, "bigint") for task in tasks
    }
    target_flow = case_by_task(flows_by_task, array_literal([], "bigint"))
    actions = normalize_actions(filter_to_task_dates(log, tasks))
    events = (
        explode_by_task(page_views(actions, "date"), tasks)
        .filter(F.array_contains(target_flow, F.col("page_id")))
        .select(
            "session_id", "task_id", "action_time", F.col("page_id").alias("symbol")
        )
    )
    last_step_counts = (
        count_funnel_steps(
            events, ["session_id", "task_id"], target_flow, find_heavy_sessions(actions)
        )
        .groupBy("task_id", F.col("steps_reached").alias("step"))
        .agg(F.count("*").alias("stopped_here"))
    )
    target_steps = create_literal_df(
        log.sparkSession,
        (
            {"task_id": task.task_id, "step": step, "page_id": page_id}
            for task in tasks
            for step, page_id in enumerate(task.target_page_flow, start=1)
        ),
        "task_id bigint, step int, page_id bigint",
    )
    desc_window = Window.partitionBy("task_id").orderBy(F.desc("step"))
    return (
        target_steps.join(last_step_counts, ["task_id", "step"], "left")
        .select(
            *target_steps.columns,
            F.sum(F.coalesce("stopped_here", F.lit(0)))
            .over(desc_window)
            .alias("sessions"),
        )
        .withColumn(
            "step_rate", F.try_divide("sessions", F.lead("sessions").over(desc_window))
        )
    )


def search_to_payment_funnel(actions: DataFrame) -> DataFrame:
    """Count the sessions that reach each stage of the search, click, order, payment funnel, by session start day.

    Consecutive stages may occur in the same second, even on the same row, and need not involve the same product.
    """
    stages = {
        "searched": is_search(),
        "clicked": is_click(),
        "ordered": is_order(),
        "paid": is_payment(),
    }
    # Number the stages in funnel order so that events in the same second sort in that order and all count.
    # Keep at least one event per action, with a null symbol if needed, because any action may start its session.
    events = (
        filter_valid_times(actions)
        .filter(has_session())
        .select(
            "session_id",
            "action_time",
            F.posexplode(F.array(*stages.values())).alias("symbol", "occurs"),
        )
        .filter("occurs OR symbol = 0")
        .select(
            "session_id",
            "action_time",
            F.when(F.col("occurs"), F.col("symbol")).alias("symbol"),
        )
    )
    progress = count_funnel_steps(
        events,
        ["session_id"],
        array_literal(range(len(stages)), "int"),
        find_heavy_sessions(actions),
    )
    return progress.groupBy(F.to_date("start_time").alias("start_day")).agg(
        F.count("*").alias("sessions"),
        *(
            F.count_if(F.col("steps_reached") > index).alias(name)
            for index, name in enumerate(stages)
        ),
    )
