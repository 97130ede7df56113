"""Cohorts: the sessions that match a task's date range and filters.

Every function takes a list of tasks and shares its log scans across them. Results include ``task_id`` and
are the same as running each task separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.constants import create_literal_df
from shoptrail.functions.kinds import has_session
from shoptrail.operators.actions import DETAIL_COLUMNS, normalize_actions
from shoptrail.operators.filters import (
    FILTER_NAMES,
    action_filters,
    active_filter_names,
    user_filters,
)
from shoptrail.operators.sessions import (
    merge_sessions,
    roll_up_sessions,
    join_user_attributes,
)
from shoptrail.operators.tasks import (
    Task,
    case_by_task,
    explode_by_task,
    filter_to_task_dates,
)
from shoptrail.primitives.joins import SALT_FROM_ROWS, lookup_join, salted_join
from shoptrail.primitives.skew import MAX_HEAVY_KEYS, HeavyKeys
from shoptrail.runtime import materialize

# Spark sorts fastest when the high-cardinality column comes first in the key.
SESSION_KEY = ("session_id", "task_id")
MAX_BROADCAST_SESSIONS = 1_000_000

# Maps (action filter name, task id) to the flag column indicating whether any row of a session matches.
ActionFilterFlags = dict[tuple[str, int], str]


def evaluate_session_filters(
    log: DataFrame, users: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Return each task's candidate sessions with user attributes and a ``passes_<name>`` flag per filter.

    Candidates are built from rows in the task's date range and have a known user. Keyword and category filters
    are evaluated per row and aggregated as flags to avoid collecting a session's values. A null flag counts as false.
    """
    return _with_filter_flags(*_roll_up_for_tasks(log, tasks), users, tasks)


def _roll_up_for_tasks(
    log: DataFrame, tasks: Sequence[Task]
) -> tuple[DataFrame, ActionFilterFlags]:
    predicates = {
        (name, task.task_id): predicate
        for task in tasks
        for name, predicate in action_filters(task).items()
    }
    flag_cols = {key: f"_matched_{i}" for i, key in enumerate(predicates)}
    actions = normalize_actions(filter_to_task_dates(log, tasks))
    flag_aggs = [
        F.bool_or(predicates[key]).alias(flag) for key, flag in flag_cols.items()
    ]
    if len(tasks) == 1:
        return (
            roll_up_sessions(
                explode_by_task(actions, tasks), *flag_aggs, by=["task_id"]
            ),
            flag_cols,
        )
    # Pre-aggregate per day so that overlapping tasks replicate session-days instead of raw rows.
    daily_sessions = explode_by_task(
        roll_up_sessions(actions, *flag_aggs, by=["date"]), tasks
    )
    merged_flags = (F.bool_or(flag).alias(flag) for flag in flag_cols.values())
    return merge_sessions(daily_sessions, *merged_flags, by=["task_id"]), flag_cols


def _with_filter_flags(
    sessions: DataFrame,
    flag_cols: ActionFilterFlags,
    users: DataFrame,
    tasks: Sequence[Task],
) -> DataFrame:
    predicates: dict[str, dict[int, Column]] = {name: {} for name in FILTER_NAMES}
    for task in tasks:
        for name, predicate in user_filters(task).items():
            predicates[name][task.task_id] = predicate
    for (name, task_id), flag in flag_cols.items():
        predicates[name][task_id] = F.col(flag)
    pass_flags = {
        f"passes_{name}": case_by_task(by_task, F.lit(True))
        for name, by_task in predicates.items()
    }
    return (
        join_user_attributes(sessions, users)
        .withColumns(pass_flags)
        .drop(*flag_cols.values())
    )


def select_cohorts(
    log: DataFrame,
    users: DataFrame,
    tasks: Sequence[Task],
    filter_names: Sequence[str] = FILTER_NAMES,
) -> DataFrame:
    """Return each task's sessions that pass the filters in ``filter_names`` (all filters by default)."""
    return _apply_filter_flags(
        evaluate_session_filters(log, users, tasks), filter_names
    )


def _apply_filter_flags(sessions: DataFrame, filter_names: Sequence[str]) -> DataFrame:
    for name in filter_names:
        sessions = sessions.filter(F.col(f"passes_{name}"))
    return sessions.drop(*(f"passes_{name}" for name in FILTER_NAMES))


def get_session_actions(
    log: DataFrame,
    sessions: DataFrame,
    tasks: Sequence[Task],
    at_most: int | None = None,
) -> DataFrame:
    """Return the given sessions' raw log rows within each task's date range, in the detail table schema.

    ``at_most`` is a known upper bound on the session count, such as a sample size. If it is small enough,
    the session keys are broadcast to avoid shuffling the log.
    """
    log_rows = filter_to_task_dates(log, tasks).filter(has_session())
    session_keys = sessions.select(*SESSION_KEY)
    if at_most is None or at_most > MAX_BROADCAST_SESSIONS:
        detail = salted_join(
            explode_by_task(log_rows, tasks), session_keys, SESSION_KEY, "left_semi"
        )
    else:
        if len(tasks) > 1:
            # This semi join drops nearly all rows before they are replicated per task.
            log_rows = log_rows.join(
                F.broadcast(session_keys), "session_id", "left_semi"
            )
        detail = explode_by_task(log_rows, tasks).join(
            F.broadcast(session_keys), list(SESSION_KEY), "left_semi"
        )
    return detail.select("task_id", *DETAIL_COLUMNS)


def get_cohort_actions(
    log: DataFrame, users: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Return the :func:`get_session_actions` result for entire cohorts, using two scans of the log.

    The roll-up already counts rows per session, so it also identifies skewed sessions, whether or not in a cohort.
    """
    sessions, flag_cols = _roll_up_for_tasks(log, tasks)
    sessions = materialize(
        sessions.select(*SESSION_KEY, "user_id", "step_length", *flag_cols.values())
    )
    skewed_sessions = sessions.filter(F.col("step_length") >= SALT_FROM_ROWS).orderBy(
        F.desc("step_length")
    )
    heavy_keys = HeavyKeys(
        F.col("session_id"),
        [row.session_id for row in skewed_sessions.take(MAX_HEAVY_KEYS)],
    )
    session_keys = _apply_filter_flags(
        _with_filter_flags(sessions, flag_cols, users, tasks), FILTER_NAMES
    ).select(*SESSION_KEY)
    log_rows = explode_by_task(
        filter_to_task_dates(log, tasks).filter(has_session()), tasks
    )
    return salted_join(
        log_rows, session_keys, SESSION_KEY, "left_semi", heavy_keys
    ).select("task_id", *DETAIL_COLUMNS)


def filter_to_cohorts(df: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Keep the rows that belong to a cohort session and add that session's ``user_id``."""
    return lookup_join(df, cohorts.select(*SESSION_KEY, "user_id"), SESSION_KEY)


def count_filter_passes(
    log: DataFrame, users: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Count each task's candidate sessions that pass each filter, both individually and cumulatively."""
    cumulative_predicate, counters = F.lit(True), []
    for name in FILTER_NAMES:
        cumulative_predicate &= F.col(f"passes_{name}")
        counters.append(
            F.struct(
                F.lit(name).alias("filter_name"),
                F.count("*").alias("candidates"),
                F.count_if(f"passes_{name}").alias("passed_alone"),
                F.count_if(cumulative_predicate).alias("passed_so_far"),
            )
        )
    counts = (
        evaluate_session_filters(log, users, tasks)
        .groupBy("task_id")
        .agg(F.array(*counters).alias("counters"))
        .select("task_id", F.inline("counters"))
    )
    active_filters = {task.task_id: active_filter_names(task) for task in tasks}
    task_filters = create_literal_df(
        log.sparkSession,
        (
            {
                "task_id": task_id,
                "position": position,
                "filter_name": name,
                "is_set": name in filter_names,
            }
            for task_id, filter_names in active_filters.items()
            for position, name in enumerate(FILTER_NAMES, start=1)
        ),
        "task_id bigint, position int, filter_name string, is_set boolean",
    )
    return (
        task_filters.join(counts, ["task_id", "filter_name"], "left")
        .select(*task_filters.columns, "candidates", "passed_alone", "passed_so_far")
        .fillna(0)
    )


def cohort_overlap(cohorts: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Count the sessions and users shared by each pair of task cohorts."""
    cohorts = materialize(cohorts.select(*SESSION_KEY, "user_id"))
    pairs = create_literal_df(
        cohorts.sparkSession,
        (
            {"task_a": a, "task_b": b}
            for a, b in combinations(sorted(task.task_id for task in tasks), 2)
        ),
        "task_a bigint, task_b bigint",
    )
    task_users = cohorts.select("task_id", "user_id").distinct()
    user_counts = task_users.groupBy("task_id").count()
    union_size = F.col("users_a") + F.col("users_b") - F.col("shared_users")
    return (
        pairs.join(
            _count_shared(cohorts, "session_id", "shared_sessions"),
            pairs.columns,
            "left",
        )
        .join(
            _count_shared(task_users, "user_id", "shared_users"), pairs.columns, "left"
        )
        .join(user_counts.toDF("task_a", "users_a"), "task_a", "left")
        .join(user_counts.toDF("task_b", "users_b"), "task_b", "left")
        .fillna(0)
        .select(
            *pairs.columns,
            "shared_sessions",
            "shared_users",
            F.try_divide("shared_users", union_size).alias("user_jaccard"),
        )
    )


def _count_shared(members: DataFrame, member_col: str, output_col: str) -> DataFrame:
    """Count shared members per task pair, aggregating by task set first so only a few rows are exploded."""
    return (
        members.groupBy(member_col)
        .agg(F.sort_array(F.collect_list("task_id")).alias("task_ids"))
        .groupBy("task_ids")
        .count()
        .withColumn("task_a", F.explode("task_ids"))
        .withColumn("task_b", F.explode("task_ids"))
        .filter(F.col("task_a") < F.col("task_b"))
        .groupBy("task_a", "task_b")
        .agg(F.sum("count").alias(output_col))
    )
