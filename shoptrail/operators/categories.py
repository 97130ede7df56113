"""Clicks, orders and payments per category, and the rankings built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.kinds import has_session, is_category_click, is_click
from shoptrail.operators.actions import normalize_actions
from shoptrail.operators.cohorts import SESSION_KEY, select_cohorts, filter_to_cohorts
from shoptrail.operators.tasks import Task, explode_by_task, filter_to_task_dates
from shoptrail.primitives.joins import lookup_join
from shoptrail.primitives.ranking import top_k_per_group

EVENT_COUNTS = ("click_count", "order_count", "pay_count")


def explode_item_events(
    actions: DataFrame, item_type: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode actions into one row per clicked, ordered or paid ``category`` or ``product``.

    Each row has ``keep_cols``, ``<item_type>_id`` and a 1 in the count column for its event type. Duplicate
    ids in a list produce separate rows.
    """
    is_item_click = is_category_click() if item_type == "category" else is_click()
    click_ids = F.when(is_item_click, F.array(f"click_{item_type}_id")).otherwise(
        F.array()
    )
    position = F.col("_position")
    return actions.select(
        *keep_cols,
        F.size(click_ids).alias("_first_order"),
        (F.size(click_ids) + F.size(f"order_{item_type}_ids")).alias("_first_payment"),
        F.posexplode(
            F.concat(click_ids, f"order_{item_type}_ids", f"pay_{item_type}_ids")
        ).alias("_position", f"{item_type}_id"),
    ).select(
        *keep_cols,
        f"{item_type}_id",
        (position < F.col("_first_order")).cast("int").alias("click_count"),
        position.between(F.col("_first_order"), F.col("_first_payment") - 1)
        .cast("int")
        .alias("order_count"),
        (position >= F.col("_first_payment")).cast("int").alias("pay_count"),
    )


def sum_events() -> list[Column]:
    """Return aggregate expressions that sum the click, order and payment counts."""
    return [F.sum(name).alias(name) for name in EVENT_COUNTS]


def category_order() -> list[Column]:
    """Return the category sort order: clicks, orders and payments descending, then id ascending."""
    return [*(F.desc(name) for name in EVENT_COUNTS), F.asc("category_id")]


def count_categories(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count clicks, orders and payments per category within each group of the ``by`` columns."""
    return (
        explode_item_events(actions, "category", by)
        .groupBy(*by, "category_id")
        .agg(*sum_events())
    )


def cohort_category_counts(
    log: DataFrame, users: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Count events per task, cohort session and category, and add the session's user.

    Aggregating before the cohort join means even a very large session contributes only one row per category.
    """
    actions = explode_by_task(
        normalize_actions(filter_to_task_dates(log, tasks)).filter(has_session()), tasks
    )
    return filter_to_cohorts(
        count_categories(actions, SESSION_KEY), select_cohorts(log, users, tasks)
    )


def rank_categories(session_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` categories per task, given :func:`cohort_category_counts` output."""
    totals = session_counts.groupBy("task_id", "category_id").agg(*sum_events())
    top_categories = top_k_per_group(totals, ["task_id"], category_order(), k)
    return top_categories.select("task_id", "rank", "category_id", *EVENT_COUNTS)


def rank_sessions_per_category(
    session_counts: DataFrame, num_categories: int = 10, k: int = 10
) -> DataFrame:
    """Return the ``k`` sessions with the most clicks in each top category. Reads ``session_counts`` twice."""
    keys = ["task_id", "category_id"]
    # At most ``num_categories`` rows per task, so this is small enough to broadcast.
    top_categories = rank_categories(session_counts, num_categories).select(
        *keys, F.col("rank").alias("category_rank")
    )
    session_clicks = session_counts.filter(F.col("click_count") > 0).join(
        F.broadcast(top_categories), keys
    )
    return top_k_per_group(
        session_clicks,
        keys,
        [F.desc("click_count"), "session_id"],
        k,
        rank="session_rank",
    ).select(
        "task_id",
        "category_rank",
        "category_id",
        "session_rank",
        "session_id",
        "user_id",
        "click_count",
    )


def measure_category_lift(
    log: DataFrame, users: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Compute category lift for each task's cohort relative to the other sessions in the same date range.

    A group's share is the fraction of its sessions with any category click that clicked this category. ``lift`` is
    the cohort's share divided by the other group's, and ``z_score`` is the two-proportion z-statistic for testing
    significance. Each is null when there is too little data to compute it.
    """
    actions = normalize_actions(filter_to_task_dates(log, tasks)).filter(
        has_session() & is_category_click()
    )
    # A null category represents a click on any category, so group sizes are counted in the same pass.
    categories = F.explode(F.array("click_category_id", F.lit(None))).alias(
        "category_id"
    )
    session_categories = (
        explode_by_task(actions, tasks).select(*SESSION_KEY, categories).distinct()
    )
    members = select_cohorts(log, users, tasks).select(
        *SESSION_KEY, F.lit(True).alias("member")
    )

    cohort_count = F.col("cohort_sessions")
    other_count = F.col("other_sessions")
    cohort_size, other_size = (
        F.max(count).over(Window.partitionBy("task_id"))
        for count in (cohort_count, other_count)
    )
    pooled = (cohort_count + other_count) / (cohort_size + other_size)
    variance = (
        pooled
        * (1 - pooled)
        * (F.try_divide(F.lit(1), cohort_size) + F.try_divide(F.lit(1), other_size))
    )
    return (
        lookup_join(session_categories, members, SESSION_KEY, "left")
        .groupBy("task_id", "category_id")
        .agg(
            F.count("member").alias("cohort_sessions"),
            F.count_if(F.col("member").isNull()).alias("other_sessions"),
        )
        .withColumn("cohort_share", F.try_divide(cohort_count, cohort_size))
        .withColumn("other_share", F.try_divide(other_count, other_size))
        .withColumn("lift", F.try_divide("cohort_share", "other_share"))
        .withColumn(
            "z_score",
            F.try_divide(
                F.col("cohort_share") - F.col("other_share"), F.sqrt(variance)
            ),
        )
        .filter(F.col("category_id").isNotNull())
    )
