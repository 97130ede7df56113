"""Stratified sampling of cohorts, with equal allocation across days and proportional allocation across hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.numbers import integer_divide
from shoptrail.functions.text import TIME_FORMAT, join_values, null_if_empty
from shoptrail.operators.actions import normalize_actions
from shoptrail.operators.cohorts import SESSION_KEY
from shoptrail.operators.sessions import session_interests
from shoptrail.primitives.ranking import top_k_per_group

DEFAULT_BUDGET = 100
DEFAULT_SEED = 42
STRATUM_COLUMNS = ("task_id", "start_day", "start_hour")


def _with_stratum(cohorts: DataFrame) -> DataFrame:
    return cohorts.filter(F.col("start_time").isNotNull()).withColumns(
        {"start_day": F.to_date("start_time"), "start_hour": F.hour("start_time")}
    )


def count_sessions_per_hour(cohorts: DataFrame) -> DataFrame:
    """Return ``session_count`` by task, start day and hour, excluding sessions without a valid timestamp."""
    return (
        _with_stratum(cohorts)
        .groupBy(*STRATUM_COLUMNS)
        .agg(F.count("*").alias("session_count"))
    )


def allocate_quotas(cohorts: DataFrame, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """Allocate each task's sample budget equally across start days, then across hours by session count.

    Quotas are rounded down and remainders are not redistributed, so a sample is usually smaller than
    its budget, and empty if the cohort spans more days than the budget.
    """
    day_window = Window.partitionBy("task_id", "start_day")
    num_days = F.size(F.collect_set("start_day").over(Window.partitionBy("task_id")))
    quota = F.floor(F.col("session_count") / F.col("day_sessions") * F.col("per_day"))
    return (
        count_sessions_per_hour(cohorts)
        .withColumn("per_day", integer_divide(F.lit(budget), num_days))
        .withColumn("day_sessions", F.sum("session_count").over(day_window))
        .select(
            *STRATUM_COLUMNS,
            "session_count",
            "day_sessions",
            "per_day",
            F.least(quota, "session_count").alias("quota"),
        )
    )


def sample_sessions(
    cohorts: DataFrame, budget: int = DEFAULT_BUDGET, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly each hour's quota without replacement; ``draw`` is the session's rank within the hour.

    Selects the smallest MD5 hashes of ``<seed>:<session_id>``, so the sample is deterministic regardless of
    row order or retries and can be reproduced in other tools. Scans ``cohorts`` twice.
    """
    sample_hash = F.md5(F.concat(F.lit(f"{seed}:"), "session_id")).alias("ticket")
    candidates = _with_stratum(cohorts).select(
        *STRATUM_COLUMNS, "session_id", "start_time", sample_hash
    )
    quotas = allocate_quotas(cohorts, budget).withColumnRenamed(
        "session_count", "hour_sessions"
    )
    return (
        top_k_per_group(
            candidates, STRATUM_COLUMNS, ["ticket", "session_id"], budget, rank="draw"
        )
        .join(quotas.filter(F.col("quota") > 0), list(STRATUM_COLUMNS))
        .filter(F.col("draw") <= F.col("quota"))
        .select(*STRATUM_COLUMNS, "draw", "hour_sessions", "session_id", "start_time")
    )


def summarize_sample(sample: DataFrame, detail: DataFrame) -> DataFrame:
    """Format each sampled session's start time and add its keywords and categories from ``detail`` as strings."""
    actions = normalize_actions(detail.withColumn("date", F.lit(None).cast("string")))
    return sample.join(
        session_interests(actions, by=["task_id"]), list(SESSION_KEY), "left"
    ).select(
        *sample.drop("start_time").columns,
        F.date_format("start_time", TIME_FORMAT).alias("start_time"),
        join_values(null_if_empty(F.col("search_keywords"))).alias("search_keywords"),
        join_values(null_if_empty(F.col("click_category_ids"))).alias(
            "click_category_ids"
        ),
    )
