"""How long and how deep the sessions of a cohort are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shoptrail.functions.buckets import LENGTH_BUCKETS
from shoptrail.functions.numbers import rounded_ratio
from shoptrail.operators.tasks import Task, task_id_table


def length_counters() -> list[Column]:
    """Sixteen aggregates over sessions: ``session_count`` and a count per duration and depth bucket."""
    return [
        F.count("*").alias("session_count"),
        *(bucket.count() for bucket in LENGTH_BUCKETS),
    ]


def count_lengths(cohorts: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """One row of :func:`length_counters` per task, with zeros for an empty cohort."""
    counts = cohorts.groupBy("task_id").agg(*length_counters())
    return (
        task_id_table(cohorts.sparkSession, tasks)
        .join(counts, "task_id", "left")
        .fillna(0)
    )


def observe_lengths(sessions: DataFrame) -> tuple[DataFrame, Observation]:
    """Gather :func:`length_counters` on the side of the next action on ``sessions``, without a second pass."""
    observation = Observation()
    return sessions.observe(observation, *length_counters()), observation


def length_ratios(counts: DataFrame) -> DataFrame:
    """Turn :func:`count_lengths` into each bucket's share, to two decimals; null for an empty cohort.

    Zero-second sessions count in the total but in no duration bucket, so those shares can sum to under 1.
    """
    total = F.col("session_count")
    ratios = (
        rounded_ratio(F.col(bucket.name), total).alias(f"{bucket.name}_ratio")
        for bucket in LENGTH_BUCKETS
    )
    return counts.select("task_id", total, *ratios)


def length_histogram(counts: DataFrame) -> DataFrame:
    """Turn :func:`count_lengths` into a row per task and bucket, and one named ``all`` for the total."""

    def row(measure: str, label: str, counter: str) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.lit(label).alias("bucket"),
            F.col(counter).alias("session_count"),
        )

    buckets = (
        row(bucket.measure, bucket.label, bucket.name) for bucket in LENGTH_BUCKETS
    )
    return counts.select(
        "task_id", F.inline(F.array(row("all", "all", "session_count"), *buckets))
    )
