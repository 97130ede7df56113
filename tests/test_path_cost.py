"""Tests for per-task sort size and shuffle volume when ordering page views within sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.pages import count_transitions, page_transitions
from shoptrail.operators.sessions import find_heavy_sessions
from tests.support import collect_sorted
from tests.test_batch_cost import measure_row_io


def make_views_df(spark: SparkSession, num_views: int) -> DataFrame:
    """Build a page view DataFrame in which each session visits pages 0 to 9 in order."""
    return spark.range(num_views).selectExpr(
        "string(id div 10) AS session_id",
        "timestamp_seconds(id) AS action_time",
        "id % 10 AS page_id",
    )


def test_sort_size_per_task_is_bounded_with_few_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    log = make_views_df(session, 2_000_000)
    dwell_per_task = dict(
        page_transitions(log, find_heavy_sessions(log))
        .groupBy(F.spark_partition_id())
        .sum("dwell")
        .collect()
    )
    assert (
        sum(dwell_per_task.values()) == 1_800_000
        and max(dwell_per_task.values()) < 550_000
    )


def test_counting_sessions_per_transition_does_not_reshuffle_views(spark):
    log = make_views_df(spark, 20_000)

    def count_and_verify() -> None:
        expected = [
            (page, page + 1 if page < 9 else None, 2_000, 2_000, 1.0)
            for page in range(10)
        ]
        assert collect_sorted(count_transitions(log)) == expected

    shuffle_limit = 1.1 * log.count()
    assert measure_row_io(spark, count_and_verify)["shuffled"] < shuffle_limit
