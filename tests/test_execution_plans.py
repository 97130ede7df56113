"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import ShopTables
from shoptrail.operators.cohorts import get_session_actions, select_cohorts
from shoptrail.operators.sampling import sample_sessions
from shoptrail.operators.tasks import Task, filter_to_task_dates
from shoptrail.plans import available_queries
from shoptrail.primitives.joins import lookup_join, salted_join
from tests.support import assert_matches_sql

TASK = Task(
    1,
    start_date=date(2025, 3, 22),
    end_date=date(2025, 3, 23),
    start_age=18,
    end_age=55,
)
SINGLE_SCAN_QUERIES = [
    "cohort_filter_counts",
    "crawler_sessions",
    "entry_exit_pages",
    "log_quality_audit",
    "page_dwell_times",
    "page_transitions",
    "purchase_funnel",
    "user_activity_profile",
]


@pytest.fixture
def final_plan(capsys) -> Callable[[DataFrame], str]:
    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def fresh(spark) -> SparkSession:
    """Return an isolated SparkSession whose config a test can safely change."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    return session


def test_scans_use_predicate_pushdown_and_column_pruning(
    fresh, awkward_dir, final_plan
):
    tables = ShopTables.in_folder(fresh, awkward_dir)
    plan = final_plan(select_cohorts(tables.log, tables.users, [TASK]))
    assert (
        "GreaterThanOrEqual(date,2025-03-22), LessThanOrEqual(date,2025-03-23)" in plan
    )
    assert "GreaterThanOrEqual(age,18)" in plan
    assert (
        "ReadSchema: struct<date:string,user_id:bigint,session_id:string,action_time:string>"
        in plan
    )


def test_date_filter_prunes_log_partitions(fresh, awkward_dir, tmp_path, final_plan):
    dated_log = filter_to_task_dates(
        ShopTables.in_folder(fresh, awkward_dir).log, [Task(0)]
    )
    dated_log.write.partitionBy("date").parquet(str(tmp_path / "log"))
    log = ShopTables(fresh, {"user_visit_action": str(tmp_path / "log")}).log
    assert re.search(
        r"PartitionFilters: \[[^\]]*2025-03-22",
        final_plan(filter_to_task_dates(log, [TASK])),
    )


def test_sample_is_limited_before_shuffle_and_broadcast_joined(
    fresh, awkward_dir, final_plan
):
    fresh.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = ShopTables.in_folder(fresh, awkward_dir)
    sample = sample_sessions(select_cohorts(tables.log, tables.users, [TASK]))
    plan = final_plan(get_session_actions(tables.log, sample, [TASK], at_most=100))
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan)
    assert re.search(r"BroadcastHashJoin .* LeftSemi", plan)


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_query_scans_log_once_without_python_udfs_or_cross_joins(
    fresh, awkward_dir, final_plan, name
):
    plan = final_plan(available_queries()[name](fresh, awkward_dir))
    assert plan.count("user_visit_action.parquet") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("join", [lookup_join, salted_join])
def test_skewed_join_key_is_split_across_partitions(fresh, join):
    fresh.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    fresh.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    if join is lookup_join:
        fresh.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
        fresh.conf.set(
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
        )
    fresh.conf.set("spark.sql.shuffle.partitions", "64")
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000)
    df = fresh.range(120_000, numPartitions=16).select(
        skewed_key.alias("key"), F.xxhash64("id").alias("payload")
    )
    joined = join(df, df.groupBy("key").count(), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = joined.toPandas().task.value_counts()
    assert rows_per_task.sum() == 120_000 and rows_per_task.max() < 12_000


def test_results_are_utc_regardless_of_session_time_zone(fresh, awkward_dir):
    fresh.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    name = "ad_late_click_split"
    assert_matches_sql(available_queries()[name](fresh, awkward_dir), name, awkward_dir)
