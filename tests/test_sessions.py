"""Check sessions, cohorts, length statistics and sampling against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from hashlib import md5

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.numbers import rounded_ratio
from shoptrail.operators.actions import normalize_actions
from shoptrail.operators.categories import cohort_category_counts, rank_categories
from shoptrail.operators.cohorts import select_cohorts
from shoptrail.operators.lengths import count_lengths, length_ratios, observe_lengths
from shoptrail.operators.pages import measure_page_conversion
from shoptrail.operators.sampling import allocate_quotas, sample_sessions
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.operators.tasks import Task
from shoptrail.schemas import ACTION_LOG, USERS
from tests.support import make_df, collect_sorted

DAY = datetime(2025, 2, 9)


def make_action(
    session_id: str | None,
    user_id: int | None,
    time_of_day: str,
    page_id: int,
    **columns,
) -> dict:
    time_columns = {"date": "2025-02-09", "action_time": f"2025-02-09 {time_of_day}"}
    return {
        **time_columns,
        "session_id": session_id,
        "user_id": user_id,
        "page_id": page_id,
        **columns,
    }


@pytest.fixture(scope="module")
def log(spark) -> DataFrame:
    return make_df(
        spark,
        ACTION_LOG,
        [
            make_action("s1", 1, "7:00:00", 1, search_keyword="green tea"),
            make_action("s1", None, "7:00:01", 2, search_keyword="tea"),
            make_action(
                "s1", 3, "7:00:02", 3, click_category_id=12, click_product_id=5
            ),
            make_action("s1", 1, "7:00:03", 4, click_category_id=1, click_product_id=6),
            make_action("s2", 2, "7:30:00", 1, search_keyword="teapot"),
            make_action(
                "s3", 2, "10:00:00", 1, click_category_id=12, click_product_id=5
            ),
            make_action(
                "s3", 2, "10:10:00", 2, click_category_id=12, order_category_ids="12,1,"
            ),
            make_action(
                "s3", 2, "10:30:00", 3, click_category_id=12, pay_category_ids="12"
            ),
            make_action("s4", 3, "23:59:50", 1, search_keyword="a=b|c"),
            make_action("s4", 3, "late", 5, search_keyword=""),
            make_action(
                "s4",
                3,
                "",
                3,
                date="2025-02-10",
                action_time="2025-02-10 0:00:21",
                click_category_id=1,
                click_product_id=6,
            ),
            make_action("s5", 9, "late", 1),
            make_action(None, 1, "12:00:00", 1),
        ],
    )


@pytest.fixture(scope="module")
def users(spark) -> DataFrame:
    rows = [
        (1, 20, "cook", "Oslo", "male"),
        (2, 30, "nurse", "Turku", "female"),
        (3, 31, "cook", "Oslo East", None),
    ]
    return make_df(
        spark,
        USERS,
        [(user_id, None, None, *attributes) for user_id, *attributes in rows],
    )


def make_cohort_df(spark, start_times: list[datetime | None]) -> DataFrame:
    rows = [
        (1, f"s{index}", start_time) for index, start_time in enumerate(start_times)
    ]
    return make_df(
        spark, "task_id bigint, session_id string, start_time timestamp", rows
    )


def test_summary_keeps_substring_values_and_rows_with_invalid_timestamps(log):
    assert collect_sorted(
        summarize_sessions(normalize_actions(log)).drop("end_time")
    ) == [
        ("s1", 1, ["green tea", "tea"], [1, 12], DAY.replace(hour=7), 3, 4),
        ("s2", 2, ["teapot"], [], DAY.replace(hour=7, minute=30), 0, 1),
        ("s3", 2, [], [12], DAY.replace(hour=10), 1800, 3),
        ("s4", 3, ["a=b|c"], [1], DAY.replace(hour=23, minute=59, second=50), 31, 3),
        ("s5", 9, [], [], None, 0, 1),
    ]


def test_cohort_filters_select_matching_sessions(log, users):
    cases = [
        (Task(0), "s1 s2 s3 s4"),
        (Task(1, start_age=20, end_age=30), "s1 s2 s3"),
        (Task(2, start_age=25), "s1 s2 s3 s4"),
        (Task(3, professionals=["cook"]), "s1 s4"),
        (Task(4, cities=["Oslo"]), "s1"),
        (Task(5, sex="female"), "s2 s3"),
        (Task(6, keywords=["tea", "a=b|c"]), "s1 s4"),
        (Task(7, category_ids=[1]), "s1 s4"),
        (Task(8, category_ids=[1], end_date=date(2025, 2, 9)), "s1"),
        (Task(9, start_date=date(2025, 2, 10)), "s4"),
        (Task(10, sex="male", keywords=["teapot"]), ""),
    ]
    cohorts_df = select_cohorts(log, users, [task for task, _ in cases])
    expected = [
        (task.task_id, session_id)
        for task, session_ids in cases
        for session_id in session_ids.split()
    ]
    assert collect_sorted(cohorts_df, "task_id", "session_id") == expected


def test_date_range_truncates_session(log, users):
    cohort_df = select_cohorts(log, users, [Task(1, end_date=date(2025, 2, 9))]).filter(
        "session_id = 's4'"
    )
    assert collect_sorted(cohort_df, "visit_length", "step_length") == [(0, 2)]


def test_zero_second_sessions_have_no_bucket_and_empty_cohorts_have_null_ratios(
    log, users
):
    tasks = [Task(1), Task(2, sex="unknown")]
    assert collect_sorted(
        length_ratios(count_lengths(select_cohorts(log, users, tasks), tasks))
    ) == [
        (1, 4, 0.25, 0, 0, 0, 0.25, 0, 0, 0.25, 0, 0.75, 0.25, 0, 0, 0, 0),
        (2, 0, *[None] * 15),
    ]


def test_bucket_bounds_are_inclusive_regardless_of_partitioning(spark):
    seconds = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801]
    steps = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, *[61] * 8]
    sessions_df, observation = observe_lengths(
        make_df(
            spark, "visit_length int, step_length int", zip(seconds, steps)
        ).repartition(5)
    )
    sessions_df.write.format("noop").mode("append").save()
    assert list(observation.get.values()) == [18, *[2] * 8, 1, *[2] * 5, 8]


def test_rounded_ratio_rounds_exact_fraction_half_up(spark):
    fractions_df = make_df(
        spark, "part bigint, whole bigint", [(1, 8), (3, 200), (29, 200), (0, 0)]
    )
    ratios_df = fractions_df.select(rounded_ratio(F.col("part"), F.col("whole")))
    assert collect_sorted(ratios_df) == [(None,), (0.02,), (0.13,), (0.15,)]


def test_category_ranking_breaks_ties_by_payment_count(log, users):
    ranking_df = rank_categories(cohort_category_counts(log, users, [Task(1)]))
    assert collect_sorted(ranking_df) == [(1, 1, 12, 2, 1, 1), (1, 2, 1, 2, 1, 0)]


def test_page_conversion_includes_steps_with_no_transitions(log):
    assert collect_sorted(
        measure_page_conversion(log, [Task(1, target_page_flow=[1, 2, 3, 9, 1])]).drop(
            "task_id"
        )
    ) == [
        (1, 1, 2, 4, 2, 0.5),
        (2, 2, 3, 2, 2, 1.0),
        (3, 3, 9, 3, 0, 0.0),
        (4, 9, 1, 0, 0, None),
    ]


def test_quotas_are_floored_in_double_precision(spark):
    cohort_df = make_cohort_df(spark, [DAY] * 29 + [DAY.replace(hour=1)] * 71 + [None])
    assert collect_sorted(
        allocate_quotas(cohort_df), "start_hour", "session_count", "quota"
    ) == [(0, 29, 28), (1, 71, 71)]


def test_sample_is_empty_when_day_count_exceeds_budget(spark):
    assert sample_sessions(
        make_cohort_df(spark, [DAY + timedelta(days=n) for n in range(4)]), budget=3
    ).isEmpty()


@pytest.mark.parametrize(
    ("budget", "seed", "partitions"), [(10, 42, 1), (10, 7, 6), (1_100, 42, 3)]
)
def test_sample_is_reproducible_outside_spark(spark, budget, seed, partitions):
    sample_df = sample_sessions(
        make_cohort_df(spark, [DAY] * 1_200).repartition(partitions), budget, seed
    )
    ids_by_hash = sorted(
        (f"s{n}" for n in range(1_200)),
        key=lambda session_id: md5(f"{seed}:{session_id}".encode()).hexdigest(),
    )
    assert collect_sorted(sample_df, "draw", "session_id") == list(
        enumerate(ids_by_hash[:budget], start=1)
    )
