"""Compare approximate and iterative queries with exact brute-force results on the generated shop data."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest

from shoptrail.functions.buckets import STEP_BUCKETS
from shoptrail.plans import browsing, estimates
from tests.brute_force import solve_page_chain, solve_page_rank
from tests.support import (
    assert_same_rows,
    run_sql_with_definitions,
    sort_rows,
    collect_sorted,
    get_sample_data_dir,
)


@pytest.fixture(scope="module")
def data() -> str:
    return get_sample_data_dir("sf0.01")


def assert_close_counts(errors_and_counts: list[tuple[int, int]]) -> None:
    assert all(
        abs(error) <= max(0.15 * exact_count, 5)
        for error, exact_count in errors_and_counts
    )
    within_tolerance = [
        abs(error) <= max(0.05 * exact_count, 2)
        for error, exact_count in errors_and_counts
    ]
    assert sum(within_tolerance) / len(within_tolerance) >= 0.95


def test_category_reach(spark, data):
    actual = collect_sorted(estimates.approx_category_reach(spark, data))
    exact = sort_rows(
        run_sql_with_definitions(
            data,
            """SELECT time::DATE, click_category_id, count(*), count(DISTINCT user_id), count(DISTINCT session_id)
            FROM actions WHERE time IS NOT NULL AND click_category_id + click_product_id IS NOT NULL GROUP BY ALL""",
        )
    )
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    for column in (3, 4):
        assert_close_counts(
            [(a[column] - b[column], b[column]) for a, b in zip(actual, exact)]
        )


def test_weekly_ad_reach(spark, data):
    actual = collect_sorted(estimates.approx_weekly_ad_reach(spark, data))
    exact = sort_rows(
        run_sql_with_definitions(
            data,
            """SELECT date_trunc('week', click_time)::DATE, ad_id, count(DISTINCT date), count(DISTINCT user_id)
            FROM clicks GROUP BY ALL""",
        )
    )
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert_close_counts([(a[3] - b[3], b[3]) for a, b in zip(actual, exact)])


def test_audience_overlap(spark, data):
    actual = collect_sorted(estimates.approx_ad_audience_overlap(spark, data))
    users_by_ad = {
        ad_id: set(users)
        for ad_id, users in run_sql_with_definitions(
            data, "SELECT ad_id, list(user_id) FROM clicks GROUP BY ALL"
        )
    }
    assert [row[:2] for row in actual] == list(combinations(sorted(users_by_ad), 2))
    errors = []
    for a, b, approx_union, approx_intersection in actual:
        assert 0 <= approx_intersection <= approx_union
        union = len(users_by_ad[a] | users_by_ad[b])
        intersection = len(users_by_ad[a] & users_by_ad[b])
        errors.append(
            (
                max(abs(approx_union - union), abs(approx_intersection - intersection)),
                union,
            )
        )
    assert_close_counts(errors)


def test_session_quantiles(spark, data):
    actual = collect_sorted(estimates.approx_session_quantiles(spark, data))
    daily_rows = run_sql_with_definitions(
        data,
        """SELECT start_time::DATE, list_sort(list(visit_length)), list_sort(list(step_length))
        FROM sessions WHERE start_time IS NOT NULL GROUP BY ALL""",
    )
    values_by_day = {
        day: {"visit_length": visit_lengths, "step_length": step_lengths}
        for day, visit_lengths, step_lengths in daily_rows
    }
    assert len(actual) == 6 * len(values_by_day)
    for day, metric, percentile, session_count, estimate in actual:
        sorted_values = values_by_day[day][metric]
        assert session_count == len(sorted_values) and estimate in sorted_values
        rank_tolerance = session_count / 200 + 1
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert (
            min_rank - rank_tolerance
            <= session_count * percentile / 100
            <= max_rank + rank_tolerance
        )


def test_frequent_keywords(spark, data):
    actual = collect_sorted(estimates.approx_frequent_keywords(spark, data))
    exact = dict(
        run_sql_with_definitions(
            data,
            "SELECT keyword, count(*) FROM actions WHERE keyword IS NOT NULL GROUP BY ALL",
        )
    )
    total = sum(exact.values())
    assert {row[0] for row in actual} >= {
        keyword for keyword, count in exact.items() if count >= 0.005 * total
    }
    for keyword, searches, total_searches in actual:
        assert total_searches == total
        assert (
            exact[keyword] >= 0.004 * total
            and abs(searches - exact[keyword]) <= 0.001 * total
        )


def test_sampled_step_ratios(spark, data):
    actual = {
        row.bucket: row
        for row in estimates.approx_session_ratios(spark, data).collect()
    }
    lengths = [
        length
        for (length,) in run_sql_with_definitions(
            data, "SELECT step_length FROM sessions"
        )
    ]
    assert sum(row.ratio for row in actual.values()) == pytest.approx(1)
    for bucket in STEP_BUCKETS:
        _, sample_size, ratio = actual[bucket.label]
        exact_ratio = sum(
            bucket.low <= length <= (bucket.high or math.inf) for length in lengths
        ) / len(lengths)
        assert abs(sample_size - len(lengths) / 10) <= 1.5 * math.sqrt(len(lengths)) + 1
        assert abs(ratio - exact_ratio) <= 2.5 / math.sqrt(sample_size)


def test_similar_users(spark, data):
    actual = set(collect_sorted(estimates.approx_similar_users(spark, data)))
    exact = run_sql_with_definitions(
        data,
        """WITH clicked AS (
            SELECT user_id, click_product_id, count(*) OVER (PARTITION BY user_id) AS size
            FROM actions WHERE user_id + click_product_id IS NOT NULL
            GROUP BY user_id, click_product_id QUALIFY size >= 5
        )
        SELECT a.user_id, b.user_id, count(*), count(*) / (a.size + b.size - count(*)) AS jaccard
        FROM clicked a JOIN clicked b USING (click_product_id) WHERE a.user_id < b.user_id
        GROUP BY a.user_id, b.user_id, a.size, b.size HAVING jaccard >= 0.5""",
    )
    assert {pair for pair in exact if pair[3] == 1} <= actual <= set(exact)
    assert len(actual) / len(exact) >= 0.9


def test_product_importance(spark, data):
    exact = solve_page_rank(
        Counter(run_sql_with_definitions(data, "FROM product_moves"))
    )
    assert dict(
        collect_sorted(browsing.product_importance(spark, data))
    ) == pytest.approx(exact, rel=1e-3)


def test_page_values(spark, data):
    paths = run_sql_with_definitions(
        data,
        "SELECT list((page_id, is_payment) ORDER BY place) FROM path_views GROUP BY session_id",
    )
    payment_probabilities, removal_effects = solve_page_chain(
        [path for (path,) in paths]
    )
    assert_same_rows(
        collect_sorted(browsing.page_payment_probability(spark, data)),
        payment_probabilities,
    )
    assert_same_rows(
        collect_sorted(browsing.page_removal_effect(spark, data)), removal_effects
    )
